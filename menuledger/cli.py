"""Menu profitability analysis for any number of restaurants.

Exit status: 0 on success, 1 if a venue fails its data quality checks or delivered data is left unprocessed, 2 if the
arguments or an input are invalid.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from menuledger.models import item_labels, no_shows, price_plan
from menuledger.operators.evaluation import build_label_flags
from menuledger.operators.frames import ITEM_KEY, format_report
from menuledger.operators.health import MIN_SCORE
from menuledger.operators.loading import build_menu_items, parse_menu
from menuledger.operators.scenarios import GRID_CHANGES_PCT
from menuledger.plans import foreign_files, till_export
from menuledger.plans.analysis import Analysis
from menuledger.plans.briefs import export_briefs
from menuledger.plans.cleanup import run_cleanup
from menuledger.plans.deliveries import DeliveryLog, DeliveryTarget
from menuledger.plans.full_analysis import run_full_analysis
from menuledger.plans.gated_publishing import MIN_PUBLISHING_SCORE, PublicationStore
from menuledger.plans.health_check import check_health
from menuledger.plans.incremental import MonthlyItemTotals, MenuStore
from menuledger.plans.insight_documents import export_insight_graphs
from menuledger.plans.report_sheets import export_report_sheets
from menuledger.plans.run_history import compare_runs, record_run
from menuledger.plans.upload_audit import audit_uploads
from menuledger.plans.upload_ledger import UploadLedger
from menuledger.plans.uploaded_files import (
    analyse_uploads,
    conform_uploads,
    export_till_uploads,
    scan_uploads,
)
from menuledger.queries import all_queries
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks.runs import Run, publish_run, write_input_reports
from menuledger.sources.discovery import FILES_PER_BATCH
from menuledger.sources.errors import InputError
from menuledger.sources.exports import require_columns
from menuledger.sources.tables import Locations, Tables
from menuledger.streaming.feed import Feed, follow
from menuledger.streaming.feed_quality import FeedQuality
from menuledger.streaming.ingest import SalesIngest
from menuledger.streaming.menu_classes import MenuClasses
from menuledger.streaming.takings import DaypartRevenue
from menuledger.workspace import build_session, store

UNFIT, BAD_INPUT = 1, 2
FEED_JOBS = {
    "ingest": SalesIngest,
    "takings": DaypartRevenue,
    "classes": MenuClasses,
    "quality": FeedQuality,
}
EXTERNAL_FILE_POLICIES = {
    "strict": foreign_files.prepare_strictly,
    "lenient": foreign_files.prepare_leniently,
    "values": foreign_files.prepare_by_values,
}
# Path option -> raw table name.
_INPUT_TABLES = {
    "menu": "menu_rows",
    "sales": "order_lines",
    "waste": "waste_log",
    "staff": "staff_roster",
    "bookings": "bookings",
    "venues": "venues",
    "labels": "item_labels",
    "changes": "menu_changes",
}


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_json(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Option -> (help text, extra keyword arguments for add_argument).
_OPTIONS = {
    "menu": ("menu export: a CSV or Parquet file or folder", {}),
    "sales": ("till lines: a CSV or Parquet file or folder", {}),
    "waste": ("waste log", {}),
    "staff": ("staff roster", {}),
    "bookings": ("bookings", {}),
    "venues": ("list of venues; by default every site in the menu or the sales", {}),
    "labels": ("hand-given dish labels", {}),
    "changes": ("a delivery of menu changes", {}),
    "input": ("file or folder to read", {}),
    "data": ("folder that holds the raw tables as <name>.parquet", {}),
    "output": ("folder to write to", {}),
    "model": ("output folder of a training command", {}),
    "earlier": ("folder of a recorded run", {}),
    "later": ("folder of a later recorded run", {}),
    "delivery": (
        "name under which the delivery is recorded; by default its location",
        {},
    ),
    "site": (
        "refresh only this venue; may be repeated",
        {"type": int, "action": "append"},
    ),
    "format": (
        "format of the output",
        {"choices": ("parquet", "csv"), "default": "parquet"},
    ),
    "min-score": ("least score that passes", {"type": float, "default": MIN_SCORE}),
    "publish-from": (
        "least score at which a venue is published",
        {"type": float, "default": MIN_PUBLISHING_SCORE},
    ),
    "policy": (
        "go by headers and refuse incomplete files, or fill their gaps, or tell the columns from their values",
        {"choices": tuple(EXTERNAL_FILE_POLICIES), "default": "strict"},
    ),
    "steps": (
        "price changes to choose from, in percent",
        {"type": int, "nargs": "+", "default": GRID_CHANGES_PCT},
    ),
    "max-loss": (
        "share of its volume that a venue may lose",
        {"type": float, "default": price_plan.MAX_VOLUME_LOSS},
    ),
    "job": ("what to keep current", {"choices": tuple(FEED_JOBS)}),
    "every": ("keep running, with a batch at this interval, such as '1 minute'", {}),
    "files-per-batch": (
        "most files in one batch",
        {"type": int, "default": FILES_PER_BATCH},
    ),
    "max-damaged": (
        "most damaged files that may wait for a replacement",
        {"type": int, "default": 0},
    ),
    "test-from": (
        "first day of the bookings to test on, as yyyy-mm-dd",
        {"type": date.fromisoformat},
    ),
    "name": (
        "the query to run: %(choices)s",
        {"choices": tuple(all_queries()), "metavar": "NAME"},
    ),
    "settings": (
        "JSON file of settings",
        {"type": _load_settings, "default": DEFAULTS},
    ),
}


def _get_input_locations(args: Namespace) -> Locations:
    optional_paths = (
        getattr(args, name, None) for name in ("waste", "staff", "bookings", "venues")
    )
    return Locations(args.menu, args.sales, *optional_paths)


def _load_inputs(spark: SparkSession, args: Namespace) -> Tables:
    """Load the command's input tables, raising an error if any file is missing a required column."""
    locations = {
        table: getattr(args, option, None) for option, table in _INPUT_TABLES.items()
    }
    tables = Tables.from_exports(spark, locations, args.settings)
    selected_tables = (
        tables.of_sites(args.site) if getattr(args, "site", None) else tables
    )
    require_columns(selected_tables.faults)
    return selected_tables


def _build_analysis(spark: SparkSession, args: Namespace) -> Analysis:
    return Analysis(_load_inputs(spark, args), args.settings)


def _menu(inputs: Tables) -> DataFrame:
    return store(build_menu_items(parse_menu(inputs["menu_rows"])), "menu")


def _write_run_results(inputs: Tables, args: Namespace, **results: DataFrame) -> None:
    with Run(inputs.spark, args.output, args.settings) as run:
        run.write_all(results, args.format)
        run.write_all(inputs.input_reports(), "json")


def _submit_delivery(
    inputs: Tables, args: Namespace, location: str, target: DeliveryTarget
) -> int:
    delivery_log = DeliveryLog(inputs.spark, target, args.settings)
    return (
        0
        if delivery_log.offer(args.delivery or delivery_log.name_of(location), inputs)
        else UNFIT
    )


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Load, quality-check, validate and analyse every venue's data, and write all results."""
    run_full_analysis(
        spark, _get_input_locations(args), args.output, args.settings
    ).show()


def _check_health(spark: SparkSession, args: Namespace) -> int:
    """Score raw data quality and report whether each venue passes or fails."""
    results = check_health(
        spark, _get_input_locations(args), args.output, args.min_score, args.settings
    )
    results.orderBy("score", "site_id").select(
        "site_id", "score", "health_level", "passed", "recommendations"
    ).show()
    return 0 if results.filter("NOT passed").isEmpty() else UNFIT


def _publish_tables(tables: Tables, folder: str, args: Namespace) -> None:
    publication_store = PublicationStore(tables.spark, folder, args.settings)
    run_id = publication_store.run(tables, args.publish_from)
    publication_store.toplines().filter(f"checked_run = {run_id}").select(
        "site_id", "status", "score", "reason"
    ).show()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Check the venues whose data has changed, and publish the results of those that pass."""
    _publish_tables(
        Tables.from_locations(spark, _get_input_locations(args), args.settings),
        args.output,
        args,
    )


def _publish_uploads(spark: SparkSession, args: Namespace) -> None:
    """Ingest new files from a landing folder, then check and publish the affected venues."""
    ledger = UploadLedger(spark, args.output, args.settings)
    ledger.ingest(args.input)
    _publish_tables(ledger.tables(), f"{args.output}/published", args)


def _plan_prices(spark: SparkSession, args: Namespace) -> None:
    """Optimise dish prices for profit, subject to a limit on each venue's volume loss."""
    analysis = _build_analysis(spark, args)
    items = analysis.performance
    elasticity = args.settings.elasticity
    plan = price_plan.plan_prices(
        items, args.steps, other_elasticity=elasticity, max_volume_loss=args.max_loss
    )
    _write_run_results(analysis.tables, args, price_plan=format_report(plan))


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Apply the standard cleaning rules, and write the cleaned files with a log of every change."""
    run_cleanup(_build_analysis(spark, args).tables, args.output, args.settings).show()


def _record(spark: SparkSession, args: Namespace) -> None:
    """Append a snapshot of totals, classifications and insights to the run history."""
    record_run(_build_analysis(spark, args), args.output)


def _compare_runs(spark: SparkSession, args: Namespace) -> None:
    """Show and write the differences between two recorded runs."""
    compare_runs(spark, args.earlier, args.later, args.output).drop("settings").show()


def _write_report_sheets(spark: SparkSession, args: Namespace) -> None:
    """Write or refresh the nine report sheets."""
    export_report_sheets(_build_analysis(spark, args), args.output, args.format).show()


def _insights(spark: SparkSession, args: Namespace) -> None:
    """Write each venue's risks and opportunities as a JSON document."""
    export_insight_graphs(_build_analysis(spark, args), args.output)


def _write_briefs(spark: SparkSession, args: Namespace) -> None:
    """Write a Markdown brief for each venue."""
    export_briefs(_build_analysis(spark, args), args.output)


def _scan_uploads(spark: SparkSession, args: Namespace) -> None:
    """Parse a folder of uploaded CSV files into records, and report the outcome for every record."""
    scan_uploads(spark, args.input, args.output).show()


def _ingest_uploads(spark: SparkSession, args: Namespace) -> None:
    """Ingest new files from a landing folder, and record every read, ignored or duplicate file in a ledger."""
    entries = UploadLedger(spark, args.output, args.settings).ingest(
        args.input, args.files_per_batch
    )
    entries.groupBy("status").count().show()


def _standardise_uploads(spark: SparkSession, args: Namespace) -> None:
    """Write uploaded menu, sales and waste files with the standard column names."""
    conform_uploads(spark, args.input, args.output, args.settings).show()


def _audit_uploads(spark: SparkSession, args: Namespace) -> None:
    """Reconcile uploaded records with the loaded data, and write each skipped record with its reason."""
    audit_uploads(spark, args.input, args.output, args.settings).show()


def _combine_till_exports(spark: SparkSession, args: Namespace) -> None:
    """Combine a folder of till exports with differing headers and encodings into one table."""
    export_till_uploads(spark, args.input, args.output, args.format)


def _analyse_uploads(spark: SparkSession, args: Namespace) -> None:
    """Analyse each venue from its latest uploaded menu, sales and waste files."""
    analyse_uploads(spark, args.input, args.output, args.settings).show()


def _prepare_till(spark: SparkSession, args: Namespace) -> None:
    """Convert a till export into sales and menu files."""
    till_export.prepare_till_export(
        spark, args.input, args.output, args.settings
    ).show()


def _analyse_till(spark: SparkSession, args: Namespace) -> None:
    """Prepare a till export and classify its dishes using estimated costs."""
    till_export.analyse_till_export(
        spark, args.input, args.output, args.settings
    ).show()


def _prepare_external_sales(spark: SparkSession, args: Namespace) -> None:
    """Convert a folder of sales files from external systems into sales and menu files."""
    EXTERNAL_FILE_POLICIES[args.policy](spark, args.input, args.output, args.settings)


def _update_menu(spark: SparkSession, args: Namespace) -> int:
    """Merge a batch of changes into the stored menu; the first run also requires the initial menu."""
    inputs = _load_inputs(spark, args)
    menu_store = MenuStore(spark, args.output, args.settings)
    if args.menu:
        menu_store.start_from(_menu(inputs))
    return _submit_delivery(inputs, args, args.changes, menu_store)


def _update_totals(spark: SparkSession, args: Namespace) -> int:
    """Merge a batch of sales into the stored monthly item totals."""
    inputs = _load_inputs(spark, args)
    return _submit_delivery(
        inputs,
        args,
        args.sales,
        MonthlyItemTotals(spark, args.output, _menu(inputs), args.settings),
    )


def _stream_feed(spark: SparkSession, args: Namespace) -> int:
    """Stream till lines from a feed folder, resuming from the last run, and report any unprocessed files."""
    inputs = _load_inputs(spark, args)
    job = FEED_JOBS[args.job](spark, args.output, _menu(inputs), args.settings)
    write_input_reports(inputs, args.output, args.settings)
    return (
        UNFIT
        if follow(
            Feed(spark, args.input, job, args.files_per_batch, args.max_damaged),
            args.every,
        )
        else 0
    )


def _train_no_shows(spark: SparkSession, args: Namespace) -> None:
    """Train the no-show model and evaluate it on the most recent bookings."""
    inputs = _load_inputs(spark, args)
    no_shows.train_and_test(
        inputs["bookings"], args.test_from, args.output, **inputs.input_reports()
    )


def _score_no_shows(spark: SparkSession, args: Namespace) -> None:
    """Score new bookings with the no-show model."""
    inputs = _load_inputs(spark, args)
    _write_run_results(
        inputs,
        args,
        scored_bookings=no_shows.NoShowModel.load(spark, args.model).score(
            inputs["bookings"]
        ),
    )


def _train_labels(spark: SparkSession, args: Namespace) -> None:
    """Train the dish label model and evaluate it on held-out venues."""
    analysis = _build_analysis(spark, args)
    label_flags = build_label_flags(analysis.tables["item_labels"])
    item_labels.train_and_test(
        analysis.performance,
        label_flags,
        args.output,
        **analysis.tables.input_reports(),
    )


def _score_labels(spark: SparkSession, args: Namespace) -> None:
    """Predict label probabilities for the dishes of new venues."""
    analysis = _build_analysis(spark, args)
    scored = item_labels.LabelModel.load(spark, args.model).score(
        item_labels.build_dish_features(analysis.performance)
    )
    _write_run_results(
        analysis.tables,
        args,
        scored_dishes=scored.select(*ITEM_KEY, "label", "probability"),
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder, and show or write its result."""
    query = all_queries()[args.name]
    writes_reports = args.output and "output" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, f"{args.output}/reports")
        if writes_reports
        else query(spark, args.data)
    )
    if args.output:
        publish_run(spark, args.output, args.format, **{args.name: result})
    else:
        result.show()


_EXTRA_INPUTS = "waste staff bookings venues settings"
# Command -> (handler, required options, optional options).
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], int | None], str, str]
] = {
    "analyse": (_analyse, "menu sales output", _EXTRA_INPUTS),
    "health": (_check_health, "menu sales output", "waste venues min-score settings"),
    "publish": (_publish, "menu sales output", "waste venues publish-from settings"),
    "publish-uploads": (_publish_uploads, "input output", "publish-from settings"),
    "plan-prices": (
        _plan_prices,
        "menu sales output",
        "waste steps max-loss format settings",
    ),
    "clean": (_clean, "menu sales output", "waste venues settings"),
    "record": (_record, "menu sales output", "waste settings"),
    "compare": (_compare_runs, "earlier later output", ""),
    "sheets": (
        _write_report_sheets,
        "menu sales output",
        f"{_EXTRA_INPUTS} format site",
    ),
    "insights": (_insights, "menu sales output", _EXTRA_INPUTS),
    "briefs": (_write_briefs, "menu sales output", _EXTRA_INPUTS),
    "scan-uploads": (_scan_uploads, "input output", ""),
    "ingest-uploads": (_ingest_uploads, "input output", "files-per-batch settings"),
    "conform-uploads": (_standardise_uploads, "input output", "settings"),
    "analyse-uploads": (_analyse_uploads, "input output", "settings"),
    "audit-uploads": (_audit_uploads, "input output", "settings"),
    "gather-tills": (_combine_till_exports, "input output", "format"),
    "prepare-till": (_prepare_till, "input output", "settings"),
    "analyse-till": (_analyse_till, "input output", "settings"),
    "prepare-foreign": (_prepare_external_sales, "input output", "policy settings"),
    "update-menu": (_update_menu, "changes output", "menu delivery settings"),
    "update-totals": (_update_totals, "menu sales output", "delivery settings"),
    "follow": (
        _stream_feed,
        "job input menu output",
        "every files-per-batch max-damaged settings",
    ),
    "train-no-shows": (_train_no_shows, "bookings test-from output", "settings"),
    "score-no-shows": (_score_no_shows, "model bookings output", "format settings"),
    "train-labels": (_train_labels, "menu sales labels output", "waste settings"),
    "score-labels": (_score_labels, "model menu sales output", "waste format settings"),
    "query": (_run_query, "name data", "output format"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="menuledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in [*required.split(), *optional.split()]:
            help_text, kwargs = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}",
                help=help_text,
                required=option in required.split(),
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("menuledger").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except InputError as error:
        print(f"menuledger: {error}", file=sys.stderr)
        return BAD_INPUT
