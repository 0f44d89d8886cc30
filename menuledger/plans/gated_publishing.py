"""The production pipeline: validate venues whose data has changed, and publish the analysis of those that pass.

Each run ends in one atomic commit with every checked venue's verdict and, only if it passed, its results. Readers see
the latest verdict and latest results, so a rejected venue keeps its last good results and none is partially published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menuledger.functions.sql import case_when, first_matching_label
from menuledger.operators.fingerprints import (
    FINGERPRINT,
    compute_venue_fingerprints,
    with_row_hash,
    drop_row_ids,
)
from menuledger.operators.frames import (
    SITE_KEY,
    aggregate,
    with_columns,
    format_report,
    union_all,
    join_site_metrics,
)
from menuledger.operators.performance import ITEM_COLUMNS
from menuledger.operators.skew import (
    is_broadcastable,
    skew_safe_join,
    prefilter_by_keys,
)
from menuledger.operators.tallies import LINES_PER_TASK
from menuledger.plans.analysis import Analysis
from menuledger.plans.full_analysis import admission
from menuledger.plans.health_check import HealthCheck
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks.runs import Run
from menuledger.sinks.stored_table import Batch, StoredTable, venue_buckets
from menuledger.sources.tables import Tables
from menuledger.workspace import run_concurrently, min_shuffle_partitions, store

MIN_PUBLISHING_SCORE = 75

_INPUT_TABLES = ("menu_rows", "order_lines", "waste_log")
_MENU_AND_WASTE_TABLES = ("menu_rows", "waste_log")
_TOPLINE_COLUMNS = (
    "total_units_sold",
    "total_revenue",
    "total_gp",
    "total_waste_cost",
    "total_gp_after_waste",
    "avg_gp_pct",
    "avg_gp_pct_after_waste",
    "days_of_data",
)
_PUBLISHED_ITEM_COLUMNS = (*ITEM_COLUMNS[1:], "menu_class")
_COLUMN_TYPES = {
    **dict.fromkeys(("item_name", "category", "menu_class"), "string"),
    **dict.fromkeys(("units_sold", "total_units_sold", "days_of_data"), "bigint"),
}


def _struct_type(columns: tuple[str, ...]) -> str:
    return (
        "struct<"
        + ", ".join(f"{name}: {_COLUMN_TYPES.get(name, 'double')}" for name in columns)
        + ">"
    )


def _aggregate_with_fingerprints(
    tables: Tables, settings: Settings
) -> tuple[Analysis, DataFrame]:
    """Aggregate all order lines, and return the analysis and the raw name counts, each row with a ``fingerprint``."""
    lines = with_row_hash(tables["order_lines"])
    analysis = Analysis(Tables(tables.spark, order_lines=lines), settings)
    # The row count is not known yet. With one reducer per input partition, each merges about one map task's output.
    with min_shuffle_partitions(tables.spark, lines.rdd.getNumPartitions()):
        return analysis, analysis.keep_written_names(fingerprint=FINGERPRINT)


def _compute_fingerprints(
    tables: Tables, written: DataFrame | None = None
) -> DataFrame:
    """Return each venue's ``row_count`` and ``fingerprint`` over all inputs to its verdict, including malformed ones.

    The order lines are not scanned if ``written`` holds the raw name counts from :func:`_aggregate_with_fingerprints`.
    """
    error_dfs = (
        df.drop("file") for df in (tables.problems, tables.faults) if df is not None
    )
    table_names = _INPUT_TABLES if written is None else _MENU_AND_WASTE_TABLES
    fingerprints = compute_venue_fingerprints(
        *(drop_row_ids(tables[name]) for name in table_names), *error_dfs
    )
    if written is not None:
        partial_sums = union_all(
            [
                fingerprints,
                written.selectExpr("site_id", "raw_lines AS row_count", "fingerprint"),
            ]
        )
        fingerprints = aggregate(
            partial_sums,
            SITE_KEY,
            row_count="sum(row_count)",
            fingerprint="sum(fingerprint)",
        )
    return join_site_metrics(
        tables["venues"].select(SITE_KEY).distinct(),
        fingerprints,
        zero=["row_count", "fingerprint"],
    )


def _prefilter_inputs(tables: Tables, sites: DataFrame) -> Tables:
    """Filter the inputs to ``sites``, leaving the order lines unfiltered if filtering them would require a shuffle.

    Aggregating the extra lines is cheaper, and their aggregates match no venue or menu in later joins. Menu and waste
    are materialized so that downstream steps do not repeat the join.
    """
    venues = sites.select(SITE_KEY)
    inputs = {
        name: skew_safe_join(tables[name], venues, SITE_KEY, "left_semi", sites)
        for name in _INPUT_TABLES
    }
    inputs |= {
        name: store(inputs[name], "changed-rows") for name in _MENU_AND_WASTE_TABLES
    }
    if not is_broadcastable(venues):
        inputs["order_lines"] = tables["order_lines"]
    return Tables(
        tables.spark, None, tables.problems, tables.faults, venues=venues, **inputs
    )


class PublicationStore:
    """Published results in ``folder``. ``refusals/<run>`` lists each run's ``refused_venues`` with score and reason."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        schema = (
            "site_id bigint, verdict struct<run: int, score: double, reason: string, fingerprint: decimal(38)>,"
            f" results struct<run: int, topline: {_struct_type(_TOPLINE_COLUMNS)}, items: array<{_struct_type(_PUBLISHED_ITEM_COLUMNS)}>>"
        )
        merge_exprs = {
            name: f"max_by({name}, {name}.run)" for name in ("verdict", "results")
        }
        self.table = StoredTable(
            spark, f"{folder}/venues", schema, venue_buckets(settings), fold=merge_exprs
        )
        self._folder = folder
        self._settings = settings

    def run(
        self,
        tables: Tables,
        min_score: float = MIN_PUBLISHING_SCORE,
        number: int | None = None,
        one_pass: bool = False,
    ) -> int:
        """Validate each new or changed venue and return the run number, which defaults to the next in sequence.

        A venue is published if its data is safe to analyse, scores at least ``min_score``, and passes the quality gates
        and validation. An interrupted run is safe to retry; rerunning a completed ``number`` is a no-op.

        The order lines are scanned once to detect changes and again to aggregate the changed venues. With ``one_pass``
        they are all aggregated in one scan, which gives the same result and suits runs where most venues have changed.
        """
        number = (
            number or max((batch.number for batch in self.table.applied), default=0) + 1
        )
        if self.table.has_applied(batch := Batch("run", number)):
            return number
        previous = self.table.read().select("site_id", "verdict.fingerprint")
        base_analysis, written = (
            _aggregate_with_fingerprints(tables, self._settings)
            if one_pass
            else (Analysis(tables, self._settings), None)
        )
        changed_venues = store(
            _compute_fingerprints(tables, written).join(
                previous, previous.columns, "left_anti"
            ),
            "changed-venues",
        )
        (n_rows,) = changed_venues.selectExpr("coalesce(sum(row_count), 0)").first()
        with min_shuffle_partitions(tables.spark, -(-n_rows // LINES_PER_TASK)):
            analysis = base_analysis.with_tables(
                _prefilter_inputs(tables, changed_venues)
            )
            outcomes = store(
                self._outcomes(analysis, written, min_score).join(
                    changed_venues, SITE_KEY
                ),
                "outcomes",
            )
        with Run(
            tables.spark, f"{self._folder}/refusals/{number}", self._settings
        ) as run:
            run.write(
                "refused_venues",
                outcomes.dropna(subset="reason").select("site_id", "score", "reason"),
                "json",
            )
            run.write_all(tables.input_reports(), "json")
        updates = with_columns(
            outcomes,
            verdict=f"struct({number}, score, reason, fingerprint)",
            results=f"IF(reason IS NULL, struct({number}, topline, items), NULL)",
        )
        self.table.append(batch, updates)
        return number

    def _outcomes(
        self, analysis: Analysis, written: DataFrame | None, min_score: float
    ) -> DataFrame:
        """Return each venue's ``score``, rejection ``reason`` (if any), ``topline`` and ``items``.

        The order lines are parsed once for both the health check and the analysis, unless ``written`` already supplies
        their raw name counts. Menu items are built from the materialized menu rows.
        """
        tables = analysis.tables

        def build_health_check() -> HealthCheck:
            raw_name_counts = (
                analysis.keep_written_names()
                if written is None
                else prefilter_by_keys(written, analysis.venues, SITE_KEY)
            )
            return HealthCheck(tables, self._settings, raw_name_counts)

        def materialize_menu_and_waste() -> None:
            analysis.keep("parsed_menu", "waste_tally").keep("menu")

        check, _ = run_concurrently(
            tables.spark, [build_health_check, materialize_menu_and_waste]
        )
        venue_results = join_site_metrics(
            check.verdicts(min_score),
            admission(analysis),
            format_report(analysis.topline).selectExpr(
                "site_id", f"struct({', '.join(_TOPLINE_COLUMNS)}) AS topline"
            ),
            aggregate(
                format_report(analysis.classified),
                SITE_KEY,
                items=f"collect_list(struct({', '.join(_PUBLISHED_ITEM_COLUMNS)}))",
            ),
        )
        reason = case_when(
            [("NOT safe_to_proceed", "'unsafe_data'"), ("NOT passed", "'low_score'")],
            otherwise="reason",
        )
        return venue_results.selectExpr(
            "site_id", "score", f"{reason} AS reason", "topline", "items"
        )

    def toplines(self) -> DataFrame:
        """Return each checked venue's ``status``, ``checked_run``, ``score`` and last published topline.

        The status is 'blocked' if the venue has never passed, 'current' if it passed its last check, else 'stale'.
        """
        status = first_matching_label(
            {"blocked": "results IS NULL", "current": "results.run = verdict.run"},
            otherwise="stale",
        )
        return self.table.read().selectExpr(
            "site_id",
            f"{status} AS status",
            "verdict.run AS checked_run",
            "verdict.score",
            "verdict.reason",
            "results.run AS published_run",
            "results.topline.*",
        )

    def items(self) -> DataFrame:
        """Return the performance metrics and menu class of every published item."""
        return self.table.read().selectExpr(
            "site_id", "results.run AS published_run", "inline(results.items)"
        )
