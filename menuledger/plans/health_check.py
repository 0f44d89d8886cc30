"""Pre-flight data quality checks on each venue's raw input."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from menuledger.functions.sql import literal, literals
from menuledger.operators import diagnostics, health
from menuledger.operators.frames import (
    SITE_KEY,
    with_columns,
    union_non_null,
    join_site_metrics,
)
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks.runs import Run
from menuledger.sources.errors import InputError
from menuledger.sources.exports import FILE_KIND_BY_TABLE, Export, read_export
from menuledger.sources.headers import REQUIRED_COLUMNS
from menuledger.sources.schemas import DEFAULT_SITE_ID, SCHEMAS
from menuledger.sources.tables import Locations, Tables, empty_table
from menuledger.workspace import run_concurrently, store

_INPUT_TABLES = ("menu_rows", "order_lines", "waste_log")
_log = logging.getLogger(__name__)


class HealthCheck:
    """Compute data quality ``findings`` for each venue's raw menu, sales and waste.

    Order lines are scanned once, on construction. The scan is skipped if ``written`` is given: the order lines
    aggregated by raw item name, from an analysis of the same tables.
    """

    def __init__(
        self,
        tables: Tables,
        settings: Settings = DEFAULTS,
        written: DataFrame | None = None,
    ) -> None:
        sites = tables["venues"].select(SITE_KEY)
        self._menu_rows = tables["menu_rows"]
        profiles = [
            diagnostics.profile_sales_names(
                self._menu_rows, tables["order_lines"], settings.day_first, written
            ),
            diagnostics.profile_waste_names(self._menu_rows, tables["waste_log"]),
            diagnostics.compute_menu_counters(sites, self._menu_rows),
        ]
        self._sold, self._wasted, menu_counters = run_concurrently(
            tables.spark, [partial(store, df, "health") for df in profiles]
        )
        counters = join_site_metrics(
            menu_counters,
            diagnostics.compute_sales_counters(sites, self._sold),
            diagnostics.compute_waste_counters(sites, self._wasted),
        )
        self._counters = store(counters, "health-counters")
        self.findings = diagnostics.run_source_checks(self._counters)
        if tables.problems is not None:
            self.findings = diagnostics.add_dropped_record_findings(
                self.findings, self._counters, tables.over_long_records
            )
        if tables.faults is not None:
            self.findings = diagnostics.apply_file_error_findings(
                self.findings, tables.faults.join(sites, SITE_KEY, "left_semi")
            )

    def verdicts(self, min_score: float = health.MIN_SCORE) -> DataFrame:
        """Return each venue's scores, pass/fail status and top recommendations."""
        return health.assess_data_health(self._counters, self.findings, min_score)

    def finding_items(self) -> DataFrame:
        """Return the item names affected by each item-level finding."""
        return diagnostics.finding_items(
            self.findings, self._counters, self._menu_rows, self._sold, self._wasted
        )


def _try_read_export(
    spark: SparkSession, location: str | None, table: str, settings: Settings
) -> Export | None:
    try:
        return (
            read_export(spark, location, table, settings)
            if location
            else Export(empty_table(spark, SCHEMAS[table]))
        )
    except InputError as error:
        _log.warning("%s", error)
        return None


def _load_inputs_leniently(
    spark: SparkSession, locations: Locations, settings: Settings
) -> Tables:
    """Load the input tables, recording a missing or unreadable input as a file error for every venue."""
    readers = [
        partial(_try_read_export, spark, getattr(locations, table), table, settings)
        for table in _INPUT_TABLES
    ]
    exports = {
        table: export
        for table, export in zip(_INPUT_TABLES, run_concurrently(spark, readers))
        if export
    }
    input_dfs = {
        table: (
            exports[table].rows
            if table in exports
            else empty_table(spark, SCHEMAS[table])
        )
        for table in _INPUT_TABLES
    }
    file_errors = union_non_null(export.faults for export in exports.values())
    if locations.venues:
        sites = read_export(spark, locations.venues, "venues").rows.select(SITE_KEY)
    else:
        inferred_sites = store(
            Tables(spark, faults=file_errors, **input_dfs)["venues"].select(SITE_KEY),
            "sites",
        )
        # With no venue list and no rows, fall back to the default site so the failure is still reported.
        sites = (
            spark.sql(f"SELECT {DEFAULT_SITE_ID}L AS site_id")
            if inferred_sites.isEmpty()
            else inferred_sites
        )
    read_errors = [
        with_columns(
            sites,
            source=literal(FILE_KIND_BY_TABLE[table]),
            file=literal(getattr(locations, table)),
            missing_columns=f"array({literals(REQUIRED_COLUMNS[FILE_KIND_BY_TABLE[table]])})",
            unreadable="TRUE",
        )
        for table in _INPUT_TABLES
        if table not in exports
    ]
    record_errors = union_non_null(export.problems for export in exports.values())
    files = union_non_null(export.files for export in exports.values())
    return Tables(
        spark,
        None,
        record_errors,
        union_non_null([file_errors, *read_errors]),
        files,
        venues=sites,
        **input_dfs,
    )


def check_health(
    spark: SparkSession,
    locations: Locations,
    output: str,
    min_score: float = health.MIN_SCORE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run data quality checks on the raw menu, sales and optional waste, and return each venue's verdict.

    Writes a run under ``output`` with all ``findings``, the affected ``finding_items``, the ``verdicts`` with their
    top recommendations, the ``input_files``, and any ``rejected_records`` and ``refused_files``. Invalid input is
    reported in the output and does not fail the job.
    """
    tables = _load_inputs_leniently(spark, locations, settings)
    check = HealthCheck(tables, settings)
    verdicts = check.verdicts(min_score)
    with Run(spark, output, settings) as run:
        run.write(
            "findings",
            with_columns(check.findings, auto_fixable=diagnostics.IS_AUTO_FIXABLE),
            "json",
        )
        run.write("verdicts", verdicts, "json")
        run.write("finding_items", check.finding_items(), "json")
        run.write_all(tables.input_reports(), "json")
        return run.read("verdicts", verdicts.schema, "json")
