"""Compose the operators into the analysis pipeline, from raw tables to recommendations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from menuledger.operators import (
    bookings,
    classification,
    gates,
    insights,
    loading,
    performance,
    scenarios,
    shortlists,
    staff,
    timeline,
    validation,
)
from menuledger.operators.frames import SITE_KEY, aggregate
from menuledger.operators.skew import skew_safe_join, prefilter_by_keys
from menuledger.operators.tallies import (
    COARSE_GRAINS,
    VenuePartitioning,
    tally,
    aggregate_raw_lines,
    aggregate_by_grains,
    aggregate_waste_by_name,
)
from menuledger.settings import DEFAULTS, Settings
from menuledger.sources.tables import Tables
from menuledger.workspace import run_concurrently, store

SALES_COLUMNS = (
    "line_id",
    "site_id",
    "order_id",
    "order_time",
    "item_name",
    "qty",
    "staff_id",
)
# The aggregation grains required for a full report.
REPORT_GRAINS = ("name", "day", "month", "weekday", "daypart", "staff")


class Analysis:
    """Expose each analysis step as a lazy DataFrame covering all venues.

    A step reads only the tables and columns it needs. Before requesting several results that depend on the
    same step, materialize it with :meth:`keep` to avoid rescanning the order lines for each one.
    """

    def __init__(self, tables: Tables, settings: Settings = DEFAULTS) -> None:
        self.tables = tables
        self.settings = settings
        self._tallies: dict[str, DataFrame] = {}
        self._kept: set[str] = set()

    @classmethod
    def of_folder(
        cls, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> Analysis:
        """Create an analysis from a folder containing the raw tables as ``<name>.parquet``."""
        return cls(Tables(spark, folder), settings)

    def keep(self, *steps: str, tallies: Sequence[str] = ()) -> Analysis:
        """Materialize the named steps concurrently so that downstream steps reuse the results.

        Aggregates for the grains in ``tallies`` are materialized at the same time, in one scan of the order lines.
        """

        def materialize_step(step: str, df: DataFrame) -> None:
            self._adopt(step, store(df, step))

        def materialize_aggregates() -> None:
            partitioning = None if COARSE_GRAINS.issuperset(tallies) else self.spread
            self._tallies.update(
                aggregate_by_grains(
                    self.lines, tallies, stored=True, spread=partitioning
                )
            )

        actions = [
            partial(materialize_step, step, getattr(self, step)) for step in steps
        ]
        run_concurrently(
            self.tables.spark,
            [materialize_aggregates, *actions] if tallies else actions,
        )
        return self

    def keep_tally(self, grain: str) -> DataFrame:
        """Materialize one :meth:`tally` aggregate so that downstream steps reuse the result."""
        self._tallies[grain] = store(self.tally(grain), "tallies")
        return self._tallies[grain]

    def keep_written_names(
        self, grains: Sequence[str] = ("day",), **extra_measures: str
    ) -> DataFrame:
        """Aggregate the order lines by raw item name for a health check, including any ``extra_measures``.

        The same scan materializes the aggregates for the name grain and the other ``grains``.
        """
        raw_name_counts, aggregates = aggregate_raw_lines(
            self.tables["order_lines"],
            self.settings.day_first,
            grains,
            **extra_measures,
        )
        self._tallies.update(aggregates)
        return raw_name_counts

    def with_tables(self, tables: Tables) -> Analysis:
        """Return an analysis of ``tables`` that reuses these aggregates, which must cover its venues' order lines."""
        analysis = Analysis(tables, self.settings)
        analysis._tallies = {
            grain: prefilter_by_keys(df, analysis.venues, SITE_KEY)
            for grain, df in self._tallies.items()
        }
        return analysis

    def sharing(self, *grains: str) -> Analysis:
        """Define lazy aggregates that share a single scan, for one result that needs several grains."""
        self._tallies.update(aggregate_by_grains(self.lines, grains))
        return self

    def restricted_to(self, sites: DataFrame) -> Analysis:
        """Return an analysis filtered to ``sites``, reusing any materialized results."""
        filtered = Analysis(self.tables, self.settings)
        for grain, df in self._tallies.items():
            filtered._tallies[grain] = df.join(sites, SITE_KEY, "left_semi")
        for step in {"venues", "roster", "parsed_menu", *self._kept}:
            filtered._adopt(
                step, getattr(self, step).join(sites, SITE_KEY, "left_semi")
            )
        line_counts = aggregate(self.tally("day"), SITE_KEY, row_count="sum(raw_lines)")
        filtered.lines = skew_safe_join(
            self.lines, sites, SITE_KEY, "left_semi", line_counts
        )
        filtered.parsed_waste = skew_safe_join(
            self.parsed_waste, sites, SITE_KEY, "left_semi"
        )
        filtered.bookings = skew_safe_join(self.bookings, sites, SITE_KEY, "left_semi")
        return filtered

    def _adopt(self, step: str, df: DataFrame) -> None:
        self._kept.add(step)
        setattr(self, step, df)
        if step == "items":
            # The items schema is a superset of both narrower item tables, so it can replace them.
            self.performance = self.classified = df

    # Loading

    @cached_property
    def venues(self) -> DataFrame:
        """The venues to validate and report on."""
        return self.tables["venues"]

    @cached_property
    def roster(self) -> DataFrame:
        """The raw staff roster."""
        return self.tables["staff_roster"]

    @cached_property
    def bookings(self) -> DataFrame:
        """The raw bookings."""
        return self.tables["bookings"]

    @cached_property
    def parsed_menu(self) -> DataFrame:
        """All parsed menu rows, with a drop reason for invalid ones."""
        return loading.parse_menu(self.tables["menu_rows"])

    @cached_property
    def menu(self) -> DataFrame:
        """Parsed menu items, deduplicated by venue and name."""
        return loading.build_menu_items(self.parsed_menu)

    @cached_property
    def menu_sites(self) -> DataFrame:
        """The venues with at least one valid menu item."""
        return (
            self.parsed_menu.filter("drop_reason IS NULL").select(SITE_KEY).distinct()
        )

    @cached_property
    def lines(self) -> DataFrame:
        """All parsed order lines, including those that are not valid sales."""
        return loading.parse_lines(self.tables["order_lines"], self.settings.day_first)

    @cached_property
    def sales(self) -> DataFrame:
        """The order lines with a valid timestamp and at least one unit."""
        return loading.filter_valid_sales(self.lines).select(*SALES_COLUMNS)

    @cached_property
    def line_counts(self) -> DataFrame:
        """Order line counts per venue and name, used to split hot keys in skewed joins."""
        return loading.count_lines_by_name(self.tables["order_lines"])

    @cached_property
    def spread(self) -> VenuePartitioning:
        """The venue partitioning for fine-grained aggregates. First access triggers a count of the order lines."""
        return VenuePartitioning.of(self.tables["order_lines"])

    @cached_property
    def parsed_waste(self) -> DataFrame:
        """All parsed waste records."""
        return loading.parse_waste(self.tables["waste_log"])

    @cached_property
    def waste(self) -> DataFrame:
        """The waste records that match a menu item, with their cost."""
        return loading.compute_waste_costs(self.parsed_waste, self.menu)

    def tally(self, grain: str) -> DataFrame:
        """Return the order lines aggregated to one of :data:`menuledger.operators.tallies.GRAINS`."""
        if grain not in self._tallies:
            self._tallies[grain] = tally(self.lines, grain)
        return self._tallies[grain]

    @cached_property
    def waste_tally(self) -> DataFrame:
        """Waste aggregated by venue and name."""
        return aggregate_waste_by_name(self.parsed_waste)

    # Data quality

    @cached_property
    def gates(self) -> DataFrame:
        """The results of the five quality gates for each venue."""
        return gates.evaluate_quality_gates(
            self.venues, self.parsed_menu, self.tally("name")
        )

    @cached_property
    def input_summary(self) -> DataFrame:
        """A summary of each venue's loaded data and its validation status."""
        return validation.input_summary(
            self.venues, self.menu, self.tally("name"), self.waste_tally, self.settings
        )

    @cached_property
    def input_findings(self) -> DataFrame:
        """Validation errors, warnings and notes for the loaded data."""
        findings = validation.input_findings(self.input_summary)
        return validation.with_file_findings(
            findings, self.venues, self.tables.faults, self.tables.over_long_records
        )

    @cached_property
    def quality_profile(self) -> DataFrame:
        """Row counts, missing data and suspicious prices per venue."""
        return validation.quality_profile(
            self.venues,
            self.parsed_menu,
            self.menu,
            self.tally("day"),
            self.waste_tally,
            self.roster,
            self.bookings,
        )

    @cached_property
    def reliability(self) -> DataFrame:
        """The data reliability score for each venue."""
        return validation.reliability_score(self.quality_profile)

    # Profit

    @cached_property
    def performance(self) -> DataFrame:
        """Every menu item with its units, revenue, waste and profit."""
        return performance.item_performance(
            self.menu, self.tally("name"), self.waste_tally
        )

    @cached_property
    def classified(self) -> DataFrame:
        """Item performance with each item's menu-engineering class."""
        return classification.classify(self.performance, self.settings)

    @cached_property
    def items(self) -> DataFrame:
        """Every menu item with its performance, class, benchmarks and tags."""
        return classification.with_tags(performance.with_benchmarks(self.classified))

    @cached_property
    def topline(self) -> DataFrame:
        """Topline metrics per venue."""
        return performance.build_topline_summary(self.performance, self.tally("day"))

    @cached_property
    def categories(self) -> DataFrame:
        """Totals per menu category."""
        return performance.build_category_summary(self.performance)

    @cached_property
    def reconciliation(self) -> DataFrame:
        """The reconciliation of each venue's topline against the sum of its category totals."""
        return validation.compare_totals(self.topline, self.categories)

    # Operations

    @cached_property
    def staff_totals(self) -> DataFrame:
        """Order line counts and sales totals per employee."""
        return staff.staff_totals(self.tally("staff"), self.menu, self.roster)

    @cached_property
    def staff(self) -> DataFrame:
        """Employees ranked by profit per estimated hour."""
        return staff.staff_performance(self.staff_totals, self.roster, self.settings)

    @cached_property
    def booking_days(self) -> DataFrame:
        """Bookings per day of the week."""
        return bookings.aggregate_bookings_by_weekday(self.bookings)

    @cached_property
    def dish_rates(self) -> DataFrame:
        """Each menu item's price, unit profit and waste cost."""
        return timeline.dish_rates(self.menu, self.waste_tally)

    @cached_property
    def months(self) -> DataFrame:
        """Sales totals per calendar month."""
        return timeline.sales_by_month(self.tally("month"), self.dish_rates)

    @cached_property
    def weekdays(self) -> DataFrame:
        """Sales totals per day of the week."""
        return timeline.sales_by_weekday(self.tally("weekday"), self.dish_rates)

    @cached_property
    def dayparts(self) -> DataFrame:
        """Sales totals per daypart."""
        return timeline.sales_by_daypart(self.tally("daypart"), self.dish_rates)

    @cached_property
    def peaks(self) -> DataFrame:
        """The strongest and weakest weekday and daypart, and the Friday and Saturday share of sales."""
        return timeline.trading_peaks_from_summaries(self.weekdays, self.dayparts)

    # Recommendations

    @cached_property
    def scenarios(self) -> DataFrame:
        """The results of the four standard scenarios for each venue."""
        return scenarios.scenario_suite(self.items, self.settings)

    @cached_property
    def insights(self) -> DataFrame:
        """Ranked risks and opportunities with their estimated impact."""
        return insights.rank_insights(self.items)

    @cached_property
    def scored_insights(self) -> DataFrame:
        """The insights with their venue's reliability score as confidence."""
        return insights.scored_insights(self.insights, self.reliability)

    @cached_property
    def projection(self) -> DataFrame:
        """Each venue's projected profit if it acts on its opportunities."""
        return insights.project_profit(self.insights, self.topline, self.reliability)

    @cached_property
    def opportunities(self) -> DataFrame:
        """Each venue's shortlist of opportunities."""
        return shortlists.opportunity_shortlist(
            self.items, self.booking_days, self.menu_sites
        )

    @cached_property
    def risks(self) -> DataFrame:
        """Each venue's shortlist of risks."""
        return shortlists.risk_shortlist(self.items)

    @cached_property
    def action_plan(self) -> DataFrame:
        """Each venue's recommended actions: what to protect, fix and test."""
        return shortlists.action_plan(self.opportunities, self.risks, self.scenarios)
