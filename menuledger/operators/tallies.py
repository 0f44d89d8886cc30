"""Pre-aggregation of order lines before any shuffle, the first step of nearly every analysis.

However many lines a venue or dish has, each task emits a single row per grouping key. Prices are joined to
the aggregates, never to the lines.

Fine grains have nearly as many keys as a task has lines, so map-side aggregation would save little and use a lot of
memory. They use :class:`VenuePartitioning`, which repartitions the lines by venue before aggregating.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuledger.functions.sql import literals
from menuledger.functions.text import clean_name
from menuledger.functions.times import (
    calendar_date,
    day_number,
    daypart,
    has_clock_time,
    month_start,
)
from menuledger.operators.diagnostics import RAW_LINE_MEASURES, with_raw_name_and_qty
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    with_columns,
    enable_shuffle_reuse,
)
from menuledger.operators.loading import IS_SALE, parse_lines
from menuledger.operators.skew import MAX_HOT_KEYS
from menuledger.workspace import cached, store

LINES_PER_TASK = 500_000

# Grouping keys for each grain, within a venue.
GRAINS = {
    "name": ("item_name",),
    "day": ("sale_date",),
    "dish_day": ("item_name", "sale_date"),
    "month": ("item_name", "month"),
    "quarter": ("item_name", "quarter"),
    "weekday": ("item_name", "day_no"),
    "daypart": ("item_name", "daypart"),
    "weekday_daypart": ("item_name", "day_no", "daypart"),
    "staff": ("item_name", "staff_id"),
}
# The written_name grain is only available for lines that retain their raw item name.
_GROUPING_KEYS = {**GRAINS, "written_name": ("written_name",)}
# These grains have low key cardinality, so they are best aggregated map-side.
COARSE_GRAINS = frozenset({"name", "day"})
_PERIOD_EXPRS = {
    "sale_date": calendar_date("order_time"),
    "month": month_start("order_time"),
    "quarter": f"trunc({calendar_date('order_time')}, 'quarter')",
    "day_no": day_number("order_time"),
    "daypart": daypart("order_time"),
}
# Spark prunes any measures that the downstream query does not use.
_MEASURES = {
    "raw_lines": "count(1)",
    "bad_time_lines": "count_if(order_time IS NULL)",
    "line_count": f"count_if({IS_SALE})",
    "units_sold": f"sum(IF({IS_SALE}, qty, 0))",
    "first_time": "min(IF(qty > 0, order_time, NULL))",
    "last_time": "max(IF(qty > 0, order_time, NULL))",
    "has_clock_times": "bool_or(is_timed_sale)",
}
# The same measures, rolled up from a finer-grained aggregate.
_ROLLUP_MEASURES = {
    **{
        name: f"sum({name})"
        for name in ("raw_lines", "bad_time_lines", "line_count", "units_sold")
    },
    "first_time": "min(first_time)",
    "last_time": "max(last_time)",
    "has_clock_times": "bool_or(has_clock_times)",
}


class VenuePartitioning(NamedTuple):
    """The number of ``tasks`` to partition venues across, and the ``large`` venues with too many lines for one task."""

    tasks: int
    large: list[int]

    @classmethod
    def of(
        cls, order_lines: DataFrame, lines_per_task: int = LINES_PER_TASK
    ) -> VenuePartitioning:
        """Compute a partitioning with about ``lines_per_task`` lines per task. Reads only the ``site_id`` column."""
        with cached(aggregate(order_lines, SITE_KEY, row_count="count(1)")) as counts:
            total_lines, max_lines = counts.selectExpr(
                "coalesce(sum(row_count), 0)", "coalesce(max(row_count), 0)"
            ).first()
            large_sites = (
                counts.dropna()
                .filter(f"row_count > {lines_per_task}")
                .orderBy(F.desc("row_count"), *SITE_KEY)
            )
            site_ids = (
                [row.site_id for row in large_sites.take(MAX_HOT_KEYS)]
                if max_lines > lines_per_task
                else []
            )
        return cls(
            max(
                -(-total_lines // lines_per_task),
                order_lines.sparkSession.sparkContext.defaultParallelism,
            ),
            site_ids,
        )

    def folded(
        self, lines: DataFrame, agg_func: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``agg_func``, whose grouping keys must include the venue, shuffling each line at most once.

        Large venues have many lines per key, so they are aggregated map-side instead of being repartitioned.
        """
        if not self.large:
            return agg_func(lines.repartition(self.tasks, *SITE_KEY))
        is_large = f"site_id IN ({literals(self.large)})"
        small_site_lines = lines.filter(
            f"site_id IS NULL OR NOT {is_large}"
        ).repartition(self.tasks, *SITE_KEY)
        return agg_func(small_site_lines).union(agg_func(lines.filter(is_large)))


def _with_grouping_keys(lines: DataFrame, keys: Iterable[str]) -> DataFrame:
    period_exprs = {
        key: f"IF(qty > 0, {_PERIOD_EXPRS[key]}, NULL)"
        for key in keys
        if key in _PERIOD_EXPRS
    }
    return with_columns(
        lines,
        is_timed_sale=f"{IS_SALE} AND {has_clock_time('order_time')}",
        **period_exprs,
    )


def tally(lines: DataFrame, grain: str) -> DataFrame:
    """Aggregate parsed lines to one of the :data:`GRAINS`.

    Dropped lines count only in ``raw_lines`` and ``bad_time_lines``, under a null period, so a row's
    ``line_count`` may be 0.
    """
    return aggregate(
        _with_grouping_keys(lines, GRAINS[grain]),
        ["site_id", *GRAINS[grain]],
        **_MEASURES,
    )


def aggregate_by_grains(
    lines: DataFrame,
    grains: Sequence[str],
    stored: bool = False,
    spread: VenuePartitioning | None = None,
    measures: Mapping[str, str] = _MEASURES,
) -> dict[str, DataFrame]:
    """Aggregate lines to several grains in a single pass, shared within one query, or across queries if ``stored``.

    Grouping sets are implemented manually because Spark does not reuse the shuffle of its built-in ones across branches.
    """
    grain_ids_by_key = defaultdict(list)
    for grain_id, grain in enumerate(grains):
        for key in _GROUPING_KEYS[grain]:
            grain_ids_by_key[key].append(grain_id)
    key_exprs = {
        key: f"IF(grain IN ({literals(grain_ids)}), {key}, NULL)"
        for key, grain_ids in grain_ids_by_key.items()
    }

    def aggregate_grouping_sets(df: DataFrame) -> DataFrame:
        exploded = with_columns(
            _with_grouping_keys(df, key_exprs),
            grain=f"explode(array({literals(range(len(grains)))}))",
        )
        return aggregate(
            with_columns(exploded, **key_exprs),
            ["grain", "site_id", *key_exprs],
            **measures,
        )

    aggregated = (
        spread.folded(lines, aggregate_grouping_sets)
        if spread
        else aggregate_grouping_sets(lines)
    )
    all_grains = (
        store(aggregated, "tallies", partition_by=["grain"])
        if stored
        else enable_shuffle_reuse(aggregated)
    )
    return {
        grain: all_grains.filter(f"grain = {grain_id}").select(
            "site_id", *_GROUPING_KEYS[grain], *measures
        )
        for grain_id, grain in enumerate(grains)
    }


def aggregate_raw_lines(
    order_lines: DataFrame,
    day_first: bool = False,
    grains: Sequence[str] = ("day",),
    **extra_measures: str,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Aggregate lines by raw item name (for the raw data checks), by 'name' and by ``grains``, in one pass.

    Names are cleaned after aggregation, once per spelling rather than once per line. The raw name aggregate also
    includes any ``extra_measures``.
    """
    lines = parse_lines(with_raw_name_and_qty(order_lines), day_first)
    measures = _MEASURES | RAW_LINE_MEASURES | extra_measures
    aggregates = aggregate_by_grains(
        lines, ("written_name", *grains), stored=True, measures=measures
    )
    raw_name_agg = aggregates["written_name"]
    name_agg = aggregate(
        with_columns(raw_name_agg, item_name=clean_name("written_name")),
        ITEM_KEY,
        **_ROLLUP_MEASURES,
    )
    grain_aggs = {
        grain: aggregates[grain].select("site_id", *GRAINS[grain], *_MEASURES)
        for grain in grains
    }
    return raw_name_agg, {"name": name_agg, **grain_aggs}


def aggregate_waste_by_name(parsed_waste: DataFrame) -> DataFrame:
    """Return the waste record count and total quantity per venue and item name."""
    return aggregate(
        parsed_waste, ITEM_KEY, record_count="count(1)", waste_qty="sum(waste_qty)"
    )
