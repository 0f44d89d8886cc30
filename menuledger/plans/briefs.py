"""Generate one Markdown brief per venue with all the metrics a consultant needs to write the report.

Each section is a DataFrame of Markdown lines. Lines are collected per venue only in the final step, when their number
is small: one per employee and month, plus a few hundred more, because item lists are limited to the top ten.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from menuledger.functions.numbers import format_amount, format_percent
from menuledger.functions.sql import literal, collect_ordered_list
from menuledger.functions.text import collapse_line_breaks
from menuledger.operators import rankings
from menuledger.operators.classification import MENU_CLASSES
from menuledger.operators.frames import (
    SITE_KEY,
    aggregate,
    union_all,
    join_site_metrics,
)
from menuledger.operators.insights import build_waste_strategy
from menuledger.plans.analysis import REPORT_GRAINS, Analysis
from menuledger.plans.data_notes import build_data_notes
from menuledger.sinks.runs import Run
from menuledger.workspace import min_shuffle_partitions, store

EMPTY_SECTION_TEXT = "Nothing to report."

_ITEM_CELLS = {
    "Dish": "item_name",
    "Section": "category",
    "Units": "units_sold",
    "Revenue": format_amount("revenue"),
    "Gross profit": format_amount("gross_profit"),
    "Waste": format_amount("waste_cost"),
    "Profit after waste": format_amount("gp_after_waste"),
    "Margin after waste": format_percent("gp_pct_after_waste"),
}
_PERIOD_CELLS = {
    "Revenue": format_amount("revenue"),
    "Profit after waste": format_amount("gp_after_waste"),
    "Lines": "line_count",
}
_INSIGHT_CELLS = {
    "Insight": "label",
    "Finding": "summary",
    "Low": format_amount("impact_low"),
    "High": format_amount("impact_high"),
    "Strength": "strength",
    "Urgency": "urgency",
}


@dataclass(frozen=True)
class _SectionGroup:
    """Consecutive sections with the same columns. ``which`` is a SQL expression for a row's 0-based section index."""

    titles: tuple[str, ...]
    rows: DataFrame
    position: str
    cells: Mapping[str, str]
    which: str = "0"


def _escape_markdown(expr: str) -> str:
    """Return a SQL expression that escapes ``expr`` for use in Markdown that may be rendered as HTML."""
    return rf"regexp_replace({collapse_line_breaks(f'CAST({expr} AS string)')}, r'([\\|<>\[\]`*])', r'\\$1')"


def _topline_sections(analysis: Analysis) -> list[_SectionGroup]:
    topline_cells = {
        "Revenue": format_amount("total_revenue"),
        "Gross profit": format_amount("total_gp"),
        "Waste": format_amount("total_waste_cost"),
        "Profit after waste": format_amount("total_gp_after_waste"),
        "Margin": format_percent("avg_gp_pct"),
        "Margin after waste": format_percent("avg_gp_pct_after_waste"),
        "Units": "total_units_sold",
        "Days": "days_of_data",
    }
    category_cells = {
        "Section": "category",
        "Units": "units_sold",
        "Revenue": format_amount("total_revenue"),
        "Waste": format_amount("total_waste"),
        "Profit after waste": format_amount("total_gp_after_waste"),
        "Margin after waste": format_percent("gp_pct_after_waste"),
    }
    return [
        _SectionGroup(("Topline",), analysis.topline, "0", topline_cells),
        _SectionGroup(
            ("Limits of the data",),
            build_data_notes(analysis),
            "position",
            {"Note": "note"},
        ),
        _SectionGroup(
            ("Menu sections",), analysis.categories, "-total_revenue", category_cells
        ),
    ]


def _dish_sections(analysis: Analysis) -> list[_SectionGroup]:
    class_index = f"array_position(array{MENU_CLASSES}, menu_class) - 1"
    class_titles = tuple(f"{name}s" for name in MENU_CLASSES)
    return [
        _SectionGroup(
            ("Most profitable dishes",),
            rankings.get_top_profit_items(analysis.items),
            "ordinal",
            _ITEM_CELLS,
        ),
        _SectionGroup(
            class_titles,
            rankings.get_top_items_per_class(analysis.items),
            "ordinal",
            _ITEM_CELLS,
            class_index,
        ),
        _SectionGroup(
            ("Dearest waste",),
            rankings.get_top_waste_items(analysis.items),
            "ordinal",
            _ITEM_CELLS,
        ),
    ]


def _operations_sections(analysis: Analysis) -> list[_SectionGroup]:
    staff_cells = {
        "Employee": "coalesce(staff_name, concat('No. ', staff_id))",
        "Role": "staff_role",
        "Lines": "orders_handled",
        "Revenue per hour": format_amount("revenue_per_hour"),
        "Profit per hour": format_amount("gp_per_hour"),
    }
    booking_cells = {
        "Day": "day_of_week",
        "Bookings": "booking_count",
        "Covers": "total_covers",
        "Lost": format_percent("no_show_rate_pct / 100"),
    }
    peak_cells = {
        "Strongest day": "strongest_day",
        "Weakest day": "weakest_day",
        "Strongest part of the day": "strongest_daypart",
        "Weakest part of the day": "weakest_daypart",
        "Friday and Saturday": format_percent("fri_sat_share"),
    }
    return [
        _SectionGroup(("Peaks",), analysis.peaks, "0", peak_cells),
        _SectionGroup(
            ("Months",),
            analysis.months,
            "replace(year_month, '-')",
            {"Month": "year_month", **_PERIOD_CELLS},
        ),
        _SectionGroup(
            ("Days of the week",),
            analysis.weekdays,
            "day_no",
            {"Day": "day_of_week", **_PERIOD_CELLS},
        ),
        _SectionGroup(
            ("Parts of the day",),
            analysis.dayparts,
            "-revenue",
            {"Part": "daypart", **_PERIOD_CELLS},
        ),
        _SectionGroup(("Staff",), analysis.staff, "ordinal", staff_cells),
        _SectionGroup(("Bookings",), analysis.booking_days, "day_no", booking_cells),
    ]


def _advice_sections(analysis: Analysis) -> list[_SectionGroup]:
    scenario_cells = {
        "Scenario": "scenario",
        "Change in revenue": format_amount("delta_revenue"),
        "Change in profit": format_amount("delta_gp_after_waste"),
        "Direction": "direction",
    }
    projection_cells = {
        name.title(): format_amount(f"{name}_gp")
        for name in ("baseline", "conservative", "target", "optimistic")
    }
    waste_cells = {
        "Risks": "waste_risks",
        "Opportunities": "waste_opportunities",
        "Possible saving": format_amount("potential_saving"),
    }
    top_insights = analysis.insights.filter(f"ordinal <= {rankings.DEFAULT_TOP_K}")
    plan_cells = {
        "Step": "ordinal",
        "Aim": "section",
        "Subject": "subject",
        "Why": "replace(rule_name, '_', ' ')",
    }
    return [
        _SectionGroup(("Scenarios",), analysis.scenarios, "0", scenario_cells),
        _SectionGroup(
            ("Largest opportunities", "Gravest risks"),
            top_insights,
            "ordinal",
            _INSIGHT_CELLS,
            "IF(kind = 'risk', 1, 0)",
        ),
        _SectionGroup(("Profit outlook",), analysis.projection, "0", projection_cells),
        _SectionGroup(
            ("Waste strategy",),
            build_waste_strategy(analysis.insights, analysis.topline),
            "0",
            waste_cells,
        ),
        _SectionGroup(
            ("Moves to consider",),
            analysis.opportunities,
            "ordinal",
            {"Move": "message"},
        ),
        _SectionGroup(("Worries",), analysis.risks, "ordinal", {"Worry": "message"}),
        _SectionGroup(("Action plan",), analysis.action_plan, "ordinal", plan_cells),
    ]


def _render_sections(groups: list[_SectionGroup]) -> DataFrame:
    """Render all sections into a single Markdown ``body`` per venue."""
    line_dfs, section_exprs = [], []
    for group in groups:
        cells = ", ".join(
            f"coalesce({_escape_markdown(cell)}, '')" for cell in group.cells.values()
        )
        line_dfs.append(
            group.rows.selectExpr(
                "site_id",
                f"{len(section_exprs)} + {group.which} AS section_no",
                f"CAST({group.position} AS double) AS line_position",
                f"concat('| ', concat_ws(' | ', {cells}), ' |') AS line",
            )
        )
        header = literal(
            f"| {' | '.join(group.cells)} |\n|{' --- |' * len(group.cells)}\n"
        )
        for title in group.titles:
            rows_expr = f"nullif(array_join(filter(lines, entry -> entry.section_no = {len(section_exprs)}).line, '\n'), '')"
            section_exprs.append(
                f"concat('## {title}\n\n', coalesce(concat({header}, {rows_expr}), '{EMPTY_SECTION_TEXT}'))"
            )
    lines_by_venue = aggregate(
        union_all(line_dfs),
        SITE_KEY,
        lines=collect_ordered_list("struct(section_no, line)", "line_position"),
    )
    return lines_by_venue.selectExpr(
        "site_id", f"concat_ws('\n\n', {', '.join(section_exprs)}) AS body"
    )


def build_briefs(analysis: Analysis) -> DataFrame:
    """Build the Markdown ``brief`` for every venue that has a menu."""
    settings = analysis.settings
    periods = aggregate(
        analysis.tally("day"),
        SITE_KEY,
        period="concat(min(sale_date), ' to ', max(sale_date))",
    )
    bodies = _render_sections(
        [
            *_topline_sections(analysis),
            *_dish_sections(analysis),
            *_operations_sections(analysis),
            *_advice_sections(analysis),
        ]
    )
    heading_exprs = [
        f"concat('# ', {_escape_markdown('venue_name')}, '\n')",
        f"concat('- Period: ', coalesce({literal(settings.period_label)}, period, 'no sales'))",
        f"concat('- Amounts in: ', {_escape_markdown(f'coalesce(currency, {literal(settings.default_currency)})')})",
        "concat('- Reliability of the data: ', score, ' of 100 (', reliability_level, ')')",
        literal(f"- Price elasticity assumed: {settings.elasticity}\n"),
    ]
    venues = join_site_metrics(
        analysis.venues.join(analysis.topline, SITE_KEY, "left_semi"),
        bodies,
        analysis.reliability,
        periods,
    )
    return venues.selectExpr(
        "site_id",
        "venue_name",
        f"concat_ws('\n', {', '.join(heading_exprs)}, body) AS brief",
    )


def export_briefs(analysis: Analysis, output: str) -> DataFrame:
    """Write the briefs as text, one folder per venue, in a run under ``output``, and return them."""
    with min_shuffle_partitions(analysis.tables.spark, analysis.spread.tasks):
        analysis.keep("menu", "waste_tally", "booking_days", tallies=REPORT_GRAINS)
        analysis.keep(
            "items", "quality_profile", "months", "weekdays", "dayparts", "staff"
        )
        analysis.keep("topline", "insights", "scenarios", "opportunities", "risks")
        briefs = store(build_briefs(analysis), "briefs")
    with Run(analysis.tables.spark, output, analysis.settings) as run:
        run.write_all(analysis.tables.input_reports(), "json")
        run.write_per_venue("briefs", briefs, "text", columns=["brief"])
    return briefs
