"""Export each venue's risks, opportunities and headline metrics as one nested JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuledger.functions.sql import collect_ordered_list
from menuledger.operators.frames import SITE_KEY, aggregate, format_report
from menuledger.plans.analysis import Analysis
from menuledger.plans.data_notes import build_data_notes
from menuledger.sinks.runs import Run

INSIGHT_FIELDS = (
    "insight_id",
    "item_name",
    "issue",
    "summary",
    "impact_low",
    "impact_high",
    "strength",
    "confidence",
    "urgency",
    "tags",
)
INSIGHT_LISTS = {"opportunities": "opportunity", "risks": "risk"}


def build_insight_graphs(analysis: Analysis) -> DataFrame:
    """Build one row per venue that has a menu, with a ``meta`` struct and ranked ``opportunities`` and ``risks``."""
    insight_struct = f"struct({', '.join(INSIGHT_FIELDS)})"
    insight_lists = aggregate(
        format_report(analysis.scored_insights),
        SITE_KEY,
        **{
            f"listed_{name}": collect_ordered_list(
                insight_struct, "ordinal", f"kind = '{kind}'"
            )
            for name, kind in INSIGHT_LISTS.items()
        },
    )
    projection = format_report(analysis.projection)
    venues = (
        analysis.venues.select("site_id", "venue_name")
        .join(projection, SITE_KEY)
        .join(analysis.reliability, SITE_KEY)
    )
    return venues.join(insight_lists, SITE_KEY, "left").selectExpr(
        "site_id",
        f"struct(venue_name, {', '.join(projection.columns)}, reliability_level, reasons) AS meta",
        *[f"coalesce(listed_{name}, array()) AS {name}" for name in INSIGHT_LISTS],
    )


def export_insight_graphs(analysis: Analysis, output: str) -> DataFrame:
    """Write ``documents`` (one JSON line per venue) and ``reliability_notes`` (text) to a run under ``output``.

    Returns each raw ``document`` as read back from its file, along with the parsed ``graph`` struct.
    """
    settings = analysis.settings
    analysis.keep(tallies=("name", "day")).keep(
        "insights", "quality_profile", "topline"
    )
    graphs = build_insight_graphs(analysis)
    notes = build_data_notes(analysis)
    with Run(analysis.tables.spark, output, settings) as run:
        run.write_all(analysis.tables.input_reports(), "json")
        # meta already identifies the venue; the top-level site_id is only needed to partition the output.
        run.write_for_venues(
            "documents",
            graphs if settings.folder_per_venue else graphs.drop("site_id"),
            "json",
        )
        run.write(
            "reliability_notes",
            notes.selectExpr("concat('site ', site_id, ': ', note)"),
            "text",
        )
        documents = run.read("documents", "document string", "text")
    graph = F.from_json("document", graphs.drop("site_id").schema, {"mode": "FAILFAST"})
    return documents.select("document", graph.alias("graph")).selectExpr(
        "graph.meta.site_id", "document", "graph"
    )
