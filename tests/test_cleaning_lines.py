"""Test that cleaning shuffles only the order lines that may be duplicated or misspelt."""

from menuledger.operators import cleaning
from menuledger.sources.schemas import SCHEMAS


def test_lines_without_duplicates_or_suggestions_skip_deduplication(
    cluster, monkeypatch
):
    def make_line(line_id, item_name="Pie"):
        return line_id, 1, 1, "2024-01-01 12:00:00", item_name, "1", None, None

    rows = [
        *map(make_line, range(500)),
        make_line(1),
        make_line(2, "Soup"),
        make_line(None),
        make_line(None),
        make_line(600, "Pye"),
    ]
    suggestions_df = cluster.createDataFrame(
        [(1, "Pye", "Pie")], "site_id long, item_name string, suggested_item string"
    )
    dedup_input_counts = []
    original_distinct = cleaning._distinct
    monkeypatch.setattr(
        cleaning,
        "_distinct",
        lambda df: dedup_input_counts.append(df.count()) or original_distinct(df),
    )
    annotated_rows = cleaning.annotate_sales(
        cluster.createDataFrame(rows, SCHEMAS["order_lines"]), suggestions_df
    ).collect()
    assert len(annotated_rows) == 503
    assert {row.line_id: row.copies for row in annotated_rows if row.copies > 1} == {
        1: 2,
        None: 2,
    }
    assert {row.line_id: row.new_name for row in annotated_rows if row.new_name} == {
        600: "Pie"
    }
    assert dedup_input_counts == [6]
