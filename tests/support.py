"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import contextlib
import csv
import io
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from menuledger import Analysis, Settings, Tables, storage
from menuledger.queries.sql import build_query_sql
from menuledger.sinks.runs import latest_run_folder
from menuledger.sources.schemas import SCHEMAS

Rows = Sequence[Mapping[str, Any]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}
_REQUIRED_COLUMN_DEFAULTS = {
    "site_id": 1,
    "venue_name": "Test Kitchen",
    "received_at": datetime(2024, 3, 1),
    "file_name": "upload.csv",
}


def build_test_session(checkpoint_dir: Path) -> SparkSession:
    """Build a local SparkSession. Its time zone observes daylight saving, which must not affect any result."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


def build_large_data_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Build a session that mimics large-data plans by disabling auto-broadcast joins and AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return session


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build a raw table from partial rows. IDs start at 1, other required columns get defaults, the rest are null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    return pa.Table.from_pylist(
        [
            {**_REQUIRED_COLUMN_DEFAULTS, schema.names[0]: row_id, **row}
            for row_id, row in enumerate(rows, 1)
        ],
        schema,
    )


def make_df(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write every raw table as Parquet and return the folder path. Tables that are not given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def raw_rows(folder: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_analysis(
    spark: SparkSession, settings: Settings | None = None, **tables: Rows
) -> Analysis:
    dfs = {
        name: make_df(spark, name, rows)
        for name, rows in {"menu_rows": [], "order_lines": [], **tables}.items()
    }
    return Analysis(Tables(spark, **dfs), settings or Settings())


def menu_row(
    name: str | None,
    price: Any = 10,
    cost: Any = 4,
    category: str | None = "Mains",
    **overrides: Any,
) -> dict[str, Any]:
    price, cost = (None if amount is None else str(amount) for amount in (price, cost))
    return {
        "item_name": name,
        "sell_price": price,
        "cost_per_unit": cost,
        "category": category,
        **overrides,
    }


def sale_row(
    name: str | None,
    qty: Any = 1,
    at: str | None = "2024-03-01 12:00:00",
    **overrides: Any,
) -> dict[str, Any]:
    return {
        "item_name": name,
        "qty": None if qty is None else str(qty),
        "order_datetime": at,
        **overrides,
    }


def waste_row(name: str | None, qty: Any, **overrides: Any) -> dict[str, Any]:
    return {
        "item_name": name,
        "waste_qty": None if qty is None else str(qty),
        **overrides,
    }


def collect_rows(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, value: str | None = None) -> dict[Any, Any]:
    """Collect a dict that maps the unique `key` column to each row, or to its `value` column if given."""
    rows = collect_rows(df)
    by_key = {row[key]: row if value is None else row[value] for row in rows}
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def query_duckdb_rows(folder: str, query: str) -> list[dict[str, Any]]:
    """Run a query in DuckDB over the folder's tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(build_query_sql(query))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _is_inexact(value: Any) -> bool:
    return isinstance(value, (float, Decimal, Fraction))


def assert_same_rows(
    actual: Iterable[Mapping[str, Any]], expected: Iterable[Mapping[str, Any]]
) -> None:
    """Assert that the rows match in any order, comparing fractional numbers to nine significant digits."""

    def sort_rows(rows: Iterable[Mapping[str, Any]]) -> list[Mapping[str, Any]]:
        def sort_key(row: Mapping[str, Any]) -> tuple:
            exact_values = [
                repr(row[name]) for name in sorted(row) if name not in inexact_columns
            ]
            return exact_values, [
                (row[name] is None, float(row[name] or 0)) for name in inexact_columns
            ]

        return sorted(rows, key=sort_key)

    actual, expected = list(actual), list(expected)
    inexact_columns = sorted(
        {
            name
            for row in actual + expected
            for name, value in row.items()
            if _is_inexact(value)
        }
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row.keys() == expected_row.keys()
        for name, value in actual_row.items():
            use_tolerance = name in inexact_columns and None not in (
                value,
                expected_row[name],
            )
            matches = (
                math.isclose(value, expected_row[name], rel_tol=1e-9, abs_tol=1e-8)
                if use_tolerance
                else value == expected_row[name]
            )
            assert matches, f"{name} differs:\n{dict(actual_row)}\n{dict(expected_row)}"


def latest_run_dir(spark: SparkSession, output_dir: Path) -> Path:
    """Return the directory of a job's latest completed run."""
    return Path(latest_run_folder(spark, str(output_dir)))


def read_csv_output(folder: Path | str) -> list[dict[str, str]]:
    """Read the records of all CSV part files under a folder, in file path order."""
    rows = []
    for path in sorted(Path(folder).rglob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows.extend(csv.DictReader(file))
    return rows


def read_json_output(folder: Path | str) -> list[dict[str, Any]]:
    """Read the records of all JSON part files under a folder."""
    return [
        json.loads(line)
        for path in sorted(Path(folder).rglob("part-*.json"))
        for line in path.read_bytes().splitlines()
    ]


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def crash_before_commit(monkeypatch, path_suffix):
    """Make the job raise SimulatedCrash just before publishing a commit whose path ends with `path_suffix`."""
    original_publish = storage.publish_text

    def publish_or_crash(spark, text, staging_path, target_path):
        if target_path.endswith(path_suffix):
            raise SimulatedCrash
        original_publish(spark, text, staging_path, target_path)

    monkeypatch.setattr(storage, "publish_text", publish_or_crash)
