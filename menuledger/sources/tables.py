"""Raw input tables for an analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from menuledger import storage
from menuledger.operators.frames import union_non_null
from menuledger.settings import DEFAULTS, Settings
from menuledger.sources.errors import InputError
from menuledger.sources.exports import TOO_MANY_FIELDS, read_export
from menuledger.sources.schemas import SCHEMAS
from menuledger.workspace import run_concurrently

# An analysis can run without these tables.
OPTIONAL_TABLES = ("waste_log", "staff_roster", "bookings")


def table_location(folder: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a data directory using its predefined schema."""
    if not storage.exists(spark, table_location(folder, name)):
        raise InputError(f"The {name} table is required but is not in {folder}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(folder, name))


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty and prunes from joins."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in struct_type
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")


@dataclass(frozen=True)
class Locations:
    """Input paths, each a Parquet or CSV file or directory. Only the menu and sales inputs are required."""

    menu_rows: str
    order_lines: str
    waste_log: str | None = None
    staff_roster: str | None = None
    bookings: str | None = None
    venues: str | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Locations:
        """Return the table paths in a data directory, omitting optional tables that do not exist."""
        optional_paths = {
            name: table_location(folder, name) for name in (*OPTIONAL_TABLES, "venues")
        }
        existing_paths = {
            name: path
            for name, path in optional_paths.items()
            if storage.exists(spark, path)
        }
        return cls(
            table_location(folder, "menu_rows"),
            table_location(folder, "order_lines"),
            **existing_paths,
        )


class Tables:
    """Raw tables by name, taken from ``frames`` if provided and otherwise loaded lazily from ``folder``.

    A missing optional table is empty. If ``venues`` is missing, it is derived from the sites in the menu and sales.
    ``problems``, ``faults`` and ``files`` combine those of :class:`menuledger.sources.exports.Export` across inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        problems: DataFrame | None = None,
        faults: DataFrame | None = None,
        files: DataFrame | None = None,
        **frames: DataFrame,
    ) -> None:
        self.spark = spark
        self.problems = problems
        self.faults = faults
        self.files = files
        self._folder = folder
        self._frames = frames

    @classmethod
    def from_locations(
        cls, spark: SparkSession, locations: Locations, settings: Settings = DEFAULTS
    ) -> Tables:
        """Read each provided input, collecting file-level and record-level errors."""
        return cls.from_exports(spark, asdict(locations), settings)

    @classmethod
    def from_exports(
        cls,
        spark: SparkSession,
        locations: Mapping[str, str | None],
        settings: Settings = DEFAULTS,
    ) -> Tables:
        """Like :meth:`from_locations`, but accept a mapping from any raw table name to its path."""
        input_paths = {name: path for name, path in locations.items() if path}
        readers = [
            partial(read_export, spark, path, name, settings)
            for name, path in input_paths.items()
        ]
        exports = dict(zip(input_paths, run_concurrently(spark, readers)))
        problems = union_non_null(export.problems for export in exports.values())
        faults = union_non_null(export.faults for export in exports.values())
        files = union_non_null(export.files for export in exports.values())
        return cls(
            spark,
            None,
            problems,
            faults,
            files,
            **{name: export.rows for name, export in exports.items()},
        )

    @property
    def over_long_records(self) -> DataFrame | None:
        """The CSV records that were set aside for having too many fields."""
        return self.problems and self.problems.filter(f"problem = '{TOO_MANY_FIELDS}'")

    def input_reports(self) -> dict[str, DataFrame]:
        """Return the available ``files``, ``problems`` and ``faults`` reports, keyed by output table name."""
        reports = {
            "input_files": self.files,
            "rejected_records": self.problems,
            "refused_files": self.faults,
        }
        return {name: df for name, df in reports.items() if df is not None}

    def of_sites(self, site_ids: Sequence[int]) -> Tables:
        """Filter the analysis inputs to the given venues. The predicate is pushed down to the scans."""
        table_names = [field.name for field in fields(Locations)]
        frames = {
            name: self[name].filter(self[name]["site_id"].isin(*site_ids))
            for name in table_names
        }
        error_dfs = (
            df and df.filter(df["site_id"].isin(*site_ids))
            for df in (self.problems, self.faults)
        )
        return Tables(self.spark, None, *error_dfs, self.files, **frames)

    def known_before(self, cutoff_date: date) -> Tables:
        """Return the analysis inputs with only the order lines received, and waste dated, before ``cutoff_date``."""
        frames = {field.name: self[field.name] for field in fields(Locations)}
        frames["order_lines"] = frames["order_lines"].filter(
            f"received_at < TIMESTAMP_NTZ '{cutoff_date.isoformat()}'"
        )
        frames["waste_log"] = frames["waste_log"].filter(
            f"waste_date < DATE '{cutoff_date.isoformat()}'"
        )
        return Tables(
            self.spark, None, self.problems, self.faults, self.files, **frames
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._find(name)
        return self._frames[name]

    def _find(self, name: str) -> DataFrame:
        if self._folder is not None and storage.exists(
            self.spark, table_location(self._folder, name)
        ):
            return read_table(self.spark, self._folder, name)
        if name in OPTIONAL_TABLES:
            return empty_table(self.spark, SCHEMAS[name])
        if name == "venues":
            source_dfs = (self["menu_rows"], self["order_lines"], self.faults)
            sites_df = (
                union_non_null(df and df.select("site_id") for df in source_dfs)
                .distinct()
                .dropna()
            )
            venues_df = sites_df.selectExpr(
                "site_id", "concat('Venue ', site_id) AS venue_name"
            )
            return venues_df.unionByName(
                empty_table(self.spark, SCHEMAS[name]), allowMissingColumns=True
            )
        raise InputError(
            f"The {name} table is required but is not in {self._folder or 'the tables given'}"
        )
