"""Spark session utilities and the shared directory for intermediate tables."""

from __future__ import annotations

import functools
import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from menuledger import storage

T = TypeVar("T")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 6
# Used for large intermediate tables that have one row per input line.
HIGH_COMPRESSION_CODEC = "zstd"
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A job compiles several hundred generated classes, and a feed job reuses the same ones in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_PACKAGE_DIR = Path(__file__).parent


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(name: str = "menuledger") -> SparkSession:
    """Build a session for the CLI. Master, memory and cluster shuffle partitions come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(name).config(map=SESSION_DEFAULTS).getOrCreate()
    )
    if _is_local(spark) and not spark.sparkContext.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


@functools.cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="menuledger-")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory accessible to all executors. It must be configured unless the session is local."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can read and write"
        )
    return _create_local_temp_dir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/menuledger/{purpose}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in the shared directory. It is deleted on application exit."""
    folder = new_shared_path(spark, purpose)
    storage.make_temporary_folder(spark, folder)
    return folder


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was submitted with ``--py-files`` or already added."""
    archive_name = f"{_PACKAGE_DIR.name}.zip"
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(f"/{archive_name}") for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
    archive_path = f"{create_temp_dir(spark, 'code')}/{archive_name}"
    storage.write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, archive_path))


def _written(
    frame: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    frame.write.partitionBy(*partition_by).parquet(f"{folder}/rows", compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


def store(
    frame: DataFrame,
    purpose: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Materialize a DataFrame as a Parquet table in the shared directory and read it back.

    Use this when several downstream steps read one result. The table survives executor loss, truncates the lineage,
    gives the planner accurate size statistics, and is deleted on application exit. ``codec`` overrides the session's
    compression codec.
    """
    return _written(
        frame, create_temp_dir(frame.sparkSession, purpose), partition_by, codec
    )


@contextmanager
def stored(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`store`, but delete the table when the context exits."""
    with storage.passing_folder(
        frame.sparkSession, new_shared_path(frame.sparkSession, purpose)
    ) as folder:
        yield _written(frame, folder)


def make_rolling_store(purpose: str) -> Callable[[DataFrame], DataFrame]:
    """Return a variant of :func:`store` for loops that deletes each table once the next one has been written."""
    cleanup_callbacks = []

    def store_next(frame: DataFrame) -> DataFrame:
        folder = new_shared_path(frame.sparkSession, purpose)
        cleanup_callbacks.append(
            storage.make_temporary_folder(frame.sparkSession, folder)
        )
        materialized_df = _written(frame, folder)
        while len(cleanup_callbacks) > 1:
            cleanup_callbacks.pop(0)()
        return materialized_df

    return store_next


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark SQL settings and restore the previous values when the context exits."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def min_shuffle_partitions(
    spark: SparkSession, at_least: int
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count to ``at_least`` if lower. AQE still coalesces small partitions."""
    conf_key = "spark.sql.shuffle.partitions"
    return session_settings(
        spark, {conf_key: str(max(int(spark.conf.get(conf_key)), at_least))}
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Partitions lost with an executor are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
