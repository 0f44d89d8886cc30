"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop FileSystem API, so they support any location that Spark can read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def _get_file_index(scan_df: DataFrame):
    """Return the JVM ``FileIndex`` of an untransformed file scan."""
    return scan_df._jdf.queryExecution().analyzed().relation().location()


def count_files(scan_df: DataFrame) -> int:
    """Count the files in an untransformed file scan, including empty files."""
    return _get_file_index(scan_df).allFiles().size()


def has_empty_files(scan_df: DataFrame) -> bool:
    """Return whether an untransformed, unpartitioned scan includes empty files, which Spark lists but skips."""
    no_filters = scan_df.sparkSession._jvm.PythonUtils.toSeq([])
    return _get_file_index(scan_df).listFiles(
        no_filters, no_filters
    ).head().files().size() < count_files(scan_df)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_text(spark: SparkSession, text: str, draft: str, location: str) -> None:
    """Write a small file atomically by staging it at ``draft`` and renaming it to ``location``."""
    write_bytes(spark, draft, text.encode("utf-8"))
    file_system, staging_path = _get_filesystem_and_path(spark, draft)
    _, target_path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        staging_path, target_path
    ):
        raise FileExistsError(f"{location} was written by another job")


def make_temporary_folder(spark: SparkSession, location: str) -> Callable[[], None]:
    """Create a new directory that is deleted on application exit, and return a callback that deletes it earlier."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)

    def cleanup() -> None:
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

    return cleanup


@contextmanager
def passing_folder(spark: SparkSession, location: str) -> Iterator[str]:
    """Create a new temporary directory and delete it when the context exits."""
    cleanup = make_temporary_folder(spark, location)
    try:
        yield location
    finally:
        cleanup()
