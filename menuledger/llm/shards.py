"""Process a sharded n-gram table one shard at a time, in bounded memory.

A shard has a bounded number of distinct n-grams, but a frequent n-gram arrives from every block of the corpus. Tasks
therefore never load a whole shard. Rows are streamed in chunks from Spark's sorter, which spills to disk as needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from menuledger.llm.packed import run_offsets
from menuledger.llm.tasks import Batches, map_batches

TableChunks = Iterator[pa.Table]

BUNDLE_BYTES = 16 << 20


def group_sorted_batches(
    batches: Batches, column: str
) -> Iterator[tuple[int, Batches]]:
    """Group batches sorted by ``column`` into ``(value, batches)`` pairs.

    Advancing to the next group invalidates the previous group's iterator.
    """
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(run_offsets(batch[column].to_numpy()).tolist())
    )
    return groupby(runs, lambda run: run[column][0].as_py())


def _iter_next_pass(
    readings: Iterator[tuple[int, Batches]], bundle_bytes: int
) -> TableChunks:
    buffer, buffered_bytes = [], 0
    for batch in next(readings)[1]:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= bundle_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _apply_per_shard(
    batches: Batches,
    function: Callable[..., Batches],
    n_readings: int,
    bundle_bytes: int,
) -> Batches:
    for _, shard_batches in group_sorted_batches(batches, "shard"):
        passes = group_sorted_batches(shard_batches, "reading")
        yield from function(
            *(_iter_next_pass(passes, bundle_bytes) for _ in range(n_readings))
        )


def map_shards(
    df: DataFrame, function: Callable[..., Batches], schema: str, readings: int = 1
) -> DataFrame:
    """Apply ``function`` to each ``shard``, making ``readings`` passes over its rows.

    The function receives one iterator of table chunks per pass and must consume the iterators in order.

    Rows are shuffled only once. Shards are numbered from 0 and assigned to partitions round-robin, because hash
    partitioning so few keys would cause skew, giving some tasks twice their share.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.withColumn("shard", df["shard"].cast("int")).repartitionById(
        n_partitions, "shard"
    )
    replicated_df = partitioned_df.selectExpr(
        "*", f"explode(sequence(1, {readings})) AS reading"
    )
    process_shards = partial(
        _apply_per_shard,
        function=function,
        n_readings=readings,
        bundle_bytes=BUNDLE_BYTES,
    )
    return map_batches(
        replicated_df.sortWithinPartitions("shard", "reading"), process_shards, schema
    )
