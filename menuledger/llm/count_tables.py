"""Persist the n-gram counts of a training corpus as lookup tables for use with other corpora.

Each n-gram order has one Parquet file per shard, containing sorted n-gram hashes and their counts. The counts are never
shuffled or broadcast. Each task receives lookup requests sorted by shard and reads the shard files one at a time.
Lookups need no aggregation, so a shard's requests need not be co-located: a small model can serve a large corpus from
many parallel tasks, each holding one file and one batch of requests in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuledger import storage
from menuledger.llm import packed
from menuledger.llm.ngram_counts import (
    CountedCorpus,
    Part,
    CorpusTotals,
    build_count_requests,
    aggregate_shard_counts,
    token_blocks,
)
from menuledger.llm.shards import TableChunks, map_shards, group_sorted_batches
from menuledger.llm.tasks import (
    Batches,
    create_file,
    map_batches,
    sizes_to_offsets,
    open_file,
)
from menuledger.operators.frames import with_columns, union_all
from menuledger.workspace import stored

# Salt each shard's requests across at least this many tasks, since every block looks up the most frequent n-grams.
MIN_READERS = 4
_RESPONSE_SCHEMA = "shard long, block long, counts binary"


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard}.parquet"


def _write_shard(bundles: TableChunks, folder: str) -> Batches:
    first_chunk = next(bundles)
    hashes, counts, _ = aggregate_shard_counts(chain([first_chunk], bundles))
    with create_file(_shard_path(folder, first_chunk["shard"][0].as_py())) as file:
        pq.write_table(
            pa.table({"hash": hashes, "count": counts}), file, use_dictionary=["count"]
        )
    yield from first_chunk.select(["shard"]).slice(0, 1).to_batches()


def _read_shard(folder: str, shard: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted hashes and the prefix sums of their counts, from zero through the total."""
    with open_file(_shard_path(folder, shard)) as file:
        table = pq.ParquetFile(file).read(use_threads=False)
    return table["hash"].to_numpy(), sizes_to_offsets(table["count"].to_numpy())


def _look_up_counts(batches: Batches, folder: str) -> Batches:
    for shard, shard_batches in group_sorted_batches(batches, "shard"):
        shard_hashes, prefix_sums = _read_shard(folder, shard)
        for requests in shard_batches:
            data, byte_offsets = packed.flatten_bytes(requests["hashes"])
            requested_hashes = data.view(np.uint64)
            counts = (
                prefix_sums[shard_hashes.searchsorted(requested_hashes, "right")]
                - prefix_sums[shard_hashes.searchsorted(requested_hashes)]
            )
            encoded_counts = packed.encode_varints(
                counts, byte_offsets // requested_hashes.itemsize
            )
            yield requests.select(["shard", "block"]).append_column(
                "counts", encoded_counts
            )


@dataclass(frozen=True)
class CountTables:
    """Counts of n-grams up to ``order``, stored in ``folder`` as ``shards`` files per order, with the corpus totals."""

    folder: str
    order: int
    shards: int
    totals: CorpusTotals

    @classmethod
    def write(
        cls, corpus: CountedCorpus, folder: str, order: int, shard_tokens: int
    ) -> CountTables:
        """Write the counts of a corpus's training data. Empty shards are written too, so a missing file is an error."""
        spark = corpus.blocks.sparkSession
        training_blocks = corpus.blocks.filter(f"part <> {Part.UNSEEN}")
        shards = packed.choose_shard_count(spark, corpus.totals.tokens, shard_tokens)
        tables = cls(storage.qualify_path(spark, folder), order, shards, corpus.totals)
        placeholders = spark.range(shards).selectExpr(
            "id AS shard", "0L AS part", "X'' AS hashes", "X'' AS counts"
        )
        for n in range(1, order + 1):
            requests = (
                build_count_requests(training_blocks, n, shards)
                .select(placeholders.columns)
                .union(placeholders)
            )
            written_shards = map_shards(
                requests, partial(_write_shard, folder=tables._of_order(n)), "shard int"
            )
            written_shards.write.save(format="noop", mode="append")
        return tables

    @contextmanager
    def counted(self, texts: DataFrame, block_bytes: int) -> Iterator[CountedCorpus]:
        """Look up the n-gram counts for ``texts`` (``doc_id``, ``text``). The result is valid only within the context."""
        num_partitions = int(
            texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        readers_per_shard = max(math.ceil(num_partitions / self.shards), MIN_READERS)
        partition_id = F.expr(
            f"int(pmod(shard * {readers_per_shard} + pmod(xxhash64(block), {readers_per_shard}), {num_partitions}))"
        )
        with ExitStack() as stack:
            blocks = stack.enter_context(
                token_blocks(with_columns(texts, part=f"{Part.UNSEEN}"), block_bytes)
            )
            responses_by_order = []
            for n in range(1, self.order + 1):
                requests = build_count_requests(blocks, n, self.shards).select(
                    "shard", "block", "hashes"
                )
                partitioned = requests.repartitionById(
                    num_partitions, partition_id
                ).sortWithinPartitions("shard")
                responses = map_batches(
                    partitioned,
                    partial(_look_up_counts, folder=self._of_order(n)),
                    _RESPONSE_SCHEMA,
                )
                responses_by_order.append(
                    stack.enter_context(
                        stored(with_columns(responses, n=str(n)), "ngram-counts")
                    )
                )
            yield CountedCorpus(blocks, union_all(responses_by_order), self.totals)

    def _of_order(self, n: int) -> str:
        return f"{self.folder}/n={n}"
