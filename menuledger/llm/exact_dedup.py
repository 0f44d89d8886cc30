"""Exact deduplication of an append-only Parquet directory with stateful streaming. No Python runs on the executors.

Texts are duplicates if they are identical after ASCII lowercasing. One streaming query hashes each new row once and
appends it to an arrivals log. A second aggregates that log into RocksDB state that never expires. For each digest, the
state stores the canonical row's id, its locator (file and row index) and the row count, but no text. For each delivery
(one incremental run), rows with a duplicate digest are fetched by locator and compared in full, once, and the results
are persisted. On a hash collision the affected rows are grouped by full text instead, so no document is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from menuledger import storage
from menuledger.llm.corpus import (
    DOC_KEY,
    DOC_KEY_TYPE,
    TEXT,
    ascii_lower,
    select_texts,
    low_footprint_settings,
)
from menuledger.llm.selection import drop_duplicate_documents
from menuledger.operators.bloom import prune_files, filter_possible_matches
from menuledger.operators.frames import aggregate, with_columns
from menuledger.operators.skew import skew_safe_join
from menuledger.sources.discovery import location_as_glob, file_stream_reader
from menuledger.sources.tables import empty_table
from menuledger.workspace import session_settings, store, stored, create_temp_dir

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Micro-batches are large and infrequent, so executors unload their state stores between them.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_ARRIVAL_SCHEMA = (
    f"doc_key {DOC_KEY_TYPE}, locator {_LOCATOR_TYPE}, sha256 binary, delivery int"
)
_COMPARISON_SCHEMA = (
    f"delivery int, digest binary, locator {_LOCATOR_TYPE}, same boolean"
)
# Keep the row with the largest id. The locator breaks ties so that exactly one row is kept.
_CANONICAL_ROW = "max(struct(doc_key.doc_id, locator))"


def _select_with_locator(df: DataFrame) -> DataFrame:
    """Select the ``doc_key``, ``locator`` and ``text`` of each row of a Parquet scan."""
    metadata = df.metadataColumn("_metadata")
    locator = F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )
    return df.select(
        F.expr(f"{DOC_KEY} AS doc_key"),
        locator.alias("locator"),
        F.expr(f"{TEXT} AS text"),
    )


@dataclass(frozen=True)
class DuplicateIndex:
    """Incremental duplicate index, stored in ``folder``, over the append-only Parquet file or directory ``source``.

    The state is keyed by the first ``digest_bytes`` bytes of each text's SHA-256. A shorter digest shrinks the state
    but requires more full-text comparisons; the result is the same.
    """

    spark: SparkSession
    source: str
    folder: str
    digest_bytes: int = 32
    files_per_batch: int = 10_000

    @property
    def _digest(self) -> str:
        return f"substring(sha256, 1, {self.digest_bytes})"

    def catch_up(self) -> DuplicateIndex:
        """Ingest the files added since the last call, regardless of their age. Safe to retry after an interruption."""
        delivery_id = len(storage.list_child_names(self.spark, f"{self.folder}/judged"))
        reader = file_stream_reader(
            self.spark,
            self.spark.read.parquet(self.source).schema,
            self.files_per_batch,
        )
        hashed = _select_with_locator(
            reader.parquet(location_as_glob(self.spark, self.source))
        ).selectExpr(
            "doc_key",
            "locator",
            f"unhex(sha2({ascii_lower('text')}, 256)) AS sha256",
            f"{delivery_id} AS delivery",
        )
        self._drain(
            hashed.writeStream.format("parquet").option(
                "path", f"{self.folder}/arrivals"
            ),
            "hashing",
        )

        arrivals = file_stream_reader(
            self.spark, _ARRIVAL_SCHEMA, self.files_per_batch
        ).parquet(f"{self.folder}/arrivals")
        state = aggregate(
            with_columns(arrivals, digest=self._digest),
            ["digest"],
            holder=_CANONICAL_ROW,
            row_count="count(1)",
        )
        with session_settings(self.spark, _STATE_SETTINGS):
            self._drain(state.writeStream.outputMode("update").format("noop"), "state")
            self._judge(delivery_id)
        storage.write_bytes(self.spark, f"{self.folder}/judged/{delivery_id}", b"")
        return self

    def _drain(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        writer.trigger(availableNow=True).start(
            checkpointLocation=f"{self.folder}/{checkpoint_name}"
        ).awaitTermination()

    def entries(self) -> DataFrame:
        """Read each ``digest`` in the state with its canonical ``holder`` (``doc_id``, ``locator``) and ``row_count``."""
        if not any(
            name.isdigit()
            for name in storage.list_child_names(
                self.spark, f"{self.folder}/state/commits"
            )
        ):
            holder_type = f"struct<doc_id: bigint, locator: {_LOCATOR_TYPE}>"
            return empty_table(
                self.spark, f"digest binary, holder {holder_type}, row_count bigint"
            )
        state = self.spark.read.format("statestore").load(f"{self.folder}/state")
        return state.select("key.digest", "value.*").toDF(
            "digest", "holder", "row_count"
        )

    def _arrivals(self) -> DataFrame:
        return with_columns(
            self.spark.read.schema(_ARRIVAL_SCHEMA).parquet(f"{self.folder}/arrivals"),
            digest=self._digest,
        )

    def _compared(self, candidates: DataFrame) -> DataFrame:
        """Add each candidate's ``text`` and whether it is the ``same`` as that of its canonical row (``holder``).

        ``candidates`` must be materialized arrivals, excluding the canonical rows themselves.
        """
        canonical_rows = aggregate(
            candidates,
            ["digest"],
            locator="first(holder.locator)",
            row_count="count(1)",
        )
        locators = candidates.selectExpr(
            "explode(array(locator, holder.locator)) AS locator"
        )
        pruned_source = prune_files(
            self.spark.read.parquet(self.source), locators.select("locator.file")
        )
        texts = filter_possible_matches(
            _select_with_locator(pruned_source).drop("doc_key"), locators, "locator"
        )
        canonical_texts = texts.join(canonical_rows, "locator").selectExpr(
            "digest", "text AS held"
        )
        text_pairs = skew_safe_join(
            texts.join(candidates, "locator"),
            canonical_texts,
            ["digest"],
            "inner",
            canonical_rows,
        )
        return with_columns(
            text_pairs,
            same=f"text = held OR {ascii_lower('text')} = {ascii_lower('held')}",
        )

    def _judge(self, delivery_id: int) -> None:
        """Compare a delivery's digest matches with their canonical rows and persist the results.

        If the canonical row is new, one earlier row is compared as a representative of all earlier rows.
        """
        with low_footprint_settings(self.spark), stored(
            self.entries().filter("row_count > 1"), "repeated"
        ) as duplicate_groups:
            new_rows = filter_possible_matches(
                self._arrivals().filter(f"delivery = {delivery_id}"),
                duplicate_groups,
                "digest",
            )
            with stored(
                skew_safe_join(
                    new_rows, duplicate_groups, ["digest"], "inner", duplicate_groups
                ),
                "hits",
            ) as matches:
                new_canonical_rows = matches.filter("locator = holder.locator").select(
                    "digest", "holder"
                )
                earlier_rows = filter_possible_matches(
                    self._arrivals().filter(f"delivery < {delivery_id}"),
                    new_canonical_rows,
                    "digest",
                )
                representatives = aggregate(
                    earlier_rows, ["digest"], locator="min(locator)"
                ).join(new_canonical_rows, "digest")
                unverified = representatives.union(
                    matches.filter("locator <> holder.locator").select(
                        representatives.columns
                    )
                )
                with stored(unverified, "doubtful") as candidates:
                    comparisons = self._compared(candidates).selectExpr(
                        f"{delivery_id} AS delivery", "digest", "locator", "same"
                    )
                    comparisons.write.mode("append").parquet(f"{self.folder}/verdicts")

    def verdicts(self) -> DataFrame:
        """Return all full-text comparison results: ``delivery``, ``digest``, ``locator`` and the ``same`` flag."""
        return self.spark.read.schema(_COMPARISON_SCHEMA).parquet(
            f"{self.folder}/verdicts"
        )

    def _regrouped(self, arrivals: DataFrame) -> DataFrame:
        """Return the arrivals, moving rows that share their canonical row's digest but not its text to separate groups."""
        mismatches = self.verdicts().filter("NOT same")
        if mismatches.isEmpty():
            return arrivals
        candidates = store(
            arrivals.filter("locator <> holder.locator").join(
                mismatches, "digest", "left_semi"
            ),
            "suspects",
        )
        collisions = self._compared(candidates).filter("NOT same")
        columns = (
            "doc_key",
            "locator",
            "sha256",
            "digest",
            f"{ascii_lower('text')} AS normal_text",
        )
        return _resolve_hash_collisions(
            arrivals, store(collisions.selectExpr(*columns), "collisions")
        )

    def decisions(self) -> DataFrame:
        """Return ``doc_key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each ingested row.

        The source is only re-read if there are hash collisions.
        """
        with session_settings(self.spark, _STATE_SETTINGS), low_footprint_settings(
            self.spark
        ):
            duplicate_groups = store(self.entries().filter("row_count > 1"), "repeated")
            ingested = self._arrivals().drop("delivery")
            arrivals = self._regrouped(
                skew_safe_join(
                    ingested, duplicate_groups, ["digest"], "left", duplicate_groups
                )
            )
        return arrivals.selectExpr(
            "doc_key",
            "IF(holder IS NULL, doc_key.doc_id, holder.doc_id) AS keep_id",
            "coalesce(row_count, 1L) AS group_size",
            "holder IS NULL OR holder.locator = locator AS kept",
            "lower(hex(sha256)) AS text_sha256",
        )


def _resolve_hash_collisions(arrivals: DataFrame, collisions: DataFrame) -> DataFrame:
    """Remove colliding rows from their digest's group and regroup them by full text."""
    collision_counts = aggregate(collisions, ["digest"], strays="count(1)")
    non_colliding = skew_safe_join(
        arrivals.join(collisions, "locator", "left_anti"), collision_counts, ["digest"]
    )
    text_groups = aggregate(
        collisions, ["normal_text"], holder=_CANONICAL_ROW, row_count="count(1)"
    )
    regrouped = skew_safe_join(
        collisions, text_groups, ["normal_text"], "inner", text_groups
    )
    recounted = with_columns(non_colliding, row_count="row_count - coalesce(strays, 0)")
    return recounted.select(arrivals.columns).union(regrouped.select(arrivals.columns))


def _ensure_parquet_source(docs: DataFrame) -> str:
    """Return a path to stream ``docs`` from: its source if it is a plain Parquet scan, otherwise a temporary copy."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet":
        relation = plan.relation()
        root_paths = relation.location().rootPaths()
        option_keys = relation.options().keySet().mkString(",")
        if (
            root_paths.size() == 1
            and option_keys in ("", "path")
            and relation.partitionSchema().isEmpty()
        ):
            location = root_paths.head().toString()
            if docs.sparkSession.read.parquet(location).schema == docs.schema:
                return location
    location = f"{create_temp_dir(docs.sparkSession, 'documents')}/rows"
    select_texts(docs).write.parquet(location)
    return location


def _compute_dedup_decisions(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    return (
        DuplicateIndex(
            spark, _ensure_parquet_source(docs), create_temp_dir(spark, "duplicates")
        )
        .catch_up()
        .decisions()
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Build a new index and return each document's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The row with the largest id in each duplicate group is kept. Null and empty texts are treated as equal. Identical
    rows all count towards ``group_size``, and only one of them is ``kept``. A row with a null id is kept only if all
    of its duplicates also have null ids.
    """
    return _compute_dedup_decisions(docs).selectExpr(
        "doc_key.doc_id", "* EXCEPT (doc_key)"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, preserving all columns."""
    return drop_duplicate_documents(
        docs, _compute_dedup_decisions(docs).filter("group_size > 1")
    )
