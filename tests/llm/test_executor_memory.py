"""Test that a stage retains little executor memory, leaving headroom for later stages."""

import platform
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from menuledger.llm.corpus import low_footprint_settings
from menuledger.llm.tasks import _run_and_release_memory, sizes_to_offsets
from menuledger.llm.tokens import MAX_CACHED_WORD_BYTES, CachedWordEncoder
from tests.llm.support import document_table


def spelt(words):
    """Stub tokenizer that encodes each word as a single id made of its last four bytes."""
    return [word[-4:] for word in words]


def encode_words(encoder, words):
    data = np.frombuffer(b"".join(words), np.uint8)
    ids, _ = encoder.encode(
        data, sizes_to_offsets(list(map(len, words))), np.zeros(len(data) + 1, bool)
    )
    return ids.tobytes()


def resident_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        // 1024
    )


def test_word_cache_has_low_memory_overhead():
    words = [b"%08d" % i for i in range(100_000)]
    encoder = CachedWordEncoder(spelt, len(words))
    baseline_arrow_bytes = pa.total_allocated_bytes()
    encode_words(encoder, words[:1])
    tracemalloc.start()
    try:
        assert encode_words(encoder, words) == b"".join(spelt(words))
        python_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - baseline_arrow_bytes < 40 * len(
        words
    )


def test_cache_misses_only_on_new_long_or_over_capacity_words():
    cache_misses = []
    long_word = b"x" * (MAX_CACHED_WORD_BYTES + 1)
    encoder = CachedWordEncoder(
        lambda words: cache_misses.extend(words) or spelt(words), capacity=3
    )
    for words, expected in [
        ([b"soup", long_word, b"soup", b"bread"], [b"soup", long_word, b"bread"]),
        ([b"wine", b"bread", b"salad", b"soup"], [b"wine", b"salad"]),
        ([b"salad", b"wine", long_word, b"soup"], [b"salad", long_word]),
        ([b"bread"], []),
    ]:
        cache_misses.clear()
        assert (
            encode_words(encoder, words) == b"".join(spelt(words))
            and cache_misses == expected
        )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="only the GNU C library can be asked to trim its heap",
)
def test_worker_releases_freed_memory_after_task():
    retained_arrays = []

    def task(batches):
        arrays = [np.ones(1 << 15, np.uint8) for _ in range(4000)]
        # Simulate a cache: a few arrays outlive the task and pin the top of the heap above the freed ones.
        retained_arrays.extend(arrays[49::50])
        yield resident_mb()

    (peak_mb,) = _run_and_release_memory(task, iter([]))
    assert peak_mb - resident_mb() > 80


def test_low_footprint_settings_limit_scan_batch_size(spark, tmp_path):
    pq.write_table(
        document_table((doc_id, f"text {doc_id}") for doc_id in range(4000)),
        tmp_path / "documents.parquet",
    )
    with low_footprint_settings(spark):
        texts_df = spark.read.parquet(str(tmp_path / "documents.parquet")).select(
            "text"
        )
        assert len(texts_df.collect()) == 4000
    columnar_to_row = texts_df._jdf.queryExecution().executedPlan().child()
    assert 4000 / columnar_to_row.metrics().apply("numInputBatches").value() < 500
