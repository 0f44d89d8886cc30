"""Test that map_shards passes every row of a shard to its function, in batches of bounded size."""

import pyarrow as pa

from menuledger.llm.shards import map_shards
from tests.llm.support import get_executed_plan, collect_sorted_tuples


def test_shards_are_partitioned_round_robin_with_one_shuffle(cluster):
    def take_first_row(batches, _):
        return next(batches).select(["shard"]).slice(0, 1).to_batches()

    first_rows_df = map_shards(
        cluster.range(60).selectExpr("id % 6 AS shard"),
        take_first_row,
        "shard int",
        readings=2,
    )
    assert collect_sorted_tuples(
        first_rows_df.selectExpr("shard", "spark_partition_id()")
    ) == [(shard, shard % 3) for shard in range(6)]
    assert get_executed_plan(first_rows_df).count("Exchange") == 1


def test_skewed_shard_is_read_twice_in_bounded_batches(small_bundles):
    def summarize_batches(*passes):
        for pass_index, batches in enumerate(passes):
            for batch in batches:
                stats = (
                    [batch["shard"][0].as_py()],
                    [pass_index],
                    [len(batch)],
                    [sum(batch["id"].to_pylist())],
                )
                yield pa.record_batch(
                    list(stats), ["shard", "reading", "n_rows", "id_sum"]
                )

    skewed_df = small_bundles.range(1000).selectExpr(
        "id", "IF(id < 997, 0, 3) AS shard"
    )
    stats_df = map_shards(
        skewed_df,
        summarize_batches,
        "shard long, reading long, n_rows long, id_sum long",
        readings=2,
    )
    assert stats_df.selectExpr("max(n_rows)").first()[0] < 30
    assert collect_sorted_tuples(
        stats_df.groupBy("shard", "reading").sum("n_rows", "id_sum")
    ) == [
        (shard, pass_index, len(ids), sum(ids))
        for shard, ids in ((0, range(997)), (3, range(997, 1000)))
        for pass_index in (0, 1)
    ]
