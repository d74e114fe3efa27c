"""How well linked rows stay together when groups are large or many."""

from collections import defaultdict

from pyspark.sql import functions as F

from ticklake.llm import sharding


def _shards_of_groups(spark, rows, large, pairs):
    """Shards of each linked group: one of ``large`` rows, named -1, and ``pairs`` of two."""
    i = F.col("id")
    group = F.when(i < large, -1).when(i < large + 2 * pairs, F.floor((i - large) / 2)).otherwise(i + rows)
    at, sizes = defaultdict(set), defaultdict(int)
    for r in sharding.shard_documents(spark.range(rows).withColumn("same", group), "same").collect():
        sizes[r.shard] += 1
        if r.same < rows:
            at[r.same].add(r.shard)
    assert set(sizes.values()) == {rows // 16}
    return at


def test_a_group_larger_than_a_shard_fills_few(spark):
    at = _shards_of_groups(spark, 1600, 533, 160)
    assert len(at[-1]) <= 7


def test_pairs_stay_together_when_every_row_has_a_copy(spark):
    at = _shards_of_groups(spark, 1600, 0, 800)
    assert sum(len(shards) > 1 for shards in at.values()) <= 16
