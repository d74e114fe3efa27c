"""Load, routing and timeliness statistics of the tick stream.

Counts are taken over distinct records (``seq``). Per-key counts aggregate partially on the
map side, so a routing key holding a large share of all records is combined before it is
shuffled. Shares divide by the total record count, supplied as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.time import millis_between
from ticklake.operators.ordered import with_prior_max
from ticklake.operators.records import distinct_records

WATERMARK_MS = 5_000


def _per_key(records: DataFrame) -> DataFrame:
    return records.groupBy("shard", "partition_key").agg(F.count(F.lit(1)).alias("n"))


def shard_load(envelopes: DataFrame) -> DataFrame:
    """Per shard: records, distinct keys, share of all records and the busiest key."""
    records = distinct_records(envelopes.select("seq", "shard", "partition_key"))
    per_key = _per_key(records)
    total = per_key.agg(F.sum("n")).scalar()
    top = F.min_by(F.struct("partition_key", "n"), F.struct(-F.col("n"), F.col("partition_key")))
    return per_key.groupBy("shard").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_keys"),
        (F.sum("n") / total).cast("double").alias("share"),
        top.alias("_top"),
    ).select(
        "shard",
        "records",
        "distinct_keys",
        "share",
        F.col("_top.partition_key").alias("top_key"),
        F.col("_top.n").alias("top_key_records"),
    )


def hot_keys(envelopes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` routing keys by records (ties: smaller key first), with shard and share.

    Each partition keeps its own best ``top`` before the final merge (a distributed top-k),
    so only ``top`` rows per partition reach the last step.
    """
    records = distinct_records(envelopes.select("seq", "shard", "partition_key"))
    per_key = records.groupBy("partition_key").agg(
        F.count(F.lit(1)).alias("records"), F.min("shard").alias("shard")
    )
    total = per_key.agg(F.sum("records")).scalar()
    best = per_key.orderBy(F.desc("records"), F.asc("partition_key")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("records"), F.asc("partition_key")))
    return best.select(
        rank.cast("int").alias("rank"),
        "partition_key",
        "shard",
        "records",
        (F.col("records") / total).cast("double").alias("share"),
    )


def routing_check(decoded: DataFrame) -> DataFrame:
    """Records whose event_id differs from their routing key, and keys spread over shards.

    ``decoded`` holds distinct records with ``event_id`` and ``reject_reason`` from decoding.
    """
    mismatch = decoded.where(
        F.col("reject_reason").isNull()
        & (F.col("event_id").isNull() | (F.col("event_id") != F.col("partition_key")))
    ).select(
        F.lit("key_mismatch").alias("problem"),
        "partition_key",
        "seq",
        F.lit(None).cast("bigint").alias("shards"),
    )
    per_shard = decoded.groupBy("partition_key", "shard").agg(F.count(F.lit(1)).alias("n"))
    spread = (
        per_shard.groupBy("partition_key")
        .agg(F.count(F.lit(1)).alias("shards"))
        .where(F.col("shards") > 1)
        .select(
            F.lit("multi_shard").alias("problem"),
            "partition_key",
            F.lit(None).cast("bigint").alias("seq"),
            "shards",
        )
    )
    return mismatch.unionByName(spread)


def arrival_rate(envelopes: DataFrame) -> DataFrame:
    """Records per minute of arrival, and the most any single shard received that minute."""
    records = distinct_records(envelopes.select("seq", "shard", "arrival_time"))
    per_shard = records.groupBy(
        F.date_trunc("minute", "arrival_time").alias("minute"), "shard"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_shard.groupBy("minute").agg(
        F.sum("n").cast("bigint").alias("records"), F.max("n").alias("max_shard_records")
    )


def arrival_delay_profile(ticks: DataFrame, watermark_ms: int = WATERMARK_MS) -> DataFrame:
    """Per ticker: records and the event-to-arrival delay's mean, extremes and late share."""
    d = millis_between("arrival_time", "event_time")
    return ticks.withColumn("_d", d).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("_d").alias("avg_delay_ms"),
        F.min("_d").alias("min_delay_ms"),
        F.max("_d").alias("max_delay_ms"),
        F.avg(F.when(F.col("_d").isNotNull(), (F.col("_d") > watermark_ms).cast("double"))).alias(
            "late_share"
        ),
    )


def approx_distinct_keys(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ticker: exact record count and a HyperLogLog estimate of distinct event_ids."""
    return ticks.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("event_id", rsd).cast("bigint").alias("approx_keys"),
    )


def late_arrivals(ticks: DataFrame, watermark_ms: int = WATERMARK_MS) -> DataFrame:
    """Records whose event time is older than the watermark when they arrive.

    The watermark of a record is the greatest event time among records with a smaller seq,
    minus the allowed disorder. The running maximum is computed per seq bucket plus a small
    per-bucket prefix table, so no step holds the whole stream in one task.
    """
    with_prior = with_prior_max(
        ticks.select("seq", "event_id", "event_time"), "seq", "event_time", "_prior"
    )
    watermark = F.col("_prior") - F.expr(f"INTERVAL {watermark_ms} MILLISECONDS")
    return (
        with_prior.withColumn("watermark", watermark)
        .where(F.col("event_time") < F.col("watermark"))
        .select(
            "seq",
            "event_id",
            "event_time",
            "watermark",
            millis_between("watermark", "event_time").alias("behind_ms"),
        )
    )


def running_totals(ticks: DataFrame) -> DataFrame:
    """Per ticker: records and mean event-to-arrival delay in floored milliseconds."""
    d = millis_between("arrival_time", "event_time")
    return ticks.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("records"), F.avg(d).alias("avg_delay_ms")
    )
