"""Consumer progress: resume positions, lag behind the stream and checkpoint health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.records import distinct_records

CONSUMERS = ("json", "cow", "mor")
COMPLETED, FAILED = "COMPLETED", "FAILED"


def resume_positions(checkpoints: DataFrame, consumers=CONSUMERS) -> DataFrame:
    """Per consumer and shard: ``resume_after`` from the newest usable checkpoint.

    Usable means COMPLETED with a position; the newest is the latest ``checkpointed_at``,
    ties going to the higher ``checkpoint_id``.
    """
    ok = checkpoints.where(
        (F.col("status") == COMPLETED)
        & F.col("last_seq").isNotNull()
        & F.col("consumer").isin(*consumers)
    )
    return ok.groupBy("consumer", "shard").agg(
        F.max_by("last_seq", F.struct("checkpointed_at", "checkpoint_id")).alias("resume_after")
    )


def resume_from_checkpoints(
    envelopes: DataFrame, checkpoints: DataFrame, consumer: str
) -> DataFrame:
    """Records a consumer reads next: those after its resume position on each shard.

    Records before it are left out before copies are looked for, so only the stream's tail is shuffled.
    A shard without a usable checkpoint starts at the newest position and yields nothing.
    The positions table has at most one row per shard, so it is broadcast: joining on the
    few shard values by shuffle would send each shard, a hot one included, to one task.
    """
    pos = resume_positions(checkpoints, (consumer,)).select("shard", "resume_after")
    pending = envelopes.join(F.broadcast(pos), "shard").where(F.col("seq") > F.col("resume_after"))
    return distinct_records(pending).select(
        "seq", "shard", "partition_key", "payload", "arrival_time", "resume_after"
    )


def consumer_lag(envelopes: DataFrame, checkpoints: DataFrame, consumers=CONSUMERS) -> DataFrame:
    """Per consumer and shard present in the stream: position, pending records, oldest pending.

    Positions of all consumers are pivoted into one row per shard, so each record is compared
    with every consumer's position in a single aggregation instead of being repeated per
    consumer.
    """
    pos = resume_positions(checkpoints, consumers)
    wide = pos.groupBy("shard").pivot("consumer", list(consumers)).agg(F.first("resume_after"))
    records = distinct_records(envelopes.select("seq", "shard", "arrival_time"))
    # One row per shard: broadcast, never a shuffle on the few (possibly hot) shard values.
    joined = records.join(F.broadcast(wide), "shard", "left")
    aggs = []
    for c in consumers:
        pending = F.col(c).isNull() | (F.col("seq") > F.col(c))
        aggs += [
            F.first(F.col(c)).alias(f"{c}__after"),
            F.count(F.when(pending, F.lit(1))).alias(f"{c}__pending"),
            F.min(F.when(pending, F.col("arrival_time"))).alias(f"{c}__oldest"),
        ]
    per_shard = joined.groupBy("shard").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("consumer"),
                    F.col(f"{c}__after").cast("bigint").alias("resume_after"),
                    F.col(f"{c}__pending").alias("pending"),
                    F.col(f"{c}__oldest").alias("oldest_pending_arrival"),
                )
                for c in consumers
            ]
        )
    )
    return per_shard.select("shard", rows.alias("_r")).select(
        "_r.consumer", "shard", "_r.resume_after", "_r.pending", "_r.oldest_pending_arrival"
    )


def checkpoint_health(checkpoints: DataFrame) -> DataFrame:
    """Per consumer: completed and failed checkpoints, shards covered, longest gap, latest."""
    done = F.col("status") == COMPLETED
    w = Window.partitionBy("consumer", "shard", "status").orderBy(
        "checkpointed_at", "checkpoint_id"
    )
    gap = (
        F.unix_micros("checkpointed_at") - F.unix_micros(F.lag("checkpointed_at").over(w))
    ).cast("double") / F.lit(1_000_000.0)
    with_gap = checkpoints.withColumn("_gap", F.when(done, gap))
    return with_gap.groupBy("consumer").agg(
        F.count(F.when(done, F.lit(1))).alias("completed"),
        F.count(F.when(F.col("status") == FAILED, F.lit(1))).alias("failed"),
        F.count_distinct(F.when(done, F.col("shard"))).alias("shards_covered"),
        F.max("_gap").alias("max_gap_seconds"),
        F.max(F.when(done, F.col("checkpointed_at"))).alias("last_completed"),
    )
