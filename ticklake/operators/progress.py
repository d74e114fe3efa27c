"""When consumers saved their progress past each record, and what follows from it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators.checkpoints import COMPLETED, CONSUMERS
from ticklake.operators.records import distinct_records

#: Ranges of sequence numbers that spread the records of a busy shard over many tasks.
SLICES = 512


def saved_records(envelopes: DataFrame, checkpoints: DataFrame, consumers=CONSUMERS) -> DataFrame:
    """Per consumer and record: ``shard, arrival_time, saved_at``.

    ``saved_at`` is the time of the earliest completed checkpoint at or past the record, NULL
    if there is none. Only checkpoints that move a position forward matter: each covers the
    sequence numbers since the one before, so a record falls into exactly one such range.
    """
    records = distinct_records(envelopes.select("seq", "shard", "arrival_time"))
    low, high = envelopes.agg(F.min("seq"), F.max("seq")).first()
    low, high = low or 0, high or 0
    width = (high - low) // SLICES + 1

    usable = checkpoints.where(
        (F.col("status") == COMPLETED) & F.col("last_seq").isNotNull() & F.col("consumer").isin(*consumers)
    )
    earlier = (
        Window.partitionBy("consumer", "shard")
        .orderBy("checkpointed_at", F.desc("last_seq"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    saved = usable.select(
        "consumer", "shard", F.coalesce(F.max("last_seq").over(earlier), F.lit(low - 1)).alias("after"),
        F.col("last_seq").alias("upto"), F.col("checkpointed_at").alias("saved_at"),
    )
    shards = envelopes.select("shard").distinct()
    every = shards.select(F.explode(F.array(*map(F.lit, consumers))).alias("consumer"), "shard")
    reached = saved.groupBy("consumer", "shard").agg(F.max("upto").alias("after"))
    never = every.join(reached, ["consumer", "shard"], "left").select(
        "consumer", "shard", F.coalesce("after", F.lit(low - 1)).alias("after"),
        F.lit(high).cast("bigint").alias("upto"), F.lit(None).cast("timestamp").alias("saved_at"),
    )

    def slice_of(seq: Column) -> Column:
        return F.floor((seq - F.lit(low)) / F.lit(width))

    ranges = saved.unionByName(never).withColumns({
        "after": F.greatest("after", F.lit(low - 1)), "upto": F.least("upto", F.lit(high)),
    }).where("after < upto")
    ranges = ranges.withColumn("_slice", F.explode(F.sequence(slice_of(F.col("after") + 1), slice_of(F.col("upto")))))
    sliced = records.withColumn("_slice", slice_of(F.col("seq")))
    return (
        sliced.join(ranges, ["shard", "_slice"])
        .where("seq > after AND seq <= upto")
        .select("consumer", "shard", "arrival_time", "saved_at")
    )


def backlog_by_minute(envelopes: DataFrame, checkpoints: DataFrame, consumers=CONSUMERS) -> DataFrame:
    """Per minute with arrivals and consumer: records arrived by its end and not saved by then.

    A record joins the backlog in its minute of arrival and leaves it in the minute of the
    checkpoint that covers it. The running total passes over one row per minute.
    """
    minute = F.date_trunc("minute", "arrival_time")
    steps = saved_records(envelopes, checkpoints, consumers).select(
        "consumer",
        F.explode(F.array(
            F.struct(minute.alias("minute"), F.lit(1).alias("step")),
            F.struct(F.greatest(minute, F.date_trunc("minute", "saved_at")).alias("minute"),
                     F.when(F.col("saved_at").isNotNull(), F.lit(-1)).alias("step")),
        )).alias("_s"),
    ).where("_s.step IS NOT NULL")
    per_minute = steps.groupBy("consumer", F.col("_s.minute").alias("minute")).agg(
        F.sum("_s.step").alias("change"), F.max("_s.step").alias("_top")
    )
    so_far = Window.partitionBy("consumer").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_minute.withColumn("backlog", F.sum("change").over(so_far))
    return totals.where("_top = 1").select("minute", "consumer", "backlog")


def retention_loss(
    envelopes: DataFrame, checkpoints: DataFrame, retention: timedelta = timedelta(hours=24),
    now: datetime | None = None, consumers=CONSUMERS,
) -> DataFrame:
    """Per consumer and shard: records that expired unsaved, those still waiting, the next expiry.

    ``now`` defaults to the newest arrival.
    """
    if now is None:
        now = envelopes.agg(F.max("arrival_time")).first()[0]
    at = F.lit(now).cast("timestamp")
    records = saved_records(envelopes, checkpoints.where(F.col("checkpointed_at") <= at), consumers)
    expires = F.col("arrival_time") + F.lit(retention)
    records = records.withColumn("expires", expires)
    lost = (F.col("expires") <= at) & (F.col("saved_at").isNull() | (F.col("saved_at") > F.col("expires")))
    waiting = (F.col("expires") > at) & F.col("saved_at").isNull()
    return records.groupBy("consumer", "shard").agg(
        F.count_if(lost).alias("lost"),
        F.count_if(waiting).alias("waiting"),
        F.min(F.when(waiting, F.col("expires"))).alias("next_expiry"),
    )
