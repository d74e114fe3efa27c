"""Totals per ticker and minute, each published once, when the stream's watermark has passed the minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators.ordered import with_prior_max
from ticklake.operators.records import with_decoded
from ticklake.session import stage
from ticklake.streaming.distinct import distinct_records, rocksdb_state
from ticklake.streaming.views import append_once, finished_batches

#: Ticks may come so much later than newer ones.
DELAY = "INTERVAL 5 SECONDS"

_TOTALS = "ticker string, minute timestamp, ticks bigint, priced bigint, price double"
_SUMS = ("ticks", "priced", "price")


def _ended(minute: str, watermark) -> Column:
    return F.coalesce(F.col(minute) + F.expr("INTERVAL 1 MINUTE") <= watermark - F.expr(DELAY), F.lit(False))


def start_minute_totals(envelopes: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Sum up ticks by ticker and minute of event time.

    The watermark of a tick is the greatest event time before it in the stream, less 5 seconds. Ticks
    whose minute had ended by then go to the side table ``late`` and change no total. A minute is
    written to ``closed`` by the micro-batch in which the watermark passes its end; the totals of
    minutes that are still open, and the greatest event time, are handed on in ``open``. The rule looks
    at records, not at micro-batches, so neither their size nor a restart changes the result.
    """
    spark = envelopes.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = {n: path for n, path in finished_batches(spark, f"{root}/open").items() if n < batch_id}
        held = spark.read.schema(f"{_TOTALS}, newest timestamp").parquet(done[max(done)]) if done else None
        newest = F.lit(held.agg(F.max("newest")).first()[0] if held is not None else None).cast("timestamp")

        accepted = batch.where("reject_reason IS NULL AND event_time IS NOT NULL").select("seq", "ticker", "price", "event_time")
        ticks = with_prior_max(stage(accepted, "minute_ticks"), "seq", "event_time", "before")
        ticks = ticks.withColumn("minute", F.date_trunc("minute", "event_time"))
        ticks = stage(ticks.withColumn("late", _ended("minute", F.greatest("before", newest))), "minute_ticks")
        append_once(f"{root}/late")(ticks.where("late").select("seq", "ticker", "minute", "event_time", "price"), batch_id)

        totals = ticks.where("NOT late").groupBy("ticker", "minute").agg(
            F.count("*").alias("ticks"), F.count("price").alias("priced"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("price")
        )
        if held is not None:
            totals = totals.unionByName(held.where("minute IS NOT NULL").drop("newest"))
        totals = totals.groupBy("ticker", "minute").agg(*[F.sum(c).alias(c) for c in _SUMS])
        newest = F.greatest(newest, F.lit(ticks.agg(F.max("event_time")).first()[0]).cast("timestamp"))
        totals = stage(totals.withColumn("ended", _ended("minute", newest)), "minute_totals")
        append_once(f"{root}/closed")(totals.where("ended").drop("ended"), batch_id)
        # A row without a minute keeps the greatest event time also when no minute is open.
        state = spark.range(1).select(newest.alias("newest")).unionByName(totals.where("NOT ended").drop("ended"), allowMissingColumns=True)
        append_once(f"{root}/open")(state, batch_id)

    with rocksdb_state(spark):
        return (
            with_decoded(distinct_records(envelopes))
            .writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 second"}))
            .start()
        )


def read_minute_totals(spark: SparkSession, root: str) -> DataFrame:
    """Closed minutes: ticks in time, their mean price (null without one) and the number of late ticks."""
    read = lambda name, schema: spark.read.schema(schema).parquet(*paths) if (
        paths := list(finished_batches(spark, f"{root}/{name}").values())
    ) else spark.createDataFrame([], schema)
    late = read("late", "ticker string, minute timestamp").groupBy("ticker", "minute").agg(F.count("*").alias("late_ticks"))
    both = read("closed", _TOTALS).unionByName(late, allowMissingColumns=True)
    sums = both.groupBy("ticker", "minute").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*_SUMS, "late_ticks")])
    mean = F.when(F.col("priced") > 0, F.col("price") / F.col("priced"))
    return sums.select("ticker", "minute", "ticks", mean.alias("avg_price"), "late_ticks")
