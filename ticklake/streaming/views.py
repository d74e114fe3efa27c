"""Running results kept current while the stream is read, with their state in the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.time import epoch_millis, millis_between
from ticklake.operators.keyed import latest_by_key
from ticklake.schemas import SINK_ROW
from ticklake.sources import fs
from ticklake.streaming.ingest import decoded_stream, print_rows, sink_rows


def append_once(folder: str):
    """foreachBatch writer: each micro-batch once, into a fresh attempt folder of that batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{folder}/batch={batch_id}"
        if fs.committed_attempt(batch.sparkSession, path) is None:
            batch.write.mode("errorifexists").parquet(fs.new_attempt(path))

    return write


def finished_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    return fs.committed_folders(spark, folder, "batch")


def start_latest_by_key(
    envelopes: DataFrame, root: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per event_id, the record with the greatest seq, as a stateful streaming aggregate.

    The aggregate's state (one row per key) lives in the checkpoint; each trigger appends
    the keys it changed, so the newest row per key across all triggers is the result.
    """
    decoded = decoded_stream(envelopes).where(
        F.col("reject_reason").isNull() & F.col("event_id").isNotNull()
    )
    row = F.struct("seq", "ticker", "price", epoch_millis("event_time").alias("event_time"))
    latest = decoded.groupBy("event_id").agg(F.max_by(row, F.col("seq")).alias("r"))
    out = latest.select("event_id", "r.ticker", "r.price", "r.event_time", "r.seq")
    return (
        out.writeStream.outputMode("update")
        .foreachBatch(append_once(f"{root}/updates"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def read_latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The running result: newest update of each key."""
    paths = list(finished_batches(spark, f"{root}/updates").values())
    if not paths:
        return spark.createDataFrame([], "event_id string, ticker string, price double, event_time bigint, seq bigint")
    updates = spark.read.parquet(*paths).select("event_id", "ticker", "price", "event_time", "seq")
    return latest_by_key(updates, ("event_id",), ("seq",)).select(
        "event_id", "ticker", "price", "event_time", "seq"
    )


def start_row_count(envelopes: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Per ticker: accepted records and mean event-to-arrival delay, full result each trigger."""
    decoded = decoded_stream(envelopes).where(F.col("reject_reason").isNull())
    totals = decoded.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(millis_between("arrival_time", "event_time")).alias("avg_delay_ms"),
    )
    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(append_once(f"{root}/results"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def read_row_count(spark: SparkSession, root: str) -> DataFrame:
    """The full result of the newest trigger."""
    batches = finished_batches(spark, f"{root}/results")
    if not batches:
        return spark.createDataFrame([], "ticker string, records bigint, avg_delay_ms double")
    return spark.read.parquet(batches[max(batches)]).select("ticker", "records", "avg_delay_ms")


def start_candles(envelopes: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """One-minute price candles per ticker; a late tick corrects the candle of its minute."""
    ticks = decoded_stream(envelopes).where("reject_reason IS NULL").dropna(subset=["ticker", "price", "event_time"])
    order = F.struct("event_time", "seq")
    candles = ticks.groupBy("ticker", F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return (
        candles.writeStream.outputMode("update")
        .foreachBatch(append_once(f"{root}/updates"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def read_candles(spark: SparkSession, root: str) -> DataFrame:
    """The newest state of each candle: the one that counts the most ticks."""
    paths = list(finished_batches(spark, f"{root}/updates").values())
    schema = "ticker string, minute timestamp, open double, high double, low double, close double, ticks bigint"
    if not paths:
        return spark.createDataFrame([], schema)
    return latest_by_key(spark.read.schema(schema).parquet(*paths), ("ticker", "minute"), ("ticks",))


def start_changes_feed(
    spark: SparkSession, changes_dir: str, root: str, after: int = -1,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream the change sets of a keyed table committed after ``after``.

    Only the change folders are read, never compacted snapshots; the checkpoint records the
    files already read. A retried micro-batch may deliver rows twice (at least once).
    """
    from ticklake.schemas import CHANGE_COLUMNS, KEYED_ROW

    reader = spark.readStream.schema(KEYED_ROW).option("basePath", changes_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    feed = reader.parquet(changes_dir).where(F.col("_batch_id") > F.lit(after)).select(*CHANGE_COLUMNS)
    return (
        feed.writeStream.format("parquet")
        .option("path", f"{root}/feed")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def start_preview(envelopes: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Print every sink row of the stream; what is printed is held under ``root`` to be returned."""
    hold = append_once(f"{root}/printed")

    def write(batch: DataFrame, batch_id: int) -> None:
        hold(batch, batch_id)
        print_rows(batch.sparkSession.read.parquet(finished_batches(batch.sparkSession, f"{root}/printed")[batch_id]))

    return (
        sink_rows(decoded_stream(envelopes)).drop("seq")
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def read_preview(spark: SparkSession, root: str) -> DataFrame:
    """The rows that were printed."""
    return spark.read.schema(SINK_ROW).parquet(*finished_batches(spark, f"{root}/printed").values())


_TOTALS = "ticker string, keys bigint, priced bigint, price double"


def start_ticker_summary(changes: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Per ticker, the current versions of a keyed table and the sum of their prices.

    Only new change rows are read. The state holds each key's current version, so a newer one
    replaces it in the totals, under another ticker if it moved; an older one changes nothing,
    in whatever order commits come. Each trigger adds up the current versions and writes the whole
    summary, one row per ticker.
    """
    version = F.max_by(F.struct("ticker", "price"), F.struct("_batch_id", "_seq"))
    current = changes.groupBy("event_id").agg(version.alias("now")).select("now.*")
    write = append_once(f"{root}/summaries")

    def summarise(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("ticker").agg(F.count("*").alias("keys"), F.count("price").alias("priced"), F.sum("price").alias("price")), batch_id)

    return (
        current.writeStream.outputMode("complete")
        .foreachBatch(summarise)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def read_ticker_summary(spark: SparkSession, root: str) -> DataFrame:
    """The newest summary: ticker, keys and avg_price (null without a price)."""
    done = finished_batches(spark, f"{root}/summaries")
    totals = spark.read.schema(_TOTALS).parquet(done[max(done)]) if done else spark.createDataFrame([], _TOTALS)
    return totals.select("ticker", "keys", F.when(F.col("priced") > 0, F.col("price") / F.col("priced")).alias("avg_price"))
