"""Streaming jobs over ``tick_envelopes``: each drains the table read as a stream.

The stream source is the data folder's ``tick_envelopes`` Parquet file (or a landing folder
of envelope files); jobs run with ``availableNow`` until the source is drained and return
what their sinks hold, read back.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import keyed as keyed_ops
from ticklake.operators.json_table import read_json_table
from ticklake.operators.keyed_table import KeyedTable
from ticklake.functions.time import epoch_millis
from ticklake.operators.records import decode_ticks
from ticklake.operators.table_metrics import COW_TABLE, JSON_TABLE, MOR_RO_TABLE, sink_comparison
from ticklake.plans.catalog import register_table
from ticklake.plans.metrics import push_metrics
from ticklake.schemas import CHANGE_COLUMNS, KEYED_COLUMNS, SINK_ROW
from ticklake.session import new_run_dir
from ticklake.sources import envelope_stream, envelope_stream_of, read_envelopes, read_keyed_changes
from ticklake.sources import fs
from ticklake.streaming import minutes, views
from ticklake.streaming.ingest import (
    IngestPaths, await_all, start_cow_upsert, start_json_append, start_mor_upsert,
)
from ticklake.streaming.landing import land_envelopes
from ticklake.streaming.start import TRIM_HORIZON, start_filter

DRAIN = {"availableNow": True}


def _source(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return envelope_stream_of(spark, data_dir, max_files_per_trigger=max_files)


def json_rows(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Rows of a JSON table written by the append sink, read back with their ticker partitions."""
    return read_json_table(spark, paths.table, infer=False)


def ingest_json_append(spark: SparkSession, data_dir: str, root: str | None = None,
                       clock: Column | None = None) -> DataFrame:
    """Drain the stream into the append-only JSON table; return the table read back."""
    paths = IngestPaths(root or new_run_dir(spark, "ingest_json_append"))
    await_all(start_json_append(spark, _source(spark, data_dir), paths, DRAIN, clock))
    register_table(spark, "ticks_json", paths.table, "json")
    return json_rows(spark, paths)


def ingest_cow_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                      clock: Column | None = None) -> DataFrame:
    """Drain the stream into the copy-on-write keyed table; return its newest snapshot."""
    paths = IngestPaths(root or new_run_dir(spark, "ingest_cow_upsert"))
    await_all(start_cow_upsert(spark, _source(spark, data_dir), paths, DRAIN, clock))
    return KeyedTable(spark, paths.table).read_compacted().select(*KEYED_COLUMNS)


def ingest_mor_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                      clock: Column | None = None) -> DataFrame:
    """Drain the stream into the merge-on-read table; return its latest view."""
    paths = IngestPaths(root or new_run_dir(spark, "ingest_mor_upsert"))
    await_all(start_mor_upsert(spark, _source(spark, data_dir), paths, DRAIN, clock))
    return KeyedTable(spark, paths.table).read_latest().select(*KEYED_COLUMNS)


def _start_all(spark: SparkSession, data_dir: str, base: str) -> tuple[dict[str, IngestPaths], list]:
    """Start three independent consumers of one stream, one for each kind of output."""
    paths = {sink: IngestPaths(f"{base}/{sink}") for sink in ("json", "cow", "mor")}
    running = (
        start_json_append(spark, _source(spark, data_dir), paths["json"], DRAIN)
        + start_cow_upsert(spark, _source(spark, data_dir), paths["cow"], DRAIN)
        + start_mor_upsert(spark, _source(spark, data_dir), paths["mor"], DRAIN)
    )
    return paths, running


def ingest_fan_out(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Three independent consumers of one stream; their outputs labelled by sink."""
    paths, running = _start_all(spark, data_dir, root or new_run_dir(spark, "ingest_fan_out"))
    await_all(running)
    register_table(spark, "ticks_json", paths["json"].table, "json")
    cols = ["event_id", "ticker", "price", "event_time"]
    parts = [
        json_rows(spark, paths["json"]).select(F.lit("json").alias("sink"), *cols),
        KeyedTable(spark, paths["cow"].table).read_compacted().select(F.lit("cow").alias("sink"), *cols),
        KeyedTable(spark, paths["mor"].table).read_latest().select(F.lit("mor").alias("sink"), *cols),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def compare_ingest_formats(
    spark: SparkSession, data_dir: str, root: str | None = None, metrics_table: str | None = None,
    every_seconds: float = 60.0,
) -> DataFrame:
    """Ingest one stream into the three outputs, watch them grow, and compare the results.

    While the consumers run, row counts and latencies are appended to the metrics table every
    ``every_seconds``, and once more at the end. Returns size and latencies of each output.
    """
    paths, running = _start_all(spark, data_dir, root or new_run_dir(spark, "compare_ingest_formats"))

    def outputs() -> dict[str, DataFrame]:
        written = fs.exists(spark, f"{paths['json'].table}/_spark_metadata/0")
        keyed = {name: KeyedTable(spark, paths[sink].table) for name, sink in ((COW_TABLE, "cow"), (MOR_RO_TABLE, "mor"))}
        return {
            JSON_TABLE: json_rows(spark, paths["json"]) if written else spark.createDataFrame([], SINK_ROW),
            **{name: table.read_compacted() for name, table in keyed.items()},
        }

    due = time.monotonic() + every_seconds
    for query in running:
        while not query.awaitTermination(max(0.1, due - time.monotonic())):
            if time.monotonic() >= due:
                push_metrics(spark, outputs(), metrics_table=metrics_table)
                due = time.monotonic() + every_seconds
    await_all(running)
    push_metrics(spark, outputs(), metrics_table=metrics_table)
    return sink_comparison(outputs())


def _run_batches(queries, batches: int) -> None:
    """Let ``queries`` commit ``batches`` micro-batches each, then stop them."""
    for q in queries:
        while q.isActive and (q.lastProgress is None or q.lastProgress["batchId"] + 1 < batches):
            time.sleep(0.2)
        q.stop()


def ingest_restart(spark: SparkSession, data_dir: str, stop_after: int = 2, slices: int = 6,
                   root: str | None = None) -> DataFrame:
    """Stop JSON and copy-on-write ingest after ``stop_after`` micro-batches, then resume.

    The stream is published into a landing folder in ``slices``, about one of which is read per
    micro-batch, however many files it takes; both consumers restart from their checkpoints until drained. Returns the
    JSON table read back after the restart.
    """
    base = root or new_run_dir(spark, "ingest_restart")
    landing = land_envelopes(read_envelopes(spark, data_dir), f"{base}/landing", slices)
    files = -(-len(fs.glob(spark, f"{landing}/*.parquet")) // slices)
    p_json, p_cow = IngestPaths(f"{base}/json"), IngestPaths(f"{base}/cow")

    def src() -> DataFrame:
        return envelope_stream(spark, landing, max_files_per_trigger=max(1, files))

    def run(trigger):
        return start_json_append(spark, src(), p_json, trigger) + start_cow_upsert(
            spark, src(), p_cow, trigger
        )

    _run_batches(run({"processingTime": "0 seconds"}), stop_after)
    await_all(run(DRAIN))
    return json_rows(spark, p_json)


def console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print all sink rows of the stream on the executors' consoles; return the rows printed.

    They are held in scratch files so that they can be returned; no table is left behind.
    """
    root = new_run_dir(spark, "console_preview")
    await_all([views.start_preview(_source(spark, data_dir), root, DRAIN)])
    return views.read_preview(spark, root)


def streaming_latest_by_key(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Drain the stream through a stateful per-key latest view; return the final result."""
    root = root or new_run_dir(spark, "streaming_latest_by_key")
    await_all([views.start_latest_by_key(_source(spark, data_dir), root, DRAIN)])
    return views.read_latest_by_key(spark, root)


def streaming_row_count(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Drain the stream through running per-ticker totals; return the newest full result."""
    root = root or new_run_dir(spark, "streaming_row_count")
    await_all([views.start_row_count(_source(spark, data_dir), root, DRAIN)])
    return views.read_row_count(spark, root)


def price_candles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Drain the stream into one-minute price candles per ticker; return their final state."""
    root = root or new_run_dir(spark, "price_candles")
    await_all([views.start_candles(_source(spark, data_dir), root, DRAIN)])
    return views.read_candles(spark, root)


def closed_minute_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Drain the stream into totals per ticker and minute, published once the watermark has passed."""
    root = root or new_run_dir(spark, "closed_minute_totals")
    await_all([minutes.start_minute_totals(_source(spark, data_dir), root, DRAIN)])
    return minutes.read_minute_totals(spark, root)


def streaming_changes_feed(spark: SparkSession, data_dir: str, after: int = -1,
                           root: str | None = None) -> DataFrame:
    """Publish the change rows as per-commit change sets, then stream them from ``after``."""
    root = root or new_run_dir(spark, "streaming_changes_feed")
    changes_dir = f"{root}/changes"
    (
        read_keyed_changes(spark, data_dir)
        .repartitionByRange("_batch_id", "_seq")
        .write.partitionBy("_batch_id")
        .mode("errorifexists")
        .parquet(changes_dir)
    )
    await_all([views.start_changes_feed(spark, changes_dir, root, after, DRAIN)])
    return spark.read.parquet(f"{root}/feed").select(*CHANGE_COLUMNS)


def upsert_deferred(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly change sets of the stream: per batch and key, the last arrival in the batch.

    Batch ``b`` holds the records arriving in hour ``b`` counted from the hour of the first
    arrival; the change table is written with one partition per batch.
    """
    root = root or new_run_dir(spark, "upsert_deferred")
    ticks = decode_ticks(read_envelopes(spark, data_dir)).where(F.col("event_id").isNotNull())
    first_hour = ticks.agg(F.min(F.date_trunc("hour", "arrival_time"))).scalar()
    hours = (F.unix_seconds(F.date_trunc("hour", "arrival_time")) - F.unix_seconds(first_hour)) / 3600
    rows = ticks.select(
        hours.cast("bigint").alias("_batch_id"),
        "event_id", "ticker", "price",
        F.col("seq").alias("_seq"),
        F.col("event_time"),
    )
    batched = keyed_ops.latest_by_key(rows, ("_batch_id", "event_id"), ("_seq",)).select(
        "_batch_id", "event_id", "ticker", "price",
        epoch_millis("event_time").alias("event_time"), "_seq",
    )
    # Contiguous batches per task keep the files per batch few; the key splits a busy hour.
    batched.repartitionByRange("_batch_id", "event_id").write.partitionBy("_batch_id").mode(
        "errorifexists"
    ).parquet(f"{root}/changes")
    return spark.read.parquet(f"{root}/changes").select(
        F.col("_batch_id").cast("bigint").alias("_batch_id"),
        "event_id", "ticker", "price", "event_time", "_seq",
    )


def start_position(spark: SparkSession, data_dir: str, position: str = TRIM_HORIZON,
                   t0=None, root: str | None = None) -> DataFrame:
    """Read the stream from ``position``; the start is saved with the checkpoint and reused.

    On the first run each shard's start (``t0``, default now) is written next to the
    checkpoint; a restart reads them back instead of choosing new ones, so it neither skips
    nor re-reads records. A shard that opens later starts like the others.
    """
    root = root or new_run_dir(spark, "start_position")
    saved = f"{root}/checkpoint/start_positions"
    stored = fs.read_text(spark, saved)
    if stored is None:
        if t0 is None:
            t0 = spark.range(1).select(F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
        shards = read_envelopes(spark, data_dir).select("shard").dropna().distinct().orderBy("shard").collect()
        stored = "\n".join(f"{shard}\t{position}\t{t0}" for shard in ["any", *(r.shard for r in shards)])
        fs.write_text(spark, saved, stored)
    (_, *other), *starts = (line.split("\t") for line in stored.split("\n"))
    begun = start_filter(*other)
    for shard, *start in starts:
        begun = F.when(F.col("shard") == int(shard), start_filter(*start)).otherwise(begun)
    rows = _source(spark, data_dir).where(begun).dropDuplicates(["seq"])
    q = (
        rows.writeStream.format("parquet")
        .option("path", f"{root}/records")
        .option("checkpointLocation", f"{root}/checkpoint/stream")
        .trigger(**DRAIN)
        .start()
    )
    await_all([q])
    return spark.read.parquet(f"{root}/records")
