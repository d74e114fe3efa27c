"""Continuous ingest of the tick stream into the three output tables.

Each consumer reads the stream on its own, with its own checkpoint:

* ``json`` -- append-only JSON files partitioned by ticker (Spark's exactly-once file sink);
* ``cow``  -- copy-on-write keyed table: each micro-batch is merged into a new snapshot;
* ``mor``  -- merge-on-read keyed table: each micro-batch writes a change set, followed by
  compaction (after 1 commit or 60 s) and cleaning (last 4 commits).

Copies of a record (same ``seq``) are removed with streaming de-duplication. It has no
watermark, so a shard that lags or is filled in later loses nothing; its state holds every
``seq`` and belongs in the RocksDB state store. Nothing windows on event time, so late
records land like any other.

Keyed sinks write inside ``foreachBatch``: a micro-batch whose commit folder is complete
is skipped when replayed, and an unfinished one is overwritten, so a restart from the
checkpoint neither loses nor repeats records. Records that fail decoding, and keyed
records without a key, go to a quarantine folder per micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.time import commit_stamp, epoch_millis
from ticklake.operators.keyed_table import KeyedTable
from ticklake.operators.records import with_decoded
from ticklake.plans.catalog import name_latest, name_snapshot, register_view
from ticklake.sources import fs

NULL_KEY = "null_event_id"


def wall_clock_ms() -> Column:
    """The wall-clock time at which each row is processed, in epoch milliseconds."""
    return F.expr("java_method('java.lang.System', 'currentTimeMillis')").cast("bigint")


def decoded_stream(envelopes: DataFrame) -> DataFrame:
    """Distinct records of an envelope stream, decoded, however late they arrive.

    They are decoded before the de-duplication shuffle, so only records that a sink may put into
    quarantine cross the network with their routing key and payload; others lose both.
    """
    decoded = with_decoded(envelopes)
    refused = F.col("reject_reason").isNotNull() | F.col("event_id").isNull()
    return decoded.withColumns({c: F.when(refused, F.col(c)) for c in ("partition_key", "payload")}).dropDuplicates(["seq"])


def sink_rows(decoded: DataFrame, clock: Column | None = None) -> DataFrame:
    """Accepted records as sink rows; ``processing_time`` from ``clock`` (epoch ms)."""
    stamp = clock if clock is not None else wall_clock_ms()
    return decoded.where(F.col("reject_reason").isNull()).select(
        "seq",
        "event_id",
        "ticker",
        "price",
        epoch_millis("event_time").alias("event_time"),
        stamp.alias("processing_time"),
    )


def _rejects(decoded: DataFrame, keyed: bool) -> DataFrame:
    reason = F.col("reject_reason")
    if keyed:
        reason = F.coalesce(reason, F.when(F.col("event_id").isNull(), F.lit(NULL_KEY)))
    return decoded.select(
        "seq", "shard", "partition_key", "payload", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def _quarantine(decoded: DataFrame, folder: str, batch_id: int, keyed: bool) -> None:
    """Write a micro-batch's rejects once, into a fresh attempt folder of that batch."""
    path = f"{folder}/batch={batch_id}"
    if fs.committed_attempt(decoded.sparkSession, path) is None:
        _rejects(decoded, keyed).write.mode("errorifexists").parquet(fs.new_attempt(path))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records kept by a keyed sink: the finished attempt of every micro-batch."""
    paths = list(fs.committed_folders(spark, folder, "batch").values())
    if not paths:
        return spark.createDataFrame(
            [], "seq bigint, shard int, partition_key string, payload string, reason string"
        )
    return spark.read.parquet(*paths).select("seq", "shard", "partition_key", "payload", "reason")


@dataclass
class IngestPaths:
    """Where one consumer keeps its table, checkpoint and quarantine."""

    root: str
    table: str = field(init=False)
    checkpoint: str = field(init=False)
    quarantine: str = field(init=False)

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.table = f"{self.root}/table"
        self.checkpoint = f"{self.root}/checkpoint"
        self.quarantine = f"{self.root}/quarantine"


def _refuse_fresh_checkpoint_on_data(
    spark: SparkSession, table: str, checkpoint: str, has_data: bool
) -> None:
    """A new checkpoint restarts batch numbering, so it must not write into a used table."""
    if has_data and not fs.exists(spark, f"{checkpoint}/offsets"):
        raise RuntimeError(
            f"table {table} already holds data but checkpoint {checkpoint} is new; "
            "refusing to write (restart with the table's own checkpoint)"
        )


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "1 second"}))


def start_json_append(
    spark: SparkSession, envelopes: DataFrame, paths: IngestPaths,
    trigger: dict | None = None, clock: Column | None = None, name: str | None = None,
    max_rows_per_file: int | None = None,
) -> list[StreamingQuery]:
    """Land accepted ticks as JSON partitioned by ticker; quarantine rejects.

    Returns the two running queries (table and quarantine). Files close with every
    micro-batch (``trigger`` defaults to once a second) and, with ``max_rows_per_file``,
    also when they reach that many rows.
    """
    has_data = fs.exists(spark, f"{paths.table}/_spark_metadata")
    _refuse_fresh_checkpoint_on_data(spark, paths.table, f"{paths.checkpoint}/table", has_data)
    # Each ticker's rows meet in a few tasks, so a micro-batch leaves few files.
    spread = F.pmod(F.xxhash64("seq"), F.lit(spark.sparkContext.defaultParallelism))
    rows = sink_rows(decoded_stream(envelopes), clock).repartition("ticker", spread).drop("seq").withColumn("_ticker", F.col("ticker"))
    writer = (
        rows.writeStream.format("json")
        .option("path", paths.table)
        .option("checkpointLocation", f"{paths.checkpoint}/table")
        .option("ignoreNullFields", "false")
        .partitionBy("ticker")
    )
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_rows_per_file))
    if name:
        writer = writer.queryName(name)
    table_q = _trigger(writer, trigger).start()
    rejects_q = _trigger(
        _rejects(with_decoded(envelopes), keyed=False)
        .dropDuplicates(["seq"])  # the state holds refused records only
        .writeStream.format("parquet")
        .option("path", paths.quarantine)
        .option("checkpointLocation", f"{paths.checkpoint}/quarantine"),
        trigger,
    ).start()
    return [table_q, rejects_q]


def _keyed_rows(batch: DataFrame, clock: Column | None) -> DataFrame:
    rows = sink_rows(batch.where(F.col("event_id").isNotNull()), clock)
    return rows.select(
        "event_id", "ticker", "price", "event_time", "processing_time",
        commit_stamp(F.current_timestamp()).alias("_commit_time"),
        F.col("seq").alias("_seq"),
    )


def start_cow_upsert(
    spark: SparkSession, envelopes: DataFrame, paths: IngestPaths,
    trigger: dict | None = None, clock: Column | None = None, view: str = "ticks_cow", retain: int = 4,
) -> list[StreamingQuery]:
    """Merge every micro-batch into a new copy-on-write snapshot; keep the last ``retain``."""
    table = KeyedTable(spark, paths.table)
    _refuse_fresh_checkpoint_on_data(spark, paths.table, paths.checkpoint, not table.is_empty())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _quarantine(batch, paths.quarantine, batch_id, keyed=True)
            table.upsert(_keyed_rows(batch, clock), batch_id)
            table.clean_snapshots(retain)
            name_snapshot(table, view)
        finally:
            batch.unpersist()

    q = _trigger(
        decoded_stream(envelopes)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", paths.checkpoint),
        trigger,
    ).start()
    return [q]


def start_mor_upsert(
    spark: SparkSession, envelopes: DataFrame, paths: IngestPaths,
    trigger: dict | None = None, clock: Column | None = None,
    compact_commits: int = 1, compact_seconds: float = 60.0, retain: int = 4,
    views: tuple[str, str] = ("ticks_mor_ro", "ticks_mor"),
) -> list[StreamingQuery]:
    """Write a change set per micro-batch, then compact and clean the merge-on-read table."""
    table = KeyedTable(spark, paths.table)
    _refuse_fresh_checkpoint_on_data(spark, paths.table, paths.checkpoint, not table.is_empty())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _quarantine(batch, paths.quarantine, batch_id, keyed=True)
            table.write_change_set(_keyed_rows(batch, clock), batch_id)
            table.compact(compact_commits, compact_seconds)
            table.expire(retain)
            name_snapshot(table, views[0])
            register_view(table.read_latest(), views[1])
            if table.newest_snapshot() is not None:
                name_latest(table, views[1], views[0])
        finally:
            batch.unpersist()

    q = _trigger(
        decoded_stream(envelopes)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", paths.checkpoint),
        trigger,
    ).start()
    return [q]


def _print_partition(rows) -> None:
    for row in rows:
        print(row.line, flush=True)


def print_rows(rows: DataFrame) -> None:
    """Print every row, values in full, on the console of the executor that holds it."""
    rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line")).foreachPartition(_print_partition)


def await_all(queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for every query to finish (``availableNow``) and surface any failure."""
    for q in queries:
        q.awaitTermination(timeout)
        if q.exception() is not None:
            raise q.exception()


SINKS = ("json", "cow", "mor", "print")


def start_ingest(
    spark: SparkSession, envelopes: DataFrame, sink: str, paths: IngestPaths | None = None,
    trigger: dict | None = None, clock: Column | None = None,
) -> list[StreamingQuery]:
    """Run source -> decode -> projection -> one sink, chosen by name.

    ``json`` appends JSON files, ``cow`` and ``mor`` keep a keyed table (merged on write or
    on read) and ``print`` shows every sink row on the executors' consoles. Any other name is an error.
    """
    if sink not in SINKS:
        raise ValueError(f"unknown sink {sink!r}; expected one of {', '.join(SINKS)}")
    if sink == "print":
        rows = sink_rows(decoded_stream(envelopes), clock).drop("seq")
        writer = rows.writeStream.foreachBatch(lambda batch, _: print_rows(batch))
        if paths is not None:
            writer = writer.option("checkpointLocation", paths.checkpoint)
        return [_trigger(writer, trigger).start()]
    if paths is None:
        raise ValueError(f"sink {sink!r} needs table and checkpoint paths")
    start = {"json": start_json_append, "cow": start_cow_upsert, "mor": start_mor_upsert}[sink]
    return start(spark, envelopes, paths, trigger, clock)
