"""Producer-side jobs over the saved log (``producer_log``) and the stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.codec import decode_payload
from ticklake.operators import producer as ops
from ticklake.operators.keyed_table import KeyedTable
from ticklake.schemas import ENVELOPE
from ticklake.session import new_run_dir, stage
from ticklake.sources import fs
from ticklake.sources import envelope_stream, read_envelopes, read_keyed_changes, read_producer_log
from ticklake.streaming.ingest import NULL_KEY, IngestPaths, await_all, start_cow_upsert

SEED = 17
SHARDS = 16


def sample_events(
    spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED
) -> DataFrame:
    """Uniform draws with replacement from the saved new events (default: one per event)."""
    return ops.sample_events(spark, read_producer_log(spark, data_dir), n, seed).select(
        "line_id", "event_id", "ticker"
    )


def publish_updates(
    spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED,
    target: str | None = None, shards: int = SHARDS, sent_at=None,
) -> DataFrame:
    """Derive updates from sampled events, append them to the update log, then publish them.

    The update log is written first and the stream records are made from this run's part of the
    saved log, so log and stream hold the same payloads. Records are routed by event_id and
    numbered after those already in the target's stream; one producer writes to a target at a
    time. The stream folder can be read by ``envelope_stream``.
    """
    root = target or new_run_dir(spark, "publish_updates")
    sampled = ops.sample_events(spark, read_producer_log(spark, data_dir), n, seed)
    updates = ops.derive_updates(sampled, seed, sent_at)
    log_path = f"{root}/sent/updates/run={uuid.uuid4().hex}"
    updates.select("draw", "line_id", "event_id", "ticker", F.col("payload").alias("line")).write.mode(
        "errorifexists"
    ).parquet(log_path)
    saved = spark.read.parquet(log_path)
    stream = f"{root}/stream"
    newest = _newest(spark, stream, ENVELOPE, "seq")
    envelopes = saved.select(
        (F.col("draw") + F.lit(0 if newest is None else newest + 1)).alias("seq"),
        ops.route(F.col("event_id"), shards).alias("shard"),
        F.col("event_id").alias("partition_key"),
        F.col("line").alias("payload"),
        F.current_timestamp().alias("arrival_time"),
    )
    envelopes.write.mode("append").parquet(stream)
    return saved.select("line_id", "event_id", "ticker", F.col("line").alias("payload"))


def _newest(spark: SparkSession, folder: str, schema, number: str) -> int | None:
    """The greatest ``number`` in a folder of Parquet files; None without rows."""
    return spark.read.schema(schema).parquet(folder).agg(F.max(number)).first()[0] if fs.exists(spark, folder) else None


def replay_producer_log(spark: SparkSession, data_dir: str, target: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Publish the saved log as stream records and rebuild the keyed table from that stream.

    A line's number becomes the record's ``seq``. Lines that don't decode or have no event_id go to
    ``quarantine``. A second run on the same ``target`` publishes only lines with greater numbers
    than those already there. Returns the newest tick of each event_id, read back from the table.
    """
    root = target or new_run_dir(spark, "replay_producer_log")
    stream, quarantine = f"{root}/stream", f"{root}/quarantine"
    refused = "line_id bigint, log_file string, line string, reason string"
    folders = {"sent": (stream, ENVELOPE, "seq"), "refused": (quarantine, refused, "line_id")}
    seen = {name: _newest(spark, *folder) for name, folder in folders.items()}
    log = read_producer_log(spark, data_dir)
    if None not in seen.values():
        log = log.where(F.col("line_id") > min(seen.values()))
    after = lambda name: F.lit(True) if seen[name] is None else F.col("line_id") > seen[name]
    reason = F.coalesce("reject_reason", F.when(F.col("event_id").isNull(), F.lit(NULL_KEY)))
    lines = stage(decode_payload(ops.trimmed_lines(log), "line").withColumn("reason", reason), "replayed_lines")
    lines.where(F.col("reason").isNotNull() & after("refused")).select(
        "line_id", "log_file", "line", "reason"
    ).write.mode("append").parquet(quarantine)
    records = lines.where(F.col("reason").isNull() & after("sent")).select(
        F.col("line_id").alias("seq"), ops.route(F.col("event_id"), shards).alias("shard"),
        F.col("event_id").alias("partition_key"), F.col("line").alias("payload"), F.current_timestamp().alias("arrival_time"),
    )
    records.repartitionByRange("seq").sortWithinPartitions("seq").write.mode("append").parquet(stream)
    paths = IngestPaths(f"{root}/ingest")
    await_all(start_cow_upsert(spark, envelope_stream(spark, stream), paths, {"availableNow": True}, view="ticks_replayed"))
    return KeyedTable(spark, paths.table).read_compacted().select("event_id", "ticker", "price", "event_time")


def reconcile_log_to_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved log line with the number of distinct stream records carrying it exactly."""
    return ops.reconcile_log_to_stream(
        read_producer_log(spark, data_dir), read_envelopes(spark, data_dir)
    )


def encode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed rows in the wire format, routed by event_id, ready to replay into a stream."""
    return ops.encode_ticks(read_keyed_changes(spark, data_dir))


def generate_ticks(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """A synthetic load as large as the stream, over the tickers the stream carries.

    The number of new events equals the stream's record count and tickers are drawn
    uniformly from the distinct tickers of its accepted records. Events are sent within the hour
    after the stream's newest arrival, so a rerun gives the same rows.
    """
    from ticklake.operators.generator import generate_ticks as generate
    from ticklake.operators.records import decode_ticks

    env = read_envelopes(spark, data_dir)
    n, newest = env.agg(F.count_distinct("seq"), F.unix_micros(F.max("arrival_time"))).first()
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("sent")), F.lit(3_600_000_000))
    tickers = stage(decode_ticks(env).select("ticker").dropna().distinct(), "tickers")
    return generate(spark, n, tickers, seed, F.timestamp_micros(F.lit(newest) + offset)).drop("row")
