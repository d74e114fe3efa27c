"""Producer-side jobs: sampling saved events, deriving updates, reconciling the log.

Random draws are derived from a hash of ``(seed, draw number)`` rather than from a random
generator, so the same seed gives the same rows however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.codec import decode_payload, encode_payload, is_json_object, wire_payload
from ticklake.operators.ordered import with_position
from ticklake.operators.records import distinct_records
from ticklake.session import stage

NEW_EVENTS_LOG = "sent/new.jsonl"
UPDATES_LOG = "sent/updates.jsonl"
_TRAILING_SPACE = r"[ \t\r\n]+$"


def trimmed_lines(log: DataFrame) -> DataFrame:
    """Log lines with trailing white space removed; lines left empty are dropped."""
    return log.withColumn("line", F.regexp_replace("line", _TRAILING_SPACE, "")).where(
        F.length("line") > 0
    )


def candidates(log: DataFrame) -> DataFrame:
    """Saved new events whose line is a JSON object: ``line_id, event_id, ticker, line``."""
    lines = trimmed_lines(log.where(F.col("log_file") == NEW_EVENTS_LOG))
    parsed = lines.select("line_id", "line", F.try_parse_json("line").alias("_v"))
    return parsed.where(is_json_object(F.col("line")) & F.col("_v").isNotNull()).select(
        "line_id",
        F.try_variant_get("_v", "$.event_id", "string").alias("event_id"),
        F.try_variant_get("_v", "$.ticker", "string").alias("ticker"),
        "line",
    )


def _uniform(seed: int, draw: Column, salt: str) -> Column:
    """A deterministic uniform number in [0, 1) from ``(seed, draw, salt)``."""
    h = F.xxhash64(F.lit(seed), draw, F.lit(salt))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def sample_events(
    spark: SparkSession, log: DataFrame, n: int | None, seed: int
) -> DataFrame:
    """``n`` independent uniform draws, with replacement, from the saved new events.

    Candidates get dense positions ``0..N-1`` by ``line_id``; draw ``i`` picks position
    ``floor(u_i * N)``. Draws and candidates meet in an equi-join on the position. With
    ``n=None`` there are as many draws as candidates.
    """
    staged = stage(candidates(log), "sample_candidates")
    total = staged.count()
    if total == 0:
        return staged.select(
            F.lit(None).cast("bigint").alias("draw"), "line_id", "event_id", "ticker", "line"
        ).limit(0)
    cand = with_position(staged, "line_id", "_pos")
    ids = cand.select(F.col("_pos").alias("id")) if n is None else spark.range(n)
    draws = ids.select(
        F.col("id").alias("draw"),
        F.floor(_uniform(seed, F.col("id"), "pick") * F.lit(total)).cast("bigint").alias("_pos"),
    )
    return draws.join(cand, "_pos").select("draw", "line_id", "event_id", "ticker", "line")


def derive_updates(
    sampled: DataFrame, seed: int, sent_at: Column | None = None
) -> DataFrame:
    """One update per draw: same event_id and ticker, a new price in [0, 100], sent now."""
    at = sent_at if sent_at is not None else F.current_timestamp()
    price = F.bround(_uniform(seed, F.col("draw"), "price") * 100.0, 2)
    text = F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return sampled.select(
        "draw",
        "line_id",
        "event_id",
        "ticker",
        wire_payload(F.col("event_id"), text, F.col("ticker"), price).alias("payload"),
    )


def encode_ticks(changes: DataFrame) -> DataFrame:
    """Keyed rows back in the wire format, routed by event_id, ready to replay."""
    return changes.select(
        "_seq",
        F.col("event_id").alias("partition_key"),
        encode_payload(
            F.col("event_id"), F.col("event_time"), F.col("ticker"), F.col("price")
        ).alias("payload"),
    )


def route(partition_key: Column, shards: int) -> Column:
    """The shard of a routing key: all records of one key share a shard."""
    return F.pmod(F.xxhash64(partition_key), F.lit(shards)).cast("int")


def reconcile_log_to_stream(log: DataFrame, envelopes: DataFrame) -> DataFrame:
    """For each non-empty log line: how many distinct stream records carry it exactly.

    Stream payloads are counted per distinct text first (partial aggregation folds a payload
    re-sent many times before the shuffle), then joined with the log on the text.
    """
    lines = trimmed_lines(log)
    decoded = decode_payload(lines.select("line_id", "log_file", "line"), "line", prefix="_d_")
    per_payload = (
        distinct_records(envelopes.select("seq", "payload"))
        .groupBy("payload")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    joined = decoded.join(per_payload, decoded["line"] == per_payload["payload"], "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    status = F.when(records == 0, "missing").when(records == 1, "once").otherwise("repeated")
    return joined.select(
        "line_id",
        "log_file",
        F.col("_d_event_id").alias("event_id"),
        records.alias("records"),
        status.alias("status"),
    )


__all__ = [
    "candidates",
    "derive_updates",
    "encode_ticks",
    "reconcile_log_to_stream",
    "route",
    "sample_events",
    "trimmed_lines",
]
