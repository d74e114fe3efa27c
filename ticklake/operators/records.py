"""Stream-record operators: de-duplication, decoding, projection to sink rows.

A stream may deliver one record several times; such copies are identical rows sharing a
``seq``. ``distinct_records`` collapses them with a hash aggregate on ``seq`` (partial
aggregation before the shuffle; ``seq`` values are unique per record, so the shuffle is
evenly spread whatever the key skew of the stream).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.codec import decode_payload
from ticklake.functions.time import epoch_millis, ms_part, timestamp_text


def distinct_records(envelopes: DataFrame) -> DataFrame:
    """One row per ``seq``; copies of a record are identical, so any copy stands for all."""
    return envelopes.dropDuplicates(["seq"])


def dedupe_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` with ``deliveries`` = how many rows carried it."""
    return envelopes.groupBy("seq").agg(
        F.first("shard").alias("shard"),
        F.first("partition_key").alias("partition_key"),
        F.first("payload").alias("payload"),
        F.first("arrival_time").alias("arrival_time"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def with_decoded(envelopes: DataFrame) -> DataFrame:
    """Envelopes plus decoded ``event_id, ticker, price, event_time`` and ``reject_reason``."""
    return decode_payload(envelopes, "payload")


def decoded_records(envelopes: DataFrame, *keep: str) -> DataFrame:
    """Distinct records, decoded before the de-duplication shuffle.

    Only the decoded columns (plus ``keep``) cross the network. Filters on the outcome are
    applied above the de-duplication, which keeps the optimizer from copying the whole
    decoding expression into a filter below it (it would then be computed twice).
    """
    cols = ["seq", "shard", *keep, "event_id", "ticker", "price", "event_time", "reject_reason"]
    return distinct_records(with_decoded(envelopes).select(*cols))


def decode_ticks(envelopes: DataFrame) -> DataFrame:
    """Accepted records, decoded: ``seq, shard, event_id, ticker, price, event_time, arrival_time``."""
    decoded = decoded_records(envelopes, "arrival_time")
    return decoded.where(F.col("reject_reason").isNull()).select(
        "seq", "shard", "event_id", "ticker", "price", "event_time", "arrival_time"
    )


def decode_rejects(envelopes: DataFrame) -> DataFrame:
    """Records that fail decoding: ``seq, shard, partition_key, payload, reason``.

    Accepted records cross the network without their payload.
    """
    rejected = F.col("reject_reason").isNotNull()
    decoded = with_decoded(envelopes).select(
        "seq", "shard", "reject_reason", *[F.when(rejected, F.col(c)).alias(c) for c in ("partition_key", "payload")]
    )
    return distinct_records(decoded).where(F.col("reject_reason").isNotNull()).select(
        "seq", "shard", "partition_key", "payload", F.col("reject_reason").alias("reason")
    )


def shard_peek(envelopes: DataFrame, shard: int = 0) -> DataFrame:
    """One shard's records from the oldest, decoded, with a reason where decoding failed."""
    one = distinct_records(envelopes.where(F.col("shard") == F.lit(shard)))
    return (
        with_decoded(one)
        .select("seq", "event_id", "event_time", "ticker", "price", "reject_reason")
        .orderBy("seq")
    )


def project_ticks(ticks: DataFrame, clock: Column | None = None) -> DataFrame:
    """Sink rows of decoded ticks: times as epoch milliseconds, processing time stamped.

    ``clock`` gives each record's processing time (default: the current time).
    """
    stamp = clock if clock is not None else F.current_timestamp()
    return ticks.select(
        "seq",
        "event_id",
        "ticker",
        "price",
        epoch_millis("event_time").alias("event_time"),
        epoch_millis(stamp).alias("processing_time"),
    )


def epoch_views(ticks: DataFrame) -> DataFrame:
    """Each decoded event time as epoch ms, as text and as its millisecond-of-second part."""
    return ticks.select(
        "seq",
        epoch_millis("event_time").alias("event_ms"),
        timestamp_text("event_time").alias("event_text"),
        ms_part("event_time").alias("ms_part"),
    )
