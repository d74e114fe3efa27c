"""Synthetic tick load: new events with a fresh id, a uniform ticker and a uniform price.

Every value is derived from a hash of ``(seed, row number)``, never from a random generator,
so a rerun, a retried task or a different partitioning produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.codec import wire_payload
from ticklake.operators.ordered import with_position
from ticklake.operators.producer import route


def _hash_hex(seed: int, row: Column, salt: str) -> Column:
    return F.lpad(F.hex(F.xxhash64(F.lit(seed), row, F.lit(salt))), 16, "0")


def _uuid4(seed: int, row: Column) -> Column:
    """A version-4 UUID text built from two 64-bit hashes of ``(seed, row)``."""
    h = F.lower(F.concat(_hash_hex(seed, row, "id-a"), _hash_hex(seed, row, "id-b")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def _unit(seed: int, row: Column, salt: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), row, F.lit(salt)), F.lit(1 << 53)).cast("double") / F.lit(
        float(1 << 53)
    )


def generate_ticks(
    spark: SparkSession, n: int, tickers: DataFrame, seed: int = 0,
    sent_at: Column | None = None, shards: int = 16,
) -> DataFrame:
    """``n`` new ticks as stream records: ``partition_key, shard, payload`` plus the fields.

    The ticker is uniform over the rows of ``tickers`` (a written or small table of distinct
    texts in a column of that name, which is read several times), the price uniform in [0, 100] rounded to two
    decimals (halves to even, as the producer rounds) and the event time is ``sent_at``
    (default: now) in the wire layout.
    """
    choices = tickers.count()
    if not choices:
        raise ValueError("generate_ticks needs at least one ticker")
    hashed = tickers.select("ticker", F.shiftrightunsigned(F.xxhash64("ticker"), 2).alias("_hash"))
    numbered = with_position(hashed, "_hash", "_pick").drop("_hash")
    row = F.col("id")
    at = sent_at if sent_at is not None else F.current_timestamp()
    pick = F.floor(_unit(seed, row, "ticker") * choices).cast("bigint")
    ticks = spark.range(n).withColumn("_pick", pick).join(numbered, "_pick").select(
        row.alias("row"),
        _uuid4(seed, row).alias("event_id"),
        "ticker",
        F.bround(_unit(seed, row, "price") * 100.0, 2).alias("price"),
        F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("event_time"),
    )
    return ticks.select(
        "row", "event_id", "ticker", "price", "event_time",
        F.col("event_id").alias("partition_key"),
        route(F.col("event_id"), shards).alias("shard"),
        wire_payload(F.col("event_id"), F.col("event_time"), F.col("ticker"), F.col("price")).alias("payload"),
    )
