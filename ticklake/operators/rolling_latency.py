"""Delay quantiles over the past day, hour by hour, from one stored sketch per table and hour."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.time import floor_div
from ticklake.operators.replay import finished_snapshots
from ticklake.operators.table_metrics import QUANTILES, delay

HOUR_MS = 3_600_000
# Size of the KLL sketches: about 0.3% rank error in about 30 KB each.
SKETCH_SIZE = 2048
SUMMARY = "table_name string, hour_no bigint, n bigint, sketch binary"
PARTS = "table_name string, part string"


class Source(NamedTuple):
    """A table that only grows: its stored rows, the column naming the commit or file that a row came
    with, and how stored rows become rows with ``event_time`` and ``processing_time``."""

    stored: DataFrame
    part: str
    to_rows: Callable[[DataFrame], DataFrame] = lambda stored: stored


def summarise_new_rows(spark: SparkSession, sources: dict[str, Source], root: str) -> None:
    """Store one sketch of the delays per table and hour, of the rows that no earlier run has seen.

    A run first notes the commits and files that are new, then reads only those, so late rows and lines
    written again count once too. It adds one folder, which counts once Spark's ``_SUCCESS`` is there.
    """
    done = finished_snapshots(spark, root)
    run, run_no = f"{root.rstrip('/')}/run={uuid.uuid4().hex}", max(done, default=-1) + 1
    parts = None
    for name, source in sources.items():
        named = source.stored.select(F.lit(name).alias("table_name"), F.col(source.part).cast("string").alias("part")).distinct()
        parts = named if parts is None else parts.unionByName(named)
    if done:
        seen = spark.read.schema(PARTS).parquet(*[f"{folder.rsplit('/', 1)[0]}/parts" for folder in done.values()])
        parts = parts.join(seen, ["table_name", "part"], "left_anti")
    parts.write.parquet(f"{run}/parts")
    new, news = spark.read.schema(PARTS).parquet(f"{run}/parts"), None
    for name, source in sources.items():
        unread = new.where(F.col("table_name") == name).select(F.col("part").cast(source.stored.schema[source.part].dataType).alias(source.part))
        timed = source.to_rows(source.stored.join(unread, source.part, "left_semi")).where("event_time IS NOT NULL AND processing_time IS NOT NULL")
        timed = timed.select(F.lit(name).alias("table_name"), floor_div(F.col("processing_time"), HOUR_MS).alias("hour_no"), delay().alias("delay"))
        news = timed if news is None else news.unionByName(timed)
    summaries = news.groupBy("table_name", "hour_no").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_bigint("delay", SKETCH_SIZE).alias("sketch")
    )
    summaries.write.parquet(f"{run}/as_of={run_no}")


def _summaries(spark: SparkSession, root: str) -> DataFrame:
    """One summary per table and hour, merged from those of all finished runs."""
    stored = spark.read.schema(SUMMARY).parquet(*finished_snapshots(spark, root).values())
    return stored.groupBy("table_name", "hour_no").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))


def rolling_quantiles(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Quantiles of the delays in each stored hour and the ``hours - 1`` before it, by merging sketches.

    Hours are dealt to blocks of ``hours``, each also to the next block, so a window never reaches beyond
    the at most ``2 * hours`` sketches of its block, however long the history is.
    """
    block = floor_div(F.col("hour_no"), hours)
    dealt = _summaries(spark, root).withColumn("own", block).withColumn("block", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    past = Window.partitionBy("table_name", "block").orderBy("hour_no").rangeBetween(1 - hours, 0)
    merged = dealt.select(
        "table_name", "hour_no", "own", "block", F.sum("n").over(past).alias("n"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).over(past).alias("sketch"),
    ).where("own = block")
    return merged.select(
        "table_name", F.timestamp_millis(F.col("hour_no") * HOUR_MS).alias("hour"), "n",
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(pct / 100)).alias(name) for name, pct in QUANTILES],
    )
