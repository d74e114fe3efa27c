"""Analyses of the pushed metric history (one data point per metric and table a minute)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _distinct(points: DataFrame) -> DataFrame:
    """Repeated pushes are identical rows; count them once."""
    return points.distinct()


def rollup_hourly(points: DataFrame) -> DataFrame:
    """Per metric, table and UTC hour: samples, non-NULL values, min/max/avg, last value."""
    last = F.max_by(F.col("value"), F.struct("ts", "value"))
    return (
        _distinct(points)
        .groupBy("metric_name", "table_name", F.date_trunc("hour", "ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count("value").alias("non_null"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("avg_value"),
            last.alias("last_value"),
        )
    )


def gaps(points: DataFrame) -> DataFrame:
    """Minutes inside each metric's span (first to last minute) without any data point."""
    minutes = points.select(
        "metric_name", "table_name", F.date_trunc("minute", "ts").alias("minute")
    ).distinct()
    spans = minutes.groupBy("metric_name", "table_name").agg(
        F.min("minute").alias("lo"), F.max("minute").alias("hi")
    )
    every = spans.select(
        "metric_name",
        "table_name",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("gap_minute"),
    )
    return every.join(
        minutes.withColumnRenamed("minute", "gap_minute"),
        ["metric_name", "table_name", "gap_minute"],
        "left_anti",
    )


def latency_spikes(
    points: DataFrame, window_minutes: int = 60, min_history: int = 10, factor: float = 3.0
) -> DataFrame:
    """Latency points above ``factor`` times the median of the previous ``window_minutes``.

    The median is the lower middle value of the points in ``[ts - window, ts)``; a point
    needs at least ``min_history`` such points to be judged.
    """
    lat = _distinct(
        points.where(F.col("metric_name").endswith("_latency") & F.col("value").isNotNull())
    ).withColumn("_us", F.unix_micros("ts"))
    span = window_minutes * 60 * 1_000_000
    w = (
        Window.partitionBy("metric_name", "table_name")
        .orderBy("_us")
        .rangeBetween(-span, -1)
    )
    hist = lat.withColumn("_prev", F.array_sort(F.collect_list("value").over(w)))
    n = F.size("_prev")
    baseline = F.element_at("_prev", ((n - 1) / 2).cast("int") + 1)
    return (
        hist.where(n >= min_history)
        .withColumn("baseline", baseline)
        .where(F.col("value") > F.lit(factor) * F.col("baseline"))
        .select("metric_name", "table_name", "ts", "value", "baseline")
    )


def count_growth_rate(points: DataFrame) -> DataFrame:
    """Rows per minute between successive row-count points of each table."""
    counts = _distinct(
        points.where(F.col("metric_name").endswith("_count") & F.col("value").isNotNull())
    ).withColumn("_us", F.unix_micros("ts"))
    w = Window.partitionBy("table_name").orderBy("_us", "value", "metric_name")
    prev_v = F.lag("value").over(w)
    prev_us = F.lag("_us").over(w)
    minutes = (F.col("_us") - prev_us).cast("double") / F.lit(60_000_000.0)
    rate = F.try_divide(F.col("value") - prev_v, minutes)
    return (
        counts.select("table_name", "ts", rate.alias("rows_per_min"), prev_us.alias("_p"))
        .where(F.col("_p").isNotNull())
        .drop("_p")
    )


def view_count_gap(points: DataFrame, front: str = "json_count", back: str = "mor_count") -> DataFrame:
    """Per minute with both metrics: the two counts (latest in the minute) and their gap."""
    both = points.where(F.col("metric_name").isin(front, back) & F.col("value").isNotNull())
    per_minute = both.groupBy(F.date_trunc("minute", "ts").alias("minute")).agg(
        F.max_by(F.when(F.col("metric_name") == front, F.col("value")),
                 F.when(F.col("metric_name") == front, F.struct("ts", "value"))).alias("a"),
        F.max_by(F.when(F.col("metric_name") == back, F.col("value")),
                 F.when(F.col("metric_name") == back, F.struct("ts", "value"))).alias("b"),
    )
    return per_minute.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        "minute",
        F.col("a").alias("json_count"),
        F.col("b").alias("mor_count"),
        (F.col("a") - F.col("b")).alias("gap"),
    )
