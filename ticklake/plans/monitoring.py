"""Jobs over the pushed metric history (``metric_points``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import monitor
from ticklake.sources import read_metric_points


def metric_rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summary of every metric and table, repeated pushes counted once."""
    return monitor.rollup_hourly(read_metric_points(spark, data_dir))


def metric_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes inside each metric's span in which the once-a-minute monitor pushed nothing."""
    return monitor.gaps(read_metric_points(spark, data_dir))


def latency_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency points above three times the median of the previous hour (at least 10 points)."""
    return monitor.latency_spikes(read_metric_points(spark, data_dir))


def count_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per minute between successive row-count points of each table."""
    return monitor.count_growth_rate(read_metric_points(spark, data_dir))


def view_count_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute: JSON and read-optimized row counts and how far the keyed view trails."""
    return monitor.view_count_gap(read_metric_points(spark, data_dir))
