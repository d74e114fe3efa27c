"""Jobs over the append-only JSON table, given as a listing of its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import json_table as ops
from ticklake.plans.catalog import register_table, register_view
from ticklake.session import new_run_dir
from ticklake.sources import read_json_lines

JSON_VIEW = "ticks_json"


def discover_json_table(spark: SparkSession, data_dir: str, table: str = JSON_VIEW) -> DataFrame:
    """Lay out the listed lines as JSON files, find their columns and partitions, read them back.

    The catalog's ``table`` is pointed at the files, so a rerun picks up new partitions.
    """
    target = f"{new_run_dir(spark, 'discover_json_table')}/{table}"
    ops.write_json_table(ops.rows_from_lines(read_json_lines(spark, data_dir)), target)
    register_table(spark, table, target, "json", schema=ops.STORED_LINE)
    return ops.read_json_table(spark, target)


def json_replayed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines written more than once within a partition of the JSON table, with copies and files."""
    return ops.replayed_lines(read_json_lines(spark, data_dir))


def json_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A de-duplicated current view of the JSON table: newest row per event_id by processing time."""
    return ops.latest_by_processing_time(ops.rows_from_lines(read_json_lines(spark, data_dir)))


def json_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small-file measures per partition: visible files, lines, most and mean lines per file, hidden files."""
    return ops.file_stats(read_json_lines(spark, data_dir))


def rewrite_layout(
    spark: SparkSession, data_dir: str, max_rows_per_file: int = 1_000_000,
    target: str | None = None, view: str = JSON_VIEW,
) -> DataFrame:
    """Rewrite the JSON table into larger sorted files and switch the view to them."""
    target = target or f"{new_run_dir(spark, 'rewrite_layout')}/ticks_json"
    rows = ops.rows_from_lines(read_json_lines(spark, data_dir))
    out = ops.rewrite_layout(spark, rows, target, max_rows_per_file)
    register_view(out, view)
    return out
