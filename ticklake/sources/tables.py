"""Batch and stream readers for the Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``. Every reader
takes the folder as an argument; column pruning and filters reach the Parquet scan because
nothing here materialises rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.schemas import ENVELOPE, KEYED_ROW
from ticklake.session import use_utc

ENVELOPES = "tick_envelopes"
KEYED_CHANGES = "keyed_changes"
JSON_SINK_LINES = "json_sink_lines"
CHECKPOINTS = "stream_checkpoints"
METRIC_POINTS = "metric_points"
PRODUCER_LOG = "producer_log"
KEYED_TABLE_FILES = "keyed_table_files"


def table_path(data_dir: str, table: str) -> str:
    """The Parquet dataset of ``table`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, table))


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records as received: ``seq, shard, partition_key, payload, arrival_time``.

    Rows sharing a ``seq`` are copies of one record delivered more than once.
    """
    df = _read(spark, data_dir, ENVELOPES)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])


def envelope_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read envelope Parquet files as a stream with the fixed envelope schema.

    ``source`` is a folder that receives envelope files, or a path pattern. Files are taken in
    modification order, ``max_files_per_trigger`` at a time.
    """
    use_utc(spark)
    reader = spark.readStream.schema(ENVELOPE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def envelope_stream_of(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """The ``tick_envelopes`` table of a data folder read as a stream.

    The path is a pattern, which the file source accepts for a table that is a single file as
    well as for a folder of many.
    """
    return envelope_stream(spark, f"{data_dir.rstrip('/')}/{ENVELOPES}.parque[t]", **kwargs)


def read_keyed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows of a merge-on-read keyed tick table."""
    return _read(spark, data_dir, KEYED_CHANGES)


def keyed_changes_stream_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``keyed_changes`` table of a data folder read as a stream."""
    use_utc(spark)
    return spark.readStream.schema(KEYED_ROW).parquet(f"{data_dir.rstrip('/')}/{KEYED_CHANGES}.parque[t]")


def read_keyed_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage listing of a keyed table: ``file_path, row_count, bytes, modified_at``."""
    return _read(spark, data_dir, KEYED_TABLE_FILES)


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of the append-only JSON table: ``file_path, line_no, line``."""
    return _read(spark, data_dir, JSON_SINK_LINES)


def read_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved consumer positions per shard."""
    return _read(spark, data_dir, CHECKPOINTS)


def read_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric data points pushed by the monitor."""
    return _read(spark, data_dir, METRIC_POINTS)


def read_producer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the producer saved as it sent ticks."""
    return _read(spark, data_dir, PRODUCER_LOG)
