"""The append-only JSON tick table: reading, file statistics, replay detection, rewrite.

The table is a folder of JSON-lines files under ``ticker=<value>/`` partitions. Files or
folders whose name starts with ``.`` or ``_`` are not part of it (unfinished files, commit
markers). A table can be read from its folder, or from a *listing* of its lines
(``file_path, line_no, line``) when the files are known only as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ticklake.schemas import JSON_LINE, SINK_ROW

# Partition values that stand for a NULL ticker: the name other stream writers use and
# the one Spark's writer uses.
NULL_PARTITION_VALUES = ("__DEFAULT_PARTITION__", "__HIVE_DEFAULT_PARTITION__")
SINK_COLUMNS = [f.name for f in SINK_ROW.fields]
# Lines repeat the ticker exactly, since folder names can't tell an empty text from NULL.
STORED_LINE = StructType([*JSON_LINE.fields, StructField("_ticker", StringType()), StructField("ticker", StringType())])


def hidden(file_path: Column | str = "file_path") -> Column:
    """True when a file or any folder on its path starts with ``.`` or ``_``."""
    c = F.col(file_path) if isinstance(file_path, str) else file_path
    return c.rlike(r"(^|/)[._]")


def partition_of(file_path: Column | str = "file_path") -> Column:
    """The first path segment, e.g. ``ticker=KVRA``."""
    c = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.substring_index(c, "/", 1)


def _partition_value(segment: Column) -> Column:
    raw = F.regexp_extract(segment, r"^ticker=(.*)$", 1)
    # Partition folders escape special characters as %XX; '+' is not an escape there.
    decoded = F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))
    return F.when(raw.isin(*NULL_PARTITION_VALUES), F.lit(None).cast("string")).otherwise(
        decoded
    )


def rows_from_lines(lines: DataFrame) -> DataFrame:
    """Rows of the JSON table given as a listing of its lines.

    Only visible files count; ``ticker`` comes from the ``ticker=`` folder and the other
    columns from each line's JSON fields. A line written twice counts twice.
    """
    visible = lines.where(~hidden("file_path"))
    parsed = F.from_json(F.col("line"), JSON_LINE)
    return visible.select(
        parsed.alias("_j"), _partition_value(partition_of("file_path")).alias("ticker")
    ).select(
        F.col("_j.event_id").alias("event_id"),
        "ticker",
        F.col("_j.price").alias("price"),
        F.col("_j.event_time").alias("event_time"),
        F.col("_j.processing_time").alias("processing_time"),
    )


def read_json_table(spark: SparkSession, root: str, infer: bool = True) -> DataFrame:
    """Read the table's folder: columns inferred from the files, ticker from the folders.

    Partition values stay text (partition type inference is off), hidden files are skipped
    by Spark's file listing, and the columns are brought to the sink types. Where lines carry
    ``_ticker`` it is the ticker, since folder names can't tell an empty text from NULL.
    """
    reader = spark.read
    if not infer:
        reader = reader.schema(StructType([f for f in STORED_LINE.fields if f.name != "ticker"]))
    df = reader.json(root)
    if "_ticker" in df.columns and "ticker" in df.columns:
        df = df.withColumn("ticker", F.coalesce("_ticker", "ticker"))
    cols = []
    for f in SINK_ROW.fields:
        cols.append(
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        )
    return df.select(*cols)


def write_json_table(rows: DataFrame, target: str) -> None:
    """Write sink rows as JSON lines in ticker folders."""
    exact = rows.select(*SINK_COLUMNS, F.col("ticker").alias("_ticker"))
    exact.write.mode("errorifexists").option("ignoreNullFields", "false").partitionBy("ticker").json(target)


def replayed_lines(lines: DataFrame) -> DataFrame:
    """Lines occurring more than once within a partition, with copies and files holding them."""
    visible = lines.where(~hidden("file_path")).select(
        partition_of("file_path").alias("partition"), "line", "file_path"
    )
    per_file = visible.groupBy("partition", "line", "file_path").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_file.groupBy("partition", "line")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") > 1)
    )


def latest_by_processing_time(rows: DataFrame) -> DataFrame:
    """Newest row of each non-NULL event_id by processing time.

    Ties go to the greater event_time, then ticker, then price; NULL ranks lowest.
    """
    order = F.struct("processing_time", "event_time", "ticker", "price")
    row = F.struct(*SINK_COLUMNS)
    return (
        rows.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.max_by(row, order).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in SINK_COLUMNS])
    )


def file_stats(lines: DataFrame) -> DataFrame:
    """Per partition: visible files, their lines, most and mean lines per file, hidden files."""
    per_file = lines.groupBy(
        partition_of("file_path").alias("partition"),
        "file_path",
        hidden("file_path").alias("is_hidden"),
    ).agg(F.count(F.lit(1)).alias("n"))
    vis = ~F.col("is_hidden")
    files = F.count(F.when(vis, F.lit(1)))
    line_count = F.coalesce(F.sum(F.when(vis, F.col("n"))), F.lit(0)).cast("bigint")
    return per_file.groupBy("partition").agg(
        files.alias("files"),
        line_count.alias("line_count"),
        F.max(F.when(vis, F.col("n"))).alias("max_lines"),
        F.try_divide(line_count.cast("double"), files.cast("double")).alias("avg_lines"),
        F.count(F.when(F.col("is_hidden"), F.lit(1))).alias("hidden_files"),
    )


def rewrite_layout(
    spark: SparkSession, rows: DataFrame, target: str, max_rows_per_file: int = 1_000_000
) -> DataFrame:
    """Rewrite the table's rows into ``target``: fewer, larger files by ticker, sorted by key.

    Rows are range-partitioned by ``(ticker, event_id)`` so each task writes a contiguous
    slice (a hot ticker is split by key), sorted by key within each file, and no file holds
    more than ``max_rows_per_file`` rows. Readers switch by reading ``target`` once the write
    has committed. Returns the rewritten table read back.
    """
    (
        rows.select(*SINK_COLUMNS, F.col("ticker").alias("_ticker"))
        .repartitionByRange("ticker", "event_id")
        .sortWithinPartitions("ticker", "event_id")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", str(max_rows_per_file))
        .option("ignoreNullFields", "false")
        .partitionBy("ticker")
        .json(target)
    )
    return read_json_table(spark, target, infer=False)
