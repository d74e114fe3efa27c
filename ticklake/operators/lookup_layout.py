"""A file layout in which a key, or a moment, is found in few files.

Rows are cut by key into about sqrt(files) stripes of equal size, and each stripe by time into files. A
key then lies in the range of one stripe's files only, a moment in that of about one file per stripe.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators.ordered import with_position


def write_for_lookups(rows: DataFrame, target: str, files: int = 64, key: str = "event_id", moment: str = "event_time") -> None:
    """Write ``rows``, unique in ``key``, to ``files`` files of equal row counts (fewer if there are fewer rows).

    Places in both orders are counted exactly over ranges of rows, so files stay even whatever the values
    are. Rows without a ``moment`` come first in their stripe. ``target`` must be a new folder.
    """
    by_key = with_position(rows, key, "_place")
    count = by_key.count()
    files = max(1, min(files, count))
    stripes = math.isqrt(files - 1) + 1
    # Stripes are cut where a file ends, so that no file reaches into two of them.
    stripe = F.expr(f"((_place * {files}L) div {max(count, 1)}L) * {stripes}L div {files}L")
    by_time = with_position(by_key.withColumn("_order", F.struct(stripe.alias("stripe"), moment, key)).drop("_place"), "_order", "_place")
    file_no = F.expr(f"cast((_place * {files}L) div {max(count, 1)}L as int)")
    dealt = by_time.repartitionById(files, file_no).sortWithinPartitions(key)
    dealt.select(*rows.columns).write.option("maxRecordsPerFile", "0").parquet(target)


def measure_files(spark: SparkSession, target: str, key: str = "event_id", moment: str = "event_time") -> DataFrame:
    """Rows of each file under ``target`` and the range of its keys and moments, as read from the files."""
    rows = spark.read.parquet(target).select(key, moment, F.col("_metadata.file_name").alias("file"))
    return rows.groupBy(F.regexp_extract("file", r"^part-(\d+)", 1).cast("bigint").alias("file_no")).agg(
        F.count("*").alias("row_count"),
        *[f(c).alias(f"{name}_{c}") for c in (key, moment) for name, f in (("min", F.min), ("max", F.max))],
    )
