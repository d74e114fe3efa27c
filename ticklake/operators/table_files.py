"""What a keyed table's files and commits look like, from a listing of its storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AREAS = ("changes", "snapshots")


def committed_files(listing: DataFrame) -> DataFrame:
    """Data files of finished writes: ``area, folder, partition, row_count, bytes``.

    A file lies at ``area/commit folder/ticker=.../name``; its write is finished when the commit
    folder holds a ``_SUCCESS`` marker. Leftovers of dead tasks and unfinished writes are left out.
    """
    parts = listing.withColumn("_p", F.split("file_path", "/"))
    area, folder = F.col("_p")[0].alias("area"), F.col("_p")[1].alias("folder")
    finished = parts.where((F.size("_p") == 3) & (F.get("_p", F.lit(2)) == "_SUCCESS")).select(area, folder)
    name = F.get("_p", F.lit(3))
    data = parts.where(
        (F.size("_p") == 4)
        & F.get("_p", F.lit(0)).isin(*AREAS)
        & F.startswith(F.get("_p", F.lit(2)), F.lit("ticker="))
        & ~F.substring(name, 1, 1).isin(".", "_")
    )
    files = data.select(area, folder, F.col("_p")[2].alias("partition"), "row_count", "bytes")
    return files.join(finished, ["area", "folder"], "left_semi")


def file_stats(listing: DataFrame) -> DataFrame:
    """Per area and ticker partition: commits, files, rows, bytes, largest and mean file."""
    return committed_files(listing).groupBy("area", "partition").agg(
        F.count_distinct("folder").alias("commits"),
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("max_bytes"),
        F.avg("bytes").alias("avg_bytes"),
    )


def commit_history(changes: DataFrame, listing: DataFrame) -> DataFrame:
    """Per commit: rows written, keys inserted, updated and moved, table size, files and bytes.

    A key's old version is its newest one in earlier commits. Totals run over one row per commit.
    """
    versions = changes.groupBy("event_id", "_batch_id").agg(
        F.max_by("ticker", "_seq").alias("ticker"),
        F.count(F.lit(1)).alias("n"),
        F.max("_commit_time").alias("_commit_time"),
    )
    by_key = Window.partitionBy("event_id").orderBy("_batch_id")
    steps = versions.withColumns({
        "is_new": F.lag(F.lit(True)).over(by_key).isNull(),
        "is_moved": ~F.col("ticker").eqNullSafe(F.lag("ticker").over(by_key)),
    })
    commits = steps.groupBy("_batch_id").agg(
        F.max("_commit_time").alias("_commit_time"),
        F.sum("n").alias("rows_written"),
        F.count_if("is_new").alias("inserted"),
        F.count_if(~F.col("is_new") & ~F.col("is_moved")).alias("updated"),
        F.count_if(~F.col("is_new") & F.col("is_moved")).alias("moved"),
    )
    written = committed_files(listing).where("area = 'changes'").groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")
    )
    so_far = Window.orderBy("_batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        commits.withColumn("total_keys", F.sum("inserted").over(so_far))
        .withColumn("folder", F.concat(F.lit("_batch_id="), F.col("_batch_id").cast("string")))
        .join(written, "folder", "left")
        .select(
            "_batch_id", "_commit_time", "rows_written", "inserted", "updated", "moved", "total_keys",
            F.coalesce("files", F.lit(0)).alias("files"), F.coalesce("bytes", F.lit(0)).alias("bytes"),
        )
    )
