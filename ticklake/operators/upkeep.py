"""Plan the upkeep of a keyed table from a listing of its storage: what to delete, what to merge."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.table_files import committed_files
from ticklake.session import stage

_COMMIT = r"^(changes/_batch_id|snapshots/as_of)=([0-9]+)/"
#: Files of one partition that a task packs at once.
FILES_PER_SLICE = 10_000


def removable_files(listing: DataFrame, retain: int = 4) -> DataFrame:
    """Files that no read of the last ``retain`` commits needs: file_path, reason and bytes.

    ``leftover``: of a task that died. ``unfinished``: of a write without its ``_SUCCESS`` marker.
    ``superseded``: older than the newest finished snapshot that all these reads can start from.
    Files outside of commit folders stay. Nothing may be writing to the table meanwhile.
    """
    files = listing.select("file_path", "bytes", F.regexp_extract("file_path", _COMMIT, 1).alias("area"), F.regexp_extract("file_path", _COMMIT, 2).try_cast("bigint").alias("commit"))
    files = files.where(F.col("commit").isNotNull())
    finished = files.where(F.col("file_path").rlike(_COMMIT + r"_SUCCESS\z")).select("area", "commit", F.lit(True).alias("finished")).distinct()
    snapshot = F.col("area") == "snapshots/as_of"
    last = finished.where(~snapshot).agg(F.max("commit")).first()[0]
    base = None if last is None else finished.where(snapshot & (F.col("commit") <= last - retain + 1)).agg(F.max("commit")).first()[0]
    old = F.lit(False) if base is None else F.when(snapshot, F.col("commit") < base).otherwise(F.col("commit") <= base)
    reason = (
        F.when(F.array_contains(F.split("file_path", "/"), "_temporary"), "leftover")
        .when(F.col("finished").isNull(), "unfinished")
        .when(old, "superseded")
    )
    return files.join(finished, ["area", "commit"], "left").select("file_path", reason.alias("reason"), "bytes").where("reason IS NOT NULL")


def _pack(files: pd.DataFrame, target: int) -> pd.DataFrame:
    """Fill one group after the other. Two files over half the target never fit together, so they begin groups."""
    files = files.sort_values(["bytes", "name"], ascending=[False, True])
    groups, held = [], target + 1
    for name, size in zip(files["name"], files["bytes"]):
        if held + size > target:
            first, held = name, 0
        groups.append(first)
        held += size
    return files.assign(into=groups)


def plan_file_rewrite(listing: DataFrame, target: int = 32_768) -> DataFrame:
    """Groups of small change files that make one file of at most ``target`` bytes each.

    Columns: file_path, partition, bytes, group_no and group_bytes. Files are packed slice by slice,
    so a partition of any size is spread over many tasks. A full group holds more than half the target,
    so only the one unfilled group of each slice is packed again with the others of its partition, and
    the last one joins the smallest group if that has room. No two groups then fit into one.
    """
    counted = committed_files(listing.withColumn("row_count", F.col("file_path"))).where("area = 'changes'")
    small = counted.select(F.col("row_count").alias("name"), "partition", "bytes").where(F.col("bytes") < target)
    small = stage(small, "rewrite_files")
    slices = max(1, small.count() // FILES_PER_SLICE)
    schema = "name string, partition string, bytes long, into string"

    def packed(files: DataFrame, *by) -> DataFrame:
        return stage(files.groupBy("partition", *by).applyInPandas(lambda rows: _pack(rows[["name", "partition", "bytes"]], target), schema), "rewrite_groups")

    def sums(groups: DataFrame) -> DataFrame:
        return groups.groupBy("partition", F.col("into").alias("name")).agg(F.sum("bytes").alias("bytes"))

    first = packed(small, F.pmod(F.xxhash64("name"), F.lit(slices)))
    unfilled = sums(first).where(F.col("bytes") * 2 <= target)
    again = packed(unfilled).select("partition", F.col("name").alias("into"), F.col("into").alias("second"))
    groups = stage(first.join(again, ["partition", "into"], "left").select("name", "partition", "bytes", F.coalesce("second", "into").alias("into")), "rewrite_groups")
    two = sums(groups).groupBy("partition").agg(F.min(F.struct("bytes", "name")).alias("least"), F.count("*").alias("n"))
    other = sums(groups).join(two, "partition").where("name != least.name").groupBy("partition").agg(F.min(F.struct("bytes", "name")).alias("next"), F.first("least").alias("least"))
    join = other.where(F.col("least.bytes") + F.col("next.bytes") <= target).select("partition", F.col("least.name").alias("into"), F.col("next.name").alias("second"))
    groups = groups.join(join, ["partition", "into"], "left").withColumn("into", F.coalesce("second", "into"))
    numbered = groups.groupBy("partition", "into").agg(F.sum("bytes").alias("group_bytes")).withColumn("group_no", F.xxhash64("into"))
    return groups.join(numbered, ["partition", "into"]).select(F.col("name").alias("file_path"), "partition", "bytes", "group_no", "group_bytes")
