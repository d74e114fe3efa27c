"""What the commits of a keyed table say about its past: which version was current when, and what
compacting it more or less often costs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.operators.keyed import latest_by_key
from ticklake.operators.replay import finished_snapshots
from ticklake.sources import fs

VERSION_COLUMNS = ["_seq", "event_id", "ticker", "price", "event_time"]
HISTORY = "_seq bigint, event_id string, ticker string, price double, event_time bigint, valid_from bigint, valid_to bigint"


def versions(changes: DataFrame, columns: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """Each version that readers could see, with the commits from which and until which it was current.

    A commit shows a key's last row only. ``valid_to`` is the commit of the key's next version, NULL
    for the current one. The window holds one row per commit of a key, however often it was written.
    """
    rows = changes.select(*dict.fromkeys([*columns, "event_id", "_batch_id", "_seq"]))
    seen = latest_by_key(rows, ("event_id", "_batch_id"), ("_seq",))
    following = F.lead("_batch_id").over(Window.partitionBy("event_id").orderBy("_batch_id"))
    return seen.select(*columns, F.col("_batch_id").alias("valid_from"), following.alias("valid_to"))


def extend_history(spark: SparkSession, changes: DataFrame, root: str) -> None:
    """Add the commits of ``changes`` that the history under ``root`` doesn't hold yet.

    Each run writes one folder: versions whose validity has ended, never written again, and those still
    current after its last commit. It counts once Spark's ``_SUCCESS`` is there, so readers see all of a
    run or nothing. Rows that arrive for a commit already applied are not taken up.
    """
    done = finished_snapshots(spark, root)
    rows = changes.where(F.col("_batch_id") > max(done)) if done else changes
    last = rows.agg(F.max("_batch_id")).first()[0]
    if last is None:
        return
    rows = rows.where(F.col("_batch_id") <= last).select(*VERSION_COLUMNS, "_batch_id")
    if done:
        current = _stored(spark, done, current=True)
        rows = current.select(*VERSION_COLUMNS, F.col("valid_from").alias("_batch_id")).unionByName(rows)
    spans = versions(rows).withColumn("is_current", F.col("valid_to").isNull())
    spans.write.partitionBy("is_current").parquet(f"{root.rstrip('/')}/run={uuid.uuid4().hex}/as_of={last}")


def _stored(spark: SparkSession, done: dict[int, str], current: bool) -> DataFrame:
    """Versions still current after the newest of the runs ``done``, or those that ended in any of them."""
    folders = [done[max(done)]] if current else done.values()
    wanted = {f"{folder}/is_current={str(current).lower()}" for folder in folders}
    root = done[max(done)].rsplit("/run=", 1)[0]
    found = [path for path in fs.glob(spark, f"{root}/run=*/as_of=*/is_current=*") if path in wanted]
    return spark.read.schema(HISTORY).parquet(*found) if found else spark.createDataFrame([], HISTORY)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions with their validity. Those current at commit n have ``valid_from <= n`` and a
    ``valid_to`` that is NULL or greater than n."""
    done = finished_snapshots(spark, root)
    if not done:
        return spark.createDataFrame([], HISTORY)
    return _stored(spark, done, current=False).unionByName(_stored(spark, done, current=True))


def compaction_interval_cost(changes: DataFrame) -> DataFrame:
    """Cost of compacting after every k-th commit, for each k from 1 to the number of commits.

    ``rows_written`` is what the compactions write, each the whole table; ``avg_pending`` and
    ``max_pending`` are the change rows that readers still have to merge after a commit. The table is read
    into one row per commit. Interval k then needs only the commits where its N/k stretches start and
    end, N log N rows in all instead of N for each interval.
    """
    first_seen = changes.groupBy("event_id").agg(F.min("_batch_id").alias("_batch_id"))
    added = first_seen.groupBy("_batch_id").agg(F.count("*").alias("added"))
    commits = changes.groupBy("_batch_id").agg(F.count("*").alias("written")).join(added, "_batch_id", "left")
    so_far = Window.orderBy("_batch_id").rowsBetween(Window.unboundedPreceding, 0)
    totals = commits.select(
        F.count("*").over(so_far).alias("commit_no"),
        F.sum("written").over(so_far).alias("changes"),
        F.coalesce(F.sum("added").over(so_far), F.lit(0)).alias("keys"),
    )
    whole = totals.agg(F.max("commit_no").alias("commits"), F.sum("changes").alias("all_changes"))
    intervals = whole.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), "commits")).alias("k")).where("commits > 0")
    stretches = intervals.select("*", F.expr("explode(sequence(0L, commits div k))").alias("nth")).select(
        "k", "commits", "all_changes", (F.col("nth") * F.col("k")).alias("start"),
        F.least((F.col("nth") + 1) * F.col("k") - 1, "commits").alias("end"),
    )
    at_start = totals.select(F.col("commit_no").alias("start"), F.col("changes").alias("merged"), "keys")
    at_end = totals.select(F.col("commit_no").alias("end"), F.col("changes").alias("reached"))
    known = stretches.join(at_start, "start", "left").join(at_end, "end", "left").na.fill(0, ["merged", "keys", "reached"])
    # Changes merged at a stretch's start are not pending after any of its commits.
    merged = F.sum(F.col("merged") * (F.col("end") - F.col("start") + 1))
    return known.groupBy("k").agg(
        (F.count("*") - 1).alias("compactions"),
        F.sum("keys").alias("rows_written"),
        ((F.first("all_changes") - merged) / F.first("commits")).alias("avg_pending"),
        F.max(F.col("reached") - F.col("merged")).alias("max_pending"),
    )
