"""Jobs over the keyed change table (``keyed_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import keyed as ops
from ticklake.operators import table_files, upkeep
from ticklake.operators.keyed_table import KeyedTable
from ticklake.operators.replay import read_snapshot, replay_commits
from ticklake.plans.catalog import DATABASE, name_latest, name_snapshot, register_view
from ticklake.schemas import KEYED_COLUMNS
from ticklake.session import new_run_dir
from ticklake.sources import keyed_changes_stream_of, read_keyed_changes, read_keyed_table_files
from ticklake.streaming import views
from ticklake.streaming.ingest import await_all


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole row per event_id: the version written last."""
    return ops.latest_by_key(read_keyed_changes(spark, data_dir)).select(*KEYED_COLUMNS)


def latest_by_key_and_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (event_id, ticker): a moved key keeps a row in each ticker."""
    return ops.latest_by_key(read_keyed_changes(spark, data_dir), ("event_id", "ticker")).select(
        *KEYED_COLUMNS
    )


def read_compacted(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """The table as of compaction at commit ``n`` (default: the newest commit)."""
    return ops.read_compacted(read_keyed_changes(spark, data_dir), n).select(*KEYED_COLUMNS)


def _middle_commit(changes: DataFrame) -> int:
    """Commit halfway between the oldest and the newest; 0 for an empty table."""
    lo, hi = changes.agg(F.min("_batch_id"), F.max("_batch_id")).first()
    return 0 if lo is None else (lo + hi) // 2


def read_latest(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Compacted rows at ``n`` merged with every later change (default ``n``: the middle commit)."""
    changes = read_keyed_changes(spark, data_dir)
    return ops.read_latest(changes, _middle_commit(changes) if n is None else n).select(
        *KEYED_COLUMNS
    )


def read_changes(spark: SparkSession, data_dir: str, after: int = -1) -> DataFrame:
    """Change rows committed after ``after`` (default: all)."""
    return ops.read_changes(read_keyed_changes(spark, data_dir), after)


def expire_history(
    spark: SparkSession, data_dir: str, retain: int = 4, root: str | None = None
) -> DataFrame:
    """Clean a change table to the last ``retain`` commits; return the change rows kept.

    The change rows are laid out as a keyed table at ``root``; cleaning writes each key's
    last version up to the cutoff, removes the superseded change sets and records the
    cutoff, after which an incremental read from before it fails.
    """
    table = KeyedTable(
        spark, root or new_run_dir(spark, "expire_history"), ticker_folders_in_changes=False
    )
    table.import_changes(read_keyed_changes(spark, data_dir))
    table.expire(retain)
    return table.change_rows()


def stamp_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current row's writing commit and its stamp as epoch milliseconds."""
    return ops.stamp_commit(read_keyed_changes(spark, data_dir))


def key_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: versions, first and last commit, price and ticker, and whether it changed ticker."""
    return ops.key_version_history(read_keyed_changes(spark, data_dir))


def moved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive versions of a key whose tickers differ (stale rows for a per-partition upsert)."""
    return ops.moved_keys(read_keyed_changes(spark, data_dir))


def out_of_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions whose event time is older than their predecessor's although they win."""
    return ops.out_of_order_updates(read_keyed_changes(spark, data_dir))


def snapshot_diff(
    spark: SparkSession, data_dir: str, a: int | None = None, b: int | None = None
) -> DataFrame:
    """Changes between compactions at ``a < b`` (default: the middle and the newest commit)."""
    changes = read_keyed_changes(spark, data_dir)
    if a is None or b is None:
        lo, hi = changes.agg(F.min("_batch_id"), F.max("_batch_id")).first()
        b = (hi or 0) if b is None else b
        # A table with a single commit is compared with the empty table before it.
        a = min(((lo or 0) + b) // 2, b - 1) if a is None else a
    return ops.snapshot_diff(changes, a, b)


def ro_view_backlog(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Per ticker: current rows, and those the compacted view at ``n`` lacks or holds in an older version."""
    return ops.ro_view_backlog(read_keyed_changes(spark, data_dir), n)


def _commits(changes: DataFrame) -> list[int]:
    """Commit ids in ascending order: one row per commit reaches the driver."""
    return [r[0] for r in changes.select("_batch_id").distinct().orderBy("_batch_id").collect()]


def upsert_eager(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Copy-on-write replay: one snapshot per commit; returns the final snapshot."""
    return _replayed(spark, read_keyed_changes(spark, data_dir), root or new_run_dir(spark, "upsert_eager"))


def _replayed(spark: SparkSession, changes: DataFrame, root: str, **options) -> DataFrame:
    """The table after the last commit."""
    snapshots = replay_commits(spark, changes, root, **options)
    return read_snapshot(spark, snapshots[max(snapshots)]) if snapshots else changes.select(*KEYED_COLUMNS)


def cow_mor_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the eager table and the deferred table's latest view differ."""
    changes = read_keyed_changes(spark, data_dir)
    eager = _replayed(spark, changes, new_run_dir(spark, "cow_mor_equivalence"), retain=1)
    return ops.table_differences(eager, ops.read_latest(changes, _middle_commit(changes)))


def compact(
    spark: SparkSession,
    data_dir: str,
    n: int | None = None,
    commits: int = 1,
    seconds: float = 60.0,
    now_ms: int | None = None,
    root: str | None = None,
) -> DataFrame:
    """Compact pending changes after commit ``n`` (default: newest minus one) when due.

    The table at ``root`` holds the compacted snapshot at ``n`` and the change sets after
    it; when compaction is due a new snapshot is written and the read-optimized view is
    pointed at it, otherwise the view stays on the snapshot at ``n``.
    """
    changes = read_keyed_changes(spark, data_dir)
    if n is None:
        n = (changes.agg(F.max("_batch_id")).first()[0] or 0) - 1
    table = KeyedTable(spark, root or new_run_dir(spark, "compact"), ticker_folders_in_changes=False)
    table.write_snapshot(ops.read_compacted(changes, n), n)
    for b in [c for c in _commits(changes) if c > n]:
        table.write_change_set(changes.where(F.col("_batch_id") == b).drop("_batch_id"), b)
    table.compact(commits, seconds, now_ms)
    view = table.read_compacted()
    register_view(view, "ticks_mor_ro")
    return view.select(*KEYED_COLUMNS)


def maintain_keyed_table(
    spark: SparkSession, data_dir: str, retain: int = 4, root: str | None = None
) -> DataFrame:
    """Fold each commit's changes into a new snapshot and clean to ``retain`` commits; the last snapshot.

    After each step the change sets behind the oldest snapshot are gone, since it holds what is still
    needed of them.
    """
    changes = read_keyed_changes(spark, data_dir)
    return _replayed(spark, changes, root or new_run_dir(spark, "maintain_keyed_table"), retain=retain, ticker_folders=False)


def maintain_cow_table(spark: SparkSession, data_dir: str, retain: int = 4, root: str | None = None) -> DataFrame:
    """Build the copy-on-write table commit by commit, keeping the last ``retain`` snapshots.

    Returns rows and newest ``_seq`` per kept commit and ticker, read back from storage. A second
    run on the same ``root`` goes on after the last finished commit. Snapshots that an earlier,
    stopped run left behind are no longer read, but only their own run removes files.
    """
    changes = read_keyed_changes(spark, data_dir)
    snapshots = replay_commits(spark, changes, root or new_run_dir(spark, "maintain_cow_table"), retain)
    kept = changes.select(*KEYED_COLUMNS, F.col("_batch_id").alias("as_of")).limit(0)
    for commit, folder in list(snapshots.items())[-retain:]:
        kept = kept.unionByName(read_snapshot(spark, folder).withColumn("as_of", F.lit(commit).cast("bigint")))
    return kept.groupBy(F.col("as_of").alias("_batch_id"), "ticker").agg(
        F.count("*").alias("row_count"), F.max("_seq").alias("last_seq")
    )


def register_keyed_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write both kinds of keyed table, register them, and move the names along with later commits.

    Commits up to the middle one are compacted; the later ones are merged into the copy-on-write
    table and wait as change sets in the merge-on-read table. ``ticks_cow`` and ``ticks_mor_ro`` are
    tables over the newest snapshots, ``ticks_mor`` is a view that merges the waiting change
    sets at each read. Returns the rows per name and ticker that queries by name find.
    """
    root = root or new_run_dir(spark, "register_keyed_tables")
    changes = read_keyed_changes(spark, data_dir)
    cow, mor = KeyedTable(spark, f"{root}/cow"), KeyedTable(spark, f"{root}/mor", ticker_folders_in_changes=False)
    middle, last = _middle_commit(changes), changes.agg(F.max("_batch_id")).first()[0] or 0

    def name_all() -> None:
        name_snapshot(cow, "ticks_cow")
        name_snapshot(mor, "ticks_mor_ro")
        name_latest(mor, "ticks_mor", "ticks_mor_ro")

    compacted = ops.read_compacted(changes, middle)
    cow.write_snapshot(compacted, middle)
    mor.write_snapshot(cow.read_compacted(), middle)
    name_all()
    later = changes.where(F.col("_batch_id") > middle).select(*KEYED_COLUMNS)
    cow.write_snapshot(ops.latest_by_key(cow.read_compacted().unionByName(later)), last)
    mor.import_changes(later)
    name_all()
    counted = None
    for name, ticker in (("ticks_cow", "_ticker"), ("ticks_mor", "ticker"), ("ticks_mor_ro", "_ticker")):
        rows = spark.table(f"{DATABASE}.{name}").groupBy(F.col(ticker).alias("ticker")).agg(F.count("*").alias("row_count"))
        rows = rows.select(F.lit(name).alias("table_name"), "ticker", "row_count")
        counted = rows if counted is None else counted.unionByName(rows)
    return counted


def ticker_summary_from_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current rows and mean price per ticker, kept up to date by reading only new change rows."""
    root = root or new_run_dir(spark, "ticker_summary_from_changes")
    await_all([views.start_ticker_summary(keyed_changes_stream_of(spark, data_dir), root, {"availableNow": True})])
    return views.read_ticker_summary(spark, root)


def parse_commit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct commit stamp with its epoch milliseconds (NULL when not a valid stamp)."""
    from ticklake.functions.time import parse_commit_time as parse

    stamps = read_keyed_changes(spark, data_dir).select(F.col("_commit_time").alias("commit_time"))
    return stamps.distinct().select("commit_time", parse("commit_time").alias("commit_ms"))


def keyed_table_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows and bytes per ticker partition of the table's snapshots and change sets."""
    return table_files.file_stats(read_keyed_table_files(spark, data_dir))


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each commit inserted, updated and moved, the table's size after it, and what it wrote."""
    return table_files.commit_history(read_keyed_changes(spark, data_dir), read_keyed_table_files(spark, data_dir))


def removable_files(spark: SparkSession, data_dir: str, retain: int = 4) -> DataFrame:
    """Files of the table's storage that can be deleted, with the reason."""
    return upkeep.removable_files(read_keyed_table_files(spark, data_dir), retain)


def plan_file_rewrite(spark: SparkSession, data_dir: str, target: int = 32_768) -> DataFrame:
    """Small change files in groups that make one file of at most ``target`` bytes each."""
    return upkeep.plan_file_rewrite(read_keyed_table_files(spark, data_dir), target)
