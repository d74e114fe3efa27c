"""Keyed-table operators over change rows, expressed as DataFrame jobs.

A keyed tick table keeps one current row per record key. Its history is a *change table*:
each commit (``_batch_id``) holds at most one row per key, and ``(_batch_id, _seq)`` orders
all versions of a key. The last version wins whatever its event time (last arrival wins).

Every "latest version" here is an aggregate with ``max_by`` over a struct ordering
rather than a ``row_number`` window: the aggregate combines partially on the map side, so a
key holding a large share of all versions never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.time import parse_commit_time
from ticklake.schemas import CHANGE_COLUMNS, KEYED_COLUMNS

KEY = ("event_id",)
ORDER = ("_batch_id", "_seq")


def _order(order: Sequence[str] = ORDER) -> Column:
    return F.struct(*[F.col(c) for c in order])


def latest_by_key(
    changes: DataFrame,
    keys: Sequence[str] = KEY,
    order: Sequence[str] = ORDER,
) -> DataFrame:
    """One whole row per key: the version with the greatest ``order``.

    Key columns compare exactly; a NULL key value forms its own group.
    """
    cols = changes.columns
    payload = F.struct(*[F.col(c) for c in cols])
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(payload, _order(order)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def latest_as_of(changes: DataFrame, cuts: dict[str, int | Column | None]) -> DataFrame:
    """Per key, the latest version up to each named commit, from one aggregation.

    ``cuts`` maps an output column name to the greatest ``_batch_id`` it may see (``None``
    for all). Each output column holds the winning row as a struct, NULL when the key has no
    version up to that commit. One shuffle serves every cut.
    """
    row = F.struct(*[F.col(c) for c in changes.columns])
    aggs = []
    for name, cut in cuts.items():
        ordering = _order() if cut is None else F.when(F.col("_batch_id") <= cut, _order())
        aggs.append(F.max_by(row, ordering).alias(name))
    return changes.groupBy(*KEY).agg(*aggs)


def read_compacted(changes: DataFrame, n: int | None = None) -> DataFrame:
    """The table as of compaction at commit ``n`` (default: the newest commit)."""
    upto = changes if n is None else changes.where(F.col("_batch_id") <= F.lit(n))
    return latest_by_key(upto)


def merge_latest(
    base: DataFrame, pending: DataFrame, keys: Sequence[str] = KEY
) -> DataFrame:
    """Base rows with every key that has pending changes replaced by its last change.

    The anti join needs only the pending keys, repeated or not, so it reads them without
    aggregating; adaptive execution broadcasts them when they turn out small at run time,
    otherwise both sides shuffle on the key.
    """
    newest = latest_by_key(pending, keys)
    kept = base.join(pending.select(*keys), list(keys), "left_anti")
    return kept.unionByName(newest.select(*base.columns))


def read_latest(changes: DataFrame, n: int) -> DataFrame:
    """Compacted rows at ``n`` merged with every pending change after ``n``."""
    base = read_compacted(changes, n)
    pending = changes.where(F.col("_batch_id") > F.lit(n))
    return merge_latest(base, pending)


def read_changes(changes: DataFrame, after: int = -1, cutoff: int | None = None) -> DataFrame:
    """Change rows committed after ``after``, unchanged, in change-feed column order.

    ``cutoff`` is the commit up to which cleaning has thinned history; reading from before it
    would return partial history, so it raises instead.
    """
    if cutoff is not None and after < cutoff:
        raise ValueError(
            f"history up to commit {cutoff} was cleaned; cannot read changes after {after}"
        )
    return changes.where(F.col("_batch_id") > F.lit(after)).select(*CHANGE_COLUMNS)


def expire_history(changes: DataFrame, retain: int = 4) -> DataFrame:
    """Change rows still needed to read the last ``retain`` commits.

    With ``cutoff = last - retain + 1``, rows up to the cutoff keep only each key's last
    version; later rows are all kept.
    """
    last = changes.agg(F.max("_batch_id")).scalar()
    cutoff = last - F.lit(retain - 1)
    old = latest_by_key(changes.where(F.col("_batch_id") <= cutoff))
    recent = changes.where(F.col("_batch_id") > cutoff)
    return old.unionByName(recent).select(*CHANGE_COLUMNS)


def stamp_commit(changes: DataFrame) -> DataFrame:
    """Each current row's writing commit and its stamp parsed to epoch milliseconds."""
    return latest_by_key(changes.select(*KEY, *ORDER, "_commit_time")).select(
        "event_id",
        "_batch_id",
        "_commit_time",
        parse_commit_time("_commit_time").alias("commit_ms"),
    )


def key_version_history(changes: DataFrame) -> DataFrame:
    """Per key: versions, first/last commit, price and ticker, and whether it moved ticker."""
    facts = F.struct("_batch_id", "price", "ticker")
    t = F.col("ticker")
    moved = (F.max(t) != F.min(t)) | (
        (F.count(t) > 0) & (F.count(t) < F.count(F.lit(1)))
    )
    return (
        changes.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by(facts, _order()).alias("_first"),
            F.max_by(facts, _order()).alias("_last"),
            F.coalesce(moved, F.lit(False)).alias("moved"),
        )
        .select(
            "event_id",
            "versions",
            F.col("_first._batch_id").alias("first_batch"),
            F.col("_last._batch_id").alias("last_batch"),
            F.col("_first.price").alias("first_price"),
            F.col("_last.price").alias("last_price"),
            F.col("_first.ticker").alias("first_ticker"),
            F.col("_last.ticker").alias("last_ticker"),
            "moved",
        )
    )


def _with_previous(changes: DataFrame, *cols: str) -> DataFrame:
    """Add ``prev_<col>`` from each key's preceding version.

    A key has at most one version per commit, so a key's window holds at most one row per
    commit however large the table grows.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*KEY).orderBy(*ORDER)
    out = changes.withColumn("_has_prev", F.lag(F.lit(True)).over(w))
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out


def moved_keys(changes: DataFrame) -> DataFrame:
    """Consecutive versions of a key whose tickers differ (NULL differs from text)."""
    v = _with_previous(changes.select("event_id", "ticker", "_batch_id", "_seq"), "ticker", "_batch_id")
    return v.where(
        F.col("_has_prev") & ~F.col("ticker").eqNullSafe(F.col("prev_ticker"))
    ).select(
        "event_id",
        F.col("prev_ticker").alias("from_ticker"),
        F.col("ticker").alias("to_ticker"),
        F.col("prev__batch_id").alias("from_batch"),
        F.col("_batch_id").alias("to_batch"),
    )


def out_of_order_updates(changes: DataFrame) -> DataFrame:
    """Versions whose event time is older than their predecessor's (both non-NULL)."""
    v = _with_previous(
        changes.select("event_id", "_batch_id", "_seq", "event_time"), "event_time"
    )
    return v.where(F.col("event_time") < F.col("prev_event_time")).select(
        "_seq",
        "event_id",
        "_batch_id",
        "event_time",
        "prev_event_time",
        (F.col("prev_event_time") - F.col("event_time")).alias("older_by_ms"),
    )


def _rows_differ(a: str, b: str, cols: Sequence[str]) -> Column:
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return ~same


def snapshot_diff(changes: DataFrame, a: int, b: int) -> DataFrame:
    """Keys inserted, updated or moved between compactions at commits ``a < b``."""
    if not a < b:
        raise ValueError("snapshot_diff needs a < b")
    views = latest_as_of(changes.where(F.col("_batch_id") <= F.lit(b)), {"old": a, "new": None})
    insert = F.col("old").isNull()
    changed = insert | _rows_differ("old", "new", KEYED_COLUMNS)
    kind = (
        F.when(insert, F.lit("insert"))
        .when(~F.col("old.ticker").eqNullSafe(F.col("new.ticker")), F.lit("move"))
        .otherwise(F.lit("update"))
    )
    return views.where(changed).select(
        "event_id",
        kind.alias("change"),
        F.col("old.ticker").alias("old_ticker"),
        F.col("new.ticker").alias("new_ticker"),
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
    )


def ro_view_backlog(changes: DataFrame, n: int | Column | None = None) -> DataFrame:
    """Per ticker of the latest view: current, stale and missing rows of the compacted view.

    ``n`` is the last compacted commit (default: the newest commit minus one).
    """
    if n is None:
        n = changes.agg(F.max("_batch_id")).scalar() - F.lit(1)
    elif isinstance(n, int):
        n = F.lit(n)
    views = latest_as_of(changes.select(*KEY, *ORDER, "ticker"), {"cur": None, "ro": n})
    missing = F.col("ro").isNull()
    stale = missing | (F.col("ro._seq") != F.col("cur._seq"))
    return views.groupBy(F.col("cur.ticker").alias("ticker")).agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.count(F.when(stale, F.lit(1))).alias("stale_rows"),
        F.count(F.when(missing, F.lit(1))).alias("missing_rows"),
    )


def table_differences(eager: DataFrame, deferred: DataFrame) -> DataFrame:
    """Keys whose rows differ between two keyed tables, or that only one of them holds."""
    e = eager.select(F.col("event_id").alias("_k"), F.struct(*KEYED_COLUMNS).alias("e"))
    d = deferred.select(F.col("event_id").alias("_k"), F.struct(*KEYED_COLUMNS).alias("d"))
    j = e.join(d, "_k", "full_outer")
    side = (
        F.when(F.col("d").isNull(), F.lit("eager_only"))
        .when(F.col("e").isNull(), F.lit("deferred_only"))
        .when(_rows_differ("e", "d", KEYED_COLUMNS), F.lit("different"))
    )
    return j.select(F.col("_k").alias("event_id"), side.alias("side")).where(
        F.col("side").isNotNull()
    )
