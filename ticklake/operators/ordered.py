"""Order-dependent aggregates over a whole table without a single-partition window.

What comes before a row in a global order (the greatest value so far, or how many rows) is found
in two levels. Rows are range-partitioned by the order and written once; a window within each
range gives the part before the row, and a table with one row per range the part before the range.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.session import stage


def _with_prior(
    df: DataFrame, order: str, value: Column, out: str, ranges: int | None,
    total: Callable[[Column], Column], both: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``out``: ``total`` of ``value`` over rows with a smaller ``order``.

    ``both`` puts the part before a row's range and the part within it together. Spark chooses the
    number of ranges unless ``ranges`` gives it.
    """
    dealt = df.repartitionByRange(ranges, order) if ranges else df.repartitionByRange(order)
    ranged = stage(dealt.withColumns({"_range": F.spark_partition_id(), "_value": value}), "ordered_ranges")
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range").agg(total(F.col("_value")).alias("_all"))
    earlier = sums.select("_range", total(F.col("_all")).over(before(Window.orderBy("_range"))).alias("_before"))
    inside = total(F.col("_value")).over(before(Window.partitionBy("_range").orderBy(order)))
    joined = ranged.withColumn("_inside", inside).join(earlier, "_range")
    return joined.withColumn(out, both(F.col("_inside"), F.col("_before"))).drop("_range", "_value", "_all", "_before", "_inside")


def with_prior_max(df: DataFrame, order: str, value: str, out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows with a smaller ``order`` (NULLs ignored).

    ``order`` values must be unique.
    """
    return _with_prior(df, order, F.col(value), out, ranges, F.max, F.greatest)


def with_prior_sum(df: DataFrame, order: str, value: str, out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows with a smaller ``order`` (0 for the first).

    ``order`` values must be unique.
    """
    add = lambda inside, before: F.coalesce(inside, F.lit(0)) + F.coalesce(before, F.lit(0))
    return _with_prior(df, order, F.col(value), out, ranges, F.sum, add)


def with_position(df: DataFrame, order: str, out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out`` = 0-based position of each row in ascending ``order`` (unique values)."""
    numbered = df.withColumn("_one", F.lit(1).cast("bigint"))
    return with_prior_sum(numbered, order, "_one", out, ranges).drop("_one")


def quantile(df: DataFrame, column: str, share: float, few: int = 10_000) -> float:
    """The exact quantile of a column without NULLs, interpolated between its two nearest values.

    Counts over a thousand equal steps tell in which of them it lies; that step is divided again
    until at most ``few`` values are left.
    """
    low, high, inside = df.agg(F.min(column), F.max(column), F.count(column)).first()
    place, part = divmod(share * (inside - 1), 1)
    ranks, before = [int(place), min(int(place) + 1, inside - 1)], 0
    between = lambda one, other: float(one + (other - one) * part)
    while low < high:
        rows = df.where(F.col(column).between(low, high))
        if inside <= few:
            values = sorted(r[0] for r in rows.select(column).collect())
            return between(*(values[rank - before] for rank in ranks))
        step = F.floor((F.col(column) - low) / (high - low) * 1000).alias("step")
        steps = rows.groupBy(step).agg(F.count(column), F.min(column), F.max(column)).orderBy("step").collect()
        ends = before + np.cumsum([s[1] for s in steps])
        one, other = (steps[i] for i in np.searchsorted(ends, ranks, side="right"))
        if one != other:
            return between(one[3], other[2])
        before, (_, inside, low, high) = int(ends[steps.index(one)]) - one[1], one
    return float(low)
