"""Gapless numbers for rows of large groups, without a group passing through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.session import stage

ROWS_PER_SLICE = 50_000


def number_rows(df: DataFrame, by: list[str], order: list[str], into: str, rows: int) -> DataFrame:
    """Add ``into``: a number from 0, without gaps, within each group of ``by``.

    Rows are dealt to slices by the hash of ``order``, so a group of any size is spread over
    many tasks; rows equal in ``order`` share a slice and stand next to each other. Each slice
    starts at the number of rows in the group's slices before it. ``rows`` is the size of
    ``df`` and sets how many slices there are. ``df`` should be a written table: it is read twice.
    """
    slices = max(1, rows // ROWS_PER_SLICE)
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(*by, "_slice")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    within = Window.partitionBy(*by, "_slice").orderBy(*order)
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*by, "_slice"]]
    numbered = sliced.withColumn("_row", F.row_number().over(within) - 1)
    condition = same[0]
    for part in same[1:]:
        condition = condition & part
    return (
        numbered.alias("n")
        .join(stage(starts, "numbering").alias("s"), condition)
        .select("n.*", (F.col("_row") + F.col("_start")).cast("long").alias(into))
        .drop("_row", "_slice")
    )
