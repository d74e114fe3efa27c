"""The three output tables the monitor measures, defined from the data folder.

* ``ticks_json``   -- the append-only JSON table (every version, every replayed line);
* ``ticks_cow``    -- the copy-on-write keyed table: latest row per key;
* ``ticks_mor_ro`` -- the read-optimized view of the merge-on-read table: latest row per
  key as of the last compaction (default: the newest commit).

Both keyed views come from one aggregation of the change table (one shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators.json_table import rows_from_lines
from ticklake.operators.keyed import KEY, ORDER, latest_as_of
from ticklake.operators.table_metrics import COW_TABLE, JSON_TABLE, MOR_RO_TABLE
from ticklake.schemas import KEYED_COLUMNS
from ticklake.sources import read_json_lines, read_keyed_changes


def keyed_views(
    changes: DataFrame, compacted_upto: int | Column | None = None, columns: Sequence[str] = KEYED_COLUMNS
) -> dict[str, DataFrame]:
    """Latest rows per key (copy-on-write view) and as of ``compacted_upto`` (read-optimized view).

    Whole rows travel through the aggregation, so name only the ``columns`` that are used.
    """
    changes = changes.select(*dict.fromkeys([*KEY, *ORDER, *columns]))
    both = latest_as_of(changes, {"cow": None, "ro": compacted_upto})
    return {
        COW_TABLE: both.where(F.col("cow").isNotNull()).select(
            *[F.col(f"cow.{c}").alias(c) for c in columns]
        ),
        MOR_RO_TABLE: both.where(F.col("ro").isNotNull()).select(
            *[F.col(f"ro.{c}").alias(c) for c in columns]
        ),
    }


def output_tables(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = KEYED_COLUMNS,
    compacted_upto: int | None = None,
) -> dict[str, DataFrame]:
    """The three output tables of a data folder, by name."""
    tables = {JSON_TABLE: rows_from_lines(read_json_lines(spark, data_dir))}
    tables.update(keyed_output_tables(spark, data_dir, columns, compacted_upto))
    return tables


def keyed_output_tables(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = KEYED_COLUMNS,
    compacted_upto: int | None = None,
) -> dict[str, DataFrame]:
    """The two keyed views of a data folder, by name."""
    return keyed_views(read_keyed_changes(spark, data_dir), compacted_upto, columns)
