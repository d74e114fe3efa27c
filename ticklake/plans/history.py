"""Jobs over the keyed table's past and its layout on storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import history, lookup_layout
from ticklake.plans.catalog import register_files
from ticklake.plans.keyed import latest_by_key
from ticklake.session import new_run_dir
from ticklake.sources import read_keyed_changes


def build_history_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every version of the keyed table with the commits from which and until which it was current.

    With the ``root`` of an earlier run only commits after its last one are applied.
    """
    root = root or new_run_dir(spark, "build_history_table")
    history.extend_history(spark, read_keyed_changes(spark, data_dir), root)
    return history.read_history(spark, root)


def compaction_interval_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written by compaction against rows left to readers, for every interval between compactions."""
    return history.compaction_interval_cost(read_keyed_changes(spark, data_dir))


def layout_for_lookups(spark: SparkSession, data_dir: str, files: int = 64, name: str = "ticks_lookup") -> DataFrame:
    """Write the keyed table so that a key or a moment is found in few files; the written files' ranges.

    The catalog's view ``name`` moves to the new files in one step once all are written.
    """
    target = f"{new_run_dir(spark, 'layout_for_lookups')}/{name}"
    lookup_layout.write_for_lookups(latest_by_key(spark, data_dir), target, files)
    register_files(spark, name, target)
    return lookup_layout.measure_files(spark, target)
