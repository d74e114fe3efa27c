"""Session settings and the shared working folder used by writing jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Every time in the tick pipeline is read and rendered in UTC.
SESSION_TIME_ZONE = "UTC"


def build_session(app_name: str = "ticklake", master: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Apply the session settings every job relies on.

    * The session time zone is UTC, as all tick times are.
    * Partition values such as tickers stay strings even when they look numeric, so type
      inference of partition columns is off for readers of partitioned tables.
    * A JSON object that repeats a key still counts as an object (the last value wins), as
      in common JSON readers, instead of failing to parse.
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write (tables, stream checkpoints, lineage cuts) place their files under
    this folder, which every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ticklake/{job}/{uuid.uuid4().hex}"


def stage(df, job: str):
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    Used where one intermediate result feeds several branches of a plan: the branches
    read the written table instead of each recomputing it, and the lineage is cut, so a
    lost executor re-reads the table rather than redoing the work before it.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/staged"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
