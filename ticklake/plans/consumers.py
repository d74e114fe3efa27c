"""Jobs over consumer checkpoints (``stream_checkpoints``) and the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import checkpoints as ops
from ticklake.operators import progress
from ticklake.sources import read_checkpoints, read_envelopes


def resume_from_checkpoints(spark: SparkSession, data_dir: str, consumer: str = "json") -> DataFrame:
    """Records a consumer reads next after restarting from its newest usable checkpoint per shard."""
    return ops.resume_from_checkpoints(
        read_envelopes(spark, data_dir), read_checkpoints(spark, data_dir), consumer
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer and shard: saved position, pending records and the oldest pending arrival."""
    return ops.consumer_lag(read_envelopes(spark, data_dir), read_checkpoints(spark, data_dir))


def checkpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer: completed and failed checkpoints, shards covered, longest gap, latest success."""
    return ops.checkpoint_health(read_checkpoints(spark, data_dir))


def stream_backlog_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each consumer had not yet saved, minute by minute."""
    return progress.backlog_by_minute(read_envelopes(spark, data_dir), read_checkpoints(spark, data_dir))


def retention_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that left the stream's 24-hour retention before a consumer saved its progress past them."""
    return progress.retention_loss(read_envelopes(spark, data_dir), read_checkpoints(spark, data_dir))
