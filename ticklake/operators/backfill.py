"""Size and latency of the output tables at each past minute, rebuilt from the tables themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.time import floor_div, parse_commit_time
from ticklake.operators.history import versions
from ticklake.operators.table_metrics import CONSUMER_OF, JSON_TABLE, KEYED_TABLES, delay

MINUTE_MS = 60_000
TOTALS = ("row_count", "delay_sum", "delays")


def _running(by: str, *partition: str) -> list[Column]:
    """Totals so far, in the order of ``by``."""
    so_far = Window.partitionBy(*partition).orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
    return [F.sum(c).over(so_far).alias(c) for c in TOTALS]


def _totals(sign: Column) -> list[Column]:
    return [F.sum(sign).alias("row_count"), F.sum(sign * delay()).alias("delay_sum"), F.sum(F.when(delay().isNotNull(), sign)).alias("delays")]


def _minute(ms: Column, first: Column) -> Column:
    """Number of the minute at whose end a row of time ``ms`` shows, none before the first one asked for."""
    return F.greatest(floor_div(ms, MINUTE_MS), first)


def _json_states(rows: DataFrame, first: Column) -> DataFrame:
    timed = rows.where("processing_time IS NOT NULL")
    added = timed.groupBy(_minute(F.col("processing_time"), first).alias("minute_no")).agg(*_totals(F.lit(1)))
    return added.withColumn("table_name", F.lit(JSON_TABLE)).select("table_name", "minute_no", *_running("minute_no", "table_name"))


def _keyed_states(changes: DataFrame, first: Column) -> DataFrame:
    """The compacted table after each minute in which a commit became its newest one.

    A version adds its row at the commit that wrote it and takes it away at the one that replaced it, so
    the totals after every commit come from one pass over the changes.
    """
    spans = versions(changes, ["event_time", "processing_time"])
    step = lambda commit, sign: F.struct(F.col(commit).alias("commit"), F.lit(sign).alias("sign"))
    steps = F.array(step("valid_from", 1), step("valid_to", -1))
    moves = spans.select("event_time", "processing_time", F.inline(steps)).where("commit IS NOT NULL")
    after = moves.groupBy("commit").agg(*_totals(F.col("sign"))).select("commit", *_running("commit"))
    stamped = changes.groupBy("_batch_id").agg(F.min(parse_commit_time("_commit_time")).alias("ms")).where("ms IS NOT NULL")
    newest = stamped.groupBy(_minute(F.col("ms"), first).alias("minute_no")).agg(F.max("_batch_id").alias("commit"))
    so_far = Window.orderBy("minute_no").rowsBetween(Window.unboundedPreceding, 0)
    states = newest.select("minute_no", F.max("commit").over(so_far).alias("commit")).join(after, "commit").drop("commit")
    return states.select(F.explode(F.array(*map(F.lit, KEYED_TABLES))).alias("table_name"), "minute_no", *TOTALS)


def past_metrics(json_rows: DataFrame, changes: DataFrame, points: DataFrame) -> DataFrame:
    """Rows and mean delay of each output table at the end of every minute that ``points`` span.

    ``pushed`` says whether a row count of the table was pushed in that minute. The tables are reduced to
    one row per minute or commit before anything is put in order.
    """
    minute_of = floor_div(F.unix_millis("ts"), MINUTE_MS)
    span = points.agg(F.min(minute_of).alias("first"), F.max(minute_of).alias("last"))
    first = span.select("first").scalar()
    tables = F.array(*map(F.lit, CONSUMER_OF))
    minutes = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("minute_no"))
    minutes = minutes.select(F.explode(tables).alias("table_name"), "minute_no")
    states = _json_states(json_rows, first).unionByName(_keyed_states(changes, first))
    so_far = Window.partitionBy("table_name").orderBy("minute_no").rowsBetween(Window.unboundedPreceding, 0)
    known = minutes.join(states.withColumn("state", F.struct(*TOTALS)), ["table_name", "minute_no"], "left")
    filled = known.select("table_name", "minute_no", F.last("state", ignorenulls=True).over(so_far).alias("state"))
    pushed = points.where(F.col("metric_name").endswith("_count")).select("table_name", minute_of.alias("minute_no")).distinct()
    mean = F.try_divide(F.col("state.delay_sum").cast("double"), F.col("state.delays").cast("double"))
    return filled.join(pushed.withColumn("pushed", F.lit(True)), ["table_name", "minute_no"], "left").select(
        "table_name", F.timestamp_millis(F.col("minute_no") * MINUTE_MS).alias("minute"),
        F.coalesce("state.row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.round(mean, 0).alias("processing_avg_ms"), F.coalesce("pushed", F.lit(False)).alias("pushed"),
    )


def missed_points(metrics: DataFrame, namespace: str) -> DataFrame:
    """Count and latency points, as the monitor pushes them, for the minutes in which it pushed none."""
    consumer = F.create_map(*[F.lit(x) for pair in CONSUMER_OF.items() for x in pair])[F.col("table_name")]
    point = lambda metric, value, unit: F.struct(
        F.lit(namespace).alias("namespace"), F.concat(consumer, F.lit(f"_{metric}")).alias("metric_name"), "table_name",
        F.col(value).cast("double").alias("value"), F.lit(unit).alias("unit"), F.col("minute").alias("timestamp"),
    )
    both = F.array(point("count", "row_count", "Count"), point("latency", "processing_avg_ms", "Milliseconds"))
    return metrics.where("NOT pushed").select(F.inline(both))
