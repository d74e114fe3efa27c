"""Fixed schemas of the tick pipeline's records and tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One stream record as a consumer receives it.
ENVELOPE = StructType(
    [
        StructField("seq", LongType()),
        StructField("shard", IntegerType()),
        StructField("partition_key", StringType()),
        StructField("payload", StringType()),
        StructField("arrival_time", TimestampType()),
    ]
)

# The tick wire format: the four fields of a JSON payload and their decoded types.
WIRE_TICK = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_time", TimestampType()),
        StructField("ticker", StringType()),
        StructField("price", DoubleType()),
    ]
)

# A decoded record.
DECODED_TICK = StructType(
    [
        StructField("seq", LongType()),
        StructField("shard", IntegerType()),
        StructField("event_id", StringType()),
        StructField("ticker", StringType()),
        StructField("price", DoubleType()),
        StructField("event_time", TimestampType()),
        StructField("arrival_time", TimestampType()),
    ]
)

# A row of an output table: both times as epoch milliseconds.
SINK_ROW = StructType(
    [
        StructField("event_id", StringType()),
        StructField("ticker", StringType()),
        StructField("price", DoubleType()),
        StructField("event_time", LongType()),
        StructField("processing_time", LongType()),
    ]
)

# A row of a keyed table: the sink row plus the commit tag and the write order.
KEYED_ROW = StructType(
    SINK_ROW.fields
    + [
        StructField("_commit_time", StringType()),
        StructField("_batch_id", LongType()),
        StructField("_seq", LongType()),
    ]
)
KEYED_COLUMNS = [f.name for f in KEYED_ROW.fields]

# Column order of change rows as an incremental reader sees them.
CHANGE_COLUMNS = [
    "_seq",
    "_batch_id",
    "_commit_time",
    "event_id",
    "ticker",
    "price",
    "event_time",
    "processing_time",
]

# JSON fields of one line of the append-only JSON table (ticker lives in the path).
JSON_LINE = StructType(
    [
        StructField("event_id", StringType()),
        StructField("price", DoubleType()),
        StructField("event_time", LongType()),
        StructField("processing_time", LongType()),
    ]
)

# A metric data point pushed by the monitor.
METRIC_POINT = StructType(
    [
        StructField("namespace", StringType()),
        StructField("metric_name", StringType()),
        StructField("table_name", StringType()),
        StructField("value", DoubleType()),
        StructField("unit", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)

CHECKPOINT = StructType(
    [
        StructField("checkpoint_id", LongType()),
        StructField("consumer", StringType()),
        StructField("shard", IntegerType()),
        StructField("last_seq", LongType()),
        StructField("status", StringType()),
        StructField("checkpointed_at", TimestampType()),
    ]
)

__all__ = [
    "ENVELOPE",
    "WIRE_TICK",
    "DECODED_TICK",
    "SINK_ROW",
    "KEYED_ROW",
    "KEYED_COLUMNS",
    "CHANGE_COLUMNS",
    "JSON_LINE",
    "METRIC_POINT",
    "CHECKPOINT",
]
