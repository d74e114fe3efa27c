"""Reference SQL (DuckDB dialect) stating what each deterministic job returns.

The tables are views named after the data folder's tables. These statements are written
for clarity, not speed; the test suite runs them next to the Spark jobs and compares the
results. Jobs whose output depends on a clock or on random draws have no entry.
"""

# Distinct stream records decoded by the wire rules (one row per seq).
DECODED_RECORDS = """
records AS (
  SELECT DISTINCT ON (seq) seq, shard, partition_key, payload, arrival_time
  FROM tick_envelopes ORDER BY seq
),
typed AS (
  SELECT *,
    coalesce(json_valid(payload) AND regexp_matches(payload, '^[ \\t\\n\\r]*\\{'), false) AS is_obj
  FROM records
),
fields AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(payload::JSON, '$.event_id') END AS t_id,
    CASE WHEN is_obj THEN json_type(payload::JSON, '$.ticker') END AS t_ticker,
    CASE WHEN is_obj THEN json_type(payload::JSON, '$.price') END AS t_price,
    CASE WHEN is_obj THEN json_type(payload::JSON, '$.event_time') END AS t_time,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.price') END AS s_price,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.event_time') END AS s_time
  FROM typed
),
checked AS (
  SELECT *,
    CASE WHEN t_price IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(s_price AS DOUBLE)
         WHEN t_price = 'VARCHAR' AND regexp_full_match(s_price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
           THEN try_cast(s_price AS DOUBLE) END AS v_price,
    CASE WHEN t_time = 'VARCHAR'
           AND regexp_full_match(s_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
         THEN try_cast(s_time AS TIMESTAMP) END AS v_time
  FROM fields
),
decoded AS (
  SELECT seq, shard, partition_key, payload, arrival_time,
    CASE WHEN NOT is_obj THEN 'not_object'
         WHEN t_id IS NOT NULL AND t_id NOT IN ('NULL', 'VARCHAR') THEN 'bad_event_id'
         WHEN t_ticker IS NOT NULL AND t_ticker NOT IN ('NULL', 'VARCHAR') THEN 'bad_ticker'
         WHEN t_price IS NOT NULL AND t_price <> 'NULL' AND v_price IS NULL THEN 'bad_price'
         WHEN t_time IS NOT NULL AND t_time <> 'NULL' AND v_time IS NULL THEN 'bad_event_time'
    END AS reject_reason,
    CASE WHEN t_id = 'VARCHAR' THEN json_extract_string(payload, '$.event_id') END AS event_id,
    CASE WHEN t_ticker = 'VARCHAR' THEN json_extract_string(payload, '$.ticker') END AS ticker,
    v_price AS price, v_time AS event_time
  FROM checked
),
ticks AS (
  SELECT seq, shard, partition_key, arrival_time, event_id, ticker, price, event_time
  FROM decoded WHERE reject_reason IS NULL
)
"""

DECODE_TICKS = f"""WITH {DECODED_RECORDS}
SELECT seq, shard, event_id, ticker, price, event_time, arrival_time FROM ticks"""

DECODE_REJECTS = f"""WITH {DECODED_RECORDS}
SELECT seq, shard, partition_key, payload, reject_reason AS reason
FROM decoded WHERE reject_reason IS NOT NULL"""

SHARD_PEEK = f"""WITH {DECODED_RECORDS}
SELECT seq,
  CASE WHEN reject_reason IS NULL THEN event_id END AS event_id,
  CASE WHEN reject_reason IS NULL THEN event_time END AS event_time,
  CASE WHEN reject_reason IS NULL THEN ticker END AS ticker,
  CASE WHEN reject_reason IS NULL THEN price END AS price,
  reject_reason
FROM decoded WHERE shard = 0"""

EPOCH_MILLIS = f"""WITH {DECODED_RECORDS}
SELECT seq, epoch_us(event_time) // 1000 AS event_ms,
  CASE WHEN event_time IS NULL THEN NULL
       WHEN epoch_us(event_time) % 1000000 = 0 THEN strftime(event_time, '%Y-%m-%d %H:%M:%S')
       ELSE strftime(event_time, '%Y-%m-%d %H:%M:%S') || '.' ||
            rtrim(lpad(CAST(epoch_us(event_time) % 1000000 AS VARCHAR), 6, '0'), '0')
  END AS event_text,
  CAST((epoch_us(event_time) // 1000) % 1000 AS INTEGER) AS ms_part
FROM ticks"""

DEDUPE_ENVELOPES = """
SELECT seq, any_value(shard) AS shard, any_value(partition_key) AS partition_key,
  any_value(payload) AS payload, any_value(arrival_time) AS arrival_time, count(*) AS deliveries
FROM tick_envelopes GROUP BY seq"""

START_POSITION_ALL = """
SELECT DISTINCT ON (seq) seq, shard, partition_key, payload, arrival_time
FROM tick_envelopes ORDER BY seq"""

LATE_ARRIVALS = f"""WITH {DECODED_RECORDS},
w AS (
  SELECT seq, event_id, event_time,
    max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - INTERVAL 5 SECOND AS watermark
  FROM ticks
)
SELECT seq, event_id, event_time, watermark,
  (epoch_us(watermark) - epoch_us(event_time)) // 1000 AS behind_ms
FROM w WHERE event_time < watermark"""

CLOSED_MINUTE_TOTALS = f"""WITH {DECODED_RECORDS},
w AS (
  SELECT ticker, price, event_time, date_trunc('minute', event_time) AS minute,
    max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - INTERVAL 5 SECOND AS watermark
  FROM ticks WHERE event_time IS NOT NULL
),
t AS (SELECT *, coalesce(minute + INTERVAL 60 SECOND <= watermark, false) AS late FROM w)
SELECT ticker, minute, count(*) FILTER (NOT late) AS ticks, avg(price) FILTER (NOT late) AS avg_price,
  count(*) FILTER (late) AS late_ticks
FROM t WHERE minute + INTERVAL 60 SECOND <= (SELECT max(event_time) FROM t) - INTERVAL 5 SECOND
GROUP BY ticker, minute"""

SHARD_LOAD = """
WITH r AS (SELECT DISTINCT ON (seq) seq, shard, partition_key FROM tick_envelopes ORDER BY seq),
k AS (SELECT shard, partition_key, count(*) AS n FROM r GROUP BY ALL),
s AS (
  SELECT shard, sum(n)::BIGINT AS records, count(*) AS distinct_keys,
    arg_min(partition_key, (-n, partition_key)) AS top_key, max(n) AS top_key_records
  FROM k GROUP BY shard
)
SELECT shard, records, distinct_keys, records / (SELECT count(*) FROM r) AS share,
  top_key, top_key_records FROM s"""

HOT_KEYS = """
WITH r AS (SELECT DISTINCT ON (seq) seq, shard, partition_key FROM tick_envelopes ORDER BY seq),
k AS (SELECT partition_key, min(shard) AS shard, count(*) AS records FROM r GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY records DESC, partition_key) AS INTEGER) AS rank,
  partition_key, shard, records, records / (SELECT count(*) FROM r) AS share
FROM k ORDER BY records DESC, partition_key LIMIT 10"""

ROUTING_CHECK = f"""WITH {DECODED_RECORDS}
SELECT 'key_mismatch' AS problem, partition_key, seq, CAST(NULL AS BIGINT) AS shards
FROM decoded WHERE reject_reason IS NULL AND (event_id IS NULL OR event_id <> partition_key)
UNION ALL
SELECT 'multi_shard', partition_key, CAST(NULL AS BIGINT), count(DISTINCT shard)
FROM records GROUP BY partition_key HAVING count(DISTINCT shard) > 1"""

ARRIVAL_RATE = """
WITH r AS (SELECT DISTINCT ON (seq) seq, shard, arrival_time FROM tick_envelopes ORDER BY seq),
m AS (SELECT date_trunc('minute', arrival_time) AS minute, shard, count(*) AS n FROM r GROUP BY ALL)
SELECT minute, sum(n)::BIGINT AS records, max(n) AS max_shard_records FROM m GROUP BY minute"""

ARRIVAL_DELAY_PROFILE = f"""WITH {DECODED_RECORDS},
d AS (SELECT ticker, floor((epoch_us(arrival_time) - epoch_us(event_time)) / 1000)::BIGINT AS delay_ms FROM ticks)
SELECT ticker, count(*) AS records, avg(delay_ms) AS avg_delay_ms, min(delay_ms) AS min_delay_ms,
  max(delay_ms) AS max_delay_ms,
  avg(CASE WHEN delay_ms IS NULL THEN NULL WHEN delay_ms > 5000 THEN 1.0 ELSE 0.0 END) AS late_share
FROM d GROUP BY ticker"""

STREAMING_ROW_COUNT = f"""WITH {DECODED_RECORDS}
SELECT ticker, count(*) AS records,
  avg(floor((epoch_us(arrival_time) - epoch_us(event_time)) / 1000)::BIGINT) AS avg_delay_ms
FROM ticks GROUP BY ticker"""

LATEST_TICK = """
SELECT event_id, r.ticker, r.price, r.event_time, r.seq FROM (
  SELECT event_id,
    arg_max({'ticker': ticker, 'price': price, 'event_time': epoch_us(event_time) // 1000, 'seq': seq}, seq) AS r
  FROM ticks WHERE event_id IS NOT NULL GROUP BY event_id)"""
STREAMING_LATEST_BY_KEY = f"""WITH {DECODED_RECORDS} {LATEST_TICK}"""

UPSERT_DEFERRED = f"""WITH {DECODED_RECORDS},
b AS (
  SELECT (epoch(date_trunc('hour', arrival_time))::BIGINT
          - (SELECT epoch(min(date_trunc('hour', arrival_time)))::BIGINT FROM ticks WHERE event_id IS NOT NULL)) // 3600
         AS _batch_id, *
  FROM ticks WHERE event_id IS NOT NULL
)
SELECT _batch_id, event_id, r.ticker, r.price, r.event_time, r._seq FROM (
  SELECT _batch_id, event_id,
    arg_max({{'ticker': ticker, 'price': price, 'event_time': epoch_us(event_time) // 1000, '_seq': seq}}, seq) AS r
  FROM b GROUP BY _batch_id, event_id)"""

RECONCILE_LOG_TO_STREAM = """
WITH lines AS (
  SELECT line_id, log_file, regexp_replace(line, '[ \\t\\r\\n]+$', '') AS line FROM producer_log
),
nonempty AS (SELECT * FROM lines WHERE length(line) > 0),
per_payload AS (
  SELECT payload, count(*) AS records
  FROM (SELECT DISTINCT ON (seq) seq, payload FROM tick_envelopes ORDER BY seq) GROUP BY payload
),
ok AS (
  SELECT line_id,
    CASE WHEN coalesce(json_valid(line) AND regexp_matches(line, '^[ \\t\\n\\r]*\\{'), false)
          AND coalesce(json_type(line::JSON, '$.event_id') IN ('VARCHAR', 'NULL'), true)
          AND coalesce(json_type(line::JSON, '$.ticker') IN ('VARCHAR', 'NULL'), true)
          AND (json_type(line::JSON, '$.price') IS NULL OR json_type(line::JSON, '$.price') = 'NULL'
               OR json_type(line::JSON, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
               OR (json_type(line::JSON, '$.price') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.price'),
                   '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')))
          AND (json_type(line::JSON, '$.event_time') IS NULL OR json_type(line::JSON, '$.event_time') = 'NULL'
               OR (json_type(line::JSON, '$.event_time') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(line, '$.event_time'),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                   AND try_cast(json_extract_string(line, '$.event_time') AS TIMESTAMP) IS NOT NULL))
         THEN CASE WHEN json_type(line::JSON, '$.event_id') = 'VARCHAR' THEN json_extract_string(line, '$.event_id') END
    END AS event_id
  FROM nonempty
)
SELECT n.line_id, n.log_file, ok.event_id, coalesce(p.records, 0)::BIGINT AS records,
  CASE WHEN coalesce(p.records, 0) = 0 THEN 'missing' WHEN p.records = 1 THEN 'once' ELSE 'repeated' END AS status
FROM nonempty n JOIN ok USING (line_id) LEFT JOIN per_payload p ON p.payload = n.line"""

# ---- keyed change table -------------------------------------------------------------------

KEYED_COLS = "event_id, ticker, price, event_time, processing_time, _commit_time, _batch_id, _seq"


def _latest(where: str = "TRUE", keys: str = "event_id") -> str:
    return f"""SELECT {KEYED_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY _batch_id DESC, _seq DESC) AS rn
  FROM keyed_changes WHERE {where}) WHERE rn = 1"""


LATEST_BY_KEY = _latest()
LATEST_BY_KEY_AND_TICKER = _latest(keys="event_id, ticker")
READ_COMPACTED = _latest()
MIDDLE_COMMIT = "(SELECT (min(_batch_id) + max(_batch_id)) // 2 FROM keyed_changes)"
READ_LATEST = f"""WITH base AS ({_latest(f"_batch_id <= {MIDDLE_COMMIT}")}),
pending AS ({_latest(f"_batch_id > {MIDDLE_COMMIT}")})
SELECT * FROM base WHERE event_id NOT IN (SELECT event_id FROM pending)
UNION ALL SELECT * FROM pending"""
CHANGE_COLS = "_seq, _batch_id, _commit_time, event_id, ticker, price, event_time, processing_time"
READ_CHANGES = f"SELECT {CHANGE_COLS} FROM keyed_changes"
CUTOFF = "(SELECT max(_batch_id) - 3 FROM keyed_changes)"
EXPIRE_HISTORY = f"""SELECT {CHANGE_COLS} FROM ({_latest(f"_batch_id <= {CUTOFF}")})
UNION ALL SELECT {CHANGE_COLS} FROM keyed_changes WHERE _batch_id > {CUTOFF}"""
COMMIT_MS = """CASE WHEN regexp_full_match({c}, '[0-9]{{17}}')
  THEN epoch_ms(try_strptime({c}, '%Y%m%d%H%M%S%g')) END"""
STAMP_COMMIT = f"""SELECT event_id, _batch_id, _commit_time, {COMMIT_MS.format(c="_commit_time")} AS commit_ms
FROM ({LATEST_BY_KEY})"""
PARSE_COMMIT_TIME = f"""SELECT commit_time, {COMMIT_MS.format(c="commit_time")} AS commit_ms
FROM (SELECT DISTINCT _commit_time AS commit_time FROM keyed_changes)"""
KEY_VERSION_HISTORY = """
SELECT event_id, count(*) AS versions,
  arg_min(_batch_id, (_batch_id, _seq)) AS first_batch, arg_max(_batch_id, (_batch_id, _seq)) AS last_batch,
  (arg_min({'p': price}, (_batch_id, _seq))).p AS first_price,
  (arg_max({'p': price}, (_batch_id, _seq))).p AS last_price,
  (arg_min({'t': ticker}, (_batch_id, _seq))).t AS first_ticker,
  (arg_max({'t': ticker}, (_batch_id, _seq))).t AS last_ticker,
  count(DISTINCT coalesce(ticker, chr(0) || 'null')) > 1 AS moved
FROM keyed_changes GROUP BY event_id"""
MOVED_KEYS = """
SELECT event_id, from_ticker, to_ticker, from_batch, to_batch FROM (
  SELECT event_id, ticker AS to_ticker, _batch_id AS to_batch,
    lag(ticker) OVER w AS from_ticker, lag(_batch_id) OVER w AS from_batch,
    row_number() OVER w AS rn
  FROM keyed_changes WINDOW w AS (PARTITION BY event_id ORDER BY _batch_id, _seq))
WHERE rn > 1 AND to_ticker IS DISTINCT FROM from_ticker"""
OUT_OF_ORDER_UPDATES = """
SELECT _seq, event_id, _batch_id, event_time, prev_event_time, prev_event_time - event_time AS older_by_ms
FROM (SELECT *, lag(event_time) OVER (PARTITION BY event_id ORDER BY _batch_id, _seq) AS prev_event_time
      FROM keyed_changes)
WHERE event_time < prev_event_time"""
SNAPSHOT_DIFF = f"""WITH a AS ({_latest(f"_batch_id <= {MIDDLE_COMMIT}")}),
b AS ({_latest("_batch_id <= (SELECT max(_batch_id) FROM keyed_changes)")})
SELECT b.event_id,
  CASE WHEN a.event_id IS NULL THEN 'insert' WHEN a.ticker IS DISTINCT FROM b.ticker THEN 'move' ELSE 'update' END AS change,
  a.ticker AS old_ticker, b.ticker AS new_ticker, a.price AS old_price, b.price AS new_price
FROM b LEFT JOIN a USING (event_id)
WHERE a.event_id IS NULL OR (a.ticker, a.price, a.event_time, a.processing_time, a._commit_time, a._batch_id, a._seq)
  IS DISTINCT FROM (b.ticker, b.price, b.event_time, b.processing_time, b._commit_time, b._batch_id, b._seq)"""
RO_VIEW_BACKLOG = f"""WITH cur AS ({LATEST_BY_KEY}),
ro AS ({_latest("_batch_id <= (SELECT max(_batch_id) - 1 FROM keyed_changes)")})
SELECT cur.ticker, count(*) AS current_rows,
  count(*) FILTER (WHERE ro.event_id IS NULL OR ro._seq <> cur._seq) AS stale_rows,
  count(*) FILTER (WHERE ro.event_id IS NULL) AS missing_rows
FROM cur LEFT JOIN ro USING (event_id) GROUP BY cur.ticker"""
EMPTY_DIFFERENCES = "SELECT CAST(NULL AS VARCHAR) AS event_id, CAST(NULL AS VARCHAR) AS side WHERE false"
STREAMING_CHANGES_FEED = READ_CHANGES

# ---- JSON table -----------------------------------------------------------------------------

JSON_ROWS = """
SELECT json_extract_string(line, '$.event_id') AS event_id,
  CASE WHEN regexp_extract(file_path, '^ticker=([^/]*)', 1) IN ('__DEFAULT_PARTITION__', '__HIVE_DEFAULT_PARTITION__')
       THEN NULL ELSE url_decode(replace(regexp_extract(file_path, '^ticker=([^/]*)', 1), '+', '%2B')) END AS ticker,
  try_cast(json_extract(line, '$.price') AS DOUBLE) AS price,
  try_cast(json_extract(line, '$.event_time') AS BIGINT) AS event_time,
  try_cast(json_extract(line, '$.processing_time') AS BIGINT) AS processing_time
FROM json_sink_lines WHERE NOT regexp_matches(file_path, '(^|/)[._]')"""
JSON_REPLAYED_LINES = """
SELECT split_part(file_path, '/', 1) AS partition, line, count(*) AS copies, count(DISTINCT file_path) AS files
FROM json_sink_lines WHERE NOT regexp_matches(file_path, '(^|/)[._]')
GROUP BY ALL HAVING count(*) > 1"""
JSON_LATEST_BY_KEY = f"""
SELECT event_id, ticker, price, event_time, processing_time FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY processing_time DESC NULLS LAST,
    event_time DESC NULLS LAST, ticker DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM ({JSON_ROWS}) WHERE event_id IS NOT NULL) WHERE rn = 1"""
JSON_FILE_STATS = """
WITH f AS (
  SELECT split_part(file_path, '/', 1) AS partition, file_path,
    regexp_matches(file_path, '(^|/)[._]') AS hidden, count(*) AS n
  FROM json_sink_lines GROUP BY ALL
)
SELECT partition, count(*) FILTER (WHERE NOT hidden) AS files,
  coalesce(sum(n) FILTER (WHERE NOT hidden), 0)::BIGINT AS line_count,
  max(n) FILTER (WHERE NOT hidden) AS max_lines,
  sum(n) FILTER (WHERE NOT hidden) / nullif(count(*) FILTER (WHERE NOT hidden), 0) AS avg_lines,
  count(*) FILTER (WHERE hidden) AS hidden_files
FROM f GROUP BY partition"""

# ---- output-table measures -----------------------------------------------------------------

OUTPUT_TABLES = f"""
t AS (
  SELECT 'ticks_json' AS table_name, event_id, ticker, event_time, processing_time, NULL::BIGINT AS commit_ms
  FROM ({JSON_ROWS})
  UNION ALL SELECT 'ticks_cow', event_id, ticker, event_time, processing_time,
    {COMMIT_MS.format(c="_commit_time")} FROM ({LATEST_BY_KEY})
  UNION ALL SELECT 'ticks_mor_ro', event_id, ticker, event_time, processing_time,
    {COMMIT_MS.format(c="_commit_time")} FROM ({LATEST_BY_KEY})
),
names AS (SELECT * FROM (VALUES ('ticks_json'), ('ticks_cow'), ('ticks_mor_ro')) v(table_name))
"""
SINK_COMPARISON = f"""WITH {OUTPUT_TABLES}
SELECT n.table_name, count(t.table_name) AS row_count,
  round(avg(t.processing_time - t.event_time), 0)::DOUBLE AS processing_avg_ms,
  avg(t.commit_ms - t.processing_time) AS commit_avg_ms,
  avg(t.commit_ms - t.event_time) AS full_time_ms
FROM names n LEFT JOIN t USING (table_name) GROUP BY n.table_name"""
ROW_COUNT = f"SELECT table_name, row_count FROM ({SINK_COMPARISON})"
PROCESSING_LATENCY = f"SELECT table_name, processing_avg_ms FROM ({SINK_COMPARISON})"
COMMIT_LATENCY = f"SELECT table_name, commit_avg_ms FROM ({SINK_COMPARISON}) WHERE table_name <> 'ticks_json'"
END_TO_END_LATENCY = f"SELECT table_name, full_time_ms FROM ({SINK_COMPARISON}) WHERE table_name <> 'ticks_json'"
PARTITION_STATS = f"""WITH {OUTPUT_TABLES}
SELECT table_name, ticker, count(*) AS row_count,
  round(avg(processing_time - event_time), 0)::DOUBLE AS processing_avg_ms
FROM t GROUP BY table_name, ticker"""
NEGATIVE_LATENCY_ROWS = f"""WITH {OUTPUT_TABLES}
SELECT table_name, event_id, ticker, event_time, processing_time, processing_time - event_time AS delay_ms
FROM t WHERE processing_time < event_time"""
EXACT_LATENCY_QUANTILES = f"""WITH {OUTPUT_TABLES},
d AS (SELECT table_name, processing_time - event_time AS d FROM t WHERE processing_time IS NOT NULL AND event_time IS NOT NULL),
r AS (SELECT table_name, d, row_number() OVER (PARTITION BY table_name ORDER BY d) AS rk,
        count(*) OVER (PARTITION BY table_name) AS n FROM d)
SELECT names.table_name, coalesce(max(n), 0) AS n,
  max(d) FILTER (WHERE rk = (n * 50 + 99) // 100) AS p50_ms,
  max(d) FILTER (WHERE rk = (n * 95 + 99) // 100) AS p95_ms,
  max(d) FILTER (WHERE rk = (n * 99 + 99) // 100) AS p99_ms
FROM names LEFT JOIN r USING (table_name) GROUP BY names.table_name"""
INGEST_FAN_OUT = f"""WITH {DECODED_RECORDS},
latest AS (SELECT event_id, ticker, price, event_time FROM ({LATEST_TICK}))
SELECT 'json' AS sink, event_id, ticker, price, epoch_us(event_time) // 1000 AS event_time FROM ticks
UNION ALL SELECT 'cow', * FROM latest
UNION ALL SELECT 'mor', * FROM latest"""

# ---- metric history ----------------------------------------------------------------------

METRIC_ROLLUP_HOURLY = """
SELECT metric_name, table_name, date_trunc('hour', ts) AS hour, count(*) AS samples, count(value) AS non_null,
  min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
  (arg_max({'v': value}, (ts, coalesce(value, -1e308)))).v AS last_value
FROM (SELECT DISTINCT * FROM metric_points) GROUP BY ALL"""
METRIC_GAPS = """
WITH m AS (SELECT DISTINCT metric_name, table_name, date_trunc('minute', ts) AS minute FROM metric_points),
s AS (SELECT metric_name, table_name, min(minute) AS lo, max(minute) AS hi FROM m GROUP BY ALL),
e AS (SELECT metric_name, table_name, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS gap_minute FROM s)
SELECT * FROM e WHERE NOT EXISTS (
  SELECT 1 FROM m WHERE m.metric_name = e.metric_name AND m.table_name = e.table_name AND m.minute = e.gap_minute)"""
LATENCY_SPIKES = """
WITH p AS (SELECT DISTINCT * FROM metric_points WHERE metric_name LIKE '%\\_latency' ESCAPE '\\' AND value IS NOT NULL),
h AS (
  SELECT metric_name, table_name, ts, value,
    list_sort(list(value) OVER (PARTITION BY metric_name, table_name ORDER BY ts
      RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS prev
  FROM p
)
SELECT metric_name, table_name, ts, value, prev[(len(prev) - 1) // 2 + 1] AS baseline
FROM h WHERE len(prev) >= 10 AND value > 3 * prev[(len(prev) - 1) // 2 + 1]"""
COUNT_GROWTH_RATE = """
WITH p AS (SELECT DISTINCT * FROM metric_points WHERE metric_name LIKE '%\\_count' ESCAPE '\\' AND value IS NOT NULL),
l AS (
  SELECT table_name, ts, value, lag(value) OVER w AS pv, lag(ts) OVER w AS pts
  FROM p WINDOW w AS (PARTITION BY table_name ORDER BY ts, value, metric_name)
)
SELECT table_name, ts,
  CASE WHEN epoch_us(ts) = epoch_us(pts) THEN NULL
       ELSE (value - pv) / ((epoch_us(ts) - epoch_us(pts)) / 60000000.0) END AS rows_per_min
FROM l WHERE pts IS NOT NULL"""
VIEW_COUNT_GAP = """
WITH p AS (SELECT * FROM metric_points WHERE metric_name IN ('json_count', 'mor_count') AND value IS NOT NULL),
m AS (
  SELECT date_trunc('minute', ts) AS minute,
    arg_max(value, (ts, value)) FILTER (WHERE metric_name = 'json_count') AS json_count,
    arg_max(value, (ts, value)) FILTER (WHERE metric_name = 'mor_count') AS mor_count
  FROM p GROUP BY 1
)
SELECT minute, json_count, mor_count, json_count - mor_count AS gap
FROM m WHERE json_count IS NOT NULL AND mor_count IS NOT NULL"""

# ---- checkpoints -------------------------------------------------------------------------

POSITIONS = """
pos AS (
  SELECT consumer, shard, arg_max(last_seq, (checkpointed_at, checkpoint_id)) AS resume_after
  FROM stream_checkpoints WHERE status = 'COMPLETED' AND last_seq IS NOT NULL GROUP BY ALL
)"""
RESUME_FROM_CHECKPOINTS = f"""WITH {POSITIONS},
r AS (SELECT DISTINCT ON (seq) seq, shard, partition_key, payload, arrival_time FROM tick_envelopes ORDER BY seq)
SELECT r.*, pos.resume_after FROM r JOIN pos ON pos.shard = r.shard AND pos.consumer = 'json'
WHERE r.seq > pos.resume_after"""
CONSUMER_LAG = f"""WITH {POSITIONS},
r AS (SELECT DISTINCT ON (seq) seq, shard, arrival_time FROM tick_envelopes ORDER BY seq),
grid AS (SELECT c.consumer, s.shard FROM (SELECT DISTINCT shard FROM r) s,
         (VALUES ('json'), ('cow'), ('mor')) c(consumer))
SELECT g.consumer, g.shard, p.resume_after,
  count(r.seq) FILTER (WHERE p.resume_after IS NULL OR r.seq > p.resume_after) AS pending,
  min(r.arrival_time) FILTER (WHERE p.resume_after IS NULL OR r.seq > p.resume_after) AS oldest_pending_arrival
FROM grid g LEFT JOIN pos p USING (consumer, shard) JOIN r ON r.shard = g.shard
GROUP BY g.consumer, g.shard, p.resume_after"""
CHECKPOINT_HEALTH = """
WITH g AS (
  SELECT *, CASE WHEN status = 'COMPLETED' THEN
    (epoch_us(checkpointed_at) - epoch_us(lag(checkpointed_at) OVER (PARTITION BY consumer, shard, status
       ORDER BY checkpointed_at, checkpoint_id))) / 1e6 END AS gap
  FROM stream_checkpoints
)
SELECT consumer, count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
  count(*) FILTER (WHERE status = 'FAILED') AS failed,
  count(DISTINCT shard) FILTER (WHERE status = 'COMPLETED') AS shards_covered,
  max(gap) AS max_gap_seconds,
  max(checkpointed_at) FILTER (WHERE status = 'COMPLETED') AS last_completed
FROM g GROUP BY consumer"""
TABLE_FRESHNESS = f"""WITH {OUTPUT_TABLES},
s AS (SELECT epoch_us(max(arrival_time)) // 1000 AS newest FROM tick_envelopes)
SELECT n.table_name, count(t.table_name) AS rows, max(t.event_time) AS newest_event_ms,
  max(t.processing_time) AS newest_processing_ms, any_value(s.newest) AS stream_newest_arrival_ms,
  any_value(s.newest) - max(t.processing_time) AS staleness_ms
FROM names n CROSS JOIN s LEFT JOIN t USING (table_name) GROUP BY n.table_name"""

SAVED_RECORDS = """
r AS (SELECT DISTINCT ON (seq) seq, shard, arrival_time FROM tick_envelopes ORDER BY seq),
n AS (SELECT max(arrival_time) AS now FROM r),
c AS (SELECT * FROM (VALUES ('json'), ('cow'), ('mor')) v(consumer)),
k AS (SELECT * FROM stream_checkpoints WHERE status = 'COMPLETED' AND last_seq IS NOT NULL)"""
RETENTION_LOSS = f"""WITH {SAVED_RECORDS},
s AS (
  SELECT c.consumer, r.seq, r.shard, n.now, r.arrival_time + INTERVAL 24 HOUR AS expires, min(k.checkpointed_at) AS saved
  FROM r CROSS JOIN c CROSS JOIN n
  LEFT JOIN k ON k.consumer = c.consumer AND k.shard = r.shard AND k.last_seq >= r.seq AND k.checkpointed_at <= n.now
  GROUP BY ALL
)
SELECT consumer, shard,
  count(*) FILTER (WHERE expires <= now AND (saved IS NULL OR saved > expires)) AS lost,
  count(*) FILTER (WHERE expires > now AND saved IS NULL) AS waiting,
  min(expires) FILTER (WHERE expires > now AND saved IS NULL) AS next_expiry
FROM s GROUP BY consumer, shard"""
STREAM_BACKLOG_BY_MINUTE = f"""WITH {SAVED_RECORDS},
s AS (
  SELECT c.consumer, r.seq, r.arrival_time, min(k.checkpointed_at) AS saved
  FROM r CROSS JOIN c
  LEFT JOIN k ON k.consumer = c.consumer AND k.shard = r.shard AND k.last_seq >= r.seq
  GROUP BY ALL
),
m AS (SELECT DISTINCT date_trunc('minute', arrival_time) AS minute FROM r)
SELECT m.minute, c.consumer, count(s.seq) AS backlog
FROM m CROSS JOIN c LEFT JOIN s ON s.consumer = c.consumer AND s.arrival_time < m.minute + INTERVAL 1 MINUTE
  AND coalesce(s.saved, 'infinity') >= m.minute + INTERVAL 1 MINUTE
GROUP BY m.minute, c.consumer"""

# ---- storage of the keyed table ------------------------------------------------------------

COMMITTED_FILES = """
p AS (SELECT *, string_split(file_path, '/') AS s FROM keyed_table_files),
f AS (
  SELECT s[1] AS area, s[2] AS folder, s[3] AS partition, row_count, bytes FROM p
  WHERE len(s) = 4 AND s[1] IN ('changes', 'snapshots') AND starts_with(s[3], 'ticker=') AND s[4][1] NOT IN ('.', '_')
    AND s[1] || '/' || s[2] || '/_SUCCESS' IN (SELECT file_path FROM keyed_table_files)
)"""
KEYED_TABLE_FILE_STATS = f"""WITH {COMMITTED_FILES}
SELECT area, partition, count(DISTINCT folder) AS commits, count(*) AS files, coalesce(sum(row_count), 0)::BIGINT AS row_count,
  sum(bytes)::BIGINT AS bytes, max(bytes) AS max_bytes, avg(bytes) AS avg_bytes
FROM f GROUP BY area, partition"""
COMMIT_HISTORY = f"""WITH {COMMITTED_FILES},
v AS (SELECT DISTINCT ON (event_id, _batch_id) event_id, _batch_id, ticker FROM keyed_changes ORDER BY event_id, _batch_id, _seq DESC),
o AS (SELECT *, row_number() OVER w = 1 AS is_new, ticker IS DISTINCT FROM lag(ticker) OVER w AS is_moved
      FROM v WINDOW w AS (PARTITION BY event_id ORDER BY _batch_id)),
k AS (SELECT _batch_id, count(*) FILTER (WHERE is_new) AS inserted, count(*) FILTER (WHERE NOT is_new AND NOT is_moved) AS updated,
      count(*) FILTER (WHERE NOT is_new AND is_moved) AS moved FROM o GROUP BY 1),
c AS (SELECT _batch_id, max(_commit_time) AS _commit_time, count(*) AS rows_written FROM keyed_changes GROUP BY 1),
w AS (SELECT folder, count(*) AS files, sum(bytes)::BIGINT AS bytes FROM f WHERE area = 'changes' GROUP BY 1)
SELECT _batch_id, _commit_time, rows_written, inserted, updated, moved,
  (SELECT count(DISTINCT event_id) FROM keyed_changes e WHERE e._batch_id <= c._batch_id) AS total_keys,
  coalesce(files, 0) AS files, coalesce(bytes, 0) AS bytes
FROM c JOIN k USING (_batch_id) LEFT JOIN w ON folder = '_batch_id=' || _batch_id"""
PRICE_CANDLES = f"""WITH {DECODED_RECORDS}
SELECT ticker, date_trunc('minute', event_time) AS minute, arg_min(price, (event_time, seq)) AS open, max(price) AS high,
  min(price) AS low, arg_max(price, (event_time, seq)) AS close, count(*) AS ticks
FROM ticks WHERE ticker IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

REPLAY_PRODUCER_LOG = f"""WITH tick_envelopes AS (
  SELECT line_id AS seq, 0 AS shard, '' AS partition_key, TIMESTAMP '2000-01-01' AS arrival_time,
    regexp_replace(line, '[ \\t\\r\\n]+$', '') AS payload
  FROM producer_log WHERE regexp_matches(line, '[^ \\t\\r\\n]')
), {DECODED_RECORDS}
SELECT event_id, ticker, price, event_time FROM ({LATEST_TICK})"""

TICKER_SUMMARY_FROM_CHANGES = f"SELECT ticker, count(*) AS keys, avg(price) AS avg_price FROM ({LATEST_BY_KEY}) GROUP BY ticker"

REGISTER_KEYED_TABLES = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, ticker, count(*) AS row_count FROM ({rows}) GROUP BY ticker"
    for name, rows in (
        ("ticks_cow", LATEST_BY_KEY), ("ticks_mor", READ_LATEST), ("ticks_mor_ro", _latest(f"_batch_id <= {MIDDLE_COMMIT}"))
    )
)

MAINTAIN_COW_TABLE = """
WITH kept AS (SELECT DISTINCT _batch_id AS as_of FROM keyed_changes ORDER BY 1 DESC LIMIT 4),
versions AS (
  SELECT as_of, event_id, ticker, _seq,
    row_number() OVER (PARTITION BY as_of, event_id ORDER BY _batch_id DESC, _seq DESC) AS rn
  FROM kept JOIN keyed_changes ON _batch_id <= as_of
)
SELECT as_of AS _batch_id, ticker, count(*) AS row_count, max(_seq) AS last_seq
FROM versions WHERE rn = 1 GROUP BY as_of, ticker"""

REMOVABLE_FILES = """
WITH f AS (
  SELECT file_path, bytes, regexp_extract(file_path, '^(changes/_batch_id|snapshots/as_of)=[0-9]+/', 1) AS area,
    try_cast(regexp_extract(file_path, '^(changes/_batch_id|snapshots/as_of)=([0-9]+)/', 2) AS BIGINT) AS n
  FROM keyed_table_files
),
done AS (SELECT DISTINCT area, n FROM f WHERE regexp_full_match(file_path, '[a-z]+/[a-z_]+=[0-9]+/_SUCCESS')),
base AS (
  SELECT max(n) AS n FROM done WHERE area LIKE 'snapshots%'
    AND n <= (SELECT max(n) FROM done WHERE area LIKE 'changes%') - 3
),
r AS (
  SELECT file_path, bytes, CASE
    WHEN '/' || file_path || '/' LIKE '%/\\_temporary/%' ESCAPE '\\' THEN 'leftover'
    WHEN (area, n) NOT IN (SELECT (area, n) FROM done) THEN 'unfinished'
    WHEN n < (SELECT n FROM base) OR area LIKE 'changes%' AND n = (SELECT n FROM base) THEN 'superseded' END AS reason
  FROM f WHERE n IS NOT NULL
)
SELECT file_path, reason, bytes FROM r WHERE reason IS NOT NULL"""

# ---- The keyed table's past -----------------------------------------------------------------

BUILD_HISTORY_TABLE = """
SELECT _seq, event_id, ticker, price, event_time, _batch_id AS valid_from,
  lead(_batch_id) OVER (PARTITION BY event_id ORDER BY _batch_id) AS valid_to
FROM (SELECT * FROM keyed_changes QUALIFY row_number() OVER (PARTITION BY event_id, _batch_id ORDER BY _seq DESC) = 1)"""

COMPACTION_INTERVAL_COST = """WITH commits AS (
  SELECT b, row_number() OVER (ORDER BY b) AS n, rows_there FROM (SELECT _batch_id AS b, count(*) AS rows_there FROM keyed_changes GROUP BY b)
),
sized AS (
  SELECT n, (SELECT count(DISTINCT event_id) FROM keyed_changes WHERE _batch_id <= b) AS size,
    sum(rows_there) OVER (ORDER BY n) AS so_far
  FROM commits
),
pending AS (
  SELECT k.n AS k, s.n, s.size, s.n % k.n = 0 AS compacts,
    s.so_far - coalesce((SELECT so_far FROM sized l WHERE l.n = s.n - s.n % k.n), 0) AS waiting
  FROM sized k, sized s
)
SELECT k, count(*) FILTER (compacts) AS compactions, CAST(coalesce(sum(size) FILTER (compacts), 0) AS BIGINT) AS rows_written,
  avg(waiting) AS avg_pending, CAST(max(waiting) AS BIGINT) AS max_pending
FROM pending GROUP BY k"""

BACKFILL_METRICS = f"""WITH minutes AS (
  SELECT unnest(generate_series(date_trunc('minute', min(ts)), date_trunc('minute', max(ts)), INTERVAL 1 MINUTE)) AS minute
  FROM metric_points
),
ends AS (SELECT minute, epoch_ms(minute) + 60000 AS until FROM minutes),
stamps AS (SELECT _batch_id AS b, min({COMMIT_MS.format(c="_commit_time")}) AS ms FROM keyed_changes GROUP BY b),
newest AS (SELECT minute, max(b) AS b FROM ends LEFT JOIN stamps ON ms < until GROUP BY minute),
versions AS (
  SELECT c.b, k.* FROM (SELECT DISTINCT b FROM newest) c JOIN keyed_changes k ON k._batch_id <= c.b
  QUALIFY row_number() OVER (PARTITION BY c.b, event_id ORDER BY _batch_id DESC, _seq DESC) = 1
),
keyed AS (SELECT b, count(*) AS n, round(avg(processing_time - event_time)) AS ms FROM versions GROUP BY b),
lines AS ({JSON_ROWS}),
held AS (
  SELECT 'ticks_json' AS table_name, minute, count(processing_time) AS n, round(avg(processing_time - event_time)) AS ms
  FROM ends LEFT JOIN lines ON processing_time < until GROUP BY minute
  UNION ALL
  SELECT t, minute, coalesce(n, 0), ms FROM newest LEFT JOIN keyed USING (b), (VALUES ('ticks_cow'), ('ticks_mor_ro')) names(t)
)
SELECT table_name, minute, n AS row_count, ms AS processing_avg_ms,
  (table_name, minute) IN (SELECT (table_name, date_trunc('minute', ts)) FROM metric_points
    WHERE metric_name LIKE '%\\_count' ESCAPE '\\' AND table_name IS NOT NULL) AS pushed
FROM held"""

TICKER_CORRELATIONS = f"""WITH {DECODED_RECORDS},
priced AS (
  SELECT ticker, date_trunc('hour', event_time) AS hour, event_time, seq, price
  FROM ticks WHERE ticker IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL
),
grid AS (
  SELECT ticker, unnest(generate_series(min(hour), (SELECT max(hour) FROM priced), INTERVAL 1 HOUR)) AS hour FROM priced GROUP BY ticker
),
own AS (SELECT ticker, hour, arg_max(price, (event_time, seq)) AS price FROM priced GROUP BY ALL),
closes AS (
  SELECT ticker, hour, last_value(price IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY hour) AS price
  FROM grid LEFT JOIN own USING (ticker, hour)
),
changes AS (
  SELECT * FROM (SELECT ticker, hour, price - lag(price) OVER (PARTITION BY ticker ORDER BY hour) AS change FROM closes)
  WHERE change IS NOT NULL
),
pairs AS (
  SELECT a.ticker AS ticker_a, b.ticker AS ticker_b
  FROM (SELECT DISTINCT ticker FROM priced) a JOIN (SELECT DISTINCT ticker FROM priced) b ON a.ticker < b.ticker
),
both_sides AS (
  SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS hours,
    CASE WHEN count(*) > 1 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS r
  FROM changes a JOIN changes b ON a.hour = b.hour AND a.ticker < b.ticker GROUP BY ALL
)
SELECT ticker_a, ticker_b, coalesce(hours, 0) AS hours, r AS correlation FROM pairs LEFT JOIN both_sides USING (ticker_a, ticker_b)"""
