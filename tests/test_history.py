"""The keyed table's past, its lookup layout, and summaries that are extended run by run."""

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from ticklake.operators import history, lookup_layout
from ticklake.operators.correlation import correlate_tickers
from ticklake.plans import history as jobs
from ticklake.plans import keyed
from ticklake.sources import fs, read_keyed_changes


def test_history_in_several_runs_equals_one_and_answers_any_commit(spark, data_root, scratch_dir):
    data = f"{data_root}/odd"
    changes = read_keyed_changes(spark, data)
    for last in (40, 41, 41, 120):
        history.extend_history(spark, changes.where(F.col("_batch_id") <= last), scratch_dir)
    # What a run that died leaves behind: rows without Spark's marker. Made up for the test.
    changes.select(*history.VERSION_COLUMNS).write.parquet(f"{scratch_dir}/run=died/as_of=150/is_current=true")
    table = jobs.build_history_table(spark, data, scratch_dir)
    assert rows_of_spark(table) == rows_of_spark(jobs.build_history_table(spark, data))
    assert len(fs.glob(spark, f"{scratch_dir}/run=*/as_of=*/_SUCCESS")) == 4
    for n in (0, 77, 167):
        then = table.where((F.col("valid_from") <= n) & (F.col("valid_to").isNull() | (F.col("valid_to") > n)))
        assert rows_of_spark(then.select("_seq")) == rows_of_spark(keyed.read_compacted(spark, data, n).select("_seq"))


def test_empty_tables_have_no_past(spark, scratch_dir):
    none = spark.createDataFrame([], "_seq bigint, _batch_id bigint, event_id string, ticker string, price double, event_time bigint")
    history.extend_history(spark, none, scratch_dir)
    assert history.read_history(spark, scratch_dir).count() == 0
    assert history.compaction_interval_cost(none).count() == 0


@pytest.mark.parametrize("folder, files", [("sf0.001", 64), ("odd", 64), ("odd", 10), ("odd", 1), ("sf0.001", 100_000)])
def test_lookups_open_few_files(spark, data_root, folder, files):
    data = f"{data_root}/{folder}"
    if files > 1000:
        files = 10 * keyed.latest_by_key(spark, data).limit(20).count()
    measured = jobs.layout_for_lookups(spark, data, files).collect()
    rows = spark.table("ticklake.ticks_lookup")
    assert rows_of_spark(rows) == rows_of_spark(keyed.latest_by_key(spark, data))
    stored = rows.select("event_id", "event_time").collect()
    assert sum(f.row_count for f in measured) == len(stored)
    assert len(measured) == min(files, len(stored))
    assert all(0 < f.row_count <= 2 * len(stored) / files + 10 for f in measured)
    keys = sum(f.min_event_id <= r.event_id <= f.max_event_id for f in measured for r in stored)
    dated = [r.event_time for r in stored if r.event_time is not None]
    ranges = [(f.min_event_time, f.max_event_time) for f in measured if f.min_event_time is not None]
    assert keys <= 3 * math.sqrt(files) * len(stored)
    assert sum(lo <= t <= hi for lo, hi in ranges for t in dated) <= 3 * math.sqrt(files) * len(dated)


def test_layout_of_an_empty_table(spark, scratch_dir):
    none = spark.createDataFrame([], "event_id string, event_time bigint")
    lookup_layout.write_for_lookups(none, f"{scratch_dir}/t")
    assert lookup_layout.measure_files(spark, f"{scratch_dir}/t").count() == 0


def _kind(value) -> str:
    if value is None:
        return "nulls"
    if isinstance(value, bool) or isinstance(value, (list, dict)):
        return "others"
    return "strings" if isinstance(value, str) else "numbers"


def _column_type(values: list) -> str | None:
    filled = [v for v in values if v is not None]
    if not filled:
        return None
    if all(isinstance(v, bool) for v in filled):
        return "boolean"
    if all(_kind(v) == "numbers" for v in filled):
        return "bigint" if all(isinstance(v, int) and -(2**63) <= v < 2**63 for v in filled) else "double"
    return "string"


def _fields(texts: list[str]) -> dict:
    values = defaultdict(list)
    for text in texts:
        try:
            parsed = json.loads(text)
        except ValueError:
            continue
        for name, value in parsed.items() if isinstance(parsed, dict) else ():
            values[name].append(value)
    counts = {name: Counter(map(_kind, found)) for name, found in values.items()}
    return {
        name: (len(found), *[counts[name][k] for k in ("nulls", "strings", "numbers", "others")], _column_type(found))
        for name, found in values.items()
    }


def test_kinds_of_made_up_values(spark):
    from ticklake.functions.json_kinds import explode_fields, summarise_fields

    texts = [
        '{"a": 1, "b": 1, "c": true, "d": null, "e": 1, "f": 1, "g": [1], "": 0, "h": 1, "h": "x"}',
        '{"a": -9223372036854775808, "b": 1.0, "c": false, "e": 9223372036854775808, "f": "1", "g": {"a": 1}}',
        '{"a": 7} trailing', '{"a": ', "[]", "null", "", None, "{}",
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = {r.field: tuple(r[1:]) for r in summarise_fields(explode_fields(rows, "t")).collect()}
    assert found == _fields([t for t in texts if t])
    assert found["h"] == (1, 0, 1, 0, 0, "string") and found["e"][-1] == "double"


def test_correlation_with_a_stray_future_tick(spark):
    ticks = [("A", 1.0, 0), ("A", 2.0, 1), ("A", 4.0, 3), ("B", 5.0, 0), ("B", 7.0, 1), ("B", 11.0, 3), ("C", 1.0, 2), ("D", 9.0, 60_000_000)]
    rows = spark.createDataFrame([(t, p, h * 3600, i) for i, (t, p, h) in enumerate(ticks)], "ticker string, price double, s bigint, seq int")
    found = {(r.ticker_a, r.ticker_b): (r.hours, r.correlation) for r in correlate_tickers(rows.withColumn("event_time", F.timestamp_seconds("s"))).collect()}
    assert found["A", "B"][0] == 60_000_000 and found["A", "B"][1] == pytest.approx(1)
    assert found["A", "C"] == (59_999_998, None) and found["A", "D"] == (0, None) and len(found) == 6
