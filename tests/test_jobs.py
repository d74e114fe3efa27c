"""Writing jobs: layout rewrite, metric push, sink selection."""

import glob
import json
import os

import pytest

from ticklake.operators.json_table import rewrite_layout, rows_from_lines
from ticklake.sources import envelope_stream_of, read_json_lines
from ticklake.streaming.ingest import IngestPaths, start_ingest


def test_rewrite_layout_bounds_and_orders_files(spark, data_root, scratch_dir):
    rows = rows_from_lines(read_json_lines(spark, f"{data_root}/sf0.001"))
    target = f"{scratch_dir}/json"
    out = rewrite_layout(spark, rows, target, max_rows_per_file=40)
    cols = ["event_id", "ticker", "price", "event_time", "processing_time"]
    assert sorted(map(tuple, out.select(*cols).collect()), key=repr) == sorted(
        map(tuple, rows.select(*cols).collect()), key=repr
    )
    local = target.removeprefix("file:")
    files = [f for f in glob.glob(f"{local}/*/*.json")]
    assert files
    for f in files:
        with open(f) as fh:
            ids = [json.loads(line).get("event_id") for line in fh if line.strip()]
        assert len(ids) <= 40
        keys = [i for i in ids if i is not None]
        assert keys == sorted(keys)
    assert not any(os.path.basename(p).startswith(".") and p.endswith(".json") for p in glob.glob(f"{local}/*/*"))


def test_unknown_sink_is_rejected(spark, data_root, scratch_dir):
    src = envelope_stream_of(spark, f"{data_root}/sf0.001")
    with pytest.raises(ValueError):
        start_ingest(spark, src, "parquet", IngestPaths(scratch_dir))


def test_json_ingest_registers_a_catalog_table(spark, data_root, scratch_dir):
    from ticklake.plans.ingest import ingest_json_append

    rows = ingest_json_append(spark, f"{data_root}/sf0.001", root=scratch_dir)
    by_name = spark.table("ticklake.ticks_json")
    assert by_name.count() == rows.count() > 0
    assert {"event_id", "ticker", "price", "event_time", "processing_time"} <= set(by_name.columns)


def test_console_sink_runs(spark, data_root, scratch_dir):
    src = envelope_stream_of(spark, f"{data_root}/sf0.001")
    queries = start_ingest(spark, src, "print", IngestPaths(scratch_dir), {"availableNow": True})
    for q in queries:
        q.awaitTermination(120)
        assert q.exception() is None
