"""Written tables: exact values, names in the catalog, cleaning, and records that can be read again."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from ticklake.plans import ingest, json_table, keyed, producer
from ticklake.schemas import ENVELOPE, KEYED_ROW
from ticklake.sources import envelope_stream
from ticklake.streaming.ingest import IngestPaths, await_all, start_json_append

DRAIN = {"availableNow": True}
TICKERS = ["", None, "AAPL", "a/b", "007"]


@pytest.fixture
def stream_dir(spark, scratch_dir):
    """A small stream of several files, made up for the test: one tick per ticker text."""
    at = dt.datetime(2025, 6, 2)
    rows = [
        (i, 0, f"k{i}", json.dumps({"event_id": f"k{i}", "ticker": t, "price": 1.5, "event_time": "2025-06-02T00:00:00"}), at)
        for i, t in enumerate(TICKERS)
    ]
    spark.createDataFrame(rows, ENVELOPE).repartition(3).write.parquet(f"{scratch_dir}/tick_envelopes.parquet")
    return scratch_dir


@pytest.mark.parametrize("job", [ingest.ingest_json_append, ingest.ingest_cow_upsert, ingest.ingest_mor_upsert])
def test_tickers_are_kept_exactly(spark, stream_dir, job):
    got = {r.event_id: r.ticker for r in job(spark, stream_dir).collect()}
    assert got == {f"k{i}": t for i, t in enumerate(TICKERS)}


def test_keyed_tables_resolve_by_name_in_another_session(spark, stream_dir):
    ingest.ingest_cow_upsert(spark, stream_dir)
    ingest.ingest_mor_upsert(spark, stream_dir)
    other = spark.newSession()
    for name in ("ticklake.ticks_cow", "ticklake.ticks_mor_ro"):
        assert {r._ticker for r in other.table(name).collect()} == set(TICKERS)
        assert other.sql(f"SHOW PARTITIONS {name}").count() == len(TICKERS) - 1  # NULL and the empty text share one


def test_json_table_is_registered_with_its_partitions(spark, data_root):
    rows = json_table.discover_json_table(spark, f"{data_root}/sf0.001")
    assert spark.table("ticklake.ticks_json").count() == rows.count() > 0
    assert spark.sql("SHOW PARTITIONS ticklake.ticks_json").count() == rows.select("ticker").distinct().count()


def test_published_updates_can_be_ingested(spark, data_root, scratch_dir):
    data, target = f"{data_root}/sf0.001", f"{scratch_dir}/target"
    for run in (1, 2):
        sent = producer.publish_updates(spark, data, 50, seed=run, target=target)
        assert sent.count() == 50
        paths = IngestPaths(f"{scratch_dir}/table")
        await_all(start_json_append(spark, envelope_stream(spark, f"{target}/stream"), paths, DRAIN))
        assert ingest.json_rows(spark, paths).count() == 50 * run


def test_generated_load_is_the_same_on_a_rerun(spark, data_root):
    first, second = (producer.generate_ticks(spark, f"{data_root}/sf0.001") for _ in range(2))
    assert first.count() > 0 and first.exceptAll(second).isEmpty()


def test_jobs_on_tables_without_or_with_one_commit(spark, scratch_dir):
    empty = spark.createDataFrame([], KEYED_ROW)
    empty.write.parquet(f"{scratch_dir}/none/keyed_changes.parquet")
    one = spark.createDataFrame([("k", "AAPL", 1.0, 1, 2, "20250602000000000", 3, 1)], KEYED_ROW)
    one.write.parquet(f"{scratch_dir}/one/keyed_changes.parquet")
    for job in (keyed.read_latest, keyed.compact, keyed.snapshot_diff):
        assert job(spark, f"{scratch_dir}/none").count() == 0
        assert job(spark, f"{scratch_dir}/one").count() == 1
    assert keyed.snapshot_diff(spark, f"{scratch_dir}/one").where(F.col("change") == "insert").count() == 1
