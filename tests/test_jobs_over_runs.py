"""Jobs that go on where an earlier run stopped, on small tables made up for the tests."""

from pyspark.sql import functions as F

from ticklake.plans import ingest, keyed, producer
from ticklake.schemas import ENVELOPE, KEYED_ROW
from ticklake.sources import fs, keyed_changes_stream_of
from ticklake.streaming import views

DRAIN = {"availableNow": True}


def _changes(spark, folder, *rows):
    """Append change rows (key, ticker, price, commit, seq)."""
    full = [(k, t, p, 1, 2, "20250602000000000", b, s) for k, t, p, b, s in rows]
    spark.createDataFrame(full, KEYED_ROW).coalesce(1).write.mode("append").parquet(f"{folder}/keyed_changes.parquet")


def test_ticker_summary_follows_each_commit(spark, scratch_dir):
    commits = [
        [("a", "X", 1.0, 0, 0), ("b", "X", 4.0, 0, 1), ("c", None, None, 0, 2)],
        [("a", "Y", 3.0, 2, 5), ("c", "", 2.0, 2, 6)],
        [("a", "X", 9.0, 1, 3), ("b", "Y", None, 3, 7)],  # an older version of a comes late
    ]
    expected = [
        {("X", 2, 2.5), (None, 1, None)},
        {("X", 1, 4.0), ("Y", 1, 3.0), ("", 1, 2.0)},
        {("Y", 2, 3.0), ("", 1, 2.0)},
    ]
    for rows, want in zip(commits, expected):
        _changes(spark, scratch_dir, *rows)
        for _ in range(2):  # a second run without news changes nothing
            views.start_ticker_summary(keyed_changes_stream_of(spark, scratch_dir), f"{scratch_dir}/out", DRAIN).awaitTermination()
            assert set(map(tuple, views.read_ticker_summary(spark, f"{scratch_dir}/out").collect())) == want


def test_log_lines_are_published_once(spark, scratch_dir):
    log, target = f"{scratch_dir}/producer_log.parquet", f"{scratch_dir}/target"
    line = '{"event_id": "%s", "ticker": "T", "price": %d, "event_time": "2025-06-02T00:00:00"}'

    def add(*rows):
        spark.createDataFrame([(i, "sent/new.jsonl", x) for i, x in rows], "line_id long, log_file string, line string").write.mode("append").parquet(log)

    def replay():
        return {r.event_id: r.price for r in producer.replay_producer_log(spark, scratch_dir, target).collect()}

    add((1, line % ("a", 1) + " \r"), (2, line % ("a", 1)), (3, "  "), (4, "{cut"), (5, line % ("b", 2)))
    assert replay() == replay() == {"a": 1.0, "b": 2.0}
    stream, refused = (lambda: spark.read.parquet(f"{target}/stream")), (lambda: spark.read.parquet(f"{target}/quarantine"))
    assert [r.seq for r in stream().orderBy("seq").collect()] == [1, 2, 5] and refused().count() == 1
    add((6, line % ("a", 7)), (7, "null"))
    assert replay() == {"a": 7.0, "b": 2.0}
    assert stream().count() == 4 and refused().count() == 2


def test_copy_on_write_table_goes_on_after_a_stop(spark, scratch_dir):
    _changes(spark, scratch_dir, *[(f"k{b}", "X", 1.0, b, b) for b in range(3)])
    keyed.maintain_cow_table(spark, scratch_dir, 2, f"{scratch_dir}/table")
    _changes(spark, scratch_dir, ("k0", "Y", 1.0, 3, 3))
    rows = keyed.maintain_cow_table(spark, scratch_dir, 2, f"{scratch_dir}/table").collect()
    assert set(map(tuple, rows)) == {(2, "X", 3, 2), (3, "X", 2, 2), (3, "Y", 1, 3)}


def test_names_resolve_in_another_session(spark, scratch_dir):
    _changes(spark, scratch_dir, ("a", "", 1.0, 0, 0), ("b", None, 1.0, 1, 1), ("a", "X", 1.0, 2, 2))
    for _ in range(2):
        keyed.register_keyed_tables(spark, scratch_dir)
    other = spark.newSession()
    assert {(r.event_id, r.ticker) for r in other.table("ticklake.ticks_mor").collect()} == {("a", "X"), ("b", None)}
    assert other.table("ticklake.ticks_cow").count() == other.table("ticklake.ticks_mor_ro").count() == 2


def test_comparison_of_formats_keeps_its_metrics(spark, data_root, scratch_dir):
    metrics = f"{scratch_dir}/metrics"
    rows = {r.table_name: r for r in ingest.compare_ingest_formats(spark, f"{data_root}/sf0.001", metrics_table=metrics, every_seconds=2).collect()}
    points = spark.read.parquet(metrics)
    last = points.where(F.col("timestamp") == points.agg(F.max("timestamp")).first()[0]).collect()
    assert {(p.table_name, p.value) for p in last} == {(n, v) for n, r in rows.items() for v in (float(r.row_count), r.processing_avg_ms)}

    spark.createDataFrame([], ENVELOPE).write.parquet(f"{scratch_dir}/tick_envelopes.parquet")
    rows = ingest.compare_ingest_formats(spark, scratch_dir, metrics_table=metrics).collect()
    assert [(r.row_count, r.processing_avg_ms, r.full_time_ms) for r in rows] == [(0, None, None)] * 3
    assert ingest.console_preview(spark, scratch_dir).count() == 0
