"""Streaming ingest: restart from checkpoints, late records, refusal of a fresh checkpoint."""

import pytest
from pyspark.sql import functions as F

from ticklake.functions.time import epoch_millis
from ticklake.operators.json_table import read_json_table
from ticklake.operators.records import decode_ticks
from ticklake.plans.ingest import _run_batches
from ticklake.sources import envelope_stream, envelope_stream_of, read_envelopes
from ticklake.streaming.ingest import IngestPaths, await_all, decoded_stream, start_cow_upsert, start_json_append
from ticklake.streaming.landing import land_envelopes

DRAIN = {"availableNow": True}
FIXED = ["event_id", "ticker", "price", "event_time"]


def expected_json(spark, data):
    ticks = decode_ticks(read_envelopes(spark, data))
    return sorted(
        map(tuple, ticks.select("event_id", "ticker", "price", epoch_millis("event_time").alias("event_time")).collect()),
        key=repr,
    )


def test_fresh_checkpoint_on_used_table_is_refused(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    landing = land_envelopes(read_envelopes(spark, data), f"{scratch_dir}/landing", slices=1)
    paths = IngestPaths(f"{scratch_dir}/cow")
    await_all(start_cow_upsert(spark, envelope_stream(spark, landing), paths, DRAIN))
    fresh = IngestPaths(f"{scratch_dir}/cow")
    fresh.checkpoint = f"{scratch_dir}/other-checkpoint"
    with pytest.raises(RuntimeError):
        start_cow_upsert(spark, envelope_stream(spark, landing), fresh, DRAIN)


def test_late_records_land(spark, scratch_dir):
    # Made-up records: the last one is an hour behind the newest event time already seen.
    times = ["2024-01-01T01:00:00", "2024-01-01T01:01:00", "2024-01-01T01:02:00", "2024-01-01T00:00:01"]
    rows = [
        (i, 0, f"k{i}", '{"event_id": "k%d", "event_time": "%s", "ticker": "AAPL", "price": 1.0}' % (i, t),
         f"2024-01-01 01:0{i}:30")
        for i, t in enumerate(times)
    ]
    env = spark.createDataFrame(rows, "seq bigint, shard int, partition_key string, payload string, arrival_time string")
    env = env.withColumn("arrival_time", F.col("arrival_time").cast("timestamp"))
    landing = land_envelopes(env, f"{scratch_dir}/landing", slices=4)
    paths = IngestPaths(f"{scratch_dir}/json")
    await_all(start_json_append(spark, envelope_stream(spark, landing, max_files_per_trigger=1), paths, DRAIN))
    assert read_json_table(spark, paths.table).count() == 4
    await_all(start_json_append(spark, envelope_stream(spark, landing, max_files_per_trigger=1), paths, DRAIN))
    assert read_json_table(spark, paths.table).count() == 4


def test_start_position_is_saved_and_reused(spark, data_root, scratch_dir):
    from ticklake.plans.ingest import start_position

    data = f"{data_root}/sf0.001"
    env = read_envelopes(spark, data)
    lo, hi = env.agg(F.min("arrival_time"), F.max("arrival_time")).first()
    t0 = lo + (hi - lo) / 2
    first = start_position(spark, data, "LATEST", t0.strftime("%Y-%m-%d %H:%M:%S.%f"), root=scratch_dir)
    want = env.where(F.col("arrival_time") > F.lit(t0)).select("seq").distinct().count()
    assert first.count() == want
    # A restart asking for another start keeps the saved one and reads nothing new.
    again = start_position(spark, data, "TRIM_HORIZON", None, root=scratch_dir)
    assert again.count() == want
    assert sorted(r.seq for r in again.select("seq").collect()) == sorted(
        r.seq for r in env.where(F.col("arrival_time") > F.lit(t0)).select("seq").distinct().collect()
    )


def test_change_feed_survives_stops(spark, data_root, scratch_dir):
    from ticklake.sources import read_keyed_changes
    from ticklake.streaming.views import start_changes_feed

    data = f"{data_root}/sf0.001"
    changes = read_keyed_changes(spark, data)
    changes_dir = f"{scratch_dir}/changes"
    changes.write.partitionBy("_batch_id").parquet(changes_dir)
    root = f"{scratch_dir}/feed"
    after = 10
    q = start_changes_feed(spark, changes_dir, root, after, {"processingTime": "0 seconds"}, 20)
    _run_batches([q], 2)
    await_all([start_changes_feed(spark, changes_dir, root, after, DRAIN, 20)])
    got = {r._seq for r in spark.read.parquet(f"{root}/feed").select("_seq").collect()}
    want = {r._seq for r in changes.where(F.col("_batch_id") > after).select("_seq").collect()}
    assert got == want


def test_table_of_many_files_with_a_straggler_is_ingested_whole(spark, data_root, scratch_dir):
    """Four files, and one record that arrives two hours behind the others, made up here."""
    source = read_envelopes(spark, f"{data_root}/sf0.001").dropDuplicates(["seq"])
    newest = source.orderBy(F.desc("arrival_time")).limit(1)
    late = newest.select(
        (F.col("seq") + 1_000_000).alias("seq"), "shard", "partition_key", "payload",
        (F.col("arrival_time") - F.expr("INTERVAL 2 HOURS")).alias("arrival_time"),
    )
    source.repartition(4).write.parquet(f"{scratch_dir}/tick_envelopes.parquet")
    late.write.mode("append").parquet(f"{scratch_dir}/tick_envelopes.parquet")
    paths = IngestPaths(f"{scratch_dir}/out")
    stream = envelope_stream_of(spark, scratch_dir, max_files_per_trigger=1)
    await_all(start_json_append(spark, stream, paths, DRAIN))
    landed = spark.read.json(paths.table).count() + spark.read.parquet(paths.quarantine).count()
    assert landed == source.count() + 1


def test_accepted_records_cross_the_network_without_their_payload(spark):
    good = '{"event_id": "a", "ticker": "T", "price": 1.0, "event_time": "2025-06-02T00:00:00"}'
    rows = [(1, 0, "a", good), (2, 0, "b", "{cut")]  # made up for the test, one cut off on purpose
    envelopes = spark.createDataFrame(rows, "seq long, shard int, partition_key string, payload string")
    assert {r.seq: r.payload for r in decoded_stream(envelopes).collect()} == {1: None, 2: "{cut"}
