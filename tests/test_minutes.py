"""Minute totals and the state that tells copies apart, over several micro-batches and a restart."""

from pyspark.sql import functions as F

from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from ticklake.plans import ingest
from ticklake.plans.reference_sql import CLOSED_MINUTE_TOTALS
from ticklake.schemas import ENVELOPE
from ticklake.sources import envelope_stream, read_envelopes
from ticklake.streaming.distinct import distinct_records, pack_numbers, rocksdb_state, unpack_numbers
from ticklake.streaming.landing import land_envelopes
from ticklake.streaming.minutes import read_minute_totals, start_minute_totals

DRAIN = {"availableNow": True}


def test_minute_totals_do_not_depend_on_batches_or_restarts(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    envelopes = read_envelopes(spark, data)
    middle = envelopes.approxQuantile("seq", [0.5], 0.0)[0]
    for part in (F.col("seq") <= middle, F.col("seq") > middle):
        land_envelopes(envelopes.where(part), f"{scratch_dir}/landing", 2)
        stream = envelope_stream(spark, f"{scratch_dir}/landing", max_files_per_trigger=1)
        start_minute_totals(stream, f"{scratch_dir}/out", DRAIN).awaitTermination()
    got, want = rows_of_spark(read_minute_totals(spark, f"{scratch_dir}/out")), rows_of_sql(duck(data), CLOSED_MINUTE_TOTALS)
    assert got == want, diff(got, want)
    published = spark.read.parquet(f"{scratch_dir}/out/closed/*/*")
    assert published.count() == published.select("ticker", "minute").distinct().count()


def test_late_copy_lands_once_also_after_a_restart(spark, scratch_dir):
    start, step = 2**57, 3_000_000_007  # sequence numbers as wide apart as a real stream's

    def land(numbers, hour):
        rows = spark.createDataFrame([(start + n * step, 0, "k", "{}") for n in numbers], "seq long, shard int, partition_key string, payload string")
        rows = rows.withColumn("arrival_time", F.lit(f"2025-06-02 0{hour}:00:00").cast("timestamp"))
        rows.select(*ENVELOPE.names).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")

    def drain():
        stream = distinct_records(envelope_stream(spark, f"{scratch_dir}/landing", max_files_per_trigger=1))
        with rocksdb_state(spark):
            query = stream.writeStream.format("parquet").option("path", f"{scratch_dir}/out").option(
                "checkpointLocation", f"{scratch_dir}/checkpoint").trigger(**DRAIN).start()
        query.awaitTermination()
        return sorted((r.seq - start) // step for r in spark.read.parquet(f"{scratch_dir}/out").collect())

    land([*range(0, 2000, 2), 4, 4], 0)
    assert drain() == list(range(0, 2000, 2))
    land([4, 1, 1998, 3], 2)  # two copies and two records of numbers in between, two hours late
    assert drain() == sorted([*range(0, 2000, 2), 1, 3])


def test_state_takes_a_few_bytes_a_record(spark, data_root):
    numbers = read_envelopes(spark, f"{data_root}/sf0.1").select("seq").distinct().orderBy("seq").toPandas()["seq"].to_numpy()
    packed = pack_numbers(numbers)
    assert (unpack_numbers(packed) == numbers).all()
    assert len(packed) <= 5 * len(numbers)


def test_every_output_resolves_by_name_in_a_new_session(spark, data_root):
    data = f"{data_root}/sf0.001"
    rows = ingest.ingest_fan_out(spark, data).groupBy("sink").count().collect()
    other = spark.newSession()
    counts = {r["sink"]: r["count"] for r in rows}
    assert other.table("ticklake.ticks_json").count() == counts["json"]
    assert other.table("ticklake.ticks_cow").count() == counts["cow"]
    assert other.table("ticklake.ticks_mor").count() == other.table("ticklake.ticks_mor_ro").count() == counts["mor"]
