"""Jobs without a fixed result, checked by their stated guarantees."""

import math

from pyspark.sql import functions as F

from ticklake.operators import producer
from ticklake.sources import read_producer_log


def test_sampling_is_deterministic_and_uniform(spark, data_root):
    log = read_producer_log(spark, f"{data_root}/sf0.01")
    n = 20_000
    a = producer.sample_events(spark, log, n, seed=5).select("draw", "line_id")
    b = producer.sample_events(spark, log.repartition(3), n, seed=5).select("draw", "line_id")
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    assert len(rows_a) == n
    total = producer.candidates(log).count()
    p = 1 / total
    bound = 4 * math.sqrt(n * p * (1 - p))
    counts = a.groupBy("line_id").count().collect()
    assert all(abs(r["count"] - n * p) <= bound for r in counts)
    assert producer.sample_events(spark, log.where(F.lit(False)), 5, seed=5).count() == 0


def test_only_json_objects_are_sampled(spark):
    # Lines made up for the test: two objects, and texts that only begin like one.
    lines = ['{"event_id": "a"}', '{"event_id": "b"} \r', '{"event_id": "c"} x', '{"event_id": "d"}}', '{"event_id": "e"},{}', "[{}]", "{"]
    log = spark.createDataFrame([(i, producer.NEW_EVENTS_LOG, line) for i, line in enumerate(lines)], "line_id long, log_file string, line string")
    assert {r.event_id for r in producer.sample_events(spark, log, 60, seed=1).collect()} == {"a", "b"}
