"""The synthetic tick generator: deterministic, decodable, uniform over tickers."""

from pyspark.sql import functions as F

from ticklake.functions.codec import decode_payload
from ticklake.operators.generator import generate_ticks

TICKERS = ["AAPL", "AMZN", "MSFT"]


def test_generated_ticks_are_deterministic_and_decode(spark):
    at = F.lit("2024-01-01 00:00:07.5").cast("timestamp")
    tickers = spark.createDataFrame([(t,) for t in TICKERS], "ticker string")
    a = generate_ticks(spark, 3000, tickers, seed=3, sent_at=at)
    b = generate_ticks(spark, 3000, tickers, seed=3, sent_at=at).repartition(5)
    cols = ["row", "event_id", "ticker", "price", "payload", "shard"]
    assert sorted(map(tuple, a.select(*cols).collect())) == sorted(map(tuple, b.select(*cols).collect()))
    assert a.select("event_id").distinct().count() == 3000
    back = decode_payload(a.select("row", "payload"))
    assert back.where(F.col("reject_reason").isNotNull()).count() == 0
    joined = a.join(back.select("row", F.col("event_id").alias("e2"), F.col("price").alias("p2")), "row")
    assert joined.where((F.col("event_id") != F.col("e2")) | (F.col("price") != F.col("p2"))).count() == 0
    per_ticker = {r.ticker: r["count"] for r in a.groupBy("ticker").count().collect()}
    assert set(per_ticker) == set(TICKERS)
    assert all(abs(c - 1000) < 4 * (3000 * (1 / 3) * (2 / 3)) ** 0.5 for c in per_ticker.values())
    prices = a.agg(F.min("price"), F.max("price")).first()
    assert 0 <= prices[0] and prices[1] <= 100
    assert a.where(F.col("event_id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 3000
