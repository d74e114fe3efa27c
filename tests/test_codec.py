"""Decoding and encoding of the tick wire format, and time conversions."""

import datetime as dt

from pyspark.sql import functions as F

from ticklake.functions.codec import decode_payload, encode_payload
from ticklake.functions.time import epoch_millis, parse_commit_time, timestamp_text

GOOD = (
    '{"event_id": "00000000-0000-4000-8000-000000000001", '
    '"event_time": "2024-01-01T00:00:07.179575", "ticker": "AAPL", "price": 12.34}'
)


def decode(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    return {r["payload"]: r for r in decode_payload(df).collect()}


def test_valid_tick_is_decoded_exactly(spark):
    r = decode(spark, [GOOD])[GOOD]
    assert r.reject_reason is None
    assert r.event_id == "00000000-0000-4000-8000-000000000001"
    assert r.ticker == "AAPL" and r.price == 12.34
    assert r.event_time == dt.datetime(2024, 1, 1, 0, 0, 7, 179575)


def test_field_rules(spark):
    cases = {
        '{"event_time": "2024-01-01T00:00:07"}': None,
        '{"price": "3.5"}': None,
        '{"price": 3}': None,
        '{"ticker": " aapl "}': None,
        '{"event_id": "x", "unknown": {"deep": ["ü"]}}': None,
        '{"price": null, "ticker": null}': None,
        '{"event_time": "nope"}': "bad_event_time",
        '{"event_time": "1704067207179"}': "bad_event_time",
        '{"event_time": 1704067207179}': "bad_event_time",
        '{"event_time": "2024-01-01T02:00:07+02:00"}': "bad_event_time",
        '{"event_time": "2024-01-01 00:00:07"}': "bad_event_time",
        '{"event_time": "2024-02-30T00:00:07"}': "bad_event_time",
        '{"event_time": "2024-01-01T00:00:07.1234567"}': "bad_event_time",
        '{"price": "n/a"}': "bad_price",
        '{"price": true}': "bad_price",
        '{"event_id": 12}': "bad_event_id",
        '{"ticker": ["a"]}': "bad_ticker",
        '{"event_id": 1, "ticker": 2}': "bad_event_id",
        "{oops": "not_object",
        '{"event_id": "a"},"x":1': "not_object",
        '{"event_id": "a"},"payload":{"event_id": "b"}': "not_object",
        '{"event_id": "a"} x': "not_object",
        '{"event_id": "a"}}': "not_object",
        '{"event_id": "a"},': "not_object",
        '{"event_id": "a"}{}': "not_object",
        ' {"event_id": "a", "event_id": "b"} ': None,
        "": "not_object",
        "null": "not_object",
        "[]": "not_object",
        '{"event_id": "c0122adc-85cd': "not_object",
    }
    got = decode(spark, list(cases))
    for payload, reason in cases.items():
        assert got[payload].reject_reason == reason, payload
        if reason is not None:
            assert got[payload].event_id is None and got[payload].price is None


def test_values_of_accepted_fields(spark):
    got = decode(spark, ['{"price": "3.5"}', '{"ticker": " aapl "}', '{"event_time": "2024-01-01T00:00:07"}'])
    assert got['{"price": "3.5"}'].price == 3.5
    assert got['{"ticker": " aapl "}'].ticker == " aapl "
    assert got['{"event_time": "2024-01-01T00:00:07"}'].event_time == dt.datetime(2024, 1, 1, 0, 0, 7)


def test_epoch_millis_floors(spark):
    df = spark.createDataFrame(
        [("2024-01-01T00:00:07.179575",), ("2024-01-01T00:00:07",), ("2024-01-01T00:00:59.999999",)],
        "s string",
    ).select(F.concat("s", F.lit("Z")).cast("timestamp").alias("t"))
    got = sorted(r[0] for r in df.select(epoch_millis("t")).collect())
    assert got == [1704067207000, 1704067207179, 1704067259999]
    text = sorted(r[0] for r in df.select(timestamp_text("t")).collect())
    assert text == ["2024-01-01 00:00:07", "2024-01-01 00:00:07.179575", "2024-01-01 00:00:59.999999"]


def test_parse_commit_time(spark):
    stamps = {
        "20240101000012345": 1704067212345,
        "20240101000012000": 1704067212000,
        "20240229235959999": 1709251199999,
        "20241301000012345": None,
        "20230229000000000": None,
        "20240101240000000": None,
        "2024010100001234": None,
        "202401010000123456": None,
        "garbage": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in stamps], "s string")
    got = {r[0]: r[1] for r in df.select("s", parse_commit_time("s")).collect()}
    assert got == stamps


def test_encoded_payload_decodes_back(spark):
    # Made-up keyed rows, including NULLs and text that needs escaping.
    rows = [
        ("k1", "AAPL", 12.5, 1704067207179),
        ("k\"2\\ü", None, None, 1704067207000),
        ("k3", "MSFT", 0.01, None),
    ]
    df = spark.createDataFrame(rows, "event_id string, ticker string, price double, event_time bigint")
    enc = df.select(
        F.col("event_id").alias("source_id"),
        encode_payload(F.col("event_id"), F.col("event_time"), F.col("ticker"), F.col("price")).alias("payload"),
    )
    back = decode_payload(enc).select(
        "event_id", "ticker", "price", epoch_millis("event_time").alias("t"), "reject_reason"
    ).collect()
    assert sorted((r[0], r[1], r[2], r[3]) for r in back) == sorted(rows, key=lambda r: r[0])
    assert all(r.reject_reason is None for r in back)
    first = enc.where(F.col("source_id") == "k1").first().payload
    assert first == '{"event_id":"k1","event_time":"2024-01-01T00:00:07.179000","ticker":"AAPL","price":12.5}'


def test_malformed_json_is_no_object(spark):
    # Made-up payloads that lenient JSON readers accept.
    cases = ["{'event_id': 'a'}", '{"event_id": "a"} xyz', '{"event_id": "a"}{"event_id": "b"}', '{"price": NaN}', "{oops", "", "null", "[]"]
    rows = decode(spark, cases)
    assert {p: rows[p].reject_reason for p in cases} == dict.fromkeys(cases, "not_object")


def test_a_final_newline_makes_values_invalid(spark):
    payload = '{"price": "3.5\\n"}'
    assert decode(spark, [payload])[payload].reject_reason == "bad_price"
    assert spark.range(1).select(parse_commit_time(F.lit("20250602000000000\n"))).first()[0] is None
