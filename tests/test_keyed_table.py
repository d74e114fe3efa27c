"""The keyed table on disk: copy-on-write, merge-on-read, compaction and cleaning."""

from ticklake.operators import keyed as ops

T0 = 1704067200000

# A made-up seven-row upsert script over three commits: an update within a commit, an older
# event arriving later (it still wins), a negative latency and a key moving ticker.
SCRIPT = [
    (1, 0, "a", "AAPL", 10.0, 1000, 1100),
    (2, 0, "b", "AMZN", 20.0, 2000, 2300),
    (3, 0, "a", "AAPL", 11.0, 3000, 3200),
    (4, 1, "c", "MSFT", 30.0, 13000, 13401),
    (5, 1, "b", "AMZN", 21.0, 500, 14000),
    (6, 2, "d", "AAPL", 40.0, 25000, 24900),
    (7, 2, "c", "AMZN", 31.0, 26000, 26202),
]


def script_changes(spark):
    rows = [
        (eid, tk, px, T0 + et, T0 + pt, f"2024010100{(b + 1) * 12:04d}000", b, seq)
        for seq, b, eid, tk, px, et, pt in SCRIPT
    ]
    return spark.createDataFrame(
        rows,
        "event_id string, ticker string, price double, event_time bigint, processing_time bigint, "
        "_commit_time string, _batch_id bigint, _seq bigint",
    )


def seqs(df):
    return sorted(r["_seq"] for r in df.select("_seq").collect())


def test_latest_by_key_last_arrival_wins(spark):
    assert seqs(ops.latest_by_key(script_changes(spark))) == [3, 5, 6, 7]
    assert seqs(ops.latest_by_key(script_changes(spark), ("event_id", "ticker"))) == [3, 4, 5, 6, 7]


def test_compacted_latest_changes_and_expiry(spark):
    ch = script_changes(spark)
    assert seqs(ops.read_compacted(ch, 1)) == [3, 4, 5]
    assert seqs(ops.read_compacted(ch, -1)) == []
    for n in (-1, 0, 1, 2):
        assert seqs(ops.read_latest(ch, n)) == [3, 5, 6, 7]
    assert seqs(ops.read_changes(ch, 0)) == [4, 5, 6, 7]
    assert seqs(ops.expire_history(ch, 2)) == [3, 4, 5, 6, 7]
