"""Every operator on odd and empty tables, and the searching ones against brute force.

All texts here are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticklake.llm import (
    contamination, licenses, line_runs, near_duplicates, order_minhash, packing, quality, sharding, url_rules, warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, shard int, rank long, node string"
LONG = " ".join(f"word{i % 9973}" for i in range(60_000))


def _prose(seed, words=80, per_line=20):
    draw = random.Random(seed)
    lines = [" ".join(f"w{draw.randrange(5000)}" for _ in range(per_line)) for _ in range(words // per_line)]
    return "\n".join(lines)


@pytest.fixture(scope="module")
def odd(spark):
    texts = [(1, _prose(1)), (2, _prose(1)), (None, _prose(2)), (None, None), (4, None), (5, ""), (6, " \n\n "), (7, LONG), (7, LONG), (8, "你好 \U0001f600")]
    return spark.createDataFrame([(i, t, None, "s", None, 0.5, 1, 2, "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, _prose(2, 40)), (2, None), (None, ""), (3, "too short")], "item_id long, text string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (7, 0), (None, 1), (5, None)], "doc_id long, quality int")


def test_row_by_row_operators_keep_every_row(odd, empty, labels):
    for operate in (
        line_runs.delete_repeated_runs,
        near_duplicates.group_near_duplicates,
        licenses.scan_licenses,
        lambda df: quality.score_quality(df, labels),
        lambda df: order_minhash.add_fingerprint(df, "text", "print"),
        lambda df: sharding.shard_documents(df.select("doc_id", "text", "shard"), "text"),
        lambda df: url_rules.judge_urls(df, [("block", "a.b", "/")], url="text"),
    ):
        assert operate(odd).count() == odd.count()
        assert operate(empty).count() == 0


def test_line_runs_of_odd_rows(odd):
    rows = line_runs.delete_repeated_runs(odd).collect()
    kept = {r.doc_id: r for r in rows if r.doc_id}
    assert kept[1].text == _prose(1) and kept[2].text == "" and [tuple(x) for x in kept[2].removed] == [(0, 3)]
    assert [r.text for r in rows if r.doc_id == 7] == [LONG, LONG] and kept[4].text is None


def test_near_duplicates_of_odd_rows(odd):
    rows = near_duplicates.group_near_duplicates(odd).collect()
    classes = {r.doc_id: r.class_id for r in rows if r.doc_id}
    assert classes == {1: 1, 2: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}


def test_packing_of_odd_rows(odd, empty):
    vocabulary = packing.read_vocabulary()
    packed = packing.pack_documents(odd, vocabulary)
    assert packed.where("start = 0").count() == odd.count()
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_encoder_equals_the_tokenizer():
    encode = packing.Encoder(packing.read_vocabulary())
    draw = random.Random(3)
    texts = ["", " ", "  a  b ", "a \n b", "it's <|endoftext|> x", "   x", "\x1c y"]
    texts += ["".join(draw.choice(" \n\t'sab1é你. !") for _ in range(60)) for _ in range(300)]
    for text in texts:
        ids = encode.whole.encode(text, add_special_tokens=False).ids
        assert encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), repr(text)


def test_differencing_is_even():
    draw = random.Random(5)
    sizes = [draw.randrange(1, 257) for _ in range(400)]
    windows = packing.pack_windows(sizes, 1024)
    assert sorted(i for window in windows for i in window) == list(range(400))
    assert all(sum(sizes[i] for i in window) <= 1024 for window in windows)
    assert len(windows) <= -(-sum(sizes) // 1024) + 1
    assert packing.pack_windows([], 1024) == []


def test_contamination_against_brute_force(spark, odd, empty, items):
    found = contamination.find_contained(odd, items).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in found] == [(None, 1, 1.0)]
    assert contamination.find_contained(empty, items).count() == 0
    assert contamination.find_contained(odd, items.limit(0)).count() == 0

    draw = random.Random(9)
    tests = {i: [f"w{draw.randrange(3000)}" for _ in range(draw.choice([6, 15, 40, 120]))] for i in range(40)}
    documents = {}
    for i in range(200):
        inside = list(tests[i % 40])
        for _ in range(draw.choice([0, 0, 1, 3])):
            inside[draw.randrange(len(inside))] = "changed"
        documents[i] = _prose(i, 200).split() + inside + _prose(-i, 100).split()
    shingles = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    expected = {
        (d, t) for d, words in documents.items() for t, test in tests.items()
        if len(shingles(words) & shingles(test)) >= 0.8 * len(shingles(test))
    }
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{name} long, text string")
    found = contamination.find_contained(table(documents, "doc_id"), table(tests, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_line_runs_against_brute_force(spark):
    draw = random.Random(4)
    lines = [" ".join("x" * draw.randrange(1, 4) + str(i) for _ in range(draw.randrange(1, 9))) for i in range(12)]
    documents = {i: [draw.choice(lines) for _ in range(draw.randrange(1, 14))] for i in range(60)}
    least = 12
    gone = set()
    for d, own in documents.items():
        for e, other in documents.items():
            for i in range(len(own) if e <= d else 0):
                for j in range(len(other) if e < d else i):
                    n = 0
                    while i + n < len(own) and j + n < len(other) and own[i + n] == other[j + n]:
                        n += 1
                    if sum(len(x.split()) for x in own[i : i + n]) >= least:
                        gone |= {(d, k) for k in range(i, i + n)}
    table = spark.createDataFrame([(i, "\n".join(x)) for i, x in documents.items()], "doc_id long, text string")
    rows = line_runs.delete_repeated_runs(table, least).collect()
    assert {(r.doc_id, k) for r in rows for a, b in r.removed for k in range(a, b + 1)} == gone
    assert all(r.text == "\n".join(x for k, x in enumerate(documents[r.doc_id]) if (r.doc_id, k) not in gone) for r in rows)


def test_archives_of_odd_pages(spark, scratch_dir):
    marker = "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9  # a payload that looks like records
    rows = [(1, "http://a/ b\r\nc", marker), (2, None, marker), (None, "http://n", None), (4, "u", ""), (5, "u", LONG), (5, "u", LONG)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    warc.write_captures(pages, scratch_dir, "page_id", "url", "html")
    found = warc.assemble_captures(warc.read_records(spark, scratch_dir)).collect()
    assert len(found) == 5  # the repeated row is one capture
    payloads = {r.capture_id.split(":")[2]: (r.type, bytes(r.response.payload).decode()) for r in found}
    assert payloads == {"1": ("response", marker), "2": ("revisit", ""), "": ("response", ""), "4": ("response", ""), "5": ("response", LONG)}
    assert all(r.request and r.metadata for r in found)


def test_pipeline_stages_on_odd_and_empty_tables(spark, odd, empty, items, labels, scratch_dir):
    items.write.parquet(f"{scratch_dir}/benchmark.parquet")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        for docs in (odd, empty):
            result = stage(spark, docs, scratch_dir)
            assert result.count() <= docs.count() or name == "packing"
            assert name == "packing" or result.columns == docs.columns
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, odd, scratch_dir).where(F.col("doc_id").isNotNull()).collect()} == {1, 2, 4, 5, 6, 7, 8}
