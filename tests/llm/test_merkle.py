"""The dataset manifest against a plain recursive tree. All rows are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from ticklake.llm import merkle


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _top(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _leaf(*values):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_every_row_proves_the_root(spark):
    sizes = {"de": 1, "en": 37, None: 5, "": 2, "é": 16, "fr": 17}
    rows = [(k, lang, f"text {k} é" if k % 5 else None, 1) for lang, n in sizes.items() for k in range(n)]
    rows += [(None, "en", "no id", 2), (None, "en", "no id", 2), (2**60 + 1, "en", "far", 3), (3, "en", "again", 4)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, rank int")
    found = merkle.build_manifest(table, ["doc_id", "text"], keep=("rank",), levels=2)  # blocks of four leaves
    found = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("siblings"))).collect()

    subroots = {}
    for lang in sizes:
        own = sorted(((i is not None, i or 0, _leaf(i, text)) for i, of, text, _ in rows if of == lang))
        subroots[lang] = _top([leaf for *_, leaf in own])
    root = _top([subroots[lang] for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))])
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.rank) for r in found) == sorted(
        (i or -1, _leaf(i, text), subroots[lang], rank) for i, lang, text, rank in rows
    )


def test_altered_row_is_noticed_and_empty_table_has_no_manifest(spark):
    table = spark.createDataFrame([(i, "en", str(i)) for i in range(9)], "doc_id long, lang string, text string")
    proved = merkle.build_manifest(table, ["doc_id", "text"])
    other = merkle.leaf_digest(F.col("doc_id"), F.concat(F.col("doc_id").cast("string"), F.lit("!")))
    assert proved.where(merkle.fold(other, F.col("siblings")) == F.col("root")).count() == 0
    assert merkle.build_manifest(table.where("doc_id < 0"), ["text"]).count() == 0
