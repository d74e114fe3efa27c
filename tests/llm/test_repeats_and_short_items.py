"""Texts that repeat themselves and items of a few words. All texts are made up for the tests."""

import random
import time

from pyspark.sql import functions as F

from ticklake.llm import contamination, order_minhash, warc


def test_items_of_a_few_words_are_found_as_exact_runs(spark):
    texts = {1: "The answer is Forty, two!", 2: "two forty", 3: "forty", 4: "", 5: None, 6: "one two three four", 7: "one two three five four"}
    items = {1: "forty two", 2: "Forty", 3: "one two three four", 4: "...", 5: None, 6: "the answer is forty two now"}
    found = contamination.find_contained(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id, r.containment) for r in found.collect()} == {(1, 1, 1.0), (1, 2, 1.0), (2, 2, 1.0), (3, 2, 1.0), (6, 3, 1.0)}


def test_a_text_said_twice_costs_little_more_than_a_distinct_one(spark):
    draw = random.Random(4)
    words = [f"w{draw.randrange(10**9)}" for _ in range(60_000)]
    spent = []
    for text in (words, words, words[:30_000] * 2):  # the first run compiles code
        table = spark.createDataFrame([(" ".join(text),)], "text string")
        start = time.monotonic()
        order_minhash.add_fingerprint(table, "text", "print").select(F.sum(F.size("print"))).collect()
        spent.append(time.monotonic() - start)
    assert spent[2] <= 3 * spent[1] + 1


def test_records_are_dated_and_pages_without_id_are_kept(spark, scratch_dir):
    pages = spark.createDataFrame([(None, "http://a.b/", "x"), (1, "http://a.b/", None)], "page_id long, url string, html string")
    warc.write_captures(pages, scratch_dir, "page_id", "url", "html")
    text = "\n".join(r.value for r in spark.read.text(scratch_dir).collect())
    assert text.count("WARC/1.1") == 6
    assert len([line for line in text.splitlines() if line.startswith("WARC-Date: 2") and line.strip().endswith("Z")]) == 6
