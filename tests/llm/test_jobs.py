"""The corpus jobs over the small data folder, each against a plain restatement in Python."""

import binascii
import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticklake.llm import queries
from ticklake.llm.packing import read_vocabulary


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def test_archived_pages_come_back(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for page, html in sorted(pages.items()):
        first.setdefault(html, page)
    found = {r.page_id: r for r in queries.archive_pages(spark, folder).collect()}
    assert found.keys() == pages.keys()
    for page, html in pages.items():
        r = found[page]
        original = page if len(html) < 100 else first[html]
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha256(html).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if original == page else ("revisit", original))
        assert r.metadata_page_id == str(page)


def test_url_verdicts(spark, folder):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for r in queries.judge_page_urls(spark, folder).collect():
        host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id]).groups()
        fits = [
            (len(h), len(p), verdict, h + p) for verdict, h, p in queries.URL_RULES
            if ("." + host.lower()).endswith("." + h) and path.startswith(p)
        ]
        verdict, rule = max(fits)[2:] if fits else ("allow", None)
        assert (r.host, r.path, r.verdict, r.rule) == (host.lower(), path, verdict, rule)


def test_edited_texts_and_fingerprints(spark, folder, texts):
    rows = {r.doc_id: r for r in queries.fingerprint_edits(spark, folder).collect()}
    ids = sorted(texts, reverse=True)
    assert rows.keys() == texts.keys()
    prints = defaultdict(set)
    for doc, following in zip(ids, ids[1:] + ids[:1]):
        text, r = texts[doc], rows[doc]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + texts[following][:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        prints[text].add(r.fingerprint)
        prints[edited].add(r.edited_fingerprint)
    assert all(len(x) == 1 for x in prints.values())
    assert np.mean([r.near_edited for r in rows.values()]) > 0.2 + np.mean([r.near_next for r in rows.values()])


def test_license_phrases(spark, folder, texts):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    some = 0
    for r in queries.find_licenses(spark, folder).collect():
        lower = "".join(c.lower() if c.isascii() else c for c in texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert ("cc-by-nc" in r.labels) == ("cc by nc 4 0" in " ".join(words))
        some += bool(places)
    assert some


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.document_quality(spark, folder).collect()
    for r in rows:
        assert r.held_out == (binascii.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1
    judged = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean([a == b for a, b in judged]) > 0.9


def test_shards_are_even_and_keep_equal_texts_together(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    slots, at = defaultdict(list), defaultdict(set)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, binascii.crc32(data))
        slots[r.shard].append(r.slot)
        at[data].add(r.shard)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert len(slots) == 16 and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(len(x) - 1 for x in at.values()) <= 0.02 * len(rows)


def test_packed_tokens(spark, folder, texts):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == binascii.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    filled = 0
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 1024
        filled += at
    assert filled > 0.97 * 1024 * len(sequences)
