"""Find licence notices in texts by their rarest words and the places these stand in."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Label, notice, and the key phrase that a text must hold at the notice's place.
NOTICES = [
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission is hereby granted"),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache license"),
    ("gpl", "licensed under the GNU General Public License, version 3", "general public license"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution and use in source"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
]
#: Words per notice that are looked up, and the share of them that must stand in their places.
RARE_WORDS, ALIGNED = 4, 0.75
#: ASCII characters that no word holds; all others are letters of some script.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Words of a text as an array: digits, a-z (A-Z are lower-cased) and all beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _BETWEEN), "")


def _words(text: str) -> list[str]:
    return [word for word in re.split(_BETWEEN, text.lower()) if word]


def _stands(words: str, start: Column, phrase: list[str]) -> Column:
    """Whether the phrase's words follow each other from ``start`` on."""
    found = F.lit(True)
    for i, word in enumerate(phrase):
        found = found & F.coalesce(F.get(words, start + i) == word, F.lit(False))
    return found


def rarest_words(documents: DataFrame, notices=NOTICES, text: str = "text") -> list[list[tuple[str, int]]]:
    """Per notice its words with the highest inverse document frequency, and their places in it.

    Frequencies are counted over all documents, for the notices' own words only.
    """
    vocabulary = sorted({word for _, notice, _ in notices for word in _words(notice)})
    known = F.array(*map(F.lit, vocabulary))
    counted = documents.select(F.explode(F.array_intersect(split_words(F.col(text)), known)).alias("word")).groupBy("word").count()
    seen = {row["word"]: row["count"] for row in counted.collect()}  # at most one row per word of the notices
    rarity = lambda word: -math.log(1 + seen.get(word, 0))
    chosen = []
    for _, notice, _ in notices:
        places = {word: i for i, word in reversed(list(enumerate(_words(notice))))}
        chosen.append(sorted(places.items(), key=lambda x: (-rarity(x[0]), x[1]))[:RARE_WORDS])
    return chosen


def scan_licenses(documents: DataFrame, phrases=PHRASES, notices=NOTICES, text: str = "text") -> DataFrame:
    """Add n_words, n_base, first_word, last_word, base_labels, labels and score to each row.

    ``n_base`` counts the places where a phrase's words stand consecutively; first_word and
    last_word are the smallest and largest start (words from 0, null without one). Notices are
    found through an index of their rarest words: where such words stand in a text as far apart
    as in the notice, and the key phrase stands in its place, the notice's label joins ``labels``.
    ``score`` is the largest share of a labelled notice's rare words in place, 1 for a phrase.

    Null texts are empty. Rows are scanned one by one, whole and without a shuffle, so repeated
    rows get the same answer; columns of the same names are replaced.
    """
    rare = rarest_words(documents, notices, text)
    df = documents.withColumn("_words", split_words(F.col(text)))
    count = F.size("_words")
    none = F.array().cast("array<int>")

    def where(wanted: Column, holds) -> Column:
        return F.when(wanted & (count > 0), F.filter(F.sequence(F.lit(0), count - 1), holds)).otherwise(none)

    def places(phrase: list[str]) -> Column:
        both = F.array_contains("_words", phrase[0]) & F.array_contains("_words", phrase[-1])
        return where(both, lambda i: _stands("_words", i, phrase))

    def starts_by(word: str, place: int) -> Column:
        return F.transform(F.filter("_hits", lambda i: F.get("_words", i) == word), lambda i: i - place)

    found, named = [], []
    for phrase, label in phrases.items():
        column = f"_phrase_{len(found)}"
        df = df.withColumn(column, places(phrase.split(" ")))
        found.append(F.col(column))
        named.append(F.when(F.size(column) > 0, F.lit(label)))
    df = df.withColumn("_base", F.concat(*found))

    index = F.array(*(F.lit(word) for word in sorted({word for part in rare for word, _ in part})))
    df = df.withColumn("_hits", where(F.arrays_overlap("_words", index), lambda i: F.array_contains(index, F.get("_words", i))))
    scores = []
    for number, ((_, notice, phrase), words) in enumerate(zip(notices, rare)):
        parts, key = _words(notice), _words(phrase)
        shift = next(i for i in range(len(parts)) if parts[i : i + len(key)] == key)
        starts = F.array_distinct(F.concat(*(starts_by(word, place) for word, place in words)))
        in_place = lambda start: sum(
            (F.coalesce((F.get("_words", start + place) == word).cast("int"), F.lit(0)) for word, place in words), F.lit(0)
        ) / float(len(words))
        share = F.array_max(F.transform(F.filter(starts, lambda s: _stands("_words", s + shift, key)), in_place))
        df = df.withColumn(f"_notice_{number}", F.when(F.size("_hits") > 0, share))
        scores.append(F.when(F.col(f"_notice_{number}") >= ALIGNED, F.col(f"_notice_{number}")))
    labelled = [F.when(score.isNotNull(), F.lit(label)) for score, (label, _, _) in zip(scores, notices)]

    join = lambda labels: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")
    extra = [c for c in df.columns if c.startswith(("_phrase_", "_notice_"))]
    return df.withColumns({
        "n_words": count.cast("long"), "n_base": F.size("_base").cast("long"),
        "first_word": F.array_min("_base").cast("long"), "last_word": F.array_max("_base").cast("long"),
        "base_labels": join(named), "labels": join(named + labelled),
        "score": F.greatest(F.when(F.size("_base") > 0, F.lit(1.0)).otherwise(0.0), *scores),
    }).drop("_words", "_base", "_hits", *extra)
