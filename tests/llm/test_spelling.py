"""Spelling variants against a comparison of all words. The words are made up for the tests."""

import random
import re

from ticklake.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def test_variants_equal_brute_force(spark):
    draw = random.Random(3)
    letters = "abé÷"
    words = ["".join(draw.choices(letters, k=draw.randrange(3, 8))) for _ in range(600)]
    texts = [" ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(600)], k=500)).replace("ab", draw.choice(["ab", "AB"])) + draw.choice([".", "é\U0001f600", "1"]) for _ in range(20)]
    table = spark.createDataFrame([(t, 1) for t in [*texts, None, "", "É1É", " ".join(["É" * 40_000] * 3)]], "text string, n int")
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(spelling.count_words(table)).collect()}

    counts = {}
    for text in [*texts, *["É" * 40_000] * 3]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            counts[word] = counts.get(word, 0) + 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if _one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=w) for w in counts}
    form = {w: b if counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert sum(f is not None for f in form.values()) > 20
    assert found == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_no_words(spark):
    assert spelling.group_variants(spelling.count_words(spark.createDataFrame([(None,), ("a b",)], "text string"))).count() == 0
