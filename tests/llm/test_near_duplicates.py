"""Near copies among pages that share a template. All texts here are made up for the tests."""

import random

from ticklake.llm import near_duplicates as near


def test_near_copies_among_pages_of_one_template(spark):
    draw = random.Random(8)
    words = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    template = words(980)
    pages = []
    for _ in range(60):
        at = draw.randrange(40, 470)
        both = template[:at] + words(5) + template[at + 5 :]
        for _ in range(2):
            at = draw.randrange(490, 930)
            pages.append(both[:at] + words(17) + both[at + 17 :])
    table = spark.createDataFrame([(i, " ".join(page)) for i, page in enumerate(pages)], "doc_id long, text string")

    rarity = near.count_rarity(table)
    weighted = [near.weighted_shingles(" ".join(page), rarity) for page in pages]
    names = list(range(len(pages)))
    for i in range(len(pages)):
        for j in range(i):
            if near.similarity(weighted[i], weighted[j]) >= near.SIMILARITY and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = [low if name == high else name for name in names]
    assert 40 <= len(set(names)) <= 80
    found = near.group_near_duplicates(table).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(names))


def test_pages_that_share_a_template_only_are_not_compared(spark):
    draw = random.Random(9)
    words = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    template = words(955)
    table = spark.createDataFrame([(bytes([i]), " ".join(template + words(45))) for i in range(40)], "node binary, text string")
    rarity = spark.sparkContext.broadcast(near.count_rarity(table))
    looked = near._rarest(table, rarity)
    alone = table.selectExpr("node", "node AS group")
    assert looked.count() > 0
    assert near._led(looked, alone, 0).count() == 0
