"""Running aggregates over a global order against brute force, with few and many ranges."""

import random

import pytest

from ticklake.operators.ordered import with_position, with_prior_max, with_prior_sum


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    orders = rnd.sample(range(-5_000, 100_000), 400)
    values = [rnd.choice([None, *range(-50, 1000)]) for _ in orders]
    return list(zip(orders, values))


@pytest.mark.parametrize("ranges", [None, 1, 7, 400])
def test_prior_max_sum_and_position(spark, rows, ranges):
    df = spark.createDataFrame(rows, "o bigint, v bigint")
    ordered = sorted(rows)
    want_max, want_sum, want_pos = {}, {}, {}
    best, total = None, 0
    for i, (o, v) in enumerate(ordered):
        want_max[o], want_sum[o], want_pos[o] = best, total, i
        if v is not None:
            best = v if best is None else max(best, v)
            total += v
    got_max = {r.o: r.m for r in with_prior_max(df, "o", "v", "m", ranges).collect()}
    got_sum = {r.o: r.s for r in with_prior_sum(df, "o", "v", "s", ranges).collect()}
    got_pos = {r.o: r.p for r in with_position(df, "o", "p", ranges).collect()}
    assert got_max == want_max
    assert got_sum == want_sum
    assert got_pos == want_pos


def test_empty_input(spark):
    df = spark.createDataFrame([], "o bigint, v bigint")
    assert with_prior_max(df, "o", "v", "m", 3).count() == 0
    assert with_position(df, "o", "p", 3).count() == 0

