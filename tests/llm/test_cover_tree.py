"""Groups of near vectors against brute force. All vectors are made up for the tests."""

import numpy as np
import pytest

from ticklake.llm import cover_tree

SCHEMA = "vec_id long, embedding array<double>, kept string"


def _expected(rows):
    """Compare every two vectors, and name groups by their smallest id."""
    width = max((len(v) for _, v in rows if v), default=0)
    units = []
    for _, v in rows:
        good = bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
        v = np.array([*v, *[0] * (width - len(v))], float) / max(map(abs, v)) if good else np.zeros(width)
        units.append(v / (np.linalg.norm(v) or 1))
    near = np.array(units) @ np.array(units).T >= cover_tree.SIMILARITY
    np.fill_diagonal(near, False)
    groups = np.arange(len(rows))
    for _ in rows:
        groups = np.array([min(groups[i], groups[near[i]].min(initial=len(rows))) for i in range(len(rows))])
    ids = [i for i, _ in rows]
    name = {g: min((ids[k] for k in np.flatnonzero(groups == g) if ids[k] is not None), default=None) for g in groups}
    return sorted(((i, int(near[k].sum()), name[groups[k]], i == name[groups[k]]) for k, i in enumerate(ids)), key=repr)


def _check(spark, rows):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    found = sorted(map(tuple, cover_tree.group_near_vectors(table).collect()), key=repr)
    assert found == _expected(rows)


@pytest.mark.parametrize("spread", [0.0, 0.02, 0.3, 0.5])
def test_groups_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(cover_tree, "LEAST_BLOCK", 150)
    draw = np.random.default_rng(int(spread * 100))
    centres = draw.normal(size=(40, 12))
    owner = np.where(draw.random(900) < 0.33, 0, draw.integers(0, 40, 900))  # one group holds a third
    vectors = centres[owner] * draw.uniform(0.1, 9, (900, 1)) * (1 + spread * draw.normal(size=(900, 12)))
    _check(spark, [(int(i), list(map(float, v))) for i, v in zip(draw.permutation(900), vectors)])


def test_vectors_without_direction_and_rows_without_id(spark):
    nan, inf = float("nan"), float("inf")
    _check(spark, [
        (5, [1.0, 0.0, 0.0]), (5, [1.0, 0.0, 0.0]), (None, [2.0, 0.0]), (7, [1e300, 1e299, 0.0]), (None, [0.0, 0.0, 1.0]),
        (1, None), (2, []), (3, [0.0, 0.0, 0.0]), (4, [1.0, nan, 0.0]), (6, [1.0, None, 0.0]), (8, [inf, 0.0, 0.0]), (9, [-1.0, 0.0, -0.0]),
    ])
    assert cover_tree.group_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
