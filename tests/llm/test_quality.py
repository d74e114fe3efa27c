"""The quality ranking learns from every pair of labelled documents."""

import numpy as np
import pytest

from ticklake.llm import quality
from ticklake.operators.ordered import quantile


def test_ranking_minimises_the_loss_over_all_pairs(spark):
    draw = np.random.default_rng(3)
    good = np.arange(90) % 3 > 0
    x = draw.normal(size=(90, len(quality._FEATURES))) + 0.4 * good[:, None]
    rows = [(list(map(float, f)), int(g)) for f, g in zip(x, good)]
    found = quality.learn_ranking(spark.createDataFrame(rows, "features array<double>, quality int"))

    spread = x.std(axis=0) + 1e-6
    pairs = ((x[good][:, None] - x[~good][None]) / spread).reshape(-1, x.shape[1])
    chance = 1 / (1 + np.exp(pairs @ (found * spread)))
    slope = pairs.T @ chance / len(pairs) - 1e-3 * found * spread
    assert np.abs(slope).max() < 2e-4


@pytest.mark.parametrize("few", [1, 10, 10_000])
def test_quantile_is_exact(spark, few):
    values = [*np.random.default_rng(5).normal(size=300) ** 3, *[0.25] * 40, 1e6]
    table = spark.createDataFrame([(float(v),) for v in values], "v double")
    for share in (0.0, 0.31, 0.5, 0.55, 0.999, 1.0):
        assert quantile(table, "v", share, few) == pytest.approx(np.quantile(values, share), rel=1e-12)
