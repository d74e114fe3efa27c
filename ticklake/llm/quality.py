"""Score documents for quality with a ranking learned from pairs of labelled documents."""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.ordered import quantile
from ticklake.session import stage

#: Documents that score lower are rejected.
THRESHOLD = 0.3
_FEATURES = [
    "log_words", "word_length", "distinct", "repeated_next", "upper", "digits", "marks", "stops",
    "odd_marks", "bars", "short_words", "words_per_line", "distinct_lines", "wide",
]


def text_features(text: str | None) -> list[float]:
    """Numbers that describe how a whole text is written; zeros for an empty one."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(_FEATURES)
    data = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars, n = len(text), len(words)
    letters = max(1, int(counts[65:91].sum() + counts[97:123].sum()))
    stops = int(counts[[44, 46]].sum())
    marks = int(counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()) - stops
    lines = text.split("\n")
    share = lambda part, whole: part / max(1, whole)
    return [
        np.log1p(n), min(chars / n, 50.0), len(set(words)) / n ** 0.9, share(sum(map(operator.eq, words, words[1:])), n),
        share(counts[65:91].sum(), letters), share(counts[48:58].sum(), chars), share(marks, chars) ** 0.5, share(stops, n),
        share(counts[[33, 35, 36, 37, 38, 42]].sum(), n) ** 0.5, share(counts[124], n) ** 0.5,
        share(sum(1 for w in words if len(w) < 4), n), np.log1p(n / len(lines)), share(len(set(lines)), len(lines)),
        share(counts[128:].sum(), len(data)),
    ]


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "features": [list(map(float, text_features(x))) for x in batch["text"]]})


#: Documents whose scores agree to 1 / FINE are taken together when chances are computed; EDGE bounds the scores there.
FINE, EDGE = 16, 64


def _summed(slots: np.ndarray, sums: np.ndarray) -> pd.DataFrame:
    order = np.argsort(slots, kind="stable")
    found, first = np.unique(slots[order], return_index=True)
    return pd.DataFrame({"slot": found, "sums": list(np.add.reduceat(sums[order], first))})


def _sums_by_score(lessons: DataFrame, mean: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> dict[int, np.ndarray]:
    """For good (1) and other (0) lessons, by score: their number, and the sums of features and of their products."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = (np.array(batch["features"].tolist(), float) - mean) / spread
                slots = np.rint(np.clip(x @ weights, -EDGE, EDGE) * FINE).astype(np.int64) * 2 + batch["quality"].to_numpy()
                yield _summed(slots, np.hstack([np.ones((len(x), 1)), x, (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)]))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                total = batch if total is None else pd.concat([total, batch])
                total = _summed(total["slot"].to_numpy(), np.array(total["sums"].tolist()))
        if total is not None:
            yield total

    kind = "slot long, sums array<double>"
    found = lessons.mapInPandas(tally, kind).repartition("slot").mapInPandas(merge, kind).toPandas().sort_values("slot")
    return {good: np.array(found["sums"][found["slot"] % 2 == good].tolist()) for good in (0, 1)}


def learn_ranking(lessons: DataFrame) -> np.ndarray:
    """Bradley-Terry: weights of ``features`` under which documents of ``quality`` 1 beat those of 0.

    The chance that one document beats another is the logistic function of the difference of
    their scores, so the weights minimise the logistic loss over all pairs of a good and another
    document. A pair's loss depends on two scores only, so each step needs sums by score, not pairs.
    """
    places = range(len(_FEATURES))
    moments = lessons.agg(*[f(F.col("features")[i]) for f in (F.avg, F.stddev_pop) for i in places], F.min("quality"), F.max("quality")).first()
    weights = np.zeros(len(places))
    if moments[-2] == moments[-1]:  # one label only, or none
        return weights
    mean, spread = np.array(moments[:-2], float).reshape(2, -1)
    spread += 1e-6
    for _ in range(30):
        sums = _sums_by_score(lessons, mean, spread, weights)
        (n, x, xx), (m, y, yy) = ((s[:, 0], s[:, 1 : len(places) + 1], s[:, len(places) + 1 :]) for s in (sums[1], sums[0]))
        lead = (x @ weights / n)[:, None] - (y @ weights / m)[None, :]
        chance = 1 / (1 + np.exp(np.clip(lead, -30, 30)))  # of the wrong order
        bend, pairs = chance * (1 - chance), n.sum() * m.sum()
        slope = (x.T @ (chance @ m) - y.T @ (chance.T @ n)) / pairs - 1e-3 * weights
        cross = x.T @ bend @ y
        squares = ((bend @ m) @ xx + (bend.T @ n) @ yy).reshape(len(places), -1)
        step = np.linalg.solve((squares - cross - cross.T) / pairs + 1e-3 * np.eye(len(places)), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    # Sums differ in their last digits with the order of rows; the weights shouldn't.
    return np.array([float(f"{w:.9g}") for w in weights / spread])


def score_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Score every document from its whole text: doc_id, held_out, score and predicted.

    ``labels`` (doc_id, quality 0 or 1) teach the ranking, all of them but those of held-out
    documents: those with crc32(doc_id as text) mod 5 = 0 never teach. Scores lie between 0 and
    1; ``threshold`` stands at the quantile of the lessons' scores that equals their share of label 0. Only the text counts. Null texts are empty; a null id is never a
    lesson; repeated rows score alike. Without both labels all scores equal ``threshold``.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = stage(texts.mapInPandas(_describe, "doc_id long, features array<double>"), "quality_features")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    marked = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    lessons = stage(described.where(~held_out).join(marked, "doc_id").select("features", F.col("quality").cast("int")), "quality_lessons")
    total = sum((F.col("features")[i] * float(w) for i, w in enumerate(learn_ranking(lessons))), F.lit(0.0))
    known = lessons.select(total.alias("score"), "quality")
    bad, spread = known.agg(F.avg(1 - F.col("quality")), F.stddev_pop("score")).first()
    # Without both labels nothing was learned, and all scores are 0.
    cut, scale = (quantile(known, "score", bad), spread + 1e-6) if bad is not None else (0.0, 1.0)
    level = float(np.log(threshold / (1 - threshold)))
    above = total - cut
    score = F.when(above == 0, F.lit(threshold)).otherwise(1 / (1 + F.exp(-(above * (4 / scale) + level))))
    scored = described.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
