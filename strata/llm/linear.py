"""A logistic model over sets of numbered features, fitted on a sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import sampled

#: Labelled rows that a model is fitted on, about, if there are more.
SAMPLE = 8_000


def held_out(id_col: str) -> Column:
    """A fifth of the ids, kept out of training to measure accuracy."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, known: DataFrame, label_col: str,
                    sample: int = SAMPLE) -> DataFrame:
    """``doc_id, text`` and label of about ``sample`` labelled documents.

    The fifth of the ids that is held out never takes part.
    """
    known = sampled(known.where(~held_out("doc_id"))
                    .select("doc_id", label_col).dropna(), sample, "doc_id")
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def features_of(texts: DataFrame, label_col: str,
                features: Callable[[str], np.ndarray]
                ) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of all rows of ``(doc_id, text, label)``.

    For samples of a bounded size, see ``labelled_sample``. Texts are turned
    into features on the executors; only numbers reach the driver.
    """
    @F.pandas_udf("array<int>")
    def numbers(text):
        return text.map(lambda t: features(t or ""))

    rows = (texts.where(F.col(label_col).isNotNull())
            .select("doc_id", numbers("text").alias("f"),
                    F.col(label_col).alias("y"))
            .toArrow().sort_by([("doc_id", "ascending"), ("y", "ascending")]))
    return ([np.array(f.as_py(), int) for f in rows["f"]],
            rows["y"].to_numpy().astype(float))


def fit(rows: list[np.ndarray], labels: np.ndarray, size: int,
        swapped: list[tuple[np.ndarray, np.ndarray]] = (),
        keep: int = 2_000, least: int = 3, ridge: float = 0.3,
        fairness: float = 10.0, steps: int = 400) -> np.ndarray:
    """Weights of ``size`` features, and last the intercept.

    Features of fewer than ``least`` rows are left out, and of the others those
    kept that tell the labels apart best. ``swapped`` holds pairs of feature
    sets that should score alike: the squares of their differences are
    penalised with ``fairness``.
    """
    weights = np.zeros(size + 1)
    if not len(rows):
        return weights
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    ids = np.concatenate(rows).astype(int)
    total = np.bincount(ids, minlength=size).astype(float)
    ones = np.bincount(ids, labels[of], size)
    rate = (labels.sum() + 0.5) / (len(rows) + 1)
    strength = np.where(total >= least, np.abs(ones - rate * total)
                        / np.sqrt(total * rate * (1 - rate) + 1e-9), 0)
    for a, b in swapped:
        strength[np.setxor1d(a, b)] = np.inf
    chosen = np.argsort(-strength, kind="stable")[:keep]
    chosen = chosen[strength[chosen] > 0]
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    use = place[ids] >= 0
    of, ids = of[use], place[ids[use]]

    pair, member, sign = [], [], []
    for i, (a, b) in enumerate(swapped):
        for part, s in ((np.setdiff1d(a, b), 1.0), (np.setdiff1d(b, a), -1.0)):
            pair += [i] * len(part)
            member += place[part].tolist()
            sign += [s] * len(part)
    pair, member = np.array(pair, int), np.array(member, int)
    sign = np.array(sign)

    # Adam on the mean log loss with a ridge penalty.
    w = np.zeros(len(chosen) + 1)
    w[-1] = np.log(rate / (1 - rate))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        score = np.bincount(of, w[ids], len(rows)) + w[-1]
        miss = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slope = np.r_[np.bincount(ids, miss[of], len(chosen)), miss.sum()]
        slope[:-1] += ridge * w[:-1]
        if len(pair):
            apart = np.bincount(pair, sign * w[member], len(swapped))
            slope[:-1] += 2 * fairness * np.bincount(
                member, sign * apart[pair], len(chosen))
        slope /= len(rows)
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        w -= (0.05 * (m / (1 - 0.9 ** step))
              / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8))
    weights[chosen], weights[-1] = w[:-1], w[-1]
    return weights


def chance(weights: np.ndarray, features: np.ndarray) -> float:
    """Probability of label 1."""
    score = weights[features].sum() + weights[-1]
    return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))
