"""Document quality, from the text and from the company it keeps.

A classifier over the form of a text gives each document a probability of being
good. Documents of one host, and of one path within it, tend to be alike, so
their mean evidence adds to the document's own. How much it adds is estimated
from the data (empirical Bayes): a path with few documents is drawn towards its
host, and a small host towards the whole corpus.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, labels, stored
from strata.llm.linear import (chance, features_of, fit, held_out,
                               labelled_sample)

#: Steps that each measure of a text is cut into.
STEPS = 12
#: Paths up to which their table is broadcast (about 100 bytes each).
BROADCAST_ROWS = 200_000


def measures(text: str) -> list[float]:
    """Shares, mostly between 0 and 1, that tell prose from junk."""
    words = text.split()
    n, size = len(words) or 1, len(text) or 1
    lines = [x for x in text.split("\n") if x.strip()]
    letters = sum(map(len, re.findall(r"[^\W\d_]+", text)))
    upper = sum(map(len, re.findall("[A-Z]+", text)))
    return [np.log1p(len(words)) / 12,
            letters / size,
            upper / size,
            sum(map(text.count, "#*$%&|<>")) / size * 4,
            text.count("!") / size * 4,
            sum(map(text.count, "0123456789")) / size * 4,
            sum(map(text.count, ".,;:?")) / size * 8,
            len(set(words)) / n,
            sum(a == b for a, b in zip(words, words[1:])) / n,
            len(set(lines)) / (len(lines) or 1),
            size / n / 16]


MEASURES = len(measures(""))


def form_features(text: str) -> np.ndarray:
    """One feature per measure: the step that its value falls into."""
    step = np.minimum(np.sqrt(np.clip(measures(text), 0, 1)) * STEPS,
                      STEPS - 1)
    return (step.astype(np.int32) + np.arange(MEASURES, dtype=np.int32) * STEPS)


def logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))
    return F.log(p / (1 - p))


def shrinkage(groups: DataFrame, within: float, centre: Column) -> float:
    """Documents that the level above counts for, by the method of moments.

    ``groups(n, total)``; ``within`` is the variance inside groups, ``centre``
    the mean that a group is drawn to.
    """
    count, rows, squares, apart = groups.agg(
        F.count("*"), F.sum("n"), F.sum(F.col("n") * F.col("n")),
        F.sum(F.col("n") * (F.col("total") / F.col("n") - centre) ** 2)).first()
    if not rows or rows * rows == squares:
        return 1e6
    between = (apart - (count - 1) * within) / (rows - squares / rows)
    return min(max(within / between, 0.1), 1e6) if between > 0 else 1e6


def posterior(scored: DataFrame, host_col: str, path_col: str) -> DataFrame:
    """``scored`` with ``quality``, from ``evidence`` and its surroundings.

    Means leave out the document itself. Documents without a host, or without a
    path, form groups of their own.
    """
    host, path = (F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")),
                             F.lit("")) for c in (host_col, path_col))
    scored = scored.withColumn("__host", host).withColumn("__path", path)
    paths = stored(scored.groupBy("__host", "__path").agg(
        F.count("*").alias("n"), F.sum("evidence").alias("total"),
        F.sum(F.col("evidence") ** 2).alias("squares")), "paths")
    n, total, squares = paths.agg(F.sum("n"), F.sum("total"),
                                  F.sum("squares")).first()
    mean = total / n if n else 0.5
    within = max((squares / n - mean ** 2) if n else 0, 1e-6)
    hosts = paths.groupBy("__host").agg(F.sum("n").alias("host_n"),
                                        F.sum("total").alias("host_total"))
    by_host = shrinkage(hosts.select(F.col("host_n").alias("n"),
                                     F.col("host_total").alias("total")),
                        within, F.lit(mean))
    sites = stored(paths.join(hosts, "__host").select(
        F.col("__host").alias("__h"), F.col("__path").alias("__p"), "n",
        "total", "host_n", "host_total"), "sites")
    by_path = shrinkage(sites, within,
                        F.col("host_total") / F.col("host_n"))
    if sites.count() <= BROADCAST_ROWS:
        sites = F.broadcast(sites)
    own = F.col("evidence")
    host_mean = ((F.col("__s.host_total") - own + by_host * mean)
                 / (F.col("__s.host_n") - 1 + by_host))
    site_mean = ((F.col("__s.total") - own + by_path * host_mean)
                 / (F.col("__s.n") - 1 + by_path))
    score = logit(own) + logit(site_mean) - logit(F.lit(mean))
    return (scored.join(sites.select(F.struct("*").alias("__s")),
                        (F.col("__host") == F.col("__s.__h"))
                        & (F.col("__path") == F.col("__s.__p")))
            .withColumn("quality", 1 / (1 + F.exp(-score)))
            .drop("__s", "__host", "__path"))


def train(texts: DataFrame, label_col: str = "quality") -> np.ndarray:
    """Weights of the text classifier from ``texts(doc_id, text, label)``."""
    rows, y = features_of(texts, label_col, form_features)
    return fit(rows, y, MEASURES * STEPS)


def assess(docs: DataFrame, weights: np.ndarray, columns: list[str],
           text_col: str = "text", host_col: str = "source",
           path_col: str = "lang") -> DataFrame:
    """``columns`` of ``docs`` with ``evidence`` and ``quality``.

    Evidence is that of the text alone; both are probabilities. ``columns``
    needs the host and the path. NULL and empty texts are judged as texts
    without words. Every row is kept, repeated rows too.
    """
    @F.pandas_udf("double")
    def good(text):
        return text.map(lambda t: chance(weights, form_features(t)))

    scored = docs.select(*columns, good(F.coalesce(text_col, F.lit("")))
                         .alias("evidence"))
    return posterior(stored(scored, "evidence"), host_col, path_col)


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by its text, its source and its language."""
    docs = documents(spark, data_dir)
    weights = train(labelled_sample(docs, labels(spark, data_dir),
                                    "quality"))

    return assess(docs, weights, ["doc_id", "source", "lang"]).select(
        "doc_id", held_out("doc_id").alias("held_out"), "evidence", "quality",
        (F.col("quality") >= 0.5).alias("kept"))
