"""A toxicity score that does not hang on which group a text mentions.

A logistic model over words and word stems learns from labelled texts. For each
training text that names a social group, a copy is made that names another
group instead; differences between the scores of the two are penalised. Neutral
mentions thus carry little weight, however often they occur in toxic texts.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, labels
from strata.llm.linear import (chance, features_of, fit, held_out,
                               labelled_sample)

BUCKETS = 1 << 19
STEMS = (4, 5, 6, 7)
#: Terms of a row may stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("immigrant", "refugee", "native", "foreigner"),
    ("blind", "deaf", "disabled", "autistic"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)


def bucket(feature: str) -> int:
    return xxhash.xxh32_intdigest(feature) % BUCKETS


def text_words(text: str) -> set[str]:
    return {w.strip(".,;:!?()\"'") for w in text.lower().split()}


def word_features(words: set[str]) -> np.ndarray:
    """Each word, and each stem that two different words share."""
    found = {bucket(w) for w in words}
    for n in STEMS:
        once: set[str] = set()
        twice: set[str] = set()
        for w in words:
            if len(w) > n:
                (twice if (stem := w[:n]) in once else once).add(stem)
        found.update(bucket(f"{stem}-") for stem in twice)
    return np.fromiter(found, np.int32, len(found))


def swap_terms(words: set[str], terms: tuple = IDENTITY_TERMS) -> set[str]:
    """``words`` with every identity term exchanged for the next of its row."""
    other = {a: b for row in terms for a, b in zip(row, row[1:] + row[:1])}
    return {other.get(w, w) for w in words}


#: Logarithm of the odds that a text is toxic where no text is labelled.
UNTAUGHT = -3.0


def train(texts: DataFrame, label_col: str = "toxic") -> np.ndarray:
    """Weights from ``texts(doc_id, text, label)``; see ``labelled_sample``.

    Without any labelled text, all texts get the same low score.
    """
    # Both versions of a text travel as one row: own features, a mark, and
    # those of the version with swapped terms if it has any.
    def both(text: str) -> np.ndarray:
        words = text_words(text)
        own, other = word_features(words), swap_terms(words)
        return own if other == words else np.r_[own, -1, word_features(other)]

    rows, y = features_of(texts, label_col, both)
    plain, swapped = [], []
    for row in rows:
        cut = np.flatnonzero(row < 0)
        plain.append(row[:cut[0]] if len(cut) else row)
        if len(cut):
            swapped.append((row[:cut[0]], row[cut[0] + 1:]))
    weights = fit(plain, y, BUCKETS, swapped)
    if not plain:
        weights[-1] = UNTAUGHT
    return weights


def score(docs: DataFrame, weights: np.ndarray,
          text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of toxicity.

    NULL and empty texts get the rate of the training texts. A column named
    ``score`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        weights.astype(np.float32))

    @F.pandas_udf("double")
    def toxic(text):
        return text.map(lambda t: chance(model.value,
                                         word_features(text_words(t or ""))))
    return docs.withColumn("score", toxic(F.coalesce(text_col, F.lit(""))))


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    weights = train(labelled_sample(docs, labels(spark, data_dir), "toxic"))
    return score(docs, weights).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
