"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that the
next one works on; the last returns their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import linededup, mixing, packing, quality, simhash
from strata.llm.common import documents, labels, stored
from strata.llm.linear import labelled_sample


def good_documents(spark: SparkSession, docs: DataFrame,
                   data_dir: str) -> DataFrame:
    """Documents that are more likely good than not."""
    weights = quality.train(labelled_sample(
        docs, labels(spark, data_dir), "quality"))
    return (quality.assess(docs, weights, docs.columns)
            .where("quality >= 0.5").select(docs.columns))


def distinct_lines(spark: SparkSession, docs: DataFrame,
                   data_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones hold, if any text stays."""
    rest = linededup.dedup_lines(docs)
    return (rest.where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame,
                       data_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates.

    Of rows that repeat its id, one stays. Rows without an id stay if their
    group has no row with one, equal texts once.
    """
    groups = simhash.near_duplicates(docs, words=4, max_bits=4)
    first = stored(groups.where("doc_id <=> component_id")
                   .groupBy(F.col("doc_id").alias("first"))
                   .agg(F.count("*").alias("n")), "first_documents")
    # One row for most documents: never to be broadcast, however few they are.
    kept = docs.join(first.hint("merge"), F.col("doc_id").eqNullSafe(
        F.col("first")), "left_semi")
    if first.where("n > 1").isEmpty():
        return kept
    # The least row of each id; its text tells rows without an id apart.
    rest = [c for c in docs.columns if c != "doc_id"]
    return (kept.groupBy("doc_id", F.when(F.col("doc_id").isNull(),
                                          F.col("text")).alias("_text"))
            .agg(F.min(F.struct(*rest)).alias("row"))
            .select("doc_id", "row.*").select(docs.columns))


def mixed_documents(spark: SparkSession, docs: DataFrame,
                    data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in shuffled shards."""
    return mixing.mixed_rows(mixing.mix(docs), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame,
                     data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return packing.packed_documents(docs)


STAGES = [("quality classifier", good_documents),
          ("line dedup", distinct_lines),
          ("SimHash near-dedup", distinct_documents),
          ("source mixing", mixed_documents),
          ("best-fit packing", packed_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result is stored and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
