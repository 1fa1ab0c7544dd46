"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_work_dir

#: ASCII white space, the separator of words everywhere in this package.
SPACE = r"\x20\x09-\x0D"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Cuts the lineage: later steps and retries after a lost executor read the
    files instead of computing the rows again.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, 'corpus')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sampled(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer.

    Chosen by a hash of ``key``, so reruns agree and each task decides alone.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(*key), F.lit(1 << 30))
                    < int(rows / total * (1 << 30)))


def utf8(column: str) -> Column:
    """The bytes of a text column, NULL read as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
