"""Table layout jobs: compaction, clustering, partitioning and identities.

Each job reads one folder and writes another; a folder being read is never
overwritten (Spark would delete the input before reading it).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.numbering import numbered
from strata.session import new_work_dir, path_exists
from strata.sources.files import list_files

MiB = 1024 * 1024


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the data files under a folder (metadata only)."""
    total = list_files(spark, folder, glob="*.parquet") \
        .agg(F.sum("size_bytes")).first()[0]
    return int(total or 0)


def compact(spark: SparkSession, source: str, target: str,
            target_bytes: int = 128 * MiB,
            partition_by: list[str] | None = None,
            order_by: list[str] | None = None) -> int:
    """Rewrite the Parquet table at ``source`` into about-target-size files.

    ``n = ceil(total bytes / target_bytes)`` range partitions over
    (``partition_by``, ``order_by``) each hold about ``target_bytes`` of
    contiguous rows, so a partition folder gets about its size over the
    target files (at most ``n``) and a large folder is spread over many
    tasks. Rows and values are unchanged; ``source`` is left untouched.
    Returns ``n``.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("compaction must write to a new folder")
    df = spark.read.parquet(source)
    n = max(1, math.ceil(folder_bytes(spark, source) / target_bytes))
    keys = [*(partition_by or []), *(order_by or [])]
    out = df.repartitionByRange(n, *keys) if keys else df.repartition(n)
    w = out.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return n


def cluster_by(df: DataFrame, column: str, target: str,
               target_bytes: int = 128 * MiB,
               mode: str = "errorifexists") -> int:
    """Write ``df`` sorted by ``column`` into files of disjoint value ranges.

    Parquet min/max statistics then let a selective read skip files. ``df`` is
    evaluated once, into a work folder; its size there gives the number of
    files and a sample of it the ranges. NULLs sort first. Returns the number
    of files requested.
    """
    spark = df.sparkSession
    staged = f"{new_work_dir(spark, 'cluster')}/rows"
    df.write.parquet(staged)
    n = max(1, math.ceil(folder_bytes(spark, staged) / target_bytes))
    by = F.col(column).asc_nulls_first()
    (spark.read.schema(df.schema).parquet(staged)
     .repartitionByRange(n, by).sortWithinPartitions(by)
     .write.mode(mode).parquet(target))
    return n


def write_partitioned(df: DataFrame, target: str, column: str) -> None:
    """One folder per value of ``column`` (NULL gets its own folder).

    Rows are rebalanced by the column, so each folder gets few files, while
    AQE splits a value too large for one task over several.
    """
    df.hint("rebalance", column).write.mode("overwrite") \
        .partitionBy(column).parquet(target)


def read_partition(spark: SparkSession, target: str, schema, column: str,
                   value) -> DataFrame:
    """Rows of one partition; the filter prunes every other folder.

    The declared schema keeps the partition column as text, so codes like
    ``007`` or ``GB `` are not re-typed by partition inference.
    """
    return spark.read.schema(schema).parquet(target) \
        .filter(F.col(column) == F.lit(value))


def append_with_identity(spark: SparkSession, rows: DataFrame, table: str,
                         order: list[str], batch_key: str,
                         id_col: str = "row_id") -> int:
    """Append the waiting batches of ``rows``, ids continuing after the last.

    Rows with equal ``batch_key`` (never NULL) are one batch; batches already
    stored are skipped, so reruns add nothing. All waiting batches are numbered
    in one pass, in order of ``batch_key`` and within a batch of ``order``, so
    their number does not add jobs. The highest id of each batch is kept in
    ``<table>_batches``, written last: an append that broke off is repeated and
    replaces its own rows. Returns the number of rows added.
    """
    batches, start = f"{table}_batches", 0
    if path_exists(spark, batches):
        stored = spark.read.parquet(batches)
        start = stored.agg(F.max("top")).first()[0] or 0
        rows = rows.join(stored.select(F.col("batch").alias(batch_key)),
                         batch_key, "left_anti")
    waiting = numbered(rows, [batch_key, *order], id_col, start)
    (waiting.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_key).parquet(table))
    tops = waiting.groupBy(F.col(batch_key).alias("batch")).agg(
        F.max(id_col).alias("top"), F.count("*").alias("n")).persist()
    added = tops.agg(F.sum("n")).first()[0] or 0
    if added:
        tops.select("batch", "top").coalesce(1).write.mode("append") \
            .parquet(batches)
    tops.unpersist()
    return added
