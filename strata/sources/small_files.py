"""Gather the contents of many small files in a table.

Spark's file sources list, plan and record every file on the driver, which takes
longer than reading it once a folder holds hundreds of thousands of them. Here
tasks list the subfolders and read the files; the driver sees only their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.numbering import numbered
from strata.session import path_exists

LISTED = "path STRING, size BIGINT, modified BIGINT"
GATHERED = "path STRING, modified BIGINT, content BINARY"
# Bytes that a task hands over at once, about.
BATCH_BYTES = 16 << 20


def _lister(folder: str, top: bool):
    """Lists ``folder`` itself (``top``) or all that is below given folders.

    A folder has no size.
    """
    def run(batches):
        import pyarrow as pa
        from pyarrow import compute, fs
        store, base = fs.FileSystem.from_uri(folder)

        def hidden(path: str) -> bool:
            # As for every file source of Spark
            return any(p.startswith(".") or p.startswith("_") and "=" not in p
                       for p in path.removeprefix(base).split("/"))

        def table(found):
            found = [f for f in found if not hidden(f.path)]
            return pa.RecordBatch.from_arrays(
                [pa.array([f.path for f in found], pa.string()),
                 pa.array([f.size for f in found], pa.int64()),
                 pa.array([f.mtime_ns // 1000 for f in found], pa.int64())],
                ["path", "size", "modified"])

        for batch in batches:
            if top:
                yield table(store.get_file_info(fs.FileSelector(base)))
                continue
            files = compute.is_valid(batch["size"])
            yield batch.filter(files)
            for path in batch.filter(compute.invert(files))["path"]:
                yield table(f for f in store.get_file_info(fs.FileSelector(
                    path.as_py(), recursive=True)) if f.is_file)

    return run


def listed(spark: SparkSession, folder: str) -> DataFrame:
    """Path, size and time (microseconds) of all files that are not empty."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (spark.range(1).coalesce(1).mapInArrow(_lister(folder, True), LISTED)
            .repartition(tasks).mapInArrow(_lister(folder, False), LISTED)
            .where("size > 0"))


def _reader(folder: str):
    def run(batches):
        import pyarrow as pa
        from pyarrow import fs
        store, _ = fs.FileSystem.from_uri(folder)

        def table(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.string(), pa.int64(), pa.binary()))],
                ["path", "modified", "content"])

        for batch in batches:
            rows, size = [], 0
            for path, modified in zip(batch["path"].to_pylist(),
                                      batch["modified"].to_pylist()):
                with store.open_input_file(path) as file:
                    rows.append((path, modified, file.read()))
                size += len(rows[-1][2])
                if size > BATCH_BYTES:
                    yield table(rows)
                    rows, size = [], 0
            if rows:
                yield table(rows)

    return run


def gather(spark: SparkSession, folder: str, table: str, per_part: int) -> None:
    """Add the files of ``folder`` that ``table`` does not have yet to it.

    Subfolders are read too. The table gets one Parquet file for every
    ``per_part`` files, oldest first. What an interrupted run has added stays and
    is not read again.
    """
    files, old = listed(spark, folder), path_exists(spark, table)
    if old:
        files = files.join(spark.read.schema(GATHERED).parquet(table)
                           .select("path"), "path", "left_anti")
    files = numbered(files, ["modified", "path"], "_n")
    n = files.count()
    if n or not old:
        part = F.floor((F.col("_n") - 1) / per_part).cast("int")
        (files.select("path", "modified", part.alias("_part"))
         .repartitionById(-(-n // per_part) or 1, "_part")
         .select("path", "modified")
         .mapInArrow(_reader(folder), GATHERED)
         .write.mode("append").parquet(table))


def texts(gathered: DataFrame) -> DataFrame:
    """Gathered files as texts, with their path, name and time."""
    return gathered.select(
        F.col("content").cast("string").alias("value"),
        F.col("path").alias("_path"),
        F.substring_index("path", "/", -1).alias("_file"),
        F.timestamp_micros("modified").alias("_listed_at"))
