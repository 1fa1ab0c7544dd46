"""Batch reads and writes of file folders.

Readers leave parsing to Spark's file sources (partitioned, pushed down,
schema inferred in a distributed job); writers control the number of output
files with a shuffle, never by funnelling rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json_text import (record_schema, valid_json,
                                        with_records)
from strata.session import path_exists
from strata.sources.landing import CSV_OPTIONS, JSON_TIMESTAMP_FORMAT


def list_files(spark: SparkSession, folder: str,
               glob: str | None = None, precise: bool = False) -> DataFrame:
    """The files of a folder as a table: path, file_name, size, modified_at.

    Uses the ``binaryFile`` source with only metadata columns selected, so
    file contents are never read. Hidden files (``_`` or ``.`` prefix) are
    skipped, as by every Spark file source. With ``precise`` the
    modification time is the recorded one (see ``with_file_times``).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup",
                                                    "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(folder).select(
        F.col("path"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"))
    if precise:
        df = with_file_times(
            df.withColumnRenamed("modified_at", "_listed_at"), folder, "file_name",
            "modified_at", "_listed_at").drop("_listed_at")
    return df


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path, name and time of a folder's files without any byte.

    Spark's file sources pass over such files, so a task lists the folder.
    """
    def run(batches):
        import pyarrow as pa
        from pyarrow import fs
        store, base = fs.FileSystem.from_uri(folder)
        for _ in batches:
            found = [f for f in store.get_file_info(
                         fs.FileSelector(base, allow_not_found=True))
                     if f.is_file and not f.size and f.base_name[0] not in "._"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.path for f in found], pa.string()),
                 pa.array([f.base_name for f in found], pa.string()),
                 pa.array([f.mtime for f in found],
                          pa.timestamp("us", tz="UTC"))],
                ["path", "file_name", "modified_at"])

    return spark.range(1).coalesce(1).mapInArrow(
        run, "path STRING, file_name STRING, modified_at TIMESTAMP")


def json_view(spark: SparkSession, name: str, folder: str,
              multiline: bool = True) -> DataFrame:
    """A temporary SQL view over a folder of JSON files.

    With ``multiline`` each file is one JSON document holding an object or
    an array of objects, else each line is; every object becomes a row with
    its fields and ``file_name``, whatever the file's name or extension. Texts
    that are not valid JSON give none.
    """
    texts = (spark.read.text(folder, wholetext=multiline)
             .select("value", F.col("_metadata.file_name").alias("_file"))
             .where(valid_json("value")))
    records = with_records(texts, "value")
    fields = F.from_json("record", record_schema(records))
    records.select(fields.alias("_r"), "_file").select(
        "_r.*", F.col("_file").alias("file_name")) \
        .createOrReplaceTempView(name)
    return spark.table(name)


def write_json(df: DataFrame, folder: str, files: int,
               mode: str = "overwrite") -> None:
    """Write ``df`` as exactly ``files`` JSON-lines files (or fewer rows)."""
    (df.repartition(files).write.mode(mode)
       .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
       .option("ignoreNullFields", "false").json(folder))


def read_json(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """JSON files read back, timestamps in the landing format."""
    reader = spark.read.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(folder)


def write_csv(df: DataFrame, folder: str, files: int,
              mode: str = "overwrite") -> None:
    """Write ``df`` as ``files`` CSV files, each with one header line.

    White space, quotes, commas and line breaks in values survive; NULL is
    written as an empty field.
    """
    (df.repartition(files).write.mode(mode).options(**CSV_OPTIONS)
       .option("header", "true").csv(folder))


def read_csv_text(spark: SparkSession, folder: str,
                  columns: list[str] | None = None) -> DataFrame:
    """CSV with a header, every column as text; empty text reads as NULL."""
    reader = (spark.read.options(**CSV_OPTIONS).option("header", "true")
                   .option("multiLine", "true"))
    if columns:
        reader = reader.schema(", ".join(f"`{c}` STRING" for c in columns)) \
                       .option("enforceSchema", "false")
    df = reader.csv(folder)
    return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c))
                       .alias(c) for c in df.columns])


def times_folder(landing: str) -> str:
    """Where a landing folder's exact file times are kept, beside it."""
    return f"{landing.rstrip('/')}_times"


def with_file_times(rows: DataFrame, landing: str, file_name: str, name: str,
                    listed: str) -> DataFrame:
    """``rows`` with the modification time of their file as column ``name``.

    Listings round times to milliseconds or less. Where the files' producer
    recorded exact times (``landing.land_documents``), those hold; else the
    time from the listing (column ``listed``).
    """
    folder = times_folder(landing)
    if not path_exists(rows.sparkSession, folder):
        return rows.withColumn(name, F.col(listed))
    times = (rows.sparkSession.read.parquet(folder)
             .groupBy("file_name").agg(F.max("modified_at").alias("_exact"))
             .withColumnRenamed("file_name", "_of"))
    return (rows.join(times, F.col(file_name) == F.col("_of"), "left")
            .withColumn(name, F.coalesce("_exact", listed))
            .drop("_exact", "_of"))
