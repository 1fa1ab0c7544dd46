"""Incremental ingestion of a landing folder into a bronze table.

One call drains the folder once (``availableNow``) or keeps following it
(``processingTime``). A stream discovers new files, by name only, in
micro-batches of a bounded number of files; its checkpoint lives in the state
folder, so a rerun without new files adds nothing and a stopped run resumes.
Everything else happens to exactly the files of one micro-batch:

1. Schema: inferred from their records and merged with the one stored under
   the state folder, never inside the landing folder. New fields widen it
   (``evolution="add"``, existing columns keep their type), stop the stream
   (``"fail"``) or are left alone (``"none"``). Type hints always hold.
2. Texts that are not exactly one JSON value, and CSV files whose parsed header
   differs from the stored columns, go to tables of rejects. A value of another
   type than its column becomes NULL; the rest of its record stays.
3. Rows go to the bronze table in a folder named by the batch id, so a
   replayed batch replaces its own rows.

A JSON file is read once, by the stream itself or, with ``gather``, just before;
schema, checks and rows all come from the texts of the micro-batch.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.json_text import (record_schema, valid_json,
                                        with_records)
from strata.session import SMALL_FILES, path_exists, settings
from strata.sources import small_files
from strata.sources.files import empty_files, with_file_times

CORRUPT = "_corrupt_record"
BATCH = "batch_id"
# The columns of Spark's source of whole files.
FILES = ("path STRING, modificationTime TIMESTAMP, length BIGINT, "
         "content BINARY")
# Files per micro-batch: a first run over a large backlog is split into
# bounded micro-batches instead of one batch over every landed file.
MAX_FILES_PER_BATCH = 10_000
# Small files that are gathered in one part of a table, at most.
FILES_PER_PART = 5_000


class SchemaChanged(RuntimeError):
    """New files bring fields that the stored schema does not have."""


def _save_schema(spark: SparkSession, path: str, schema: T.StructType):
    (spark.createDataFrame([(schema.json(),)], "schema STRING")
          .coalesce(1).write.mode("overwrite").text(path))


def load_schema(spark: SparkSession, state: str) -> T.StructType | None:
    """The schema stored by an earlier run, or None."""
    if not path_exists(spark, f"{state}/schema"):
        return None
    row = spark.read.text(f"{state}/schema").first()
    return T.StructType.fromJson(json.loads(row[0])) if row else None


def apply_hints(schema: T.StructType, hints: str | None) -> T.StructType:
    """Replace (or add) the fields named in a DDL hint string."""
    if not hints:
        return schema
    hinted = T._parse_datatype_string(hints)
    by_name = {f.name: f for f in hinted.fields}
    fields = [by_name.pop(f.name, f) for f in schema.fields]
    return T.StructType(fields + list(by_name.values()))


def _lenient(field: T.StructField, options: dict):
    """A converter from text for hinted atomic, non-text fields, else None.

    Such fields are read as text and converted after parsing, so a value
    that does not fit the hinted type becomes NULL instead of making the
    whole record unreadable.
    """
    t = field.dataType
    c = F.col(field.name)
    if isinstance(t, T.DateType):
        return F.try_to_date(c, options.get("dateFormat", "yyyy-MM-dd"))
    if isinstance(t, T.TimestampType):
        fmt = options.get("timestampFormat")
        return F.try_to_timestamp(c, F.lit(fmt)) if fmt \
            else c.try_cast("timestamp")
    if isinstance(t, (T.NumericType, T.BooleanType)):
        return F.trim(c).try_cast(t)
    return None


def widen(saved: T.StructType, seen: T.StructType) -> list[T.StructField]:
    """Fields of ``seen`` that ``saved`` lacks, in ``seen`` order."""
    names = {f.name for f in saved.fields}
    return [f for f in seen.fields if f.name not in names]


def ingest_files(spark: SparkSession, source: str, target: str, state: str,
                 fmt: str = "json", options: dict | None = None,
                 hints: str | None = None, evolution: str = "add",
                 file_name_col: str | None = "file_name",
                 file_time_col: str | None = None,
                 max_files_per_trigger: int = MAX_FILES_PER_BATCH,
                 processing_time: str | None = None,
                 columns: list[str] | None = None,
                 record_col: str | None = None, prepare=None, schema: T.StructType | None = None,
                 stop_after: int | None = None, gather: bool = False) -> dict:
    """Drain new files of ``source`` into the bronze table at ``target``.

    ``options`` go to inference and reading alike (``multiLine``, ``header``
    and so on). ``file_name_col`` and ``file_time_col`` add the file's name and
    modification time, ``record_col`` the JSON text of each record. ``columns``
    fixes the bronze column order; ``schema``
    declares the schema instead of inferring it; ``prepare`` (a DataFrame
    function) is applied to the good rows of each micro-batch. ``stop_after``
    stops the stream after that many micro-batches (a later call resumes from
    the checkpoint). ``gather`` suits very many small JSON files that are read
    whole: tasks first copy the new ones into a table under the state folder,
    which the stream then reads, so that the driver handles no single file. A
    state folder keeps to one of both ways.
    Returns the number of files, the schema and the fields added.
    """
    options = dict(options or {})
    whole = str(options.get("multiLine", "false")).lower() == "true"
    if gather and (fmt == "csv" or not whole or processing_time):
        raise ValueError("only whole JSON files can be gathered, once a call")
    if gather and path_exists(spark, f"{state}/checkpoint") \
            and not path_exists(spark, f"{state}/files"):
        # The stream would take all files it has read for new ones.
        raise ValueError(f"{state} was begun without gathering files")
    done = {"batches": 0, "files": 0, "added": [], "changed": None, "last": 0}

    def batch_schema(infer) -> T.StructType:
        saved = load_schema(spark, state)
        if schema is not None or saved is not None and (
                fmt == "csv" or evolution == "none"):
            result = schema or saved
        else:
            seen = infer()
            extra = widen(saved, seen) if saved else []
            if extra and evolution == "fail":
                done["changed"] = (f"new fields {[f.name for f in extra]} "
                                   f"in {source}")
                raise SchemaChanged(done["changed"])
            if saved is None:
                result = apply_hints(seen, hints)
            else:
                result = T.StructType(saved.fields + extra)
                done["added"] += [f.name for f in extra]
        if result != saved:
            _save_schema(spark, f"{state}/schema", result)
        return result

    def write(df: DataFrame, path: str, batch_id: int):
        df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    def write_batch(batch: DataFrame, batch_id: int):
        if fmt == "csv":
            # At most ``max_files_per_trigger`` names
            paths = [r.path for r in batch.orderBy("modificationTime", "path")
                     .select("path").collect()]
            n = len(paths)
            if n:
                known = batch_schema(lambda: spark.read.format(fmt).options(
                    **options).load(paths[:1]).schema)
                read, rows, bad = _csv_rows(spark, paths, known, options)
                write(bad, f"{state}/rejected_headers", batch_id)
        else:
            read = batch.withColumn("_valid", valid_json("value")).persist()
            n = read.agg(F.count_distinct("_path")).first()[0]
            if n:
                records = with_records(read.where("_valid"), "value")
                known = batch_schema(lambda: record_schema(records))
                rows = _typed(records, known, options, hints, record_col)
                write(read.where("not _valid").select(
                    F.col("_path").alias("path"), F.col("value").alias(CORRUPT),
                    "_file", "_listed_at"), f"{state}/rejected", batch_id)
        if not n:
            return
        if file_time_col:
            rows = with_file_times(rows, source, "_file", file_time_col,
                                   "_listed_at")
        if file_name_col:
            rows = rows.withColumn(file_name_col, F.col("_file"))
        rows = rows.drop("_file", "_listed_at")
        keep = columns or rows.columns
        if file_time_col and file_time_col not in keep:
            keep = [*keep, file_time_col]
        rows = rows.select(*keep)
        write(prepare(rows) if prepare else rows, target, batch_id)
        read.unpersist()
        done["batches"] += 1
        if done["batches"] == stop_after:
            done["last"] = batch_id
        done["files"] += n

    per_part = min(FILES_PER_PART, max_files_per_trigger) if gather else 1
    stream = spark.readStream.option("maxFilesPerTrigger",
                                     max_files_per_trigger // per_part)
    # Loading lists the folder.
    with settings(spark, SMALL_FILES):
        if fmt == "csv":
            # Only names and times are selected, so contents are not read here.
            stream = (stream.format("binaryFile").schema(FILES)
                      .option("recursiveFileLookup", "true").load(source)
                      .select("path", "modificationTime"))
        elif gather:
            small_files.gather(spark, source, f"{state}/files", per_part)
            stream = small_files.texts(stream.schema(small_files.GATHERED)
                                       .parquet(f"{state}/files"))
        else:
            stream = read_texts(stream, source, whole)
    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", f"{state}/checkpoint"))
    if processing_time:
        return {**done, "schema": load_schema(spark, state), "query":
                writer.trigger(processingTime=processing_time).start()}
    # The source lists each micro-batch's files under the session's settings, so
    # they hold until the stream ends.
    with settings(spark, SMALL_FILES):
        query = writer.trigger(availableNow=True).start()
        try:
            if stop_after is None:
                query.awaitTermination()
            # Progress is reported once a micro-batch is recorded as done.
            while query.isActive and (
                    done["batches"] < stop_after or not query.lastProgress
                    or query.lastProgress["batchId"] < done["last"]):
                query.awaitTermination(0.1)
            query.stop()
        except StreamingQueryException:
            if done["changed"]:
                raise SchemaChanged(done["changed"]) from None
            raise
    return {"files": done["files"], "schema": load_schema(spark, state),
            "added": done["added"]}


def read_texts(reader, folder: str, whole: bool) -> DataFrame:
    """Lines or ``whole`` files as texts, with their file's name and time.

    ``reader`` is a batch or a streaming reader. Subfolders are read too; blank
    lines are left out. Whole files come from the source of binary files, which
    opens a small file in a fraction of the time that the text source needs.
    """
    reader = reader.option("recursiveFileLookup", "true")
    texts = (reader.format("binaryFile").schema(FILES).load(folder)
             .withColumn("value", F.col("content").cast("string"))
             if whole else reader.text(folder)).select(
        "value", F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_modification_time").alias("_listed_at"))
    return texts if whole else texts.where(F.trim("value") != "")


def _typed(records: DataFrame, schema: T.StructType, options: dict,
           hints: str | None, record_col: str | None = None) -> DataFrame:
    """JSON texts in column ``record`` as columns of the schema's types."""
    hinted = set(T._parse_datatype_string(hints).fieldNames()) \
        if hints else set()
    converters = {f.name: conv for f in schema.fields if f.name in hinted
                  for conv in [_lenient(f, options)] if conv is not None}
    fields = T.StructType([T.StructField(f.name, T.StringType())
                           if f.name in converters else f
                           for f in schema.fields])
    formats = {k: v for k, v in options.items() if k.endswith("Format")}
    return (records.withColumn("_r", F.from_json("record", fields, formats))
            .select("_r.*", "_file", "_listed_at", *(
                [F.col("record").alias(record_col)] if record_col else []))
            .withColumns(converters))


def _with_broken_lines(spark: SparkSession, paths: list[str]) -> set[str]:
    """Names of those CSV files that have line breaks inside values.

    One task must read such a file; Spark splits all others. A line that ends
    within a value has an odd number of quotation marks.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return {r[0] for r in spark.read.text(paths).where(quotes % 2 == 1)
            .select("_metadata.file_name").distinct().collect()}


def _csv_rows(spark: SparkSession, paths: list[str], schema: T.StructType,
              options: dict) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What was read (persisted), its rows, and files with another header.

    The header is read as a row like any other, so quoting and line breaks are
    those of the data; each file's first row is compared with the columns.
    """
    names = schema.fieldNames()
    header = str(options.get("header", "false")).lower() == "true"
    read = T.StructType([T.StructField(n, T.StringType())
                         for n in [*names, "_more"]])

    def load(some: list[str], multiline: bool) -> DataFrame:
        return (spark.read.schema(read).options(**{
                    **options, "header": "false", "multiLine": multiline})
                .csv(some).select(
                    "*", F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_name").alias("_file"),
                    F.col("_metadata.file_modification_time")
                    .alias("_listed_at"),
                    F.struct("_metadata.file_block_start",
                             F.monotonically_increasing_id()).alias("_place")))

    broken = _with_broken_lines(spark, paths) if str(options.get(
        "multiLine", "false")).lower() == "true" else set()
    split = {many: [p for p in paths if (p.rsplit("/", 1)[-1] in broken) == many]
             for many in (False, True)}
    parts = [load(some, many) for many, some in split.items() if some]
    rows = reduce(DataFrame.unionByName, parts).persist()
    typed = [F.col(f.name).cast(f.dataType).alias(f.name)
             for f in schema.fields]
    if not header:
        return (rows, rows.select(*typed, "_file", "_listed_at"),
                rows.select(F.col("_path").alias("path")).limit(0))
    # One row for each file of the micro-batch
    heads = rows.groupBy("_path").agg(
        F.min("_place").alias("_first"),
        F.min_by(F.array(*names, "_more"), "_place").alias("_header"))
    same = F.col("_header").eqNullSafe(F.array(*map(F.lit, [*names, None])))
    good = rows.join(F.broadcast(heads.where(same)), "_path").where(
        F.col("_place") != F.col("_first"))
    return (rows, good.select(*typed, "_file", "_listed_at"),
            heads.where(~same).select(F.col("_path").alias("path"),
                                      F.col("_header").alias("header")))


def read_bronze(spark: SparkSession, target: str,
                columns: list[str] | None = None) -> DataFrame:
    """The bronze table, without its batch-id partition column.

    Files written under older, narrower schemas are merged, their missing
    columns read as NULL.
    """
    df = spark.read.option("mergeSchema", "true").parquet(target).drop(BATCH)
    return df.select(*columns) if columns else df


def rejected_files(spark: SparkSession, state: str, source: str | None = None
                   ) -> DataFrame:
    """Texts that were not valid JSON, with the path of their file.

    With the landing folder ``source``, whole files are meant: their names and
    times are added, and files without any byte are among them.
    """
    bad = spark.read.parquet(f"{state}/rejected").drop(BATCH)
    if source is None:
        return bad.select("path", CORRUPT)
    bad = bad.unionByName(empty_files(spark, source).select(
        "path", F.lit("").alias(CORRUPT), F.col("file_name").alias("_file"),
        F.col("modified_at").alias("_listed_at")))
    return with_file_times(bad, source, "_file", "modified_at", "_listed_at") \
        .select("path", F.col("_file").alias("file_name"), "modified_at",
                CORRUPT)
