"""Keep type 1 and type 2 dimensions current from a change-feed stream.

Parquet has no MERGE, and a dimension alone cannot absorb late changes (it
has lost deletes and collapsed updates). So each micro-batch:

1. appends its changes to a retained, append-only change log, laid out by
   batch id and key bucket (a replayed batch overwrites its own folder);
2. notes which keys each new log file holds, so that only files with touched
   keys are ever opened;
3. recomputes exactly the keys it touched from their changes in the log - late
   changes are placed by sequence, re-deliveries collapse;
4. writes the result for those keys to a folder of its own.

A key's rows in its newest folder replace those in older ones. Now and then a
micro-batch writes the keys it did not touch as well; reading starts at the last
such complete folder, so folders before it can be deleted.

Delete versions and deleted keys are stored as tombstones, so a key that was
touched always has rows and the latest applied sequence of every key, deletes
included, is kept. Readers filter the tombstones out. Any batching, arrival
order, restart or replay gives the same final table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.changes import DEL, required, scd1, scd2
from strata.session import settings

BUCKET = "bucket"
BATCH = "batch_id"
COMPLETE = "complete"
#: Changes in one key bucket of a micro-batch's log, about.
BUCKET_ROWS = 1_000_000
#: Changes that one task sorts, about; more would go through its disk.
TASK_ROWS = 2_000_000
#: Every so many micro-batches the whole dimension is written anew.
COMPACT_EVERY = 16


def key_bucket(keys: list[str], buckets: int) -> Column:
    """Stable bucket number of a key, 0 to buckets - 1."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))


def index_keys(spark: SparkSession, log: str, index: str, keys: list[str],
               batch_id: int) -> None:
    """Note which keys each log file of a micro-batch holds, by their hash."""
    (spark.read.parquet(f"{log}/{BATCH}={batch_id}")
     .select(F.xxhash64(*keys).alias("key"), BUCKET,
             F.col("_metadata.file_name").alias("file")).distinct()
     .write.mode("overwrite").parquet(f"{index}/{BATCH}={batch_id}"))


def files_with(index: DataFrame, touched: DataFrame, keys: list[str],
               log: str) -> list[str]:
    """Log files that can hold changes of the ``touched`` keys."""
    hashes = touched.select(F.xxhash64(*keys).alias("key"))
    return sorted(f"{log}/{BATCH}={r[0]}/{BUCKET}={r[1]}/{r[2]}" for r in
                  index.join(hashes, "key", "left_semi")
                  .select(BATCH, BUCKET, "file").distinct().collect())


def land_feed(df: DataFrame, folder: str, order: str, files: int) -> None:
    """Write a change feed as ``files`` Parquet files in ``order`` ranges."""
    df.repartitionByRange(files, order).sortWithinPartitions(order) \
        .write.mode("errorifexists").parquet(folder)


def apply_changes_stream(spark: SparkSession, source: str, schema: T.StructType,
                         target: str, state: str, keys: list[str],
                         sequence: str, operation: str, payload: list[str],
                         delete_when: Column, ignore_when: Column | None = None,
                         scd_type: int = 2, untracked: list[str] = (),
                         buckets: int | None = None, files_per_batch: int = 1,
                         stop_after: int | None = None,
                         compact_every: int = COMPACT_EVERY) -> None:
    """Drain the change feed under ``source`` into the dimension at ``target``.

    ``files_per_batch`` sets the micro-batch size. Each micro-batch's log has
    ``buckets`` key buckets, by default as many as its size asks for, so small
    ones leave no heap of tiny files. ``stop_after`` stops the
    stream after that many micro-batches (a restart then resumes from the
    checkpoint in ``state``). A change without a key or sequence fails the job.
    """
    log, index = f"{state}/log", f"{state}/keys"
    log_schema = T.StructType([*schema, T.StructField(BATCH, T.LongType()),
                               T.StructField(BUCKET, T.LongType())])
    done = {"n": 0}

    def rebuild(changes: DataFrame) -> DataFrame:
        if scd_type == 2:
            return scd2(changes, keys, sequence, operation, payload,
                        delete_when, untracked=untracked, keep_deletes=True)
        return scd1(changes, keys, sequence, operation, payload, delete_when,
                    keep_deletes=True)

    def write(out: DataFrame, touched: DataFrame, batch_id: int):
        complete = (batch_id + 1) % compact_every == 0
        if complete and batch_id:
            out = out.unionByName(_newest(spark, target, keys, batch_id)
                                  .join(touched, keys, "left_anti"))
        out.write.mode("overwrite").parquet(
            f"{target}/{BATCH}={batch_id}/{COMPLETE}={int(complete)}")

    def apply(batch: DataFrame, batch_id: int):
        if ignore_when is not None:
            batch = batch.filter(~F.coalesce(ignore_when, F.lit(False)))
        # Rebalancing by bucket gives about one file per bucket instead of one
        # per bucket and task; AQE still splits a bucket that a hot key makes
        # too large for one task.
        (batch.withColumns({c: required(c) for c in [*keys, sequence]})
              .withColumn(BUCKET, key_bucket(
                  keys, buckets or batch.count() // BUCKET_ROWS + 1))
              .hint("rebalance", BUCKET).write.mode("overwrite")
              .partitionBy(BUCKET).parquet(f"{log}/{BATCH}={batch_id}"))
        index_keys(spark, log, index, keys, batch_id)
        touched = spark.read.schema(log_schema).parquet(log) \
            .filter(F.col(BATCH) == batch_id).select(*keys).distinct()
        near = files_with(
            spark.read.parquet(index).filter(F.col(BATCH) <= batch_id),
            touched, keys, log)
        changes = spark.read.schema(log_schema).option("basePath", log) \
            .parquet(*(near or [f"{log}/{BATCH}={batch_id}"]))
        n_changes = changes.count()
        # Every key of this micro-batch's own files is touched.
        if any(f"/{BATCH}={batch_id}/" not in f for f in near):
            changes = changes.join(touched, keys, "left_semi")
        # The session's number of partitions would let large tasks spill.
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                    n_changes // TASK_ROWS + 1)
        with settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
            write(rebuild(changes), touched, batch_id)
        done["n"] += 1

    query = (spark.readStream.schema(schema)
                  .option("maxFilesPerTrigger", files_per_batch)
                  .parquet(source)
                  .writeStream.foreachBatch(apply)
                  .option("checkpointLocation", f"{state}/checkpoint")
                  .trigger(availableNow=True).start())
    if stop_after is None:
        query.awaitTermination()
        return
    while query.isActive and done["n"] < stop_after:
        query.awaitTermination(0.2)
    query.stop()


def _newest(spark: SparkSession, target: str, keys: list[str],
            before: int | None = None) -> DataFrame:
    """Each key's rows from the newest folder that holds it."""
    rows = spark.read.parquet(target)
    if before is not None:
        rows = rows.filter(F.col(BATCH) < before)
    start, end = rows.agg(F.max(F.when(F.col(COMPLETE) == 1, F.col(BATCH))),
                          F.max(BATCH)).first()
    if start is not None:
        rows = rows.filter(F.col(BATCH) >= start)
    last = rows.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
    # Nothing replaces the newest folder's rows, so they need no join.
    return rows.filter(F.col(BATCH) == end).unionByName(
        rows.filter(F.col(BATCH) < end).join(last, [*keys, BATCH], "left_semi")) \
        .drop(BATCH, COMPLETE)


def read_dimension(spark: SparkSession, target: str, keys: list[str],
                   payload: list[str], scd_type: int = 2) -> DataFrame:
    """The dimension without tombstones and bookkeeping columns."""
    df = _newest(spark, target, keys).filter(~F.col(DEL))
    if scd_type == 2:
        return df.select(*keys, *payload, "start_at", "end_at")
    return df.select(*keys, *payload)
