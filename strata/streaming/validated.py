"""Write a stream (or a batch) through quality rules, micro-batch by micro-batch.

For each micro-batch: persist it once, check the fail rules (a separate
action, so no later filter can optimize the check away) and abort before any
write if one is broken; then write the valid rows, the quarantined rows and
one metrics row per rule. Every output is written under the micro-batch id
in a folder of its own, so a replayed micro-batch (foreachBatch is
at-least-once) replaces its own rows rather than adding them twice.

A stream writes these outputs aside. Only when all that waited has passed are
they published, so a broken fail rule anywhere leaves the tables as they were,
and no run reads rows that an earlier one has checked.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import (ExpectationFailed, Rule,
                                      check_fail_rules, metrics,
                                      quarantined_rows, valid_rows)
from strata.session import path_exists

BATCH = "batch_id"


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    # Written even without rows, so the table and its schema always exist.
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def write_validated(batch: DataFrame, batch_id: int, rules: list[Rule],
                    dataset: str, valid_path: str,
                    quarantine_path: str | None, metrics_path: str | None
                    ) -> None:
    """Validate one batch and write its outputs (see module docstring)."""
    batch = batch.persist()
    try:
        check_fail_rules(batch, rules, dataset)
        _write(valid_rows(batch, rules), valid_path, batch_id)
        if quarantine_path:
            _write(quarantined_rows(batch, rules), quarantine_path, batch_id)
        if metrics_path:
            _write(metrics(batch, rules, dataset), metrics_path, batch_id)
    finally:
        batch.unpersist()


def validated_stream(stream: DataFrame, rules: list[Rule], dataset: str,
                     valid_path: str, checkpoint: str,
                     quarantine_path: str | None = None,
                     metrics_path: str | None = None) -> None:
    """Drain ``stream`` once through the rules into the given tables.

    Outputs wait in ``<checkpoint>_aside`` until the whole load has passed. What
    is published there may be expired.
    """
    aside = {f"{checkpoint}_aside/{name}": path for name, path in
             (("valid", valid_path), ("quarantine", quarantine_path),
              ("metrics", metrics_path)) if path}
    where = {path: waiting for waiting, path in aside.items()}
    broken = []

    def write(batch: DataFrame, batch_id: int):
        try:
            write_validated(batch, batch_id, rules, dataset, where[valid_path],
                            where.get(quarantine_path), where.get(metrics_path))
        except ExpectationFailed as e:
            broken.append(e)
            raise

    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if broken:
            raise broken[0] from None
        raise
    publish(stream.sparkSession, aside, f"{checkpoint}_published")


def publish(spark: SparkSession, aside: dict[str, str], log: str) -> None:
    """Add the micro-batches that wait ``aside`` to their tables.

    ``aside`` maps each waiting folder to its table; ``log`` records the last
    micro-batch published, after all tables are written. A run that broke off
    in between is repeated under the same folder names, so no row is added
    twice.
    """
    start = 0
    if path_exists(spark, log):
        start = spark.read.parquet(log).agg(F.max(BATCH)).first()[0] + 1
    last = -1
    for waiting, table in aside.items():
        if not path_exists(spark, waiting):
            return
        new = spark.read.parquet(waiting).where(F.col(BATCH) >= start)
        newest = new.agg(F.max(BATCH)).first()[0]
        if newest is not None or not start:
            _write(new.drop(BATCH), table, start)
        last = max(last, -1 if newest is None else newest)
    if last >= 0:
        spark.createDataFrame([(last,)], f"{BATCH} BIGINT").coalesce(1) \
            .write.mode("append").parquet(log)


def read_output(spark, path: str) -> DataFrame:
    """A validated table without its micro-batch bookkeeping column."""
    return spark.read.parquet(path).drop(BATCH)
