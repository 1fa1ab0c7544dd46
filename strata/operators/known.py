"""What was known about a key at a moment: an as-of join over late changes.

A change counts from the moment it arrives, and of those that have arrived the
one with the highest order holds, not the one that came last. That is a running
maximum per key. As in ``neighbours``, it is taken within range slices and
carried over from slice to slice, so no task holds a whole hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.neighbours import SLICE, range_slices
from strata.session import ensure_checkpoint_dir


def known_at(facts: DataFrame, changes: DataFrame, key: str, at: str,
             arrived: str, order: list[str], payload: list[str],
             slices: int | None = None) -> DataFrame:
    """``facts`` with ``known``: the change that held for their key at ``at``.

    ``known`` is a struct of ``order`` and ``payload`` columns, NULL if no
    change of the key had arrived by then, or if key or time is NULL. ``order``
    must tell the changes of a key apart.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    change = F.struct(*order, *payload)
    fact = F.struct(*facts.columns)
    kind = dict(changes.select(change.alias("c")).dtypes)["c"]
    rows = (changes.where(F.col(key).isNotNull() & F.col(arrived).isNotNull())
            .select(F.col(key).alias("_key"), F.col(arrived).alias("_at"),
                    change.alias("_change"))
            .unionByName(facts.select(
                F.col(key).alias("_key"), F.col(at).alias("_at"),
                F.lit(None).cast(kind).alias("_change"), fact.alias("_fact")),
                allowMissingColumns=True))
    # Rows of one key and moment share a slice.
    rows = (range_slices(rows, ["_key"], "_at", slices)
            .withColumn(SLICE, F.spark_partition_id()).checkpoint())
    # Of one moment, changes come first.
    upto = (Window.partitionBy("_key", SLICE)
            .orderBy("_at", F.col("_fact").isNotNull())
            .rowsBetween(Window.unboundedPreceding, 0))
    earlier = (Window.partitionBy("_key").orderBy(SLICE)
               .rowsBetween(Window.unboundedPreceding, -1))
    # One row for each key and slice
    carried = (rows.groupBy("_key", SLICE).agg(F.max("_change").alias("_top"))
               .withColumn("_before", F.max("_top").over(earlier))
               .drop("_top"))
    return (rows.withColumn("_own", F.max("_change").over(upto))
            .where("_fact IS NOT NULL")
            .join(carried.where("_before IS NOT NULL"), ["_key", SLICE], "left")
            .select("_fact.*", F.when(
                F.col("_key").isNotNull() & F.col("_at").isNotNull(),
                F.greatest("_own", "_before")).alias("known")))
