"""Dense global row numbers without one task that sees every row.

``row_number`` over a window without a partition sends all rows to one task.
Here rows are range-partitioned and sorted, so a row's number is its place in
its partition plus the sizes of the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.neighbours import slice_count
from strata.session import ensure_checkpoint_dir

# Bits that hold a row's place within its partition in the ids that Spark
# generates; the partition's index is above them.
PLACE_BITS = 33


def numbered(df: DataFrame, order: list[str | Column], name: str,
             start: int = 0, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: start + 1, start + 2, ... in ``order``.

    Rows equal in ``order`` are numbered in any order. The sorted rows are
    checkpointed once, so no retry can place them anew.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = (df.repartitionByRange(partitions or slice_count(df), *order)
              .sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id())
              .checkpoint())
    part = F.shiftright("_place", PLACE_BITS)
    # One row for each partition, so this window and broadcast stay small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                       .alias("_before")))
    within = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (placed.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, F.col("_before") + within + F.lit(start + 1))
            .drop("_place", "_part", "_before"))
