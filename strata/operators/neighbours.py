"""Previous and next row of the same key, without one task per key.

``lag``/``lead`` over ``Window.partitionBy(key)`` send every row of a key to
one task. When one key holds a large share of the feed (a hot account, a
test user, a bot) that task holds that whole share. This operator gives the
same answer while bounding work per task by the range partition size:

1. Range-partition on ``(key..., order)``. Spark samples the sort key, so a
   hot key is split over many partitions by its order column; the partition
   index becomes a *slice* number.
2. ``lag``/``lead`` inside each ``(key, slice)`` group - at most one range
   partition of rows.
3. Only the first and the last key of a range partition can go on in another
   one. Each ``(key, slice)`` group of these few keys reports its first and last
   row, and these summaries are stitched in slice order, so the first row of a
   slice learns the last row of the key's previous slice, and vice versa.
4. The summaries, a few per slice, are broadcast and joined on
   ``(key, slice)``, so the rows move only once after step 1.

The sliced rows are checkpointed (to ``spark.checkpoint.dir``) so that the
slice numbers cannot change between the two branches that read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

SLICE = "_slice"


def slice_count(df: DataFrame) -> int:
    """Number of range slices: the session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_slices(df: DataFrame, keys: list[str], order: str,
                 slices: int | None = None) -> DataFrame:
    """Range-partition on (keys, order) and number each partition as a slice."""
    n = slices or slice_count(df)
    return df.repartitionByRange(n, *[F.col(k) for k in keys], F.col(order))


def numbered(df: DataFrame) -> DataFrame:
    """Rows that ``range_slices`` partitioned, with their slice's number.

    The number is read from the partition index. All later uses must see the
    same assignment, so it is pinned with a reliable checkpoint, which also cuts
    the lineage if an executor is lost later.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.withColumn(SLICE, F.spark_partition_id()).checkpoint()


def edge_keys(df: DataFrame, keys: list[str]) -> list[int]:
    """Hashes of the first and the last key of each slice, two per slice."""
    key = F.struct(*keys)
    ends = df.groupBy(SLICE).agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    return sorted({h for row in ends.select(*[
        F.xxhash64(*[f"{end}.{k}" for k in keys]) for end in ("lo", "hi")])
        .collect() for h in row})


def with_neighbours(df: DataFrame, keys: list[str], order: str,
                    carry: list[str], prev_col: str = "_prev",
                    next_col: str = "_next", slices: int | None = None,
                    edges: list[int] | None = None) -> DataFrame:
    """Add ``prev_col`` and ``next_col``: ``carry`` structs of adjacent rows.

    Rows are ordered by ``order`` within equal ``keys`` (keys must not be
    NULL). The first row of a key gets a NULL ``prev_col``, the last a NULL
    ``next_col``. Pass ``edges`` (see ``edge_keys``) when ``df`` has slices
    already, from ``numbered`` or an earlier call; its slice column is kept, so
    a filtered subset of the output needs no new range shuffle or checkpoint.
    """
    own = edges is None
    if own:
        df = numbered(range_slices(df, keys, order, slices))
        edges = edge_keys(df, keys)
    w = Window.partitionBy(*keys, SLICE).orderBy(order)

    def beside(move) -> Column:
        # Column by column, as a struct would be shuffled besides its columns.
        return F.when(move(SLICE).over(w).isNotNull(), F.struct(
            *[move(c).over(w).alias(c) for c in carry]))
    local = df.withColumns({"_lp": beside(F.lag), "_ln": beside(F.lead)})

    # Another key with the same hash does no harm.
    row = F.struct(*[F.col(c) for c in carry])
    ends = (df.where(F.xxhash64(*keys).isin(edges)).groupBy(*keys, SLICE)
              .agg(F.min_by(row, F.col(order)).alias("_first"),
                   F.max_by(row, F.col(order)).alias("_last")))
    ws = Window.partitionBy(*keys).orderBy(SLICE)
    ends = ends.select(*keys, SLICE,
                       F.lag("_last").over(ws).alias("_sp"),
                       F.lead("_first").over(ws).alias("_sn"))

    joined = local.join(F.broadcast(ends), on=[*keys, SLICE], how="left")
    out = (joined.withColumn(prev_col, F.coalesce("_lp", "_sp"))
                 .withColumn(next_col, F.coalesce("_ln", "_sn"))
                 .drop("_lp", "_ln", "_sp", "_sn"))
    return out.drop(SLICE) if own else out
