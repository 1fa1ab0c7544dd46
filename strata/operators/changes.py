"""Change data capture: type 1 and type 2 slowly changing dimensions.

A change feed carries a key, a sequence, an operation and a payload per row.
Rules applied here:

* Changes of a key are ordered by the sequence column, never by arrival.
* Rows equal in key, sequence, operation and payload are one change
  (re-deliveries). Two *different* changes with the same key and sequence
  are a conflict and fail the job.
* Type 2: a change opens a version when it is the key's first or when its
  tracked tuple ``(is_delete, tracked columns...)`` differs from the
  previous change's, NULL equal to NULL. A version starts at its lowest
  sequence and ends where the next version starts (NULL when current).
  Delete versions are removed at the end, so a delete closes the version
  before it and a later insert reopens the key after a gap. Untracked
  columns take the value of the version's last change.
* Type 1: the change with the highest sequence wins; a delete removes the
  key. An optional keyless TRUNCATE discards every change at or below it.

Nothing here uses a window over a whole key: ordering work goes through
``with_neighbours``, which bounds each task by a range slice, and the type 1
state is a ``max_by`` hash aggregate with map-side combine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.neighbours import (SLICE, edge_keys, numbered,
                                         range_slices, with_neighbours)

DEL = "_is_delete"


def _key_not_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def required(column: str) -> Column:
    """The column; NULL fails the job, as such a change cannot be applied."""
    return F.coalesce(F.col(column), F.raise_error(F.lit(
        f"a change without {column}"))).alias(column)


def unique_changes(changes: DataFrame, keys: list[str], sequence: str,
                   fields: list[str]) -> DataFrame:
    """One row per (key, sequence); fails the job on conflicting changes.

    ``fields`` are the columns that make up a change (operation, payload).
    Equal rows collapse; if the rows of a (key, sequence) differ the value
    expression raises, and because the payload is read downstream the check
    cannot be optimized away.
    """
    change = F.struct(*[F.col(c) for c in fields])
    g = changes.groupBy(*keys, sequence).agg(F.min(change).alias("_lo"),
                                            F.max(change).alias("_hi"))
    checked = F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.col("_lo")) \
        .otherwise(F.raise_error(F.concat(
            F.lit("conflicting changes for one key and sequence: "),
            F.to_json(F.struct(*[F.col(k) for k in keys], F.col(sequence))))))
    return g.select(*keys, sequence, checked.alias("_c")) \
        .select(*keys, sequence, *[F.col(f"_c.{c}").alias(c) for c in fields])


def _prepare(changes: DataFrame, keys: list[str], sequence: str,
             operation: str, payload: list[str], delete_when: Column,
             ignore_when: Column | None, dedupe: bool,
             slices: int | None, ranged: bool = True) -> DataFrame:
    """Keyed, de-duplicated changes with the ``_is_delete`` flag.

    With ``ranged`` the rows leave range-partitioned on (keys, sequence),
    ready for ``numbered``; the de-duplicating
    aggregate reuses that partitioning instead of shuffling again.
    """
    df = changes
    if ignore_when is not None:
        df = df.filter(~F.coalesce(ignore_when, F.lit(False)))
    df = df.select(*map(required, [*keys, sequence]), operation, *payload)
    if ranged:
        df = range_slices(df, keys, sequence, slices)
    elif dedupe:
        # Re-deliveries are few, so combining them before the shuffle would only
        # send each change twice, as the least and the greatest of its kind.
        df = df.repartition(*keys, sequence)
    if dedupe:
        df = unique_changes(df, keys, sequence, [operation, *payload])
    return df.withColumn(DEL, F.coalesce(delete_when, F.lit(False)))


def scd2(changes: DataFrame, keys: list[str], sequence: str, operation: str,
         payload: list[str], delete_when: Column,
         untracked: list[str] = (), ignore_when: Column | None = None,
         dedupe: bool = True, keep_deletes: bool = False,
         slices: int | None = None) -> DataFrame:
    """Type 2 history: one row per version with ``start_at`` and ``end_at``.

    Output columns: ``keys``, ``payload``, ``start_at``, ``end_at`` (of the
    sequence type); with ``keep_deletes`` also delete versions and the
    ``_is_delete`` flag (used by incremental writers as tombstones).
    """
    untracked = list(untracked)
    tracked = [c for c in payload if c not in untracked]
    d = _prepare(changes, keys, sequence, operation, payload, delete_when,
                 ignore_when, dedupe, slices)
    d = numbered(d.select(*keys, sequence, *payload, DEL))
    edges = edge_keys(d, keys)

    # Pass 1: compare each change with its neighbours in sequence order.
    n1 = with_neighbours(d, keys, sequence, [DEL, *tracked],
                         edges=edges)

    def differs(neighbour: str) -> Column:
        same = [F.col(f"{neighbour}.{c}").eqNullSafe(F.col(c))
                for c in [DEL, *tracked]]
        return F.col(neighbour).isNull() | ~reduce(lambda a, b: a & b, same)

    n1 = n1.withColumns({"_start": differs("_prev"), "_end": differs("_next")})
    # Version boundaries: each version's first and last change.
    marks = n1.filter(F.col("_start") | F.col("_end")) \
        .select(*keys, sequence, *payload, DEL, "_start", "_end", SLICE)

    # Pass 2: among boundaries, a version's last change sees its first
    # change just before it and the next version's first change just after.
    # The boundaries keep pass 1's slices, so no new range shuffle.
    n2 = with_neighbours(marks, keys, sequence, [sequence], edges=edges)
    versions = n2.filter(F.col("_end")).select(
        *keys, *payload,
        F.when(F.col("_start"), F.col(sequence))
         .otherwise(F.col(f"_prev.{sequence}")).alias("start_at"),
        F.col(f"_next.{sequence}").alias("end_at"),
        F.col(DEL))
    if keep_deletes:
        return versions
    return versions.filter(~F.col(DEL)).drop(DEL)


def scd1(changes: DataFrame, keys: list[str], sequence: str, operation: str,
         payload: list[str], delete_when: Column,
         ignore_when: Column | None = None,
         truncate_when: Column | None = None, dedupe: bool = True,
         keep_deletes: bool = False) -> DataFrame:
    """Type 1 state: the highest-sequence change per key, deletes removed.

    ``truncate_when`` marks keyless TRUNCATE rows: every keyed change at or
    below the highest truncate sequence is discarded first (a scalar
    subquery, evaluated once). With ``keep_deletes`` the latest sequence of
    every key is kept, deletes included, with the ``_is_delete`` flag.
    """
    df = changes
    if truncate_when is not None:
        cut = changes.filter(F.coalesce(truncate_when, F.lit(False))) \
            .select(F.max(sequence)).scalar()
        df = df.filter(~F.coalesce(truncate_when, F.lit(False)))
        df = df.filter(cut.isNull() | (F.col(sequence) > cut))
    if dedupe:
        d = _prepare(df, keys, sequence, operation, payload, delete_when,
                     ignore_when, True, None, ranged=False)
    else:
        if ignore_when is not None:
            df = df.filter(~F.coalesce(ignore_when, F.lit(False)))
        d = df.filter(_key_not_null(keys)).withColumn(
            DEL, F.coalesce(delete_when, F.lit(False)))
    latest = F.max_by(F.struct(F.col(sequence), F.col(DEL),
                               *[F.col(c) for c in payload]), F.col(sequence))
    state = d.groupBy(*keys).agg(latest.alias("_s")).select(
        *keys, *[F.col(f"_s.{c}").alias(c) for c in payload],
        F.col(f"_s.{sequence}").alias(sequence), F.col(f"_s.{DEL}").alias(DEL))
    if keep_deletes:
        return state
    return state.filter(~F.col(DEL)).drop(DEL, sequence)


def as_of(history: DataFrame, keys: list[str], at, payload: list[str]
          ) -> DataFrame:
    """State of every key at sequence ``at`` from a type 2 history."""
    live = (F.col("start_at") <= F.lit(at)) & (
        F.col("end_at").isNull() | (F.col("end_at") > F.lit(at)))
    return history.filter(live).select(*keys, *payload, "start_at")
