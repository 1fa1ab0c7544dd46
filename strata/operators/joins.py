"""Lookup joins with a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows, and in bytes as JSON) that is ever broadcast.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 << 20


def small_enough(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                 max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes
    (reads at most that many rows plus one)."""
    n, size = df.limit(max_rows + 1).agg(F.count("*"), F.sum(F.octet_length(
        F.to_json(F.struct("*"))))).first()
    return n <= max_rows and (size or 0) <= max_bytes


def lookup_join(facts: DataFrame, lookup: DataFrame, on: Column,
                how: str = "inner",
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join facts to a lookup, broadcasting the lookup only when it is small.

    The lookup's size is checked first; one with more rows or bytes is
    left to Spark's own choice (a shuffled sort-merge join, with AQE's skew
    handling), so a growing dimension never overflows executor memory.
    Works with a streaming ``facts`` side (a stateless stream-static join).
    """
    side = F.broadcast(lookup) if small_enough(lookup, max_rows) else lookup
    return facts.join(side, on, how)
