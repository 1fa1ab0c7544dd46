"""Column-level reshaping: drop, cast by a map, group firsts and pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import text_to_bigint, text_to_double


def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Remove the listed columns; names the frame lacks are ignored."""
    return df.drop(*columns)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast every mapped column in one projection, never failing a row.

    Text goes to integers only when it is optionally signed integer text and
    to doubles only when it is plain decimal text (surrounding white space
    ignored); other casts use ``try_cast``. Anything unconvertible becomes
    NULL. An empty map returns the frame unchanged.
    """
    if not types:
        return df
    src = dict(df.dtypes)
    out = {}
    for name, typ in types.items():
        t = typ.lower()
        if src.get(name) == "string" and t in ("bigint", "long", "int",
                                               "integer", "smallint",
                                               "tinyint"):
            out[name] = text_to_bigint(name).try_cast(t)
        elif src.get(name) == "string" and t in ("double", "float"):
            out[name] = text_to_double(name).try_cast(t)
        else:
            out[name] = F.col(name).try_cast(t)
    return df.withColumns(out)


def group_first(columns: list[str], order: str | None = None,
                suffix: str = "_translated") -> list:
    """One aggregate per column: its value, named ``<col><suffix>``.

    With ``order`` the value comes from the row with the smallest order
    value (deterministic) among those where the column is not NULL; otherwise
    it is the ``first`` of the group.
    """
    if order:
        return [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))
                .alias(f"{c}{suffix}") for c in columns]
    return [F.first(c, ignorenulls=False).alias(f"{c}{suffix}")
            for c in columns]


def pivot_multi(df: DataFrame, keys: list[str], pivot: str,
                values: list[str], pivot_values: list | None = None,
                order: str | None = None,
                suffix: str = "_translated") -> DataFrame:
    """Long to wide over several value columns at once.

    One row per ``keys``; for each pivot value ``v`` and value column ``c``
    a column ``<v>_<c><suffix>``. Give ``pivot_values`` to skip the extra
    job that discovers them. Rows whose pivot value is NULL add no columns
    but keep their key row.
    """
    aggs = group_first(values, order, suffix)
    g = df.groupBy(*keys)
    wide = g.pivot(pivot, pivot_values).agg(*aggs) if pivot_values \
        else g.pivot(pivot).agg(*aggs)
    keep = [c for c in wide.columns if not c.startswith("null_")]
    if len(values) == 1:
        only = f"{values[0]}{suffix}"
        return wide.select(*[F.col(c).alias(f"{c}_{only}")
                             if c not in keys else F.col(c) for c in keep])
    return wide.select(*keep)
