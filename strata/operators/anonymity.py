"""Blur numbers into ranges, so that every row shares its own with k - 1 others.

The space of a few numeric columns is cut in two, one column at a time, for as
long as both sides hold at least ``k`` rows. Spark cuts all large cells at once,
near a median; a cell of few distinct points is finished within one task. Only
distinct points are ever cut, so many rows at one point cost no more than one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.session import new_work_dir

#: Most distinct points that one task cuts by itself.
CELL_POINTS = 50_000
# Spark cuts off at least one part in so many of a cell's points. With up to
# seven columns, distinct points always allow that.
LEAST_PART = 16


def blurred(rows: DataFrame, columns: list[str], k: int,
            cell_points: int = CELL_POINTS) -> DataFrame:
    """``rows`` with ``<c>_from`` and ``<c>_to`` for each of ``columns``.

    Rows with the same ranges form a group of at least ``k``. The ranges end at
    values of the group, no two groups overlap in all of them, and no group can
    be cut further. ``columns`` are up to seven finite doubles; rows that lack
    one are left out, as are all rows if there are fewer than ``k``. ``rows`` is
    read twice: store it before, if it is costly.
    """
    if len(columns) > 7 or cell_points < LEAST_PART * k:
        raise ValueError("too many columns, or too few points in a cell")
    rows = rows.dropna(subset=columns)
    ranges = _ranges(rows, columns, k, cell_points)
    # A point with very many rows is one row of ``ranges``, so adaptive
    # execution can split its rows over tasks.
    return rows.join(ranges, columns)


def _ranges(rows: DataFrame, columns: list[str], k: int,
            cell_points: int) -> DataFrame:
    """The ranges of each distinct point."""
    work = new_work_dir(rows.sparkSession, "blurred")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return df.sparkSession.read.parquet(f"{work}/{name}")

    points = stored(rows.groupBy(*columns).agg(F.count("*").alias("n_rows")),
                    "points").withColumn("cell", F.lit(""))
    total = points.agg(F.sum("n_rows"), F.count("*"), *[
        F.max(c) - F.min(c) for c in columns]).first()
    spans = [s or 1.0 for s in total[2:]]
    if (total[0] or 0) < k:
        points = points.where(F.lit(False))
    points = points.withColumn("size", F.lit(total[1]))
    small, level = [points.where(F.col("size") <= cell_points)], 0
    large = points.where(F.col("size") > cell_points)
    while not large.isEmpty():
        middles = stored(_middles(large, columns, spans), f"middles-{level}")
        cuts = stored(_cuts(large, middles, columns), f"cuts-{level}")
        halves = stored(_halves(large, cuts, columns), f"halves-{level}")
        small.append(halves.where(F.col("size") <= cell_points))
        large = halves.where(F.col("size") > cell_points)
        level += 1
    cells = small[0]
    for more in small[1:]:
        cells = cells.unionByName(more)

    def finish(cell: pd.DataFrame) -> pd.DataFrame:
        x = cell[columns].to_numpy()
        low, high = smallest_ranges(x, cell["n_rows"].to_numpy(), k,
                                    np.array(spans))
        return pd.DataFrame(np.hstack([x, low, high]))

    names = [*columns, *[f"{c}_from" for c in columns],
             *[f"{c}_to" for c in columns]]
    return cells.groupBy("cell").applyInPandas(
        finish, ", ".join(f"`{c}` DOUBLE" for c in names))


def _middles(points: DataFrame, columns: list[str],
             spans: list[float]) -> DataFrame:
    """Each cell's median and relative width in every column."""
    return points.groupBy(F.col("cell").alias("of")).agg(*[
        F.struct(F.percentile_approx(c, 0.5).alias("at"),
                 ((F.max(c) - F.min(c)) / span).alias("width")).alias(f"m{i}")
        for i, (c, span) in enumerate(zip(columns, spans))])


def _cuts(points: DataFrame, middles: DataFrame,
          columns: list[str]) -> DataFrame:
    """Where to cut each cell: across its widest column that splits it well.

    The median itself goes to the side that holds fewer points.
    """
    def option(i: int, c: str) -> Column:
        at = F.first(f"m{i}.at")
        under = F.count_if(F.col(c) < F.col(f"m{i}.at"))
        over = F.count_if(F.col(c) > F.col(f"m{i}.at"))
        below = F.when(under <= over, F.count("*") - over).otherwise(under)
        fair = F.least(below, F.count("*") - below) * LEAST_PART >= F.count("*")
        return F.struct(fair.alias("fair"), F.first(f"m{i}.width").alias("width"),
                        F.lit(i).alias("column"), at.alias("at"),
                        (under <= over).alias("with_median"),
                        below.alias("below"), F.count("*").alias("all"))

    best = F.array_max(F.array(*[option(i, c) for i, c in enumerate(columns)]))
    return (lookup_join(points, middles, F.col("cell") == F.col("of"))
            .groupBy("of").agg(best.alias("cut")))


def _halves(points: DataFrame, cuts: DataFrame,
            columns: list[str]) -> DataFrame:
    """The points, each in its half of its cell."""
    value = F.get(F.array(*columns), F.col("cut.column"))
    low = (value < F.col("cut.at")) | (F.col("cut.with_median")
                                       & (value == F.col("cut.at")))
    return lookup_join(points, cuts, F.col("cell") == F.col("of")).select(
        *columns, "n_rows",
        F.concat("cell", F.when(low, "0").otherwise("1")).alias("cell"),
        F.when(low, F.col("cut.below"))
        .otherwise(F.col("cut.all") - F.col("cut.below")).alias("size"))


def smallest_ranges(x: np.ndarray, n: np.ndarray, k: int, spans: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper ends for points ``x`` that stand for ``n`` rows each."""
    low, high = np.empty_like(x), np.empty_like(x)
    todo = [np.arange(len(x))]
    while todo:
        group = todo.pop()
        least, most = x[group].min(axis=0), x[group].max(axis=0)
        for column in np.argsort((least - most) / spans, kind="stable"):
            values = x[group, column]
            at = _fairest_cut(values, n[group], k)
            if at is not None:
                todo += [group[values <= at], group[values > at]]
                break
        else:
            low[group], high[group] = least, most
    return low, high


def _fairest_cut(values: np.ndarray, n: np.ndarray, k: int) -> float | None:
    """The value with the most even numbers of rows up to it and above it, if
    both can be at least ``k``."""
    order = np.argsort(values)
    values, below = values[order], np.cumsum(n[order])
    fewer = np.minimum(below, below[-1] - below)[:-1]
    fewer = np.where(values[:-1] < values[1:], fewer, 0)
    if not len(fewer) or fewer.max() < k:
        return None
    return values[fewer.argmax()]
