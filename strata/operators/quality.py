"""Data-quality rules: warn, drop, quarantine or fail.

A rule is a name, a boolean expression and an action. A row passes a rule
only when the expression is TRUE: NULL counts as a violation. Every rule is
counted over all rows it is checked on, before any drop, so for each rule
``passed + failed`` equals the input and rule order does not matter. A row
that breaks several drop rules is dropped (and counted) once.

All counting is one aggregate pass with partial (map-side) aggregation, so
the cost is a scan plus a tiny final merge, whatever the data size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN, DROP, FAIL = "warn", "drop", "fail"

METRICS_SCHEMA = (
    "dataset STRING, rule STRING, action STRING, passed_records BIGINT, "
    "failed_records BIGINT, dropped_records BIGINT, output_records BIGINT"
)


class ExpectationFailed(RuntimeError):
    """Raised when a fail rule is broken; nothing has been written."""


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column | str
    action: str = WARN

    def __post_init__(self):
        if self.action not in (WARN, DROP, FAIL):
            raise ValueError(f"unknown action {self.action!r}")

    def passes(self) -> Column:
        """TRUE where the rule holds, FALSE where it is broken or NULL."""
        p = F.expr(self.predicate) if isinstance(self.predicate, str) \
            else self.predicate
        return F.coalesce(p, F.lit(False))


def expect(name: str, predicate) -> Rule:
    """A rule that only counts violations (every row is kept)."""
    return Rule(name, predicate, WARN)


def expect_or_drop(name: str, predicate) -> Rule:
    """A rule whose violating rows are dropped (quarantined)."""
    return Rule(name, predicate, DROP)


def expect_or_fail(name: str, predicate) -> Rule:
    """A rule whose first violation fails the load before writing."""
    return Rule(name, predicate, FAIL)


def expect_all(rules: dict, action: str = WARN) -> list[Rule]:
    """Several rules of one action from a name-to-predicate map."""
    return [Rule(n, p, action) for n, p in rules.items()]


def keeps(rules: list[Rule]) -> Column:
    """TRUE for rows that pass every drop rule."""
    drops = [r.passes() for r in rules if r.action == DROP]
    return reduce(lambda a, b: a & b, drops, F.lit(True))


def valid_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows that pass every drop rule, columns unchanged."""
    return df.filter(keeps(rules))


def quarantined_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """The exact complement of ``valid_rows``: rows breaking a drop rule."""
    return df.filter(~keeps(rules))


def broken_rules(rules: list[Rule]) -> Column:
    """Array of the names of rules a row breaks (empty when it passes all)."""
    return F.array_compact(F.array(*[
        F.when(~r.passes(), F.lit(r.name)) for r in rules
    ]))


def metrics(df: DataFrame, rules: list[Rule], dataset: str) -> DataFrame:
    """One row per rule with passed, failed, dropped and output counts.

    A single global aggregate computes every counter; ``inline`` then turns
    the one result row into a row per rule.
    """
    aggs = [F.count(F.lit(1)).alias("_n"),
            F.count_if(keeps(rules)).alias("_kept")]
    aggs += [F.count_if(r.passes()).alias(f"_p{i}")
             for i, r in enumerate(rules)]
    totals = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(r.name).alias("rule"),
            F.lit(r.action).alias("action"),
            F.col(f"_p{i}").cast("bigint").alias("passed_records"),
            (F.col("_n") - F.col(f"_p{i}")).cast("bigint").alias("failed_records"),
            (F.col("_n") - F.col("_kept")).cast("bigint").alias("dropped_records"),
            F.col("_kept").cast("bigint").alias("output_records"),
        )
        for i, r in enumerate(rules)
    ])
    return totals.select(F.inline(rows))


def check_fail_rules(df: DataFrame, rules: list[Rule],
                     dataset: str = "") -> None:
    """Raise ExpectationFailed if any row breaks a fail rule.

    Runs as its own action on the input, before any write, so the check
    cannot be pruned away by the optimizer when a later filter drops rows.
    """
    fails = [r for r in rules if r.action == FAIL]
    if not fails:
        return
    counts = df.agg(*[F.count_if(~r.passes()).alias(f"f{i}")
                      for i, r in enumerate(fails)]).first()
    broken = [(r.name, counts[i]) for i, r in enumerate(fails) if counts[i]]
    if broken:
        desc = ", ".join(f"'{n}' ({k} rows)" for n, k in broken)
        raise ExpectationFailed(f"{dataset}: fail rule broken: {desc}")


def key_violations(df: DataFrame, keys: list[str],
                   distinct_of: list[str] | None = None) -> DataFrame:
    """Key values that contain a NULL or occur in more than one row.

    Output: the key columns, ``n_rows`` and, when ``distinct_of`` is given,
    ``n_changes`` = distinct value tuples of those columns (NULL equal to
    NULL), plus ``reason``: ``null`` for a NULL key part, ``conflict`` when
    the repeated rows differ, else ``repeated``. The grouping is a hash
    aggregate with map-side combine, so a hot key costs no more than a cold
    one after the partial step.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if distinct_of:
        aggs.append(F.count_distinct(F.struct(*distinct_of)).alias("n_changes"))
    g = df.groupBy(*keys).agg(*aggs)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    reason = F.when(any_null, "null")
    if distinct_of:
        reason = reason.when(F.col("n_changes") > 1, "conflict")
    reason = reason.otherwise("repeated")
    return (g.filter(any_null | (F.col("n_rows") > 1))
             .withColumn("reason", reason))


def orphans(child: DataFrame, parent: DataFrame, child_key: str,
            parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (a left anti join).

    Only the distinct parent keys take part, so repeated parent rows cost
    nothing; Spark picks a broadcast or shuffled anti join by size.
    """
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return (child.filter(F.col(child_key).isNotNull())
                 .join(keys, F.col(child_key) == F.col("_pk"), "left_anti"))
