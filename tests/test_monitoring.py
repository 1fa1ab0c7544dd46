"""As-of state and suggested rules against plain Python. All rows are made up."""

import datetime as dt
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from strata.operators.known import known_at
from strata.plans.monitoring import drift, suggest_rules


def test_known_state_with_a_hot_key_and_ties(spark):
    rnd = random.Random(5)
    start = dt.datetime(2024, 1, 1)

    def moment():
        return start + dt.timedelta(hours=rnd.randrange(60))
    changes = [(rnd.choice([1, 1, rnd.randrange(9), None]), moment(), i % 700,
                i, f"v{i}") for i in range(1500)]
    facts = [(i, rnd.choice([1, rnd.randrange(12), None]),
              rnd.choice([moment(), moment(), None])) for i in range(800)]
    got = known_at(
        spark.createDataFrame(facts, "f INT, k INT, t TIMESTAMP"),
        spark.createDataFrame(changes, "k INT, landed TIMESTAMP, seq INT, "
                                       "id INT, v STRING"),
        "k", "t", "landed", ["seq", "id"], ["v"], slices=13).collect()
    assert len(got) == len(facts)
    for r in got:
        ripe = [c for c in changes if r.k is not None and r.t is not None
                and c[0] == r.k and c[1] <= r.t]
        want = max(ripe, key=lambda c: c[2:4])[4] if ripe else None
        assert (r.known and r.known.v) == want


def test_suggested_rules_match_plain_python(spark):
    rnd = random.Random(6)
    rows = [(i, rnd.choice([" 12 ", "-3", "7.5", "n/a", "4", "4", "4"]),
             rnd.choice(["A", "B", "B", None] + [str(i)] * (i % 9 == 0)),
             rnd.choice([5, 6, 7, 8, 9, 1, 2, 3, 4, 10, 11, -1]), "skipped")
            for i in range(1000)]
    names = ["id", "amount", "grade", "n", "file_name"]
    got = {(r.column_name, r.rule): r for r in suggest_rules(
        spark.createDataFrame(rows, "id BIGINT, amount STRING, grade STRING, "
                                    "n INT, file_name STRING"),
        "t", ["file_name"]).collect()}
    want = {}
    for c, name in enumerate(names[:4]):
        values = [r[c] for r in rows]
        texts = name in ("amount", "grade")

        def number(v):
            if not texts:
                return v
            ok = v is not None and re.fullmatch(r"\s*-?\d+(\.\d+)?\s*", v)
            return float(v) if ok else None
        want[name, "not null"] = sum(v is not None for v in values)
        want[name, "positive"] = sum((number(v) or 0) > 0 for v in values)
        if texts:
            want[name, "number"] = sum(number(v) is not None for v in values)
            common = [v for v, n in Counter(values).items() if v and n >= 10]
            want[name, "listed"] = sum(v in common for v in values)
            if (name, "listed") in got:
                assert got[name, "listed"].allowed_values == sorted(common)
    want = {k: n for k, n in want.items() if n >= 900}
    assert {k: r.passed_records for k, r in got.items()} == want
    assert len(want) > 4 and all(
        r.passed_records + r.failed_records == 1000 for r in got.values())
    empty = spark.createDataFrame([], "a STRING, b INT")
    assert suggest_rules(empty, "t").count() == 0


def test_later_days_change_no_drift(spark):
    days = spark.range(300).select(
        F.expr("date_add(date'2024-01-01', int(id % 5) * 2)").alias("day"),
        F.expr("if(id % 7 = 0, null, id % 3 + int(id / 200))").alias("v"))
    every = drift(days, ["v"]).orderBy("day").collect()
    some = drift(days.where("day < '2024-01-06'"), ["v"]).orderBy("day").collect()
    assert len(every) == 4 and len(some) == 2
    for a, b in zip(every, some):
        assert abs(a.psi - b.psi) < 1e-12 and a.psi >= 0
