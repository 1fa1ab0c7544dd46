"""Groups of people who cannot be told apart. All rows are made up."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from strata.operators.anonymity import blurred
from strata.plans.profiles import anonymous, profiles_anonymous, profiles_history


def check_groups(points, k):
    """``points`` gives the members of each group by its ranges."""
    for ranges, members in points.items():
        assert len(members) >= k
        for (low, high), values in zip(ranges, zip(*members)):
            assert (low, high) == (min(values), max(values))
            for v in set(values):
                below = sum(x <= v for x in values)
                assert below < k or len(values) - below < k
    for a, b in combinations(points, 2):
        assert any(p[1] < q[0] or q[1] < p[0] for p, q in zip(a, b))


@pytest.mark.parametrize("cell_points", [64, 50_000])
def test_groups_are_large_apart_and_cannot_be_cut(spark, cell_points):
    rnd = random.Random(8)
    rows = [(i, float(rnd.randrange(4000)), rnd.choice([0.0, rnd.random()]),
             rnd.choice([5.0, 5.0, 5.0, rnd.gauss(0, 9)])) for i in range(1500)]
    rows += [(i, 7.0, 0.0, 5.0) for i in range(1500, 2200)]   # a hot point
    rows += [(2200, None, 1.0, 1.0), (2201, 1.0, 1.0, None)]
    got = blurred(spark.createDataFrame(rows, "id INT, a DOUBLE, b DOUBLE, "
                                              "c DOUBLE"),
                  ["a", "b", "c"], 4, cell_points).collect()
    assert sorted((r.id, r.a, r.b, r.c) for r in got) == rows[:2200]
    groups = defaultdict(list)
    for r in got:
        groups[(r.a_from, r.a_to), (r.b_from, r.b_to),
               (r.c_from, r.c_to)].append((r.a, r.b, r.c))
    check_groups(groups, 4)
    assert len(groups) > 150


def test_fewer_than_k_give_nothing(spark):
    rows = spark.range(9).selectExpr("CAST(id AS DOUBLE) AS a")
    assert blurred(rows, ["a"], 10).count() == 0
    assert blurred(rows, ["a"], 9).select("a_from", "a_to").distinct() \
        .collect() == [(0.0, 8.0)]
    assert blurred(rows.limit(0), ["a"], 1).count() == 0


def test_only_people_with_a_birth_date_and_place_count(spark):
    good = [("1990-02-28", ["-0.0", "180"], None), ("1990-03-01", ["0", "9.5"], "A+")]
    bad = [("1990-02-30", ["1", "1"], "B+"), (None, ["1", "1"], "B+"),
           ("1990-01-01", None, "B+"), ("1990-01-01", ["1"], "B+"),
           ("1990-01-01", ["90.5", "1"], "B+"), ("1990-01-01", ["x", "1"], "B+"),
           ("1990-01-01", ["1", "1", "1"], "B+")]
    people = spark.createDataFrame(good + bad, "birthdate STRING, "
                                   "current_location ARRAY<STRING>, "
                                   "blood_group STRING")
    ranges = (dt.date(1990, 2, 28), dt.date(1990, 3, 1), 0.0, 0.0, 9.5, 180.0)
    assert {tuple(r) for r in anonymous(people, 2).collect()} == {
        (*ranges, None), (*ranges, "A+")}


def test_released_profiles_lie_in_one_group_each(spark, small):
    got = profiles_anonymous(spark, small).collect()
    sizes = defaultdict(int)
    for r in got:
        sizes[r[:6]] += 1
    assert sizes and min(sizes.values()) >= 10
    people = [(dt.date.fromisoformat(r.birthdate),
               *map(float, r.current_location))
              for r in profiles_history(spark, small).where(
                  "end_at IS NULL AND birthdate IS NOT NULL "
                  "AND current_location IS NOT NULL").collect()]
    assert len(people) == len(got)
    groups = defaultdict(list)
    for p in people:
        home, = [g for g in sizes if all(
            g[2 * i] <= v <= g[2 * i + 1] for i, v in enumerate(p))]
        groups[home[:2], home[2:4], home[4:]].append(p)
    check_groups(groups, 10)
    assert {(*a, *b, *c): len(m) for (a, b, c), m in groups.items()} == sizes
