"""Property checks over generated inputs (kept small: each example is a
Spark job)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import changes as cdc
from strata.operators import quality as q

SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=list(HealthCheck))

values = st.one_of(st.none(), st.integers(-5, 5))


@SETTINGS
@given(st.lists(st.tuples(values, values), min_size=0, max_size=40))
def test_rule_counts_reconcile(spark, rows):
    df = spark.createDataFrame(rows, "a INT, b INT")
    rules = [q.expect("a_pos", F.col("a") > 0),
             q.expect_or_drop("b_pos", F.col("b") > 0),
             q.expect_or_drop("a_small", F.col("a") < 3)]
    m = q.metrics(df, rules, "t").collect()
    kept = q.valid_rows(df, rules).count()
    bad = q.quarantined_rows(df, rules).count()
    assert kept + bad == len(rows)
    for r in m:
        assert r.passed_records + r.failed_records == len(rows)
        assert r.output_records == kept and r.dropped_records == bad


changes = st.lists(st.tuples(
    st.integers(1, 4),                                  # key
    st.sampled_from(["INSERT", "UPDATE", "DELETE"]),
    st.sampled_from(["x", "y", None]),                  # city
    st.integers(0, 60)), min_size=1, max_size=50)       # sequence


@SETTINGS
@given(changes, st.randoms())
def test_history_laws_and_arrival_order(spark, feed, rnd):
    # One change per (key, sequence): later duplicates of a pair are dropped.
    seen, rows = set(), []
    for k, op, city, s in feed:
        if (k, s) not in seen:
            seen.add((k, s))
            rows.append((k, "n", None if op == "DELETE" else city, op, s))
    schema = "user_id INT, name STRING, city STRING, operation STRING, seq INT"
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    is_del = F.col("operation") == "DELETE"
    a = cdc.scd2(spark.createDataFrame(rows, schema), ["user_id"], "seq",
                 "operation", ["name", "city"], is_del, slices=3).collect()
    b = cdc.scd2(spark.createDataFrame(shuffled, schema), ["user_id"], "seq",
                 "operation", ["name", "city"], is_del, slices=5).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    by_key = {}
    for r in a:
        by_key.setdefault(r.user_id, []).append((r.start_at, r.end_at))
    for spans in by_key.values():
        spans.sort()
        assert sum(1 for _, e in spans if e is None) <= 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and s1 < e1 <= s2
