import pytest
from pyspark.sql import functions as F

from strata.operators import quality as q
from strata.streaming.validated import write_validated


def _loans(spark):
    # Made-up loan rows covering each rule outcome.
    rows = [(1, 80, 5, "AA", "04-01-2024 00:00:00"),
            (2, 20, 5, "AA", "04-01-2019 00:00:00"),
            (3, 0, 5, "BB", "04-01-2024 00:00:00"),
            (4, 10, 0, "BB", "04-01-2024 00:00:00"),
            (5, None, 5, "BB", "04-01-2024 00:00:00"),
            (6, -1, None, "CC", None)]
    return spark.createDataFrame(
        rows, "id INT, balance INT, arrears INT, cc STRING, next STRING")


def _rules():
    from strata.functions import parse_month_first
    return [
        q.expect("date", parse_month_first("next")
                 > F.lit("2020-12-31").cast("timestamp")),
        q.expect_or_drop("balance", (F.col("balance") > 0)
                         & (F.col("arrears") > 0)),
        q.expect_or_fail("cc", F.col("cc").isNotNull()),
    ]


def test_metrics_reconcile_and_null_violates(spark):
    df = _loans(spark)
    m = {r.rule: r for r in q.metrics(df, _rules(), "d").collect()}
    for r in m.values():
        assert r.passed_records + r.failed_records == 6
        assert r.dropped_records == 4 and r.output_records == 2
    assert m["date"].failed_records == 2          # 2019 and NULL
    assert m["balance"].failed_records == 4       # zero, zero, NULL, NULL


def test_valid_and_quarantine_are_complements(spark):
    df = _loans(spark)
    valid = {r.id for r in q.valid_rows(df, _rules()).collect()}
    bad = {r.id for r in q.quarantined_rows(df, _rules()).collect()}
    assert valid == {1, 2} and bad == {3, 4, 5, 6}


def test_fail_rule_stops_before_any_write(spark, scratch):
    df = _loans(spark).withColumn(
        "cc", F.when(F.col("id") == 6, None).otherwise(F.col("cc")))
    with pytest.raises(q.ExpectationFailed):
        write_validated(df, 0, _rules(), "d", f"{scratch}/valid",
                        f"{scratch}/bad", f"{scratch}/metrics")
    import os
    assert not os.path.exists(f"{scratch}/valid")


def test_key_violations_and_orphans(spark):
    kids = spark.createDataFrame(
        [(1, 10), (2, 11), (3, None), (4, 99)], "id INT, parent INT")
    parents = spark.createDataFrame([(10,), (11,), (11,)], "pid INT")
    assert [r.id for r in q.orphans(kids, parents, "parent", "pid")
            .collect()] == [4]
    keys = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, None), (2, None), (3, "b")],
        "id INT, code STRING")
    got = {(r.id, r.code): (r.n_rows, r.reason)
           for r in q.key_violations(keys, ["id", "code"]).collect()}
    assert got == {(1, "a"): (2, "repeated"), (2, None): (2, "null")}


def test_replayed_micro_batch_writes_once(spark, scratch):
    from strata.streaming.validated import read_output
    df = _loans(spark).filter(F.col("id") != 6)
    rules = [r for r in _rules() if r.action != q.FAIL]
    paths = (f"{scratch}/valid", f"{scratch}/bad", f"{scratch}/metrics")
    # A first attempt of batch 1 that stopped after its first write...
    write_validated(df.limit(0), 0, rules, "d", *paths)
    q.valid_rows(df, rules).withColumn("batch_id", F.lit(1)) \
        .write.partitionBy("batch_id").mode("append").parquet(paths[0])
    # ...then the replay of batch 1, and a replay of it once more.
    write_validated(df, 1, rules, "d", *paths)
    write_validated(df, 1, rules, "d", *paths)
    assert sorted(r.id for r in read_output(spark, paths[0]).collect()) == [1, 2]
    assert sorted(r.id for r in read_output(spark, paths[1]).collect()) == [3, 4, 5]
    batch1 = spark.read.parquet(paths[2]).filter("batch_id = 1")
    assert batch1.count() == len(rules)
