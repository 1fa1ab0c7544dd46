"""Odd input, all made up for the tests, that must not lose or misread rows."""

import json
import os

import pytest
from pyspark.sql import functions as F

from strata.functions.json_text import is_json
from strata.operators import layout
from strata.operators.changes import scd2
from strata.operators.quality import ExpectationFailed
from strata.operators.reshape import pivot_multi
from strata.plans import eventlog
from strata.streaming import validated


def _loan_tables(spark, small, folder, change):
    """The loan tables with ``change`` applied to the transactions."""
    for name in ("accounting_treatments", "historical_loans", "loan_txs"):
        df = spark.read.parquet(f"{small}/{name}.parquet")
        if name == "loan_txs":
            df = change(df)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_events_with_a_mistyped_member_keep_the_rest(spark):
    details = {"flow_progress": {
        "metrics": {"num_output_rows": "many"},
        "data_quality": {"dropped_records": 1, "expectations": [
            {"name": "r", "dataset": "d", "passed_records": 2,
             "failed_records": 3}]}}}
    events = spark.createDataFrame(
        [("a", json.dumps(details)), ("b", json.dumps(details)[:-5])],
        "id STRING, details STRING").withColumn("timestamp", F.lit(None))
    assert [(r.id, r.name) for r in eventlog.quality(events).collect()] == [
        ("a", "r")]


@pytest.mark.parametrize("text,valid", [
    ("[]", True), (" null\n", True), ('{"a": 1e400}', True), ("", False),
    ("[1] [2]", False), ("[NaN]", False), ("{'a': 1}", False), ("[1,]", False),
    ('"a\nb"', False), ("1" * 9000, True)])
def test_json_validity(text, valid):
    assert is_json(text) == valid


def test_real_text_beats_null_in_a_pivot(spark):
    rows = spark.createDataFrame([(1, "en", None), (1, "en", "text")],
                                 "id INT, locale STRING, v STRING")
    wide = pivot_multi(rows, ["id"], "locale", ["v"], order="v").first()
    assert list(wide) == [1, "text"]


def test_changes_without_a_key_are_errors(spark):
    changes = spark.createDataFrame([(None, 1, "INSERT", "x")],
                                    "k INT, seq INT, op STRING, v STRING")
    with pytest.raises(Exception, match="a change without k"):
        scd2(changes, ["k"], "seq", "op", ["v"], F.lit(False)).collect()


def test_identities_continue_and_reruns_add_nothing(spark, scratch):
    for day in (1, 2, 2):
        rows = spark.range(3).select("id", F.lit(day).alias("day"))
        layout.append_with_identity(spark, rows, f"{scratch}/t", ["id"],
                                    "day")
    got = spark.read.parquet(f"{scratch}/t").orderBy("row_id").collect()
    assert [(r.row_id, r.day) for r in got] == [
        (1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 2)]


def test_only_whole_json_details_are_read(spark):
    body = ('"flow_progress": {"metrics": {"num_output_rows": 1}, "data_quality":'
            ' {"expectations": [{"name": "r", "dataset": "d"}]}}')
    deep = "[" * 500 + "]" * 500
    details = {"plain": f"{{{body}}}", "twice": f'{{"x": 1, "x": 2, {body}}}',
               "deep": f'{{"x": {deep}, {body}}}', "more": f"{{{body}}} x",
               "two": f"{{{body}}}{{}}", "cut": f"{{{body}",
               "single": f"{{{body}}}".replace('"', "'"),
               "abyss": "[" * 100_000 + "]" * 100_000}
    events = spark.createDataFrame(list(details.items()),
                                   "id STRING, details STRING") \
        .withColumn("timestamp", F.current_timestamp())
    for report in (eventlog.quality, eventlog.flow_metrics):
        assert {r.id for r in report(events).collect()} == {
            "plain", "twice", "deep"}
    assert eventlog.lineage(events).count() == 0


def test_publishing_again_after_a_stop_adds_no_row_twice(spark, scratch):
    aside, log = {f"{scratch}/a": f"{scratch}/t"}, f"{scratch}/log"
    for i in (0, 1):
        spark.range(3).write.parquet(f"{scratch}/a/batch_id={i}")
    # Broke off before the log was written, then one more batch came.
    validated.publish(spark, aside, f"{scratch}/lost")
    spark.range(3).write.parquet(f"{scratch}/a/batch_id=2")
    validated.publish(spark, aside, log)
    validated.publish(spark, aside, log)
    assert validated.read_output(spark, f"{scratch}/t").count() == 9
