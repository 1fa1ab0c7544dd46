import json
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.sources import landing, small_files
from strata.streaming.ingest import (SchemaChanged, ingest_files, load_schema,
                                     read_bronze, rejected_files)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def _lines(records):
    return "\n".join(json.dumps(r) for r in records)


def test_rerun_adds_nothing_and_new_fields_are_added(spark, scratch):
    src, dst, state = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/state"
    _write(src, "a.json", _lines([{"id": 1, "v": "x"}, {"id": 2, "v": "y"}]))
    r1 = ingest_files(spark, src, dst, state)
    assert r1["files"] == 1
    assert ingest_files(spark, src, dst, state)["files"] == 0
    assert read_bronze(spark, dst).count() == 2
    _write(src, "b.json", _lines([{"id": 3, "v": "z", "extra": True}]))
    r3 = ingest_files(spark, src, dst, state)
    assert r3["added"] == ["extra"]
    assert "extra" in load_schema(spark, state).fieldNames()
    rows = {r.id: (r.v, r.extra, r.file_name)
            for r in read_bronze(spark, dst).collect()}
    assert rows == {1: ("x", None, "a.json"), 2: ("y", None, "a.json"),
                    3: ("z", True, "b.json")}


def test_fail_mode_refuses_new_fields(spark, scratch):
    src, dst, state = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/state"
    _write(src, "a.json", _lines([{"id": 1}]))
    ingest_files(spark, src, dst, state, evolution="fail")
    _write(src, "b.json", _lines([{"id": 2, "new": 1}]))
    with pytest.raises(SchemaChanged):
        ingest_files(spark, src, dst, state, evolution="fail")
    assert [r.id for r in read_bronze(spark, dst).collect()] == [1]


def test_hints_and_corrupt_records(spark, scratch):
    src, dst, state = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/state"
    _write(src, "a.json", '{"id": 1, "d": "2024-02-29"}\n'
                          '{"id": 3, "d": "2023-02-30"}\n{"id": 2, "d": ')
    ingest_files(spark, src, dst, state, hints="d DATE")
    rows = sorted(read_bronze(spark, dst).collect(), key=lambda r: r.id)
    assert [(r.id, r.d and str(r.d)) for r in rows] == [
        (1, "2024-02-29"), (3, None)]
    assert dict(read_bronze(spark, dst).dtypes)["d"] == "date"
    assert rejected_files(spark, state).count() == 1


def test_first_run_checks_headers_against_the_earliest_file(spark, scratch):
    import time
    src, dst, state = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/state"
    opts = {**landing.CSV_OPTIONS, "header": "true", "multiLine": "true"}
    _write(src, "a.csv", "id,name\n1,x\n")
    _write(src, "b.csv", "name,id\ny,2\n")
    old = time.time() - 60
    os.utime(os.path.join(src, "a.csv"), (old, old))
    ingest_files(spark, src, dst, state, fmt="csv", options=opts)
    assert [(r.id, r.name) for r in read_bronze(spark, dst).collect()] == [
        ("1", "x")]


def test_csv_header_change_is_rejected(spark, scratch):
    src, dst, state = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/state"
    opts = {**landing.CSV_OPTIONS, "header": "true", "multiLine": "true"}
    _write(src, "a.csv", 'id,name\n1," padded "\n2,"multi\nline"\n')
    ingest_files(spark, src, dst, state, fmt="csv", options=opts)
    got = sorted((r.id, r.name) for r in read_bronze(spark, dst).collect())
    assert got == [("1", " padded "), ("2", "multi\nline")]
    _write(src, "b.csv", "name,id\nx,3\n")
    _write(src, "c.csv", "id,name\n4,y\n")
    ingest_files(spark, src, dst, state, fmt="csv", options=opts)
    got = sorted((r.id, r.name) for r in read_bronze(spark, dst).collect())
    assert got == [("1", " padded "), ("2", "multi\nline"), ("4", "y")]
    bad = spark.read.parquet(f"{state}/rejected_headers").collect()
    assert [r.path.rsplit("/", 1)[-1] for r in bad] == ["b.csv"]


def test_landing_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [("f1.json", 1, "a"), ("f1.json", 2, None), ("f2.json", 1, "ü")],
        "file_name STRING, id BIGINT, v STRING")
    report = landing.land_json_lines(df, f"{scratch}/land", "file_name",
                                     ["id"]).collect()
    assert sorted((r.file_name, r.n_lines) for r in report) == [
        ("f1.json", 2), ("f2.json", 1)]
    back = spark.read.json(f"{scratch}/land")
    assert sorted((r.id, r.v) for r in back.collect()) == [
        (1, "a"), (1, "ü"), (2, None)]


def test_many_small_files_are_written_by_several_tasks(spark, scratch):
    df = spark.range(200).select(F.concat("id", F.lit(".json")).alias("name"),
                                 "id")
    report = landing.land_json_lines(df, f"{scratch}/land", "name", [],
                                     folders=3)
    tasks = report.select(F.spark_partition_id().alias("task")).distinct()
    assert tasks.count() > 1
    assert sorted(os.listdir(f"{scratch}/land")) == [
        f"group-{i}" for i in range(3)]


def test_a_landing_folder_is_filled_by_one_task(spark, scratch):
    df = spark.range(300).select(F.concat("id", F.lit(".json")).alias("name"),
                                 "id")
    report = landing.land_json_lines(df, f"{scratch}/land", "name", [],
                                     folders=5)
    groups = {}
    for name, task in report.select("file_name",
                                    F.spark_partition_id()).collect():
        folder = next(g for g in os.listdir(f"{scratch}/land")
                      if os.path.exists(f"{scratch}/land/{g}/{name}"))
        groups.setdefault(folder, set()).add(task)
    assert len(groups) == 5
    assert all(len(tasks) == 1 for tasks in groups.values())


def test_files_of_a_micro_batch_are_listed_by_few_tasks(spark, scratch):
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, seen = spark.conf.get(name), []
    _write(f"{scratch}/in", "a.json", '{"id": 1}')

    def prepare(rows):
        seen.append(int(spark.conf.get(name)))
        return rows

    ingest_files(spark, f"{scratch}/in", f"{scratch}/bronze",
                 f"{scratch}/state", prepare=prepare)
    assert seen == [64] and spark.conf.get(name) == before


def test_gathered_files_are_new_whole_and_visible(spark, scratch):
    src, table = f"{scratch}/in", f"{scratch}/files"

    def gathered():
        small_files.gather(spark, src, table, 2)
        return sorted((r._file, r.value, r._path) for r in small_files.texts(
            spark.read.parquet(table)).collect())

    os.makedirs(src)
    assert gathered() == []
    # Made-up names and texts
    for folder, name, text in (
            ("", "a 1%.json", "{\n}\n"), ("/x", "a 1%.json", "ü"),
            ("/x/y", "b", "2"), ("/x", "empty", ""), ("", ".hidden", "3"),
            ("/_old", "c", "4"), ("/d=_1", "_e=f", "5")):
        _write(src + folder, name, text)
    first = [("_e=f", "5", f"{src}/d=_1/_e=f"),
             ("a 1%.json", "{\n}\n", f"{src}/a 1%.json"),
             ("a 1%.json", "ü", f"{src}/x/a 1%.json"),
             ("b", "2", f"{src}/x/y/b")]
    assert gathered() == first == gathered()
    _write(f"{src}/x", "z", "6")
    assert gathered() == [*first, ("z", "6", f"{src}/x/z")]
    parts = spark.read.parquet(table).groupBy(F.input_file_name()).count()
    assert sorted(r["count"] for r in parts.collect()) == [1, 2, 2]


def test_a_rerun_reads_only_files_that_were_not_gathered(spark, scratch):
    args = (f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/state")
    whole = {"options": {"multiLine": "true"}, "gather": True}
    _write(args[0], "a.json", '{"id":\n1}')
    _write(args[0], "broken.json", '{"id":')  # damaged for this test
    assert ingest_files(spark, *args, **whole)["files"] == 2
    assert ingest_files(spark, *args, **whole)["files"] == 0
    _write(f"{args[0]}/more", "b.json", '{"id": 2, "new": "x"}')
    again = ingest_files(spark, *args, **whole)
    assert (again["files"], again["added"]) == (1, ["new"])
    assert sorted((r.id, r.new, r.file_name) for r in read_bronze(
        spark, args[1]).collect()) == [(1, None, "a.json"), (2, "x", "b.json")]
    assert [r.path for r in rejected_files(spark, args[2]).collect()] == [
        f"{args[0]}/broken.json"]
    with pytest.raises(ValueError, match="whole"):
        ingest_files(spark, *args, gather=True)
    other = (args[0], f"{scratch}/other", f"{scratch}/other_state")
    ingest_files(spark, *other, options=whole["options"])
    with pytest.raises(ValueError, match="without gathering"):
        ingest_files(spark, *other, **whole)


def test_large_deliveries_are_written_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "FILE_ROWS", 100)
    sizes = {"hot": 950, "even": 100, "small": 3}
    rows = [(f, i, f'{i} "a", b') for f, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "file_name STRING, id STRING, v STRING")
    n = F.count("*").over(Window.partitionBy("file_name"))
    df = df.withColumn("n", n)
    for fmt, land, options in (
            ("json", landing.land_json_lines, {}),
            ("csv", landing.land_csv, {**landing.CSV_OPTIONS, "header": "true",
                                       "multiLine": "true"})):
        src, dst = f"{scratch}/{fmt}", f"{scratch}/{fmt}_bronze"
        files = land(df, src, "file_name", ["id"], exclude=["n"],
                     n_rows=F.col("n")).collect()
        assert Counter(f.file_name for f in files) == {
            "hot": 10, "even": 1, "small": 1}
        assert max(f.n_lines for f in files) < 200
        ingest_files(spark, src, dst, f"{scratch}/{fmt}_state", fmt=fmt,
                     options=options)
        got = read_bronze(spark, dst, ["file_name", "id", "v"]).collect()
        assert sorted(map(tuple, got)) == sorted(
            (f, str(i), v) for f, i, v in rows)


def test_following_a_folder_picks_up_later_files(spark, scratch):
    src, dst, state = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/state"
    _write(src, "a.json", _lines([{"id": 1}]))
    report = ingest_files(spark, src, dst, state, processing_time="1 second")
    query = report["query"]
    try:
        query.processAllAvailable()
        _write(src, "b.json", _lines([{"id": 2}]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.id for r in read_bronze(spark, dst).collect()) == [1, 2]


def test_stop_after_each_file_and_restart(spark, scratch):
    src, dst, state = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/state"
    for i in range(4):
        _write(src, f"f{i}.json", _lines([{"id": i * 10 + j} for j in range(3)]))
    for _ in range(4):
        ingest_files(spark, src, dst, state, max_files_per_trigger=1,
                     stop_after=1)
    ingest_files(spark, src, dst, state, max_files_per_trigger=1)
    got = sorted(r.id for r in read_bronze(spark, dst).collect())
    assert got == sorted(i * 10 + j for i in range(4) for j in range(3))


def test_late_fields_and_mistyped_values_lose_no_record(spark, scratch):
    src, dst, state = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/state"
    opts = {"multiLine": "true"}
    _write(src, "a", json.dumps([{"q": "a", "n": 1}, {"q": "b", "n": 2}]))
    ingest_files(spark, src, dst, state, options=opts)
    _write(src, "b", json.dumps([{"q": "c", "n": "many"}, {"q": "d", "n": 4},
                                 {"q": "e", "late": ["x"]}], indent=2))
    _write(src, "c", '[{"q": "cut')
    ingest_files(spark, src, dst, state, options=opts)
    rows = {r.q: (r.n, r.late, r.file_name)
            for r in read_bronze(spark, dst).collect()}
    assert rows == {"a": (1, None, "a"), "b": (2, None, "a"),
                    "c": (None, None, "b"), "d": (4, None, "b"),
                    "e": (None, ["x"], "b")}
    assert [r.path.rsplit("/", 1)[-1]
            for r in rejected_files(spark, state).collect()] == ["c"]


def test_csv_headers_are_compared_as_parsed(spark, scratch):
    src, dst, state = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/state"
    opts = {**landing.CSV_OPTIONS, "header": "true", "multiLine": "true"}
    _write(src, "a.csv", '"id","name"\n1,x\n')
    report = ingest_files(spark, src, dst, state, fmt="csv", options=opts,
                          processing_time="1 second")
    try:
        report["query"].processAllAvailable()
        _write(src, "late.csv", "name,id\ny,2\n")
        _write(src, "more.csv", "id,name,more\n3,z,1\n")
        _write(src, "good.csv", "id,name\nid,name\n")
        report["query"].processAllAvailable()
    finally:
        report["query"].stop()
    assert sorted((r.id, r.name) for r in read_bronze(spark, dst).collect()
                  ) == [("1", "x"), ("id", "name")]
    bad = spark.read.parquet(f"{state}/rejected_headers").collect()
    assert sorted(r.path.rsplit("/", 1)[-1] for r in bad) == [
        "late.csv", "more.csv"]
