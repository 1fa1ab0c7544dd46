import random

import pytest
from pyspark.sql import functions as F

from strata.operators import changes as cdc
from strata.operators.neighbours import (SLICE, edge_keys, numbered,
                                         range_slices, with_neighbours)
from strata.streaming import changes as streaming
from strata.streaming.changes import (apply_changes_stream, files_with, land_feed,
                                      read_dimension)

SCHEMA = "user_id BIGINT, name STRING, city STRING, operation STRING, seq BIGINT"

# Worked feed: two inserts, two more, then a delete and an update, then two
# late updates placed before them by sequence (and one re-delivery).
FEED = [(2, "B", "b1", "INSERT", 1), (1, "A", "a1", "INSERT", 1),
        (3, "C", "c1", "INSERT", 2), (4, "D", "d1", "INSERT", 2),
        (1, None, None, "DELETE", 6), (3, "C", "c3", "UPDATE", 6),
        (3, "C", "c2", "UPDATE", 5), (1, "A", "a2", "UPDATE", 5),
        (3, "C", "c2", "UPDATE", 5)]


def _is_delete():
    return F.col("operation") == "DELETE"


def _history(df, **kw):
    return cdc.scd2(df, ["user_id"], "seq", "operation", ["name", "city"],
                    _is_delete(), **kw)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_type2_worked_feed(spark):
    df = spark.createDataFrame(FEED, SCHEMA)
    assert _rows(_history(df), ["user_id", "city", "start_at", "end_at"]) == [
        (1, "a1", 1, 5), (1, "a2", 5, 6), (2, "b1", 1, None),
        (3, "c1", 2, 5), (3, "c2", 5, 6), (3, "c3", 6, None),
        (4, "d1", 2, None)]


def test_type2_untracked_city(spark):
    df = spark.createDataFrame(FEED, SCHEMA)
    got = _rows(_history(df, untracked=["city"]),
                ["user_id", "city", "start_at", "end_at"])
    assert got == [(1, "a2", 1, 6), (2, "b1", 1, None), (3, "c3", 2, None),
                   (4, "d1", 2, None)]


def test_type1_and_truncate(spark):
    df = spark.createDataFrame(FEED, SCHEMA)
    s = cdc.scd1(df, ["user_id"], "seq", "operation", ["name", "city"],
                 _is_delete())
    assert _rows(s, ["user_id", "city"]) == [(2, "b1"), (3, "c3"), (4, "d1")]
    t = df.unionByName(spark.createDataFrame(
        [(None, None, None, "TRUNCATE", 3)], SCHEMA))
    is_t = F.col("operation") == "TRUNCATE"
    s = cdc.scd1(t, ["user_id"], "seq", "operation", ["name", "city"],
                 _is_delete(), ignore_when=is_t, truncate_when=is_t)
    assert _rows(s, ["user_id", "city"]) == [(3, "c3")]


def test_reinsert_after_delete_and_delete_first(spark):
    feed = [(1, "A", "x", "INSERT", 1), (1, None, None, "DELETE", 2),
            (1, "A", "x", "INSERT", 4), (2, None, None, "DELETE", 1),
            (2, "B", "y", "UPDATE", 3), (3, None, None, "DELETE", 5)]
    got = _rows(_history(spark.createDataFrame(feed, SCHEMA)),
                ["user_id", "start_at", "end_at"])
    assert got == [(1, 1, 2), (1, 4, None), (2, 3, None)]


def test_conflicting_changes_fail(spark):
    feed = FEED + [(2, "B", "bX", "UPDATE", 1)]
    with pytest.raises(Exception, match="conflicting changes"):
        _history(spark.createDataFrame(feed, SCHEMA)).collect()


def _brute_history(rows, untracked=False):
    """Expected type 2 history computed key by key in plain Python."""
    out = []
    by_key = {}
    for k, n, c, op, s in set(rows):
        by_key.setdefault(k, []).append((s, op == "DELETE", n, c))
    for k, changes in by_key.items():
        changes.sort()
        versions = []
        prev = None
        for s, d, n, c in changes:
            t = (d, n) if untracked else (d, n, c)
            if prev is None or t != prev:
                versions.append([s, d, n, c])
            else:
                versions[-1][3] = c
            prev = t
        for i, (s, d, n, c) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            if not d:
                out.append((k, n, c, s, end))
    return sorted(out, key=lambda r: (r[0], r[3]))


def _random_feed(seed, n=3000, hot_share=0.4):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 42 if rnd.random() < hot_share else rnd.randint(1, 60)
        op = rnd.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        name = None if op == "DELETE" else rnd.choice(["a", "b", None])
        city = None if op == "DELETE" else rnd.choice(["x", "y", None])
        rows.append((key, name, city, op, i * 3 + rnd.randint(0, 2)))
    rows += rnd.sample(rows, 50)          # re-deliveries
    rnd.shuffle(rows)                      # arrival order is irrelevant
    return rows


@pytest.mark.parametrize("untracked", [False, True])
def test_type2_matches_brute_force_with_hot_key(spark, untracked):
    rows = _random_feed(7)
    df = spark.createDataFrame(rows, SCHEMA)
    got = _history(df, untracked=["city"] if untracked else [], slices=16)
    cols = ["user_id", "name", "city", "start_at", "end_at"]
    assert sorted((tuple(r[c] for c in cols) for r in got.collect()),
                  key=lambda r: (r[0], r[3])) == _brute_history(rows,
                                                                untracked)


def test_neighbours_cross_slices(spark):
    rnd = random.Random(3)
    rows = [(1 if rnd.random() < 0.5 else rnd.randint(2, 9), i)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k INT, s INT").withColumn("v", F.col("s"))
    got = with_neighbours(df, ["k"], "s", ["v"], slices=12).collect()
    by_key = {}
    for k, s in rows:
        by_key.setdefault(k, []).append(s)
    want = {}
    for k, ss in by_key.items():
        ss.sort()
        for i, s in enumerate(ss):
            want[(k, s)] = (ss[i - 1] if i else None,
                            ss[i + 1] if i + 1 < len(ss) else None)
    assert len(got) == len(rows)
    for r in got:
        p = r["_prev"]["v"] if r["_prev"] else None
        n = r["_next"]["v"] if r["_next"] else None
        assert (p, n) == want[(r.k, r.s)]


@pytest.mark.parametrize("files,per_batch", [(6, 1), (3, 2)])
def test_stream_any_batching_equals_batch(spark, scratch, files, per_batch):
    rows = _random_feed(11, n=600)
    changes = spark.createDataFrame(
        [(i,) + r for i, r in enumerate(rows)],
        "change_id BIGINT, " + SCHEMA)
    land_feed(changes, f"{scratch}/feed", "change_id", files)
    args = dict(keys=["user_id"], sequence="seq", operation="operation",
                payload=["name", "city"], delete_when=_is_delete(),
                buckets=8, files_per_batch=per_batch, compact_every=2)
    # Stop after one micro-batch, then resume from the checkpoint.
    apply_changes_stream(spark, f"{scratch}/feed", changes.schema,
                         f"{scratch}/dim", f"{scratch}/state", stop_after=1,
                         **args)
    apply_changes_stream(spark, f"{scratch}/feed", changes.schema,
                         f"{scratch}/dim", f"{scratch}/state", **args)
    got = read_dimension(spark, f"{scratch}/dim", ["user_id"],
                         ["name", "city"])
    cols = ["user_id", "name", "city", "start_at", "end_at"]
    assert sorted((tuple(r[c] for c in cols) for r in got.collect()),
                  key=lambda r: (r[0], r[3])) == _brute_history(rows)


def test_stream_rewrites_only_touched_keys(spark, scratch):
    feed = [(0, 1, "A", "x", "INSERT", 1), (1, 2, "B", "y", "INSERT", 1),
            (2, 3, "C", "z", "INSERT", 1), (3, 2, "B", "w", "UPDATE", 2)]
    changes = spark.createDataFrame(feed, "change_id BIGINT, " + SCHEMA)
    for part in (changes.where("change_id < 3"), changes.where("change_id = 3")):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        apply_changes_stream(
            spark, f"{scratch}/feed", changes.schema, f"{scratch}/dim",
            f"{scratch}/state", ["user_id"], "seq", "operation",
            ["name", "city"], _is_delete(), buckets=1)
    last = spark.read.parquet(f"{scratch}/dim").where("batch_id = 1")
    assert _rows(last, ["user_id", "city"]) == [(2, "w"), (2, "y")]
    got = read_dimension(spark, f"{scratch}/dim", ["user_id"], ["city"])
    assert _rows(got, ["user_id", "city", "end_at"]) == [
        (1, "x", None), (2, "w", None), (2, "y", 2), (3, "z", None)]


def test_stream_fails_on_a_change_without_key(spark, scratch):
    changes = spark.createDataFrame([(0, None, "A", "x", "INSERT", 1)],
                                    "change_id BIGINT, " + SCHEMA)
    land_feed(changes, f"{scratch}/feed", "change_id", 1)
    with pytest.raises(Exception, match="without user_id"):
        apply_changes_stream(
            spark, f"{scratch}/feed", changes.schema, f"{scratch}/dim",
            f"{scratch}/state", ["user_id"], "seq", "operation",
            ["name", "city"], _is_delete())


def test_log_files_without_touched_keys_are_not_read(spark, scratch):
    args = (["user_id"], "seq", "operation", ["name", "city"], _is_delete())
    for i in range(3):           # each micro-batch brings users of its own
        rows = [(u, u, "A", "x", "INSERT", 1)
                for u in range(i * 10, i * 10 + 10)] + [(99, 5, "B", "y",
                                                         "UPDATE", 2 + i)]
        changes = spark.createDataFrame(rows, "change_id BIGINT, " + SCHEMA)
        changes.coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        apply_changes_stream(spark, f"{scratch}/feed", changes.schema,
                             f"{scratch}/dim", f"{scratch}/state", *args,
                             buckets=4)
    log = f"{scratch}/state/log"
    index = spark.read.parquet(f"{scratch}/state/keys")

    def batches(*users):
        found = files_with(index, spark.createDataFrame(
            [(u,) for u in users], "user_id BIGINT"), ["user_id"], log)
        for name in found:      # every file named does hold one of them
            assert spark.read.parquet(name).where(
                F.col("user_id").isin(*users)).count()
        return {f.split("batch_id=")[1][0] for f in found}, len(found)
    assert batches(12) == ({"1"}, 1)
    assert batches(5) == ({"0", "1", "2"}, 3)
    assert batches(1000) == (set(), 0)


def test_only_keys_at_slice_ends_are_summarised(spark):
    """Few keys can span slices, however many there are (made up here)."""
    df = spark.range(3000).select(F.expr("if(id < 1000, 7, id)").alias("k"),
                                  F.col("id").alias("s"))
    sliced = numbered(range_slices(df, ["k"], "s", 6))
    edges = edge_keys(sliced, ["k"])
    spanning = sliced.groupBy(F.xxhash64("k")).agg(
        F.count_distinct(SLICE).alias("n")).where("n > 1").collect()
    assert spanning and {r[0] for r in spanning} <= set(edges)
    assert len(edges) <= 12


@pytest.mark.parametrize("scd_type", [1, 2])
def test_large_micro_batches_get_more_tasks(spark, scratch, monkeypatch,
                                            scd_type):
    """Changes are dealt to as many tasks as they ask for (made up here)."""
    df = spark.range(400).selectExpr(
        "id % 50 as user_id", "id as seq", "'UPDATE' as op",
        "cast(id as string) as city")
    land_feed(df, f"{scratch}/feed", "seq", 2)
    seen, name = [], f"scd{scd_type}"
    real = getattr(streaming, name)

    def rebuild(*args, **kwargs):
        seen.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return real(*args, **kwargs)
    monkeypatch.setattr(streaming, name, rebuild)
    monkeypatch.setattr(streaming, "TASK_ROWS", 10)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_changes_stream(spark, f"{scratch}/feed", df.schema, f"{scratch}/dim",
                         f"{scratch}/state", ["user_id"], "seq", "op", ["city"],
                         F.col("op") == "DELETE", scd_type=scd_type)
    assert max(seen) == 41
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    got = read_dimension(spark, f"{scratch}/dim", ["user_id"], ["city"],
                         scd_type)
    if scd_type == 2:
        assert got.count() == 400
        got = got.where("end_at IS NULL")
    assert {(r.user_id, r.city) for r in got.collect()} == {
        (u, str(350 + u)) for u in range(50)}
