import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.operators import layout
from strata.operators.numbering import numbered


def test_compact_bounds_files_and_keeps_rows(spark, scratch):
    df = spark.range(0, 5000).withColumn("v", F.col("id") % 7)
    df.repartition(40).write.parquet(f"{scratch}/src")
    n = layout.compact(spark, f"{scratch}/src", f"{scratch}/dst",
                       target_bytes=1024 * 1024)
    files = glob.glob(f"{scratch}/dst/*.parquet")
    assert n == 1 and len(files) <= n + 1
    assert len(glob.glob(f"{scratch}/src/*.parquet")) == 40
    got = spark.read.parquet(f"{scratch}/dst")
    assert got.exceptAll(df).count() == 0 and df.exceptAll(got).count() == 0


def test_cluster_by_writes_disjoint_ranges(spark, scratch):
    rows = [(None if i % 13 == 0 else f"k{i % 50:02d}", i) for i in range(3000)]
    seen = spark.sparkContext.accumulator(0)
    df = spark.createDataFrame(rows, "code STRING, v INT")

    def count(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b
    df = df.mapInArrow(count, df.schema)
    assert layout.cluster_by(df, "code", f"{scratch}/out", 2_000) > 2
    assert seen.value == 3000      # the input is evaluated once
    ranges = []
    for f in sorted(glob.glob(f"{scratch}/out/*.parquet")):
        t = pq.read_table(f)
        codes = t.column("code").to_pylist()
        if not codes:
            continue
        non_null = [c for c in codes if c is not None]
        assert codes == sorted(codes, key=lambda c: (c is not None, c or ""))
        ranges.append((codes[0] is None, min(non_null) if non_null else None,
                       max(non_null) if non_null else None))
    assert ranges[0][0]            # NULLs come first
    bounds = [(lo, hi) for _, lo, hi in ranges if lo is not None]
    for (_, hi), (lo, _) in zip(bounds, bounds[1:]):
        assert hi < lo
    assert spark.read.parquet(f"{scratch}/out").count() == 3000


def test_identity_continues_and_reruns_add_nothing(spark, scratch):
    table = f"{scratch}/t"
    rows = [(3, "d1"), (1, "d1"), (2, "d1"), (5, "d2"), (4, "d2"), (0, "d3")]
    df = spark.createDataFrame(rows, "k INT, day STRING")

    def add(df):
        return layout.append_with_identity(spark, df, table, ["k"], "day")
    assert add(df.where("day = 'd1'")) == 3
    assert add(df) == 3          # both waiting batches, in their order
    assert add(df) == 0
    got = sorted((r.row_id, r.k) for r in spark.read.parquet(table).collect())
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 0)]


def test_jobs_do_not_grow_with_the_number_of_batches(spark, scratch):
    def jobs(days):
        sc, group = spark.sparkContext, f"{scratch}-{days}"
        sc.setJobGroup(group, "identity append")
        layout.append_with_identity(
            spark, spark.range(200).withColumn("day", F.col("id") % days),
            f"{scratch}/{days}", ["id"], "day")
        sc.setJobGroup("", "")
        return len(sc.statusTracker().getJobIdsForGroup(group))
    assert jobs(2) == jobs(50) > 0


def test_numbers_are_dense_with_a_hot_key(spark):
    # Two thirds of the rows share the first column.
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, id, -1) AS hot", "id")
    got = numbered(rows, ["hot", F.desc("id")], "n", start=10).collect()
    want = sorted(got, key=lambda r: (r.hot, -r.id))
    assert [r.n for r in want] == list(range(11, 3011))
    assert numbered(rows.limit(0), ["id"], "n").count() == 0


def test_partition_read_prunes(spark, scratch):
    df = spark.createDataFrame([("GB", 1), ("gb", 2), ("GB ", 3), (None, 4)],
                               "country_code STRING, v INT")
    layout.write_partitioned(df, f"{scratch}/p", "country_code")
    assert len([d for d in os.listdir(f"{scratch}/p")
                if d.startswith("country_code=")]) == 4
    part = layout.read_partition(spark, f"{scratch}/p", df.schema,
                                 "country_code", "GB")
    assert [r.v for r in part.collect()] == [1]
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_materialize_options(spark, scratch):
    from pyspark.sql import types as T
    from strata.sources import catalog
    df = spark.createDataFrame([("GB", 1), ("FR", 2)], "code STRING, n INT")
    schema = T.StructType([T.StructField("n", T.LongType()),
                           T.StructField("code", T.StringType())])
    key = "spark.sql.files.maxRecordsPerFile"
    before = spark.conf.get(key)
    t = catalog.materialize(df, "materialized_codes", f"{scratch}/t",
                            partition_by=["code"], schema=schema,
                            conf={key: 1}, comment="codes per country")
    assert spark.conf.get(key) == before
    assert sorted(map(tuple, t.select("n", "code").collect())) == [
        (1, "GB"), (2, "FR")]
    assert dict(t.dtypes)["n"] == "bigint"
    assert os.path.isdir(f"{scratch}/t/code=GB")
    view = catalog.materialize(df, "codes_view", temporary=True)
    assert view.count() == 2 and spark.catalog.tableExists("codes_view")
