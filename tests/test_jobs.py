"""Whole-job behaviour: reruns, event logs and plan shapes."""

import oracle
from strata.plans import profiles, tables


def _snapshot(spark, r):
    out = {}
    for name, (_, path) in r.tables.items():
        df = spark.read.parquet(path).drop("batch_id")
        out[name] = sorted(map(tuple, df.collect()), key=repr)
    return out


def _rows(con, sql):
    return con.execute(f"SELECT count(*) FROM ({sql}) t").fetchone()[0]


def test_profile_job_reports_every_table(spark, small):
    con = oracle.duck(small)
    expected = {
        ("profile_raw", "bronze"): profiles.RAW_PROFILES_SQL,
        ("profile_prepared", "silver"): profiles.PREPARED_PROFILES_SQL,
        ("profile_blood_group", "gold"): profiles.PROFILES_PER_BLOOD_GROUP_SQL,
        ("profile_sex", "gold"): profiles.PROFILES_PER_SEX_SQL}
    got = {(r.dataset, r.layer): r.n_rows
           for r in profiles.profiles_job(spark, small).collect()}
    assert got == {k: _rows(con, sql) for k, sql in expected.items()}


def test_a_table_is_created_once(spark, scratch):
    rows = [(i, f"label {i}") for i in range(1, 7)]
    name = f"treatments_{abs(hash(scratch))}"
    for n, created in ((6, True), (5, False)):
        source = spark.createDataFrame(
            rows[:n], "id BIGINT, accounting_treatment STRING")
        assert tables.create_treatments_once(
            spark, source, name, f"{scratch}/table") is created
        assert sorted(map(tuple, spark.table(name).collect())) == rows


def test_gold_tables_carry_comments_and_properties(spark, small):
    report = tables.gold_table_properties(spark, small).collect()
    for table, (_, _, declared) in tables.GOLD_DDL.items():
        got = {r.key: r.value for r in report if r.table == table}
        wanted = {**declared, **tables.LATER_PROPERTIES}
        assert wanted.items() <= got.items()
        assert int(got["numRows"]) > 0
    made = [d.name for d in spark.catalog.listDatabases("gold_*")]
    described = [
        {r.col_name: (r.data_type, r.comment) for r in spark.sql(
            f"DESCRIBE EXTENDED {s}.loan_balances_by_country").collect()}
        for s in made if spark.catalog.tableExists(
            f"{s}.loan_balances_by_country")]
    assert described
    for d in described:
        assert d["country_code"] == (
            "string", "Two-letter country code, exact text")
        assert d["Comment"][0] == (
            "Transaction count field summed per country code")
