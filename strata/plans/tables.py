"""Catalog table jobs: guarded creation and gold tables with properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.session import new_work_dir, read_table
from strata.sources import catalog


def create_treatments_once(spark: SparkSession, source: DataFrame,
                           name: str, path: str) -> bool:
    """Create the accounting treatment table from ``source`` unless a table
    of that name exists; True when this call created it."""
    return catalog.create_if_absent(
        spark, name, source.select("id", "accounting_treatment"), path)


# Gold tables of the loan job, declared with typed DDL, comments and
# layout properties.
GOLD_DDL = {
    "loan_balances_by_country": (
        "country_code STRING COMMENT 'Two-letter country code, exact text', "
        "sum_count BIGINT COMMENT 'Sum of the count field'",
        "Transaction count field summed per country code",
        {"quality": "gold", "layout.clusterBy": "country_code"}),
    "loan_balances_by_cost_center": (
        "cost_center_code STRING COMMENT 'Cost centre code', "
        "sum_balance BIGINT COMMENT 'Sum of positive balances'",
        "Balance of cleaned transactions per cost centre",
        {"quality": "gold"}),
}
# Properties set after creation: compaction and write-size settings.
LATER_PROPERTIES = {"layout.compact": "true",
                    "layout.targetFileBytes": str(128 * 1024 * 1024)}


def gold_table_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the gold tables by DDL, fill them from the transactions, set
    more properties, and report (table, key, value) for every property plus
    each table's row count under key ``numRows``."""
    work = new_work_dir(spark, "gold_tables")
    schema = f"gold_{work.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{work}/gold'")
    txs = read_table(spark, data_dir, "loan_txs").dropDuplicates(
        ["file_name", "id"])
    lookup = read_table(spark, data_dir, "accounting_treatments")
    labelled = lookup_join(
        txs, lookup.select(F.col("id").alias("_tid")),
        F.col("accounting_treatment_id") == F.col("_tid")).filter(
        (F.col("balance") > 0) & (F.col("arrears_balance") > 0))
    sources = {
        "loan_balances_by_country": labelled.groupBy("country_code")
        .agg(F.sum("count").alias("sum_count")),
        "loan_balances_by_cost_center": labelled.groupBy("cost_center_code")
        .agg(F.sum("balance").alias("sum_balance")),
    }
    report = []
    for table, (cols, comment, props) in GOLD_DDL.items():
        name = f"{schema}.{table}"
        tp = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet "
                  f"COMMENT '{comment}' TBLPROPERTIES ({tp})")
        fields = spark.table(name).columns
        sources[table].select(*fields).write.insertInto(name)
        catalog.set_properties(spark, name, LATER_PROPERTIES)
        for row in catalog.table_properties(spark, name).collect():
            report.append((table, row["key"], row["value"]))
        report.append((table, "numRows", str(spark.table(name).count())))
    return spark.createDataFrame(report,
                                 "table STRING, key STRING, value STRING")
