"""Watch the raw feeds: drift of their values, and rules that they keep.

Both reports come from counts of each column's values, added up before they are
shuffled; the raw rows are read once or twice and never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import is_decimal_text, text_to_double
from strata.plans import loans, profiles
from strata.session import read_table

WATCHED = ["base_rate", "cost_center_code", "country_code", "encumbrance_type",
           "guarantee_scheme", "purpose", "status", "type"]
# A rule is suggested if so many percent of all rows keep it. A value is common
# if so many rows, and so many percent of them, have it.
KEPT_PERCENT, COMMON_ROWS, COMMON_PERCENT = 90, 10, 1


def value_counts(df: DataFrame, columns: list[str], by: list[str] = ()
                 ) -> DataFrame:
    """``by, column_name, value, n`` for each value, as text, of each column."""
    each = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    return (df.select(*by, each.alias("_v")).select(*by, "_v.*")
            .groupBy(*by, "column_name", "value").agg(F.count("*").alias("n")))


def drift(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Population stability index of each day against all earlier days.

    ``rows`` has a date ``day``. Each value found so far has a share of the day
    and one of the earlier days, half a row being added to each; NULL is a
    value. The first day gives no row. Later days change no row.
    """
    counts = value_counts(rows, columns, ["day"]).persist()
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each day
    days = (counts.where(F.col("column_name") == columns[0]).groupBy("day")
            .agg(F.sum("n").alias("n_rows"))
            .withColumn("n_earlier", F.sum("n_rows").over(so_far)))
    last = counts.agg(F.max("day")).first()[0]
    # A value counts on every day from its first on.
    seen = (counts.groupBy("column_name", "value").agg(F.min("day").alias("day"))
            .withColumn("day", F.explode(F.sequence(
                "day", F.lit(last).cast("date")))).join(days, "day"))
    named = ["column_name", "day"]
    of_value = Window.partitionBy("column_name", "value").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, -1)
    seen = seen.alias("s").join(counts.alias("c"), (
        F.col("s.column_name") == F.col("c.column_name"))
        & (F.col("s.day") == F.col("c.day"))
        & F.col("s.value").eqNullSafe(F.col("c.value")), "left").select(
        "s.*", F.coalesce("c.n", F.lit(0)).alias("n"))
    spread = 0.5 * F.count("*").over(Window.partitionBy(*named))
    p = (F.col("n") + 0.5) / (F.col("n_rows") + F.col("spread"))
    q = (F.col("n_before") + 0.5) / (F.col("n_earlier") + F.col("spread"))
    return (seen.withColumn("n_before", F.coalesce(F.sum("n").over(of_value),
                                                   F.lit(0)))
            .withColumn("spread", spread).where("n_earlier IS NOT NULL")
            .groupBy("day", "column_name").agg(
                F.first("n_rows").alias("n_rows"),
                F.sum((p - q) * F.log(p / q)).alias("psi")))


def loans_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each landing day's transactions differ from all earlier ones."""
    day = F.date_from_unix_date(F.floor(
        F.unix_micros("landed_at") / F.lit(86_400_000_000)).cast("int"))
    return drift(loans.transactions(spark, data_dir).withColumn("day", day),
                 WATCHED)


def suggest_rules(df: DataFrame, dataset: str, skip: list[str] = ()
                  ) -> DataFrame:
    """Rules that nearly all rows of a table keep, per text or integer column.

    ``not null``; ``number`` and ``positive`` by the value or the number in its
    text; ``listed`` if the text is one of the column's common values, which are
    at most a hundred. NULL breaks every rule.
    """
    kinds = {c: t for c, t in df.dtypes if c not in skip and t in (
        "string", "tinyint", "smallint", "int", "bigint")}
    texts = [c for c, t in kinds.items() if t == "string"]

    def rule(column: str, name: str, holds: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"),
                        F.lit(name).alias("rule"),
                        F.count_if(holds).alias("passed_records"))

    tests = []
    for c, kind in kinds.items():
        value = text_to_double(c) if kind == "string" else F.col(c)
        tests += [rule(c, "not null", F.col(c).isNotNull()),
                  rule(c, "positive", value > 0)]
        if kind == "string":
            tests.append(rule(c, "number", is_decimal_text(c)))
    none = F.lit(None).cast("array<string>").alias("allowed_values")
    found = df.agg(F.array(*tests).alias("r"), F.count("*").alias("n_rows")) \
        .select(F.explode("r").alias("r"), "n_rows").select("r.*", "n_rows", none)
    total = df.count()
    common = value_counts(df, texts).where(
        F.col("value").isNotNull() & (F.col("n") >= COMMON_ROWS)
        & (F.col("n") * 100 >= F.lit(total) * COMMON_PERCENT))
    listed = common.groupBy("column_name").agg(
        F.lit("listed").alias("rule"), F.sum("n").alias("passed_records"),
        F.lit(total).cast("bigint").alias("n_rows"),
        F.sort_array(F.collect_list("value")).alias("allowed_values"))
    return (found.unionByName(listed)
            .where((F.col("passed_records") * 100
                    >= F.col("n_rows") * KEPT_PERCENT) & (F.col("n_rows") > 0))
            .select(F.lit(dataset).alias("dataset"), "column_name", "rule",
                    "passed_records", (F.col("n_rows") - F.col("passed_records"))
                    .alias("failed_records"), "allowed_values"))


def rules_suggested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules for the bronze tables, from what nearly all rows keep."""
    tables = {"loan_txs": loans.transactions(spark, data_dir),
              "historical_loans": read_table(spark, data_dir,
                                             "historical_loans"),
              "profiles": profiles.profiles(spark, data_dir)}
    parts = [suggest_rules(df, name, ["file_name"])
             for name, df in tables.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---- expected results as plain SQL (DuckDB dialect) over the input tables --

DRIFT_SQL = f"""
WITH t AS (SELECT DISTINCT ON (file_name, id) *, landed_at::DATE AS day
           FROM loan_txs),
v AS ({" UNION ALL ".join(
    f"SELECT day, '{c}' AS column_name, {c} AS value FROM t" for c in WATCHED)}),
d AS (SELECT DISTINCT day FROM t),
g AS (SELECT d.day, column_name, value,
             count(*) FILTER (WHERE v.day = d.day) AS c,
             count(*) FILTER (WHERE v.day < d.day) AS e
      FROM d JOIN v ON v.day <= d.day GROUP BY ALL),
s AS (SELECT *, sum(c) OVER w AS n, sum(e) OVER w AS m, count(*) OVER w AS k
      FROM g WINDOW w AS (PARTITION BY day, column_name)),
p AS (SELECT *, (c + 0.5::DOUBLE) / (n + 0.5 * k) AS p,
             (e + 0.5::DOUBLE) / (m + 0.5 * k) AS q FROM s WHERE m > 0)
SELECT day, column_name, any_value(n)::BIGINT AS n_rows,
       sum((p - q) * ln(p / q)) AS psi
FROM p GROUP BY day, column_name
"""
