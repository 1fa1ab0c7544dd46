"""Provisions: what to set aside for losses on open loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import text_to_double
from strata.plans import loans
from strata.session import new_work_dir


def provisions(history: DataFrame) -> DataFrame:
    """Open loans, their amount and expected loss per accounting treatment.

    The loss rate of a grade and term is what its charged-off loans lost over
    the amount of all its finished loans; where there is none, that of all
    finished loans counts. Loans without a numeric amount are left out.
    """
    status = F.col("loan_status")
    lost = F.coalesce(status == "Charged Off", F.lit(False))
    amount = text_to_double("loan_amnt")
    # Added up by grade and term first; the rest works on these few rows.
    cells = (history.withColumn("amount", amount).where("amount IS NOT NULL")
             .withColumn("finished", F.coalesce(
                 status.isin("Fully Paid", "Charged Off"), F.lit(False)))
             .groupBy("accounting_treatment", "grade", "term", "finished").agg(
                 F.count("*").alias("n"), F.sum("amount").alias("amount"),
                 F.sum(F.when(lost, F.col("amount")
                              - text_to_double("recoveries"))
                       .otherwise(0.0)).alias("loss")))
    done = cells.where("finished")
    rate = F.try_divide(F.sum("loss"), F.sum("amount"))
    by_kind = done.groupBy(F.struct("grade", "term").alias("kind")).agg(
        rate.alias("rate"))
    overall = done.agg(rate.alias("overall"))
    return (cells.where("NOT finished")
            .join(by_kind, F.struct("grade", "term").eqNullSafe(F.col("kind")),
                  "left")
            .withColumn("rate", F.coalesce("rate", overall.scalar()))
            .groupBy("accounting_treatment").agg(
                F.sum("n").alias("n_open"), F.sum("amount").alias("exposure"),
                F.sum(F.col("amount") * F.col("rate")).alias("provision")))


def loans_provisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: provisions for open loans per accounting treatment."""
    path = f"{new_work_dir(spark, 'loans_provisions')}/table"
    provisions(loans.loans_historical(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# Expected result over the input tables (DuckDB dialect).
PROVISIONS_SQL = f"""
WITH l AS (
    SELECT *, TRY_CAST(trim(loan_amnt) AS DOUBLE) AS amount,
           COALESCE(loan_status IN ('Fully Paid', 'Charged Off'), false) AS done,
           CASE WHEN loan_status = 'Charged Off' THEN
               TRY_CAST(trim(loan_amnt) AS DOUBLE)
               - TRY_CAST(trim(recoveries) AS DOUBLE) ELSE 0 END AS loss
    FROM ({loans.HISTORICAL_LOANS_SQL}) h WHERE amount IS NOT NULL),
r AS (SELECT grade, term, sum(loss) / nullif(sum(amount), 0) AS rate
      FROM l WHERE done GROUP BY ALL)
SELECT accounting_treatment, COUNT(*)::BIGINT AS n_open,
       sum(amount) AS exposure,
       sum(amount * COALESCE(rate, (SELECT sum(loss) / nullif(sum(amount), 0)
                                    FROM l WHERE done))) AS provision
FROM l LEFT JOIN r ON l.grade IS NOT DISTINCT FROM r.grade
                  AND l.term IS NOT DISTINCT FROM r.term
WHERE NOT done GROUP BY accounting_treatment
"""
