"""Vehicle and localised vehicle-type tables: joins, key audits, inserts.

``vehicles`` (id, vehicle_type_id, vin) reference ``vehicle_types`` (id,
culture_code, description, model_body), which holds one row per type and
locale; its declared key is (id, culture_code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.operators.quality import key_violations, orphans
from strata.operators.reshape import pivot_multi
from strata.session import new_work_dir, read_table
from strata.sources import catalog

def with_types(vehicles: DataFrame, types: DataFrame) -> DataFrame:
    """Each vehicle with every localised row of its type (left join)."""
    t = types.select(F.col("id").alias("_type_id"), "culture_code",
                     "description", "model_body")
    return lookup_join(vehicles, t,
                       F.col("vehicle_type_id") == F.col("_type_id"),
                       how="left").drop("_type_id")


def vehicles_with_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle with every localised row of its type (left join)."""
    return with_types(read_table(spark, data_dir, "vehicles"),
                      read_table(spark, data_dir, "vehicle_types")) \
        .select("id", "vehicle_type_id", "vin", "culture_code",
                "description", "model_body")


def vehicle_type_key_audit(spark: SparkSession, data_dir: str,
                           keys=("id", "culture_code")) -> DataFrame:
    """NULL and repeated (id, culture_code) values of the vehicle types."""
    return key_violations(read_table(spark, data_dir, "vehicle_types"),
                          list(keys)).select(*keys, "n_rows", "reason")


def vehicle_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose type id matches no vehicle type."""
    return orphans(read_table(spark, data_dir, "vehicles"),
                   read_table(spark, data_dir, "vehicle_types"),
                   "vehicle_type_id", "id").select("id", "vehicle_type_id",
                                                   "vin")


def vehicle_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vehicle with its type's description and model per locale.

    The left join keeps vehicles without a type; a pivot over every locale
    present (Spark collects the distinct locales first, a list bounded by
    ``spark.sql.pivotMaxValues``) gives ``<locale>_description_translated``
    and ``<locale>_model_body_translated``. When a type has two rows for a
    locale, each column takes its text from the first of them, by description,
    that has one; so the result is deterministic and may mix the two rows.
    """
    joined = with_types(read_table(spark, data_dir, "vehicles"),
                        read_table(spark, data_dir, "vehicle_types"))
    joined = joined.withColumn("_rank", F.struct(
        F.col("description").isNull(), "description", "model_body"))
    return pivot_multi(joined, ["id", "vin"], "culture_code",
                       ["description", "model_body"], order="_rank")


def vehicles_insert_by_columns(spark: SparkSession, data_dir: str
                               ) -> DataFrame:
    """Typed table filled by two inserts that name their columns."""
    vehicles = read_table(spark, data_dir, "vehicles")
    work = new_work_dir(spark, "vehicles_insert")
    name = f"vehicles_typed_{work.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE TABLE {name} (id BIGINT NOT NULL, vin STRING, "
              f"vehicle_type STRING) USING parquet "
              f"LOCATION '{work}/table'")
    rows = vehicles.select("vin", "id", "vehicle_type_id")
    catalog.insert_by_columns(spark, name, ["vin", "id", "vehicle_type"],
                              rows.filter(F.col("id") % 2 == 0))
    catalog.insert_by_columns(spark, name, ["vin", "id", "vehicle_type"],
                              rows.filter(F.col("id") % 2 != 0))
    return spark.table(name).select("id", "vin", "vehicle_type")


# ---- expected results as plain SQL (DuckDB dialect) over the input tables --

VEHICLES_WITH_TYPES_SQL = """
SELECT v.id, v.vehicle_type_id, v.vin, t.culture_code, t.description,
       t.model_body
FROM vehicles v LEFT JOIN vehicle_types t ON v.vehicle_type_id = t.id
"""

TYPE_KEY_AUDIT_SQL = """
SELECT id, culture_code, COUNT(*)::BIGINT AS n_rows,
       CASE WHEN id IS NULL OR culture_code IS NULL THEN 'null'
            ELSE 'repeated' END AS reason
FROM vehicle_types GROUP BY id, culture_code
HAVING id IS NULL OR culture_code IS NULL OR COUNT(*) > 1
"""

VEHICLE_ORPHANS_SQL = """
SELECT id, vehicle_type_id, vin FROM vehicles
WHERE vehicle_type_id IS NOT NULL
  AND vehicle_type_id NOT IN (SELECT id FROM vehicle_types
                              WHERE id IS NOT NULL)
"""

VEHICLES_TYPED_SQL = """
SELECT id, vin, CAST(vehicle_type_id AS VARCHAR) AS vehicle_type
FROM vehicles
"""
