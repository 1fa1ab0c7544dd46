"""Catalog tables: layer schemas, guarded creation, inserts and properties.

Tables are Parquet tables in the session catalog, stored at explicit
locations so that every job can also read them by path. Bronze, silver and
gold layers are catalog schemas (databases).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")


def create_layers(spark: SparkSession, root: str, prefix: str = "",
                  layers=LAYERS) -> dict[str, str]:
    """Create one schema per layer, located under ``root``; returns names."""
    names = {}
    for layer in layers:
        name = f"{prefix}{layer}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} "
                  f"LOCATION '{root}/{layer}'")
        names[layer] = name
    return names


def save_table(df: DataFrame, name: str, path: str, mode: str = "overwrite",
               partition_by: list[str] | None = None,
               comment: str | None = None) -> None:
    """Store a result as a named Parquet table at ``path``.

    ``mode="overwrite"`` replaces the data *and* the schema of an existing
    table; ``partition_by`` writes one folder per value.
    """
    w = df.write.mode(mode).format("parquet").option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)
    if comment:
        df.sparkSession.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ('comment' = "
            f"'{comment.replace(chr(39), chr(39) * 2)}')")


def materialize(df: DataFrame, name: str, path: str | None = None,
                partition_by: list[str] | None = None, schema=None,
                conf: dict | None = None, temporary: bool = False,
                comment: str | None = None) -> DataFrame:
    """Store a query result as a table, with the usual table options.

    ``schema`` (a ``StructType``) reorders and casts columns to the declared
    schema before writing; ``conf`` holds Spark settings applied only while
    this table is written, then restored; ``temporary`` registers a
    session-scoped view instead of storing data. Returns the stored table.
    """
    spark = df.sparkSession
    if schema is not None:
        df = df.to(schema)
    if temporary:
        df.createOrReplaceTempView(name)
        return spark.table(name)
    saved = {k: spark.conf.get(k, None) for k in (conf or {})}
    try:
        for k, v in (conf or {}).items():
            spark.conf.set(k, str(v))
        save_table(df, name, path or f"{name.replace('.', '/')}",
                   partition_by=partition_by, comment=comment)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    return spark.table(name)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Name an existing Parquet folder in the catalog (replacing the name).

    ``key=value`` partition folders are discovered and registered.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    if spark.sql(f"DESCRIBE TABLE {name}").filter(
            "col_name = '# Partition Information'").count():
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def create_if_absent(spark: SparkSession, name: str, query: DataFrame,
                     path: str) -> bool:
    """``CREATE TABLE IF NOT EXISTS ... AS SELECT``; True if it was created.

    When the table exists its rows are left exactly as they are, whatever
    the query now returns.
    """
    view = f"_src_{abs(hash((name, path))) % 10**8}"
    query.createOrReplaceTempView(view)
    existed = spark.catalog.tableExists(name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet "
              f"LOCATION '{path}' AS SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    return not existed


def insert_by_columns(spark: SparkSession, table: str, columns: list[str],
                      rows: DataFrame) -> None:
    """``INSERT INTO table (columns) SELECT ...``: bind by the column list.

    Values are matched to the named columns in order and converted to each
    column's declared type with store assignment rules (so an integer goes
    into a text column as its decimal text).
    """
    view = f"_ins_{abs(hash((table, tuple(columns)))) % 10**8}"
    rows.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"INSERT INTO {table} ({cols}) SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def table_properties(spark: SparkSession, table: str) -> DataFrame:
    """The table's properties as rows of (key, value)."""
    return spark.sql(f"SHOW TBLPROPERTIES {table}")


def set_properties(spark: SparkSession, table: str, props: dict) -> None:
    """Add or replace table properties."""
    pairs = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({pairs})")
