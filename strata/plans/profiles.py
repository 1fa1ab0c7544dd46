"""The profile job: landed JSON profiles to silver and two gold counts.

Each landing file holds one JSON object describing a person. The job:

* bronze ``profile_raw``: every landed file once, fields unchanged (batch
  read with an inferred schema, or a stream with the declared schema);
* silver ``profile_prepared``: drop ``residence``, ``website`` and
  ``current_location``, type ``birthdate`` as a date, warn on a missing ssn
  or birth date, drop rows whose blood group is not one of the eight valid
  groups; rule counts go to a metrics table;
* gold ``profile_blood_group`` and ``profile_sex``: counts per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import parse_iso_date, text_to_double
from strata.functions.json_text import (record_schema, valid_json,
                                        with_records)
from strata.operators.anonymity import blurred
from strata.operators.changes import scd2
from strata.operators.quality import (DROP, WARN, Rule, metrics, valid_rows)
from strata.operators.reshape import drop_columns
from strata.session import new_work_dir, read_table
from strata.sources import catalog, landing, small_files
from strata.streaming.ingest import FILES_PER_PART, ingest_files, read_bronze

# The eight valid blood groups (exact text).
BLOOD_GROUPS = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]



def rules() -> list[Rule]:
    """The silver rules (name, predicate, action)."""
    return [
        Rule("ssn_must_not_be_empty", F.col("ssn").isNotNull(), WARN),
        Rule("birthdate_not_empty", F.col("birthdate").isNotNull(), WARN),
        Rule("blood_group_valid", F.col("blood_group").isin(*BLOOD_GROUPS),
             DROP),
    ]


DROPPED = ["residence", "website", "current_location"]
# A landed file is one JSON object, so it is read whole.
JSON_OPTIONS = {"timestampFormat": landing.JSON_TIMESTAMP_FORMAT,
                "multiLine": "true"}
# Type hints for the hinted ingestion.
HINTS = "address STRING, website ARRAY<STRING>, birthdate DATE"
# Files in one landing folder, about.
FOLDER_FILES = 5_000
# A profile file holds about a kilobyte, so a micro-batch takes many.
FILES_PER_BATCH = 200_000


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed profiles, each landing file once."""
    return read_table(spark, data_dir, "profiles").dropDuplicates(["file_name"])


def land_profiles(df: DataFrame, folder: str) -> None:
    """Land one JSON file per profile, named as delivered.

    Subfolders get about ``FOLDER_FILES`` files each.
    """
    landing.land_json_lines(df, folder, "file_name", [], folders=df.count()
                            // FOLDER_FILES + 1).count()


def prepare(raw: DataFrame) -> DataFrame:
    """The silver query, before its rules: drop, then type the birth date."""
    return drop_columns(raw, DROPPED) \
        .withColumn("birthdate", parse_iso_date("birthdate"))


def _land(spark, data_dir, work) -> tuple[DataFrame, str]:
    src = profiles(spark, data_dir)
    folder = f"{work}/landing/profiles"
    land_profiles(src, folder)
    return src, folder


def raw_stream(spark: SparkSession, folder: str, target: str, state: str,
               schema) -> dict:
    """Stream form of the bronze read, with a declared schema."""
    return ingest_files(
        spark, folder, target, state, fmt="json", options=JSON_OPTIONS,
        schema=schema, columns=list(schema.fieldNames()),
        max_files_per_trigger=FILES_PER_BATCH, gather=True)


def raw_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the bronze read, with an inferred schema.

    All files are gathered in a table first, so that Spark never plans a read of
    each of them.
    """
    table = f"{new_work_dir(spark, 'profile_texts')}/files"
    small_files.gather(spark, folder, table, FILES_PER_PART)
    texts = small_files.texts(spark.read.parquet(table)).select(
        "value", F.col("_file").alias("file_name"))
    records = with_records(texts.where(valid_json("value")), "value")
    fields = F.from_json("record", record_schema(records))
    return records.select(fields.alias("_r"), "file_name") \
        .select("_r.*", "file_name").withColumn("landed_at", F.to_timestamp(
            "landed_at", landing.JSON_TIMESTAMP_FORMAT))


def run(spark: SparkSession, data_dir: str) -> dict:
    """One run of the profile job; returns {dataset: (layer, path)}."""
    work = new_work_dir(spark, "profiles")
    src, folder = _land(spark, data_dir, work)
    tables = {}
    raw_path = f"{work}/tables/profile_raw"
    raw_stream(spark, folder, raw_path, f"{work}/state/profile_raw",
               src.schema)
    raw = read_bronze(spark, raw_path, src.columns)
    tables["profile_raw"] = ("bronze", raw_path)

    shaped = prepare(raw).persist()
    metrics(shaped, rules(), "profile_prepared") \
        .write.parquet(f"{work}/tables/profile_quality_metrics")
    prepared_path = f"{work}/tables/profile_prepared"
    valid_rows(shaped, rules()).write.parquet(prepared_path)
    shaped.unpersist()
    tables["profile_prepared"] = ("silver", prepared_path)

    prepared = spark.read.parquet(prepared_path)
    for name, col in (("profile_blood_group", "blood_group"),
                      ("profile_sex", "sex")):
        path = f"{work}/tables/{name}"
        count_by(prepared, col).write.parquet(path)
        tables[name] = ("gold", path)
    tables["_work"] = work
    return tables


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Rows per exact value of ``column`` (NULL is its own group)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def history(states: DataFrame) -> DataFrame:
    """Versions of each person's profile, from files with the same ssn.

    A file is the person's full state from ``landed_at`` on; of several that
    landed at once, the one with the greatest name counts. Files without an ssn
    are left out.
    """
    fields = [c for c in states.columns
              if c not in ("ssn", "file_name", "landed_at")]
    latest = (states.where("ssn is not null").groupBy("ssn", "landed_at")
              .agg(F.max_by(F.struct(*fields), "file_name").alias("s"))
              .select("ssn", "landed_at", "s.*",
                      F.lit("UPSERT").alias("operation")))
    return scd2(latest, ["ssn"], "landed_at", "operation", fields,
                F.lit(False), dedupe=False)


def anonymous(people: DataFrame, k: int = 10) -> DataFrame:
    """Blood groups with ranges of birth date and place that k people share.

    People without a real birth date, or whose location is not a latitude and a
    longitude, are left out.
    """
    def part(i: int, most: int):
        value = text_to_double(F.get("current_location", F.lit(i)))
        # Adding zero turns -0.0 into 0.0.
        return F.when((F.size("current_location") == 2)
                      & value.between(-most, most), value + F.lit(0.0))

    placed = people.select(
        F.unix_date(parse_iso_date("birthdate")).cast("double").alias("born"),
        part(0, 90).alias("lat"), part(1, 180).alias("lon"), "blood_group")
    ends = [f"{c}_{end}" for c in ("born", "lat", "lon")
            for end in ("from", "to")]
    return blurred(placed, ["born", "lat", "lon"], k).select(
        *[F.date_from_unix_date(F.col(c).cast("int")).alias(c)
          if c.startswith("born") else c for c in ends], "blood_group")


# ---- published tables -----------------------------------------------------

def profiles_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze profiles from the stream form; a second drain adds nothing."""
    work = new_work_dir(spark, "profiles_raw")
    src, folder = _land(spark, data_dir, work)
    target, state = f"{work}/bronze", f"{work}/state"
    raw_stream(spark, folder, target, state, src.schema)
    raw_stream(spark, folder, target, state, src.schema)
    return read_bronze(spark, target, src.columns)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows, by their number and hashes."""
    def marks(df: DataFrame):
        row = F.xxhash64(*sorted(df.columns))
        return tuple(df.agg(F.count("*"), F.bit_xor(row), F.sum(
            row.bitwiseAND(F.lit((1 << 31) - 1)))).first())
    return marks(a) == marks(b)


def profiles_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze profiles from the batch form, with the types of the stream form.

    A field that no file fills is inferred as text, so arrays are cast. The job
    fails if the stream form reads other rows from the same files.
    """
    work = new_work_dir(spark, "profiles_batch")
    src, folder = _land(spark, data_dir, work)
    raw = raw_batch(spark, folder)
    target = f"{work}/bronze"
    raw.select(*[(F.col(f.name) if f.name in raw.columns else F.lit(None))
                 .cast(f.dataType).alias(f.name) for f in src.schema]) \
        .write.parquet(target)
    batch = spark.read.parquet(target)
    raw_stream(spark, folder, f"{work}/streamed", f"{work}/state", src.schema)
    if not same_rows(batch, read_bronze(spark, f"{work}/streamed",
                                        src.columns)):
        raise RuntimeError("batch and stream form read different profiles")
    return batch


def profiles_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of every person's profile."""
    path = f"{new_work_dir(spark, 'profiles_history')}/table"
    history(profiles(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def profiles_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profiles for health statistics, each like at least nine others
    by age and place."""
    now = profiles_history(spark, data_dir).where("end_at IS NULL")
    path = f"{new_work_dir(spark, 'profiles_anonymous')}/table"
    anonymous(now).write.parquet(path)
    return spark.read.parquet(path)


def profiles_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver profiles that pass the blood group rule, birth date typed."""
    t = run(spark, data_dir)
    return spark.read.parquet(t["profile_prepared"][1])


def profiles_by_blood_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: prepared profiles per blood group."""
    t = run(spark, data_dir)
    return spark.read.parquet(t["profile_blood_group"][1])


def profiles_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: prepared profiles per sex (NULL is its own group)."""
    t = run(spark, data_dir)
    return spark.read.parquet(t["profile_sex"][1])


def profiles_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass, fail, drop and output counts of the profile rules."""
    t = run(spark, data_dir)
    return spark.read.parquet(f"{t['_work']}/tables/profile_quality_metrics")


def profiles_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case name, website count and location text per profile."""
    p = profiles(spark, data_dir)
    return p.select(
        "file_name",
        F.upper("name").alias("name_upper"),
        F.when(F.col("website").isNull(), F.lit(None))
         .otherwise(F.size("website")).cast("int").alias("n_websites"),
        F.array_join("current_location", ", ").alias("location_text"))


def profiles_ingest_hinted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred-type ingestion with schema hints, drained twice."""
    work = new_work_dir(spark, "profiles_hinted")
    src, folder = _land(spark, data_dir, work)
    target, state = f"{work}/bronze", f"{work}/state"
    for _ in range(2):
        ingest_files(spark, folder, target, state, fmt="json",
                     options=JSON_OPTIONS,
                     hints=HINTS + ", landed_at TIMESTAMP",
                     columns=src.columns,
                     max_files_per_trigger=FILES_PER_BATCH, gather=True)
    return read_bronze(spark, target, src.columns)


def profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full run, tables registered per layer; (dataset, layer, n_rows)."""
    t = run(spark, data_dir)
    names = catalog.create_layers(spark, f"{t['_work']}/catalog")
    report = []
    for name, entry in t.items():
        if name.startswith("_"):
            continue
        layer, path = entry
        catalog.register_table(spark, f"{names[layer]}.{name}", path)
        report.append((name, layer,
                       spark.read.parquet(path).drop("batch_id").count()))
    return spark.createDataFrame(report,
                                 "dataset STRING, layer STRING, n_rows BIGINT")


# ---- expected results as plain SQL (DuckDB dialect) over the input tables --

_PROFILES = "SELECT DISTINCT ON (file_name) * FROM profiles"
_VALID_GROUP = ("COALESCE(blood_group IN ("
                + ", ".join(f"'{g}'" for g in BLOOD_GROUPS) + "), false)")
_SHAPED = f"""
SELECT address, try_strptime(birthdate, '%Y-%m-%d')::DATE AS birthdate,
       blood_group, company, job, mail, name, sex, ssn, username,
       file_name, landed_at
FROM ({_PROFILES}) p
"""

RAW_PROFILES_SQL = _PROFILES

PROFILE_VERSIONS_SQL = f"""
WITH s AS (
    SELECT ssn, landed_at, file_name, ROW(address, birthdate, blood_group,
           company, current_location, job, mail, name, residence, sex, username,
           website) AS state, * EXCLUDE (ssn, landed_at, file_name)
    FROM ({_PROFILES}) p WHERE ssn IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ssn, landed_at
                               ORDER BY file_name DESC) = 1),
v AS (
    SELECT * FROM s
    WINDOW w AS (PARTITION BY ssn ORDER BY landed_at)
    QUALIFY ROW_NUMBER() OVER w = 1
         OR LAG(state) OVER w IS DISTINCT FROM state)
SELECT * EXCLUDE (state, landed_at, file_name), landed_at AS start_at,
       LEAD(landed_at) OVER (PARTITION BY ssn ORDER BY landed_at) AS end_at
FROM v
"""

PREPARED_PROFILES_SQL = f"SELECT * FROM ({_SHAPED}) s WHERE {_VALID_GROUP}"

PROFILES_PER_BLOOD_GROUP_SQL = f"""
SELECT blood_group, COUNT(*)::BIGINT AS count
FROM ({PREPARED_PROFILES_SQL}) p GROUP BY blood_group
"""

PROFILES_PER_SEX_SQL = f"""
SELECT sex, COUNT(*)::BIGINT AS count
FROM ({PREPARED_PROFILES_SQL}) p GROUP BY sex
"""

PROFILE_RULE_METRICS_SQL = " UNION ALL ".join(f"""
SELECT 'profile_prepared' AS dataset, '{name}' AS rule, '{action}' AS action,
       COUNT(*) FILTER (WHERE {pred})::BIGINT AS passed_records,
       COUNT(*) FILTER (WHERE NOT {pred})::BIGINT AS failed_records,
       COUNT(*) FILTER (WHERE NOT {_VALID_GROUP})::BIGINT AS dropped_records,
       COUNT(*) FILTER (WHERE {_VALID_GROUP})::BIGINT AS output_records
FROM ({_SHAPED}) s""" for name, action, pred in [
    ("ssn_must_not_be_empty", "warn", "(ssn IS NOT NULL)"),
    ("birthdate_not_empty", "warn", "(birthdate IS NOT NULL)"),
    ("blood_group_valid", "drop", _VALID_GROUP)])

PROFILE_BASICS_SQL = f"""
SELECT file_name, upper(name) AS name_upper,
       len(website)::INTEGER AS n_websites,
       array_to_string(current_location, ', ') AS location_text
FROM ({_PROFILES}) p
"""

HINTED_PROFILES_SQL = f"""
SELECT address, try_strptime(birthdate, '%Y-%m-%d')::DATE AS birthdate,
       blood_group, company, current_location, job, mail, name, residence,
       sex, ssn, username, website, file_name, landed_at
FROM ({_PROFILES}) p
"""
