"""Lineage and data-quality reports read from a job event log.

The log has one row per event: ``id``, ``timestamp``, ``event_type``,
``level``, ``message`` and ``details``, a JSON text holding one top-level
member named like the event kind:

* ``flow_definition``: ``output_dataset``, ``input_datasets``,
  ``flow_type``, ``schema`` (array of name/data_type), ``explain_text``;
* ``flow_progress``: ``status``, optional ``metrics.num_output_rows`` and
  optional ``data_quality`` (``dropped_records`` and ``expectations``, an
  array of name, dataset, passed_records, failed_records);
* ``user_action``: ``action``, ``user_name``.

``details`` is parsed once with ``from_json`` and a declared schema (not
re-parsed per path); invalid JSON parses to NULL and yields nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.json_text import valid_json
from strata.session import (ensure_checkpoint_dir, new_work_dir,
                            read_table)

EXPECTATION = ("STRUCT<name: STRING, dataset: STRING, "
               "passed_records: BIGINT, failed_records: BIGINT>")
DETAILS_SCHEMA = (
    "flow_definition STRUCT<output_dataset: STRING, "
    "input_datasets: ARRAY<STRING>, flow_type: STRING, "
    "schema: ARRAY<STRUCT<name: STRING, data_type: STRING>>, "
    "explain_text: STRING>, "
    "flow_progress STRUCT<status: STRING, "
    "metrics: STRUCT<num_output_rows: BIGINT>, "
    f"data_quality: STRUCT<dropped_records: BIGINT, "
    f"expectations: ARRAY<{EXPECTATION}>>>, "
    "user_action STRUCT<action: STRING, user_name: STRING>"
)

# Number of events in the recent-events report.
RECENT_EVENTS = 100
# Share of failed records, in percent, above which a rule's day is bad.
ALERT_PERCENT = 10


def parsed(events: DataFrame) -> DataFrame:
    """Events with ``d`` = details parsed once, if they are valid JSON.

    A member of another type than expected is NULL; the rest of its event
    stays.
    """
    d = F.from_json("details", DETAILS_SCHEMA)
    return events.where(valid_json("details")) \
        .withColumn("d", d).where(F.col("d").isNotNull())


def lineage(events: DataFrame) -> DataFrame:
    """One row per event whose details hold a flow definition."""
    p = parsed(events).filter(F.col("d.flow_definition").isNotNull())
    return p.select(
        "id", "timestamp",
        F.col("d.flow_definition.output_dataset").alias("output_dataset"),
        F.col("d.flow_definition.input_datasets").alias("input_datasets"),
        F.col("d.flow_definition.flow_type").alias("flow_type"),
        F.col("d.flow_definition.schema").alias("schema"),
        F.get_json_object("details", "$.flow_definition")
         .alias("flow_definition"))


def with_metrics(events: DataFrame) -> DataFrame:
    """Progress events that carry metrics."""
    return parsed(events).filter(F.col("d.flow_progress.metrics").isNotNull())


def quality(events: DataFrame) -> DataFrame:
    """One row per expectation reported by a progress event with metrics."""
    p = with_metrics(events).select(
        "id", "timestamp",
        F.explode("d.flow_progress.data_quality.expectations").alias("e"))
    return p.select("id", "timestamp", F.col("e.dataset").alias("dataset"),
                    F.col("e.name").alias("name"),
                    F.col("e.failed_records").alias("failed_records"),
                    F.col("e.passed_records").alias("passed_records"))


def flow_metrics(events: DataFrame) -> DataFrame:
    """Output rows, dropped records and rule count per progress event."""
    p = with_metrics(events)
    dq = F.col("d.flow_progress.data_quality")
    return p.select(
        "id", "timestamp",
        F.col("d.flow_progress.metrics.num_output_rows")
         .alias("num_output_rows"),
        dq.dropped_records.alias("dropped_records"),
        F.when(dq.expectations.isNull(), F.lit(0))
         .otherwise(F.size(dq.expectations)).cast("int")
         .alias("n_expectations"))


def recent(events: DataFrame, k: int = RECENT_EVENTS) -> DataFrame:
    """The ``k`` newest events, ties by smaller id, numbered from 1.

    ``orderBy(...).limit(k)`` plans as a top-k (each partition keeps its k
    best, then one merge of k x partitions rows); the numbering window runs
    over those k rows only.
    """
    top = events.select("id", "timestamp", "event_type", "message") \
        .orderBy(F.col("timestamp").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("timestamp").desc(), F.col("id").asc())
    return top.withColumn("position", F.row_number().over(w).cast("int")) \
        .select("position", "id", "timestamp", "event_type", "message")


def daily_quality(events: DataFrame) -> DataFrame:
    """Passed and failed records per UTC day, dataset and rule."""
    q = quality(events)
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000))
        .cast("int"))
    return q.groupBy(utc_day.alias("day"), "dataset", "name").agg(
        F.sum("passed_records").alias("passed_records"),
        F.sum("failed_records").alias("failed_records"),
        F.count_distinct("id").alias("n_events"))


def alerts(daily: DataFrame, percent: int = ALERT_PERCENT) -> DataFrame:
    """Spells of bad days per dataset and rule, from ``daily_quality`` rows.

    A day is bad when more than ``percent`` of its records failed. Days without
    a report do not count. ``resolved_on`` is the next reported day after the
    spell, NULL while it lasts.
    """
    passed, failed = (F.coalesce(c, F.lit(0)).alias(c)
                      for c in ("passed_records", "failed_records"))
    # One row per rule and day, so a window over a rule stays small.
    by_day = Window.partitionBy("dataset", "name").orderBy("day")
    wide = "decimal(38,0)"
    bad = (F.col("failed_records").cast(wide) * 100
           > (F.col("passed_records").cast(wide)
              + F.col("failed_records").cast(wide)) * percent)
    days = (daily.select("day", "dataset", "name", passed, failed)
            .withColumn("bad", bad)
            .withColumn("next_day", F.lead("day").over(by_day))
            .withColumn("good_before", F.sum((~F.col("bad")).cast("int"))
                        .over(by_day)))
    return days.where("bad").groupBy("dataset", "name", "good_before").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count("*").alias("n_days"),
        F.sum("passed_records").alias("passed_records"),
        F.sum("failed_records").alias("failed_records"),
        F.max_by("next_day", "day").alias("resolved_on")).drop("good_before")


def direct_inputs(events: DataFrame) -> DataFrame:
    """``(dataset, upstream)`` for each input of a current definition.

    A dataset's latest definition counts, of equally late ones that with the
    smallest event id.
    """
    order = F.struct(-F.unix_micros("timestamp"), "id")
    return (lineage(events).where("output_dataset is not null")
            .groupBy(F.col("output_dataset").alias("dataset"))
            .agg(F.min_by("input_datasets", order).alias("inputs"))
            .select("dataset", F.explode("inputs").alias("upstream"))
            .where("upstream is not null").distinct())


def upstream(inputs: DataFrame) -> DataFrame:
    """All that each dataset depends on, with the fewest steps between them.

    Follows ``inputs(dataset, upstream)`` one step further each time, from the
    pairs found last, until a step finds none that is new; circles end there.
    """
    ensure_checkpoint_dir(inputs.sparkSession)
    inputs = inputs.checkpoint()
    found = newest = inputs.withColumn("distance", F.lit(1))
    while not newest.isEmpty():
        further = (newest.select("dataset", F.col("upstream").alias("via"),
                                 "distance")
                   .join(inputs.withColumnRenamed("dataset", "via"), "via")
                   .select("dataset", "upstream",
                           (F.col("distance") + 1).alias("distance"))
                   .distinct())
        newest = further.join(found, ["dataset", "upstream"],
                              "left_anti").checkpoint()
        found = found.unionByName(newest)
    return found


# ---- writing events -----------------------------------------------------

def to_events(run_id: str, metrics: DataFrame, flows: DataFrame,
              at=None) -> DataFrame:
    """Event-log rows for one job run.

    ``flows`` has one row per written dataset: ``dataset``,
    ``input_datasets`` (array), ``flow_type``, ``schema`` (array of
    name/data_type) and ``num_output_rows``. ``metrics`` has the rule rows
    of ``strata.operators.quality.metrics``. Each flow gives a definition
    event and a progress event; the progress event carries the dataset's
    rules under ``data_quality`` when it has any. Rules are grouped per
    dataset with ``collect_list`` - a handful per dataset by construction.
    """
    ts = F.current_timestamp() if at is None else F.lit(at)
    per_ds = metrics.groupBy("dataset").agg(
        F.max("dropped_records").alias("dropped_records"),
        F.collect_list(F.struct(
            F.col("rule").alias("name"), "dataset", "passed_records",
            "failed_records")).alias("expectations"))
    f = flows.join(per_ds, "dataset", "left")
    definition = f.select(
        F.concat_ws("-", F.lit(run_id), "dataset", F.lit("def")).alias("id"),
        ts.alias("timestamp"), F.lit("flow_definition").alias("event_type"),
        F.lit("INFO").alias("level"),
        F.concat(F.lit("Flow '"), "dataset", F.lit("' is defined."))
         .alias("message"),
        F.to_json(F.struct(F.struct(
            F.col("dataset").alias("output_dataset"), "input_datasets",
            "flow_type", "schema", F.lit("").alias("explain_text"))
            .alias("flow_definition"))).alias("details"))
    dq = F.when(F.col("expectations").isNotNull(), F.struct(
        "dropped_records", "expectations"))
    progress = f.select(
        F.concat_ws("-", F.lit(run_id), "dataset", F.lit("progress"))
         .alias("id"),
        ts.alias("timestamp"), F.lit("flow_progress").alias("event_type"),
        F.lit("INFO").alias("level"),
        F.concat(F.lit("Flow '"), "dataset", F.lit("' has COMPLETED."))
         .alias("message"),
        F.to_json(F.struct(F.struct(
            F.lit("COMPLETED").alias("status"),
            F.struct("num_output_rows").alias("metrics"),
            dq.alias("data_quality")).alias("flow_progress")))
         .alias("details"))
    return definition.unionByName(progress)


def schema_of(df: DataFrame) -> list[tuple[str, str]]:
    """The (name, type) pairs of a frame, as event logs record them."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def record_loan_run(spark: SparkSession, run,
                    counts: dict[str, int] | None = None) -> DataFrame:
    """Append the events of one loan job run to its event log; return them.

    ``counts`` gives the written tables' row counts when the caller already
    has them; otherwise each table is counted here.
    """
    from strata.plans import loans
    inputs = {
        "raw_txs": [], "raw_historical_loans": [],
        "ref_accounting_treatment": [],
        "cleaned_new_txs": ["raw_txs", "ref_accounting_treatment"],
        "quarantine_bad_txs": ["raw_txs", "ref_accounting_treatment"],
        "historical_txs": ["raw_historical_loans",
                           "ref_accounting_treatment"],
        "total_loan_balances": ["historical_txs", "cleaned_new_txs"],
        "new_loan_balances_by_cost_center": ["cleaned_new_txs"],
        "new_loan_balances_by_country": ["cleaned_new_txs"],
    }
    flows = []
    for name, (_, path) in run.tables.items():
        t = spark.read.parquet(path).drop("batch_id")
        n = counts[name] if counts and name in counts else t.count()
        flows.append((name, inputs.get(name, []),
                      "APPEND" if name.startswith(("raw", "cleaned",
                                                   "quarantine")) else
                      "COMPLETE", schema_of(t), n))
    flow_df = spark.createDataFrame(
        flows, "dataset STRING, input_datasets ARRAY<STRING>, "
               "flow_type STRING, "
               "schema ARRAY<STRUCT<name: STRING, data_type: STRING>>, "
               "num_output_rows BIGINT")
    m = loans.run_metrics(spark, run)
    events = to_events(run.work.rsplit("/", 1)[-1], m, flow_df)
    events.write.mode("append").parquet(f"{run.work}/event_log")
    return spark.read.parquet(f"{run.work}/event_log")


# ---- published tables ---------------------------------------------------

def _events(spark, data_dir):
    return read_table(spark, data_dir, "run_events")


def log_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage rows: output and input datasets, flow type and schema per flow
    definition event."""
    return lineage(_events(spark, data_dir))


def log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rule result reported by progress events that carry metrics."""
    return quality(_events(spark, data_dir)).drop("timestamp")


def log_flow_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output rows, dropped records and rule count per progress event with
    metrics."""
    return flow_metrics(_events(spark, data_dir))


def log_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest events of the log, numbered from 1."""
    return recent(_events(spark, data_dir))


def quality_dashboard_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed records per UTC day, dataset and rule."""
    return daily_quality(_events(spark, data_dir))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of days on which a rule failed too often, and when they ended."""
    return alerts(daily_quality(_events(spark, data_dir)))


def lineage_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dataset that a dataset depends on, directly or through others."""
    return upstream(direct_inputs(_events(spark, data_dir)))


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dashboard table from text rule-metric rows, replacing the
    table and its schema."""
    from strata.functions import parse_iso_instant, text_to_bigint
    from strata.sources.catalog import save_table
    rows = read_table(spark, data_dir, "rule_history")
    typed = rows.select(
        "id", "dataset", "name",
        F.col("passed_records").cast("bigint").alias("passed_records"),
        text_to_bigint("failed_records").alias("failed_records"),
        "status_update",
        F.col("dropped_records").cast("bigint").alias("dropped_records"),
        F.col("output_records").cast("bigint").alias("output_records"),
        parse_iso_instant("timestamp").alias("timestamp"))
    from strata.session import work_root
    from strata.sources.catalog import create_layers
    path = f"{new_work_dir(spark, 'quality_history')}/table"
    gold = create_layers(spark, f"{work_root(spark)}/catalog",
                         layers=("gold",))["gold"]
    save_table(typed, f"{gold}.quality_history", path, mode="overwrite")
    return spark.read.parquet(path)


def log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loan job and return the event rows it appended to its log."""
    from strata.plans import loans
    r = loans.run(spark, data_dir, "gold")
    return record_loan_run(spark, r)


# ---- expected results as plain SQL (DuckDB dialect) over the input tables --

_VALID_EVENTS = "SELECT * FROM run_events WHERE json_valid(details)"

LINEAGE_SQL = f"""
SELECT id, timestamp,
  json_extract_string(details, '$.flow_definition.output_dataset')
    AS output_dataset,
  CAST(json_extract(details, '$.flow_definition.input_datasets')
       AS VARCHAR[]) AS input_datasets,
  json_extract_string(details, '$.flow_definition.flow_type') AS flow_type,
  CAST(json_extract(details, '$.flow_definition.schema')
       AS STRUCT(name VARCHAR, data_type VARCHAR)[]) AS schema,
  json_extract(details, '$.flow_definition')::VARCHAR AS flow_definition
FROM ({_VALID_EVENTS}) e
WHERE json_type(details, '$.flow_definition') IS NOT NULL
  AND json_type(details, '$.flow_definition') <> 'NULL'
"""

_WITH_METRICS = f"""
SELECT * FROM ({_VALID_EVENTS}) e
WHERE json_type(details, '$.flow_progress.metrics') IS NOT NULL
  AND json_type(details, '$.flow_progress.metrics') <> 'NULL'
"""

_EXPECTATIONS = f"""
SELECT id, timestamp, unnest(CAST(json_extract(details,
    '$.flow_progress.data_quality.expectations') AS STRUCT(
    name VARCHAR, dataset VARCHAR, passed_records BIGINT,
    failed_records BIGINT)[])) AS e
FROM ({_WITH_METRICS}) m
"""

RULE_RESULTS_SQL = f"""
SELECT id, e.dataset AS dataset, e.name AS name,
       e.failed_records AS failed_records, e.passed_records AS passed_records
FROM ({_EXPECTATIONS}) x
"""

FLOW_METRICS_SQL = f"""
SELECT id, timestamp,
  CAST(json_extract(details, '$.flow_progress.metrics.num_output_rows')
       AS BIGINT) AS num_output_rows,
  CAST(json_extract(details, '$.flow_progress.data_quality.dropped_records')
       AS BIGINT) AS dropped_records,
  COALESCE(json_array_length(details,
      '$.flow_progress.data_quality.expectations'), 0)::INTEGER
    AS n_expectations
FROM ({_WITH_METRICS}) m
"""

RECENT_EVENTS_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY timestamp DESC, id)::INTEGER AS position,
       id, timestamp, event_type, message
FROM run_events ORDER BY timestamp DESC, id LIMIT {RECENT_EVENTS}
"""

DAILY_RULE_TOTALS_SQL = f"""
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day,
       e.dataset AS dataset, e.name AS name,
       SUM(e.passed_records)::BIGINT AS passed_records,
       SUM(e.failed_records)::BIGINT AS failed_records,
       COUNT(DISTINCT id)::BIGINT AS n_events
FROM ({_EXPECTATIONS}) x GROUP BY ALL
"""

TYPED_RULE_HISTORY_SQL = """
SELECT id, dataset, name, passed_records::BIGINT AS passed_records,
  CASE WHEN regexp_full_match(trim(failed_records), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(failed_records) AS BIGINT) END AS failed_records,
  status_update, dropped_records::BIGINT AS dropped_records,
  output_records::BIGINT AS output_records,
  TRY_CAST(timestamp AS TIMESTAMPTZ) AS timestamp
FROM rule_history
"""

RULE_ALERTS_SQL = f"""
WITH d AS (SELECT day, dataset, name,
                  COALESCE(passed_records, 0) AS p, COALESCE(failed_records, 0) AS f
           FROM ({DAILY_RULE_TOTALS_SQL}) t),
g AS (SELECT *, f::HUGEINT * 100 > (p::HUGEINT + f) * {ALERT_PERCENT} AS bad,
             LEAD(day) OVER w AS next_day,
             ROW_NUMBER() OVER w AS pos
      FROM d WINDOW w AS (PARTITION BY dataset, name ORDER BY day)),
r AS (SELECT *, pos - ROW_NUMBER() OVER (PARTITION BY dataset, name
                                         ORDER BY day) AS run
      FROM g WHERE bad)
SELECT dataset, name, MIN(day) AS first_day, MAX(day) AS last_day,
       COUNT(*)::BIGINT AS n_days, SUM(p)::BIGINT AS passed_records,
       SUM(f)::BIGINT AS failed_records,
       CASE WHEN COUNT(next_day) = COUNT(*) THEN MAX(next_day) END
         AS resolved_on
FROM r GROUP BY dataset, name, run
"""

# Walks of any length up to the number of links; the shortest one counts.
UPSTREAM_DATASETS_SQL = f"""
WITH RECURSIVE defs AS (
    SELECT output_dataset AS dataset, input_datasets,
           ROW_NUMBER() OVER (PARTITION BY output_dataset
                              ORDER BY timestamp DESC, id) AS r
    FROM ({LINEAGE_SQL}) l WHERE output_dataset IS NOT NULL),
links AS (
    SELECT DISTINCT dataset, upstream
    FROM (SELECT dataset, unnest(input_datasets) AS upstream
          FROM defs WHERE r = 1) u
    WHERE upstream IS NOT NULL),
walks AS (
    SELECT dataset, upstream, 1 AS distance FROM links
    UNION
    SELECT w.dataset, l.upstream, w.distance + 1
    FROM walks w JOIN links l ON w.upstream = l.dataset
    WHERE w.distance < (SELECT COUNT(*) FROM links))
SELECT dataset, upstream, MIN(distance)::INTEGER AS distance
FROM walks GROUP BY dataset, upstream
"""
