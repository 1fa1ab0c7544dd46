"""User dimension jobs over the ``user_changes`` change feed.

The feed carries ``change_id`` (identity in arrival order), ``user_id``
(key), ``name`` and ``city`` (payload), ``operation`` (INSERT, UPDATE,
DELETE, or a keyless TRUNCATE) and ``sequence_num`` (order per key).
Every job below takes ``(spark, data_dir)``; ``data_dir`` holds the input
tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import changes as cdc
from strata.operators.known import known_at
from strata.operators.layout import write_partitioned
from strata.operators.quality import key_violations
from strata.session import new_work_dir, read_table
from strata.streaming.changes import (apply_changes_stream, land_feed,
                                      read_dimension)

KEYS = ["user_id"]
PAYLOAD = ["name", "city"]


def is_delete():
    """TRUE for delete changes (operation exactly DELETE)."""
    return F.col("operation") == "DELETE"


def is_truncate():
    """TRUE for the keyless TRUNCATE change."""
    return F.col("operation") == "TRUNCATE"


# Changes in one landed file of the feed, about.
FEED_FILE_ROWS = 1_000_000

# Point in time used by the as-of report (a sequence_num value).
AS_OF_SEQUENCE = 171192960000000000


def _changes(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "user_changes")


def _stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = f"{new_work_dir(spark, job)}/table"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def history(changes: DataFrame, sequence: str = "sequence_num",
            untracked=(), dedupe: bool = True) -> DataFrame:
    """Type 2 history of users: one row per version."""
    return cdc.scd2(changes, KEYS, sequence, "operation", PAYLOAD, is_delete(),
                    untracked=list(untracked), ignore_when=is_truncate(),
                    dedupe=dedupe)


def current(changes: DataFrame, truncate: bool = False) -> DataFrame:
    """Type 1 state of users: the latest change per user, deletes removed."""
    return cdc.scd1(changes, KEYS, "sequence_num", "operation", PAYLOAD,
                    is_delete(), ignore_when=is_truncate(),
                    truncate_when=is_truncate() if truncate else None)


def users_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the type 2 user history (versions by sequence)."""
    out = history(_changes(spark, data_dir)).select(
        *KEYS, *PAYLOAD, "start_at", "end_at")
    return _stored(spark, out, "users_scd2")


def users_scd2_untracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history where a city change updates the version in place."""
    return history(_changes(spark, data_dir), untracked=["city"]).select(
        *KEYS, *PAYLOAD, "start_at", "end_at")


def users_scd2_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history sequenced by the arrival identity ``change_id``.

    ``change_id`` is unique, so nothing collapses: a re-delivered change is
    a change of its own where it arrives.
    """
    return history(_changes(spark, data_dir), sequence="change_id",
                   dedupe=False).select(*KEYS, *PAYLOAD, "start_at", "end_at")


def users_history_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 history as JSON files, one object per user, read back.

    Sequence numbers are text: many JSON readers round large integers.
    """
    version = F.struct("start_at", "name", "city", "end_at")
    users = (history(_changes(spark, data_dir)).groupBy("user_id")
             .agg(F.sort_array(F.collect_list(version)).alias("v"))
             .select("user_id", F.col("v.name").alias("names"),
                     F.col("v.city").alias("cities"),
                     F.col("v.start_at").cast("array<string>").alias("starts"),
                     F.col("v.end_at").cast("array<string>").alias("ends")))
    path = f"{new_work_dir(spark, 'users_history_json')}/users"
    users.write.option("ignoreNullFields", "false").json(path)
    return spark.read.schema(users.schema).json(path)


def users_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the type 1 current state of users."""
    return _stored(spark, current(_changes(spark, data_dir)), "users_scd1")


def users_scd1_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 state where a keyless TRUNCATE clears all earlier changes."""
    return current(_changes(spark, data_dir), truncate=True)


def users_as_of(spark: SparkSession, data_dir: str,
                at: int = AS_OF_SEQUENCE) -> DataFrame:
    """Every user's version live at sequence ``at``, from the history."""
    return cdc.as_of(history(_changes(spark, data_dir)), KEYS, at, PAYLOAD)


def users_current_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: current users per exact city text (NULL is its own group)."""
    return current(_changes(spark, data_dir)).groupBy("city") \
        .agg(F.count(F.lit(1)).alias("n_users"))


def user_changes_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, repeated and conflicting (user_id, sequence_num) key values."""
    return key_violations(_changes(spark, data_dir),
                          ["user_id", "sequence_num"],
                          distinct_of=["operation", "name", "city"]) \
        .select("user_id", "sequence_num", "n_rows", "n_changes", "reason")


def daily_changes(changes: DataFrame) -> DataFrame:
    """What each UTC day changed in the set of current users, net.

    A user's state is that of the change with the highest sequence (then
    ``change_id``) landed so far. Late changes that no longer matter, repeated
    deliveries and changes undone within the day give no row.
    """
    day = F.date_from_unix_date(F.floor(
        F.unix_micros("landed_at") / F.lit(86_400_000_000)).cast("int"))
    # One row for each user and day, so a window over a user stays small.
    best = (changes.where(~F.coalesce(is_truncate(), F.lit(False))
                          & F.col("user_id").isNotNull())
            .groupBy("user_id", day.alias("day"))
            .agg(F.max(F.struct("sequence_num", "change_id", "operation",
                                *PAYLOAD)).alias("best")))
    by_day = Window.partitionBy("user_id").orderBy("day")

    def state(last: int):
        top = F.max("best").over(by_day.rowsBetween(
            Window.unboundedPreceding, last))
        gone = top.isNull() | F.coalesce(top["operation"] == "DELETE",
                                         F.lit(False))
        return F.when(~gone, F.struct(top["name"].alias("name"),
                                      top["city"].alias("city")))

    return (best.withColumns({"now": state(0), "was": state(-1)})
            .where(~F.col("now").eqNullSafe(F.col("was")))
            .select("day", "user_id", F.when(F.col("was").isNull(), "insert")
                    .when(F.col("now").isNull(), "delete").otherwise("update")
                    .alias("action"), "now.name", "now.city"))


def users_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's inserts, updates and deletes of users, one folder a day."""
    rows = daily_changes(_changes(spark, data_dir))
    path = f"{new_work_dir(spark, 'users_daily_changes')}/table"
    write_partitioned(rows, path, "day")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def with_known_user(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Events with what was known about their user when they happened.

    ``events`` has ``event_id, event_type, user_id, at``. A change that landed
    later never affects an event.
    """
    rows = known_at(events, changes.where(~F.coalesce(is_truncate(),
                                                      F.lit(False))),
                    "user_id", "at", "landed_at", ["sequence_num", "change_id"],
                    ["operation", *PAYLOAD])
    known = F.col("known").isNotNull() & ~F.coalesce(
        F.col("known.operation") == "DELETE", F.lit(False))
    return rows.select("event_id", "event_type", "user_id",
                       known.alias("known"),
                       *[F.when(known, F.col(f"known.{c}")).alias(c)
                         for c in PAYLOAD])


def _stream(spark: SparkSession, data_dir: str, scd_type: int,
            batches: int = 4) -> tuple[str, str]:
    """Feed all changes through the stream, in about ``batches`` micro-batches
    of files of a bounded size."""
    changes = _changes(spark, data_dir)
    files_per_batch = changes.count() // (batches * FEED_FILE_ROWS) + 1
    work = new_work_dir(spark, f"users_scd{scd_type}_stream")
    feed, target = f"{work}/feed", f"{work}/dimension"
    land_feed(changes, feed, "change_id", batches * files_per_batch)
    apply_changes_stream(spark, feed, changes.schema, target, f"{work}/state",
                         KEYS, "sequence_num", "operation", PAYLOAD,
                         is_delete(), ignore_when=is_truncate(),
                         scd_type=scd_type, files_per_batch=files_per_batch)
    return work, target


def users_scd2_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history kept current from the feed read as a stream."""
    _, target = _stream(spark, data_dir, 2)
    return read_dimension(spark, target, KEYS, PAYLOAD, 2)


def users_scd1_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 state kept current by upserts and deletes from the stream."""
    _, target = _stream(spark, data_dir, 1)
    return read_dimension(spark, target, KEYS, PAYLOAD, 1)


# ---- expected results as plain SQL (DuckDB dialect) over the input tables --
# Straightforward whole-key window formulations, used by the tests to check
# the distributed plans above.

_UNIQUE_CHANGES = """
    SELECT DISTINCT user_id, sequence_num, operation, name, city,
           COALESCE(operation = 'DELETE', false) AS del
    FROM user_changes
    WHERE operation IS DISTINCT FROM 'TRUNCATE' AND user_id IS NOT NULL
"""


def _history_sql(seq: str, source: str, tracked: str) -> str:
    changed = " OR ".join(
        f"LAG({c}) OVER w IS DISTINCT FROM {c}" for c in ["del", *tracked.split()])
    return f"""
WITH c AS ({source}),
f AS (
    SELECT *, CASE WHEN LAG({seq}) OVER w IS NULL OR {changed}
                   THEN 1 ELSE 0 END AS s
    FROM c WINDOW w AS (PARTITION BY user_id ORDER BY {seq})),
v AS (
    SELECT *, SUM(s) OVER (PARTITION BY user_id ORDER BY {seq}
                           ROWS UNBOUNDED PRECEDING) AS vid
    FROM f),
g AS (
    SELECT user_id, vid, MIN({seq}) AS start_at,
           arg_max_null(name, {seq}) AS name,
           arg_max_null(city, {seq}) AS city,
           bool_or(del) AS del
    FROM v GROUP BY user_id, vid),
h AS (
    SELECT *, LEAD(start_at) OVER (PARTITION BY user_id ORDER BY start_at)
              AS end_at
    FROM g)
SELECT user_id, name, city, start_at, end_at FROM h WHERE NOT del
"""


USER_HISTORY_SQL = _history_sql("sequence_num", _UNIQUE_CHANGES, "name city")

USER_HISTORY_DOCUMENTS_SQL = f"""
SELECT user_id, list(name ORDER BY start_at) AS names,
       list(city ORDER BY start_at) AS cities,
       list(start_at::VARCHAR ORDER BY start_at) AS starts,
       list(end_at::VARCHAR ORDER BY start_at) AS ends
FROM ({USER_HISTORY_SQL}) h GROUP BY user_id
"""

USER_HISTORY_CITY_UNTRACKED_SQL = _history_sql("sequence_num",
                                               _UNIQUE_CHANGES, "name")

USER_HISTORY_BY_ARRIVAL_SQL = _history_sql("change_id", """
    SELECT change_id, user_id, operation, name, city,
           COALESCE(operation = 'DELETE', false) AS del
    FROM user_changes
    WHERE operation IS DISTINCT FROM 'TRUNCATE' AND user_id IS NOT NULL
""", "name city")


def _current_sql(extra_filter: str = "") -> str:
    return f"""
WITH c AS ({_UNIQUE_CHANGES} {extra_filter}),
l AS (
    SELECT user_id, arg_max_null(name, sequence_num) AS name,
           arg_max_null(city, sequence_num) AS city,
           arg_max(del, sequence_num) AS del
    FROM c GROUP BY user_id)
SELECT user_id, name, city FROM l WHERE NOT del
"""


USER_CURRENT_SQL = _current_sql()

USER_CURRENT_AFTER_TRUNCATE_SQL = _current_sql("""
    AND sequence_num > COALESCE(
        (SELECT MAX(sequence_num) FROM user_changes
         WHERE operation = 'TRUNCATE'), -9223372036854775808)
""")

USERS_AS_OF_SQL = f"""
WITH h AS ({USER_HISTORY_SQL})
SELECT user_id, name, city, start_at FROM h
WHERE start_at <= {AS_OF_SEQUENCE}
  AND (end_at IS NULL OR end_at > {AS_OF_SEQUENCE})
"""

USERS_PER_CITY_SQL = f"""
WITH s AS ({USER_CURRENT_SQL})
SELECT city, COUNT(*)::BIGINT AS n_users FROM s GROUP BY city
"""

CHANGE_KEY_AUDIT_SQL = """
SELECT user_id, sequence_num, COUNT(*)::BIGINT AS n_rows,
       COUNT(DISTINCT (operation, name, city))::BIGINT AS n_changes,
       CASE WHEN user_id IS NULL THEN 'null'
            WHEN COUNT(DISTINCT (operation, name, city)) > 1 THEN 'conflict'
            ELSE 'repeated' END AS reason
FROM user_changes
GROUP BY user_id, sequence_num
HAVING user_id IS NULL OR COUNT(*) > 1
"""

USERS_DAILY_CHANGES_SQL = """
WITH c AS (
    SELECT user_id, landed_at::DATE AS day,
           max((sequence_num, change_id)) AS best
    FROM user_changes
    WHERE user_id IS NOT NULL AND operation IS DISTINCT FROM 'TRUNCATE'
    GROUP BY ALL),
s AS (SELECT user_id, day, max(best) OVER (PARTITION BY user_id ORDER BY day)
             AS best FROM c),
v AS (SELECT s.user_id, day, operation IS NOT DISTINCT FROM 'DELETE' AS gone,
             name, city
      FROM s JOIN user_changes u ON u.change_id = best[2]),
w AS (SELECT *, COALESCE(LAG(gone) OVER w, true) AS was_gone,
             (LAG(name) OVER w, LAG(city) OVER w) AS was
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY day))
SELECT day, user_id,
       CASE WHEN was_gone THEN 'insert' WHEN gone THEN 'delete'
            ELSE 'update' END AS action,
       CASE WHEN NOT gone THEN name END AS name,
       CASE WHEN NOT gone THEN city END AS city
FROM w WHERE gone <> was_gone OR NOT gone AND (
    name IS DISTINCT FROM was[1] OR city IS DISTINCT FROM was[2])
"""
