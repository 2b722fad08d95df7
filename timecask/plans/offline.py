"""Jobs over the offline history of view person: reductions, loads, profiles and snapshots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecask.functions.times import epoch_seconds, utc_date
from timecask.operators.latest import latest_per_key as newest_per_key
from timecask.operators.latest import winners_at
from timecask.operators.versions import snapshot_at, version_intervals as intervals
from timecask.plans.tables import new_run_dir, read_table
from timecask.sources.history import EVENT_DATE, compact_history, load_history, read_history
from timecask.sources.records import folder_names
from timecask.functions.times import ts_lit
from timecask.views import PERSON

HISTORY_COLUMNS = ["entity_no", "title", "firstname", "surname", "date_of_birth", "sys_eff_to",
                   "sys_eff_from", "created_at"]
FEATURES = PERSON.feature_names

# Version order of the person history in SQL, for ORDER BY: greatest first, nulls lowest.
ORDER_SQL = ("sys_eff_from DESC, created_at DESC NULLS LAST, title DESC NULLS LAST, "
             "firstname DESC NULLS LAST, surname DESC NULLS LAST, date_of_birth DESC NULLS LAST, "
             "sys_eff_to DESC NULLS LAST")


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_history").select(*HISTORY_COLUMNS)


LATEST_PER_KEY_SQL = f"""
SELECT {', '.join(HISTORY_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_no ORDER BY {ORDER_SQL}) AS rn
  FROM person_history WHERE entity_no IS NOT NULL AND sys_eff_from IS NOT NULL
) WHERE rn = 1
"""


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Newest history version of every person, by event time, load time, then features."""
    return newest_per_key(_history(spark, root), PERSON.keys, PERSON.history_order())


HISTORY_DEDUPE_SQL = "SELECT DISTINCT * FROM person_history"


def history_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of the history over all columns (nulls equal), one copy of each."""
    return _history(spark, root).distinct()


HISTORY_LOAD_SQL = f"""
SELECT *, CAST(timezone('UTC', sys_eff_from) AS DATE) AS event_date FROM person_history
WHERE entity_no IS NOT NULL AND sys_eff_from IS NOT NULL
"""


def history_load(spark: SparkSession, root: str) -> DataFrame:
    """Load raw history into a fresh offline store and return what was written.

    Rows without key or event time go to a quarantine table with a reason. Repeating a load replaces
    it, so a rerun does not double the store; other loads stay.
    """
    run = new_run_dir(spark, "history_load")
    load_history(_history(spark, root), PERSON, f"{run}/history", f"{run}/quarantine")
    return read_history(spark, f"{run}/history").select(*HISTORY_COLUMNS, EVENT_DATE)


HISTORY_COMPACTION_SQL = HISTORY_LOAD_SQL


def history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Load the history year by year, as it arrived, then rewrite the store with few files; return the rewritten rows.

    Late rows spread an event date over the files of several loads; afterwards each date has one file, and more only
    where it is too large for one.
    """
    run = new_run_dir(spark, "history_compaction")
    history = _history(spark, root)
    # Rows are dealt by year once, so that each load reads its own and not the whole table.
    history.withColumn("year", F.year(utc_date("created_at"))).write.partitionBy("year").parquet(f"{run}/arrived")
    for year in sorted(folder_names(spark, f"{run}/arrived")):
        arrived = spark.read.schema(history.schema).parquet(f"{run}/arrived/{year}")
        load_history(arrived, PERSON, f"{run}/history", f"{run}/quarantine", load=year.removeprefix("year="))
    compact_history(spark, f"{run}/history", PERSON)
    return read_history(spark, f"{run}/history").select(*HISTORY_COLUMNS, EVENT_DATE)


KEY_VERSION_COUNTS_SQL = """
SELECT entity_no, count(*) AS rows, count(DISTINCT sys_eff_from) AS distinct_times,
       min(sys_eff_from) AS first_ts, max(sys_eff_from) AS last_ts
FROM person_history WHERE entity_no IS NOT NULL GROUP BY entity_no
"""


def key_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct event times and first/last event time per person."""
    return (_history(spark, root).where(F.col("entity_no").isNotNull())
            .groupBy("entity_no")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("sys_eff_from").alias("distinct_times"),
                 F.min("sys_eff_from").alias("first_ts"),
                 F.max("sys_eff_from").alias("last_ts")))


HOT_KEYS_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, entity_no) AS INTEGER) AS rank, entity_no, rows,
       rows / (SELECT count(*) FROM person_history) AS share
FROM (SELECT entity_no, count(*) AS rows FROM person_history WHERE entity_no IS NOT NULL GROUP BY entity_no)
QUALIFY rank <= 20
"""


def hot_keys_top(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k persons with the most history rows, with their share of all rows.

    Counting is a partial aggregate; the top k is taken per partition and merged, so only k rows
    per task reach the final step. The total is a scalar subquery, not a join.
    """
    hist = _history(spark, root)
    total = hist.select(F.count(F.lit(1))).scalar()
    counts = hist.where(F.col("entity_no").isNotNull()).groupBy("entity_no").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("entity_no").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("entity_no").asc()))
    return top.select(rank.cast("int").alias("rank"), "entity_no", "rows",
                      (F.col("rows") / total).alias("share"))


TIE_CONFLICTS_SQL = """
WITH c AS (SELECT * FROM person_history WHERE entity_no IS NOT NULL AND sys_eff_from IS NOT NULL),
top AS (SELECT entity_no, max(sys_eff_from) AS sys_eff_from FROM c GROUP BY entity_no)
SELECT top.entity_no, top.sys_eff_from,
       count(DISTINCT (c.title, c.firstname, c.surname, c.date_of_birth, c.sys_eff_to)) AS versions
FROM top JOIN c USING (entity_no, sys_eff_from)
GROUP BY top.entity_no, top.sys_eff_from HAVING versions > 1
"""


def tie_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Persons whose newest event time is shared by versions with different feature values.

    Distinct feature tuples are counted per (key, time), then each key keeps its greatest time
    with a max over (time, count): two partial aggregates, no join.
    """
    hist = _history(spark, root).where(F.col("entity_no").isNotNull() & F.col("sys_eff_from").isNotNull())
    per_time = hist.groupBy("entity_no", "sys_eff_from").agg(
        F.count_distinct(F.struct(*FEATURES)).alias("versions"))
    per_key = per_time.groupBy("entity_no").agg(F.max(F.struct("sys_eff_from", "versions")).alias("m"))
    return (per_key.where(F.col("m.versions") > 1)
            .select("entity_no", F.col("m.sys_eff_from").alias("sys_eff_from"), F.col("m.versions").alias("versions")))


VERSION_INTERVALS_SQL = f"""
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_no, sys_eff_from ORDER BY {ORDER_SQL}) AS rn
    FROM person_history WHERE entity_no IS NOT NULL AND sys_eff_from IS NOT NULL
  ) WHERE rn = 1
)
SELECT entity_no, sys_eff_from AS valid_from,
       lead(sys_eff_from) OVER (PARTITION BY entity_no ORDER BY sys_eff_from) AS valid_to,
       title, firstname, surname, date_of_birth, sys_eff_to
FROM w
"""


def version_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each person's winning versions with the interval each holds until the next event time."""
    return intervals(_history(spark, root), PERSON.keys, "sys_eff_from",
                     order=["created_at", *FEATURES], carry=FEATURES)


SNAPSHOT_AT = "2022-01-01 12:00:00"
SNAPSHOT_AS_OF_SQL = f"""
SELECT {', '.join(HISTORY_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_no ORDER BY {ORDER_SQL}) AS rn
  FROM person_history WHERE entity_no IS NOT NULL
   AND sys_eff_from BETWEEN TIMESTAMPTZ '{SNAPSHOT_AT}+00' - INTERVAL 1 DAY AND TIMESTAMPTZ '{SNAPSHOT_AT}+00'
) WHERE rn = 1
"""


def snapshot_as_of(spark: SparkSession, root: str, at: str = SNAPSHOT_AT,
                   ttl: timedelta | None = timedelta(days=1)) -> DataFrame:
    """Every person's newest version at `at` within the TTL; persons without one are absent."""
    return snapshot_at(_history(spark, root), PERSON.keys, "sys_eff_from",
                       ["created_at", *FEATURES], at, ttl).select(*HISTORY_COLUMNS)


CHANGES_T1 = "2022-06-01 00:00:00"
CHANGES_T2 = "2024-06-01 00:00:00"
CHANGES_BETWEEN_SQL = f"""
WITH c AS (SELECT * FROM person_history WHERE entity_no IS NOT NULL AND sys_eff_from IS NOT NULL),
w1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_no ORDER BY {ORDER_SQL}) rn
       FROM c WHERE sys_eff_from <= TIMESTAMPTZ '{CHANGES_T1}+00') WHERE rn = 1),
w2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_no ORDER BY {ORDER_SQL}) rn
       FROM c WHERE sys_eff_from <= TIMESTAMPTZ '{CHANGES_T2}+00') WHERE rn = 1)
SELECT w2.entity_no, w1.sys_eff_from AS old_ts, w2.sys_eff_from AS new_ts
FROM w2 LEFT JOIN w1 ON w1.entity_no = w2.entity_no
WHERE w1.entity_no IS NULL OR w1.sys_eff_from IS DISTINCT FROM w2.sys_eff_from
   OR w1.title IS DISTINCT FROM w2.title OR w1.firstname IS DISTINCT FROM w2.firstname
   OR w1.surname IS DISTINCT FROM w2.surname OR w1.date_of_birth IS DISTINCT FROM w2.date_of_birth
   OR w1.sys_eff_to IS DISTINCT FROM w2.sys_eff_to
"""


def changes_between(spark: SparkSession, root: str, t1: str = CHANGES_T1, t2: str = CHANGES_T2) -> DataFrame:
    """Persons whose newest version at t2 differs from the one at t1 (or who had none at t1).

    Both winners come from one aggregation with two conditional maxima.
    """
    w = winners_at(_history(spark, root), PERSON.keys, "sys_eff_from", PERSON.history_order(),
                   {"old": ts_lit(t1), "new": ts_lit(t2)}, carry=FEATURES)
    fields = ["sys_eff_from", *FEATURES]
    same = None
    for f in fields:
        c = F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}"))
        same = c if same is None else same & c
    changed = F.col("new").isNotNull() & (F.col("old").isNull() | ~same)
    return w.where(changed).select("entity_no", F.col("old.sys_eff_from").alias("old_ts"),
                                   F.col("new.sys_eff_from").alias("new_ts"))


EPOCH_SECONDS_ENCODE_SQL = """
SELECT entity_no,
  CASE WHEN date_of_birth IS NULL THEN NULL ELSE CAST(trunc(epoch_us(date_of_birth) / 1000000) AS BIGINT) END AS date_of_birth_s,
  CASE WHEN sys_eff_to IS NULL THEN NULL ELSE CAST(trunc(epoch_us(sys_eff_to) / 1000000) AS BIGINT) END AS sys_eff_to_s,
  CASE WHEN sys_eff_from IS NULL THEN NULL ELSE CAST(trunc(epoch_us(sys_eff_from) / 1000000) AS BIGINT) END AS sys_eff_from_s
FROM person_history
"""


def epoch_seconds_encode(spark: SparkSession, root: str) -> DataFrame:
    """History times as whole epoch seconds truncated toward zero, as payloads carry them."""
    return _history(spark, root).select(
        "entity_no",
        epoch_seconds("date_of_birth").alias("date_of_birth_s"),
        epoch_seconds("sys_eff_to").alias("sys_eff_to_s"),
        epoch_seconds("sys_eff_from").alias("sys_eff_from_s"),
    )


_STORES = (("person_history", "created_at"), ("person_legacy", "created_at"), ("online_rows", "written_at"))
ERASE_PERSONS_SQL = " UNION ALL ".join(f"""
SELECT '{store}' AS store, {', '.join(PERSON.view_columns)}, {stored} AS stored_at FROM {store}
WHERE entity_no IS NULL OR entity_no NOT IN (SELECT entity_no FROM entity_rows WHERE cohort = 'audit' AND entity_no IS NOT NULL)
""" for store, stored in _STORES)


def erase_persons(spark: SparkSession, root: str) -> DataFrame:
    """Erase the persons of cohort `audit` from both histories and the online table, and return what is left.

    Every store is written to a new location. The number of rows removed per person and store goes to a report beside them
    (`removed`). Rows without a key belong to nobody and stay.
    """
    run = new_run_dir(spark, "erase_persons")
    asked = read_table(spark, root, "entity_rows").where("cohort = 'audit' AND entity_no IS NOT NULL").select("entity_no").distinct()
    asked.write.parquet(f"{run}/requests")
    asked = spark.read.parquet(f"{run}/requests")
    out = None
    for store, stored in _STORES:
        rows = read_table(spark, root, store)
        rows.join(asked, "entity_no", "left_anti").write.parquet(f"{run}/{store}")
        (rows.join(asked, "entity_no", "left_semi").groupBy("entity_no").agg(F.count("*").alias("rows"))
         .withColumn("store", F.lit(store)).write.mode("append").parquet(f"{run}/removed"))
        left = spark.read.parquet(f"{run}/{store}").select(F.lit(store).alias("store"), *PERSON.view_columns, F.col(stored).alias("stored_at"))
        out = left if out is None else out.unionByName(left)
    return out
