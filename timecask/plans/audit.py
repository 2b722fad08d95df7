"""Audits: the online table against the newest offline version per person, and how loaded features move over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timecask.functions.times import utc_date
from timecask.operators.asof import asof_join
from timecask.operators.compare import compare_stores, drift_by_column
from timecask.operators.latest import latest_per_key
from timecask.plans.tables import read_table, write_and_read
from timecask.views import PERSON

COMPARED = [*PERSON.feature_names, PERSON.timestamp_field]
_NEWEST_OFFLINE_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_no ORDER BY sys_eff_from DESC, created_at DESC NULLS LAST,
      title DESC NULLS LAST, firstname DESC NULLS LAST, surname DESC NULLS LAST, date_of_birth DESC NULLS LAST,
      sys_eff_to DESC NULLS LAST) AS rn
    FROM person_history WHERE entity_no IS NOT NULL AND sys_eff_from IS NOT NULL
  ) WHERE rn = 1
"""


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    online = read_table(spark, root, "online_rows").select(*PERSON.view_columns)
    offline = latest_per_key(read_table(spark, root, "person_history"), PERSON.keys, PERSON.history_order())
    return online, offline.select(*PERSON.view_columns)


STORE_AUDIT_SQL = f"""
WITH off AS ({_NEWEST_OFFLINE_SQL})
SELECT coalesce(o.entity_no, f.entity_no) AS entity_no,
  CASE WHEN f.entity_no IS NULL THEN 'online_only' WHEN o.entity_no IS NULL THEN 'offline_only'
       WHEN len(d.cols) = 0 THEN 'equal' ELSE 'different' END AS status,
  CASE WHEN o.entity_no IS NOT NULL AND f.entity_no IS NOT NULL THEN d.cols ELSE []::VARCHAR[] END AS diff_columns,
  o.sys_eff_from AS online_ts, f.sys_eff_from AS offline_ts
FROM online_rows o FULL JOIN off f ON o.entity_no = f.entity_no,
LATERAL (SELECT list_filter([
    CASE WHEN o.title IS DISTINCT FROM f.title THEN 'title' END,
    CASE WHEN o.firstname IS DISTINCT FROM f.firstname THEN 'firstname' END,
    CASE WHEN o.surname IS DISTINCT FROM f.surname THEN 'surname' END,
    CASE WHEN o.date_of_birth IS DISTINCT FROM f.date_of_birth THEN 'date_of_birth' END,
    CASE WHEN o.sys_eff_to IS DISTINCT FROM f.sys_eff_to THEN 'sys_eff_to' END,
    CASE WHEN o.sys_eff_from IS DISTINCT FROM f.sys_eff_from THEN 'sys_eff_from' END], lambda x: x IS NOT NULL) AS cols) d
"""


def store_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each key of either store labelled online_only, offline_only, equal or different."""
    online, offline = _sides(spark, root)
    cmp = compare_stores(online, offline, PERSON.keys, COMPARED)
    return cmp.select("entity_no", "status", "diff_columns",
                      F.col("online__sys_eff_from").alias("online_ts"),
                      F.col("offline__sys_eff_from").alias("offline_ts"))


STORE_DRIFT_BY_FEATURE_SQL = f"""
WITH off AS ({_NEWEST_OFFLINE_SQL}),
j AS (SELECT o.*, f.title AS f_title, f.firstname AS f_firstname, f.surname AS f_surname,
             f.date_of_birth AS f_date_of_birth, f.sys_eff_to AS f_sys_eff_to, f.sys_eff_from AS f_sys_eff_from
      FROM online_rows o JOIN off f ON o.entity_no = f.entity_no)
SELECT 'title' AS "column", count(*) AS compared, count(*) FILTER (WHERE title IS DISTINCT FROM f_title) AS differing FROM j
UNION ALL SELECT 'firstname', count(*), count(*) FILTER (WHERE firstname IS DISTINCT FROM f_firstname) FROM j
UNION ALL SELECT 'surname', count(*), count(*) FILTER (WHERE surname IS DISTINCT FROM f_surname) FROM j
UNION ALL SELECT 'date_of_birth', count(*), count(*) FILTER (WHERE date_of_birth IS DISTINCT FROM f_date_of_birth) FROM j
UNION ALL SELECT 'sys_eff_to', count(*), count(*) FILTER (WHERE sys_eff_to IS DISTINCT FROM f_sys_eff_to) FROM j
UNION ALL SELECT 'sys_eff_from', count(*), count(*) FILTER (WHERE sys_eff_from IS DISTINCT FROM f_sys_eff_from) FROM j
"""


def store_drift_by_feature(spark: SparkSession, root: str) -> DataFrame:
    """Per feature, among persons in both stores, how many hold different values."""
    online, offline = _sides(spark, root)
    return drift_by_column(online, offline, PERSON.keys, COMPARED)


_VALUES_SQL = " UNION ALL ".join(
    f"SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, '{c}' AS feature, {v} AS value FROM person_history"
    for c, v in [("title", "title"), ("firstname", "firstname"), ("surname", "surname"),
                 *((c, f"CAST(year(timezone('UTC', {c})) AS VARCHAR)") for c in ("date_of_birth", "sys_eff_to"))])
FEATURE_SHIFT_BY_LOAD_MONTH_SQL = f"""
WITH v AS ({_VALUES_SQL}),
n AS (SELECT month, feature, value, count(*) AS n FROM v GROUP BY ALL),
t AS (SELECT month, feature, sum(n) AS rows, coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS nulls, count(value) AS distinct_values,
             lag(month) OVER (PARTITION BY feature ORDER BY month) AS before FROM n GROUP BY month, feature),
s AS (
  SELECT t.month, t.feature, n.value, n.n / t.rows AS share FROM t JOIN n USING (month, feature)
  UNION ALL
  SELECT t.month, t.feature, n.value, -n.n / b.rows FROM t JOIN t b ON b.month = t.before AND b.feature = t.feature
  JOIN n ON n.month = b.month AND n.feature = b.feature
),
d AS (SELECT month, feature, abs(sum(share)) AS moved FROM s GROUP BY month, feature, value)
SELECT t.month, t.feature, CAST(t.rows AS BIGINT) AS rows, CAST(t.nulls AS BIGINT) AS nulls, t.distinct_values,
       CASE WHEN t.before IS NOT NULL THEN d.moved / 2 END AS shift
FROM t JOIN (SELECT month, feature, sum(moved) AS moved FROM d GROUP BY month, feature) d USING (month, feature)
"""


def feature_shift_by_load_month(spark: SparkSession, root: str) -> DataFrame:
    """Per load month and feature: missing and distinct values, and how far the distribution moved since the month before.

    The shift is half the sum of the differences between the two months' shares of each value (null is one), so 0 for
    equal distributions and 1 for distributions without a common value. Times count by their year.
    """
    history = read_table(spark, root, "person_history")
    values = [F.year(utc_date(f)).cast("string") if isinstance(PERSON.feature_type(f), T.TimestampType) else F.col(f) for f in PERSON.feature_names]
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), v.alias("value")) for f, v in zip(PERSON.feature_names, values, strict=True)]))
    counts = (history.select(F.trunc(utc_date("created_at"), "month").alias("month"), each.alias("e"))
              .groupBy("month", "e.feature", "e.value").agg(F.count("*").alias("n")))
    counts = write_and_read(spark, counts, "feature_shift")
    # One row per calendar month; every feature has a value, if only null, in every row.
    order = Window.orderBy("month")
    months = (counts.where(F.col("feature") == PERSON.feature_names[0]).groupBy("month").agg(F.sum("n").alias("rows"))
              .select("month", "rows", F.lead("month").over(order).alias("after"), F.lag("month").over(order).isNull().alias("first")))
    known = counts.join(F.broadcast(months), "month")
    share = F.col("n") / F.col("rows")
    # A month's shares count for itself and against the month after it.
    both = known.select("feature", "value", F.explode(F.array(
        F.struct(F.col("month"), share.alias("share"), F.col("n")), F.struct(F.col("after").alias("month"), (-share).alias("share"), F.lit(0).cast("bigint").alias("n")))).alias("s"))
    moved = both.select("feature", "value", "s.*").where(F.col("month").isNotNull()).groupBy("month", "feature", "value").agg(
        F.abs(F.sum("share")).alias("moved"), F.sum("n").alias("n"))
    out = moved.groupBy("month", "feature").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count_if(F.col("value").isNotNull() & (F.col("n") > 0)).alias("distinct_values"), (F.sum("moved") / 2).alias("shift"))
    return out.join(F.broadcast(months.select("month", "first")), "month").select(
        "month", "feature", "rows", "nulls", "distinct_values", F.when(~F.col("first"), F.col("shift")).alias("shift"))


_TRAINED_ORDER_SQL = ("p.sys_eff_from DESC, p.created_at DESC NULLS LAST, p.title DESC NULLS LAST, p.firstname DESC NULLS LAST, "
                      "p.surname DESC NULLS LAST, p.date_of_birth DESC NULLS LAST, p.sys_eff_to DESC NULLS LAST")


def _matched_sql(condition: str) -> str:
    return f"""
  SELECT r.row_id, p.* FROM entity_rows r JOIN person_history p ON p.entity_no = r.entity_no AND p.sys_eff_from IS NOT NULL AND {condition}
  QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY {_TRAINED_ORDER_SQL}) = 1"""


TRAINING_SERVING_SKEW_SQL = f"""
WITH t AS ({_matched_sql("p.sys_eff_from BETWEEN r.sys_eff_from - INTERVAL 1 DAY AND r.sys_eff_from")}),
s AS ({_matched_sql("p.created_at <= r.sys_eff_from")}),
d AS (
  SELECT r.row_id, t.sys_eff_from AS trained_ts, s.sys_eff_from AS served_ts, list_filter([
    {", ".join(f"CASE WHEN t.{f} IS DISTINCT FROM s.{f} THEN '{f}' END" for f in PERSON.feature_names)}], lambda x: x IS NOT NULL) AS cols
  FROM entity_rows r LEFT JOIN t USING (row_id) LEFT JOIN s USING (row_id)
)
SELECT row_id, CASE WHEN trained_ts IS NULL AND served_ts IS NULL THEN 'neither' WHEN served_ts IS NULL THEN 'only_trained'
                    WHEN trained_ts IS NULL THEN 'only_served' WHEN len(cols) = 0 THEN 'equal' ELSE 'different' END AS status,
       CASE WHEN trained_ts IS NOT NULL AND served_ts IS NOT NULL THEN cols ELSE []::VARCHAR[] END AS diff_columns, trained_ts, served_ts
FROM d
"""


def training_serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per training row, whether it holds the features that the online table would have served at its time.

    Training takes the newest version within the TTL, whenever it was loaded. The online table held the newest one loaded by then.
    """
    rows = read_table(spark, root, "entity_rows").select("row_id", "entity_no", F.col("sys_eff_from").alias("at"))
    history = read_table(spark, root, "person_history")
    sides = []
    for side, rule in (("trained", {"ttl": PERSON.ttl}), ("served", {"known_from": PERSON.load_time})):
        found = asof_join(rows, history, keys=PERSON.keys, request_time="at", history_time=PERSON.timestamp_field,
                          columns={f: f for f in PERSON.feature_names}, order=PERSON.history_order()[1:], matched_time="ts", **rule)
        sides.append(found.select("row_id", F.when(F.col("ts").isNotNull(), F.struct("ts", *PERSON.feature_names)).alias(side)))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"trained.{f}").eqNullSafe(F.col(f"served.{f}")), F.lit(f)) for f in PERSON.feature_names]))
    both = F.col("trained").isNotNull() & F.col("served").isNotNull()
    status = (F.when(both, F.when(F.size(differing) == 0, "equal").otherwise("different"))
              .when(F.col("trained").isNotNull(), "only_trained").when(F.col("served").isNotNull(), "only_served").otherwise("neither"))
    return sides[0].join(sides[1], "row_id").select(
        "row_id", status.alias("status"), F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("diff_columns"),
        F.col("trained.ts").alias("trained_ts"), F.col("served.ts").alias("served_ts"))
