"""Training-set jobs: point-in-time joins of a request spine with the person history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.functions.times import ts_lit, utc_date
from timecask.operators.asof import asof_join
from timecask.operators.latest import latest_per_key
from timecask.operators.references import historical_by_reference, online_by_reference
from timecask.operators.refresh import changed_rows, touched_rows
from timecask.operators.retrieval import historical_features, training_set
from timecask.plans.push import TO_OFFLINE, checked_push_requests, routed_rows
from timecask.plans.tables import read_table, table_path, write_and_read
from timecask.views import PERSON, load_views

FEATURES = PERSON.feature_names
SPINE = ["row_id", "entity_no", "sys_eff_from", "cohort"]

# Version order of the person history in SQL: event time, load time, then the features; nulls lowest.
_ORDER_SQL = ("p.sys_eff_from DESC, p.created_at DESC NULLS LAST, p.title DESC NULLS LAST, "
              "p.firstname DESC NULLS LAST, p.surname DESC NULLS LAST, p.date_of_birth DESC NULLS LAST, "
              "p.sys_eff_to DESC NULLS LAST")


def _asof_sql(lower_bound: str) -> str:
    return f"""
WITH m AS (
  SELECT r.row_id, p.title, p.firstname, p.surname, p.date_of_birth, p.sys_eff_to, p.sys_eff_from,
         row_number() OVER (PARTITION BY r.row_id ORDER BY {_ORDER_SQL}) AS rn
  FROM entity_rows r JOIN person_history p
    ON p.entity_no = r.entity_no AND p.sys_eff_from <= r.sys_eff_from {lower_bound}
)
SELECT r.row_id, r.entity_no, r.sys_eff_from, r.cohort, m.title, m.firstname, m.surname,
       m.date_of_birth, m.sys_eff_to, m.sys_eff_from AS feature_ts
FROM entity_rows r LEFT JOIN m ON m.row_id = r.row_id AND m.rn = 1
"""


HISTORICAL_TRAINING_SET_SQL = _asof_sql("AND p.sys_eff_from >= r.sys_eff_from - INTERVAL 1 DAY")
HISTORICAL_TRAINING_SET_NO_TTL_SQL = _asof_sql("")


def historical_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Each spine row with the person's newest history version within the one-day TTL."""
    spine = read_table(spark, root, "entity_rows").select(*SPINE)
    history = read_table(spark, root, "person_history")
    return historical_features(spine, history, PERSON, matched_time="feature_ts")


def historical_training_set_no_ttl(spark: SparkSession, root: str) -> DataFrame:
    """Each spine row with the person's newest history version at or before its time."""
    spine = read_table(spark, root, "entity_rows").select(*SPINE)
    history = read_table(spark, root, "person_history")
    return historical_features(spine, history, PERSON, ttl=None, matched_time="feature_ts")


TRAINING_SET_TWO_VIEWS_SQL = """
WITH m AS (
  SELECT r.row_id, p.surname, p.date_of_birth, p.sys_eff_from, r.sys_eff_from AS t,
         row_number() OVER (PARTITION BY r.row_id ORDER BY """ + _ORDER_SQL + """) AS rn
  FROM entity_rows r JOIN person_history p
    ON p.entity_no = r.entity_no AND p.sys_eff_from <= r.sys_eff_from
)
SELECT r.row_id,
  CASE WHEN m.sys_eff_from >= m.t - INTERVAL 1 DAY THEN m.surname END AS person__surname,
  CASE WHEN m.sys_eff_from >= m.t - INTERVAL 1 DAY THEN m.date_of_birth END AS person__date_of_birth,
  m.surname AS person_archive__surname, m.date_of_birth AS person_archive__date_of_birth
FROM entity_rows r LEFT JOIN m ON m.row_id = r.row_id AND m.rn = 1
"""


def training_set_two_views(spark: SparkSession, root: str) -> DataFrame:
    """Surname and birth date from view person (one-day TTL) and person_archive (no TTL).

    Both views read the same history, so one as-of join serves both; each view applies its TTL
    from the registry to the shared match.
    """
    views = load_views(spark, table_path(root, "feature_views"))
    spine = read_table(spark, root, "entity_rows").select("row_id", "entity_no", "sys_eff_from")
    history = read_table(spark, root, "person_history")
    wanted = ["surname", "date_of_birth"]
    out = training_set(
        spine,
        [(views["person"], history, wanted), (views["person_archive"], history, wanted)],
        entity_time="sys_eff_from",
    )
    return out.select("row_id", "person__surname", "person__date_of_birth",
                      "person_archive__surname", "person_archive__date_of_birth")


TRAINING_SET_COVERAGE_SQL = """
WITH hit AS (
  SELECT r.row_id, r.cohort, year(r.sys_eff_from) AS year,
    EXISTS (SELECT 1 FROM person_history p WHERE p.entity_no = r.entity_no
            AND p.sys_eff_from BETWEEN r.sys_eff_from - INTERVAL 1 DAY AND r.sys_eff_from) AS matched
  FROM entity_rows r
)
SELECT cohort, CAST(year AS INTEGER) AS year, count(*) AS requests,
       count(*) FILTER (WHERE matched) AS matched,
       count(*) FILTER (WHERE matched) / count(*) AS match_rate
FROM hit GROUP BY cohort, year
"""


def training_set_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of spine rows that find a version within the TTL, by cohort and request year."""
    spine = read_table(spark, root, "entity_rows").select("entity_no", "sys_eff_from", "cohort")
    history = read_table(spark, root, "person_history").select("entity_no", "sys_eff_from")
    joined = asof_join(
        spine, history, keys=["entity_no"], request_time="sys_eff_from", history_time="sys_eff_from",
        columns={}, ttl=PERSON.ttl, matched_time="__hit_ts",
    )
    return (joined
            .groupBy("cohort", F.year(utc_date("sys_eff_from")).alias("year"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count("__hit_ts").alias("matched"))
            .withColumn("match_rate", F.col("matched") / F.col("requests")))


TTL_MISS_REASONS_SQL = """
SELECT r.row_id,
  CASE WHEN r.entity_no IS NULL THEN 'null_key'
       WHEN r.sys_eff_from IS NULL THEN 'null_time'
       WHEN NOT EXISTS (SELECT 1 FROM person_history p WHERE p.entity_no = r.entity_no
                        AND p.sys_eff_from IS NOT NULL) THEN 'unknown_key'
       WHEN NOT EXISTS (SELECT 1 FROM person_history p WHERE p.entity_no = r.entity_no
                        AND p.sys_eff_from <= r.sys_eff_from) THEN 'only_future'
       WHEN (SELECT max(p.sys_eff_from) FROM person_history p WHERE p.entity_no = r.entity_no
             AND p.sys_eff_from <= r.sys_eff_from) < r.sys_eff_from - INTERVAL 1 DAY THEN 'expired'
       ELSE 'hit' END AS outcome
FROM entity_rows r
"""


def ttl_miss_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why each spine row does or does not find a version within the one-day TTL."""
    spine = read_table(spark, root, "entity_rows").select("row_id", "entity_no", "sys_eff_from")
    history = read_table(spark, root, "person_history").select("entity_no", "sys_eff_from")
    joined = asof_join(
        spine, history, keys=["entity_no"], request_time="sys_eff_from", history_time="sys_eff_from",
        columns={}, ttl=None, key_known="__known", newest_time="__newest",
    )
    ttl = PERSON.ttl or timedelta(0)
    outcome = (F.when(F.col("entity_no").isNull(), "null_key")
               .when(F.col("sys_eff_from").isNull(), "null_time")
               .when(~F.col("__known"), "unknown_key")
               .when(F.col("__newest").isNull(), "only_future")
               .when(F.col("__newest") < F.col("sys_eff_from") - F.expr(
                   f"INTERVAL {int(ttl.total_seconds())} SECONDS"), "expired")
               .otherwise("hit"))
    return joined.select("row_id", outcome.alias("outcome"))


def historical_training_set_with_pushes(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time join over history plus the rows accepted offline pushes add to view person.

    Pushed rows carry no load time, so they rank below loaded rows with equal event time and
    features.
    """
    chk, views = checked_push_requests(spark, root)
    pushed = (routed_rows(chk, views, TO_OFFLINE).where(F.col("view_name") == PERSON.name)
              .drop("view_name").withColumn("created_at", F.lit(None).cast("timestamp")))
    history = read_table(spark, root, "person_history").select(*pushed.columns).unionByName(pushed)
    spine = read_table(spark, root, "entity_rows").select("row_id", "entity_no", "sys_eff_from")
    out = historical_features(spine, history, PERSON, matched_time="feature_ts")
    return out.select("row_id", *FEATURES, "feature_ts")


TRAINING_SET_MULTI_REQUEST_TIMES_SQL = """
WITH r AS (
  SELECT row_id, entity_no, unnest(request_times) AS at, unnest(range(len(request_times))) AS pos FROM entity_time_rows
),
m AS (
  SELECT r.row_id, r.pos, p.title, p.firstname, p.surname, p.date_of_birth, p.sys_eff_to, p.sys_eff_from,
         row_number() OVER (PARTITION BY r.row_id, r.pos ORDER BY """ + _ORDER_SQL + """) AS rn
  FROM r JOIN person_history p ON p.entity_no = r.entity_no AND p.sys_eff_from BETWEEN r.at - INTERVAL 1 DAY AND r.at
)
SELECT r.row_id, CAST(r.pos AS INTEGER) AS pos, r.entity_no, r.at, m.title, m.firstname, m.surname, m.date_of_birth, m.sys_eff_to,
       m.sys_eff_from AS feature_ts
FROM r LEFT JOIN m ON m.row_id = r.row_id AND m.pos = r.pos AND m.rn = 1
"""


def training_set_multi_request_times(spark: SparkSession, root: str) -> DataFrame:
    """The person's features as of every time that a row lists, within the one-day TTL."""
    rows = read_table(spark, root, "entity_time_rows")
    spine = rows.select("row_id", "entity_no", F.posexplode("request_times").alias("pos", "at"))
    out = historical_features(spine, read_table(spark, root, "person_history"), PERSON, entity_time="at", matched_time="feature_ts")
    return out.select("row_id", "pos", "entity_no", "at", *FEATURES, "feature_ts")


SET_BUILT = "2023-01-02 12:00:00"


def _answers_sql(where: str) -> str:
    return f"""
  SELECT r.row_id, p.title, p.firstname, p.surname, p.date_of_birth, p.sys_eff_to, p.sys_eff_from,
         row_number() OVER (PARTITION BY r.row_id ORDER BY {_ORDER_SQL}) AS rn
  FROM entity_rows r JOIN person_history p ON p.entity_no = r.entity_no
   AND p.sys_eff_from BETWEEN r.sys_eff_from - INTERVAL 1 DAY AND r.sys_eff_from
  WHERE r.sys_eff_from < TIMESTAMPTZ '{SET_BUILT}+00' AND {where}
  QUALIFY rn = 1"""


TRAINING_SET_REFRESH_SQL = f"""
WITH old AS ({_answers_sql(f"p.created_at < TIMESTAMPTZ '{SET_BUILT}+00'")}),
new AS ({_answers_sql("true")})
SELECT new.row_id, new.title, new.firstname, new.surname, new.date_of_birth, new.sys_eff_to, new.sys_eff_from AS feature_ts,
       old.sys_eff_from AS old_feature_ts
FROM new LEFT JOIN old USING (row_id)
WHERE (new.title, new.firstname, new.surname, new.date_of_birth, new.sys_eff_to, new.sys_eff_from)
  IS DISTINCT FROM (old.title, old.firstname, old.surname, old.date_of_birth, old.sys_eff_to, old.sys_eff_from)
"""


def training_set_refresh(spark: SparkSession, root: str, built: str = SET_BUILT) -> DataFrame:
    """Rows of the training set built at `built` whose features have changed through later loads, with the new values.

    Replacing these rows in the old set gives what building it anew would, at the cost of the rows that late history touches.
    """
    spine = read_table(spark, root, "entity_rows").select("row_id", "entity_no", F.col("sys_eff_from").alias("at"))
    history = read_table(spark, root, "person_history")
    touched = touched_rows(spine.where(F.col("at") < ts_lit(built)), history, PERSON, "at", built)
    changed = changed_rows(write_and_read(spark, touched, "training_set_refresh"), history, PERSON, "at", built)
    return changed.select("row_id", *[f"late.{f}" for f in FEATURES], F.col("late.sys_eff_from").alias("feature_ts"),
                          F.col("old.sys_eff_from").alias("old_feature_ts"))


REFERENCES = ("person:title", "person:surname", "person_legacy:surname")


def _newest_sql(table: str, until: str) -> str:
    return f"""
  SELECT r.row_id, p.title, p.surname FROM entity_rows r JOIN {table} p ON p.entity_no = r.entity_no
  WHERE p.sys_eff_from IS NOT NULL {until}
  QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY {_ORDER_SQL}) = 1"""


_WITHIN_SQL = "AND p.sys_eff_from BETWEEN r.sys_eff_from - INTERVAL 1 DAY AND r.sys_eff_from"
FEATURES_BY_REFERENCE_SQL = f"""
WITH hp AS ({_newest_sql("person_history", _WITHIN_SQL)}), hl AS ({_newest_sql("person_legacy", _WITHIN_SQL)}),
ol AS ({_newest_sql("person_legacy", "")})
SELECT r.row_id, hp.title AS historical__person__title, hp.surname AS historical__person__surname,
       hl.surname AS historical__person_legacy__surname, o.title AS online__person__title, o.surname AS online__person__surname,
       ol.surname AS online__person_legacy__surname
FROM entity_rows r LEFT JOIN hp USING (row_id) LEFT JOIN hl USING (row_id) LEFT JOIN ol USING (row_id)
LEFT JOIN online_rows o ON o.entity_no = r.entity_no
"""


def features_by_reference(spark: SparkSession, root: str, references: tuple[str, ...] = REFERENCES) -> DataFrame:
    """Historical and current values of features named as view:feature, for the same keys.

    Each view has its own history and TTL by the registry. View person has its online table; the others' holds the newest row per
    key of their history.
    """
    views = load_views(spark, table_path(root, "feature_views"))
    used = {reference.partition(":")[0] for reference in references} & set(views)
    histories = {views[v].history_table: read_table(spark, root, views[v].history_table) for v in used}
    tables = {v: read_table(spark, root, "online_rows") if v == PERSON.name else
              latest_per_key(histories[views[v].history_table], views[v].keys, views[v].history_order()) for v in used}
    spine = read_table(spark, root, "entity_rows").select("row_id", "entity_no", "sys_eff_from")
    past = historical_by_reference(spine, references, views, histories, "sys_eff_from")
    names = [reference.replace(":", "__") for reference in references]
    past = past.select("row_id", "entity_no", *[F.col(n).alias(f"historical__{n}") for n in names])
    now = online_by_reference(past, references, views, tables)
    return now.select("row_id", *[f"historical__{n}" for n in names], *[F.col(n).alias(f"online__{n}") for n in names])
