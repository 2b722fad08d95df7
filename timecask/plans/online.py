"""Jobs over the online store: materialization, enrichment, staleness and republishing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.functions.payloads import encode_payload
from timecask.functions.times import age_days, seconds_interval, ts_lit
from timecask.operators.materialize import materialize
from timecask.operators.retrieval import entity_frame, online_features
from timecask.operators.versions import periodic_versions as restamp
from timecask.plans.tables import new_run_dir, read_table, table_path, write_and_read
from timecask.plans.topic import decoded_rows, topic_records
from timecask.sources.online import compact_online, online_rows, upsert_online
from timecask.sources.topic import write_topic
from timecask.views import PERSON, conform, load_views

VIEW_COLUMNS = PERSON.view_columns
FEATURES = PERSON.feature_names
ONLINE_ORDER_SQL = ("sys_eff_from DESC, title DESC NULLS LAST, firstname DESC NULLS LAST, "
                    "surname DESC NULLS LAST, date_of_birth DESC NULLS LAST, sys_eff_to DESC NULLS LAST")
HISTORY_ORDER_SQL = ("sys_eff_from DESC, created_at DESC NULLS LAST, title DESC NULLS LAST, "
                     "firstname DESC NULLS LAST, surname DESC NULLS LAST, date_of_birth DESC NULLS LAST, "
                     "sys_eff_to DESC NULLS LAST")
_COLS_SQL = ", ".join(VIEW_COLUMNS)


def _materialize_sql(where: str) -> str:
    return f"""
WITH cand AS (
  SELECT {_COLS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_no ORDER BY {HISTORY_ORDER_SQL}) AS rn
    FROM person_history WHERE entity_no IS NOT NULL AND sys_eff_from IS NOT NULL AND {where}
  ) WHERE rn = 1
),
u AS (SELECT {_COLS_SQL} FROM online_rows UNION ALL SELECT * FROM cand)
SELECT {_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_no ORDER BY {ONLINE_ORDER_SQL}) AS rn FROM u
) WHERE rn = 1
"""


RANGE_START, RANGE_END = "2021-01-01 00:00:00", "2023-01-01 00:00:00"
MATERIALIZE_RANGE_SQL = _materialize_sql(
    f"sys_eff_from >= TIMESTAMPTZ '{RANGE_START}+00' AND sys_eff_from < TIMESTAMPTZ '{RANGE_END}+00'")


def materialize_range(spark: SparkSession, root: str, start: str = RANGE_START,
                      end: str = RANGE_END) -> DataFrame:
    """Newest history version per person with event time in [start, end) into the online table.

    The new table is written to a new location and read back; the current one is never
    overwritten while it may be read.
    """
    hist = read_table(spark, root, "person_history")
    current = online_rows(read_table(spark, root, "online_rows"), PERSON)
    return write_and_read(spark, materialize(hist, current, PERSON, start, end), "materialize_range")


MATERIALIZE_TILED_SQL = _materialize_sql(
    "sys_eff_from >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND sys_eff_from < TIMESTAMPTZ '2026-01-01 00:00:00+00'")


def materialize_tiled(spark: SparkSession, root: str, first_year: int = 2019,
                      last_year: int = 2025) -> DataFrame:
    """Materialize one year at a time, each run reading the table the previous run wrote.

    Adjacent ranges tile: the result equals one run over the whole span.
    """
    hist = read_table(spark, root, "person_history")
    current = online_rows(read_table(spark, root, "online_rows"), PERSON)
    for year in range(first_year, last_year + 1):
        start = datetime(year, 1, 1, tzinfo=timezone.utc)
        end = datetime(year + 1, 1, 1, tzinfo=timezone.utc)
        current = write_and_read(spark, materialize(hist, current, PERSON, start, end), "materialize_tiled")
    return current


LOADS_START, LOADS_END = "2025-01-01 00:00:00", "2026-01-01 00:00:00"
MATERIALIZE_NEW_LOADS_SQL = _materialize_sql(
    f"created_at >= TIMESTAMPTZ '{LOADS_START}+00' AND created_at < TIMESTAMPTZ '{LOADS_END}+00'")


def materialize_new_loads(spark: SparkSession, root: str, start: str = LOADS_START,
                          end: str = LOADS_END) -> DataFrame:
    """Upsert the newest version per person among rows loaded in [start, end), any event time."""
    hist = read_table(spark, root, "person_history")
    current = online_rows(read_table(spark, root, "online_rows"), PERSON)
    out = materialize(hist, current, PERSON, start, end, time_column="created_at")
    return write_and_read(spark, out, "materialize_new_loads")


VIEWS_START, VIEWS_END = "2020-01-01 18:00:00", "2023-01-01 12:00:00"


def _view_table_sql(view: str, history: str, current: str) -> str:
    return f"""
SELECT '{view}' AS view_name, {_COLS_SQL} FROM (
  SELECT {_COLS_SQL} FROM (
    SELECT * FROM {history} WHERE entity_no IS NOT NULL AND sys_eff_from >= TIMESTAMPTZ '{VIEWS_START}+00'
       AND sys_eff_from < TIMESTAMPTZ '{VIEWS_END}+00'
    QUALIFY row_number() OVER (PARTITION BY entity_no ORDER BY {HISTORY_ORDER_SQL}) = 1)
  {current}
) QUALIFY row_number() OVER (PARTITION BY entity_no ORDER BY {ONLINE_ORDER_SQL}) = 1"""


MATERIALIZE_ONLINE_VIEWS_SQL = (_view_table_sql("person", "person_history", f"UNION ALL SELECT {_COLS_SQL} FROM online_rows")
                                + " UNION ALL " + _view_table_sql("person_legacy", "person_legacy", ""))


def materialize_online_views(spark: SparkSession, root: str, start: str = VIEWS_START, end: str = VIEWS_END) -> DataFrame:
    """Load [start, end) of history into the online table of every view that is served online, each from its own history.

    View person starts from the current online rows, the others from nothing. Each table is written to a new location.
    """
    out = None
    for view in load_views(spark, table_path(root, "feature_views")).values():
        if not view.online:
            continue
        history = conform(read_table(spark, root, view.history_table), view, [view.load_time])
        current = online_rows(read_table(spark, root, "online_rows"), view) if view.name == PERSON.name else spark.createDataFrame([], view.schema())
        table = write_and_read(spark, materialize(history, current, view, start, end), "materialize_online_views")
        table = table.select(F.lit(view.name).alias("view_name"), *VIEW_COLUMNS)
        out = table if out is None else out.unionByName(table)
    return out


ONLINE_ENRICHMENT_SQL = """
SELECT r.row_id, r.entity_no, r.cohort, o.title, o.firstname, o.surname, o.date_of_birth, o.sys_eff_to,
       o.sys_eff_from AS feature_ts
FROM entity_rows r LEFT JOIN online_rows o ON o.entity_no = r.entity_no
"""


def online_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Each spine row with the person's current online features; no TTL, request time ignored."""
    spine = read_table(spark, root, "entity_rows").select("row_id", "entity_no", "cohort")
    online = read_table(spark, root, "online_rows")
    return online_features(spine, online, PERSON, matched_time="feature_ts")


STALENESS_NOW = "2025-12-31 12:00:00"
ONLINE_STALENESS_SQL = f"""
SELECT entity_no, sys_eff_from,
       (epoch_us(TIMESTAMPTZ '{STALENESS_NOW}+00') - epoch_us(sys_eff_from)) / 86400000000.0 AS age_days
FROM online_rows
WHERE sys_eff_from < TIMESTAMPTZ '{STALENESS_NOW}+00' - INTERVAL 86400 SECOND
   OR sys_eff_from > TIMESTAMPTZ '{STALENESS_NOW}+00'
"""


def online_staleness(spark: SparkSession, root: str, now: str = STALENESS_NOW) -> DataFrame:
    """Online values older than the person view's TTL at `now`, or later than now."""
    views = load_views(spark, table_path(root, "feature_views"))
    ttl = views[PERSON.name].ttl
    online = read_table(spark, root, "online_rows")
    stale = F.col("sys_eff_from") > ts_lit(now)
    if ttl is not None:  # values of a view without a TTL do not grow stale
        stale = stale | (F.col("sys_eff_from") < ts_lit(now) - seconds_interval(ttl.total_seconds()))
    return online.where(stale).select("entity_no", "sys_eff_from", age_days(now, "sys_eff_from").alias("age_days"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_feature_age_quantiles(spark: SparkSession, root: str, now: str = STALENESS_NOW,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile age in days of online values.

    percentile_approx keeps a bounded sketch per task (rank error about 1/accuracy) and merges
    the sketches; no sort of the whole table is needed.
    """
    online = read_table(spark, root, "online_rows")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = online.select(F.percentile_approx(age_days(now, "sys_eff_from"), qs, accuracy).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "age_days")) \
        .select(F.element_at(qs, F.col("i") + 1).alias("q"), "age_days")


ENTITY_AT = "2024-01-01 12:00:00"
ENTITY_FRAME_AT_SQL = f"SELECT entity_no, TIMESTAMPTZ '{ENTITY_AT}+00' AS sys_eff_from FROM online_rows"


def entity_frame_at(spark: SparkSession, root: str, at: str = ENTITY_AT) -> DataFrame:
    """Every online person key stamped with one request time: an entity frame for retrieval."""
    return entity_frame(read_table(spark, root, "online_rows").select("entity_no"), at, "sys_eff_from")


PASSES_START, PASSES, STEP_DAYS, VALID_DAYS = "2020-01-01 12:00:00", 3, 365.25, 365.0
PERIODIC_VERSIONS_SQL = """
SELECT o.entity_no, CAST(i AS INTEGER) AS pass, o.title, o.firstname, o.surname, o.date_of_birth,
       make_timestamp(1577880000000000 + i * 31557600000000 + 31536000000000) AS sys_eff_to,
       make_timestamp(1577880000000000 + i * 31557600000000) AS sys_eff_from
FROM online_rows o, range(3) t(i)
"""


def periodic_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every online person once per yearly pass, restamped with the pass's event and end times."""
    online = read_table(spark, root, "online_rows").select("entity_no", "title", "firstname", "surname",
                                                          "date_of_birth")
    out = restamp(online, PASSES_START, PASSES, STEP_DAYS, VALID_DAYS, time="sys_eff_from",
                  valid_to="sys_eff_to")
    return out.select("entity_no", F.col("pass").cast("int").alias("pass"), "title", "firstname", "surname",
                      "date_of_birth", "sys_eff_to", "sys_eff_from")


def republish_passes(spark: SparkSession, root: str) -> DataFrame:
    """Re-send every online person once per pass as one-row payloads, written to the topic sink."""
    versions = periodic_versions(spark, root)
    records = versions.select("entity_no", "pass", encode_payload(PERSON).alias("value"),
                              F.lit(None).cast("binary").alias("key"))
    run = new_run_dir(spark, "republish_passes")
    records.write.parquet(f"{run}/sent")
    sent = spark.read.parquet(f"{run}/sent")
    write_topic(sent, f"{run}/topic", fmt="parquet")
    return sent.select("entity_no", "pass", "value")


def online_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the topic's valid rows into the online table, then compact it to a new location.

    The current online rows are the base; the decoded topic rows become one upsert batch (one
    folder of rows already reduced per key); compaction writes base plus batches, reduced to
    the newest row per key, to a fresh folder and returns it read from there.
    """
    run = new_run_dir(spark, "online_compaction")
    base = online_rows(read_table(spark, root, "online_rows"), PERSON)
    updates = decoded_rows(topic_records(spark, root))
    upsert_online(updates, PERSON, f"{run}/online", "topic")
    return compact_online(spark, f"{run}/online", PERSON, f"{run}/compacted", base=base)
