"""Jobs over the update topic: validation, decoding, quarantine, delivery audits, republishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.functions.payloads import accept_repeated_members, check_values, encode_payload, explode_rows, parse_any, wrap_envelope
from timecask.functions.times import utc_date
from timecask.operators.running import newest_before
from timecask.plans.tables import new_run_dir, read_table, table_path, write_and_read
from timecask.sources.online import online_rows, path_exists
from timecask.sources.quarantine import recovered_rows, redrive
from timecask.sources.topic import RECORD_ID, read_topic, write_topic
from timecask.views import PERSON

VIEW_COLUMNS = PERSON.view_columns


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, table_path(root, "topic_records"), fmt="parquet")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redeliveries of a record are copies of it."""
    return records.dropDuplicates(RECORD_ID)


def checked_records(records: DataFrame, with_rows: bool = True) -> DataFrame:
    """Distinct records with reason (null when valid), n_rows and rows (typed view rows).

    Without rows the checks come first, so that only their small results are shuffled to find repeats.
    """
    records = records.select(*RECORD_ID, "timestamp", "value")
    if not with_rows:
        return distinct_records(check_values(records, "value", PERSON, rows=None).drop("value"))
    return check_values(distinct_records(records), "value", PERSON).drop("value")


def decoded_rows(records: DataFrame) -> DataFrame:
    """Typed view rows of every valid distinct record, with record metadata and list position."""
    chk = checked_records(records).drop("reason", "n_rows")
    return explode_rows(chk, "rows", PERSON)


def validate_topic_payloads(spark: SparkSession, root: str) -> DataFrame:
    """A verdict per distinct record: valid or not, the first failing check, and its row count."""
    return checked_records(topic_records(spark, root), with_rows=False).select(
        "topic", "partition", "offset", F.col("reason").isNull().alias("valid"), "reason", "n_rows")


def decode_topic_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Typed view rows of every valid distinct record, one per list position."""
    return decoded_rows(topic_records(spark, root)).select("partition", "offset", "pos", *VIEW_COLUMNS)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct invalid records per first failing check."""
    return (checked_records(topic_records(spark, root), with_rows=False).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("records")))


def redrive_quarantine(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Recover rejected records that hold single values where lists belong, and push their rows online.

    Returns all rows recovered so far. Given the folder of an earlier run, records recovered there are left as they are.
    """
    run = run or new_run_dir(spark, "redrive_quarantine")
    recs = distinct_records(topic_records(spark, root)).select(*RECORD_ID, "timestamp", "value")
    rejected = check_values(recs, "value", PERSON, rows=None).where(F.col("reason").isNotNull()).drop("n_rows")
    if not path_exists(spark, f"{run}/base"):
        online_rows(read_table(spark, root, "online_rows"), PERSON).write.parquet(f"{run}/base")
    redrive(rejected, PERSON, run)
    return recovered_rows(spark, run, PERSON).select(*RECORD_ID, "pos", *VIEW_COLUMNS)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Decoded rows that arrive after a newer version of the same person was already received.

    Arrival order is (record time, partition, offset); rows of one record do not see each other.
    """
    rows = decoded_rows(topic_records(spark, root)).select(
        "timestamp", "partition", "offset", "pos", "entity_no", "sys_eff_from")
    rows = write_and_read(spark, rows, "late_arrivals")
    seen = newest_before(rows, keys=["entity_no"], arrival=["timestamp", "partition", "offset"],
                         record=[], value="sys_eff_from", out="newest_seen")
    return (seen.where(F.col("newest_seen") > F.col("sys_eff_from"))
            .select("partition", "offset", "pos", "entity_no", "sys_eff_from", "newest_seen"))


DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT (key, value, topic, "partition", "offset", "timestamp", timestampType)) = 1 AS identical
FROM topic_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once, with the number of copies and whether all are equal."""
    recs = topic_records(spark, root)
    whole = F.struct(*[F.col(c) for c in recs.columns])
    return (recs.groupBy(*RECORD_ID)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(whole).alias("__lo"), F.max(whole).alias("__hi"))
            .where(F.col("copies") > 1)
            .select(*RECORD_ID, "copies", F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical")))


INSPECT_TOPIC_RECORDS_SQL = """
SELECT decode(key) AS key_text, decode(value) AS value_text, topic, "partition", "offset", "timestamp"
FROM topic_records
"""


def inspect_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its key and value as text and its metadata; nothing is parsed."""
    def text(c: str):
        return F.when(F.col(c).isNotNull(), F.make_valid_utf8(F.col(c).cast("string")))
    return topic_records(spark, root).select(
        text("key").alias("key_text"), text("value").alias("value_text"),
        "topic", "partition", "offset", "timestamp")


def republish_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish every history row as a one-row payload (times in epoch seconds) and read it back."""
    hist = read_table(spark, root, "person_history")
    records = hist.select(F.lit(None).cast("binary").alias("key"), encode_payload(PERSON).alias("value"))
    target = new_run_dir(spark, "republish_history")
    write_topic(records, target, fmt="parquet")
    return spark.read.parquet(target).select("key", "value")


def wrap_envelopes(spark: SparkSession, root: str, source: str = "person_push",
                   to: str = "online") -> DataFrame:
    """Wrap each JSON record value in a push envelope naming a source and direction.

    Values that are not JSON are written to a report (envelope_rejects lists them too).
    """
    recs = topic_records(spark, root).where(F.col("value").isNotNull())
    accept_repeated_members(recs)
    envelope_rejects(spark, root).write.parquet(new_run_dir(spark, "envelope_rejects"))
    return (recs.select("partition", "offset", F.col("value").cast("string").alias("__text"),
                        F.is_valid_utf8("value").alias("__utf8"))
            .where(F.col("__utf8") & parse_any(F.col("__text")).isNotNull())
            .select("partition", "offset", wrap_envelope(F.col("__text"), source, to).alias("body")))


def envelope_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Record values that cannot be wrapped because they are not JSON text."""
    recs = topic_records(spark, root).where(F.col("value").isNotNull())
    accept_repeated_members(recs)
    text = F.col("value").cast("string")
    ok = F.is_valid_utf8("value") & parse_any(text).isNotNull()
    return recs.where(~ok).select(*RECORD_ID, F.lit("not_json").alias("reason"))


def approx_entities_per_day(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct persons per UTC day of record time among decoded stream rows.

    HLL sketches (2^lg_config_k buckets, about 1.04 / 2^(lg_config_k/2) relative standard
    error, 0.8% at 14) merge on the map side, so each task sends one sketch per day. At small
    counts the sketch keeps a list of hashed keys, so a quiet day is counted exactly.
    """
    rows = decoded_rows(topic_records(spark, root))
    return (rows.groupBy(utc_date("timestamp").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("entity_no", lg_config_k)).cast("double")
                 .alias("approx_entities")))
