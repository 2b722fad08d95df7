"""Jobs over retrieval request documents: decoding, bulk serving and online hit rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.functions.requests import HISTORICAL, ONLINE, check_requests, entity_frame, mask_unrequested
from timecask.functions.times import utc_date
from timecask.operators.asof import asof_join
from timecask.operators.retrieval import online_features
from timecask.plans.tables import new_run_dir, read_table, write_and_read
from timecask.plans.topic import decoded_rows, topic_records
from timecask.views import PERSON

FEATURES = PERSON.feature_names


def _checked(spark: SparkSession, root: str) -> DataFrame:
    reqs = read_table(spark, root, "feature_requests").select("request_id", "received_at", "endpoint", "body")
    return check_requests(reqs, "body", "endpoint", PERSON, key="entity_no")


def decode_retrieval_requests(spark: SparkSession, root: str) -> DataFrame:
    """Entity frames of request documents: one row per key position, with the request time."""
    frame = entity_frame(_checked(spark, root), key="entity_no")
    return frame.select("request_id", "endpoint", "pos", "entity_no", "features", "at")


def request_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Documents that cannot be served, with the reason."""
    chk = _checked(spark, root)
    return chk.where(F.col("reason").isNotNull()).select("request_id", "endpoint", "received_at", "reason")


def _servable(spark: SparkSession, root: str, endpoint: str) -> DataFrame:
    """Entity frame of the valid documents of one endpoint; the invalid ones are reported.

    The report (request_id, endpoint, received_at, reason) is written to a fresh run folder.
    """
    # Joins read their requests several times, so the documents are checked once and written.
    checked = write_and_read(spark, _checked(spark, root).where(F.col("endpoint") == endpoint).drop("body"), "request_checks")
    checked.where(F.col("reason").isNotNull()).select("request_id", "endpoint", "received_at", "reason") \
        .write.parquet(f"{new_run_dir(spark, 'request_rejects')}")
    return entity_frame(checked.where(F.col("reason").isNull()), key="entity_no")


def serve_online_requests(spark: SparkSession, root: str) -> DataFrame:
    """Current values of the requested features for every key of valid online documents.

    Unrequested features are null; a key missing from the store gives nulls. Invalid documents
    are written to a report with their reason (request_rejects lists them too).
    """
    frame = _servable(spark, root, ONLINE).select("request_id", "pos", "entity_no", "features")
    online = read_table(spark, root, "online_rows")
    served = online_features(frame, online, PERSON)
    return served.select("request_id", "pos", "entity_no", *mask_unrequested(F.col("features"), PERSON))


def serve_historical_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requested features as of each valid historical document's time, within the one-day TTL.

    Documents name few keys of the whole history, so history is first narrowed to those keys.
    """
    frame = _servable(spark, root, HISTORICAL).select("request_id", "pos", "entity_no", "at", "features")
    history = read_table(spark, root, "person_history")
    served = asof_join(frame, history, keys=["entity_no"], request_time="at", history_time="sys_eff_from",
                       columns={f: f for f in FEATURES}, order=PERSON.history_order()[1:], ttl=PERSON.ttl,
                       restrict_history=True)
    return served.select("request_id", "pos", "entity_no", "at", *mask_unrequested(F.col("features"), PERSON))


def online_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of receipt: key positions of valid online documents and how many are stored."""
    frame = _servable(spark, root, ONLINE).select("received_at", "entity_no")
    stored = read_table(spark, root, "online_rows").select(F.col("entity_no").alias("__k"),
                                                           F.lit(1).alias("__hit"))
    j = frame.join(stored, frame["entity_no"] == stored["__k"], "left")
    return (j.groupBy(utc_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("keys"), F.count("__hit").alias("hits")))


def replay_online_answers(spark: SparkSession, root: str) -> DataFrame:
    """What each valid online document was answered: the newest version per key among updates that had arrived on its receipt."""
    frame = _servable(spark, root, ONLINE).select("request_id", "pos", "entity_no", "received_at", "features")
    # The join reads the updates several times, so they are decoded once and written.
    updates = write_and_read(spark, decoded_rows(topic_records(spark, root)).select("timestamp", *PERSON.view_columns), "arrived_updates")
    answers = asof_join(frame, updates, keys=PERSON.keys, request_time="received_at", history_time=PERSON.timestamp_field,
                        columns={f: f for f in FEATURES}, order=FEATURES, matched_time="feature_ts", known_from="timestamp",
                        restrict_history=True)
    return answers.select("request_id", "pos", "entity_no", *mask_unrequested(F.col("features"), PERSON), "feature_ts")
