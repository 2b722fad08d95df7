"""Jobs over received push requests: checking, unwrapping, routing to views and applying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.functions.payloads import check_envelopes, explode_rows, route_views
from timecask.operators.latest import latest_per_key
from timecask.plans.tables import new_run_dir, read_table, table_path, write_and_read
from timecask.plans.topic import decoded_rows, topic_records
from timecask.sources.history import EVENT_DATE, with_event_date
from timecask.sources.online import online_rows
from timecask.views import PERSON, FeatureView, load_views

VIEW_COLUMNS = PERSON.view_columns
TO_ONLINE = ("online", "online_and_offline")
TO_OFFLINE = ("offline", "online_and_offline")


def _views(spark: SparkSession, root: str) -> dict[str, FeatureView]:
    return load_views(spark, table_path(root, "feature_views"))


def checked_requests(requests: DataFrame, views: dict[str, FeatureView],
                     rows_with_null_keys: bool = False) -> DataFrame:
    """Push requests with their envelope check (reason null when accepted) and typed rows."""
    sources = sorted({v.push_source_name for v in views.values() if v.push_source_name})
    return check_envelopes(requests, "body", PERSON, sources, rows_with_null_keys=rows_with_null_keys)


def checked_push_requests(spark: SparkSession, root: str, rows_with_null_keys: bool = False) -> tuple[DataFrame, dict]:
    views = _views(spark, root)
    reqs = read_table(spark, root, "push_requests").select("request_id", "received_at", "body")
    return checked_requests(reqs, views, rows_with_null_keys), views


def rejected_push_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that cannot be applied, each with the first reason, retries included."""
    chk, _ = checked_push_requests(spark, root)
    return chk.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")


def unwrap_push_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Source name, direction and typed payload rows of every request with a readable payload."""
    chk, _ = checked_push_requests(spark, root, rows_with_null_keys=True)
    rows = chk.where(F.col("rows").isNotNull()).select(
        "request_id", "received_at", "push_source_name", "to", "rows")
    return explode_rows(rows, "rows", PERSON)


def route_push_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted request once per view its source feeds, with direction and row count."""
    chk, views = checked_push_requests(spark, root)
    ok = chk.where(F.col("reason").isNull())
    return ok.select("request_id", "received_at",
                     F.explode(route_views(F.col("source"), list(views.values()))).alias("view_name"),
                     "direction", "n_rows")


def routed_rows(chk: DataFrame, views: dict[str, FeatureView], directions: tuple[str, ...],
                online_only: bool = False) -> DataFrame:
    """view_name and view columns of every row of accepted requests sent in one of directions.

    A retry repeats an earlier request's id and body; it is dropped so it adds nothing.
    """
    targets = [v for v in views.values() if v.online or not online_only]
    ok = (chk.where(F.col("reason").isNull() & F.col("direction").isin(*directions))
          .dropDuplicates(["request_id", "body"]))
    per_view = ok.select(F.explode(route_views(F.col("source"), targets)).alias("view_name"), "rows")
    return explode_rows(per_view, "rows", PERSON).select("view_name", *VIEW_COLUMNS)


def push_offline_rows(spark: SparkSession, root: str) -> DataFrame:
    """Append the rows of accepted offline pushes to each routed view's history; return them.

    The histories are written under a fresh run folder as view_name=<view>/event_date=<date>;
    the result is read back from there.
    """
    chk, views = checked_push_requests(spark, root)
    run = new_run_dir(spark, "push_offline_rows")
    rows = with_event_date(routed_rows(chk, views, TO_OFFLINE), PERSON)
    rows.hint("rebalance", "view_name", EVENT_DATE).write.partitionBy("view_name", EVENT_DATE).parquet(f"{run}/history")
    # With its schema given, a history without files reads as no rows.
    return spark.read.schema(rows.schema).parquet(f"{run}/history").select("view_name", *VIEW_COLUMNS)


def push_request_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Apply push requests to the stores and return the resulting online tables.

    Requests are checked once and the checked table is written to the run folder; rejected ones
    are listed with their reason. Offline rows are appended to each routed view's history
    (folders view_name=<view>/event_date=<date>). Online rows go to every online view fed by the
    source: view person starts from the current online rows, other views from nothing, and each
    (view, key) keeps the newest version by (event time, features). All views are reduced in
    one aggregation. Retries add nothing and the reduction ignores order and repeats, so running
    the job again over the same requests gives the same tables.
    """
    checked, views = checked_push_requests(spark, root)
    chk = write_and_read(spark, checked, "push_request_checks")
    run = new_run_dir(spark, "push_request_ingest")
    chk.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason") \
        .write.parquet(f"{run}/rejected")
    offline = with_event_date(routed_rows(chk, views, TO_OFFLINE), PERSON)
    offline.hint("rebalance", "view_name", EVENT_DATE).write \
        .partitionBy("view_name", EVENT_DATE).parquet(f"{run}/history")
    routed = routed_rows(chk, views, TO_ONLINE, online_only=True)
    base = online_rows(read_table(spark, root, "online_rows"), PERSON) \
        .select(F.lit(PERSON.name).alias("view_name"), *VIEW_COLUMNS)
    tables = latest_per_key(base.unionByName(routed), ["view_name", *PERSON.keys], PERSON.online_order())
    tables.write.partitionBy("view_name").parquet(f"{run}/online")
    return spark.read.parquet(f"{run}/online").select("view_name", *VIEW_COLUMNS)


def online_state_all_inlets(spark: SparkSession, root: str) -> DataFrame:
    """The person online table after both inlets, the update topic and accepted online pushes."""
    chk, views = checked_push_requests(spark, root)
    person_views = {PERSON.name: views[PERSON.name]} if PERSON.name in views else {}
    pushed = routed_rows(chk, person_views, TO_ONLINE).drop("view_name")
    streamed = decoded_rows(topic_records(spark, root)).select(*VIEW_COLUMNS)
    current = online_rows(read_table(spark, root, "online_rows"), PERSON)
    allrows = current.unionByName(streamed).unionByName(pushed)
    return latest_per_key(allrows, PERSON.keys, PERSON.online_order())
