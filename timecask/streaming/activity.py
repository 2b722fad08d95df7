"""A feature view computed from raw events: what each user did on a day.

A day's features count from the midnight that ends it, so that a point-in-time join never sees an unfinished day. Events may come
late, in any order and more than once. So the stream keeps a log of the events by day, and each micro-batch computes anew the days
that it touches, for its own users, from the distinct events in the log. The result goes to the view's history as a newer version
of the row, and to the online table. A day's distinct events only grow, so of several versions the one with most events is valid;
that is also the version order of the view, which makes point-in-time joins and online tables take it without further steps.

Every batch writes to folders of its own, which a repeated batch overwrites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from timecask.functions.times import epoch_micros
from timecask.operators.latest import latest_per_key
from timecask.sources.online import read_online, upsert_online
from timecask.streaming.ingest import batch_names
from timecask.views import FeatureView

USER_ACTIVITY = FeatureView(
    name="user_activity",
    join_keys=("user_id",),
    timestamp_field="feature_ts",
    features=(("events", "Int64"), ("purchases", "Int64"), ("purchase_value", "Float64")),
    entity_name="user",
)

EVENTS = T.StructType().add("event_id", "long").add("ts", "timestamp_ntz").add("user_id", "long").add("event_type", "string") \
    .add("value", "double").add("props", "string")
_DAY = 86_400_000_000


def _day(ts: str) -> Column:
    """Days from 1970-01-01 to the day of a UTC time without time zone."""
    micros = epoch_micros(ts, T.TimestampNTZType())
    return ((micros - F.pmod(micros, F.lit(_DAY))) / F.lit(_DAY)).cast("int")


def daily_activity(events: DataFrame) -> DataFrame:
    """One row per user and day with events, repeated rows counted once; events have the columns of EVENTS."""
    purchase = F.col("event_type") == "purchase"
    days = (events.select(*EVENTS.names).dropna(subset=["user_id", "ts"]).distinct().groupBy("user_id", _day("ts").alias("day"))
            .agg(F.count("*").alias("events"), F.count_if(purchase).alias("purchases"),
                 F.coalesce(F.sum(F.when(purchase, F.col("value"))), F.lit(0.0)).alias("purchase_value")))
    ends = F.timestamp_micros((F.col("day") + 1).cast("long") * F.lit(_DAY))
    return days.withColumn("feature_ts", ends).select(*USER_ACTIVITY.view_columns)


def start_activity(stream: DataFrame, run: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a named query that keeps history and online table of USER_ACTIVITY in the run folder up to date with a stream of events.

    Started again over the same folder, it goes on from its checkpoint.
    """
    checkpoint, log = f"{run}/checkpoint", f"{run}/events"
    named = batch_names(checkpoint)
    logged = T.StructType([*EVENTS, T.StructField("day", T.IntegerType())])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, named(batch, batch_id)
        events = batch.select(*EVENTS.names).dropna(subset=["user_id", "ts"]).distinct().withColumn("day", _day("ts"))
        # Few files per day, while a day with a large share of the events is split.
        events.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{log}/batch={own}")
        arrived = spark.read.schema(logged).parquet(f"{log}/batch={own}")
        days = [day for (day,) in arrived.select("day").distinct().collect()]  # bounded by the calendar
        # Naming the days lets Spark read only their folders of the log.
        known = spark.read.schema(logged).parquet(log).where(F.col("day").isin(days))
        known = known.join(arrived.select("user_id", "day").distinct(), ["user_id", "day"], "left_semi")
        daily_activity(known).write.mode("overwrite").parquet(f"{run}/history/batch={own}")
        upsert_online(spark.read.schema(USER_ACTIVITY.schema()).parquet(f"{run}/history/batch={own}"), USER_ACTIVITY, f"{run}/online", own)

    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_activity(spark: SparkSession, run: str) -> DataFrame:
    """The view's history: the valid version of every user and day."""
    versions = spark.read.schema(USER_ACTIVITY.schema()).parquet(f"{run}/history").select(*USER_ACTIVITY.view_columns)
    return latest_per_key(versions, ["user_id", "feature_ts"], USER_ACTIVITY.feature_names)


def read_current_activity(spark: SparkSession, run: str) -> DataFrame:
    """The view's online table: each user's newest day."""
    return read_online(spark, f"{run}/online", USER_ACTIVITY)
