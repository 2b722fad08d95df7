"""Operators over a key's sequence of versions: validity intervals, snapshots, periodic restamps."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timecask.functions.times import seconds_interval, shift_days, time_bucket, ts_lit, utc_date
from timecask.operators.asof import DEFAULT_BUCKET
from timecask.operators.latest import latest_per_key
from timecask.sources.history import EVENT_DATE



def version_intervals(
    df: DataFrame,
    keys: list[str],
    time: str,
    order: list[str],
    carry: list[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    bucket: timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """One row per (key, time) winner with the interval it holds: [time, next time of the key).

    The winner per (key, time) is the row greatest by `order` (after time), nulls lowest. The
    last version of a key has a null end. The next time is found inside (key, time bucket) cells;
    for a cell's last version it is the first time of the key's next non-empty cell, taken from a
    per-cell summary and added to the cell as an end marker. A key with very many versions is
    thus spread over many tasks.
    """
    dtype = df.schema[time].dataType
    width = bucket // timedelta(microseconds=1)
    cond = F.col(time).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    rest = [c for c in carry if c not in order]
    v = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    w1 = (df.where(cond).groupBy(*keys, time).agg(F.max(v).alias("__v"))
          .withColumn("__b", time_bucket(F.col(time), dtype, width)))
    firsts = w1.groupBy(*keys, "__b").agg(F.min(time).alias("__first"))
    nxt = F.lead("__first").over(Window.partitionBy(*keys).orderBy("__b"))
    markers = (firsts.withColumn("__next", nxt).where(F.col("__next").isNotNull())
               .select(*keys, "__b", F.col("__next").alias(time), F.lit(1).alias("__marker")))
    cells = w1.withColumn("__marker", F.lit(0)).unionByName(markers, allowMissingColumns=True)
    cell = Window.partitionBy(*keys, "__b").orderBy(time)
    out = cells.withColumn("__to", F.lead(time).over(cell)).where(F.col("__marker") == 0)
    return out.select(
        *keys, F.col(time).alias(valid_from), F.col("__to").alias(valid_to),
        *[F.col(f"__v.{c}").alias(c) for c in carry],
    )


def snapshot_at(
    df: DataFrame,
    keys: list[str],
    time: str,
    order: list[str],
    at: datetime | str,
    ttl: timedelta | None,
) -> DataFrame:
    """Every key's newest version at an instant, within the TTL; keys without one are absent.

    The time window is a plain filter on the event time, which reaches the Parquet scan.
    """
    cond = F.col(time) <= ts_lit(at)
    if EVENT_DATE in df.columns:
        cond = cond & (F.col(EVENT_DATE) <= utc_date(ts_lit(at)))
    if ttl is not None:
        cond = cond & (F.col(time) >= ts_lit(at) - seconds_interval(ttl.total_seconds()))
        if EVENT_DATE in df.columns:
            cond = cond & (F.col(EVENT_DATE) >= utc_date(ts_lit(at) - seconds_interval(ttl.total_seconds())))
    return latest_per_key(df.where(cond), keys, [time, *order])


def periodic_versions(
    df: DataFrame,
    start: datetime | str,
    passes: int,
    step_days: float,
    valid_days: float,
    time: str,
    valid_to: str,
    pass_col: str = "pass",
) -> DataFrame:
    """Restamp every row once per pass: time = start + i * step_days, valid_to = time + valid_days.

    Each input row is exploded into `passes` rows (no join), keeping its other columns.
    """
    out = df.withColumn(pass_col, F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    out = out.withColumn(time, shift_days(ts_lit(start), F.col(pass_col).cast("double") * F.lit(float(step_days))))
    return out.withColumn(valid_to, shift_days(F.col(time), valid_days))
