"""Newest version per key: the reduction behind the online store, materialization and snapshots.

A version wins by its order columns compared left to right, greatest first, with nulls lowest,
and it wins whole: a null in the winner is never filled from an older version. The reduction is a
max over a struct that starts with the order columns and carries the rest of the row. It is an
ordinary aggregate, so Spark combines partial results on the map side before the shuffle: a key
holding a large share of all rows still sends at most one row per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_W = "__winner"


def version_struct(order: list[str], rest: list[str]) -> Column:
    """Struct whose ordering is the version order: the order columns first, then the payload."""
    return F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    require: list[str] | None = None,
) -> DataFrame:
    """One row per key holding the row greatest by `order`; all columns of df are kept.

    Rows with a null key or a null in any `require` column (default: the first order column,
    the event time) are ignored. Columns not named in keys or order follow the order columns in
    the comparison, so whole-row repeats and input order never change the result.
    """
    require = order[:1] if require is None else require
    rest = [c for c in df.columns if c not in keys and c not in order]
    cond = None
    for c in [*keys, *require]:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    src = df.where(cond) if cond is not None else df
    agg = src.groupBy(*keys).agg(F.max(version_struct(order, rest)).alias(_W))
    return agg.select(*[F.col(k) for k in keys], *[F.col(f"{_W}.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def merge_latest(
    current: DataFrame,
    updates: DataFrame,
    keys: list[str],
    order: list[str],
) -> DataFrame:
    """Upsert: the union of a current table and new rows, reduced to the newest row per key.

    A new row replaces the current one only when it is greater by `order`, so an older update
    never overwrites a newer value, and applying the same updates again changes nothing.
    """
    cols = current.columns
    return latest_per_key(current.select(*cols).unionByName(updates.select(*cols)), keys, order)


def winners_at(
    df: DataFrame,
    keys: list[str],
    time: str,
    order: list[str],
    at: dict[str, Column],
    carry: list[str],
) -> DataFrame:
    """Per key, the newest version at or before each of several instants, in one aggregation.

    `at` maps an output prefix to an instant; the result has keys and, per prefix p, a struct
    column p holding the winner among rows with time <= instant (null when there is none). Keys
    without a version by the greatest instant are left out, and the scan skips later versions.
    """
    rest = [c for c in carry if c not in order]
    v = version_struct(order, rest)
    last = F.greatest(*at.values()) if len(at) > 1 else next(iter(at.values()))
    src = df.where(F.col(time) <= last)
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    aggs = [F.max(F.when(F.col(time) <= instant, v)).alias(p) for p, instant in at.items()]
    return src.groupBy(*keys).agg(*aggs)
