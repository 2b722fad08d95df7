"""Keeping a training set up to date when history arrives late.

A training row can change only if a late version of its key lies at or before its time and within the TTL. So the rows are
first matched with the late versions alone, which are few, and only those that find one are matched with the older history.
The late version replaces the old answer where it is greater in the version order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecask.functions.times import ts_lit
from timecask.operators.asof import asof_join
from timecask.views import FeatureView


def _matched(rows: DataFrame, history: DataFrame, view: FeatureView, time: str, prefix: str, few_keys: bool) -> DataFrame:
    """Add the match of each row as one struct, in version order; null without a match."""
    order = view.history_order()[1:]
    joined = asof_join(rows, history, keys=view.keys, request_time=time, history_time=view.timestamp_field,
                       columns={c: f"{prefix}{c}" for c in order}, order=order, ttl=view.ttl,
                       matched_time=f"{prefix}{view.timestamp_field}", restrict_history=few_keys)
    names = view.history_order()
    match = F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in names])
    return joined.select(*rows.columns, F.when(F.col(f"{prefix}{view.timestamp_field}").isNotNull(), match).alias(prefix))


def touched_rows(rows: DataFrame, history: DataFrame, view: FeatureView, time: str, built: datetime | str) -> DataFrame:
    """Training rows for which history loaded at or after `built` holds a version within the TTL, with that version as `late`.

    rows have the view's keys and the column `time`, no column of which may be called `late` or `old`.
    """
    late = history.where(F.col(view.load_time) >= ts_lit(built))
    return _matched(rows, late, view, time, "late", few_keys=False).where(F.col("late").isNotNull())


def changed_rows(touched: DataFrame, history: DataFrame, view: FeatureView, time: str, built: datetime | str) -> DataFrame:
    """Of touched rows those whose answer changes, with their new match as `late` and the one before `built` as `old`.

    touched is read more than once, so it should have been written. Answers that differ only in their load time are equal.
    """
    before = history.where(F.coalesce(F.col(view.load_time) < ts_lit(built), F.lit(True)))
    both = _matched(touched, before, view, time, "old", few_keys=True)

    def answer(match: str) -> F.Column:
        return F.struct(*[F.col(f"{match}.{c}") for c in [view.timestamp_field, *view.feature_names]])
    return both.where(F.col("old").isNull() | ((F.col("late") > F.col("old")) & ~answer("late").eqNullSafe(answer("old"))))
