"""Materialization: loading a range of history into the online table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecask.functions.times import ts_lit, utc_date
from timecask.operators.latest import latest_per_key
from timecask.sources.history import EVENT_DATE
from timecask.sources.online import materialize_into
from timecask.views import FeatureView


def in_range(history: DataFrame, view: FeatureView, start, end) -> DataFrame:
    """Rows with start <= event time < end, so adjacent ranges tile.

    When the history carries the event-date partition column, the matching date predicate is
    added as well, so only the partitions of the range are listed and read.
    """
    t = F.col(view.timestamp_field)
    cond = (t >= ts_lit(start)) & (t < ts_lit(end))
    if EVENT_DATE in history.columns:
        d = F.col(EVENT_DATE)
        cond = cond & (d >= utc_date(ts_lit(start))) & (d <= utc_date(ts_lit(end)))
    return history.where(cond)


def materialize(history: DataFrame, current: DataFrame, view: FeatureView, start, end,
                time_column: str | None = None) -> DataFrame:
    """Load the newest version per key among history rows with start <= time < end.

    time_column selects the rows (default the event time; a load-time column selects newly
    loaded rows whatever their event time). The newest candidate per key, by the offline version
    order, replaces the online row only when it is greater by (event time, features), so an old
    version loaded late never overwrites a newer online value. No TTL applies.
    """
    if time_column is None or time_column == view.timestamp_field:
        cand = in_range(history, view, start, end)
    else:
        tcol = F.col(time_column)
        cand = history.where((tcol >= ts_lit(start)) & (tcol < ts_lit(end)))
    order = [view.timestamp_field] + ([view.load_time] if view.load_time in history.columns else []) \
        + view.feature_names
    newest = latest_per_key(cand, view.keys, order)
    return materialize_into(current, newest, view)
