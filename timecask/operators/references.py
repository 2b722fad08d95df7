"""Retrieval of features named as view:feature over any number of views."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecask.operators.retrieval import online_features, training_set
from timecask.views import FeatureView, select_features


def resolve_references(references: Iterable[str], views: Mapping[str, FeatureView]) -> dict[str, list[str]]:
    """Features by view, in the order of the references; unknown views and features and repeats are refused."""
    by_view: dict[str, list[str]] = {}
    for reference in references:
        view, colon, _ = reference.partition(":")
        if not colon or view not in views:
            raise ValueError(f"reference {reference!r} names no known view")
        by_view.setdefault(view, []).append(reference)
    return {view: select_features(views[view], own) for view, own in by_view.items()}


def historical_by_reference(entities: DataFrame, references: Iterable[str], views: Mapping[str, FeatureView],
                            histories: Mapping[str, DataFrame], entity_time: str) -> DataFrame:
    """Add view__feature for each reference: its value at the row's time, within the view's TTL.

    histories has a DataFrame for the name of each history table. Views over one history share a join.
    """
    wanted = resolve_references(references, views)
    return training_set(entities, [(views[v], histories[views[v].history_table], fs) for v, fs in wanted.items()], entity_time)


def online_by_reference(entities: DataFrame, references: Iterable[str], views: Mapping[str, FeatureView],
                        tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add view__feature for each reference: its current value, however old. tables has the online table of each view."""
    out = entities
    for name, features in resolve_references(references, views).items():
        own = tables[name].select(*views[name].keys, *[F.col(f).alias(f"{name}__{f}") for f in features])
        out = online_features(out, own, views[name], [f"{name}__{f}" for f in features])
    return out
