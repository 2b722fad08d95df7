"""Feature retrieval: point-in-time training sets over one or more views, and current-value lookups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecask.functions.times import seconds_interval, ts_lit
from timecask.operators.asof import DEFAULT_BUCKET, asof_join
from timecask.views import FeatureView

_SAME = object()


def _order(view: FeatureView, history: DataFrame) -> list[str]:
    lead = [view.load_time] if view.load_time and view.load_time in history.columns else []
    return lead + view.feature_names


def historical_features(
    entities: DataFrame,
    history: DataFrame,
    view: FeatureView,
    features: list[str] | None = None,
    entity_time: str | None = None,
    ttl: timedelta | None | object = _SAME,
    matched_time: str | None = None,
    prefix: str = "",
    bucket: timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """Point-in-time join of an entity frame with one view's history.

    Each entity row (keys and a request time, default the view's timestamp column name) gets the
    newest history version no later than its time and, when the view has a TTL, no older than
    time - ttl. Version order is event time, then the load-time column when history has it, then
    the feature values. Requested features are added as prefix + name.
    """
    features = features or view.feature_names
    return asof_join(
        entities, history,
        keys=view.keys,
        request_time=entity_time or view.timestamp_field,
        history_time=view.timestamp_field,
        columns={f: prefix + f for f in features},
        order=_order(view, history),
        ttl=view.ttl if ttl is _SAME else ttl,
        matched_time=matched_time,
        bucket=bucket,
    )


def training_set(
    entities: DataFrame,
    sources: list[tuple[FeatureView, DataFrame, list[str]]],
    entity_time: str,
    separator: str = "__",
    bucket: timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """Point-in-time join with features from several views, named view + separator + feature.

    Views reading the same history DataFrame share one as-of join: the unbounded match is found
    once and each view keeps it only within its own TTL.
    """
    groups: dict[int, list[tuple[FeatureView, DataFrame, list[str]]]] = {}
    for src in sources:
        groups.setdefault(id(src[1]), []).append(src)
    out = entities
    base_cols = entities.columns
    for gi, group in enumerate(groups.values()):
        first_view, history, _ = group[0]
        needed = sorted({f for _, _, fs in group for f in fs})
        tcol = f"__ts{gi}"
        joined = asof_join(
            out, history,
            keys=first_view.keys,
            request_time=entity_time,
            history_time=first_view.timestamp_field,
            columns={f: f"__g{gi}_{f}" for f in needed},
            order=_order(first_view, history),
            ttl=None,
            newest_time=tcol,
            bucket=bucket,
        )
        sel = [F.col(c) for c in out.columns]
        for view, _, fs in group:
            fresh = F.col(tcol).isNotNull()
            if view.ttl is not None:
                fresh = fresh & (F.col(tcol) >= F.col(entity_time).cast(history.schema[view.timestamp_field].dataType)
                                 - seconds_interval(view.ttl.total_seconds()))
            sel += [F.when(fresh, F.col(f"__g{gi}_{f}")).alias(f"{view.name}{separator}{f}") for f in fs]
        out = joined.select(*sel)
    return out.select(*base_cols, *[c for c in out.columns if c not in base_cols])


def online_features(
    entities: DataFrame,
    online: DataFrame,
    view: FeatureView,
    features: list[str] | None = None,
    matched_time: str | None = None,
    prefilter: bool = False,
) -> DataFrame:
    """Current feature values by key: a left join of the entity rows with the online table.

    One output row per entity row, null features on a miss or a null key; no TTL applies, so old
    values are still served. The online side has one row per key, so a key repeated many times
    on the entity side is the only skew; adaptive execution splits such a partition of the
    preserved side, and broadcasts the online side when its measured size is small.

    prefilter first reduces the online table to the keys the entity rows ask for (a semi-join
    whose small key side adaptive execution broadcasts), so a small batch of keys does not
    shuffle a large online table; use it when the entity rows are few, as in a micro-batch.
    """
    features = features or view.feature_names
    keys = view.keys
    if prefilter:
        wanted = entities.select(*keys).where(
            F.greatest(*[F.col(k).isNotNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNotNull()
        ).distinct()
        online = online.join(wanted, keys, "left_semi")
    right = online.select(
        *[F.col(k).alias(f"__ok_{k}") for k in keys],
        *[F.col(f).alias(f"__of_{f}") for f in features],
        *([F.col(view.timestamp_field).alias("__ots")] if matched_time else []),
    )
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"__ok_{k}")
        cond = c if cond is None else cond & c
    joined = entities.join(right, cond, "left")
    sel = [F.col(c) for c in entities.columns] + [F.col(f"__of_{f}").alias(f) for f in features]
    if matched_time:
        sel.append(F.col("__ots").alias(matched_time))
    return joined.select(*sel)


def entity_frame(keys: DataFrame, at, column: str) -> DataFrame:
    """Stamp every row of a key table with one request time, giving an entity frame.

    at is a datetime (naive means UTC) or UTC text; the frame feeds historical_features.
    """
    return keys.withColumn(column, ts_lit(at))
