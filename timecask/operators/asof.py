"""Point-in-time (as-of) left join: each request row gets the newest history version at its time.

For a request (key, t) the match is the history row with the same key and the greatest
(time, order...) among rows with time <= t; with a TTL the match must also have time >= t - ttl.
A TTL match is therefore the unbounded match, kept only when it is fresh enough, so one plan
serves every TTL. Every request row yields exactly one output row (duplicates and extra columns
kept); a null key or time on either side never matches.

Most keys have few rows. For them one window per key, ordered by (time, side), carries the newest version so far onto the
requests: history and requests are shuffled once. Keys of more than CROWDED_ROWS rows are found by counting and take a plan
that spreads each over many tasks:

1. History is reduced to one winner per (key, time) with a partial aggregate, so piles of rows
   sharing one instant (bulk loads) collapse on the map side.
2. Time is cut into buckets; a cell is (key, bucket). Within a cell, a window ordered by
   (time, side) carries the last history version forward onto the requests. A key's timeline is
   spread over many cells, and so over many tasks, instead of one window partition per key.
3. A request's match may lie in an earlier bucket. Per (key, bucket) the newest version is
   aggregated (one row per non-empty cell), and a running max over a key's cells gives each
   request cell its carry-in, which enters the cell as its first row. That summary has one row
   per non-empty cell, bounded by the time span over the bucket width for any key.
4. Only distinct request instants (key, time) enter the cells; request rows then take their
   instant's match through a left equi-join, so many requests at one instant (a common pattern
   right after bulk loads) cost one match.

For all keys, history is read only up to the latest request, and with a TTL from one TTL before the earliest:
two one-row subqueries over the requests, which the scan uses as filters. Where the caller also
asks about older or later versions (key_known, newest_time), that side stays open.

No pairs of rows are formed and nothing is collected. Only the crowded keys are broadcast, of which there is at most one
per CROWDED_ROWS rows, and what adaptive execution measures small enough.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timecask.functions.times import seconds_interval, time_bucket

DEFAULT_BUCKET = timedelta(hours=1)
#: Rows of history and requests from which on a key is spread over several tasks.
CROWDED_ROWS = 100_000

def asof_join(
    requests: DataFrame,
    history: DataFrame,
    keys: list[str],
    request_time: str,
    history_time: str,
    columns: dict[str, str],
    order: list[str] | None = None,
    ttl: timedelta | None = None,
    matched_time: str | None = None,
    history_keys: list[str] | None = None,
    bucket: timedelta = DEFAULT_BUCKET,
    key_known: str | None = None,
    newest_time: str | None = None,
    restrict_history: bool = False,
    known_from: str | None = None,
) -> DataFrame:
    """Left as-of join of requests with history.

    keys / history_keys: equi-join key columns on each side (history_keys defaults to keys).
    columns: history column -> output column name, carried from the match (null without one).
    order: tie-break columns after history_time, greatest wins, nulls lowest; columns carried but
    not listed follow them, so the winner is deterministic.
    matched_time: output name for the match's history_time, if wanted.
    key_known: output name for a flag telling whether the key has any history row at all.
    newest_time: output name for the time of the newest version at or before the request,
    ignoring the TTL (tells an expired match from no match).
    restrict_history: first keep only history rows of keys the requests ask for (a semi-join
    whose key side is broadcast when it is small). Worth it when the requests name few keys of a
    large history; for a spine over most keys it adds a shuffle. Crowded keys never go through it.
    known_from: history column with the time from which a version counts, such as its arrival. The match is then
    the greatest (history_time, order...) among versions known at the request's time, also one that lies after it.
    """
    hkeys = history_keys or keys
    order = list(order or [])
    since = known_from or history_time
    htype = history.schema[since].dataType
    width = bucket // timedelta(microseconds=1)
    kcols = [f"__k{i}" for i in range(len(keys))]
    rest = [c for c in columns if c not in order and c != history_time]

    rcols = requests.columns
    rt = F.col(request_time).cast(htype)
    valid = rt.isNotNull()
    for k in keys:
        valid = valid & F.col(k).isNotNull()
    keyed = requests.select(*[F.col(c) for c in rcols],
                            *[F.col(k).alias(kc) for k, kc in zip(keys, kcols)], rt.alias("__t"))

    h = history
    for k in hkeys:
        h = h.where(F.col(k).isNotNull())
    h = h.where(F.col(history_time).isNotNull() & F.col(since).isNotNull())
    if not key_known:
        h = h.where(F.col(since) <= requests.select(F.max(rt)).scalar())
        if ttl is not None and not newest_time:
            earliest = requests.select(F.min(rt) - seconds_interval(ttl.total_seconds()))
            h = h.where(F.col(history_time) >= earliest.scalar())
    h = h.select(
        *[F.col(k).alias(kc) for k, kc in zip(hkeys, kcols)],
        F.col(since).alias("__t"),
        F.struct(F.col(history_time).alias("__t"), *[F.col(c) for c in order + rest]).alias("__v"),
    )

    sides = h.select(*kcols, F.lit(False).alias("__asked")).unionByName(keyed.where(valid).select(*kcols, F.lit(True).alias("__asked")))
    crowded = (sides.groupBy(*kcols).agg(F.count(F.lit(1)).alias("__n"), F.max("__asked").alias("__asked"))
               .where(F.col("__n") > CROWDED_ROWS).select(*kcols, "__asked"))

    # Keys of few rows: one window each, which the request rows pass through themselves.
    few = h.join(F.broadcast(crowded), kcols, "left_anti")
    if restrict_history:
        few = few.join(keyed.where(valid).select(*kcols).distinct(), kcols, "left_semi")
    few = few.withColumn("__side", F.lit(0)).unionByName(
        keyed.where(valid).join(F.broadcast(crowded), kcols, "left_anti").withColumn("__side", F.lit(1)), allowMissingColumns=True)
    whole = Window.partitionBy(*kcols)
    few = few.withColumn("__m", F.max("__v").over(whole.orderBy("__t", "__side").rowsBetween(Window.unboundedPreceding, 0)))
    if key_known:
        few = few.withColumn("__known", F.max("__v").over(whole).isNotNull())
    few = few.where(F.col("__side") == 1).select(*rcols, *kcols, "__t", "__m", *(["__known"] if key_known else []))

    # Crowded keys that are asked for. The match depends only on (key, time), so each distinct instant is
    # matched once, however many request rows share it.
    asked = F.broadcast(crowded.where("__asked").select(*kcols))
    many = keyed.where(valid).join(asked, kcols, "left_semi")
    instants = (many.select(*kcols, "__t").distinct()
                .withColumn("__b", time_bucket(F.col("__t"), htype, width)))

    # 1. One winner per (key, time).
    h1 = h.join(asked, kcols, "left_semi").groupBy(*kcols, "__t").agg(F.max("__v").alias("__v")) \
        .withColumn("__b", time_bucket(F.col("__t"), htype, width))

    # 3. Carry-in per request cell: the newest version in the key's earlier buckets.
    summary = h1.groupBy(*kcols, "__b").agg(F.max("__v").alias("__v")).withColumn("__s", F.lit(1))
    cells = instants.select(*kcols, "__b").distinct().withColumn("__s", F.lit(0))
    sc = summary.unionByName(cells, allowMissingColumns=True)
    running = Window.partitionBy(*kcols).orderBy("__b", "__s").rowsBetween(Window.unboundedPreceding, 0)
    sc = sc.withColumn("__c", F.max("__v").over(running))
    if key_known:
        sc = sc.withColumn("__kn", F.max("__s").over(Window.partitionBy(*kcols)) == 1)
    carry = sc.where(F.col("__s") == 0).select(
        *kcols, "__b", F.lit(None).cast(htype).alias("__t"), F.col("__c").alias("__v"),
        *(["__kn"] if key_known else []),
    )
    if not key_known:
        carry = carry.where(F.col("__v").isNotNull())

    # 2. In-cell window: carry-in row (its time is null, so it comes first), then history and request instants
    # by time; history first on ties, so a version stamped exactly at the request time matches.
    parts = [
        h1.select(*kcols, "__b", "__t", "__v", F.lit(1).alias("__side")),
        carry.withColumn("__side", F.lit(0)),
        instants.withColumn("__side", F.lit(2)),
    ]
    u = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    cell = Window.partitionBy(*kcols, "__b").orderBy("__t", "__side")
    newest = F.max("__v") if known_from else F.last("__v", ignorenulls=True)  # in event-time order the last is the greatest
    u = u.withColumn("__m", newest.over(cell.rowsBetween(Window.unboundedPreceding, 0)))
    if key_known:
        u = u.withColumn("__known", F.max("__kn").over(Window.partitionBy(*kcols, "__b")))
    matches = u.where(F.col("__side") == 2).select(*kcols, "__t", "__m", *(["__known"] if key_known else []))

    # Every request row takes its instant's match: a left equi-join on (key, time) with one
    # match row per instant. Adaptive execution splits a request instant shared by very many
    # rows, or broadcasts the matches when their measured size is small. Rows with a null key
    # or time bypass the join.
    joined = many.join(matches, [*kcols, "__t"], "left").select(*few.columns)
    unmatched = keyed.where(~valid)
    for c in ["__m", *(["__known"] if key_known else [])]:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(matches.schema[c].dataType))
    out = few.union(joined).union(unmatched.select(*few.columns))

    hit = F.col("__m").isNotNull()
    if ttl is not None:
        hit = hit & (F.col("__m.__t") >= F.col("__t") - seconds_interval(ttl.total_seconds()))
    sel = [F.col(c) for c in rcols]
    sel += [F.when(hit, F.col(f"__m.{src}")).alias(dst) for src, dst in columns.items()
            if src != history_time]
    for src, dst in columns.items():
        if src == history_time:
            sel.append(F.when(hit, F.col("__m.__t")).alias(dst))
    if matched_time:
        sel.append(F.when(hit, F.col("__m.__t")).alias(matched_time))
    if key_known:
        sel.append(F.coalesce(F.col("__known"), F.lit(False)).alias(key_known))
    if newest_time:
        sel.append(F.col("__m.__t").alias(newest_time))
    return out.select(*sel)
