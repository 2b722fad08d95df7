"""The same operators over other keyed histories: an events view and an orders view.

events is a history keyed by user_id with event time ts and tiebreak event_id; orders is keyed
by o_custkey with event time o_orderdate and tiebreak o_orderkey. Both use TIMESTAMP_NTZ times.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.functions.times import ts_ntz_lit
from timecask.operators.asof import asof_join
from timecask.operators.latest import latest_per_key
from timecask.operators.windows import window_sums
from timecask.plans.tables import read_table, write_and_read

EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props"]

CLICK_LAST_PURCHASE_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS rid FROM events WHERE event_type = 'click')
SELECT r.event_id, r.user_id, r.ts, f.value AS last_purchase_value
FROM r LEFT JOIN events f
  ON f.event_type = 'purchase' AND f.user_id = r.user_id
 AND f.ts BETWEEN r.ts - INTERVAL 1 DAY AND r.ts
QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY f.ts DESC, f.event_id DESC NULLS LAST,
                           f.value DESC NULLS LAST) = 1
"""


def click_last_purchase(spark: SparkSession, root: str) -> DataFrame:
    """For each click, the value of the same user's newest purchase in the day before it."""
    events = read_table(spark, root, "events")
    clicks = events.where(F.col("event_type") == "click").select("event_id", "user_id", "ts")
    purchases = events.where(F.col("event_type") == "purchase").select("user_id", "ts", "event_id", "value")
    return asof_join(clicks, purchases, keys=["user_id"], request_time="ts", history_time="ts",
                     columns={"value": "last_purchase_value"}, order=["event_id", "value"],
                     ttl=timedelta(days=1))


EVENTS_LATEST_PER_USER_SQL = """
SELECT event_id, ts, user_id, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC NULLS LAST,
    event_type DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST) AS rn
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
) WHERE rn = 1
"""


def events_latest_per_user(spark: SparkSession, root: str) -> DataFrame:
    """The current-values table of the events view: each user's newest event."""
    events = read_table(spark, root, "events").select(*EVENT_COLUMNS)
    return latest_per_key(events, ["user_id"], ["ts", "event_id", "event_type", "value", "props"])


ORDERS_AT = "1998-01-01 00:00:00"


def _order_asof_sql(where: str, extra: str) -> str:
    return f"""
SELECT c.c_custkey{extra}, o.o_orderkey, o.o_orderdate, o.o_totalprice{', o.o_orderstatus' if not extra else ''}
FROM customer c LEFT JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC, o_orderkey DESC NULLS LAST,
      o_totalprice DESC NULLS LAST) AS rn
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL {where}
  ) WHERE rn = 1
) o ON o.o_custkey = c.c_custkey
"""


CUSTOMER_LATEST_ORDER_ASOF_SQL = _order_asof_sql(f"AND o_orderdate <= TIMESTAMP '{ORDERS_AT}'", "")
CUSTOMER_ORDER_ENRICHMENT_SQL = _order_asof_sql("", ", c.c_name")
_ORDER_ORDER = ["o_orderdate", "o_orderkey", "o_totalprice"]


def _newest_orders(spark: SparkSession, root: str, at: str | None) -> DataFrame:
    orders = read_table(spark, root, "orders").select(
        "o_custkey", "o_orderdate", "o_orderkey", "o_totalprice", "o_orderstatus")
    if at is not None:
        orders = orders.where(F.col("o_orderdate") <= ts_ntz_lit(at))
    return latest_per_key(orders, ["o_custkey"], _ORDER_ORDER)


def customer_latest_order_asof(spark: SparkSession, root: str, at: str = ORDERS_AT) -> DataFrame:
    """Each customer with their newest order on or before `at` (all null without one)."""
    newest = _newest_orders(spark, root, at)
    customers = read_table(spark, root, "customer").select("c_custkey")
    j = customers.join(newest, customers["c_custkey"] == newest["o_custkey"], "left")
    return j.select("c_custkey", "o_orderkey", "o_orderdate", "o_totalprice", "o_orderstatus")


def customer_order_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Customers enriched with the current values of the orders view: their newest order."""
    newest = _newest_orders(spark, root, None)
    customers = read_table(spark, root, "customer").select("c_custkey", "c_name")
    j = customers.join(newest, customers["c_custkey"] == newest["o_custkey"], "left")
    return j.select("c_custkey", "c_name", "o_orderkey", "o_orderdate", "o_totalprice")


CLICK_TRAINING_SET_SQL = """
WITH e AS (SELECT DISTINCT * FROM events),
c AS (SELECT row_number() OVER () AS rid, event_id, user_id, ts FROM e WHERE event_type = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL)
SELECT any_value(c.event_id) AS event_id, any_value(c.user_id) AS user_id, any_value(c.ts) AS ts,
       count(*) FILTER (WHERE e.ts <= c.ts) AS events_7d,
       count(*) FILTER (WHERE e.ts <= c.ts AND e.event_type = 'purchase') AS purchases_7d,
       coalesce(sum(e.value) FILTER (WHERE e.ts <= c.ts AND e.event_type = 'purchase'), 0) AS spend_7d,
       CASE WHEN count(*) FILTER (WHERE e.ts > c.ts AND e.event_type = 'purchase') > 0 THEN true
            WHEN any_value(c.ts) + INTERVAL 1 DAY > (SELECT max(ts) FROM events) THEN NULL ELSE false END AS bought
FROM c JOIN e ON e.user_id = c.user_id AND e.ts BETWEEN c.ts - INTERVAL 7 DAY AND c.ts + INTERVAL 1 DAY
GROUP BY c.rid
"""


def click_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Each click with the user's activity in the week up to it, labelled by whether a purchase followed within a day.

    The label is null where the day after the click isn't over yet. An event that was delivered twice counts once.
    """
    events = write_and_read(spark, read_table(spark, root, "events").select(*EVENT_COLUMNS).distinct().drop("props"), "click_training_set")
    clicks = events.where((F.col("event_type") == "click") & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    purchase = F.col("event_type") == "purchase"
    before = {"events_7d": F.lit(1), "purchases_7d": purchase.cast("long"), "spend_7d": F.when(purchase, F.col("value"))}
    known = window_sums(clicks.select("event_id", "user_id", "ts"), events, ["user_id"], "ts", "ts", before, timedelta(days=-7), timedelta(0))
    after = clicks.select("user_id", "ts").distinct()
    after = window_sums(after, events.where(purchase), ["user_id"], "ts", "ts", {"later": F.lit(1)}, timedelta(microseconds=1), timedelta(days=1))
    over = F.col("ts") + F.expr("INTERVAL 1 DAY") <= events.select(F.max("ts")).scalar()
    return (known.join(after, ["user_id", "ts"])
            .select("event_id", "user_id", "ts", *before, F.when(F.col("later") > 0, True).when(over, False).alias("bought")))


TRAINING_SET_MANY_ENTITIES_SQL = """
WITH l AS (SELECT row_number() OVER () AS rid, l.*, o.o_orderdate AS t, o.o_custkey FROM lineitem l LEFT JOIN orders o ON o_orderkey = l_orderkey),
c AS (
  SELECT l.rid, o.o_totalprice FROM l JOIN orders o ON o.o_custkey = l.o_custkey AND o.o_orderdate < l.t
  QUALIFY row_number() OVER (PARTITION BY l.rid ORDER BY o.o_orderdate DESC, o.o_orderkey DESC) = 1
),
p AS (
  SELECT l.rid, h.l_quantity, h.l_extendedprice FROM l JOIN l h ON h.l_partkey = l.l_partkey AND h.l_suppkey = l.l_suppkey AND h.t < l.t
  QUALIFY row_number() OVER (PARTITION BY l.rid ORDER BY h.t DESC, h.l_orderkey DESC NULLS LAST, h.l_linenumber DESC NULLS LAST,
                             h.l_quantity DESC NULLS LAST, h.l_extendedprice DESC NULLS LAST) = 1
)
SELECT l.l_orderkey, l.l_linenumber, l.l_partkey, l.l_suppkey, l.t, c.o_totalprice AS customer_last_price,
       p.l_quantity AS pair_last_quantity, p.l_extendedprice AS pair_last_price
FROM l LEFT JOIN c USING (rid) LEFT JOIN p USING (rid)
"""


def training_set_many_entities(spark: SparkSession, root: str) -> DataFrame:
    """Each order line with what was known before its order of the customer, and of the part from that supplier.

    Only strictly earlier orders count, so that no order describes itself.
    """
    def before(time: str) -> Column:
        return F.timestamp_add("MICROSECOND", F.lit(-1), F.col(time))

    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    lines = read_table(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice")
    # What was known of the customer is the same for all lines of an order, so it is found per order.
    known = asof_join(orders.select("o_orderkey", "o_custkey", F.col("o_orderdate").alias("t"), before("o_orderdate").alias("before")), orders,
                      keys=["o_custkey"], request_time="before", history_time="o_orderdate", columns={"o_totalprice": "customer_last_price"},
                      order=["o_orderkey"])
    dated = lines.join(known.select("o_orderkey", "t", "customer_last_price"), F.col("l_orderkey") == F.col("o_orderkey"), "left").drop("o_orderkey")
    dated = write_and_read(spark, dated, "training_set_many_entities")
    out = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "t", "customer_last_price"]
    return asof_join(dated.select(*out, before("t").alias("before")), dated, keys=["l_partkey", "l_suppkey"], request_time="before", history_time="t",
                     columns={"l_quantity": "pair_last_quantity", "l_extendedprice": "pair_last_price"},
                     order=["l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice"]).drop("before")
