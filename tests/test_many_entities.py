from datetime import datetime, timedelta

from timecask.plans.events import training_set_many_entities

DAY = datetime(2024, 1, 1)


def test_lines_are_shuffled_few_times(spark, scratch):
    """Made-up orders of two customers. What is known of a customer is found per order, and lines pass the join by pair once."""
    orders = [(i, 1 + i % 2, DAY + timedelta(days=i // 2), float(i)) for i in range(8)]
    lines = [(i, 1, 7, i % 3, float(i), 10.0 * i) for i in range(8)] + [(99, 1, 7, 0, 1.0, 1.0)]
    spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz, o_totalprice double").write.parquet(f"{scratch}/orders.parquet")
    spark.createDataFrame(lines, "l_orderkey long, l_linenumber int, l_partkey long, l_suppkey long, l_quantity double, l_extendedprice double") \
        .write.parquet(f"{scratch}/lineitem.parquet")
    out = training_set_many_entities(spark, scratch)
    got = {r["l_orderkey"]: (r["customer_last_price"], r["pair_last_quantity"]) for r in out.collect()}
    pair = {i: max((j for j in range(i) if j % 3 == i % 3 and j // 2 < i // 2), default=None) for i in range(8)}
    assert got == {i: (i - 2 if i > 1 else None, pair[i]) for i in range(8)} | {99: (None, None)}
    final = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("ShuffleQueryStage") <= 2
