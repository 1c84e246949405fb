"""Salted joins return exactly what plain joins return, also when one key dominates."""

import datetime
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.operators.skew import salted_join
from vitrine.plans.marts import state_daily_revenue_of


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_salted_join_equals_plain_join(spark):
    # Most fact rows point at the hot key "hot"; some have NULL or unknown keys.
    facts = ([(f"f{i}", "hot", i) for i in range(200)]
             + [(f"g{i}", f"k{i % 7}", i) for i in range(30)]
             + [("n1", None, 1), ("n2", None, 2), ("m1", "missing", 3)])
    fact = spark.createDataFrame(facts, "fact_id string, key string, amount int")
    # The hot key has two dimension rows, so every hot fact row must be doubled.
    dims = [("hot", "A"), ("hot", "B")] + [(f"k{i}", f"S{i}") for i in range(7)]
    dim = spark.createDataFrame(dims, "key string, label string")
    for how in ("left", "inner"):
        plain = fact.join(dim, "key", how)
        salted = salted_join(fact, dim, "key", ["hot"], ["fact_id"], how=how, buckets=16)
        assert salted.columns == plain.columns
        assert _rows(salted) == _rows(plain)


def test_hot_rows_are_spread(spark):
    fact = spark.createDataFrame([(f"f{i}", "hot") for i in range(500)], "fact_id string, key string")
    dim = spark.createDataFrame([("hot", "A")], "key string, label string")
    # Force a shuffle join and keep the small shuffle from being merged into one task.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = salted_join(fact, dim, "key", ["hot"], ["fact_id"], buckets=8)
        tasks = (joined.select(F.spark_partition_id().alias("p")).groupBy("p").count()
                 .where("count > 0").collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in tasks) == 500
    assert len(tasks) > 1


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fact_keys=st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])), max_size=20),
       dim_keys=st.lists(st.sampled_from(["a", "b", "c", "e"]), max_size=6),
       hot=st.lists(st.sampled_from(["a", "b", "z"]), max_size=2),
       buckets=st.integers(1, 5), how=st.sampled_from(["left", "inner"]))
def test_any_salted_join_equals_plain_join(spark, fact_keys, dim_keys, hot, buckets, how):
    fact = spark.createDataFrame([(f"f{i}", k) for i, k in enumerate(fact_keys)],
                                 "fact_id string, key string")
    dim = spark.createDataFrame([(k, f"v{i}") for i, k in enumerate(dim_keys)],
                                "key string, label string")
    salted = salted_join(fact, dim, "key", hot, ["fact_id"], how=how, buckets=buckets)
    assert _rows(salted) == _rows(fact.join(dim, "key", how))


def test_state_revenue_with_a_dominant_unknown_customer(spark):
    # Made-up orders: most belong to the unknown customer, some are cancelled.
    day = [datetime.date(2026, 1, d) for d in (1, 2, 3)]
    orders = []
    for i in range(300):
        customer = "Desconhecido" if i % 4 else f"c{i % 9}"
        status = "Canceled" if i % 7 == 0 else "Delivered"
        orders.append((f"o{i}", customer, status, day[i % 3], float(i % 50) + 0.25))
    fact = spark.createDataFrame(
        orders, "order_id string, customer_id string, order_status string, dt_pedido date, "
                "valor_pedido double")
    dim = spark.createDataFrame(
        [(f"c{j}", "SP" if j % 2 else "RJ") for j in range(9)] + [("Desconhecido", None)],
        "customer_id string, state string")
    states = {f"c{j}": ("SP" if j % 2 else "RJ") for j in range(9)}
    want = defaultdict(lambda: [0, set(), 0.0])
    for _, customer, status, d, value in orders:
        if status != "Canceled":
            cell = want[(states.get(customer), d)]
            cell[0] += 1
            cell[1].add(customer)
            cell[2] += value
    got = {(r.state, r.dt_pedido): (r.orders, r.customers, round(r.revenue, 6))
           for r in state_daily_revenue_of(fact, dim).collect()}
    assert got == {k: (v[0], len(v[1]), round(v[2], 6)) for k, v in want.items()}
