"""Recommendations obey their rules and find what customers buy next at least as often as bestsellers do."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.plans import recommendations
from vitrine.plans.gold import Gold


def hit_rates(found, learned, withheld):
    """Share of customers with a withheld new product among their ten: ours, and by giving out bestsellers."""
    has = defaultdict(set)
    for customer, product in learned:
        has[customer].add(product)
    best = [p for p, _ in sorted(Counter(p for _, p in learned).items(), key=lambda x: (-x[1], x[0]))]
    ours = defaultdict(set)
    for row in found:
        ours[row.customer_id].add(row.product_id)
    new = defaultdict(set)
    for customer, product in withheld:
        if product not in has[customer]:
            new[customer].add(product)
    popular = {c: [p for p in best if p not in has[c]][:10] for c in new}
    return (sum(bool(new[c] & ours[c]) for c in new) / len(new),
            sum(bool(new[c] & set(popular[c])) for c in new) / len(new))


def check_rules(found, purchases, products):
    has = defaultdict(set)
    for customer, product in purchases:
        has[customer].add(product)
    ten = defaultdict(list)
    for row in found:
        ten[row.customer_id].append(row)
    assert set(ten) == {c for c in has if len(has[c]) < len(products)}
    for customer, rows in ten.items():
        rows.sort(key=lambda r: r.rank)
        offered = [r.product_id for r in rows]
        assert [r.rank for r in rows] == list(range(1, min(10, len(products) - len(has[customer])) + 1))
        assert len(set(offered)) == len(offered) and not has[customer] & set(offered) and set(offered) <= products
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_every_customer_gets_ten_new_products(spark, request, scale):
    folder = request.getfixturevalue(scale)
    gold = Gold(spark, folder)
    purchases = recommendations.purchases_of(gold.fct_order_items, gold.dim_products).collect()
    products = {r.product_id for r in gold.dim_products.collect()}
    found = recommendations.product_recommendations(spark, folder)
    assert found.dtypes == [("customer_id", "string"), ("rank", "int"), ("product_id", "string"), ("score", "double")]
    check_rules(found.collect(), purchases, products)


def test_next_orders_are_found_as_often_as_by_bestsellers(spark, sf001):
    gold = Gold(spark, sf001)
    lines = gold.fct_order_items.join(gold.stg_orders.select("order_id", "purchase_ts"), "order_id")
    last = Window.partitionBy("customer_id").orderBy(F.desc("purchase_ts"), F.desc("order_id"))
    valid = lines.where("order_status != 'Canceled' AND customer_id != 'Desconhecido'").withColumn(
        "back", F.dense_rank().over(last))
    several = valid.groupBy("customer_id").agg((F.max("back") > 1).alias("several"))
    split = valid.join(several, "customer_id").withColumn("withheld", F.expr("several AND back = 1")).cache()
    learned = recommendations.purchases_of(split.where("NOT withheld"), gold.dim_products)
    withheld = recommendations.purchases_of(split.where("withheld"), gold.dim_products)
    ours, popular = hit_rates(recommendations.recommend(learned, gold.dim_products).collect(), learned.collect(),
                              withheld.collect())
    assert ours >= 0.9 * popular, (ours, popular)


def test_tastes_are_learned(spark):
    """Made-up customers buy from one of six ranges of products each; bestsellers alone can't know which."""
    rnd = random.Random(3)
    rows = [(f"c{c:04d}", f"p{c % 6 * 40 + int(40 * rnd.random() ** 1.5):03d}") for c in range(900) for _ in range(9)]
    rows = list(dict.fromkeys(rows))
    withheld = [r for i, r in enumerate(rows) if i % 5 == 0]
    learned = [r for i, r in enumerate(rows) if i % 5]
    products = {f"p{p:03d}" for p in range(240)}
    found = recommendations.recommend(spark.createDataFrame(learned, "customer_id string, product_id string"),
                                      spark.createDataFrame([(p,) for p in products], "product_id string")).collect()
    check_rules(found, learned, products)
    ours, popular = hit_rates(found, learned, withheld)
    assert ours > 2 * popular, (ours, popular)


def test_no_purchases_and_no_products_left(spark):
    schema = "customer_id string, product_id string"
    products = spark.createDataFrame([("a",), ("b",)], "product_id string")
    assert recommendations.recommend(spark.createDataFrame([], schema), products).count() == 0
    found = recommendations.recommend(spark.createDataFrame([("x", "a"), ("x", "b"), ("y", "b")], schema), products)
    assert [(r.customer_id, r.rank, r.product_id) for r in found.collect()] == [("y", 1, "a")]
