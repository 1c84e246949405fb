"""Publishing writes a validated table, or raises and writes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from vitrine.operators.contracts import ContractViolation, silver_contract
from vitrine.plans import layers
from vitrine.plans import tables_sql as ref
from vitrine.plans.silver import Silver
from vitrine.schemas import FEEDS


def test_published_table_is_the_cleaned_table(spark, sf001, scratch):
    stored = layers.publish_silver_orders(spark, sf001, scratch)
    assert_same(stored, duck(sf001), ref.SILVER_ORDERS_SQL)
    assert spark.table("silver.orders").count() == stored.count()
    assert any(d.startswith("data_extracao=") for d in os.listdir(os.path.join(scratch, "silver", "orders")))


def test_failing_table_raises_every_failure_and_writes_nothing(spark, sf001, scratch):
    cleaned = Silver(spark, sf001).customers
    # Made-up damage for the test: a NULL e-mail, a bad state and a repeated key.
    broken = (cleaned.withColumn("email", F.when(F.col("customer_id") == F.lit(
        cleaned.first().customer_id), None).otherwise(F.col("email")))
        .withColumn("state", F.when(F.col("state") == "SP", "sao paulo").otherwise(F.col("state")))
        .unionByName(cleaned.limit(1)))
    path = os.path.join(scratch, "customers")
    with pytest.raises(ContractViolation) as err:
        layers.publish_validated(broken, silver_contract(FEEDS["customers"], "2026-01-06 00:00:00"),
                                 path, ["data_extracao"])
    checks = {(c, k) for c, k, _ in err.value.report}
    assert {("email", "not_null"), ("state", "str_matches"), ("customer_id", "unique")} <= checks
    assert not os.path.exists(path)


def test_build_silver_publishes_all_tables(spark, sf001, scratch):
    summary = {r.table_name: (r.rows_in, r.rows_out)
               for r in layers.build_silver(spark, sf001, scratch).collect()}
    con = duck(sf001)
    for resource, feed in FEEDS.items():
        rows_in = con.execute(f"select count(*) from {feed.table}").fetchone()[0]
        rows_out = con.execute(f"select count(distinct {feed.key}) from {feed.table}").fetchone()[0]
        assert summary[resource] == (rows_in, rows_out)


def test_gold_from_published_silver_equals_gold_from_raw(spark, sf001, scratch):
    from vitrine.plans import gold
    from vitrine.plans.silver import PublishedSilver

    layers.build_silver(spark, sf001, scratch).collect()
    published = gold.Gold(spark, sf001, silver=PublishedSilver(spark, scratch, sf001))
    assert_same(published.fct_receita_diaria, duck(sf001), ref.FCT_RECEITA_DIARIA_SQL)
    summary = {r.model: r.rows for r in
               layers.build_gold(spark, sf001, scratch, from_published=True).collect()}
    assert summary["fct_receita_diaria"] == published.fct_receita_diaria.count()


def test_build_silver_stops_at_the_first_failing_table(spark, sf001, scratch):
    from vitrine.sources.feeds import read_feed

    # Made-up damage for the test: every product loses its weight, so products fail.
    folder = os.path.join(scratch, "src")
    for resource, feed in FEEDS.items():
        df = read_feed(spark, sf001, resource)
        if resource == "products":
            df = df.withColumn("weight_g", F.lit(None).cast("bigint"))
        df.write.parquet(os.path.join(folder, f"{feed.table}.parquet"))
    lake = os.path.join(scratch, "lake")
    with pytest.raises(ContractViolation) as err:
        layers.build_silver(spark, folder, lake)
    assert err.value.table == "silver_products"
    written = sorted(os.listdir(os.path.join(lake, "silver")))
    assert written == ["customers", "sellers"]
