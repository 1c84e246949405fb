"""Inputs that must fail: each is reported, and nothing already published changes."""

import os

import pytest
from pyspark.sql import functions as F

from vitrine.functions import strict_cast
from vitrine.operators.contracts import ContractViolation, failure_counts, silver_contract
from vitrine.plans import layers
from vitrine.plans.contracts import bronze_schema_check
from vitrine.plans.silver import Silver
from vitrine.schemas import FEEDS
from vitrine.sources.feeds import read_feed
from vitrine.sources.lake import read_table

AS_OF = "2026-01-06 00:00:00"


def failures(df, resource):
    return {(r.column_name, r.check_name): r.failures
            for r in failure_counts(df, silver_contract(FEEDS[resource], AS_OF)).collect()}


def test_seller_without_name_fails_not_null(spark, sf001):
    sellers = Silver(spark, sf001).sellers
    # Made-up damage for the test: one seller loses its name.
    first = sellers.first().seller_id
    broken = sellers.withColumn("seller_name", F.when(F.col("seller_id") == first, None)
                                .otherwise(F.col("seller_name")))
    assert failures(broken, "sellers") == {("seller_name", "not_null"): 1}


def test_product_weight_zero_or_null_fails(spark, sf001):
    products = Silver(spark, sf001).products
    ids = [r.product_id for r in products.limit(2).collect()]
    # Made-up damage for the test: one weight 0, one weight NULL.
    broken = products.withColumn("weight_g", F.when(F.col("product_id") == ids[0], F.lit(0))
                                 .when(F.col("product_id") == ids[1], F.lit(None))
                                 .otherwise(F.col("weight_g")))
    assert failures(broken, "products") == {("weight_g", "greater_than"): 1,
                                            ("weight_g", "not_null"): 1}


def test_extra_column_fails_the_schema(spark, sf001, scratch):
    orders = read_feed(spark, sf001, "orders").withColumn("note", F.lit("x"))
    folder = os.path.join(scratch, "src")
    orders.write.parquet(os.path.join(folder, "bronze_orders.parquet"))
    for r, feed in FEEDS.items():
        if r != "orders":
            read_feed(spark, sf001, r).write.parquet(os.path.join(folder, f"{feed.table}.parquet"))
    got = {(r.table_name, r.column_name, r.problem) for r in bronze_schema_check(spark, folder).collect()}
    assert got == {("bronze_orders", "note", "extra")}
    silver = Silver(spark, sf001).orders.withColumn("note", F.lit("x"))
    assert failures(silver, "orders") == {("note", "schema"): 1}


def test_values_that_cannot_be_cast_raise(spark):
    # Made-up values for the test.
    df = spark.createDataFrame([("2.5", "abc")], "quantity string, price string")
    with pytest.raises(Exception, match="cannot cast quantity"):
        df.select(strict_cast(F.col("quantity").cast("double"), "bigint", "quantity")).collect()
    with pytest.raises(Exception, match="cannot cast price"):
        df.select(strict_cast("price", "double", "price")).collect()
    ok = spark.createDataFrame([("3", None)], "quantity string, price string")
    assert ok.select(strict_cast("quantity", "bigint"), strict_cast("price", "double")).first() == (3, None)


def test_failed_publish_leaves_the_published_table_unchanged(spark, sf001, scratch):
    lake = os.path.join(scratch, "lake")
    stored = layers.publish_silver(spark, sf001, "customers", lake)
    before = sorted(map(tuple, stored.collect()), key=repr)
    cleaned = Silver(spark, sf001).customers
    # Made-up damage for the test: a repeated key.
    broken = cleaned.unionByName(cleaned.limit(1))
    with pytest.raises(ContractViolation):
        layers.publish_validated(broken, silver_contract(FEEDS["customers"], AS_OF),
                                 layers.silver_path(lake, "customers"), ["data_extracao"])
    after = read_table(spark, layers.silver_path(lake, "customers"), FEEDS["customers"].silver_schema)
    assert sorted(map(tuple, after.collect()), key=repr) == before
