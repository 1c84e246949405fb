"""Damaged logs and drifted feeds fail without writing; joins and files stay lean."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.plans import bronze, history, layers, marts
from vitrine.plans.steps import check_schema
from vitrine.schemas import FEEDS
from vitrine.sources.feeds import DriftedFeed
from vitrine.sources.lake import write_partitioned

# Each: the rows to keep, and the body of the kept rows.
DAMAGE = {
    "absent resource": ("resource <> 'payments'", "body"),
    "gap between windows": ("resource <> 'payments' OR page_limit = 1 OR page_offset > 0", "body"),
    "unreadable body": ("true", "if(page_limit > 1, left(body, 50), body)"),
    "probe without total": ("true", """if(page_limit = 1, '{"data": []}', body)"""),
}


@pytest.mark.parametrize("name", DAMAGE)
def test_damaged_log_lands_nothing(spark, scratch, name):
    # Responses are removed or cut short here for the test.
    pages = spark.read.parquet(os.path.join(data_dir("sf0.001"), "api_pages.parquet"))
    rows, body = DAMAGE[name]
    pages.where(rows).withColumn("body", F.expr(body)).write.parquet(f"{scratch}/log/api_pages.parquet")
    lake = f"{scratch}/lake"
    with pytest.raises(bronze.IncompleteExtraction):
        bronze.land_bronze(spark, f"{scratch}/log", lake, resources=["payments"])
    assert not os.path.exists(f"{bronze.bronze_root(lake)}/bronze_payments.parquet")
    assert bronze.landed_resources(spark, lake, "2026-01-06") == set()


def _copied_feeds(spark, scratch, **changes):
    for resource, feed in FEEDS.items():
        df = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{feed.table}.parquet"))
        changes.get(resource, lambda d: d)(df).write.parquet(f"{scratch}/feeds/{feed.table}.parquet")
    return f"{scratch}/feeds"


def test_renamed_key_raises_and_keeps_the_published_table(spark, scratch):
    lake = f"{scratch}/lake"
    before = layers.publish_silver(spark, data_dir("sf0.001"), "sellers", lake).count()
    source = _copied_feeds(spark, scratch, sellers=lambda d: d.withColumnRenamed("seller_id", "id"))
    with pytest.raises(DriftedFeed):
        layers.publish_silver(spark, source, "sellers", lake)
    assert before == spark.read.parquet(layers.silver_path(lake, "sellers")).count() > 0


def test_unreadable_order_time_keeps_earlier_tables(spark, scratch):
    source = _copied_feeds(spark, scratch, orders=lambda d: d.withColumn("purchase_ts", F.lit("not a time")))
    with pytest.raises(Exception, match="cannot read purchase_ts"):
        layers.build_silver(spark, source, f"{scratch}/lake")
    assert sorted(os.listdir(f"{scratch}/lake/silver")) == ["customers", "products", "sellers"]


def test_schema_check_reads_the_files(spark, scratch):
    source = _copied_feeds(spark, scratch, orders=lambda d: d.withColumn("channel", F.lit("web")))
    assert "channel" in str(check_schema(spark, source).collect())


@pytest.mark.parametrize("job", [marts.seller_daily_sales, history.lost_update_report, marts.order_status_funnel])
def test_customers_are_not_read_for_nothing(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "bronze_orders" in plan and "bronze_customers" not in plan


def test_few_files_per_date(spark, scratch):
    rows = spark.range(0, 50_000, 1, 16).withColumn("day", F.concat(F.lit("2026-01-0"), F.col("id") % 5 + 1))
    write_partitioned(rows, f"{scratch}/t", ["day"])
    files = [f for _, _, names in os.walk(f"{scratch}/t") for f in names if f.endswith(".parquet")]
    assert len(files) <= 10
