"""Page parsing, fetch health and raw-feed reports agree with SQL; landing is idempotent."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from vitrine.plans import bronze
from vitrine.plans import bronze_sql as ref
from vitrine.schemas import FEEDS
from vitrine.sources.feeds import read_feed
from vitrine.sources.lake import write_partitioned

CASES = [
    ("parse_api_pages", bronze.parse_api_pages, ref.PARSE_API_PAGES_SQL),
    ("failed_page_report", bronze.failed_page_report, ref.FAILED_PAGE_REPORT_SQL),
    ("snapshot_range_scan", bronze.snapshot_range_scan, ref.SNAPSHOT_RANGE_SCAN_SQL),
    ("snapshot_volume_report", bronze.snapshot_volume_report, ref.SNAPSHOT_VOLUME_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd", "sf0001"])
def test_matches_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def _seed(spark, folder, lake):
    for resource, feed in FEEDS.items():
        write_partitioned(read_feed(spark, folder, resource),
                          f"{bronze.bronze_root(lake)}/{feed.table}.parquet", ["data_extracao"])


def test_landing_replaces_only_its_date_and_reruns_are_idempotent(spark, sf001, scratch):
    lake = os.path.join(scratch, "lake")
    _seed(spark, sf001, lake)
    first = bronze.build_bronze(spark, sf001, lake)
    assert_same(first, duck(sf001), ref.BUILD_BRONZE_SQL)
    counts = sorted(map(tuple, bronze.partition_counts(spark, lake).collect()))
    bronze.build_bronze(spark, sf001, lake)
    again = sorted(map(tuple, bronze.partition_counts(spark, lake).collect()))
    assert counts == again
    assert_same(bronze.partition_counts(spark, lake), duck(sf001), ref.RESUME_BRONZE_AFTER_STOP_SQL)


def test_resume_after_stop_equals_one_run(spark, sf001, scratch):
    lake = os.path.join(scratch, "lake")
    _seed(spark, sf001, lake)
    bronze.land_bronze(spark, sf001, lake, resources=["customers", "orders"])
    assert bronze.landed_resources(spark, lake, "2026-01-06") == {"customers", "orders"}
    bronze.resume_bronze(spark, sf001, lake)
    assert_same(bronze.partition_counts(spark, lake), duck(sf001), ref.RESUME_BRONZE_AFTER_STOP_SQL)


def test_window_without_success_fails_and_writes_nothing(spark, sf0001, scratch):
    pages = spark.read.parquet(os.path.join(sf0001, "api_pages.parquet"))
    # Made-up log: every attempt of the payments page failed.
    broken = pages.where(~((F.col("resource") == "payments") & (F.col("page_limit") > 1)
                           & (F.col("http_status") == 200)))
    folder = os.path.join(scratch, "src")
    broken.write.parquet(os.path.join(folder, "api_pages.parquet"))
    lake = os.path.join(scratch, "lake")
    with pytest.raises(bronze.IncompleteExtraction):
        bronze.land_bronze(spark, folder, lake, resources=["payments"])
    assert not os.path.exists(os.path.join(bronze.bronze_root(lake), "bronze_payments.parquet"))


def test_daily_batch_counts_every_landed_row_and_every_key(spark, sf0001, scratch):
    _seed(spark, sf0001, scratch)
    found = [tuple(r) for r in bronze.daily_batch(spark, sf0001, scratch).collect()]
    con = duck(sf0001)
    landed, keys = [], []
    for resource, feed in FEEDS.items():
        day = ref.parsed_pages_sql(resource, "2026-01-06")
        landed.append(("bronze", resource, con.execute(f"select count(*) from ({day})").fetchone()[0]))
        keys.append(("silver", resource, con.execute(
            f"select count(distinct {feed.key}) from (select {feed.key} from {feed.table} "
            f"union all select {feed.key} from ({day}))").fetchone()[0]))
    assert found == landed + keys


def _with_high_totals(spark, folder, scratch):
    """The logged responses with made-up totals far above the number of records."""
    pages = spark.read.parquet(os.path.join(folder, "api_pages.parquet"))
    body = F.when(F.col("page_limit") == 1, F.regexp_replace("body", '"total": [0-9]+', '"total": 9000'))
    pages.withColumn("body", F.coalesce(body, "body")).write.parquet(os.path.join(scratch, "log", "api_pages.parquet"))
    return os.path.join(scratch, "log")


def test_daily_batch_lands_fewer_records_than_announced(spark, sf0001, scratch):
    _seed(spark, sf0001, scratch)
    found = bronze.daily_batch(spark, _with_high_totals(spark, sf0001, scratch), scratch)
    landed = {r.table_name: r.rows for r in found.where("stage = 'bronze'").collect()}
    con = duck(sf0001)
    assert landed == {r: con.execute(f"select count(*) from ({ref.parsed_pages_sql(r, '2026-01-06')})").fetchone()[0]
                      for r in FEEDS}


def test_resume_finishes_a_landing_with_fewer_records_than_announced(spark, sf0001, scratch):
    _seed(spark, sf0001, scratch)
    log = _with_high_totals(spark, sf0001, scratch)
    bronze.land_bronze(spark, log, scratch, resources=["customers", "sellers"])
    assert_same(bronze.resume_bronze(spark, log, scratch), duck(sf0001), ref.RESUME_BRONZE_AFTER_STOP_SQL)
