"""The completeness report agrees with SQL that checks position by position, and guards the landing."""

import json

import pytest

from tests.compare import assert_same, duck
from vitrine.plans import bronze, bronze_sql
from vitrine.schemas import API_PAGES_SCHEMA

RUN_DATE = "2026-01-06"


def response(n, resource, offset, limit, records, total=None, status=200, attempt=1, body=None):
    """A logged response made up for the test."""
    content = {"total": total if total is not None else records, "data": [{"seller_id": f"s{offset + i}"}
                                                                         for i in range(records)]}
    return (n, resource, RUN_DATE, offset, limit, attempt, status, None, body or json.dumps(content))


LOG = [
    # Two windows of sellers overlap, which hides a gap of the same size from a plain sum of their lengths.
    response(1, "sellers", 0, 1, 1, total=40), response(2, "sellers", 0, 20, 20), response(3, "sellers", 10, 20, 20),
    # Customers: one window fails for good, another answers with half a body first.
    response(4, "customers", 0, 1, 1, total=30), response(5, "customers", 0, 10, 10),
    response(6, "customers", 10, 10, 0, status=503), response(7, "customers", 20, 10, 0, body='{"total": 30, "data": [{'),
    response(8, "customers", 20, 10, 10, attempt=2),
    # Products: listed from the start and again from position 20 on; windows are logged twice.
    response(9, "products", 0, 1, 1, total=20), response(10, "products", 0, 20, 20), response(10, "products", 0, 20, 20),
    response(11, "products", 20, 1, 1, total=5), response(12, "products", 20, 20, 5),
    # Orders: the only probe comes late, and payments have none at all.
    response(13, "orders", 50, 1, 1, total=0), response(14, "orders", 0, 20, 20), response(15, "payments", 0, 20, 3),
]


@pytest.fixture()
def logged(spark, scratch):
    spark.createDataFrame(LOG, API_PAGES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/api_pages.parquet")
    return scratch


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(bronze.landing_completeness_report(spark, folder), duck(folder),
                bronze_sql.LANDING_COMPLETENESS_REPORT_SQL)


def test_gaps_overlaps_and_several_listings(spark, logged):
    report = bronze.landing_completeness_report(spark, logged)
    found = {(r.resource, r.listing_start): tuple(r)[2:] for r in report.collect()}
    assert found == {
        ("sellers", 0): (40, 2, 0, 40, 10, False), ("customers", 0): (30, 3, 1, 20, 0, False),
        ("products", 0): (20, 1, 0, 20, 0, True), ("products", 20): (5, 1, 0, 5, 0, True),
        ("orders", 50): (0, 0, 0, 0, 0, True), ("orders", None): (None, 1, 0, 20, 0, False),
        ("payments", None): (None, 1, 0, 3, 0, False), ("order_items", None): (None, 0, 0, 0, 0, False)}


def test_an_overlap_that_hides_a_gap_lands_nothing(spark, logged, scratch):
    lake = f"{scratch}/lake"
    with pytest.raises(bronze.IncompleteExtraction, match="no window covers 10 of 40"):
        bronze.land_bronze(spark, logged, lake, RUN_DATE, ["sellers"])
    assert bronze.landed_resources(spark, lake, RUN_DATE) == set()
    assert bronze.land_bronze(spark, logged, lake, RUN_DATE, ["products"]) == ["products"]


def test_totals_beyond_the_last_page_and_overlapping_listings_land(spark, scratch):
    log = [
        # The total exceeds the records there are; the short page is the last.
        response(1, "sellers", 0, 1, 1, total=45), response(2, "sellers", 0, 20, 20), response(3, "sellers", 20, 20, 15),
        # A second listing of products starts inside the last page of the first one.
        response(4, "products", 0, 1, 1, total=25), response(5, "products", 0, 20, 20), response(6, "products", 20, 20, 5),
        response(7, "products", 20, 1, 1, total=30), response(8, "products", 20, 20, 20), response(9, "products", 40, 20, 10),
    ]
    folder, lake = f"{scratch}/log", f"{scratch}/lake"
    spark.createDataFrame(log, API_PAGES_SCHEMA).write.parquet(f"{folder}/api_pages.parquet")
    bronze.land_bronze(spark, folder, lake, RUN_DATE, ["sellers", "products"])
    assert bronze.read_landed(spark, lake, "sellers").count() == 35
    assert bronze.read_landed(spark, lake, "products").count() == 50
    assert_same(bronze.landing_completeness_report(spark, folder), duck(folder),
                bronze_sql.LANDING_COMPLETENESS_REPORT_SQL)
