"""Streaming jobs survive a stop and a restart from their checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from vitrine.plans import bronze_sql, incremental, profiling_sql, tables_sql
from vitrine.sources.feeds import read_api_pages, read_feed
from vitrine.streaming import landing, monitor, revenue, upsert


def write_dates(spark, source, resource, folder, dates):
    df = read_feed(spark, source, resource)
    for day in dates:
        (df.where(F.col("data_extracao") == day).orderBy("_seq").coalesce(1).write
         .mode("overwrite").parquet(os.path.join(folder, f"day={day}".replace("day=", "d-"))))


def test_upsert_restarted_midway_equals_batch_cleaning(spark, sf0001, scratch):
    stream_dir, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    write_dates(spark, sf0001, "orders", stream_dir, ["2026-01-01", "2026-01-02"])
    upsert.upsert_orders(spark, stream_dir, sf0001, work).count()
    write_dates(spark, sf0001, "orders", stream_dir, ["2026-01-03", "2026-01-04", "2026-01-05"])
    final = upsert.upsert_orders(spark, stream_dir, sf0001, work)
    assert_same(final, duck(sf0001), tables_sql.SILVER_ORDERS_SQL)


def test_monitor_restarted_midway_equals_batch_report(spark, sf0001, scratch):
    stream_dir, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    write_dates(spark, sf0001, "orders", stream_dir, ["2026-01-01", "2026-01-02", "2026-01-03"])
    monitor.monitor_orders(spark, stream_dir, work).count()
    write_dates(spark, sf0001, "orders", stream_dir, ["2026-01-04", "2026-01-05"])
    final = monitor.monitor_orders(spark, stream_dir, work)
    assert_same(final, duck(sf0001), profiling_sql.CONTRACT_FAILURE_REPORT_SQL)
    # Running again with nothing new changes nothing.
    assert_same(monitor.monitor_orders(spark, stream_dir, work), duck(sf0001),
                profiling_sql.CONTRACT_FAILURE_REPORT_SQL)


def test_daily_revenue_corrects_days_when_lines_and_payments_arrive_late(spark, sf0001, scratch):
    days = ["2026-01-01", "2026-01-02", "2026-01-03", "2026-01-04", "2026-01-05"]
    folders = {r: os.path.join(scratch, r) for r in ("orders", "order_items", "payments")}
    work = os.path.join(scratch, "work")
    # First run: every order, but only the earliest lines and no payments yet.
    write_dates(spark, sf0001, "orders", folders["orders"], days)
    write_dates(spark, sf0001, "order_items", folders["order_items"], days[:2])
    os.makedirs(folders["payments"], exist_ok=True)
    revenue.daily_revenue_stream(spark, folders["orders"], folders["order_items"],
                                 folders["payments"], sf0001, work).count()
    # Second run, restarted from the checkpoint: the late lines and all payments.
    write_dates(spark, sf0001, "order_items", folders["order_items"], days[2:])
    write_dates(spark, sf0001, "payments", folders["payments"], days)
    final = revenue.daily_revenue_stream(spark, folders["orders"], folders["order_items"],
                                         folders["payments"], sf0001, work)
    assert_same(final, duck(sf0001), tables_sql.FCT_RECEITA_DIARIA_PER_ORDER_SQL)


def test_landing_restarted_midway_equals_parsing_all_pages(spark, sf0001, scratch):
    pages = read_api_pages(spark, sf0001)
    stream_dir, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    # Late answers first, so that windows land again when a better response arrives.
    for i, part in enumerate(["request_id % 3 = 2", "request_id % 3 = 0", "request_id % 3 != 2"]):
        pages.where(part).coalesce(1).write.parquet(f"{stream_dir}/{i}")
        landing.land_pages_stream(spark, stream_dir, work).count()
    assert_same(landing.land_pages_stream(spark, stream_dir, work), duck(sf0001), bronze_sql.PARSE_API_PAGES_SQL)


def test_merge_stopped_between_customers_and_orders_goes_on(spark, sf0001, scratch, monkeypatch):
    insert = incremental._insert_if_absent

    def stopping(rows, path, key, day):
        if day == "2026-01-03" and key == "order_id":
            raise RuntimeError("stopped")
        insert(rows, path, key, day)

    monkeypatch.setattr(incremental, "_insert_if_absent", stopping)
    with pytest.raises(RuntimeError):
        incremental.incremental_silver_merge(spark, sf0001, scratch)
    assert incremental.merged_dates(spark, scratch) == ["2026-01-01", "2026-01-02"]
    monkeypatch.undo()
    assert_same(incremental.incremental_silver_merge(spark, sf0001, scratch), duck(sf0001), tables_sql.SILVER_ORDERS_SQL)
