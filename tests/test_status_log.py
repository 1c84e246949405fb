"""Reports on the status log: stalled orders as a stream, and how fast sellers' orders move."""

import os
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from vitrine.operators import ranking
from vitrine.plans import delivery, status_log_sql
from vitrine.schemas import ORDER_EVENTS_SCHEMA
from vitrine.sources.feeds import read_order_events
from vitrine.streaming import stalled


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_delivery_performance_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(delivery.seller_delivery_performance(spark, folder), duck(folder),
                status_log_sql.SELLER_DELIVERY_PERFORMANCE_SQL)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_backlog_matches_sql_day_by_day(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(delivery.daily_order_backlog(spark, folder), duck(folder), status_log_sql.DAILY_ORDER_BACKLOG_SQL)


def test_quantiles_with_large_and_small_groups_agree(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice(["a", "a", "a", "b", None, f"g{rnd.randrange(99)}"]), rnd.randrange(50) / 7) for _ in range(3000)]
    long = spark.createDataFrame(rows, "g string, value double")
    want = {r.g: tuple(r.q) for r in long.groupBy("g").agg(F.percentile("value", [0.1, 0.5]).alias("q")).collect()}
    for hot in (1, 10, 100000):  # no group, three groups, or every group is ranked in a distributed way
        found = {r.g: (r.q0, r.q1) for r in ranking.exact_quantiles_of_many(long, ["g"], [0.1, 0.5], hot=hot).collect()}
        assert found.keys() == want.keys()
        assert all(found[g] == pytest.approx(want[g]) for g in want)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_stalled_orders_do_not_depend_on_arrival_and_survive_a_restart(spark, request, scratch, scale):
    folder = request.getfixturevalue(scale)
    events = read_order_events(spark, folder)
    arriving, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    # Shuffled into batches, with some events delivered again in the second run.
    part = F.pmod(F.xxhash64("event_id"), F.lit(4))
    for i in (2, 0):
        events.where(part == i).coalesce(1).write.parquet(f"{arriving}/{i}")
    stalled.watch_orders(spark, arriving, work).count()
    for i in (3, 1):
        events.where(part.isin(i, 2)).coalesce(1).write.parquet(f"{arriving}/{i}")
    assert_same(stalled.watch_orders(spark, arriving, work), duck(folder), status_log_sql.STALLED_ORDERS_SQL)
    assert_same(stalled.watch_orders(spark, arriving, work), duck(folder), status_log_sql.STALLED_ORDERS_SQL)


def test_a_later_event_takes_an_order_off_the_list(spark, scratch):
    """Made-up events: one order moves again, one is delivered by an event that was reported late."""
    runs = [([(1, "moves", "shipped", 1), (2, "ends", "shipped", 2), (3, "stays", " ?", 3)],
             {"moves", "ends", "stays"}),
            ([(4, "moves", "invoiced", 31), (5, "ends", "DELIVERED", 1)], {"stays"})]
    for i, (rows, listed) in enumerate(runs):
        events = [(n, order, status, datetime(2025, 12, day), "2026-01-01") for n, order, status, day in rows]
        spark.createDataFrame(events, ORDER_EVENTS_SCHEMA).write.parquet(f"{scratch}/in/{i}")
        found = stalled.watch_orders(spark, f"{scratch}/in", f"{scratch}/work").collect()
        assert {r.order_id for r in found} == listed
    assert [(r.order_status, r.idle_days) for r in found] == [("Desconhecido", 34)]
