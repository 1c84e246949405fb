"""Audit reports agree with SQL that rebuilds every state from the raw rows."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from vitrine.plans import audits, audits_sql, gold

CASES = [("revenue_waterfall", audits.revenue_waterfall, audits_sql.REVENUE_WATERFALL_SQL),
         ("revenue_restatement_history", audits.revenue_restatement_history,
          audits_sql.REVENUE_RESTATEMENT_HISTORY_SQL),
         ("extraction_drift_report", audits.extraction_drift_report, audits_sql.EXTRACTION_DRIFT_REPORT_SQL)]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_waterfall_ends_in_the_daily_revenue(spark, odd):
    fates = {r.fate: r for r in audits.revenue_waterfall(spark, odd).collect()}
    daily = gold.fct_receita_diaria_per_order(spark, odd).agg(F.sum("receita_produtos")).first()[0]
    assert fates["revenue"].value == pytest.approx(daily)
    assert sum(r.lines for r in fates.values()) == spark.read.parquet(f"{odd}/bronze_order_items.parquet").count()


def test_a_line_that_changes_its_order_moves_its_value(spark):
    """Made-up rows: on the third date the line belongs to an order of another day, and its old order is cancelled."""
    orders = spark.createDataFrame(
        [("a", "x", "Created", "2025-12-01 10:00:00", "2026-01-01", 0),
         ("b", "x", "Created", "2025-12-02 10:00:00", "2026-01-02", 0),
         ("a", "x", "canceled", "2025-12-01 10:00:00", "2026-01-03", 0)],
        "order_id string, customer_id string, order_status string, purchase_ts string, data_extracao string, _seq long")
    items = spark.createDataFrame(
        [("l", "a", "p", "s", 10.0, 1.0, 2, "2026-01-01", 0), ("l", "b", "p", "s", 10.0, 1.0, 1, "2026-01-03", 5)],
        "order_item_id string, order_id string, product_id string, seller_id string, price double, "
        "freight_value double, quantity long, data_extracao string, _seq long")
    found = audits.restatements(orders, items, "2026-01-06 00:00:00").orderBy("dt_pedido", "known_on").collect()
    assert [(str(r.dt_pedido), r.known_on, r.orders, r.revenue, r.change) for r in found] == [
        ("2025-12-01", "2026-01-01", 1, 21.0, 21.0), ("2025-12-01", "2026-01-02", 1, 21.0, 0.0),
        ("2025-12-01", "2026-01-03", 0, 0.0, -21.0),
        ("2025-12-02", "2026-01-02", 1, 0.0, 0.0), ("2025-12-02", "2026-01-03", 1, 11.0, 11.0)]
