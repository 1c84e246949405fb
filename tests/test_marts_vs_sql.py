"""Reporting marts and history reports agree with their SQL statements."""

import pytest

from tests.compare import assert_same, duck
from vitrine.plans import history, marts
from vitrine.plans import marts_sql as ref

CASES = [
    ("seller_daily_sales", marts.seller_daily_sales, ref.SELLER_DAILY_SALES_SQL),
    ("category_daily_sales", marts.category_daily_sales, ref.CATEGORY_DAILY_SALES_SQL),
    ("top_products_by_category", marts.top_products_by_category, ref.TOP_PRODUCTS_BY_CATEGORY_SQL),
    ("top_sellers", marts.top_sellers, ref.TOP_SELLERS_SQL),
    ("customer_lifetime_summary", marts.customer_lifetime_summary, ref.CUSTOMER_LIFETIME_SUMMARY_SQL),
    ("state_daily_revenue", marts.state_daily_revenue, ref.STATE_DAILY_REVENUE_SQL),
    ("payment_type_daily_mix", marts.payment_type_daily_mix, ref.PAYMENT_TYPE_DAILY_MIX_SQL),
    ("order_payment_reconciliation", marts.order_payment_reconciliation,
     ref.ORDER_PAYMENT_RECONCILIATION_SQL),
    ("orphan_reference_report", marts.orphan_reference_report, ref.ORPHAN_REFERENCE_REPORT_SQL),
    ("monthly_revenue", marts.monthly_revenue, ref.MONTHLY_REVENUE_SQL),
    ("cohort_retention", marts.cohort_retention, ref.COHORT_RETENTION_SQL),
    ("revenue_rolling_7d", marts.revenue_rolling_7d, ref.REVENUE_ROLLING_7D_SQL),
    ("seller_customer_state_flows", marts.seller_customer_state_flows,
     ref.SELLER_CUSTOMER_STATE_FLOWS_SQL),
    ("installment_profile", marts.installment_profile, ref.INSTALLMENT_PROFILE_SQL),
    ("approx_top_sellers", marts.approx_top_sellers, ref.APPROX_TOP_SELLERS_SQL),
    ("order_status_history", history.order_status_history, ref.ORDER_STATUS_HISTORY_SQL),
    ("snapshot_change_log", history.snapshot_change_log, ref.SNAPSHOT_CHANGE_LOG_SQL),
    ("customer_history_scd2", history.customer_history_scd2, ref.CUSTOMER_HISTORY_SCD2_SQL),
    ("lost_update_report", history.lost_update_report, ref.LOST_UPDATE_REPORT_SQL),
    ("late_arrival_report", history.late_arrival_report, ref.LATE_ARRIVAL_REPORT_SQL),
    ("duplicate_conflict_report", history.duplicate_conflict_report,
     ref.DUPLICATE_CONFLICT_REPORT_SQL),
    ("cleaning_audit", history.cleaning_audit, ref.CLEANING_AUDIT_SQL),
    ("freight_share_by_route", marts.freight_share_by_route, ref.FREIGHT_SHARE_BY_ROUTE_SQL),
    ("order_status_funnel", marts.order_status_funnel, ref.ORDER_STATUS_FUNNEL_SQL),
    ("price_realization_by_category", marts.price_realization_by_category,
     ref.PRICE_REALIZATION_BY_CATEGORY_SQL),
    ("product_abc_curve", marts.product_abc_curve, ref.PRODUCT_ABC_CURVE_SQL),
    ("repeat_purchase_lag", marts.repeat_purchase_lag, ref.REPEAT_PURCHASE_LAG_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)
