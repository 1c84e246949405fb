"""Each single-step job agrees with its SQL statement; schema differences are listed."""

import pytest

from tests.compare import assert_same, duck
from vitrine.plans import steps
from vitrine.plans import steps_sql as ref

CASES = [
    ("stamp_snapshot", steps.stamp_snapshot, ref.STAMP_SNAPSHOT_SQL),
    ("write_partitioned", steps.write_partitioned_round_trip, ref.ALL_RAW_ORDERS_SQL),
    ("catalog_table", steps.catalog_table, ref.ALL_RAW_ORDERS_SQL),
    ("drop_null_keys", steps.drop_null_keys_step, ref.DROP_NULL_KEYS_SQL),
    ("dedup_first", steps.dedup_first, ref.DEDUP_FIRST_SQL),
    ("cast_columns", steps.cast_columns, ref.CAST_COLUMNS_SQL),
    ("normalize_title", steps.normalize_title, ref.NORMALIZE_TITLE_SQL),
    ("normalize_upper", steps.normalize_upper, ref.NORMALIZE_UPPER_SQL),
    ("fill_default", steps.fill_default, ref.FILL_DEFAULT_SQL),
    ("null_future", steps.null_future, ref.NULL_FUTURE_SQL),
    ("null_invalid", steps.null_invalid, ref.NULL_INVALID_SQL),
    ("restrict_domain", steps.restrict_domain, ref.RESTRICT_DOMAIN_SQL),
    ("filter_complete", steps.filter_complete, ref.FILTER_COMPLETE_SQL),
    ("repair_orphan_fk", steps.repair_orphan_fk, ref.REPAIR_ORPHAN_FK_SQL),
    ("join_order_totals", steps.join_order_totals, ref.JOIN_ORDER_TOTALS_SQL),
    ("order_item_totals", steps.order_item_totals, ref.ORDER_ITEM_TOTALS_SQL),
    ("daily_order_counts", steps.daily_order_counts, ref.DAILY_ORDER_COUNTS_SQL),
    ("daily_revenue_sums", steps.daily_revenue_sums, ref.DAILY_REVENUE_SUMS_SQL),
    ("daily_distinct_customers", steps.daily_distinct_customers, ref.DAILY_DISTINCT_CUSTOMERS_SQL),
    ("daily_average_ticket", steps.daily_average_ticket, ref.DAILY_AVERAGE_TICKET_SQL),
    ("daily_cancel_rate", steps.daily_cancel_rate, ref.DAILY_CANCEL_RATE_SQL),
    ("stg_customers", steps.stg_customers, ref.STG_CUSTOMERS_SQL),
    ("stg_sellers", steps.stg_sellers, ref.STG_SELLERS_SQL),
    ("stg_products", steps.stg_products, ref.STG_PRODUCTS_SQL),
    ("stg_order_items", steps.stg_order_items, ref.STG_ORDER_ITEMS_SQL),
    ("stg_payments", steps.stg_payments, ref.STG_PAYMENTS_SQL),
    ("check_not_null", steps.check_not_null, ref.CHECK_NOT_NULL_SQL),
    ("check_unique", steps.check_unique, ref.CHECK_UNIQUE_SQL),
    ("check_range", steps.check_range, ref.CHECK_RANGE_SQL),
    ("check_domain", steps.check_domain, ref.CHECK_DOMAIN_SQL),
    ("check_pattern", steps.check_pattern, ref.CHECK_PATTERN_SQL),
    ("check_row_rule", steps.check_row_rule, ref.CHECK_ROW_RULE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_schema_check_lists_the_raw_differences(spark, sf001):
    got = {(r.column_name, r.problem, r.expected, r.actual)
           for r in steps.check_schema(spark, sf001).collect()}
    assert got == {("purchase_ts", "type", "timestamp_ntz", "string"), ("_seq", "extra", None, "bigint")}


def test_materialized_table_reads_back(spark, sf001):
    from vitrine.plans import tables_sql
    assert_same(steps.materialize(spark, sf001), duck(sf001), tables_sql.FCT_RECEITA_DIARIA_SQL)
