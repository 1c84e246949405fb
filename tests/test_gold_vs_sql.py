"""Silver and gold models agree with their SQL statements on the test feeds."""

import pytest

from tests.compare import assert_same, duck
from vitrine.plans import gold, tables_sql as ref, silver

CASES = [
    ("silver_customers", silver.silver_customers, ref.SILVER_CUSTOMERS_SQL),
    ("silver_sellers", silver.silver_sellers, ref.SILVER_SELLERS_SQL),
    ("silver_products", silver.silver_products, ref.SILVER_PRODUCTS_SQL),
    ("silver_orders", silver.silver_orders, ref.SILVER_ORDERS_SQL),
    ("silver_orders_keep_last", silver.silver_orders_keep_last, ref.SILVER_ORDERS_KEEP_LAST_SQL),
    ("silver_order_items", silver.silver_order_items, ref.SILVER_ORDER_ITEMS_SQL),
    ("silver_payments", silver.silver_payments, ref.SILVER_PAYMENTS_SQL),
    ("stg_orders", gold.stg_orders, ref.STG_ORDERS_SQL),
    ("dim_customers", gold.dim_customers, ref.DIM_CUSTOMERS_SQL),
    ("dim_sellers", gold.dim_sellers, ref.DIM_SELLERS_SQL),
    ("dim_products", gold.dim_products, ref.DIM_PRODUCTS_SQL),
    ("fct_order_items", gold.fct_order_items, ref.FCT_ORDER_ITEMS_SQL),
    ("fct_orders", gold.fct_orders, ref.FCT_ORDERS_SQL),
    ("fct_orders_per_order_payments", gold.fct_orders_per_order_payments,
     ref.FCT_ORDERS_PER_ORDER_PAYMENTS_SQL),
    ("fct_receita_diaria", gold.fct_receita_diaria, ref.FCT_RECEITA_DIARIA_SQL),
    ("fct_receita_diaria_per_order", gold.fct_receita_diaria_per_order,
     ref.FCT_RECEITA_DIARIA_PER_ORDER_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)
