"""The single-step jobs written as SQL for DuckDB."""

from __future__ import annotations

from vitrine.config import DEFAULT_AS_OF
from vitrine.plans.bronze_sql import parsed_pages_sql
from vitrine.plans.tables_sql import (
    FCT_RECEITA_DIARIA_SQL,
    _strip,
    _title,
    _ts,
    _upper,
    silver_ctes,
)

_FIRST_ORDERS = ("select * from bronze_orders where order_id is not null "
                 "qualify row_number() over (partition by order_id order by data_extracao, _seq) = 1")
_STATUSES = "'Created', 'Approved', 'Invoiced', 'Shipped', 'Delivered', 'Canceled'"

STAMP_SNAPSHOT_SQL = parsed_pages_sql("order_items", "2026-01-06")
ALL_RAW_ORDERS_SQL = "select * from bronze_orders"
DROP_NULL_KEYS_SQL = "select * from bronze_orders where order_id is not null"
DEDUP_FIRST_SQL = _FIRST_ORDERS
CAST_COLUMNS_SQL = (f"select order_id, customer_id, order_status, "
                    f"try_cast(nullif(trim(purchase_ts), '') as timestamp) as purchase_ts, "
                    f"data_extracao from ({_FIRST_ORDERS})")
NORMALIZE_TITLE_SQL = (f"select order_id, data_extracao, _seq, "
                       f"{_title(_strip('order_status'))} as order_status from bronze_orders")
NORMALIZE_UPPER_SQL = (f"select customer_id, data_extracao, _seq, {_upper('city')} as city, "
                       f"{_upper('state')} as state from bronze_customers")
FILL_DEFAULT_SQL = ("select customer_id, data_extracao, _seq, "
                    "coalesce(customer_name, 'Desconhecido') as customer_name from bronze_customers")
NULL_FUTURE_SQL = (f"select order_id, data_extracao, _seq, {_ts('purchase_ts', DEFAULT_AS_OF)} "
                   f"as purchase_ts from bronze_orders")
NULL_INVALID_SQL = """
select order_item_id, data_extracao, _seq,
       case when not isnan(price) and price > 0 then price end as price,
       case when not isnan(freight_value) and freight_value >= 0 then freight_value end
         as freight_value,
       case when quantity > 0 then quantity end as quantity
from bronze_order_items"""
RESTRICT_DOMAIN_SQL = (f"select payment_id, data_extracao, _seq, case when "
                       f"{_title(_strip('payment_type'))} in ('Boleto', 'Voucher', 'Credit_Card', "
                       f"'Debit_Card') then {_title(_strip('payment_type'))} else 'Desconhecido' end "
                       f"as payment_type from bronze_payments")
FILTER_COMPLETE_SQL = silver_ctes() + (
    "select order_item_id, order_id, product_id, seller_id, price, freight_value, quantity "
    "from s_order_items where price is not null and quantity is not null")
REPAIR_ORPHAN_FK_SQL = silver_ctes() + f"""
select o.order_id, case when c.customer_id is not null then c.customer_id
                        else 'Desconhecido' end as customer_id
from ({_FIRST_ORDERS}) o left join s_customers c on o.customer_id = c.customer_id"""
JOIN_ORDER_TOTALS_SQL = silver_ctes() + "select * from orders_totals"
ORDER_ITEM_TOTALS_SQL = silver_ctes() + "select * from item_totals"
DAILY_ORDER_COUNTS_SQL = (f"select dt_pedido, pedidos_total, pedidos_validos, pedidos_cancelados "
                          f"from ({FCT_RECEITA_DIARIA_SQL})")
DAILY_REVENUE_SUMS_SQL = (f"select dt_pedido, itens_vendidos, receita_produtos, receita_frete, "
                          f"receita_total, valor_pago from ({FCT_RECEITA_DIARIA_SQL})")
DAILY_DISTINCT_CUSTOMERS_SQL = f"select dt_pedido, clientes_unicos from ({FCT_RECEITA_DIARIA_SQL})"
DAILY_AVERAGE_TICKET_SQL = f"select dt_pedido, ticket_medio from ({FCT_RECEITA_DIARIA_SQL})"
DAILY_CANCEL_RATE_SQL = f"select dt_pedido, taxa_cancelamento from ({FCT_RECEITA_DIARIA_SQL})"
STG_CUSTOMERS_SQL = silver_ctes() + (
    "select customer_id, customer_name, email, city, state, created_at from s_customers")
STG_SELLERS_SQL = silver_ctes() + "select seller_id, seller_name, city, state from s_sellers"
STG_PRODUCTS_SQL = silver_ctes() + (
    "select product_id, category, product_name, base_price, weight_g from s_products")
STG_ORDER_ITEMS_SQL = silver_ctes() + (
    "select order_item_id, order_id, product_id, seller_id, price, freight_value, quantity "
    "from s_order_items")
STG_PAYMENTS_SQL = silver_ctes() + (
    "select payment_id, order_id, payment_type, installments, payment_value from s_payments")


def _failures(branches: list[str]) -> str:
    return "select * from (\n" + "\nunion all\n".join(branches) + "\n) where failures > 0"


CHECK_NOT_NULL_SQL = _failures([
    f"select '{c}' as column_name, 'not_null' as check_name, "
    f"count(*) filter (where {c} is null) as failures from bronze_orders"
    for c in ("order_id", "customer_id", "order_status", "data_extracao")])
CHECK_UNIQUE_SQL = _failures([
    "select 'order_id' as column_name, 'unique' as check_name, coalesce(sum(n), 0) as failures "
    "from (select order_id, count(*) as n from bronze_orders where order_id is not null "
    "group by 1 having count(*) > 1)"])
CHECK_RANGE_SQL = _failures([
    "select 'price' as column_name, 'greater_than' as check_name, count(*) filter (where "
    "price is not null and (isnan(price) or price <= 0)) as failures from bronze_order_items",
    "select 'freight_value', 'greater_than_or_equal_to', count(*) filter (where freight_value "
    "is not null and (isnan(freight_value) or freight_value < 0)) from bronze_order_items",
    "select 'quantity', 'greater_than', count(*) filter (where quantity <= 0) "
    "from bronze_order_items"])
CHECK_DOMAIN_SQL = _failures([
    "select 'order_status' as column_name, 'isin' as check_name, count(*) filter (where "
    f"order_status not in ({_STATUSES}, 'Desconhecido')) as failures from bronze_orders"])
CHECK_PATTERN_SQL = _failures([
    "select 'state' as column_name, 'str_matches' as check_name, count(*) filter (where "
    "not regexp_matches(state, '^[A-Z]{2}$')) as failures from bronze_customers"])
CHECK_ROW_RULE_SQL = _failures([
    "select 'purchase_ts' as column_name, 'not_future' as check_name, count(*) filter (where "
    f"try_cast(nullif(trim(purchase_ts), '') as timestamp) > timestamp '{DEFAULT_AS_OF}') "
    "as failures from bronze_orders"])
