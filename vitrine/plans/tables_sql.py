"""The cleaned tables and gold models written as plain SQL for DuckDB.

These statements restate each table's rules declaratively, independently of
the DataFrame code, and the test suite compares the two engines' results on
the same Parquet feeds (registered as views named after the feeds).  Money
sums are accumulated as decimal(38,6) in both engines so results agree
exactly.
"""

from __future__ import annotations

from vitrine.config import DEFAULT_AS_OF

# Characters Python's str.isspace() treats as white space.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({c}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda x: upper(x[1]) || lower(x[2:])), '')")


def _upper(c: str) -> str:
    return f"upper({_strip(c)})"


def _pos(c: str) -> str:
    return f"case when not isnan({c}) and {c} > 0 then {c} end"


def _money_sum(c: str) -> str:
    return f"cast(sum(cast(case when not isnan({c}) then {c} end as decimal(38,6))) as double)"


def _money_avg(c: str) -> str:
    return (f"{_money_sum(c)} / cast(nullif(count(case when not isnan({c}) then {c} end), 0)"
            " as double)")


def _ts(c: str, as_of: str) -> str:
    parsed = f"try_cast(nullif(trim({c}), '') as timestamp)"
    return f"case when {parsed} <= timestamp '{as_of}' then {parsed} end"


def _first(key: str, order: str = "data_extracao, _seq") -> str:
    return f"qualify row_number() over (partition by {key} order by {order}) = 1"


def silver_customers_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
select customer_id,
       coalesce({_title(_strip('customer_name'))}, 'Desconhecido') as customer_name,
       email, {_upper('city')} as city, {_upper('state')} as state,
       {_ts('created_at', as_of)} as created_at, data_extracao
from bronze_customers where customer_id is not null
{_first('customer_id')}"""


SILVER_SELLERS_SQL = f"""
select seller_id, {_title(_strip('seller_name'))} as seller_name,
       {_upper('city')} as city, {_upper('state')} as state, data_extracao
from bronze_sellers where seller_id is not null
{_first('seller_id')}"""

SILVER_PRODUCTS_SQL = f"""
select product_id,
       case when {_title(_strip('category'))} in ('Moveis', 'Casa', 'Eletronicos', 'Beleza', 'Moda',
            'Brinquedos', 'Livros', 'Esporte') then {_title(_strip('category'))}
            else 'Desconhecido' end as category,
       {_title(_strip('product_name'))} as product_name,
       {_pos('base_price')} as base_price, weight_g, data_extracao
from bronze_products where product_id is not null
{_first('product_id')}"""


def silver_orders_sql(as_of: str = DEFAULT_AS_OF, order: str = "data_extracao, _seq") -> str:
    return f"""
select o.order_id,
       case when c.customer_id is not null then c.customer_id else 'Desconhecido' end as customer_id,
       o.order_status, o.purchase_ts, o.data_extracao
from (
  select order_id, customer_id,
         case when {_title(_strip('order_status'))} in ('Created', 'Approved', 'Invoiced', 'Shipped',
              'Delivered', 'Canceled') then {_title(_strip('order_status'))}
              else 'Desconhecido' end as order_status,
         {_ts('purchase_ts', as_of)} as purchase_ts, data_extracao
  from bronze_orders where order_id is not null
  {_first('order_id', order)}
) o left join ({silver_customers_sql(as_of)}) c on o.customer_id = c.customer_id"""


SILVER_ORDER_ITEMS_SQL = f"""
select order_item_id, order_id, product_id, seller_id,
       {_pos('price')} as price,
       case when not isnan(freight_value) and freight_value >= 0 then freight_value end
         as freight_value,
       case when quantity > 0 then quantity end as quantity, data_extracao
from bronze_order_items where order_item_id is not null
{_first('order_item_id')}"""

SILVER_PAYMENTS_SQL = f"""
select payment_id, order_id,
       case when {_title(_strip('payment_type'))} in ('Boleto', 'Voucher', 'Credit_Card', 'Debit_Card')
            then {_title(_strip('payment_type'))} else 'Desconhecido' end as payment_type,
       case when installments > 0 then installments end as installments,
       {_pos('payment_value')} as payment_value, data_extracao
from bronze_payments where payment_id is not null
{_first('payment_id')}"""


def silver_ctes(as_of: str = DEFAULT_AS_OF) -> str:
    """``with`` clause defining the six cleaned tables as ``s_<resource>``."""
    return f"""with
s_customers as ({silver_customers_sql(as_of)}),
s_sellers as ({SILVER_SELLERS_SQL}),
s_products as ({SILVER_PRODUCTS_SQL}),
s_orders as ({silver_orders_sql(as_of)}),
s_order_items as ({SILVER_ORDER_ITEMS_SQL}),
s_payments as ({SILVER_PAYMENTS_SQL}),
stg_orders as (select order_id, customer_id, order_status, purchase_ts,
                      cast(purchase_ts as date) as dt_pedido from s_orders),
item_totals as (
  select order_id, count(*) as qtd_itens,
         {_money_sum('price * quantity')} as valor_produtos,
         {_money_sum('coalesce(freight_value, 0)')} as valor_frete
  from s_order_items where price is not null and quantity is not null group by order_id),
orders_totals as (
  select o.order_id, o.customer_id, o.order_status, o.purchase_ts, o.dt_pedido,
         coalesce(i.qtd_itens, 0) as qtd_itens,
         coalesce(i.valor_produtos, 0) as valor_produtos,
         coalesce(i.valor_frete, 0) as valor_frete,
         coalesce(i.valor_produtos, 0) + coalesce(i.valor_frete, 0) as valor_pedido
  from stg_orders o left join item_totals i on o.order_id = i.order_id
  where o.purchase_ts is not null),
fct_orders as (
  select t.*, p.payment_type, p.installments, p.payment_value
  from orders_totals t left join s_payments p on t.order_id = p.order_id),
pay_per_order as (
  select order_id, payment_value, lowest.payment_type as payment_type,
         lowest.installments as installments
  from (select order_id, {_money_sum('payment_value')} as payment_value,
               arg_min({{'payment_type': payment_type, 'installments': installments}}, payment_id)
                 as lowest
        from s_payments group by order_id)),
fct_orders_per_order as (
  select t.*, p.payment_type, p.installments, p.payment_value
  from orders_totals t left join pay_per_order p on t.order_id = p.order_id),
fct_order_items as (
  select i.order_item_id, i.order_id, o.customer_id, i.product_id, i.seller_id, o.order_status,
         o.dt_pedido, i.price, i.freight_value, i.quantity, i.price * i.quantity as valor_item,
         i.price * i.quantity + coalesce(i.freight_value, 0) as valor_item_com_frete
  from s_order_items i join stg_orders o on i.order_id = o.order_id
  where i.price is not null and i.quantity is not null and o.purchase_ts is not null),
dim_customers as (
  select customer_id, customer_name, email, city, state, created_at from s_customers
  union all
  select 'Desconhecido', 'Cliente Desconhecido', null, null, null, null)
"""


def _daily(source: str) -> str:
    valid = "order_status <> 'Canceled'"
    return f"""
select dt_pedido, count(*) as pedidos_total,
       count(*) filter (where {valid}) as pedidos_validos,
       count(*) filter (where order_status = 'Canceled') as pedidos_cancelados,
       sum(qtd_itens) filter (where {valid}) as itens_vendidos,
       count(distinct customer_id) filter (where {valid}) as clientes_unicos,
       {_money_sum(f'case when {valid} then valor_produtos end')} as receita_produtos,
       {_money_sum(f'case when {valid} then valor_frete end')} as receita_frete,
       {_money_sum(f'case when {valid} then valor_pedido end')} as receita_total,
       {_money_sum(f'case when {valid} then payment_value end')} as valor_pago,
       {_money_avg(f'case when {valid} then valor_pedido end')} as ticket_medio,
       cast(count(*) filter (where order_status = 'Canceled') as double) / count(*)
         as taxa_cancelamento
from {source} group by dt_pedido"""


def _with_silver(body: str) -> str:
    return silver_ctes() + body


SILVER_CUSTOMERS_SQL = silver_customers_sql()
SILVER_ORDERS_SQL = silver_orders_sql()
SILVER_ORDERS_KEEP_LAST_SQL = silver_orders_sql(order="data_extracao desc, _seq desc")
STG_ORDERS_SQL = _with_silver("select * from stg_orders")
DIM_CUSTOMERS_SQL = _with_silver("select * from dim_customers")
DIM_SELLERS_SQL = f"select seller_id, seller_name, city, state from ({SILVER_SELLERS_SQL})"
DIM_PRODUCTS_SQL = (f"select product_id, category, product_name, base_price, weight_g "
                    f"from ({SILVER_PRODUCTS_SQL})")
FCT_ORDER_ITEMS_SQL = _with_silver("select * from fct_order_items")
FCT_ORDERS_SQL = _with_silver("select * from fct_orders")
FCT_ORDERS_PER_ORDER_PAYMENTS_SQL = _with_silver("select * from fct_orders_per_order")
FCT_RECEITA_DIARIA_SQL = _with_silver(_daily("fct_orders"))
FCT_RECEITA_DIARIA_PER_ORDER_SQL = _with_silver(_daily("fct_orders_per_order"))
