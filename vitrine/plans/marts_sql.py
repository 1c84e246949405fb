"""Reporting marts and history reports written as SQL for DuckDB.

Each statement extends the cleaned-table and fact definitions of
``tables_sql.silver_ctes`` with the report's own query.
"""

from __future__ import annotations

from vitrine.config import DEFAULT_AS_OF
from vitrine.plans.tables_sql import _money_avg, _money_sum, _strip, _title, _upper, silver_ctes
from vitrine.schemas import FEEDS

_VALID = "order_status <> 'Canceled'"


def _with(body: str) -> str:
    return silver_ctes() + body


SELLER_DAILY_SALES_SQL = _with(f"""
select seller_id, dt_pedido, count(distinct order_id) as orders, count(*) as lines,
       sum(quantity) as units, {_money_sum('valor_item')} as revenue,
       {_money_sum('coalesce(freight_value, 0)')} as freight
from fct_order_items where {_VALID} group by seller_id, dt_pedido""")

_LINES_WITH_CATEGORY = f"""
lc as (select l.*, coalesce(p.category, 'Desconhecido') as category, p.product_name
       from fct_order_items l left join s_products p on l.product_id = p.product_id
       where l.{_VALID})"""

CATEGORY_DAILY_SALES_SQL = _with(f""", {_LINES_WITH_CATEGORY}
select category, dt_pedido, count(*) as lines, sum(quantity) as units,
       {_money_sum('valor_item')} as revenue
from lc group by category, dt_pedido""")

TOP_PRODUCTS_BY_CATEGORY_SQL = _with(f""",
per_product as (
  select l.product_id, {_money_sum('valor_item')} as revenue, sum(quantity) as units
  from fct_order_items l where {_VALID} group by l.product_id),
named as (select coalesce(p.category, 'Desconhecido') as category, pp.product_id,
                 p.product_name, pp.revenue, pp.units
          from per_product pp left join s_products p on pp.product_id = p.product_id)
select category, cast(rank as integer) as rank, product_id, product_name, revenue, units from (
  select *, row_number() over (partition by category order by revenue desc, product_id) as rank
  from named) where rank <= 10""")

TOP_SELLERS_SQL = _with(f""",
per_seller as (
  select seller_id, {_money_sum('valor_item')} as revenue, count(distinct order_id) as orders,
         count(*) as lines
  from fct_order_items where {_VALID} group by seller_id)
select cast(rank as integer) as rank, seller_id, seller_name, state, revenue, orders, lines from (
  select ps.*, s.seller_name, s.state,
         row_number() over (order by ps.revenue desc, ps.seller_id) as rank
  from per_seller ps left join s_sellers s on ps.seller_id = s.seller_id) where rank <= 20""")

CUSTOMER_LIFETIME_SUMMARY_SQL = _with(f"""
select customer_id, count(*) filter (where {_VALID}) as orders,
       count(*) filter (where order_status = 'Canceled') as cancelled,
       coalesce({_money_sum(f'case when {_VALID} then valor_pedido end')}, 0) as spent,
       coalesce({_money_sum(f'case when {_VALID} then valor_pedido end')}, 0)
         / nullif(count(*) filter (where {_VALID}), 0) as avg_ticket,
       min(dt_pedido) as first_purchase, max(dt_pedido) as last_purchase
from fct_orders_per_order group by customer_id""")

STATE_DAILY_REVENUE_SQL = _with(f"""
select c.state, o.dt_pedido, count(*) as orders, count(distinct o.customer_id) as customers,
       {_money_sum('o.valor_pedido')} as revenue
from fct_orders_per_order o left join dim_customers c on o.customer_id = c.customer_id
where o.{_VALID} group by c.state, o.dt_pedido""")

PAYMENT_TYPE_DAILY_MIX_SQL = _with(f""",
per_type as (
  select o.dt_pedido, p.payment_type, count(*) as payments,
         {_money_sum('p.payment_value')} as amount
  from s_payments p join stg_orders o on p.order_id = o.order_id
  where o.purchase_ts is not null group by o.dt_pedido, p.payment_type)
select *, amount / nullif(cast(sum(cast(amount as decimal(38,6))) over (partition by dt_pedido)
                               as double), 0) as share
from per_type""")

ORDER_PAYMENT_RECONCILIATION_SQL = _with("""
select order_id, order_status, valor_pedido, payment_value as paid,
       payment_value - valor_pedido as difference,
       case when payment_value is null then 'unpaid'
            when round(cast(payment_value as decimal(38,6)), 2)
                 = round(cast(valor_pedido as decimal(38,6)), 2) then 'matched'
            when round(cast(payment_value as decimal(38,6)), 2)
                 < round(cast(valor_pedido as decimal(38,6)), 2) then 'underpaid'
            else 'overpaid' end as status
from fct_orders_per_order""")


def _orphans(table: str, column: str, parent: str, key: str) -> str:
    return (f"select '{table}' as table_name, '{column}' as column_name, count(*) as orphan_rows, "
            f"count(distinct coalesce({column}, chr(0))) as orphan_keys from s_{table} "
            f"where {column} is null or {column} not in (select {key} from s_{parent})")


ORPHAN_REFERENCE_REPORT_SQL = _with("\n" + "\nunion all\n".join([
    _orphans("order_items", "order_id", "orders", "order_id"),
    _orphans("order_items", "product_id", "products", "product_id"),
    _orphans("order_items", "seller_id", "sellers", "seller_id"),
    _orphans("payments", "order_id", "orders", "order_id"),
    "select 'orders', 'customer_id', count(*), count(distinct customer_id) from s_orders "
    "where customer_id = 'Desconhecido'"]))

MONTHLY_REVENUE_SQL = _with(f"""
select cast(date_trunc('month', dt_pedido) as date) as month, count(*) as orders_total,
       count(*) filter (where order_status = 'Canceled') as orders_cancelled,
       count(distinct customer_id) filter (where {_VALID}) as customers,
       {_money_sum(f'case when {_VALID} then valor_pedido end')} as revenue,
       {_money_sum(f'case when {_VALID} then payment_value end')} as paid,
       {_money_avg(f'case when {_VALID} then valor_pedido end')} as avg_ticket
from fct_orders_per_order group by 1""")

COHORT_RETENTION_SQL = _with(f""",
act as (select distinct customer_id, cast(date_trunc('month', dt_pedido) as date) as month
        from fct_orders_per_order where {_VALID} and customer_id <> 'Desconhecido'),
coh as (select customer_id, min(month) as cohort from act group by 1),
sizes as (select cohort, count(*) as cohort_size from coh group by 1)
select c.cohort, cast(date_diff('month', c.cohort, a.month) as integer) as month_offset,
       s.cohort_size, count(*) as active, count(*) / s.cohort_size as retention
from act a join coh c on a.customer_id = c.customer_id join sizes s on c.cohort = s.cohort
group by c.cohort, month_offset, s.cohort_size""")

_DAILY_PER_ORDER = f"""
select dt_pedido, count(*) filter (where {_VALID}) as pedidos_validos,
       {_money_sum(f'case when {_VALID} then valor_pedido end')} as receita_total
from fct_orders_per_order group by dt_pedido"""

REVENUE_ROLLING_7D_SQL = _with(f""", daily as ({_DAILY_PER_ORDER})
select dt_pedido, receita_total,
       cast(sum(cast(receita_total as decimal(38,6))) over w as double) as rolling_revenue,
       sum(pedidos_validos) over w as rolling_orders
from daily window w as (order by dt_pedido range between interval 6 days preceding and current row)""")

SELLER_CUSTOMER_STATE_FLOWS_SQL = _with(f"""
select s.state as seller_state, c.state as customer_state, count(*) as lines,
       count(distinct l.order_id) as orders, {_money_sum('l.valor_item')} as revenue
from fct_order_items l left join s_sellers s on l.seller_id = s.seller_id
left join dim_customers c on l.customer_id = c.customer_id
where l.{_VALID} group by 1, 2""")

INSTALLMENT_PROFILE_SQL = _with(f"""
select payment_type, installments, count(*) as payments,
       {_money_sum('payment_value')} as amount, {_money_avg('payment_value')} as avg_value
from s_payments group by 1, 2""")

APPROX_TOP_SELLERS_SQL = _with(f""",
l as (select seller_id from fct_order_items where {_VALID}),
per as (select seller_id, count(*) as lines_estimate from l group by 1)
select seller_id, lines_estimate, (select count(*) from l) as total_lines from per
where lines_estimate >= 0.05 * (select count(*) from l)""")

_ORDER_STATUS = (f"case when {_title(_strip('order_status'))} in ('Created', 'Approved', "
                 f"'Invoiced', 'Shipped', 'Delivered', 'Canceled') then "
                 f"{_title(_strip('order_status'))} else 'Desconhecido' end")

ORDER_STATUS_HISTORY_SQL = f"""
with d as (select * from bronze_orders where order_id is not null
           qualify row_number() over (partition by order_id, data_extracao order by _seq) = 1),
s as (select order_id, data_extracao, {_ORDER_STATUS} as order_status from d)
select order_id, data_extracao,
       cast(row_number() over (partition by order_id order by data_extracao) as integer) as sighting,
       order_status, lag(order_status) over (partition by order_id order by data_extracao)
         as previous_status,
       coalesce(lag(order_status) over (partition by order_id order by data_extracao)
                <> order_status, false) as changed
from s"""


def _changed(cols: list[str]) -> str:
    items = ", ".join(f"case when {c} is distinct from p_{c} then '{c}' end" for c in cols)
    return f"list_sort(list_filter([{items}], lambda x: x is not null))"


SNAPSHOT_CHANGE_LOG_SQL = f"""
with d as (select * from bronze_orders where order_id is not null
           qualify row_number() over (partition by order_id, data_extracao order by _seq) = 1),
p as (select *, row_number() over w as n,
             lag(customer_id) over w as p_customer_id, lag(order_status) over w as p_order_status,
             lag(purchase_ts) over w as p_purchase_ts
      from d window w as (partition by order_id order by data_extracao))
select order_id, data_extracao,
       case when n = 1 then 'insert'
            when len({_changed(['customer_id', 'order_status', 'purchase_ts'])}) > 0 then 'update'
            else 'same' end as change_type,
       case when n = 1 then []::varchar[]
            else {_changed(['customer_id', 'order_status', 'purchase_ts'])} end as changed_columns
from p"""

CUSTOMER_HISTORY_SCD2_SQL = f"""
with d as (select * from bronze_customers where customer_id is not null
           qualify row_number() over (partition by customer_id, data_extracao order by _seq) = 1),
c as (select customer_id, data_extracao,
             coalesce({_title(_strip('customer_name'))}, 'Desconhecido') as customer_name, email,
             {_upper('city')} as city, {_upper('state')} as state from d),
p as (select *, row_number() over w as n, lag(customer_name) over w as p_customer_name,
             lag(email) over w as p_email, lag(city) over w as p_city, lag(state) over w as p_state
      from c window w as (partition by customer_id order by data_extracao)),
v as (select customer_id, customer_name, email, city, state, data_extracao as valid_from from p
      where n = 1 or len({_changed(['customer_name', 'email', 'city', 'state'])}) > 0)
select customer_id,
       cast(row_number() over (partition by customer_id order by valid_from) as integer) as version,
       customer_name, email, city, state, valid_from,
       lead(valid_from) over (partition by customer_id order by valid_from) as valid_to,
       lead(valid_from) over (partition by customer_id order by valid_from) is null as is_current
from v"""


def _first_last_sql(as_of: str = DEFAULT_AS_OF) -> str:
    from vitrine.plans.tables_sql import silver_orders_sql
    return f"""
select f.order_id, f.order_status as first_status, f.data_extracao as first_date,
       l.order_status as last_status, l.data_extracao as last_date,
       l.order_status = 'Canceled' as lost_cancellation
from ({silver_orders_sql(as_of)}) f
join ({silver_orders_sql(as_of, order='data_extracao desc, _seq desc')}) l
  on f.order_id = l.order_id
where f.order_status <> l.order_status"""


LOST_UPDATE_REPORT_SQL = _first_last_sql()

LATE_ARRIVAL_REPORT_SQL = _with("""
select o.order_id, o.dt_pedido, cast(f.first as date) as first_extracted,
       cast(date_diff('day', o.dt_pedido, cast(f.first as date)) as integer) as lag_days
from stg_orders o
join (select order_id, min(data_extracao) as first from bronze_orders
      where order_id is not null group by 1) f on o.order_id = f.order_id
where o.purchase_ts is not null
  and cast(f.first as date) > (select cast(min(data_extracao) as date) from bronze_orders)
  and date_diff('day', o.dt_pedido, cast(f.first as date)) > 2""")


def _conflicts(table: str, key: str, payload: list[str]) -> str:
    others = [c for c in payload if c != key]
    flags = ", ".join(f"case when count(distinct coalesce(cast({c} as varchar), chr(0))) > 1 "
                      f"then '{c}' end" for c in others)
    version = "(" + ", ".join(payload) + ")"
    return (f"select '{table}' as table_name, {key} as key_value, count(*) as copies, "
            f"count(distinct {version}) as versions, min(data_extracao) as first_date, "
            f"max(data_extracao) as last_date, "
            f"list_sort(list_filter([{flags}], lambda x: x is not null)) as changed_columns "
            f"from {table} where {key} is not null group by {key} "
            f"having count(distinct {version}) >= 2")


DUPLICATE_CONFLICT_REPORT_SQL = "\nunion all\n".join(
    _conflicts(f.table, f.key, f.payload) for f in FEEDS.values())


def _audit(resource: str, rules: list[tuple[str, str, str]], as_of: str) -> str:
    feed = FEEDS[resource]
    key = feed.key
    first = (f"(select * from {feed.table} where {key} is not null qualify row_number() over "
             f"(partition by {key} order by data_extracao, _seq) = 1)")
    rows = [f"select '{resource}' as table_name, '*' as column_name, 'rows_in' as rule, "
            f"count(*) as n from {feed.table}",
            f"select '{resource}', '*', 'rows_out', count(distinct {key}) from {feed.table}",
            f"select '{resource}', '{key}', 'null_key', count(*) filter (where {key} is null) "
            f"from {feed.table}",
            f"select '{resource}', '{key}', 'later_copy', count({key}) - count(distinct {key}) "
            f"from {feed.table}"]
    rows += [f"select '{resource}', '{c}', '{rule}', count(*) filter (where {cond}) from {first}"
             for c, rule, cond in rules]
    return "\nunion all\n".join(rows)


def cleaning_audit_sql(as_of: str = DEFAULT_AS_OF) -> str:
    from vitrine.plans.tables_sql import silver_orders_sql

    def future(c):
        return f"try_cast(nullif(trim({c}), '') as timestamp) > timestamp '{as_of}'"

    def domain(c, values):
        listed = ", ".join(f"'{v}'" for v in values)
        return f"{c} is null or {_title(_strip(c))} not in ({listed})"

    def invalid(c, op, double=True):
        nan = f"isnan({c}) or " if double else ""
        return f"{c} is not null and ({nan}{c} {op} 0)"

    from vitrine.schemas import CATEGORIES, ORDER_STATUSES, PAYMENT_TYPES
    parts = [
        _audit("customers", [("created_at", "future", future("created_at")),
                             ("customer_name", "filled", "customer_name is null")], as_of),
        _audit("sellers", [], as_of),
        _audit("products", [("category", "domain", domain("category", CATEGORIES)),
                            ("base_price", "invalid", invalid("base_price", "<="))], as_of),
        _audit("orders", [("order_status", "domain", domain("order_status", ORDER_STATUSES)),
                          ("purchase_ts", "future", future("purchase_ts"))], as_of),
        f"select 'orders', 'customer_id', 'orphan', count(*) from ({silver_orders_sql(as_of)}) "
        "where customer_id = 'Desconhecido'",
        _audit("order_items", [("price", "invalid", invalid("price", "<=")),
                               ("freight_value", "invalid", invalid("freight_value", "<")),
                               ("quantity", "invalid", invalid("quantity", "<=", False))], as_of),
        _audit("payments", [("payment_type", "domain", domain("payment_type", PAYMENT_TYPES)),
                            ("installments", "invalid", invalid("installments", "<=", False)),
                            ("payment_value", "invalid", invalid("payment_value", "<="))], as_of),
    ]
    return "\nunion all\n".join(parts)


CLEANING_AUDIT_SQL = cleaning_audit_sql()


FREIGHT_SHARE_BY_ROUTE_SQL = _with(f"""
select seller_state, customer_state, lines, product_value, freight,
       freight / nullif(product_value, 0) as freight_share
from (select s.state as seller_state, c.state as customer_state, count(*) as lines,
             {_money_sum('l.valor_item')} as product_value,
             {_money_sum('coalesce(l.freight_value, 0)')} as freight
      from fct_order_items l left join s_sellers s on l.seller_id = s.seller_id
      left join dim_customers c on l.customer_id = c.customer_id
      where l.{_VALID} group by 1, 2)""")


def _funnel_sql(as_of: str = DEFAULT_AS_OF) -> str:
    from vitrine.plans.tables_sql import silver_orders_sql
    return f"""
select month, order_status, orders, orders / sum(orders) over (partition by month) as share
from (select cast(date_trunc('month', purchase_ts) as date) as month, order_status,
             count(*) as orders
      from ({silver_orders_sql(as_of, order='data_extracao desc, _seq desc')})
      where purchase_ts is not null group by 1, 2)"""


ORDER_STATUS_FUNNEL_SQL = _funnel_sql()


_BASE = "cast(case when not isnan(p.base_price) then p.base_price end as decimal(38,6))"

PRICE_REALIZATION_BY_CATEGORY_SQL = _with(f"""
select category, lines, priced_lines, below_list_lines, above_list_lines, units, revenue,
       list_revenue, revenue / nullif(list_revenue, 0) as realization
from (select coalesce(p.category, 'Desconhecido') as category, count(*) as lines,
             count(p.base_price) as priced_lines,
             count(*) filter (where l.price < p.base_price) as below_list_lines,
             count(*) filter (where l.price > p.base_price) as above_list_lines,
             sum(l.quantity) as units,
             {_money_sum('case when p.base_price is not null then l.valor_item end')} as revenue,
             cast(sum({_BASE} * l.quantity) as double) as list_revenue
      from fct_order_items l left join s_products p on l.product_id = p.product_id
      where l.{_VALID} group by 1)""")

REPEAT_PURCHASE_LAG_SQL = _with(f""",
days as (select distinct customer_id, dt_pedido from fct_orders_per_order
         where {_VALID} and customer_id <> 'Desconhecido'),
ranked as (select customer_id, dt_pedido,
                  row_number() over (partition by customer_id order by dt_pedido) as n from days),
pc as (select customer_id, min(dt_pedido) as first_day,
              max(case when n = 2 then dt_pedido end) as second_day
       from ranked where n <= 2 group by customer_id)
select cast(date_trunc('month', first_day) as date) as cohort, count(*) as customers,
       count(second_day) as repeat_customers, count(second_day) / count(*) as repeat_rate,
       avg(date_diff('day', first_day, second_day)) as avg_days_to_repeat,
       count(*) filter (where date_diff('day', first_day, second_day) <= 30) as repeat_within_30d,
       count(*) filter (where date_diff('day', first_day, second_day) <= 90) as repeat_within_90d
from pc group by 1""")

PRODUCT_ABC_CURVE_SQL = _with(f""",
products as (select product_id, round(sum(cast(valor_item as decimal(38,6))), 2) as revenue
             from fct_order_items where {_VALID} group by product_id),
curve as (select *, row_number() over w as position, sum(revenue) over w as through, sum(revenue) over () as total
          from products window w as (order by revenue desc, product_id nulls first rows unbounded preceding))
select product_id, position, cast(revenue as double) as revenue,
       cast(through as double) / cast(total as double) as cumulative_share,
       case when position = 1 or (through - revenue) * 100 < total * 80 then 'A'
            when (through - revenue) * 100 < total * 95 then 'B' else 'C' end as abc_class
from curve""")
