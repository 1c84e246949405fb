"""The audit reports written as SQL for DuckDB, each from the raw rows of every extraction."""

from __future__ import annotations

from vitrine.config import DEFAULT_AS_OF
from vitrine.plans.tables_sql import _pos, _strip, _title, _ts, silver_ctes

REVENUE_WATERFALL_SQL = silver_ctes() + f""",
seen as (select *, row_number() over (partition by order_item_id order by data_extracao, _seq) as copy
         from bronze_order_items),
fated as (
  select case when i.order_item_id is null then 1 when copy > 1 then 2
              when {_pos('i.price')} is null or not coalesce(i.quantity > 0, false) then 3
              when o.order_id is null then 4 when o.purchase_ts is null then 5
              when o.order_status = 'Canceled' then 6 else 7 end as step,
         case when {_pos('i.price')} is not null and i.quantity > 0
              then cast(i.price * i.quantity as decimal(38,6)) end as value
  from seen i left join s_orders o on i.order_id = o.order_id)
select cast(s.step as integer) as step, s.fate, count(f.step) as lines,
       cast(coalesce(sum(f.value), 0) as double) as value
from (values (1, 'null_key'), (2, 'later_copy'), (3, 'invalid_line'), (4, 'unknown_order'), (5, 'undated_order'),
             (6, 'cancelled'), (7, 'revenue')) s(step, fate)
left join fated f on f.step = s.step group by s.step, s.fate"""

REVENUE_RESTATEMENT_HISTORY_SQL = f"""with
dates as (select distinct data_extracao as known_on from bronze_orders),
orders as (
  select known_on, order_id, cast({_ts('purchase_ts', DEFAULT_AS_OF)} as date) as day,
         coalesce({_title(_strip('order_status'))}, '') <> 'Canceled' as valid
  from bronze_orders join dates on data_extracao <= known_on where order_id is not null
  qualify row_number() over (partition by known_on, order_id order by data_extracao desc, _seq desc) = 1),
lines as (
  select known_on, order_id, {_pos('price')} as price, case when quantity > 0 then quantity end as quantity,
         case when not isnan(freight_value) and freight_value >= 0 then freight_value else 0 end as freight
  from bronze_order_items join dates on data_extracao <= known_on where order_item_id is not null
  qualify row_number() over (partition by known_on, order_item_id order by data_extracao desc, _seq desc) = 1),
totals as (
  select known_on, order_id, sum(cast(price * quantity as decimal(38,6)) + cast(freight as decimal(38,6))) as total
  from lines where price is not null and quantity is not null group by known_on, order_id),
known as (
  select o.known_on, o.day, count(*) filter (where valid) as orders,
         round(coalesce(sum(total) filter (where valid), 0), 2) as revenue
  from orders o left join totals t on o.known_on = t.known_on and o.order_id = t.order_id
  where o.day is not null group by o.known_on, o.day),
every as (select day, d.known_on from (select day, min(known_on) as first from known group by day)
          join dates d on d.known_on >= first)
select e.day as dt_pedido, e.known_on, coalesce(k.orders, 0) as orders, cast(coalesce(k.revenue, 0) as double) as revenue,
       cast(coalesce(k.revenue, 0) - coalesce(lag(coalesce(k.revenue, 0)) over (partition by e.day order by e.known_on), 0)
            as double) as change
from every e left join known k on e.day = k.day and e.known_on = k.known_on"""


def _drift(table: str, column: str, distance: str) -> str:
    """One column's row; ``distance`` is an aggregate over the shares of each value, in ascending order."""
    return f"""select '{table}' as table_name, '{column}' as column_name, t.rows_before, t.rows_now,
  t.missing_before, t.missing_now, d.distance
from (select count(*) filter (where not now) as rows_before, count(*) filter (where now) as rows_now,
             count(*) filter (where not now and v is null) / nullif(count(*) filter (where not now), 0) as missing_before,
             count(*) filter (where now and v is null) / nullif(count(*) filter (where now), 0) as missing_now
      from {table}_{column}) t,
     (select {distance} as distance from (
        select sum(b) over (order by v) as through_b, sum(n) over (order by v) as through_n, b, n from (
          select v, count(*) filter (where not now) / nullif(sum(count(*) filter (where not now)) over (), 0) as b,
                 count(*) filter (where now) / nullif(sum(count(*) filter (where now)) over (), 0) as n
          from {table}_{column} where v is not null group by v))) d"""


_TEXTS = [("bronze_customers", "state"), ("bronze_customers", "city"), ("bronze_sellers", "state"),
          ("bronze_products", "category"), ("bronze_orders", "order_status"), ("bronze_payments", "payment_type")]
_NUMBERS = [("bronze_products", "base_price"), ("bronze_products", "weight_g"), ("bronze_order_items", "price"),
            ("bronze_order_items", "freight_value"), ("bronze_order_items", "quantity"),
            ("bronze_payments", "installments"), ("bronze_payments", "payment_value")]

EXTRACTION_DRIFT_REPORT_SQL = "with " + ",\n".join(
    [f"{t}_{c} as (select {c} as v, data_extracao = (select max(data_extracao) from {t}) as now from {t})"
     for t, c in _TEXTS]
    + [f"{t}_{c} as (select case when not isnan(cast({c} as double)) then cast({c} as double) end as v, "
       f"data_extracao = (select max(data_extracao) from {t}) as now from {t})" for t, c in _NUMBERS]
) + "\n" + "\nunion all\n".join(
    [_drift(t, c, "sum(abs(b - n)) / 2") for t, c in _TEXTS]
    + [_drift(t, c, "max(abs(through_b - through_n))") for t, c in _NUMBERS])
