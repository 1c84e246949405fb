"""Reports on the log of status changes written as SQL for DuckDB."""

from __future__ import annotations

from vitrine.config import DEFAULT_AS_OF
from vitrine.plans.tables_sql import _strip, _title, silver_ctes

_STATUS = f"""case when {_title(_strip('e.order_status'))} in ('Created', 'Approved', 'Invoiced', 'Shipped', 'Delivered',
  'Canceled') then {_title(_strip('e.order_status'))} else 'Desconhecido' end"""

SELLER_DELIVERY_PERFORMANCE_SQL = silver_ctes() + f""",
reached as (
  select e.order_id, {_STATUS} as status, min(epoch_us(changed_at) - epoch_us(purchase_ts)) / 3.6e9 as hours
  from bronze_order_events e join s_orders o on e.order_id = o.order_id
  where changed_at <= timestamp '{DEFAULT_AS_OF}' and changed_at >= purchase_ts group by 1, 2)
select seller_id, status as order_status, count(*) as orders, avg(hours) as avg_hours,
       quantile_cont(hours, 0.5) as median_hours, quantile_cont(hours, 0.9) as p90_hours
from (select distinct order_id, seller_id from fct_order_items) s join reached r on s.order_id = r.order_id
group by seller_id, status"""

STALLED_ORDERS_SQL = f"""with
events as (select order_id, {_STATUS} as order_status, changed_at, event_id from bronze_order_events e
           where order_id is not null and changed_at <= timestamp '{DEFAULT_AS_OF}')
select order_id, arg_max(order_status, (changed_at, event_id)) as order_status, max(changed_at) as last_change,
       cast(floor((epoch_us(timestamp '{DEFAULT_AS_OF}') - epoch_us(max(changed_at))) / 86400e6) as integer) as idle_days
from events group by order_id
having not bool_or(order_status in ('Delivered', 'Canceled'))
   and max(changed_at) < timestamp '{DEFAULT_AS_OF}' - interval 7 days"""

DAILY_ORDER_BACKLOG_SQL = silver_ctes() + f""",
events as (
  select e.order_id, {_STATUS} as order_status, changed_at, event_id, purchase_ts
  from bronze_order_events e join s_orders o on e.order_id = o.order_id
  where changed_at <= timestamp '{DEFAULT_AS_OF}' and changed_at >= purchase_ts
  union all select order_id, 'Created', purchase_ts, -1, purchase_ts from s_orders where purchase_ts is not null),
days as (select cast(unnest(generate_series((select min(purchase_ts)::date from events)::timestamp,
                                            timestamp '{DEFAULT_AS_OF}' - interval 1 day, interval 1 day)) as date) as day),
standing as (
  select day, order_id, arg_max(order_status, (changed_at, event_id)) as order_status, min(purchase_ts) as purchase_ts
  from days join events on changed_at < day + 1 group by day, order_id
  having not bool_or(order_status in ('Delivered', 'Canceled') and event_id >= 0))
select day, order_status, count(*) as orders,
       avg(epoch_us((day + 1)::timestamp) - epoch_us(purchase_ts)) / 86400e6 as avg_age_days
from standing group by day, order_status"""
