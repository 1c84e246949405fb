"""The customer feed after erasing inactive customers, written as SQL for DuckDB."""

from __future__ import annotations

from vitrine.config import DEFAULT_AS_OF
from vitrine.plans.erasure import DEFAULT_CUTOFF
from vitrine.plans.tables_sql import _ts

ERASED_CUSTOMERS_SQL = f"""with
seen as (
  select customer_id, {_ts('created_at', DEFAULT_AS_OF)} as moment from bronze_customers
  union all select customer_id, {_ts('purchase_ts', DEFAULT_AS_OF)} from bronze_orders),
gone as (select customer_id from seen where customer_id is not null group by customer_id
         having max(moment) < timestamp '{DEFAULT_CUTOFF}'),
judged as (
  select *, case when customer_id is null then coalesce({_ts('created_at', DEFAULT_AS_OF)} < timestamp '{DEFAULT_CUTOFF}',
                                                        false)
            else customer_id in (select customer_id from gone) end as inactive
  from bronze_customers)
select customer_id, case when inactive then 'Desconhecido' else customer_name end as customer_name,
       case when inactive then coalesce(customer_id, 'Desconhecido') else email end as email,
       city, state, created_at, data_extracao, _seq from judged"""
