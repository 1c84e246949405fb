"""Raw-layer reports and page parsing written as SQL for DuckDB."""

from __future__ import annotations

import json

from vitrine.config import DEFAULT_RUN_DATE
from vitrine.schemas import FEEDS

_DUCK_TYPES = {"string": "VARCHAR", "double": "DOUBLE", "bigint": "BIGINT"}


def parsed_pages_sql(resource: str, run_date: str | None = None) -> str:
    """Records of the usable responses of one resource (optionally one date)."""
    feed = FEEDS[resource]
    record = {f.name: _DUCK_TYPES[f.dataType.simpleString()] for f in feed.record_schema.fields}
    shape = json.dumps({"total": "BIGINT", "data": [record]})
    date = f" and data_extracao = '{run_date}'" if run_date else ""
    cols = ", ".join(f"rec.{name} as {name}" for name in feed.payload)
    return f"""with r as (
  select * from api_pages
  where resource = '{resource}' and http_status = 200 and page_limit > 1{date}
  qualify row_number() over (partition by resource, data_extracao, page_offset, page_limit
                             order by attempt desc, request_id desc) = 1),
p as (select data_extracao, page_offset, from_json(body, '{shape}').data as d from r),
e as (select data_extracao, page_offset, unnest(d) as rec, generate_subscripts(d, 1) - 1 as pos
      from p)
select {cols}, data_extracao, page_offset + pos as _seq from e"""


PARSE_API_PAGES_SQL = parsed_pages_sql("order_items")
PAGED_API_SCAN_SQL = parsed_pages_sql("order_items", DEFAULT_RUN_DATE)

FAILED_PAGE_REPORT_SQL = """
with u as (select distinct request_id, resource, data_extracao, page_offset, page_limit, attempt,
                           http_status, fetched_at from api_pages)
select resource, data_extracao, page_offset, page_limit, count(*) as attempts,
       count(*) filter (where http_status <> 200) as failures,
       first(http_status order by attempt desc, request_id desc) as last_status,
       bool_or(http_status = 200) as succeeded, count(*) > 1 as retried,
       min(fetched_at) as first_fetched, max(fetched_at) as last_fetched
from u group by resource, data_extracao, page_offset, page_limit"""

SNAPSHOT_RANGE_SCAN_SQL = """
select * from bronze_orders
where cast(data_extracao as date) between date '2026-01-02' and date '2026-01-04'"""


def _volume(table: str, key: str) -> str:
    return f"""select '{table}' as table_name, d.data_extracao, d.rows, d.null_keys,
       coalesce(k.keys, 0) as keys, coalesce(k.new_keys, 0) as new_keys,
       coalesce(k.keys, 0) - coalesce(k.new_keys, 0) as seen_before,
       d.rows - x.n_distinct as exact_copies
from (select data_extracao, count(*) as rows, count(*) filter (where {key} is null) as null_keys
      from {table} group by 1) d
left join (select data_extracao, count(*) as keys, count(*) filter (where first = data_extracao)
                  as new_keys
           from (select distinct {key}, data_extracao,
                        min(data_extracao) over (partition by {key}) as first
                 from (select distinct {key}, data_extracao from {table} where {key} is not null))
           group by 1) k on d.data_extracao = k.data_extracao
left join (select data_extracao, count(*) as n_distinct
           from (select distinct * from {table}) group by 1) x on d.data_extracao = x.data_extracao"""


SNAPSHOT_VOLUME_REPORT_SQL = "\nunion all\n".join(_volume(f.table, f.key) for f in FEEDS.values())


def build_bronze_sql(run_date: str = DEFAULT_RUN_DATE) -> str:
    """Rows landed for ``run_date`` and rows of the other dates, per resource."""
    return "\nunion all\n".join(
        f"select '{r}' as resource, '{run_date}' as data_extracao, "
        f"(select count(*) from ({parsed_pages_sql(r, run_date)})) as landed, "
        f"(select count(*) from {f.table} where data_extracao <> '{run_date}') as kept"
        for r, f in FEEDS.items())


def partition_counts_sql(run_date: str = DEFAULT_RUN_DATE) -> str:
    """Rows per feed and date after landing ``run_date`` over the existing feeds."""
    return "\nunion all\n".join(
        f"select '{r}' as resource, data_extracao, count(*) as rows from ("
        f"select data_extracao from {f.table} where data_extracao <> '{run_date}' union all "
        f"select data_extracao from ({parsed_pages_sql(r, run_date)})) group by data_extracao"
        for r, f in FEEDS.items())


BUILD_BRONZE_SQL = build_bronze_sql()
RESUME_BRONZE_AFTER_STOP_SQL = partition_counts_sql()

LANDING_COMPLETENESS_REPORT_SQL = f"""with
read as (
  select resource, page_offset, page_limit, attempt, request_id,
         case when http_status <> 200 or not coalesce(json_valid(body), false) then null
              when page_limit = 1 then try_cast(body ->> '$.total' as bigint)
              when json_type(body, '$.data') = 'ARRAY' then cast(json_array_length(body, '$.data') as bigint) end as value
  from api_pages where data_extracao = '{DEFAULT_RUN_DATE}'),
windows as (select resource, page_offset, page_limit, arg_max(value, (attempt, request_id))
              filter (where value is not null) as value from read group by all),
probes as (select resource, page_offset as listing_start, value as announced from windows where page_limit = 1),
placed as (select w.*, (select max(listing_start) from probes p where p.resource = w.resource
                        and p.listing_start <= w.page_offset) as listing_start
           from windows w where page_limit <> 1),
listed as (
  select * from probes
  union all select distinct r, null, null from (values {", ".join(f"('{r}')" for r in FEEDS)}) v(r)
  where r not in (select resource from probes) or r in (select resource from placed where listing_start is null)),
missing as (
  select resource, listing_start, count(*) as gap
  from (select resource, listing_start, unnest(range(listing_start, listing_start + announced)) as at_position
        from probes) a
  where not exists (select 1 from placed p where p.resource = a.resource and at_position >= page_offset and at_position < page_offset + page_limit)
  group by all),
counted as (
  select l.resource, l.listing_start, l.announced, count(p.page_offset) as windows,
         count(p.page_offset) filter (where p.value is null) as unanswered, coalesce(sum(p.value), 0) as records
  from listed l left join placed p on l.resource = p.resource and l.listing_start is not distinct from p.listing_start
  group by all)
select c.resource, c.listing_start, c.announced, c.windows, c.unanswered, cast(c.records as bigint) as records,
       coalesce(m.gap, 0) as gap, announced is not null and unanswered = 0 and coalesce(m.gap, 0) = 0 as complete
from counted c left join missing m on c.resource = m.resource and c.listing_start = m.listing_start"""
