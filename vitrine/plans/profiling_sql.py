"""Profiles and contract reports of the raw feeds written as SQL for DuckDB.

Generated from the declared feed schemas, one ``union all`` branch per
column, so they restate the profiles independently of the DataFrame code.
"""

from __future__ import annotations

from vitrine.config import DEFAULT_AS_OF
from vitrine.plans.profiling import CATEGORICAL, DUPLICATE_SUBSETS
from vitrine.schemas import FEEDS, ORDER_STATUSES


def _columns():
    for feed in FEEDS.values():
        for pos, field in enumerate(feed.schema.fields, start=1):
            yield feed.table, pos, field.name, field.dataType.simpleString()


def _present(name: str, dtype: str) -> str:
    return f"{name} is not null and not isnan({name})" if dtype == "double" else f"{name} is not null"


PROFILE_COLUMNS_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, {p} as position, '{d}' as data_type, "
    f"count(*) filter (where {_present(c, d)}) as non_missing, count(*) as rows from {t}"
    for t, p, c, d in _columns())

PROFILE_NULLS_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, "
    f"count(*) filter (where not ({_present(c, d)})) as missing from {t}"
    for t, p, c, d in _columns())

PROFILE_DUPLICATES_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, "
    f"count(*) - count(distinct {c}) - (case when count(*) > count({c}) then 1 else 0 end) "
    f"as duplicates from {t}"
    for t, c in DUPLICATE_SUBSETS)

PROFILE_VALUE_COUNTS_SQL = "select *, cast(row_number() over (partition by table_name, column_name order by n desc, value) as integer) as rank from (\n" + "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, {c} as value, count(*) as n "
    f"from {t} where {c} is not null group by {c}"
    for t, c in CATEGORICAL) + "\n)"


def _describe_branch(t: str, c: str, d: str) -> str:
    if d in ("double", "bigint"):
        v = f"cast({c} as double)"
        return (f"select '{t}' as table_name, '{c}' as column_name, count({v}) as count, "
                f"avg({v}) as mean, stddev_samp({v}) as std, min({v}) as min, "
                f"quantile_cont({v}, 0.25) as q25, quantile_cont({v}, 0.5) as q50, "
                f"quantile_cont({v}, 0.75) as q75, max({v}) as max, null::bigint as unique, "
                f"null::varchar as top, null::bigint as freq from {t} where {_present(c, d)}")
    return (f"select '{t}', '{c}', coalesce(sum(n), 0), null, null, null, null, null, null, null, "
            f"count(value), first(value order by n desc, value), first(n order by n desc, value) "
            f"from (select {c} as value, count(*) as n from {t} where {c} is not null group by 1)")


PROFILE_DESCRIBE_SQL = "\nunion all\n".join(_describe_branch(t, c, d) for t, p, c, d in _columns())

_ORDERS_CAST = ("select order_id, customer_id, order_status, "
                "try_cast(nullif(trim(purchase_ts), '') as timestamp) as purchase_ts, "
                "data_extracao, _seq from bronze_orders")
_STATUSES = ", ".join(f"'{s}'" for s in ORDER_STATUSES + ["Desconhecido"])


def _order_check_flags(as_of: str) -> list[tuple[str, str]]:
    return [
        ("order_id:not_null", "order_id is null"),
        ("customer_id:not_null", "customer_id is null"),
        ("order_status:not_null", "order_status is null"),
        ("data_extracao:not_null", "data_extracao is null"),
        ("order_status:isin", f"order_status is not null and order_status not in ({_STATUSES})"),
        ("purchase_ts:not_future", f"purchase_ts > timestamp '{as_of}'"),
    ]


def contract_failure_report_sql(as_of: str = DEFAULT_AS_OF) -> str:
    branches = [
        f"select '{label.split(':')[0]}' as column_name, '{label.split(':')[1]}' as check_name, "
        f"count(*) filter (where {cond}) as failures from o"
        for label, cond in _order_check_flags(as_of)]
    branches.append("select 'order_id', 'unique', coalesce(sum(n), 0) from (select order_id, "
                    "count(*) as n from o where order_id is not null group by 1 having count(*) > 1)")
    return (f"with o as ({_ORDERS_CAST})\nselect * from (\n" + "\nunion all\n".join(branches)
            + "\n) where failures > 0")


def quarantine_bad_rows_sql(as_of: str = DEFAULT_AS_OF) -> str:
    flags = ", ".join(f"case when {cond.replace('order_id', 'o.order_id')} then '{label}' end"
                      for label, cond in _order_check_flags(as_of))
    return f"""with o as ({_ORDERS_CAST}),
dup as (select order_id from o where order_id is not null group by 1 having count(*) > 1),
r as (select o.order_id, o.data_extracao, o._seq,
             list_sort(list_distinct([{flags},
               case when d.order_id is not null then 'order_id:unique' end])) as reasons
      from o left join dup d on o.order_id = d.order_id)
select * from r where len(reasons) > 0"""


CONTRACT_FAILURE_REPORT_SQL = contract_failure_report_sql()
QUARANTINE_BAD_ROWS_SQL = quarantine_bad_rows_sql()
