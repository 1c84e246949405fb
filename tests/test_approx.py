"""Approximate jobs stay within their stated error of the exact answers."""

from tests.compare import duck
from vitrine.plans import marts
from vitrine.plans import tables_sql as ref


def test_daily_distinct_customers_within_error(spark, sf001):
    exact = {r[0]: r[1] for r in duck(sf001).execute(
        f"select dt_pedido, clientes_unicos from ({ref.FCT_RECEITA_DIARIA_SQL})").fetchall()}
    got = marts.approx_daily_distinct_customers(spark, sf001).collect()
    assert {r.dt_pedido for r in got} == set(exact)
    for r in got:
        want = exact[r.dt_pedido]
        assert abs(r.clientes_unicos_aprox - want) <= max(0.05 * want, 2)


def test_heavy_sellers_reported(spark, sf001):
    rows = marts.approx_top_sellers(spark, sf001, share=0.05).collect()
    counts = dict(duck(sf001).execute(
        f"select seller_id, count(*) from ({ref.FCT_ORDER_ITEMS_SQL}) "
        "where order_status <> 'Canceled' group by 1").fetchall())
    n = sum(counts.values())
    reported = {r.seller_id for r in rows}
    assert {s for s, c in counts.items() if c >= 0.05 * n} <= reported
    assert all(counts[s] >= 0.04 * n for s in reported)
    assert all(r.total_lines == n and abs(r.lines_estimate - counts[r.seller_id]) <= 0.01 * n
               for r in rows)
