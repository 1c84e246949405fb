"""A small hand-worked case: made-up raw rows and the cleaned and gold results expected."""

import datetime as dt
import os

import pytest

from vitrine.plans.gold import Gold
from vitrine.schemas import FEEDS

AS_OF = "2026-06-01 00:00:00"
D1, D2 = "2026-01-01", "2026-01-02"

# Made-up raw extractions for the test, in listing order; D2 rows come a day later.
RAW = {
    "customers": [
        ("c1", "  ana-maria d'ávila ", "a@example.com", " são paulo", "sp ", "2025-01-01 10:00:00", D1),
        ("c2", None, "b@example.com", "rio", "rj", "2099-01-01 00:00:00", D1),
        (None, "x", "x@example.com", "rio", "rj", None, D1),
        ("c1", "outro", "a@example.com", "rio", "rj", "2025-01-01 10:00:00", D2),
    ],
    "sellers": [("s1", " loja 24h", "santos", "sp", D1)],
    "products": [("p1", " ELETRONICOS", "tv 4k", 10.0, 500, D1),
                 ("p2", "móveis", "mesa", 0.0, 900, D1)],
    "orders": [
        ("o1", "c1", " delivered ", "2025-03-01 10:00:00", D1),
        ("o2", "c9", "cancelled", "2025-03-01 23:59:59", D1),
        ("o3", "c2", "CANCELED", "2025-03-02T08:00:00", D1),
        ("o4", None, "shipped", "2099-01-01 00:00:00", D1),
        ("o1", "c1", "canceled", "2025-03-01 10:00:00", D2),
    ],
    "order_items": [
        ("i1", "o1", "p1", "s1", 10.0, 2.0, 3, D1), ("i2", "o1", "p2", "s1", 5.0, -1.0, 1, D1),
        ("i3", "o1", "p1", "s1", 0.0, 4.0, 1, D1), ("i4", "o3", "p9", "s1", 20.0, 0.0, 1, D1),
        ("i5", "o9", "p1", "s1", 7.0, 1.0, 1, D1), ("i6", "o2", "p1", "s1", 8.0, 1.0, 0, D1),
        ("i7", "o4", "p1", "s1", 9.0, 1.0, 1, D1),
    ],
    "payments": [("y1", "o1", "credit_card", 2, 30.0, D1), ("y2", "o1", " VOUCHER", 0, 7.0, D1),
                 ("y3", "o3", "pix", 1, -5.0, D1)],
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    for resource, rows in RAW.items():
        feed = FEEDS[resource]
        with_seq = [row + (i,) for i, row in enumerate(rows)]
        (spark.createDataFrame(with_seq, feed.schema).coalesce(1).write
         .parquet(os.path.join(folder, f"{feed.table}.parquet")))
    return Gold(spark, folder, AS_OF)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_silver_customers(golden):
    c = by_key(golden.silver.customers, "customer_id")
    assert set(c) == {"c1", "c2"}
    assert (c["c1"]["customer_name"], c["c1"]["city"], c["c1"]["state"]) == (
        "Ana-Maria D'Ávila", "SÃO PAULO", "SP")
    assert (c["c2"]["customer_name"], c["c2"]["created_at"]) == ("Desconhecido", None)


def test_silver_sellers_products(golden):
    s = by_key(golden.silver.sellers, "seller_id")["s1"]
    assert (s["seller_name"], s["city"], s["state"]) == ("Loja 24H", "SANTOS", "SP")
    p = by_key(golden.silver.products, "product_id")
    assert (p["p1"]["category"], p["p1"]["product_name"]) == ("Eletronicos", "Tv 4K")
    assert (p["p2"]["category"], p["p2"]["product_name"], p["p2"]["base_price"]) == (
        "Desconhecido", "Mesa", None)


def test_silver_orders_first_copy_and_repair(golden):
    o = by_key(golden.silver.orders, "order_id")
    assert o["o1"]["order_status"] == "Delivered"  # the later cancellation is lost
    assert (o["o2"]["customer_id"], o["o2"]["order_status"]) == ("Desconhecido", "Desconhecido")
    assert o["o3"]["order_status"] == "Canceled"
    assert (o["o4"]["customer_id"], o["o4"]["order_status"], o["o4"]["purchase_ts"]) == (
        "Desconhecido", "Shipped", None)
    last = by_key(golden.silver.orders_keep_last, "order_id")
    assert last["o1"]["order_status"] == "Canceled"


def test_silver_lines_and_payments(golden):
    i = by_key(golden.silver.order_items, "order_item_id")
    assert i["i2"]["freight_value"] is None and i["i3"]["price"] is None
    assert i["i6"]["quantity"] is None and i["i4"]["freight_value"] == 0.0
    y = by_key(golden.silver.payments, "payment_id")
    assert (y["y1"]["payment_type"], y["y2"]["payment_type"], y["y2"]["installments"]) == (
        "Credit_Card", "Voucher", None)
    assert (y["y3"]["payment_type"], y["y3"]["payment_value"]) == ("Desconhecido", None)


def test_dim_customers_and_line_fact(golden):
    assert sorted(r.customer_id for r in golden.dim_customers.collect()) == [
        "Desconhecido", "c1", "c2"]
    lines = {r.order_item_id: (r.valor_item, r.valor_item_com_frete)
             for r in golden.fct_order_items.collect()}
    assert lines == {"i1": (30.0, 32.0), "i2": (5.0, 5.0), "i4": (20.0, 20.0)}


def test_order_fact_one_row_per_payment(golden):
    rows = sorted((r.order_id, r.qtd_itens, r.valor_produtos, r.valor_frete, r.valor_pedido,
                   r.payment_type, r.installments, r.payment_value)
                  for r in golden.fct_orders.collect())
    assert rows == sorted([
        ("o1", 2, 35.0, 2.0, 37.0, "Credit_Card", 2, 30.0),
        ("o1", 2, 35.0, 2.0, 37.0, "Voucher", None, 7.0),
        ("o2", 0, 0.0, 0.0, 0.0, None, None, None),
        ("o3", 1, 20.0, 0.0, 20.0, "Desconhecido", 1, None),
    ], key=repr)


def test_daily_revenue(golden):
    d = {r.dt_pedido: r.asDict() for r in golden.fct_receita_diaria.collect()}
    a, b = d[dt.date(2025, 3, 1)], d[dt.date(2025, 3, 2)]
    assert (a["pedidos_total"], a["pedidos_validos"], a["pedidos_cancelados"], a["itens_vendidos"],
            a["clientes_unicos"]) == (3, 3, 0, 4, 2)
    assert (a["receita_produtos"], a["receita_frete"], a["receita_total"], a["valor_pago"]) == (
        70.0, 4.0, 74.0, 37.0)
    assert a["ticket_medio"] == pytest.approx(74 / 3) and a["taxa_cancelamento"] == 0.0
    assert (b["pedidos_total"], b["pedidos_validos"], b["pedidos_cancelados"], b["itens_vendidos"],
            b["clientes_unicos"], b["receita_total"], b["ticket_medio"], b["taxa_cancelamento"]) == (
        1, 0, 1, None, 0, None, None, 1.0)


def test_daily_revenue_per_order(golden):
    a = {r.dt_pedido: r.asDict() for r in golden.fct_receita_diaria_per_order.collect()}[
        dt.date(2025, 3, 1)]
    assert (a["pedidos_total"], a["pedidos_validos"], a["itens_vendidos"], a["clientes_unicos"],
            a["receita_produtos"], a["receita_frete"], a["receita_total"], a["valor_pago"],
            a["ticket_medio"]) == (2, 2, 2, 2, 35.0, 2.0, 37.0, 37.0, 18.5)
