"""Daily revenue kept current while orders, lines and payments stream in.

The three feeds are read as one tagged stream.  Each micro-batch inserts its
new cleaned rows into per-feed state tables (first copy wins), finds the
purchase days those rows touch (an order's own day, or the day of the order
a line or payment belongs to), recomputes exactly those days from the state
and stores them as that batch's version; a day's current value is its
latest version.  A late row therefore
corrects the day it belongs to, and no row is ever dropped for being late.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, fresh_dir
from vitrine.plans.gold import build_fct_orders_per_order, daily_revenue, stage, stage_orders
from vitrine.schemas import FEEDS
from vitrine.sources.lake import read_table
from vitrine.streaming.common import (BATCH, latest_per_key, read_stream, run_until_drained,
                                      write_batch)
from vitrine.streaming.upsert import cleaner, insert_if_absent, published_customers

STREAMED = ("orders", "order_items", "payments")


def daily_revenue_stream(spark: SparkSession, orders_dir: str, items_dir: str, payments_dir: str,
                         customers_source: str, work: str | None = None,
                         as_of: str = DEFAULT_AS_OF, files_per_batch: int = 1) -> DataFrame:
    work = work or fresh_dir(spark, "daily-revenue")
    customers = published_customers(spark, customers_source, work, as_of)
    folders = {"orders": orders_dir, "order_items": items_dir, "payments": payments_dir}
    streams = [read_stream(spark, folders[r], FEEDS[r].schema, files_per_batch).withColumn("_feed", F.lit(r))
               for r in STREAMED]
    tagged = streams[0]
    for s in streams[1:]:
        tagged = tagged.unionByName(s, allowMissingColumns=True)
    state = {r: f"{work}/state/{r}" for r in STREAMED}
    daily_path = f"{work}/daily"

    def current(resource: str) -> DataFrame:
        return read_table(spark, state[resource], FEEDS[resource].silver_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            def insert(r: str) -> DataFrame:
                rows = batch.where(F.col("_feed") == r).select(*FEEDS[r].schema.fieldNames())
                return insert_if_absent(cleaner(r, customers, as_of)(rows), state[r],
                                        FEEDS[r].key, batch_id)

            # The three state tables are independent: their inserts run side by side.
            with ThreadPoolExecutor(max_workers=len(STREAMED)) as pool:
                list(pool.map(insert, STREAMED))
            # Order ids this batch inserted, read back from its own partitions
            # rather than by cleaning and anti-joining the batch again.
            ids = None
            for r in STREAMED:
                mine = (spark.read.schema(f"order_id string, {BATCH} bigint").parquet(state[r])
                        .where(F.col(BATCH) == batch_id).select("order_id"))
                ids = mine if ids is None else ids.unionByName(mine)
            ids = ids.distinct()
            orders = stage_orders(current("orders"))
            days = (orders.join(ids, "order_id", "left_semi")
                    .where(F.col("dt_pedido").isNotNull()).select("dt_pedido").distinct())
            day_orders = orders.join(days, "dt_pedido", "left_semi")
            fct = build_fct_orders_per_order(day_orders, stage(current("order_items")),
                                             stage(current("payments")))
            # The recomputed days are stored as this batch's version of them;
            # a day's current value is its version from the latest batch.
            write_batch(daily_revenue(fct), daily_path, batch_id)
        finally:
            batch.unpersist()

    run_until_drained(tagged, f"{work}/checkpoint", handle)
    cols = ["dt_pedido", "pedidos_total", "pedidos_validos", "pedidos_cancelados",
            "itens_vendidos", "clientes_unicos", "receita_produtos", "receita_frete",
            "receita_total", "valor_pago", "ticket_medio", "taxa_cancelamento"]
    return latest_per_key(spark.read.parquet(daily_path), ["dt_pedido"]).select(*cols)
