"""Analytic ("gold") layer: staging views, dimensions and facts over silver.

Staging models drop the extraction date; dimensions are the staging models
(customers gain one unknown member); facts join lines, orders and payments.
Line totals are aggregated per order *before* the join to orders, so the
join sees one row per order instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, UNKNOWN
from vitrine.functions import money_avg, money_sum
from vitrine.plans.silver import Silver
from vitrine.schemas import CANCELED

UNKNOWN_CUSTOMER_NAME = "Cliente Desconhecido"

FCT_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "purchase_ts", "dt_pedido", "qtd_itens",
    "valor_produtos", "valor_frete", "valor_pedido", "payment_type", "installments",
    "payment_value",
]


# --- staging -----------------------------------------------------------------

def stage(silver_table: DataFrame) -> DataFrame:
    """A staging model: the cleaned table without its extraction date."""
    return silver_table.drop("data_extracao")


def stage_orders(silver_orders: DataFrame) -> DataFrame:
    """Staged orders with the calendar date of purchase (NULL when undated)."""
    return stage(silver_orders).withColumn("dt_pedido", F.to_date("purchase_ts"))


# --- dimensions -----------------------------------------------------------------

def add_unknown_member(dim: DataFrame, key: str, attributes: dict[str, object]) -> DataFrame:
    """Append one sentinel row (no deduplication); other attributes are NULL."""
    row = dim.sparkSession.range(1).select(
        *[F.lit(attributes.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields])
    return dim.unionByName(row)


def build_dim_customers(stg_customers: DataFrame) -> DataFrame:
    return add_unknown_member(stg_customers, "customer_id",
                              {"customer_id": UNKNOWN, "customer_name": UNKNOWN_CUSTOMER_NAME})


# --- facts ---------------------------------------------------------------------

def usable_lines(stg_items: DataFrame) -> DataFrame:
    """Lines that have both a price and a quantity."""
    return stg_items.where(F.col("price").isNotNull() & F.col("quantity").isNotNull())


def dated_orders(stg_orders: DataFrame) -> DataFrame:
    return stg_orders.where(F.col("purchase_ts").isNotNull())


def build_fct_order_items(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Usable lines of dated orders, with line value with and without freight."""
    orders = dated_orders(stg_orders).select("order_id", "customer_id", "order_status", "dt_pedido")
    lines = usable_lines(stg_items)
    valor_item = F.col("price") * F.col("quantity")
    return lines.join(orders, "order_id", "inner").select(
        "order_item_id", "order_id", "customer_id", "product_id", "seller_id", "order_status",
        "dt_pedido", "price", "freight_value", "quantity",
        valor_item.alias("valor_item"),
        (valor_item + F.coalesce(F.col("freight_value"), F.lit(0.0))).alias("valor_item_com_frete"),
    )


def order_line_totals(stg_items: DataFrame) -> DataFrame:
    """Per order: usable line count, product value and freight (NULL freight as 0)."""
    return usable_lines(stg_items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("qtd_itens"),
        money_sum(F.col("price") * F.col("quantity")).alias("valor_produtos"),
        money_sum(F.coalesce(F.col("freight_value"), F.lit(0.0))).alias("valor_frete"),
    )


def orders_with_totals(stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Dated orders with their line totals; an order without usable lines gets zeros."""
    totals = order_line_totals(stg_items)
    joined = dated_orders(stg_orders).join(totals, "order_id", "left")
    produtos = F.coalesce(F.col("valor_produtos"), F.lit(0.0))
    frete = F.coalesce(F.col("valor_frete"), F.lit(0.0))
    return joined.select(
        "order_id", "customer_id", "order_status", "purchase_ts", "dt_pedido",
        F.coalesce(F.col("qtd_itens"), F.lit(0)).cast("bigint").alias("qtd_itens"),
        produtos.alias("valor_produtos"),
        frete.alias("valor_frete"),
        (produtos + frete).alias("valor_pedido"),
    )


def build_fct_orders(stg_orders: DataFrame, stg_items: DataFrame,
                     stg_payments: DataFrame) -> DataFrame:
    """One row per (dated order, payment); orders without payments keep one row.

    Payments are not rolled up, so an order with several payments repeats and
    is counted once per payment downstream; see ``build_fct_orders_per_order``.
    """
    payments = stg_payments.select("order_id", "payment_type", "installments", "payment_value")
    return (orders_with_totals(stg_orders, stg_items)
            .join(payments, "order_id", "left")
            .select(*FCT_ORDER_COLUMNS))


def payments_per_order(stg_payments: DataFrame) -> DataFrame:
    """Per order: summed value; type and installments of the lowest payment id."""
    first = F.min_by(F.struct("payment_type", "installments"), F.col("payment_id"))
    return (stg_payments.groupBy("order_id")
            .agg(money_sum("payment_value").alias("payment_value"), first.alias("_first"))
            .select("order_id", F.col("_first.payment_type").alias("payment_type"),
                    F.col("_first.installments").alias("installments"), "payment_value"))


def build_fct_orders_per_order(stg_orders: DataFrame, stg_items: DataFrame,
                               stg_payments: DataFrame) -> DataFrame:
    """One row per dated order, with its payments rolled up."""
    return (orders_with_totals(stg_orders, stg_items)
            .join(payments_per_order(stg_payments), "order_id", "left")
            .select(*FCT_ORDER_COLUMNS))


def daily_revenue(fct_orders: DataFrame) -> DataFrame:
    """Per purchase date: order counts, items, distinct customers, revenue and rates.

    Every measure is one aggregate of a single ``groupBy``; filtered sums use
    ``when`` without ``otherwise`` so a day with only cancelled rows gets NULL
    sums rather than zero.
    """
    valid = F.col("order_status") != F.lit(CANCELED)
    cancelled = F.col("order_status") == F.lit(CANCELED)
    total = F.count(F.lit(1))
    return fct_orders.groupBy("dt_pedido").agg(
        total.alias("pedidos_total"),
        F.count_if(valid).alias("pedidos_validos"),
        F.count_if(cancelled).alias("pedidos_cancelados"),
        F.sum(F.when(valid, F.col("qtd_itens"))).alias("itens_vendidos"),
        F.count_distinct(F.when(valid, F.col("customer_id"))).alias("clientes_unicos"),
        money_sum(F.when(valid, F.col("valor_produtos"))).alias("receita_produtos"),
        money_sum(F.when(valid, F.col("valor_frete"))).alias("receita_frete"),
        money_sum(F.when(valid, F.col("valor_pedido"))).alias("receita_total"),
        money_sum(F.when(valid, F.col("payment_value"))).alias("valor_pago"),
        money_avg(F.when(valid, F.col("valor_pedido"))).alias("ticket_medio"),
        F.try_divide(F.count_if(cancelled).cast("double"), total.cast("double"))
        .alias("taxa_cancelamento"),
    )


class Gold:
    """All gold models of one source folder, built lazily from one ``Silver``."""

    def __init__(self, spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF,
                 silver: Silver | None = None):
        self.silver = silver or Silver(spark, source, as_of)
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    stg_customers = property(lambda self: self._get("stg_customers", lambda: stage(self.silver.customers)))
    stg_sellers = property(lambda self: self._get("stg_sellers", lambda: stage(self.silver.sellers)))
    stg_products = property(lambda self: self._get("stg_products", lambda: stage(self.silver.products)))
    stg_orders = property(lambda self: self._get("stg_orders", lambda: stage_orders(self.silver.orders)))
    stg_order_items = property(lambda self: self._get("stg_order_items",
                                                      lambda: stage(self.silver.order_items)))
    stg_payments = property(lambda self: self._get("stg_payments", lambda: stage(self.silver.payments)))

    dim_customers = property(lambda self: self._get("dim_customers",
                                                    lambda: build_dim_customers(self.stg_customers)))
    dim_sellers = property(lambda self: self.stg_sellers)
    dim_products = property(lambda self: self.stg_products)

    fct_order_items = property(lambda self: self._get("fct_order_items", lambda: build_fct_order_items(
        self.stg_order_items, self.stg_orders)))
    fct_orders = property(lambda self: self._get("fct_orders", lambda: build_fct_orders(
        self.stg_orders, self.stg_order_items, self.stg_payments)))
    fct_orders_per_order = property(lambda self: self._get("fct_orders_per_order", lambda: build_fct_orders_per_order(
        self.stg_orders, self.stg_order_items, self.stg_payments)))
    fct_receita_diaria = property(lambda self: self._get("fct_receita_diaria",
                                                         lambda: daily_revenue(self.fct_orders)))
    fct_receita_diaria_per_order = property(lambda self: self._get(
        "fct_receita_diaria_per_order", lambda: daily_revenue(self.fct_orders_per_order)))

    # Build order of the stored models: each after the models it reads.
    VIEWS = ("stg_customers", "stg_sellers", "stg_products", "stg_orders", "stg_order_items",
             "stg_payments")
    TABLES = ("dim_customers", "dim_sellers", "dim_products", "fct_order_items", "fct_orders",
              "fct_receita_diaria")

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)


# Query entry points: (spark, source folder) -> model.

def stg_orders(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned orders with their purchase date, without the extraction date."""
    return Gold(spark, source, as_of).stg_orders


def dim_customers(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned customers plus the unknown member that absorbs unmatched orders."""
    return Gold(spark, source, as_of).dim_customers


def dim_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned sellers without the extraction date."""
    return Gold(spark, source).dim_sellers


def dim_products(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned products without the extraction date."""
    return Gold(spark, source).dim_products


def fct_order_items(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Usable order lines of dated orders with line values."""
    return Gold(spark, source, as_of).fct_order_items


def fct_orders(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dated orders with line totals, one row per payment."""
    return Gold(spark, source, as_of).fct_orders


def fct_orders_per_order_payments(spark: SparkSession, source: str,
                                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dated orders with line totals and payments rolled up, one row per order."""
    return Gold(spark, source, as_of).fct_orders_per_order


def fct_receita_diaria(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily revenue over the per-payment order fact."""
    return Gold(spark, source, as_of).fct_receita_diaria


def fct_receita_diaria_per_order(spark: SparkSession, source: str,
                                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily revenue over the per-order fact (each order counted once)."""
    return Gold(spark, source, as_of).fct_receita_diaria_per_order
