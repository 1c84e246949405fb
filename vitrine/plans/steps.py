"""Each cleaning, join, aggregation and contract step as a job of its own.

The table jobs chain these steps; here each one runs alone over the raw
feeds (or the tables derived from them), so it can be inspected, timed and
checked in isolation.  Every function takes (spark, source folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, DEFAULT_RUN_DATE, UNKNOWN, fresh_dir
from vitrine.functions import (
    clean_title,
    clean_upper,
    in_domain_or,
    null_if_future,
    null_unless_non_negative,
    null_unless_positive,
    parse_timestamp,
)
from vitrine.operators.cleaning import drop_null_keys, keep_one_copy, repair_orphan_keys
from vitrine.operators.contracts import (
    Contract,
    failure_counts,
    greater_than,
    greater_than_or_equal_to,
    isin,
    not_future,
    not_null,
    schema_differences,
    str_matches,
    STATE_PATTERN,
)
from vitrine.plans import gold as g
from vitrine.plans.contracts import cast_orders
from vitrine.plans.silver import Silver, cast_to_silver
from vitrine.schemas import ORDER_STATUSES, ORDERS, PAYMENT_TYPES
from vitrine.sources.api_pages import records_of, usable_responses
from vitrine.sources.feeds import read_api_pages, read_feed, read_feed_as_found
from vitrine.sources.lake import materialize as store, read_table, register_table, write_partitioned


# --- sources and sinks --------------------------------------------------------

def stamp_snapshot(spark: SparkSession, source: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Order lines of the logged pages, stamped with the run's extraction date."""
    rows = records_of(usable_responses(read_api_pages(spark, source), "order_items", run_date),
                      "order_items")
    return rows.withColumn("data_extracao", F.lit(run_date))


def write_partitioned_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Raw orders written partitioned by extraction date, read back whole."""
    path = f"{fresh_dir(spark, 'sink')}/bronze_orders.parquet"
    write_partitioned(read_feed(spark, source, "orders"), path, ["data_extracao"])
    return read_table(spark, path, ORDERS.schema)


def catalog_table(spark: SparkSession, source: str) -> DataFrame:
    """Raw orders stored, registered as ``bronze.orders`` and read by name."""
    path = f"{fresh_dir(spark, 'catalog')}/bronze_orders.parquet"
    write_partitioned(read_feed(spark, source, "orders"), path, ["data_extracao"])
    name = register_table(spark, "bronze", "orders", path, ORDERS.schema, ["data_extracao"])
    return spark.table(name).select(*ORDERS.schema.fieldNames())


def materialize(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily revenue kept as a rebuilt Parquet table and read back."""
    daily = g.Gold(spark, source, as_of).fct_receita_diaria
    return store(daily, "fct_receita_diaria", "table", f"{fresh_dir(spark, 'gold')}/daily")


# --- cleaning steps on raw rows -----------------------------------------------

def _orders(spark: SparkSession, source: str) -> DataFrame:
    return read_feed(spark, source, "orders")


def drop_null_keys_step(spark: SparkSession, source: str) -> DataFrame:
    """Raw orders without the rows whose order id is NULL."""
    return drop_null_keys(_orders(spark, source), "order_id")


def dedup_first(spark: SparkSession, source: str) -> DataFrame:
    """The first raw copy of each order by (extraction date, listing position)."""
    return keep_one_copy(drop_null_keys(_orders(spark, source), "order_id"), "order_id")


def cast_columns(spark: SparkSession, source: str) -> DataFrame:
    """First copies of the orders cast to the cleaned types, nothing else changed."""
    return cast_to_silver(dedup_first(spark, source), ORDERS)


def normalize_title(spark: SparkSession, source: str) -> DataFrame:
    """Raw order statuses stripped and title-cased."""
    return _orders(spark, source).select("order_id", "data_extracao", "_seq",
                                         clean_title("order_status").alias("order_status"))


def normalize_upper(spark: SparkSession, source: str) -> DataFrame:
    """Raw customer cities and states stripped and upper-cased."""
    return read_feed(spark, source, "customers").select(
        "customer_id", "data_extracao", "_seq", clean_upper("city").alias("city"),
        clean_upper("state").alias("state"))


def fill_default(spark: SparkSession, source: str) -> DataFrame:
    """Raw customer names with NULL filled by the sentinel (empty text stays)."""
    return read_feed(spark, source, "customers").select(
        "customer_id", "data_extracao", "_seq",
        F.coalesce(F.col("customer_name"), F.lit(UNKNOWN)).alias("customer_name"))


def null_future(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw purchase times read as timestamps, with times after ``as_of`` set to NULL."""
    ts = parse_timestamp("purchase_ts", "purchase_ts")
    return _orders(spark, source).select("order_id", "data_extracao", "_seq",
                                         null_if_future(ts, as_of).alias("purchase_ts"))


def null_invalid(spark: SparkSession, source: str) -> DataFrame:
    """Raw line amounts with invalid values set to NULL (NaN included)."""
    return read_feed(spark, source, "order_items").select(
        "order_item_id", "data_extracao", "_seq",
        null_unless_positive("price").alias("price"),
        null_unless_non_negative("freight_value").alias("freight_value"),
        null_unless_positive("quantity").alias("quantity"))


def restrict_domain(spark: SparkSession, source: str) -> DataFrame:
    """Raw payment types normalised; outside the four types (or NULL) the sentinel."""
    return read_feed(spark, source, "payments").select(
        "payment_id", "data_extracao", "_seq",
        in_domain_or(clean_title("payment_type"), PAYMENT_TYPES, UNKNOWN).alias("payment_type"))


def filter_complete(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned order lines that have both a price and a quantity."""
    return g.usable_lines(g.stage(Silver(spark, source).order_items))


# --- joins ---------------------------------------------------------------------

def repair_orphan_fk(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First copies of the orders with customer ids checked against cleaned customers."""
    first = dedup_first(spark, source).select("order_id", "customer_id")
    return repair_orphan_keys(first, "customer_id", Silver(spark, source, as_of).customers)


def join_order_totals(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dated orders with their line totals (zeros when no usable line)."""
    gold = g.Gold(spark, source, as_of)
    return g.orders_with_totals(gold.stg_orders, gold.stg_order_items)


# --- aggregations --------------------------------------------------------------

def order_item_totals(spark: SparkSession, source: str) -> DataFrame:
    """Per order: usable lines, product value and freight."""
    return g.order_line_totals(g.Gold(spark, source).stg_order_items)


def _daily_parts(spark: SparkSession, source: str, as_of: str) -> DataFrame:
    return g.daily_revenue(g.Gold(spark, source, as_of).fct_orders)


def daily_order_counts(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per purchase date: all, valid and cancelled order rows."""
    return _daily_parts(spark, source, as_of).select(
        "dt_pedido", "pedidos_total", "pedidos_validos", "pedidos_cancelados")


def daily_revenue_sums(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per purchase date: items and revenue sums over valid rows."""
    return _daily_parts(spark, source, as_of).select(
        "dt_pedido", "itens_vendidos", "receita_produtos", "receita_frete", "receita_total",
        "valor_pago")


def daily_distinct_customers(spark: SparkSession, source: str,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per purchase date: exact distinct customers over valid rows."""
    return _daily_parts(spark, source, as_of).select("dt_pedido", "clientes_unicos")


def daily_average_ticket(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per purchase date: mean order value over valid rows."""
    return _daily_parts(spark, source, as_of).select("dt_pedido", "ticket_medio")


def daily_cancel_rate(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per purchase date: cancelled rows over all rows."""
    return _daily_parts(spark, source, as_of).select("dt_pedido", "taxa_cancelamento")


# --- staging views ---------------------------------------------------------------

def stg_customers(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned customers without the extraction date."""
    return g.Gold(spark, source, as_of).stg_customers


def stg_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned sellers without the extraction date."""
    return g.Gold(spark, source).stg_sellers


def stg_products(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned products without the extraction date."""
    return g.Gold(spark, source).stg_products


def stg_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned order lines without the extraction date."""
    return g.Gold(spark, source).stg_order_items


def stg_payments(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned payments without the extraction date."""
    return g.Gold(spark, source).stg_payments


# --- single contract checks on raw rows ----------------------------------------------

def _check(df: DataFrame, checks, unique: str | None = None) -> DataFrame:
    return failure_counts(df, Contract("checked", None, tuple(checks), unique), include_schema=False)


def check_schema(spark: SparkSession, source: str) -> DataFrame:
    """Columns of the raw orders that differ from the cleaned orders' declared schema."""
    return schema_differences(spark, read_feed_as_found(spark, source, "orders").schema, ORDERS.silver_schema,
                              "bronze_orders")


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """NULLs in the required columns of the raw orders."""
    cols = ["order_id", "customer_id", "order_status", "data_extracao"]
    return _check(_orders(spark, source), [not_null(c) for c in cols])


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Raw order rows whose id occurs more than once (every copy counts)."""
    return _check(_orders(spark, source), [], unique="order_id")


def check_range(spark: SparkSession, source: str) -> DataFrame:
    """Raw order lines below their lower bounds (NULLs skipped)."""
    return _check(read_feed(spark, source, "order_items"),
                  [greater_than("price", 0), greater_than_or_equal_to("freight_value", 0),
                   greater_than("quantity", 0)])


def check_domain(spark: SparkSession, source: str) -> DataFrame:
    """Raw order statuses outside the allowed values (exact text, NULL skipped)."""
    return _check(_orders(spark, source), [isin("order_status", ORDER_STATUSES + [UNKNOWN])])


def check_pattern(spark: SparkSession, source: str) -> DataFrame:
    """Raw customer states that are not two capital letters (NULL skipped)."""
    return _check(read_feed(spark, source, "customers"), [str_matches("state", STATE_PATTERN)])


def check_row_rule(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw orders whose purchase time lies after ``as_of``."""
    return _check(cast_orders(_orders(spark, source)), [not_future("purchase_ts", as_of)])

