"""Cleaned ("silver") tables: one row per key, typed, normalised and repaired.

Every table starts the same way: drop rows with a NULL key, keep the first
copy per key by (data_extracao, _seq) across all extractions, and cast to the
declared types.  Table-specific rules follow.  Each cleaner is a plain
``DataFrame -> DataFrame`` function, so it can be unit tested on rows built in
a test and chained with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, UNKNOWN, written
from vitrine.functions import (
    clean_title,
    clean_upper,
    in_domain_or,
    null_if_future,
    null_unless_non_negative,
    null_unless_positive,
    parse_timestamp,
    strict_cast,
)
from vitrine.operators.cleaning import drop_null_keys, keep_one_copy, repair_orphan_keys
from vitrine.schemas import (
    CATEGORIES,
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDER_STATUSES,
    ORDERS,
    PAYMENT_TYPES,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    Feed,
)
from vitrine.sources.feeds import read_feed


def deduplicate(df: DataFrame, feed: Feed, keep: str = "first") -> DataFrame:
    """Drop NULL keys and keep one copy per key (the first by default)."""
    return keep_one_copy(drop_null_keys(df, feed.key), feed.key, keep=keep)


def cast_to_silver(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast every column to its silver type; NULL stays NULL and bad values raise."""
    out = []
    for field in feed.silver_schema.fields:
        name, dtype = field.name, field.dataType.simpleString()
        current = df.schema[name].dataType.simpleString()
        if current == dtype:
            out.append(F.col(name))
        elif dtype == "timestamp_ntz":
            out.append(parse_timestamp(name, name).alias(name))
        else:
            out.append(strict_cast(name, dtype, name).alias(name))
    return df.select(*out)


def clean_customers(bronze: DataFrame, as_of: str = DEFAULT_AS_OF, keep: str = "first") -> DataFrame:
    df = cast_to_silver(deduplicate(bronze, CUSTOMERS, keep), CUSTOMERS)
    return df.select(
        "customer_id",
        F.coalesce(clean_title("customer_name"), F.lit(UNKNOWN)).alias("customer_name"),
        "email",
        clean_upper("city").alias("city"),
        clean_upper("state").alias("state"),
        null_if_future("created_at", as_of).alias("created_at"),
        "data_extracao",
    )


def clean_sellers(bronze: DataFrame, keep: str = "first") -> DataFrame:
    df = cast_to_silver(deduplicate(bronze, SELLERS, keep), SELLERS)
    return df.select(
        "seller_id",
        clean_title("seller_name").alias("seller_name"),
        clean_upper("city").alias("city"),
        clean_upper("state").alias("state"),
        "data_extracao",
    )


def clean_products(bronze: DataFrame, keep: str = "first") -> DataFrame:
    df = cast_to_silver(deduplicate(bronze, PRODUCTS, keep), PRODUCTS)
    return df.select(
        "product_id",
        in_domain_or(clean_title("category"), CATEGORIES, UNKNOWN).alias("category"),
        clean_title("product_name").alias("product_name"),
        null_unless_positive("base_price").alias("base_price"),
        "weight_g",
        "data_extracao",
    )


def clean_order_values(bronze: DataFrame, as_of: str = DEFAULT_AS_OF, keep: str = "first") -> DataFrame:
    """Clean orders that keep the customer id they came with."""
    df = cast_to_silver(deduplicate(bronze, ORDERS, keep), ORDERS)
    return df.select(
        "order_id",
        "customer_id",
        in_domain_or(clean_title("order_status"), ORDER_STATUSES, UNKNOWN).alias("order_status"),
        null_if_future("purchase_ts", as_of).alias("purchase_ts"),
        "data_extracao",
    )


def clean_orders(bronze: DataFrame, customers: DataFrame, as_of: str = DEFAULT_AS_OF,
                 keep: str = "first") -> DataFrame:
    """Clean orders and repair customer ids against the *cleaned* customers."""
    return repair_orphan_keys(clean_order_values(bronze, as_of, keep), "customer_id", customers)


def clean_order_items(bronze: DataFrame, keep: str = "first") -> DataFrame:
    """Invalid amounts become NULL; foreign keys are kept even when they point nowhere."""
    df = cast_to_silver(deduplicate(bronze, ORDER_ITEMS, keep), ORDER_ITEMS)
    return df.select(
        "order_item_id", "order_id", "product_id", "seller_id",
        null_unless_positive("price").alias("price"),
        null_unless_non_negative("freight_value").alias("freight_value"),
        null_unless_positive("quantity").alias("quantity"),
        "data_extracao",
    )


def clean_payments(bronze: DataFrame, keep: str = "first") -> DataFrame:
    df = cast_to_silver(deduplicate(bronze, PAYMENTS, keep), PAYMENTS)
    return df.select(
        "payment_id", "order_id",
        in_domain_or(clean_title("payment_type"), PAYMENT_TYPES, UNKNOWN).alias("payment_type"),
        null_unless_positive("installments").alias("installments"),
        null_unless_positive("payment_value").alias("payment_value"),
        "data_extracao",
    )


class Silver:
    """The six cleaned tables of one source folder, built lazily and shared.

    ``as_of`` is read once, so every table of a run agrees on "now".  Orders
    are repaired against the customers built here, as in a sequential run.
    """

    def __init__(self, spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF):
        self.spark, self.source, self.as_of = spark, source, as_of
        self._cache: dict[str, DataFrame] = {}

    def bronze(self, resource: str) -> DataFrame:
        return read_feed(self.spark, self.source, resource)

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: clean_customers(self.bronze("customers"), self.as_of))

    @property
    def sellers(self) -> DataFrame:
        return self._get("sellers", lambda: clean_sellers(self.bronze("sellers")))

    @property
    def products(self) -> DataFrame:
        return self._get("products", lambda: clean_products(self.bronze("products")))

    @property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: clean_orders(self.bronze("orders"), self.customers,
                                                        self.as_of))

    @property
    def orders_keep_last(self) -> DataFrame:
        return self._get("orders_keep_last", lambda: clean_orders(
            self.bronze("orders"), self.customers, self.as_of, keep="last"))

    @property
    def order_items(self) -> DataFrame:
        return self._get("order_items", lambda: clean_order_items(self.bronze("order_items")))

    @property
    def payments(self) -> DataFrame:
        return self._get("payments", lambda: clean_payments(self.bronze("payments")))

    def table(self, resource: str) -> DataFrame:
        if resource not in FEEDS:
            raise KeyError(resource)
        return getattr(self, resource)


class StoredSilver(Silver):
    """Cleaned tables that are written to the shared work folder at their first use.

    Every raw feed is then read and cleaned once, however many jobs read the
    result, and no table is held in the executors' storage.
    """

    def _get(self, name: str, build) -> DataFrame:
        return super()._get(name, lambda: written(build(), f"silver-{name}"))


class PublishedSilver(Silver):
    """The cleaned tables as a previous run published them under ``lake``.

    Downstream jobs read these instead of cleaning the raw feeds again;
    ``source`` is still used where raw rows are needed (history reports).
    """

    def __init__(self, spark: SparkSession, lake: str, source: str | None = None,
                 as_of: str = DEFAULT_AS_OF):
        super().__init__(spark, source or "", as_of)
        self.lake = lake.rstrip("/")

    def _published(self, resource: str) -> DataFrame:
        schema = FEEDS[resource].silver_schema
        return (self.spark.read.schema(schema).parquet(f"{self.lake}/silver/{resource}")
                .select(*schema.fieldNames()))

    customers = property(lambda self: self._get("customers", lambda: self._published("customers")))
    sellers = property(lambda self: self._get("sellers", lambda: self._published("sellers")))
    products = property(lambda self: self._get("products", lambda: self._published("products")))
    orders = property(lambda self: self._get("orders", lambda: self._published("orders")))
    order_items = property(lambda self: self._get("order_items",
                                                  lambda: self._published("order_items")))
    payments = property(lambda self: self._get("payments", lambda: self._published("payments")))


# Query entry points: (spark, source folder) -> cleaned table.

def silver_customers(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers, one row per id; names title-cased and filled, places upper-cased."""
    return Silver(spark, source, as_of).customers


def silver_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Sellers, one row per id; store names title-cased, places upper-cased."""
    return Silver(spark, source).sellers


def silver_products(spark: SparkSession, source: str) -> DataFrame:
    """Products, one row per id; category restricted to the eight families."""
    return Silver(spark, source).products


def silver_orders(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders, one row per id (first copy); status normalised, customers repaired."""
    return Silver(spark, source, as_of).orders


def silver_orders_keep_last(spark: SparkSession, source: str,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders where the latest extraction wins, so later cancellations are kept."""
    return Silver(spark, source, as_of).orders_keep_last


def silver_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Order lines, one row per id; invalid price, freight and quantity become NULL."""
    return Silver(spark, source).order_items


def silver_payments(spark: SparkSession, source: str) -> DataFrame:
    """Payments, one row per id; type normalised, invalid amounts become NULL."""
    return Silver(spark, source).payments
