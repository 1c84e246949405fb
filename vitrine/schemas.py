"""Declared schemas, keys and value domains of the raw and cleaned tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, D, L, TS = StringType(), DoubleType(), LongType(), TimestampNTZType()

# Allowed values after cleaning (Portuguese category names are data, not code).
ORDER_STATUSES = ["Created", "Approved", "Invoiced", "Shipped", "Delivered", "Canceled"]
PAYMENT_TYPES = ["Boleto", "Voucher", "Credit_Card", "Debit_Card"]
CATEGORIES = ["Moveis", "Casa", "Eletronicos", "Beleza", "Moda", "Brinquedos", "Livros", "Esporte"]
CANCELED = "Canceled"
ENDED = ["Delivered", CANCELED]


def struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class Feed:
    """A raw feed: its resource name, key column and declared column types."""

    resource: str
    key: str
    columns: tuple[tuple[str, object], ...]
    silver_columns: tuple[tuple[str, object], ...] = field(default=())

    @property
    def table(self) -> str:
        return f"bronze_{self.resource}"

    @property
    def schema(self) -> StructType:
        """Bronze schema: the record fields, the extraction date, the listing position."""
        return struct(*self.columns, ("data_extracao", S), ("_seq", L))

    @property
    def record_schema(self) -> StructType:
        """Fields of one record in an API page body."""
        return struct(*self.columns)

    @property
    def silver_schema(self) -> StructType:
        return struct(*self.silver_columns, ("data_extracao", S))

    @property
    def payload(self) -> list[str]:
        """Columns that carry content, i.e. all but the extraction bookkeeping."""
        return [name for name, _ in self.columns]


CUSTOMERS = Feed(
    "customers", "customer_id",
    (("customer_id", S), ("customer_name", S), ("email", S), ("city", S), ("state", S),
     ("created_at", S)),
    (("customer_id", S), ("customer_name", S), ("email", S), ("city", S), ("state", S),
     ("created_at", TS)),
)
SELLERS = Feed(
    "sellers", "seller_id",
    (("seller_id", S), ("seller_name", S), ("city", S), ("state", S)),
    (("seller_id", S), ("seller_name", S), ("city", S), ("state", S)),
)
PRODUCTS = Feed(
    "products", "product_id",
    (("product_id", S), ("category", S), ("product_name", S), ("base_price", D), ("weight_g", L)),
    (("product_id", S), ("category", S), ("product_name", S), ("base_price", D), ("weight_g", L)),
)
ORDERS = Feed(
    "orders", "order_id",
    (("order_id", S), ("customer_id", S), ("order_status", S), ("purchase_ts", S)),
    (("order_id", S), ("customer_id", S), ("order_status", S), ("purchase_ts", TS)),
)
ORDER_ITEMS = Feed(
    "order_items", "order_item_id",
    (("order_item_id", S), ("order_id", S), ("product_id", S), ("seller_id", S), ("price", D),
     ("freight_value", D), ("quantity", L)),
    (("order_item_id", S), ("order_id", S), ("product_id", S), ("seller_id", S), ("price", D),
     ("freight_value", D), ("quantity", L)),
)
PAYMENTS = Feed(
    "payments", "payment_id",
    (("payment_id", S), ("order_id", S), ("payment_type", S), ("installments", L),
     ("payment_value", D)),
    (("payment_id", S), ("order_id", S), ("payment_type", S), ("installments", L),
     ("payment_value", D)),
)

# Dependency order: customers are cleaned before the orders that point to them.
FEEDS: dict[str, Feed] = {f.resource: f for f in (CUSTOMERS, SELLERS, PRODUCTS, ORDERS,
                                                   ORDER_ITEMS, PAYMENTS)}

API_PAGES_SCHEMA = struct(
    ("request_id", L), ("resource", S), ("data_extracao", S), ("page_offset", L),
    ("page_limit", L), ("attempt", IntegerType()), ("http_status", IntegerType()), ("fetched_at", TS), ("body", S),
)

# The order system's log of status changes; it does not come through the API.
ORDER_EVENTS_SCHEMA = struct(("event_id", L), ("order_id", S), ("order_status", S), ("changed_at", TS),
                             ("data_extracao", S))
