"""Keep cleaned orders current from raw orders arriving as a stream.

Each micro-batch keeps its first copy per order id, cleans it (status,
future times, customer repair against the cleaned customers) and inserts
only ids not stored by an earlier batch: insert-if-absent, so the first
copy wins as in the batch cleaning.  A replayed batch compares against the
batches before it and replaces its own output, so restarts are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, fresh_dir
from vitrine.plans.silver import Silver, clean_order_items, clean_orders, clean_payments
from vitrine.schemas import FEEDS, ORDERS
from vitrine.sources.lake import read_if_stored, read_table, write_partitioned
from vitrine.streaming.common import BATCH, read_stream, run_until_drained, write_batch


def stored_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows stored by batches before ``batch_id`` (None when nothing is stored yet)."""
    stored = read_if_stored(spark, path)
    return None if stored is None else stored.where(F.col(BATCH) < batch_id)


def insert_if_absent(batch: DataFrame, target: str, key: str, batch_id: int) -> DataFrame:
    """Rows of ``batch`` whose key no earlier batch stored; they are written as this batch."""
    spark = batch.sparkSession
    before = stored_before(spark, target, batch_id)
    new = batch
    if before is not None:
        keys = before.select(F.col(key).alias("_old")).distinct()
        new = batch.join(keys, batch[key] == keys["_old"], "left_anti")
    write_batch(new, target, batch_id)
    return new


def published_customers(spark: SparkSession, source: str, work: str, as_of: str) -> DataFrame:
    """Cleaned customers written once for the run, so every batch reads the same table."""
    customers = Silver(spark, source, as_of).customers
    path = f"{work}/customers"
    write_partitioned(customers, path, replace="table")
    return read_table(spark, path, customers.schema)


def cleaner(resource: str, customers: DataFrame, as_of: str):
    if resource == "orders":
        return lambda df: clean_orders(df, customers, as_of)
    if resource == "order_items":
        return clean_order_items
    if resource == "payments":
        return clean_payments
    raise ValueError(resource)


def upsert_orders(spark: SparkSession, stream_dir: str, customers_source: str,
                  work: str | None = None, as_of: str = DEFAULT_AS_OF,
                  files_per_batch: int = 1) -> DataFrame:
    """Run the stream to the end and return the maintained cleaned orders."""
    work = work or fresh_dir(spark, "upsert")
    customers = published_customers(spark, customers_source, work, as_of)
    clean = cleaner("orders", customers, as_of)
    target = f"{work}/orders"

    def handle(batch: DataFrame, batch_id: int) -> None:
        insert_if_absent(clean(batch), target, "order_id", batch_id)

    run_until_drained(read_stream(spark, stream_dir, ORDERS.schema, files_per_batch), f"{work}/checkpoint", handle)
    return read_table(spark, target, FEEDS["orders"].silver_schema)
