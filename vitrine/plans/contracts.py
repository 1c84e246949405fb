"""Contract reports: failure counts, quarantine, silver checks and feed schema checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, fresh_dir
from vitrine.functions import parse_timestamp
from vitrine.operators.contracts import (
    failure_counts,
    schema_differences,
    silver_contract,
    with_failure_reasons,
)
from vitrine.plans.silver import Silver
from vitrine.schemas import FEEDS, ORDERS
from vitrine.sources.feeds import read_feed, read_feed_as_found
from vitrine.sources.lake import read_table, write_partitioned


def cast_orders(bronze_orders: DataFrame) -> DataFrame:
    """Raw orders cast to the cleaned types but not cleaned; ``_seq`` dropped."""
    return bronze_orders.select(
        "order_id", "customer_id", "order_status",
        parse_timestamp("purchase_ts", "purchase_ts").alias("purchase_ts"), "data_extracao")


def orders_contract(as_of: str):
    return silver_contract(ORDERS, as_of, strict_schema=False)


def contract_failure_report(spark: SparkSession, source: str,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every contract check of orders on raw rows, counted per column and check."""
    raw = cast_orders(read_feed(spark, source, "orders"))
    return failure_counts(raw, orders_contract(as_of), include_schema=False)


def orders_with_reasons(bronze_orders: DataFrame, as_of: str) -> DataFrame:
    cast = bronze_orders.select("*", parse_timestamp("purchase_ts", "purchase_ts").alias("_ts"))
    checked = cast.drop("purchase_ts").withColumnRenamed("_ts", "purchase_ts")
    return with_failure_reasons(checked, orders_contract(as_of))


def quarantine_bad_rows(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF,
                        lake: str | None = None) -> DataFrame:
    """Split raw orders into accepted rows and a quarantine of failing rows with reasons.

    Both tables are written under ``lake``; the quarantine is returned as read
    back.  The split is computed once (persisted) and written twice.
    """
    lake = lake or fresh_dir(spark, "quarantine")
    raw = read_feed(spark, source, "orders")
    checked = orders_with_reasons(raw, as_of).select(
        *[c for c in raw.columns], "reasons").persist()
    try:
        failing = checked.where(F.size("reasons") > 0)
        passing = checked.where(F.size("reasons") == 0).drop("reasons")
        write_partitioned(failing, f"{lake}/orders_quarantine", ["data_extracao"])
        write_partitioned(passing, f"{lake}/orders_accepted", ["data_extracao"])
    finally:
        checked.unpersist()
    schema = failing.schema
    stored = read_table(spark, f"{lake}/orders_quarantine", schema)
    return stored.select("order_id", "data_extracao", "_seq", "reasons")


def silver_contract_check(spark: SparkSession, source: str,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Failures of each cleaned table against its contract (none on clean output)."""
    silver = Silver(spark, source, as_of)
    parts = []
    for resource, feed in FEEDS.items():
        counts = failure_counts(silver.table(resource), silver_contract(feed, as_of))
        parts.append(counts.select(F.lit(f"silver_{resource}").alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_schema_check(spark: SparkSession, source: str) -> DataFrame:
    """Columns of each raw feed that are missing, extra or of another type than declared."""
    parts = [schema_differences(spark, read_feed_as_found(spark, source, r).schema, feed.schema,
                                feed.table)
             for r, feed in FEEDS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
