"""Maintain cleaned orders by merging one extraction date at a time.

Dates are merged oldest first.  Each step inserts the orders (and
customers) whose key is not stored yet, taking the smallest ``_seq`` within
the date, and never overwrites a stored key, so after the last date the
table holds the same first copies as a full rebuild.  Orders keep the id of
the customer they point to; the repair to the unknown member is applied
against all customers merged so far when the table is read, so an order
whose customer lands later is repaired once that customer arrives.  Each
merged date is recorded, and re-merging a date replaces only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, fresh_dir
from vitrine.operators.cleaning import repair_orphan_keys
from vitrine.plans.silver import clean_customers, clean_order_values
from vitrine.sources.feeds import read_feed
from vitrine.sources.lake import read_if_stored

MERGED = "_merged"


def _stored(spark: SparkSession, path: str, before: str | None = None) -> DataFrame | None:
    df = read_if_stored(spark, path)
    return df.where(F.col(MERGED) < before) if df is not None and before is not None else df


def _insert_if_absent(rows: DataFrame, path: str, key: str, day: str) -> None:
    spark = rows.sparkSession
    before = _stored(spark, path, day)
    new = rows
    if before is not None:
        keys = before.select(F.col(key).alias("_old")).distinct()
        new = rows.join(keys, rows[key] == keys["_old"], "left_anti")
    (new.withColumn(MERGED, F.lit(day)).write.format("parquet").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(MERGED).save(path))


def merged_dates(spark: SparkSession, target: str) -> list[str]:
    log = read_if_stored(spark, f"{target}/_merged_dates", "data_extracao string")
    return [] if log is None else sorted(r[0] for r in log.distinct().collect())


def merge_date(spark: SparkSession, source: str, target: str, day: str,
               as_of: str = DEFAULT_AS_OF) -> None:
    """Insert the customers and orders first seen on ``day``; record the date."""
    raw_customers = read_feed(spark, source, "customers").where(F.col("data_extracao") == day)
    _insert_if_absent(clean_customers(raw_customers, as_of), f"{target}/customers",
                      "customer_id", day)
    raw_orders = read_feed(spark, source, "orders").where(F.col("data_extracao") == day)
    # Orders keep the customer id they came with; the repair happens when the table is read.
    orders = clean_order_values(raw_orders, as_of)
    _insert_if_absent(orders, f"{target}/orders", "order_id", day)
    (spark.createDataFrame([(day,)], "data_extracao string").write.mode("append")
     .parquet(f"{target}/_merged_dates"))


def merged_orders(spark: SparkSession, target: str) -> DataFrame:
    """The maintained orders, repaired against every customer merged so far."""
    orders = spark.read.parquet(f"{target}/orders").drop(MERGED)
    customers = spark.read.parquet(f"{target}/customers").select("customer_id")
    return repair_orphan_keys(orders, "customer_id", customers).select(
        "order_id", "customer_id", "order_status", "purchase_ts", "data_extracao")


def incremental_silver_merge(spark: SparkSession, source: str, target: str | None = None,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Merge every extraction date not merged yet, oldest first, and return the table.

    Only the list of extraction dates (a handful of values) reaches the driver.
    """
    target = target or fresh_dir(spark, "incremental")
    days = sorted(r[0] for r in read_feed(spark, source, "orders").select("data_extracao")
                  .union(read_feed(spark, source, "customers").select("data_extracao"))
                  .distinct().collect())
    done = set(merged_dates(spark, target))
    for day in days:
        if day not in done:
            merge_date(spark, source, target, day, as_of)
    return merged_orders(spark, target)
