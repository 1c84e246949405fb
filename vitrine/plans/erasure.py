"""Erasing what identifies long inactive customers from the stored raw feed.

The feed keeps every extraction, so names and e-mails are replaced in each of
them, and nothing else changes.  Only extractions that hold something to erase
are rewritten, through ``swap_partitions``: a job that stops at any point
leaves every extraction as it was, or is finished by the next call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, UNKNOWN
from vitrine.functions import null_if_future, parse_timestamp
from vitrine.schemas import CUSTOMERS
from vitrine.sources.feeds import feed_path, read_feed
from vitrine.sources.lake import finish_swaps, swap_partitions

DEFAULT_CUTOFF = "2025-07-01 00:00:00"


def inactive_ids(customers: DataFrame, orders: DataFrame, cutoff: str, as_of: str) -> DataFrame:
    """(customer_id) of customers with activity, all of it before ``cutoff``.

    Activity is every creation time of their rows and every purchase time of
    their orders, in any copy; times after ``as_of`` don't count.
    """
    seen = customers.select("customer_id", _time("created_at", as_of)).unionByName(
        orders.select("customer_id", _time("purchase_ts", as_of)))
    return (seen.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.max("at").alias("last"))
            .where(F.col("last") < F.lit(cutoff).cast("timestamp_ntz")).select("customer_id"))


def _time(column: str, as_of: str):
    return null_if_future(parse_timestamp(column), as_of).alias("at")


def without_names(customers: DataFrame, inactive: DataFrame, cutoff: str, as_of: str) -> DataFrame:
    """``customers`` with ``_erased``, and inactive customers' names and e-mails replaced.

    The e-mail becomes the id, which keeps customers apart.  A row without an id
    is a customer of its own, judged by its creation time; such rows don't take
    part in the join.
    """
    named = customers.where("customer_id IS NOT NULL").join(
        inactive.select("customer_id", F.lit(True).alias("_gone")), "customer_id", "left")
    alone = customers.where("customer_id IS NULL").withColumn(
        "_gone", _time("created_at", as_of) < F.lit(cutoff).cast("timestamp_ntz"))
    gone = F.coalesce("_gone", F.lit(False))
    email = F.coalesce("customer_id", F.lit(UNKNOWN))
    changes = gone & ~(F.col("customer_name").eqNullSafe(F.lit(UNKNOWN)) & F.col("email").eqNullSafe(email))
    return named.unionByName(alone).withColumn("_erased", changes).select(
        *[F.when(gone, F.lit(UNKNOWN)).otherwise(F.col(c)).alias(c) if c == "customer_name"
          else F.when(gone, email).otherwise(F.col(c)).alias(c) if c == "email" else F.col(c)
          for c in customers.columns], "_erased")


def erase_inactive_customers(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Erase inactive customers from the customer feed below ``root`` and return the feed.

    The feed must be partitioned by data_extracao.  A rerun finds nothing left
    to erase and writes nothing.
    """
    path = feed_path(root, CUSTOMERS.resource)
    finish_swaps(spark, path)
    customers = read_feed(spark, root, CUSTOMERS.resource)
    inactive = inactive_ids(customers, read_feed(spark, root, "orders"), cutoff, as_of)
    erased = without_names(customers, inactive, cutoff, as_of)
    dates = [r[0] for r in erased.where("_erased").select("data_extracao").distinct().collect()]
    if dates:
        swap_partitions(erased.where(F.col("data_extracao").isin(dates)).drop("_erased"), path, ["data_extracao"])
    return read_feed(spark, root, CUSTOMERS.resource)
