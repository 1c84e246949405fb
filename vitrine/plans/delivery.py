"""How fast sellers' orders move, from the order system's log of status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, UNKNOWN, written
from vitrine.functions import clean_title, in_domain_or
from vitrine.operators.ranking import exact_quantiles_of_many
from vitrine.plans.gold import Gold
from vitrine.schemas import ENDED, ORDER_STATUSES
from vitrine.sources.feeds import read_order_events


def hours_to_status(events: DataFrame, orders: DataFrame, as_of: str) -> DataFrame:
    """(order_id, order_status, hours): from an order's purchase to its first event with each status.

    Events before the purchase, after ``as_of`` or without a time don't count.
    """
    status = in_domain_or(clean_title("order_status"), ORDER_STATUSES, UNKNOWN)
    usable = events.where(F.col("changed_at") <= F.lit(as_of).cast("timestamp_ntz")).select(
        "order_id", status.alias("order_status"), "changed_at")
    dated = orders.where("purchase_ts IS NOT NULL").select("order_id", "purchase_ts")
    reached = (usable.join(dated, "order_id").where("changed_at >= purchase_ts")
               .groupBy("order_id", "order_status").agg(F.min("changed_at").alias("at"), F.first("purchase_ts").alias("p")))
    return reached.select("order_id", "order_status",
                          (F.timestamp_diff("MICROSECOND", F.col("p"), F.col("at")) / 3.6e9).alias("hours"))


def seller_delivery_performance(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per seller and status: orders that reached it, and mean, median and 90th percentile of the hours it took."""
    gold = Gold(spark, source, as_of)
    hours = hours_to_status(read_order_events(spark, source), gold.silver.orders, as_of)
    sold = gold.fct_order_items.select("order_id", "seller_id").distinct()
    reached = written(sold.join(hours, "order_id").select("seller_id", "order_status", "hours"), "hours")
    keys = ["seller_id", "order_status"]
    means = reached.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), F.avg("hours").alias("avg_hours"))
    quantiles = exact_quantiles_of_many(reached, keys, [0.5, 0.9], "hours")
    same = (means.seller_id.eqNullSafe(quantiles.seller_id)) & (means.order_status == quantiles.order_status)
    return means.join(quantiles, same).select(
        means.seller_id, means.order_status, "orders", "avg_hours", F.col("q0").alias("median_hours"),
        F.col("q1").alias("p90_hours"))


def backlog_of(events: DataFrame, orders: DataFrame, as_of: str) -> DataFrame:
    """(day, order_status, orders, avg_age_days): orders that stood in each status when the day ended.

    An order enters a status on one day and leaves it on a later one.  Only
    these changes are added up, so nothing is repeated for the days between.
    """
    status = in_domain_or(clean_title("order_status"), ORDER_STATUSES, UNKNOWN)
    dated = orders.where("purchase_ts IS NOT NULL").select("order_id", "purchase_ts")
    logged = (events.where(F.col("changed_at") <= F.lit(as_of).cast("timestamp_ntz"))
              .select("order_id", status.alias("order_status"), "changed_at", "event_id")
              .join(dated, "order_id").where("changed_at >= purchase_ts"))
    steps = logged.unionByName(dated.select("order_id", F.lit("Created").alias("order_status"), F.col("purchase_ts").alias(
        "changed_at"), F.lit(None).cast("long").alias("event_id"), "purchase_ts"))
    of_order = Window.partitionBy("order_id")
    ended = F.min(F.when(F.col("order_status").isin(ENDED), F.col("changed_at"))).over(of_order)
    # At equal times the purchase, which has no event id, comes first.
    following = F.lead("changed_at").over(of_order.orderBy("changed_at", F.asc_nulls_first("event_id")))
    stays = (steps.select("*", ended.alias("ended"), following.alias("next"))
             .where("ended IS NULL OR changed_at < ended")
             .select("order_status", "purchase_ts", F.to_date("changed_at").alias("enters"),
                     F.to_date("next").alias("leaves")).where("NOT (enters <=> leaves)"))
    bought = F.unix_micros(F.col("purchase_ts").cast("timestamp")).cast("decimal(38,0)")
    changes = stays.select("order_status", F.inline(F.array(
        F.struct(F.col("enters").alias("day"), F.lit(1).alias("orders"), bought.alias("bought")),
        F.struct(F.col("leaves").alias("day"), F.lit(-1).alias("orders"), (-bought).cast("decimal(38,0)").alias("bought")))))
    per_day = changes.where("day IS NOT NULL").groupBy("order_status", "day").agg(
        F.sum("orders").alias("orders"), F.sum("bought").alias("bought"))
    # One row per status and day from the first change on; there are few of either.
    last = F.date_sub(F.to_date(F.lit(as_of)), 1)
    days = (per_day.groupBy("order_status").agg(F.min("day").alias("first")).where(F.col("first") <= last)
            .select("order_status", F.explode(F.sequence("first", last)).alias("day")))
    so_far = Window.partitionBy("order_status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    standing = days.join(per_day, ["order_status", "day"], "left").select(
        "day", "order_status", F.sum("orders").over(so_far).alias("orders"), F.sum("bought").over(so_far).alias("bought"))
    midnight = F.unix_micros(F.date_add("day", 1).cast("timestamp")).cast("decimal(38,0)")
    age = (midnight * F.col("orders") - F.col("bought")).cast("double") / F.col("orders") / 86400e6
    return standing.where("orders > 0").select("day", "order_status", "orders", age.alias("avg_age_days"))


def daily_order_backlog(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders waiting in each status at the end of every day, and the mean days since their purchase."""
    return backlog_of(read_order_events(spark, source), Gold(spark, source, as_of).silver.orders, as_of)
