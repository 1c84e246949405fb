"""Reports that account for what happens to the numbers on their way to daily revenue.

* where raw order lines get lost between the feed and the daily figures;
* how each day's revenue was restated from one extraction to the next;
* how the newest extraction of each feed differs from the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, UNKNOWN, written
from vitrine.functions import (clean_title, in_domain_or, money, null_if_future, null_unless_non_negative,
                               null_unless_positive)
from vitrine.operators.cleaning import keep_one_copy
from vitrine.operators.ranking import running_counts
from vitrine.operators.skew import salted_join
from vitrine.plans.silver import Silver, cast_to_silver
from vitrine.schemas import CANCELED, FEEDS, ORDER_STATUSES, ORDERS
from vitrine.sources.feeds import read_feed

FATES = ["null_key", "later_copy", "invalid_line", "unknown_order", "undated_order", "cancelled", "revenue"]


def _value(price: Column, quantity: Column) -> Column:
    return F.coalesce(F.sum(money(price * quantity)), F.lit(0).cast("decimal(38,6)"))


def line_fates(raw: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(step, fate, lines, value): what becomes of the ``raw`` order lines.

    ``lines`` are the cleaned ones and ``orders`` the cleaned orders.  Copies
    are what is left of the raw lines after the kept ones, so the copies of one
    line, however many, are never gathered.
    """
    price, quantity = null_unless_positive("price"), null_unless_positive("quantity")
    read = raw.groupBy(F.col("order_item_id").isNull().alias("no_key")).agg(
        F.count(F.lit(1)).alias("lines"), _value(price, quantity).alias("value"))
    known = orders.select("order_id", "order_status", F.col("purchase_ts").isNotNull().alias("dated"))
    placed = salted_join(lines, known, "order_id", [], ["order_item_id"])
    fate = (F.when(F.col("price").isNull() | F.col("quantity").isNull(), "invalid_line")
            .when(F.col("dated").isNull(), "unknown_order").when(~F.col("dated"), "undated_order")
            .when(F.col("order_status") == CANCELED, "cancelled").otherwise("revenue"))
    kept = placed.groupBy(fate.alias("fate")).agg(F.count(F.lit(1)).alias("lines"),
                                                  _value(F.col("price"), F.col("quantity")).alias("value"))
    copies = (read.where("NOT no_key").select("lines", "value").unionByName(kept.select(
        (-F.col("lines")).alias("lines"), (-F.col("value")).alias("value")))
        .select(F.lit("later_copy").alias("fate"), "lines", "value"))
    counted = (read.where("no_key").select(F.lit("null_key").alias("fate"), "lines", "value")
               .unionByName(copies).unionByName(kept))
    steps = raw.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, FATES))).alias("at", "fate"))
    return (steps.join(counted, "fate", "left").groupBy((F.col("at") + 1).alias("step"), "fate")
            .agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
                 F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("value")))


def revenue_waterfall(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How many order lines, and how much value, each step on the way to daily revenue takes away."""
    silver = Silver(spark, source, as_of)
    return line_fates(silver.bronze("order_items"), silver.order_items, silver.orders)


# --- restated revenue ---------------------------------------------------------------


def _versions(feed: DataFrame, key: str) -> DataFrame:
    """Per key and extraction, the last copy: what the key was known as from that extraction on."""
    keyed = feed.where(F.col(key).isNotNull()).withColumn("_version", F.struct(key, "data_extracao"))
    return keep_one_copy(keyed, "_version", ("_seq",), keep="last").drop("_version")


def _next_known(dates: list[str]) -> Column:
    """The first of ``dates`` on which a row's extraction is known; NULL if none is."""
    return F.array_min(F.filter(F.array(*map(F.lit, dates)), lambda d: d >= F.col("data_extracao")))


def restatements(orders: DataFrame, items: DataFrame, as_of: str) -> DataFrame:
    """(dt_pedido, known_on, orders, revenue, change) from the raw feeds.

    No extraction's state is rebuilt.  Lines turn into changes of their
    order's value, these and the order's own versions into changes of a day's
    revenue, and running sums over the extractions give what was known.
    """
    dates = [r[0] for r in orders.select("data_extracao").distinct().orderBy("data_extracao").collect()]
    if not dates:
        return orders.sparkSession.createDataFrame(
            [], "dt_pedido date, known_on string, orders bigint, revenue double, change double")
    goods = money(null_unless_positive("price") * null_unless_positive("quantity"))
    freight = F.coalesce(money(null_unless_non_negative("freight_value")), F.lit(0))
    lines = _versions(items, "order_item_id").select(
        "order_item_id", "order_id", "data_extracao", (goods + freight).cast("decimal(38,6)").alias("value"))
    earlier = Window.partitionBy("order_item_id").orderBy("data_extracao")
    before = [F.lag(c).over(earlier).alias(f"old_{c}") for c in ("order_id", "value")]
    moves = lines.select("*", *before).select("data_extracao", F.inline(F.array(
        F.struct("order_id", "value"),
        F.struct(F.col("old_order_id").alias("order_id"), (-F.col("old_value")).alias("value")))))
    by_order = (moves.where("order_id IS NOT NULL AND value IS NOT NULL")
                .groupBy("order_id", _next_known(dates).alias("known_on")).agg(F.sum("value").alias("value")))
    cast = cast_to_silver(_versions(orders, "order_id"), ORDERS)
    status = in_domain_or(clean_title("order_status"), ORDER_STATUSES, UNKNOWN)
    known = cast.select("order_id", F.col("data_extracao").alias("known_on"), F.struct(
        F.to_date(null_if_future("purchase_ts", as_of)).alias("day"), (status != CANCELED).alias("valid")).alias("as"))
    timeline = known.select("*", F.lit(None).cast("decimal(38,6)").alias("value")).unionByName(
        by_order.where("known_on IS NOT NULL").select("order_id", "known_on", F.lit(None).cast(
            known.schema["as"].dataType).alias("as"), "value"))
    so_far = Window.partitionBy("order_id").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    steps = timeline.groupBy("order_id", "known_on").agg(F.max("as").alias("as"), F.sum("value").alias("value"))
    state = steps.select("order_id", "known_on", F.last("as", ignorenulls=True).over(so_far).alias("as"),
                         F.coalesce(F.sum("value").over(so_far), F.lit(0)).alias("value"))
    previous = Window.partitionBy("order_id").orderBy("known_on")
    counts = F.struct(F.col("as.day").alias("day"), F.col("as.valid").cast("int").alias("orders"),
                      F.when(F.col("as.valid"), F.col("value")).otherwise(0).cast("decimal(38,6)").alias("revenue"))
    both = (state.select("known_on", "order_id", counts.alias("new")).withColumn("old", F.lag("new").over(previous))
            .where("NOT (new <=> old)"))
    changes = both.select("known_on", F.inline(F.array("new", F.struct(
        F.col("old.day").alias("day"), (-F.col("old.orders")).alias("orders"),
        (-F.col("old.revenue")).cast("decimal(38,6)").alias("revenue")))))
    per_day = (changes.where("day IS NOT NULL").groupBy("day", "known_on")
               .agg(*[F.sum(c).alias(c) for c in ("orders", "revenue")]))
    # Every later extraction has a row of its day, also where nothing changed.
    following = F.filter(F.array(*map(F.lit, dates)), lambda d: d >= F.col("first"))
    days = (per_day.groupBy("day").agg(F.min("known_on").alias("first"))
            .select("day", F.explode(following).alias("known_on")))
    through = Window.partitionBy("day").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.join(per_day, ["day", "known_on"], "left").select(
        "day", "known_on", F.coalesce(F.sum("orders").over(through), F.lit(0)).alias("orders"),
        F.round(F.sum("revenue").over(through), 2).alias("revenue"))
    last = F.coalesce(F.lag("revenue").over(Window.partitionBy("day").orderBy("known_on")), F.lit(0))
    return totals.select(F.col("day").alias("dt_pedido"), "known_on", "orders",
                         F.col("revenue").cast("double").alias("revenue"),
                         (F.col("revenue") - last).cast("double").alias("change"))


def revenue_restatement_history(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each purchase day's revenue as known on every extraction, and how it changed."""
    return restatements(read_feed(spark, source, "orders"), read_feed(spark, source, "order_items"), as_of)


# --- drift between extractions ------------------------------------------------------

TEXT_COLUMNS = {"customers": ["state", "city"], "sellers": ["state"], "products": ["category"],
                "orders": ["order_status"], "payments": ["payment_type"]}
NUMBER_COLUMNS = {"products": ["base_price", "weight_g"], "order_items": ["price", "freight_value", "quantity"],
                  "payments": ["installments", "payment_value"]}


def _value_counts(spark: SparkSession, source: str, resource: str, columns: list[str], dtype: str) -> DataFrame:
    """(table_name, column_name, value, before, now): rows per value in earlier extractions and in the newest."""
    feed = read_feed(spark, source, resource)
    newest = feed.agg(F.max("data_extracao")).first()[0]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(dtype).alias("value")) for c in columns])
    now = F.col("data_extracao") == F.lit(newest)
    values = feed.select(now.alias("now"), F.inline(pairs))
    value = F.nanvl("value", F.lit(None).cast("double")) if dtype == "double" else F.col("value")
    return (values.groupBy(F.lit(FEEDS[resource].table).alias("table_name"), "column_name", value.alias("value"))
            .agg(F.count_if(~F.col("now")).alias("before"), F.count_if("now").alias("now")))


def _all_value_counts(spark: SparkSession, source: str, columns: dict[str, list[str]], dtype: str) -> DataFrame:
    parts = [_value_counts(spark, source, resource, names, dtype) for resource, names in columns.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return written(out, "value-counts")


def extraction_drift_report(spark: SparkSession, source: str) -> DataFrame:
    """How far each column's values in the newest extraction differ from those in all earlier ones.

    For text this is the share of rows that would have to change their value,
    for numbers the largest gap between the two cumulative distributions.  All
    numeric columns share one range-partitioned histogram.
    """
    column = ["table_name", "column_name"]
    texts = _all_value_counts(spark, source, TEXT_COLUMNS, "string")
    numbers = _all_value_counts(spark, source, NUMBER_COLUMNS, "double")
    sizes = texts.select(*column, "value", "before", "now").unionByName(
        numbers.withColumn("value", F.col("value").cast("string"))).groupBy(*column).agg(
        F.sum("before").alias("rows_before"), F.sum("now").alias("rows_now"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("before"))), F.lit(0)).alias("_before"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("now"))), F.lit(0)).alias("_now"))
    listed = spark.createDataFrame(
        [(FEEDS[r].table, c) for columns in (TEXT_COLUMNS, NUMBER_COLUMNS) for r, names in columns.items()
         for c in names], "table_name string, column_name string")
    sizes = written(listed.join(sizes, column, "left").fillna(0), "column-sizes")
    # Shares times both sizes are whole numbers, so sums over many values stay exact.
    whole = "decimal(38,0)"
    gap = (F.col("before").cast(whole) * F.col("_now") - F.col("now").cast(whole) * F.col("_before")).cast(whole)
    present = [df.where("value IS NOT NULL").join(F.broadcast(sizes), column).withColumn("gap", gap)
               for df in (texts, numbers)]
    apart = present[0].groupBy(*column).agg((F.sum(F.abs("gap")) / 2).cast("double").alias("gap"))
    steps = running_counts(present[1].select(*column, "value", "gap"), column, ["value"], "gap")
    apart = apart.unionByName(steps.groupBy(*column).agg(F.max(F.abs("_through")).cast("double").alias("gap")))
    return sizes.join(apart, column, "left").select(
        *column, "rows_before", "rows_now",
        F.try_divide(F.col("rows_before") - F.col("_before"), F.col("rows_before")).alias("missing_before"),
        F.try_divide(F.col("rows_now") - F.col("_now"), F.col("rows_now")).alias("missing_now"),
        F.try_divide(F.col("gap"), F.col("_before").cast("double") * F.col("_now")).alias("distance"))
