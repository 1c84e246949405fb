"""Reporting marts over the gold facts: sales by seller, category and state,
customer value, payment mix, reconciliation, cohorts and rolling revenue.

All of them start from the facts and dimensions built in ``vitrine.plans.gold``
and end in one keyed ``groupBy``; partial aggregation before the shuffle
keeps a dominant seller or customer from landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, UNKNOWN, written
from vitrine.functions import money, money_avg, money_sum
from vitrine.operators.ranking import running_counts
from vitrine.operators.skew import salted_join
from vitrine.plans.gold import Gold
from vitrine.schemas import CANCELED


def valid() -> Column:
    """Orders that count as sales: every status but cancelled (unknown included)."""
    return F.col("order_status") != F.lit(CANCELED)


def _valid_lines(gold: Gold) -> DataFrame:
    return gold.fct_order_items.where(valid())


def seller_daily_sales_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy("seller_id", "dt_pedido").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        money_sum("valor_item").alias("revenue"),
        money_sum(F.coalesce(F.col("freight_value"), F.lit(0.0))).alias("freight"))


def with_category(lines: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Lines with their product's category; unknown products get the sentinel."""
    cats = dim_products.select("product_id", F.col("category").alias("_category"),
                               F.col("product_name").alias("_product_name"))
    return (lines.join(cats, "product_id", "left")
            .withColumn("category", F.coalesce(F.col("_category"), F.lit(UNKNOWN))))


def category_daily_sales_of(lines: DataFrame, dim_products: DataFrame) -> DataFrame:
    return with_category(lines, dim_products).groupBy("category", "dt_pedido").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        money_sum("valor_item").alias("revenue"))


def top_products_by_category_of(lines: DataFrame, dim_products: DataFrame,
                                top: int = 10) -> DataFrame:
    per_product = lines.groupBy("product_id").agg(
        money_sum("valor_item").alias("revenue"), F.sum("quantity").alias("units"))
    named = with_category(per_product, dim_products)
    # row_number <= k is planned with a per-task group limit before the shuffle.
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("category", F.col("rank").cast("int").alias("rank"), "product_id",
                    F.col("_product_name").alias("product_name"), "revenue", "units"))


def top_sellers_of(lines: DataFrame, dim_sellers: DataFrame, top: int = 20) -> DataFrame:
    per_seller = lines.groupBy("seller_id").agg(
        money_sum("valor_item").alias("revenue"), F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"))
    # orderBy + limit runs as a per-task top-k merged into k rows.
    best = per_seller.orderBy(F.col("revenue").desc(), F.col("seller_id")).limit(top)
    names = dim_sellers.select("seller_id", "seller_name", "state")
    ranked = best.join(names, "seller_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("seller_id"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "seller_id", "seller_name",
                         "state", "revenue", "orders", "lines")


def customer_lifetime_summary_of(orders: DataFrame) -> DataFrame:
    spent = F.coalesce(money_sum(F.when(valid(), F.col("valor_pedido"))), F.lit(0.0))
    n_valid = F.count_if(valid())
    return orders.groupBy("customer_id").agg(
        n_valid.alias("orders"), F.count_if(~valid()).alias("cancelled"), spent.alias("spent"),
        F.try_divide(spent, n_valid.cast("double")).alias("avg_ticket"),
        F.min("dt_pedido").alias("first_purchase"), F.max("dt_pedido").alias("last_purchase"))


def state_daily_revenue_of(orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Valid orders, distinct customers and revenue per customer state and day.

    The unknown customer can carry a large share of the orders, so its rows
    are salted in the join to the dimension.
    """
    states = dim_customers.select("customer_id", "state")
    joined = salted_join(orders.where(valid()), states, "customer_id", [UNKNOWN], ["order_id"])
    return joined.groupBy("state", "dt_pedido").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
        money_sum("valor_pedido").alias("revenue"))


def payment_type_daily_mix_of(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    dated = stg_orders.where(F.col("purchase_ts").isNotNull()).select("order_id", "dt_pedido")
    per_type = (stg_payments.join(dated, "order_id", "inner")
                .groupBy("dt_pedido", "payment_type").agg(
                    F.count(F.lit(1)).alias("payments"), money_sum("payment_value").alias("amount")))
    # One row per (day, type) here, so a window per day holds only a few rows.
    day_total = F.sum(money("amount")).over(Window.partitionBy("dt_pedido")).cast("double")
    return per_type.withColumn("share", F.try_divide(F.col("amount"),
                                                     F.when(day_total != 0, day_total)))


def cents(c):
    """An amount rounded half-up to cents, exactly (as a decimal)."""
    return F.round(money(c), 2)


def order_payment_reconciliation_of(orders: DataFrame) -> DataFrame:
    paid = F.col("payment_value")
    status = (F.when(paid.isNull(), "unpaid")
              .when(cents(paid) == cents("valor_pedido"), "matched")
              .when(cents(paid) < cents("valor_pedido"), "underpaid")
              .otherwise("overpaid"))
    return orders.select("order_id", "order_status", "valor_pedido", paid.alias("paid"),
                         (paid - F.col("valor_pedido")).alias("difference"), status.alias("status"))


def monthly_revenue_of(orders: DataFrame) -> DataFrame:
    month = F.trunc("dt_pedido", "month").cast("date")
    return orders.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders_total"), F.count_if(~valid()).alias("orders_cancelled"),
        F.count_distinct(F.when(valid(), F.col("customer_id"))).alias("customers"),
        money_sum(F.when(valid(), F.col("valor_pedido"))).alias("revenue"),
        money_sum(F.when(valid(), F.col("payment_value"))).alias("paid"),
        money_avg(F.when(valid(), F.col("valor_pedido"))).alias("avg_ticket"))


def cohort_retention_of(orders: DataFrame) -> DataFrame:
    active = (orders.where(valid() & (F.col("customer_id") != UNKNOWN))
              .select("customer_id", F.trunc("dt_pedido", "month").cast("date").alias("month"))
              .distinct())
    # A customer has at most one row per month, so this window stays small.
    first = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("cohort", F.min("month").over(first))
    offset = F.months_between("month", "cohort").cast("int")
    per_offset = with_cohort.groupBy("cohort", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active"))
    sizes = with_cohort.where(F.col("month") == F.col("cohort")).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    return per_offset.join(sizes, "cohort").select(
        "cohort", "month_offset", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


def repeat_purchase_lag_of(orders: DataFrame) -> DataFrame:
    """Days from each customer's first purchase day to the next, per first-purchase month.

    Valid orders of known customers are reduced to distinct (customer, day)
    pairs, which Spark combines on the map side, then to each customer's two
    earliest days.  ``row_number() <= 2`` runs as a per-task group limit
    before the shuffle, so a customer with millions of orders ships at most
    two rows per task.  A second order on the first day is not a repeat.
    """
    days = (orders.where(valid() & (F.col("customer_id") != UNKNOWN))
            .select("customer_id", "dt_pedido").distinct())
    w = Window.partitionBy("customer_id").orderBy("dt_pedido")
    earliest = days.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 2)
    per_customer = earliest.groupBy("customer_id").agg(
        F.min("dt_pedido").alias("first_day"),
        F.max(F.when(F.col("_n") == 2, F.col("dt_pedido"))).alias("second_day"))
    lag = F.datediff("second_day", "first_day")
    return per_customer.groupBy(F.trunc("first_day", "month").cast("date").alias("cohort")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("second_day").alias("repeat_customers"),
        (F.count("second_day") / F.count(F.lit(1))).alias("repeat_rate"),
        F.avg(lag).alias("avg_days_to_repeat"),
        F.count_if(lag <= 30).alias("repeat_within_30d"),
        F.count_if(lag <= 90).alias("repeat_within_90d"))


def revenue_rolling_7d_of(daily: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day sums over the daily table.

    The input has one row per day, so the ordered window over all days is a
    few thousand rows at most, whatever the order volume.
    """
    day = F.unix_date("dt_pedido")
    w = Window.orderBy(day).rangeBetween(-6, 0)
    return daily.select(
        "dt_pedido", "receita_total",
        F.sum(money("receita_total")).over(w).cast("double").alias("rolling_revenue"),
        F.sum("pedidos_validos").over(w).alias("rolling_orders"))


def seller_customer_state_flows_of(lines: DataFrame, dim_sellers: DataFrame,
                                   dim_customers: DataFrame) -> DataFrame:
    """Lines, distinct orders and revenue per (seller state, customer state).

    Orders must stay apart to be counted once, so lines are not reduced
    before the joins; the unknown customer, which can carry a large share of
    the lines, is salted in the customer join.
    """
    sellers = dim_sellers.select("seller_id", F.col("state").alias("seller_state"))
    customers = dim_customers.select("customer_id", F.col("state").alias("customer_state"))
    with_seller = (lines.select("order_item_id", "order_id", "seller_id", "customer_id",
                                "valor_item")
                   .join(sellers, "seller_id", "left"))
    both = salted_join(with_seller, customers, "customer_id", [UNKNOWN], ["order_item_id"])
    return both.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        money_sum("valor_item").alias("revenue"))


def installment_profile_of(stg_payments: DataFrame) -> DataFrame:
    return stg_payments.groupBy("payment_type", "installments").agg(
        F.count(F.lit(1)).alias("payments"), money_sum("payment_value").alias("amount"),
        money_avg("payment_value").alias("avg_value"))


def orphan_reference_report_of(gold: Gold) -> DataFrame:
    s = gold.silver
    checks = [
        ("order_items", "order_id", s.order_items, s.orders, "order_id"),
        ("order_items", "product_id", s.order_items, s.products, "product_id"),
        ("order_items", "seller_id", s.order_items, s.sellers, "seller_id"),
        ("payments", "order_id", s.payments, s.orders, "order_id"),
    ]
    parts = []
    for table, column, child, parent, key in checks:
        keys = parent.select(F.col(key).alias("_parent")).distinct()
        orphans = child.join(keys, child[column] == keys["_parent"], "left_anti")
        parts.append(_orphan_counts(orphans, table, column))
    repaired = s.orders.where(F.col("customer_id") == UNKNOWN)
    parts.append(_orphan_counts(repaired, "orders", "customer_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphan_counts(orphans: DataFrame, table: str, column: str) -> DataFrame:
    per_value = orphans.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                         F.count(F.lit(1)).alias("orphan_keys")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "orphan_rows",
        "orphan_keys")


def approx_daily_distinct_customers_of(fct_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per day: fixed-size sketches merged across tasks."""
    return fct_orders.groupBy("dt_pedido").agg(
        F.count_if(valid()).alias("pedidos_validos"),
        F.approx_count_distinct(F.when(valid(), F.col("customer_id")), rsd)
        .alias("clientes_unicos_aprox"))


def approx_top_sellers_of(lines: DataFrame, share: float = 0.05) -> DataFrame:
    """Sellers carrying at least ``share`` of the lines.

    Per-seller counts combine map-side, so each task ships one row per seller
    it saw; the counts are exact, which is within any stated error.  Only the
    total line count reaches the driver, to set the threshold.
    """
    # One pass over the lines: the per-seller counts (one row per seller) are
    # kept, so the threshold and the report both read them.
    per_seller = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines_estimate")).persist()
    total = per_seller.agg(F.sum("lines_estimate")).first()[0] or 0
    return (per_seller.where(F.col("lines_estimate") >= F.lit(share * total))
            .withColumn("total_lines", F.lit(total).cast("bigint")))


def freight_share_by_route_of(lines: DataFrame, dim_sellers: DataFrame,
                              dim_customers: DataFrame) -> DataFrame:
    """Freight against product value per (seller state, customer state) route.

    The unknown customer's lines are salted in the customer join.
    """
    sellers = dim_sellers.select("seller_id", F.col("state").alias("seller_state"))
    customers = dim_customers.select("customer_id", F.col("state").alias("customer_state"))
    routed = salted_join(lines.join(sellers, "seller_id", "left"), customers, "customer_id",
                         [UNKNOWN], ["order_item_id"])
    per_route = routed.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("valor_item").alias("product_value"),
        money_sum(F.coalesce(F.col("freight_value"), F.lit(0.0))).alias("freight"))
    return per_route.withColumn("freight_share", F.try_divide(
        F.col("freight"), F.when(F.col("product_value") != 0, F.col("product_value"))))


def price_realization_by_category_of(lines: DataFrame, dim_products: DataFrame) -> DataFrame:
    """What lines sold for against the catalogue base price, per category.

    ``list_revenue`` is the base price times units over lines whose product
    has a base price, and ``revenue`` is what those same lines sold for;
    ``realization`` is their ratio.  Both sums are exact decimals.
    """
    prices = dim_products.select("product_id", F.col("category").alias("_category"), "base_price")
    joined = lines.join(prices, "product_id", "left").withColumn(
        "category", F.coalesce(F.col("_category"), F.lit(UNKNOWN)))
    priced = F.col("base_price").isNotNull()
    per_category = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(priced).alias("priced_lines"),
        F.count_if(F.col("price") < F.col("base_price")).alias("below_list_lines"),
        F.count_if(F.col("price") > F.col("base_price")).alias("above_list_lines"),
        F.sum("quantity").alias("units"),
        money_sum(F.when(priced, F.col("valor_item"))).alias("revenue"),
        F.sum(money("base_price") * F.col("quantity")).cast("double").alias("list_revenue"))
    return per_category.withColumn("realization", F.try_divide(
        F.col("revenue"), F.when(F.col("list_revenue") != 0, F.col("list_revenue"))))


def order_status_funnel_of(latest_orders: DataFrame) -> DataFrame:
    """Per purchase month, dated orders by their latest known status."""
    dated = latest_orders.where(F.col("purchase_ts").isNotNull())
    month = F.trunc(F.to_date("purchase_ts"), "month").cast("date")
    per_status = dated.groupBy(month.alias("month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"))
    # One row per (month, status) here, so the per-month window holds a handful of rows.
    total = F.sum("orders").over(Window.partitionBy("month"))
    return per_status.withColumn("share", F.col("orders") / total)


# Query entry points: (spark, source folder) -> report.

def seller_daily_sales(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders, lines, units, revenue and freight per seller and purchase date."""
    return seller_daily_sales_of(_valid_lines(Gold(spark, source, as_of)))


def category_daily_sales(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lines, units and revenue per product category and purchase date."""
    g = Gold(spark, source, as_of)
    return category_daily_sales_of(_valid_lines(g), g.dim_products)


def top_products_by_category(spark: SparkSession, source: str,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ten best-selling products by revenue within each category."""
    g = Gold(spark, source, as_of)
    return top_products_by_category_of(_valid_lines(g), g.dim_products)


def top_sellers(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Twenty sellers with the highest product revenue."""
    g = Gold(spark, source, as_of)
    return top_sellers_of(_valid_lines(g), g.dim_sellers)


def customer_lifetime_summary(spark: SparkSession, source: str,
                              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Valid and cancelled orders, spend, ticket and purchase span per customer."""
    return customer_lifetime_summary_of(Gold(spark, source, as_of).fct_orders_per_order)


def state_daily_revenue(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Valid orders, customers and revenue per customer state and day."""
    g = Gold(spark, source, as_of)
    return state_daily_revenue_of(g.fct_orders_per_order, g.dim_customers)


def payment_type_daily_mix(spark: SparkSession, source: str,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Payments, amount and share of the day's amount per day and payment type."""
    g = Gold(spark, source, as_of)
    return payment_type_daily_mix_of(g.stg_payments, g.stg_orders)


def order_payment_reconciliation(spark: SparkSession, source: str,
                                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each dated order's value against what was paid, classified to the cent."""
    return order_payment_reconciliation_of(Gold(spark, source, as_of).fct_orders_per_order)


def orphan_reference_report(spark: SparkSession, source: str,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned rows whose references point to no known parent."""
    return orphan_reference_report_of(Gold(spark, source, as_of))


def monthly_revenue(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders, cancellations, customers, revenue and ticket per purchase month."""
    return monthly_revenue_of(Gold(spark, source, as_of).fct_orders_per_order)


def cohort_retention(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of each first-purchase-month cohort still buying in later months."""
    return cohort_retention_of(Gold(spark, source, as_of).fct_orders_per_order)


def revenue_rolling_7d(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily revenue with trailing seven-day revenue and valid orders."""
    return revenue_rolling_7d_of(Gold(spark, source, as_of).fct_receita_diaria_per_order)


def seller_customer_state_flows(spark: SparkSession, source: str,
                                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lines, orders and revenue between seller and customer states."""
    g = Gold(spark, source, as_of)
    return seller_customer_state_flows_of(_valid_lines(g), g.dim_sellers, g.dim_customers)


def installment_profile(spark: SparkSession, source: str) -> DataFrame:
    """Payments and amounts per payment type and number of installments."""
    return installment_profile_of(Gold(spark, source).stg_payments)


def approx_daily_distinct_customers(spark: SparkSession, source: str,
                                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Valid orders and an estimate of distinct customers per day."""
    return approx_daily_distinct_customers_of(Gold(spark, source, as_of).fct_orders)


def approx_top_sellers(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF,
                       share: float = 0.05) -> DataFrame:
    """Sellers that carry at least ``share`` of the valid order lines."""
    return approx_top_sellers_of(_valid_lines(Gold(spark, source, as_of)), share)


def freight_share_by_route(spark: SparkSession, source: str,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Freight as a share of product value on each seller-to-customer state route."""
    g = Gold(spark, source, as_of)
    return freight_share_by_route_of(_valid_lines(g), g.dim_sellers, g.dim_customers)


def order_status_funnel(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders per purchase month by latest status (later cancellations included)."""
    return order_status_funnel_of(Gold(spark, source, as_of).silver.orders_keep_last)


def price_realization_by_category(spark: SparkSession, source: str,
                                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sold price against base price per product category, over non-cancelled lines."""
    g = Gold(spark, source, as_of)
    return price_realization_by_category_of(_valid_lines(g), g.dim_products)


def repeat_purchase_lag(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How many customers of each first-purchase month came back, and how soon."""
    return repeat_purchase_lag_of(Gold(spark, source, as_of).fct_orders_per_order)


def abc_curve_of(lines: DataFrame) -> DataFrame:
    """Products by falling revenue, with the share of all revenue that they reach together and their class.

    Positions and shares are running sums over a range-partitioned table of
    products, so no task sorts the whole catalogue.
    """
    cents = F.round(F.sum(money("valor_item")), 2)
    products = written(lines.groupBy("product_id").agg(cents.alias("revenue")).select(
        "product_id", "revenue", (-F.col("revenue")).alias("falling"), F.lit(1).alias("one")), "product-revenue")
    total = products.agg(F.sum("revenue")).first()[0]
    order = ["falling", "product_id"]
    placed = running_counts(products, [], order, "one").withColumnRenamed("_through", "position").drop("_before")
    curve = running_counts(placed, [], order, "revenue")
    before = F.col("_before") * 100
    return curve.select(
        "product_id", F.col("position").cast("bigint").alias("position"), F.col("revenue").cast("double").alias("revenue"),
        F.try_divide(F.col("_through").cast("double"), F.lit(total).cast("double")).alias("cumulative_share"),
        F.when((F.col("position") == 1) | (before < F.lit(total) * 80), "A").when(before < F.lit(total) * 95, "B")
        .otherwise("C").alias("abc_class"))


def product_abc_curve(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """ABC curve of the catalogue: A products reach 80 % of all revenue together, with B products it is 95 %."""
    return abc_curve_of(_valid_lines(Gold(spark, source, as_of)))
