"""What first-copy cleaning hides: status changes, change logs, customer versions,
lost updates, late arrivals, conflicting copies, and what each cleaning rule did.

Per-key histories use windows partitioned by the key after reducing each key
to one row per extraction date, so a window holds at most one row per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, UNKNOWN
from vitrine.functions import clean_title, clean_upper, in_domain_or, parse_timestamp
from vitrine.operators.cleaning import keep_one_copy
from vitrine.plans.silver import Silver
from vitrine.schemas import CATEGORIES, FEEDS, ORDER_STATUSES, PAYMENT_TYPES
from vitrine.sources.feeds import read_feed


def first_copy_per_date(df: DataFrame, key: str) -> DataFrame:
    """One row per (key, extraction date): the copy with the smallest ``_seq``."""
    keyed = df.where(F.col(key).isNotNull()).withColumn("_kd", F.struct(key, "data_extracao"))
    return keep_one_copy(keyed, "_kd", order_by=("_seq",)).drop("_kd")


def _null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def order_status_history_of(bronze_orders: DataFrame) -> DataFrame:
    daily = first_copy_per_date(bronze_orders, "order_id")
    status = in_domain_or(clean_title("order_status"), ORDER_STATUSES, UNKNOWN)
    w = Window.partitionBy("order_id").orderBy("data_extracao")
    out = daily.select("order_id", "data_extracao", status.alias("order_status"))
    out = out.withColumn("previous_status", F.lag("order_status").over(w)).withColumn(
        "sighting", F.row_number().over(w).cast("int"))
    return out.select("order_id", "data_extracao", "sighting", "order_status", "previous_status",
                      (F.col("previous_status").isNotNull()
                       & (F.col("previous_status") != F.col("order_status"))).alias("changed"))


def changed_columns(columns: list[str], prefix: str = "_prev_") -> Column:
    """Sorted names of the columns whose value differs from the ``prefix`` copy."""
    flags = [F.when(_null_safe_differs(F.col(c), F.col(prefix + c)), F.lit(c)) for c in columns]
    return F.array_sort(F.array_compact(F.array(*flags)))


def snapshot_change_log_of(bronze_orders: DataFrame) -> DataFrame:
    payload = ["customer_id", "order_status", "purchase_ts"]
    daily = first_copy_per_date(bronze_orders, "order_id")
    w = Window.partitionBy("order_id").orderBy("data_extracao")
    prev = daily.select("order_id", "data_extracao", *payload,
                        *[F.lag(c).over(w).alias("_prev_" + c) for c in payload],
                        F.row_number().over(w).alias("_n"))
    diff = changed_columns(payload)
    change = (F.when(F.col("_n") == 1, "insert").when(F.size(diff) > 0, "update")
              .otherwise("same"))
    empty = F.array().cast("array<string>")
    return prev.select("order_id", "data_extracao", change.alias("change_type"),
                       F.when(F.col("_n") == 1, empty).otherwise(diff).alias("changed_columns"))


def customer_history_scd2_of(bronze_customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    attrs = ["customer_name", "email", "city", "state"]
    daily = first_copy_per_date(bronze_customers, "customer_id").select(
        "customer_id", "data_extracao",
        F.coalesce(clean_title("customer_name"), F.lit(UNKNOWN)).alias("customer_name"),
        "email", clean_upper("city").alias("city"), clean_upper("state").alias("state"))
    w = Window.partitionBy("customer_id").orderBy("data_extracao")
    prev = daily.select("*", *[F.lag(c).over(w).alias("_prev_" + c) for c in attrs],
                        F.row_number().over(w).alias("_n"))
    starts = prev.withColumn("_start", (F.col("_n") == 1) | (F.size(changed_columns(attrs)) > 0))
    versions = starts.where("_start").select(
        "customer_id", *attrs, F.col("data_extracao").alias("valid_from"))
    wv = Window.partitionBy("customer_id").orderBy("valid_from")
    return versions.select(
        "customer_id", F.row_number().over(wv).cast("int").alias("version"), *attrs, "valid_from",
        F.lead("valid_from").over(wv).alias("valid_to"),
        F.lead("valid_from").over(wv).isNull().alias("is_current"))


def lost_update_report_of(first: DataFrame, last: DataFrame) -> DataFrame:
    a = first.select("order_id", F.col("order_status").alias("first_status"),
                     F.col("data_extracao").alias("first_date"))
    b = last.select("order_id", F.col("order_status").alias("last_status"),
                    F.col("data_extracao").alias("last_date"))
    return (a.join(b, "order_id").where(F.col("first_status") != F.col("last_status"))
            .select("order_id", "first_status", "first_date", "last_status", "last_date",
                    (F.col("last_status") == "Canceled").alias("lost_cancellation")))


def late_arrival_report_of(bronze_orders: DataFrame, stg_orders: DataFrame,
                           max_lag_days: int = 2) -> DataFrame:
    firsts = (bronze_orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.min("data_extracao").alias("_first")))
    # The initial full load is one date: a single value computed by Spark.
    initial = bronze_orders.agg(F.min("data_extracao")).first()[0]
    dated = stg_orders.where(F.col("purchase_ts").isNotNull()).select("order_id", "dt_pedido")
    joined = dated.join(firsts, "order_id").select(
        "order_id", "dt_pedido", F.to_date("_first").alias("first_extracted"))
    lag = F.datediff("first_extracted", "dt_pedido")
    return (joined.where((F.col("first_extracted") > F.to_date(F.lit(initial)))
                         & (lag > max_lag_days))
            .select("order_id", "dt_pedido", "first_extracted", lag.cast("int").alias("lag_days")))


def duplicate_conflicts_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys whose copies disagree, with the columns that differ.

    A column differs among a key's copies exactly when the smallest and the
    largest ``struct(column)`` differ (NULLs compare equal inside a struct), so
    everything but the version count is a plain min/max aggregate.
    """
    parts = []
    for resource, feed in FEEDS.items():
        table = feed.table
        if table not in tables:
            continue
        df = tables[table].where(F.col(feed.key).isNotNull())
        cols = [c for c in feed.payload if c != feed.key]
        aggs = [F.count(F.lit(1)).alias("copies"),
                F.count_distinct(F.struct(*feed.payload)).alias("versions"),
                F.min("data_extracao").alias("first_date"), F.max("data_extracao").alias("last_date")]
        aggs += [(F.min(F.struct(c)) != F.max(F.struct(c))).alias(f"_d_{c}") for c in cols]
        per_key = df.groupBy(feed.key).agg(*aggs).where(F.col("versions") >= 2)
        diff = F.array_sort(F.array_compact(F.array(
            *[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in cols])))
        parts.append(per_key.select(F.lit(table).alias("table_name"),
                                    F.col(feed.key).alias("key_value"), "copies", "versions",
                                    "first_date", "last_date", diff.alias("changed_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaning_audit_of(silver: Silver) -> DataFrame:
    """Rows and values each cleaning rule touched, per table and column."""
    as_of_ts = F.lit(silver.as_of).cast("timestamp_ntz")
    parts = []
    for resource, feed in FEEDS.items():
        raw = silver.bronze(resource)
        key = feed.key
        kept = keep_one_copy(raw.where(F.col(key).isNotNull()), key)
        rules: list[tuple[str, str, Column]] = []

        def invalid(c: str, lower_ok: bool) -> Column:
            v = F.col(c)
            bad = (v < 0) if lower_ok else (v <= 0)
            nan = F.isnan(v) if dict(feed.columns)[c].simpleString() == "double" else F.lit(False)
            return v.isNotNull() & (nan | bad)

        def future(c: str) -> Column:
            t = parse_timestamp(c, c)
            return t.isNotNull() & (t > as_of_ts)

        def domain(c: str, values: list[str]) -> Column:
            return ~clean_title(c).isin(values) | F.col(c).isNull()

        if resource == "customers":
            rules += [("created_at", "future", future("created_at")),
                      ("customer_name", "filled", F.col("customer_name").isNull())]
        if resource == "products":
            rules += [("category", "domain", domain("category", CATEGORIES)),
                      ("base_price", "invalid", invalid("base_price", False))]
        if resource == "orders":
            rules += [("order_status", "domain", domain("order_status", ORDER_STATUSES)),
                      ("purchase_ts", "future", future("purchase_ts"))]
        if resource == "order_items":
            rules += [("price", "invalid", invalid("price", False)),
                      ("freight_value", "invalid", invalid("freight_value", True)),
                      ("quantity", "invalid", invalid("quantity", False))]
        if resource == "payments":
            rules += [("payment_type", "domain", domain("payment_type", PAYMENT_TYPES)),
                      ("installments", "invalid", invalid("installments", False)),
                      ("payment_value", "invalid", invalid("payment_value", False))]
        raw_counts = raw.agg(F.count(F.lit(1)).alias("rows_in"),
                             F.count_if(F.col(key).isNull()).alias("null_key"))
        kept_counts = kept.agg(F.count(F.lit(1)).alias("rows_out"),
                               *[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
        rows = [("*", "rows_in", "rows_in"), ("*", "rows_out", "rows_out"),
                (key, "null_key", "null_key"), (key, "later_copy", "later_copy")]
        rows += [(c, rule, f"r{i}") for i, (c, rule, _) in enumerate(rules)]
        # Each side is a single row: join them on a constant label.
        both = (raw_counts.withColumn("_t", F.lit(resource))
                .join(kept_counts.withColumn("_t", F.lit(resource)), "_t")
                .withColumn("later_copy", F.col("rows_in") - F.col("null_key") - F.col("rows_out")))
        if resource == "orders":
            orphan = silver.orders.agg(F.count_if(F.col("customer_id") == UNKNOWN).alias("orphan"))
            both = both.join(orphan.withColumn("_t", F.lit(resource)), "_t")
            rows.append(("customer_id", "orphan", "orphan"))
        exprs = ", ".join(f"'{c}', '{rule}', cast(`{src}` as bigint)" for c, rule, src in rows)
        parts.append(both.selectExpr(f"stack({len(rows)}, {exprs}) as (column_name, rule, n)")
                     .select(F.lit(resource).alias("table_name"), "column_name", "rule", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Query entry points: (spark, source folder) -> report.

def order_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Each order's normalised status per extraction date, with changes marked."""
    return order_status_history_of(read_feed(spark, source, "orders"))


def snapshot_change_log(spark: SparkSession, source: str) -> DataFrame:
    """Insert, update or unchanged repeat of each order per extraction date."""
    return snapshot_change_log_of(read_feed(spark, source, "orders"))


def customer_history_scd2(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Versions of each customer's cleaned attributes with their validity dates."""
    return customer_history_scd2_of(read_feed(spark, source, "customers"), as_of)


def lost_update_report(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders whose latest extraction has another status than the kept first copy."""
    s = Silver(spark, source, as_of)
    return lost_update_report_of(s.orders, s.orders_keep_last)


def late_arrival_report(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF,
                        max_lag_days: int = 2) -> DataFrame:
    """Orders first extracted long after purchase, outside the initial load."""
    from vitrine.plans.gold import stage_orders

    s = Silver(spark, source, as_of)
    return late_arrival_report_of(s.bronze("orders"), stage_orders(s.orders), max_lag_days)


def duplicate_conflict_report(spark: SparkSession, source: str) -> DataFrame:
    """Keys whose copies across extractions disagree in content."""
    return duplicate_conflicts_of({f.table: read_feed(spark, source, r) for r, f in FEEDS.items()})


def cleaning_audit(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What each cleaning rule did, per table and column."""
    return cleaning_audit_of(Silver(spark, source, as_of))
