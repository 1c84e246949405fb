"""Profiles of the raw feeds: columns, statistics, missing values, duplicates, frequencies.

Each profile takes any set of feeds and returns one long DataFrame
(``table_name``, ``column_name``, ...).  Wide per-table aggregates are
unpivoted with ``stack``; per-value work is a ``groupBy`` that combines map
side, so frequent values never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from vitrine.operators.ranking import exact_quantiles, running_counts
from vitrine.schemas import FEEDS
from vitrine.sources.feeds import read_feed, read_feed_with_gains

# Columns profiled for duplicates: every key plus a few natural identifiers.
DUPLICATE_SUBSETS = [
    ("bronze_customers", "customer_id"), ("bronze_sellers", "seller_id"),
    ("bronze_products", "product_id"), ("bronze_orders", "order_id"),
    ("bronze_order_items", "order_item_id"), ("bronze_payments", "payment_id"),
    ("bronze_payments", "order_id"), ("bronze_products", "product_name"),
    ("bronze_sellers", "seller_name"),
]

# Categorical columns whose value frequencies are reported.
CATEGORICAL = [
    ("bronze_customers", "state"), ("bronze_customers", "city"),
    ("bronze_orders", "order_status"), ("bronze_payments", "payment_type"),
    ("bronze_products", "category"), ("bronze_sellers", "state"),
]


def raw_feeds(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {feed.table: read_feed(spark, source, r) for r, feed in FEEDS.items()}


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def _present(df: DataFrame, c: str) -> Column:
    """True when the value is neither NULL nor NaN."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) if _is_float(df, c) else col.isNotNull()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stack(agg_row: DataFrame, table: str, names: list[str], fields: list[str],
           out_cols: str) -> DataFrame:
    """Turn one wide row of per-column aggregates into one row per column."""
    k = len(fields)
    exprs = []
    for i, name in enumerate(names):
        exprs.append(f"'{name}'")
        exprs.extend(f"`{f}_{i}`" for f in fields)
    stacked = agg_row.selectExpr(f"stack({len(names)}, {', '.join(exprs)}) as ({out_cols})")
    return stacked.select(F.lit(table).alias("table_name"), "*") if k else stacked


def profile_columns_of(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, df in tables.items():
        names = df.columns
        aggs = [F.count(F.lit(1)).alias("rows")]
        aggs += [F.count_if(_present(df, c)).alias(f"nm_{i}") for i, c in enumerate(names)]
        row = df.agg(*aggs)
        stacked = _stack(row, table, names, ["nm"], "column_name, non_missing")
        types = df.sparkSession.createDataFrame(
            [(c, i + 1, df.schema[c].dataType.simpleString()) for i, c in enumerate(names)],
            "column_name string, position int, data_type string")
        rows = row.select("rows")
        parts.append(stacked.join(types, "column_name").join(F.broadcast(rows)
                                                            .withColumn("_t", F.lit(table)),
                                                            F.col("_t") == F.col("table_name"))
                     .select("table_name", "column_name", "position", "data_type",
                             F.col("non_missing").cast("bigint").alias("non_missing"),
                             F.col("rows").cast("bigint").alias("rows")))
    return _union(parts)


def profile_nulls_of(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, df in tables.items():
        names = df.columns
        row = df.agg(*[F.count_if(~_present(df, c)).alias(f"m_{i}") for i, c in enumerate(names)])
        parts.append(_stack(row, table, names, ["m"], "column_name, missing")
                     .withColumn("missing", F.col("missing").cast("bigint")))
    return _union(parts)


def profile_duplicates_of(tables: dict[str, DataFrame],
                          subsets: list[tuple[str, str]] = DUPLICATE_SUBSETS) -> DataFrame:
    """Rows beyond the first per value; NULL is one value like any other."""
    parts = []
    for table, column in subsets:
        if table not in tables:
            continue
        per_value = tables[table].groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_value.agg((F.sum("n") - F.count(F.lit(1))).alias("duplicates"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             F.coalesce(F.col("duplicates"), F.lit(0)).cast("bigint")
                             .alias("duplicates")))
    return _union(parts)


def _long_values(tables: dict[str, DataFrame], numeric: bool) -> DataFrame | None:
    """One row per present value: (table_name, column_name, value).

    Each table is unpivoted in a single pass (one scan per table, whatever
    the number of columns); missing values are dropped after the unpivot.
    """
    parts = []
    for table, df in tables.items():
        if numeric:
            cols = [c for c in df.columns if isinstance(df.schema[c].dataType, NumericType)]
            values = [F.when(~F.isnan(F.col(c)), F.col(c).cast("double")).alias(c)
                      if _is_float(df, c) else F.col(c).cast("double").alias(c) for c in cols]
        else:
            cols = [c for c in df.columns if isinstance(df.schema[c].dataType, StringType)]
            values = [F.col(c) for c in cols]
        if not cols:
            continue
        long = df.select(*values).unpivot([], cols, "column_name", "value")
        parts.append(long.where(F.col("value").isNotNull())
                     .select(F.lit(table).alias("table_name"), "column_name", "value"))
    return _union(parts) if parts else None


def profile_value_counts_of(tables: dict[str, DataFrame],
                            columns: list[tuple[str, str]] = CATEGORICAL) -> DataFrame:
    """Frequency and rank of each non-NULL value (most frequent first, then by value)."""
    wanted: dict[str, list[str]] = {}
    for t, c in columns:
        if t in tables:
            wanted.setdefault(t, []).append(c)
    # One unpivot per table, so a table with several profiled columns is scanned once.
    parts = [tables[t].select(*cols).unpivot([], cols, "column_name", "value")
             .where(F.col("value").isNotNull())
             .select(F.lit(t).alias("table_name"), "column_name", "value")
             for t, cols in wanted.items()]
    hist = (_union(parts).groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("n")))
    ranked = running_counts(hist.withColumn("_neg", -F.col("n")).withColumn("_one", F.lit(1)),
                            ["table_name", "column_name"], ["_neg", "value"], count_col="_one")
    return ranked.select("table_name", "column_name", "value", "n",
                         F.col("_through").cast("int").alias("rank"))


def profile_describe_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Numeric moments and exact quartiles, or text cardinality and most frequent value."""
    spark = next(iter(tables.values())).sparkSession
    keys = ["table_name", "column_name"]
    nums = _long_values(tables, numeric=True)
    num_stats = nums.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = exact_quantiles(nums, keys, [0.25, 0.5, 0.75])
    num_part = num_stats.join(quart, keys, "left").select(
        *keys, "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
        F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"))
    texts = _long_values(tables, numeric=False)
    hist = texts.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    top = F.min_by(F.struct("value", "n"), F.struct(-F.col("n"), F.col("value")))
    text_part = hist.groupBy(*keys).agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"), top.alias("_top")).select(
        *keys, F.col("count").cast("bigint").alias("count"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75",
                                                        "max")],
        F.col("unique").cast("bigint").alias("unique"), F.col("_top.value").alias("top"),
        F.col("_top.n").cast("bigint").alias("freq"))
    # Every column gets a row, even when it has no present value at all.
    all_cols = spark.createDataFrame(
        [(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    stats = num_part.unionByName(text_part)
    out = all_cols.join(stats, keys, "left")
    return out.select(*keys, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      "mean", "std", "min", "q25", "q50", "q75", "max", "unique", "top", "freq")


def approx_quantiles_of(tables: dict[str, DataFrame], relative_error: float = 0.001) -> DataFrame:
    """Exact count, min and max with quartiles from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per task and merges them, so
    memory does not grow with the data; accuracy 1/relative_error bounds the
    rank error of each returned value.
    """
    keys = ["table_name", "column_name"]
    nums = _long_values(tables, numeric=True)
    accuracy = int(round(1 / relative_error))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    found = nums.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.min("value").alias("min"), q.alias("_q"), F.max("value").alias("max"))
    # A column without any value has a row too.
    columns = nums.sparkSession.createDataFrame(
        [(table, f.name) for table, df in tables.items() for f in df.schema if isinstance(f.dataType, NumericType)],
        "table_name string, column_name string")
    return columns.join(found, keys, "left").select(
        *keys, F.coalesce("count", F.lit(0)).alias("count"), "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"), "max")


# Query entry points: (spark, source folder) -> profile of all raw feeds.

def profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Position, type, non-missing count and row count of every raw column, also of those a feed has gained."""
    return profile_columns_of({feed.table: read_feed_with_gains(spark, source, r) for r, feed in FEEDS.items()})


def profile_nulls(spark: SparkSession, source: str) -> DataFrame:
    """Missing values (NULL, or NaN in doubles) per raw column."""
    return profile_nulls_of(raw_feeds(spark, source))


def profile_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Rows beyond the first per value of each key and natural identifier."""
    return profile_duplicates_of(raw_feeds(spark, source))


def profile_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Frequencies and ranks of the raw categorical values."""
    return profile_value_counts_of(raw_feeds(spark, source))


def profile_describe(spark: SparkSession, source: str) -> DataFrame:
    """Descriptive statistics of every raw column."""
    return profile_describe_of(raw_feeds(spark, source))


def approx_profile_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate quartiles of every raw numeric column within 0.1% rank error."""
    return approx_quantiles_of(raw_feeds(spark, source))
