"""Models trained with Spark ML on the cleaned tables and facts.

* product category from product name (for products whose category is unknown);
* cancellation risk of open orders;
* recency / frequency / spend segments of customers;
* a daily revenue forecast for the coming weeks.

Features are built with DataFrame expressions and Spark ML transformers, and
training runs distributed; only fitted coefficients live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, UNKNOWN
from vitrine.functions import money_sum
from vitrine.plans.gold import Gold
from vitrine.plans.silver import Silver
from vitrine.schemas import CANCELED

# --- product category from name ---------------------------------------------------


def name_text(name):
    """The name plus a marker token for its first word, which names the product type."""
    first = F.lower(F.regexp_extract(F.coalesce(name, F.lit("")), r"^[^\p{L}]*(\p{L}+)", 1))
    return F.concat_ws(" ", F.coalesce(name, F.lit("")), F.concat(F.lit("first_"), first))


def category_pipeline() -> Pipeline:
    """Words of the name (letters only, lower-cased) -> hashed counts -> naive Bayes."""
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="name_text", outputCol="words", pattern=r"[^\p{L}_]+",
                       toLowercase=True, minTokenLength=2),
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 16),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                   smoothing=0.5),
    ])


def train_category_model(products: DataFrame) -> PipelineModel:
    labelled = products.where((F.col("category") != UNKNOWN) & F.col("product_name").isNotNull())
    return category_pipeline().fit(labelled.withColumn("name_text", name_text(F.col("product_name"))))


def predict_categories(model: PipelineModel, products: DataFrame) -> DataFrame:
    """Predicted category and its probability; equal names get equal predictions."""
    labels = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    scored = to_name.transform(model.transform(
        products.withColumn("name_text", name_text(F.col("product_name"))).drop("category")))
    return scored.select("product_id", "predicted_category",
                         F.array_max(vector_to_array("probability")).alias("confidence"))


def product_category_inference(spark: SparkSession, source: str) -> DataFrame:
    """Proposed category for each cleaned product whose category is unknown."""
    products = Silver(spark, source).products.select(
        "product_id", "product_name", "category").persist()
    model = train_category_model(products)
    return predict_categories(model, products.where(F.col("category") == UNKNOWN))


# --- cancellation risk of open orders ---------------------------------------------

OPEN_STATUSES = ["Created", "Approved", "Invoiced"]
CLOSED_STATUSES = ["Delivered", "Canceled"]


def order_features(gold: Gold) -> DataFrame:
    """Per dated order: latest status, basket, payment and the customer's earlier history."""
    # The first copy of an order misses what became of it, so the status is that of the last copy.
    latest = gold.silver.orders_keep_last.select("order_id", "order_status")
    orders = gold.fct_orders_per_order.drop("order_status").join(latest, "order_id")
    pays = gold.stg_payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_payments"))
    history = Window.partitionBy("customer_id").orderBy("purchase_ts", "order_id").rowsBetween(
        Window.unboundedPreceding, -1)
    known = F.col("customer_id") != UNKNOWN
    base = orders.join(pays, "order_id", "left").select(
        "order_id", "customer_id", "order_status", "purchase_ts",
        F.col("qtd_itens").cast("double").alias("items"),
        F.log1p(F.col("valor_pedido")).alias("log_value"),
        F.log1p(F.coalesce("valor_frete", F.lit(0.0))).alias("log_freight"),
        F.coalesce("n_payments", F.lit(0)).cast("double").alias("n_payments"),
        F.coalesce("installments", F.lit(0)).cast("double").alias("installments"),
        F.coalesce("payment_type", F.lit("none")).alias("payment_type"),
        (F.col("payment_value").isNull()).cast("double").alias("unpaid"),
        F.dayofweek("purchase_ts").cast("double").alias("weekday"),
        known.cast("double").alias("known_customer"))
    # The history window runs over known customers only: the unknown member may
    # hold a large share of all orders and would otherwise be sorted in one task.
    with_history = base.where(known).select(
        "*",
        F.count(F.lit(1)).over(history).cast("double").alias("prior_orders"),
        F.coalesce(F.sum((F.col("order_status") == CANCELED).cast("int")).over(history),
                   F.lit(0)).cast("double").alias("prior_cancelled"))
    without = base.where(~known).select("*", F.lit(0.0).alias("prior_orders"),
                                        F.lit(0.0).alias("prior_cancelled"))
    return with_history.unionByName(without)


def risk_pipeline() -> Pipeline:
    numeric = ["items", "log_value", "log_freight", "n_payments", "installments", "unpaid",
               "weekday", "known_customer", "prior_orders", "prior_cancelled"]
    return Pipeline(stages=[
        StringIndexer(inputCol="payment_type", outputCol="payment_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["payment_idx"], outputCols=["payment_vec"]),
        VectorAssembler(inputCols=numeric + ["payment_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train_risk_model(features: DataFrame) -> PipelineModel:
    """Learn from delivered and cancelled orders; open ones are left out."""
    closed = features.where(F.col("order_status").isin(CLOSED_STATUSES))
    return risk_pipeline().fit(closed.withColumn("label", (F.col("order_status") == CANCELED).cast("double")))


def cancellation_risk_model(spark: SparkSession, source: str,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Chance that each open order ends cancelled, learned from closed orders."""
    # Each pipeline stage and every optimiser iteration re-reads the training
    # rows, so the features are computed once and kept for the fit.
    features = order_features(Gold(spark, source, as_of)).persist()
    model = train_risk_model(features)
    open_orders = features.where(F.col("order_status").isin(OPEN_STATUSES))
    scored = model.transform(open_orders)
    return scored.select("order_id", "customer_id", "order_status",
                         vector_to_array("probability")[1].alias("cancel_risk"))


# --- customer segments ------------------------------------------------------------


def rfm(orders: DataFrame, as_of: str) -> DataFrame:
    valid = orders.where((F.col("order_status") != CANCELED) & (F.col("customer_id") != UNKNOWN))
    return valid.groupBy("customer_id").agg(
        F.datediff(F.to_date(F.lit(as_of)), F.max("dt_pedido")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum("valor_pedido").alias("monetary"))


def customer_segments(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF,
                      k: int = 4) -> DataFrame:
    """K-means clusters of customers on scaled recency, frequency and log spend."""
    table = rfm(Gold(spark, source, as_of).fct_orders_per_order, as_of)
    prepared = table.select("*", F.col("recency_days").cast("double").alias("r"),
                            F.log1p(F.col("frequency").cast("double")).alias("f"),
                            F.log1p(F.col("monetary")).alias("m")).persist()
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=42),
    ]).fit(prepared)
    return model.transform(prepared).select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.col("segment").cast("int").alias("segment"))


# --- daily revenue forecast -------------------------------------------------------


def forecast_features(df: DataFrame) -> DataFrame:
    day = F.unix_date("dt_pedido").cast("double")
    return df.select("*", day.alias("t"), F.dayofweek("dt_pedido").cast("string").alias("dow"))


def daily_revenue_forecast(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF,
                           horizon: int = 28) -> DataFrame:
    """Revenue per day for the ``horizon`` days after the last day of history.

    A linear trend plus day-of-week effects fitted on the daily revenue table
    (one row per day, so the model input stays small at any order volume).
    """
    daily = Gold(spark, source, as_of).fct_receita_diaria_per_order.select(
        "dt_pedido", F.coalesce("receita_total", F.lit(0.0)).alias("revenue"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="dow", outputCol="dow_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["dow_idx"], outputCols=["dow_vec"]),
        VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.1),
    ])
    model = pipeline.fit(forecast_features(daily).persist())
    last = daily.agg(F.max("dt_pedido").alias("last"))
    future = last.select(F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon)))
                         .alias("dt_pedido"))
    predicted = model.transform(forecast_features(future))
    return predicted.select("dt_pedido", F.greatest(F.col("prediction"), F.lit(0.0))
                            .alias("forecast_revenue"))
