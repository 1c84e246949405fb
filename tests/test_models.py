"""Models: held-out accuracy of category inference and sanity of the scored outputs."""

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from vitrine.plans import models
from vitrine.plans.silver import Silver


def test_category_from_name_holds_out_accurately(spark, sf001):
    labelled = Silver(spark, sf001).products.where(F.col("category") != "Desconhecido")
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=11)
    model = models.train_category_model(train)
    pred = models.predict_categories(model, held_out).join(
        held_out.select("product_id", "category"), "product_id")
    n = pred.count()
    assert n > 0
    assert pred.where(F.col("predicted_category") == F.col("category")).count() >= 0.9 * n


def test_category_inference_covers_unknown_products(spark, sf001):
    out = models.product_category_inference(spark, sf001)
    unknown = Silver(spark, sf001).products.where(F.col("category") == "Desconhecido").count()
    rows = out.collect()
    assert len(rows) == unknown
    assert all(r.predicted_category in ("Moveis", "Casa", "Eletronicos", "Beleza", "Moda",
                                        "Brinquedos", "Livros", "Esporte") for r in rows)
    assert all(0.0 <= r.confidence <= 1.0 for r in rows)


def test_equal_names_get_equal_predictions(spark):
    # Made-up products for the test.
    rows = [("p1", "Moveis", "Sofa Azul 1"), ("p2", "Moda", "Camisa Verde 2"),
            ("p3", "Moveis", "Sofa Rosa 3"), ("p4", "Moda", "Camisa Azul 4"),
            ("p5", "Desconhecido", "Sofa Verde 5"), ("p6", "Desconhecido", "Sofa Verde 5")]
    products = spark.createDataFrame(rows, "product_id string, category string, product_name string")
    model = models.train_category_model(products)
    got = {r.product_id: (r.predicted_category, r.confidence)
           for r in models.predict_categories(model, products.where("category = 'Desconhecido'")).collect()}
    assert got["p5"] == got["p6"] and got["p5"][0] == "Moveis"


def test_risk_scores_open_orders_only(spark, sf001):
    rows = models.cancellation_risk_model(spark, sf001).collect()
    assert rows and all(r.order_status in models.OPEN_STATUSES for r in rows)
    assert all(0.0 <= r.cancel_risk <= 1.0 for r in rows)


def test_risk_uses_the_latest_status(spark, sf001):
    latest = {r.order_id: r.order_status for r in Silver(spark, sf001).orders_keep_last.collect()}
    rows = models.cancellation_risk_model(spark, sf001).collect()
    assert all(r.order_status == latest[r.order_id] for r in rows)


def test_risk_ranks_held_out_cancellations_first(spark):
    # Made-up orders for the test: unpaid ones are mostly cancelled.
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        unpaid = rnd.random() < 0.4
        status = "Canceled" if rnd.random() < (0.9 if unpaid else 0.1) else "Delivered"
        rows.append((i, status, "none" if unpaid else "Pix", float(unpaid), float(not unpaid),
                     *(rnd.random() for _ in range(8))))
    others = ["items", "log_value", "log_freight", "installments", "weekday", "known_customer", "prior_orders",
              "prior_cancelled"]
    orders = spark.createDataFrame(rows, ["id", "order_status", "payment_type", "unpaid", "n_payments", *others])
    model = models.train_risk_model(orders.where("id < 400"))
    scored = model.transform(orders.where("id >= 400").withColumn(
        "label", (F.col("order_status") == "Canceled").cast("double")))
    assert BinaryClassificationEvaluator().evaluate(scored) > 0.8


def test_segments_and_forecast(spark, sf001):
    seg = models.customer_segments(spark, sf001).collect()
    assert seg and {r.segment for r in seg} <= set(range(4))
    fc = models.daily_revenue_forecast(spark, sf001).collect()
    assert len(fc) == 28 and all(r.forecast_revenue >= 0 for r in fc)
