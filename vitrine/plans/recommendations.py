"""Products to recommend to each customer, learned from everybody's purchases.

Customers fall into taste groups: clusters of the factors that alternating least
squares finds in who bought what.  Each group ranks all products once, by how
popular they are overall times how much more (or less) the group buys them than
expected.  A customer's ten are the first ten of the group's ranking that they
don't have yet, so no customer is scored against every product: someone with b
products needs the first b + 10 places at most.

A group could look fond of a product only because its members were put together
for buying it.  So the groups are learned from one half of the purchases and
their preferences counted in the other half.  How far such counts can be trusted
is measured too (``trust``): where groups differ no more than by chance, all of
them rank by popularity.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, UNKNOWN, written
from vitrine.operators.ranking import running_counts
from vitrine.plans.gold import Gold
from vitrine.schemas import CANCELED

PER_CUSTOMER = 10
SEED = 11


def purchases_of(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each (customer_id, product_id) once: non-cancelled lines of known customers and products."""
    valid = (F.col("order_status") != CANCELED) & (F.col("customer_id") != UNKNOWN)
    return (lines.where(valid).select("customer_id", "product_id").distinct()
            .join(products.select("product_id"), "product_id", "left_semi").select("customer_id", "product_id"))


def numbered(ids: DataFrame, name: str) -> DataFrame:
    """The distinct ids with numbers from 0 without gaps, which the factorisation needs."""
    ranked = running_counts(ids.distinct().withColumn("n", F.lit(1)), [], ids.columns)
    return ranked.select(*ids.columns, F.col("_before").cast("int").alias(name))


def taste_groups(purchases: DataFrame, groups: int, rank: int) -> DataFrame:
    """(customer_id, taste): clusters of customers by the direction of their factors."""
    customers = written(numbered(purchases.select("customer_id"), "user"), "customers")
    products = written(numbered(purchases.select("product_id"), "item"), "products")
    if customers.isEmpty():
        return customers.select("customer_id", F.col("user").alias("taste"))
    rated = written(purchases.join(customers, "customer_id").join(products, "product_id")
                    .select("user", "item", F.lit(1.0).alias("bought")), "rated")
    model = ALS(userCol="user", itemCol="item", ratingCol="bought", rank=rank, maxIter=8, regParam=0.05,
                implicitPrefs=True, alpha=20.0, seed=SEED).fit(rated)
    factors = model.userFactors.select(F.col("id").alias("user"), array_to_vector("features").alias("raw"))
    factors = written(Normalizer(inputCol="raw", outputCol="features").transform(factors), "factors")
    placed = KMeans(k=groups, seed=SEED, maxIter=15).fit(factors).transform(factors)
    return customers.join(placed.select("user", F.col("prediction").alias("taste")), "user").select(
        "customer_id", "taste")


def ranked_products(purchases: DataFrame, counted: DataFrame, products: DataFrame, groups: int,
                    places: int) -> DataFrame:
    """(taste, place, product_id, score): the first ``places`` products of every group's ranking.

    ``counted`` (taste, product_id) are the purchases that preferences are
    counted in.  Group ``groups`` holds customers without factors.
    """
    buyers = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    bought = counted.groupBy("taste", "product_id").agg(F.count(F.lit(1)).alias("seen"))
    sizes = dict(counted.groupBy("taste").count().collect())
    total = sum(sizes.values())
    share = F.col("seen_by_all") / max(total, 1)
    size = F.get(F.array(*[F.lit(float(sizes.get(g, 0))) for g in range(groups + 1)]), F.col("taste"))
    cells = written(
        products.select("product_id").join(buyers, "product_id", "left")
        .join(bought.groupBy("product_id").agg(F.sum("seen").alias("seen_by_all")), "product_id", "left")
        .fillna(0, ["buyers", "seen_by_all"])
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(groups))).alias("taste"))
        .join(bought, ["taste", "product_id"], "left").fillna(0, ["seen"])
        .select("taste", "product_id", "buyers", "seen", (share * size).alias("expected")), "preferences")
    # The counts vary by chance as much as expected, and beyond that by how far the groups' tastes differ.
    spread = cells.agg(F.sum(F.col("expected") ** 2).alias("expected"),
                       F.sum((F.col("seen") - F.col("expected")) ** 2 - F.col("expected")).alias("beyond")).first()
    trust = spread["expected"] / spread["beyond"] if (spread["beyond"] or 0) > 0 else None
    fondness = F.lit(1.0) if trust is None else (F.col("seen") + trust) / (F.col("expected") + trust)
    scored = cells.select("taste", "product_id", ((F.col("buyers") + 0.5) * fondness).alias("score"))
    order = Window.partitionBy("taste").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)


def recommend(purchases: DataFrame, products: DataFrame, groups: int = 24, rank: int = 12) -> DataFrame:
    """(customer_id, rank, product_id, score): ten products per customer of ``purchases`` that they don't have.

    ``purchases`` has each (customer_id, product_id) once.  There are fewer
    than ten only if fewer of ``products`` are left.  Equal scores rank by
    product_id.
    """
    purchases = written(purchases, "purchases")
    half = F.pmod(F.xxhash64("customer_id", "product_id"), F.lit(2))
    tastes = taste_groups(purchases.where(half == 0), groups, rank)
    customers = written(purchases.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("bought"))
                        .join(tastes, "customer_id", "left")
                        .select("customer_id", "bought", F.coalesce("taste", F.lit(groups)).alias("taste")), "tastes")
    counted = purchases.where(half == 1).join(customers, "customer_id").select("taste", "product_id")
    most = customers.agg(F.max("bought")).first()[0] or 0
    places = written(ranked_products(purchases, counted, products, groups, most + PER_CUSTOMER), "places")
    # Places of a group's ranking are short numbers: a customer's own are left out of one list instead of
    # joining a row for every place with the purchases.
    owned = (purchases.join(customers, "customer_id").join(places, ["taste", "product_id"])
             .where(F.col("place") <= F.col("bought") + PER_CUSTOMER)
             .groupBy("customer_id").agg(F.collect_list("place").alias("owned")))
    none = F.array().cast("array<int>")
    free = F.array_except(F.sequence(F.lit(1), F.col("bought") + PER_CUSTOMER), F.coalesce("owned", none))
    wanted = customers.join(owned, "customer_id", "left").select("customer_id", "taste", free.alias("free"))
    # A ranking that ends early leaves the last ranks empty.
    chosen = wanted.select("customer_id", "taste", F.posexplode(F.slice("free", 1, PER_CUSTOMER)).alias("before", "place"))
    return chosen.join(places, ["taste", "place"]).select(
        "customer_id", (F.col("before") + 1).alias("rank"), "product_id", "score")


def product_recommendations(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ten products for every known customer with a purchase, the most promising first."""
    gold = Gold(spark, source, as_of)
    return recommend(purchases_of(gold.fct_order_items, gold.dim_products), gold.dim_products)
