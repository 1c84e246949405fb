"""Customer identity resolution: ids that are probably the same person.

Two cleaned customers are linked when their e-mails are equal after
stripping and lower-casing, or when their cleaned (name, city) are equal
(neither NULL, the name not the unknown sentinel).  Clusters are the
connected components of these links; the cluster id is the smallest member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, UNKNOWN
from vitrine.functions import strip_text
from vitrine.operators.components import connected_components
from vitrine.plans.silver import Silver


def identity_links(customers: DataFrame) -> DataFrame:
    """(customer_id, group) memberships: one per usable e-mail and (name, city)."""
    email = F.lower(strip_text("email"))
    by_email = customers.select("customer_id", F.when(email.isNotNull(), F.concat(F.lit("e:"), email))
                                .alias("group"))
    usable_name = (F.col("customer_name").isNotNull() & F.col("city").isNotNull()
                   & (F.col("customer_name") != UNKNOWN))
    by_name = customers.select("customer_id", F.when(usable_name, F.to_json(
        F.struct("customer_name", "city"))).alias("group"))
    by_name = by_name.select("customer_id", F.concat(F.lit("n:"), "group").alias("group"))
    return by_email.unionByName(by_name)


def resolve_identities(customers: DataFrame) -> DataFrame:
    labels = connected_components(identity_links(customers), node="customer_id", group="group")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("cluster_id"), "cluster_size")


def customer_identity_resolution(spark: SparkSession, source: str,
                                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cluster id (smallest member) and cluster size for every cleaned customer."""
    return resolve_identities(Silver(spark, source, as_of).customers)
