"""Joins on a key with a few known hot values.

A fact's foreign key can be dominated by one value: the unknown member that
key repair writes for every orphan reference is the usual case.  A shuffle
join sends all rows of one key to one task, so such a value makes a single
task as large as its share of the table.  Salting spreads the rows of the
named hot values (and of a NULL key) over many tasks: each of those fact rows
gets a salt from a hash of columns that tell its rows apart, and the few
dimension rows of the hot values are copied once per salt.  Every other key
joins as before, with salt 0, so the result is the same as a plain join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(fact: DataFrame, dim: DataFrame, key: str, hot_values: Iterable[str],
                spread_by: list[str], how: str = "left", buckets: int | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` with the rows of ``hot_values`` spread over ``buckets`` tasks.

    ``spread_by`` names fact columns that differ between the rows of one key
    (a unique id is best).  ``buckets`` defaults to the session's shuffle
    partitions, so a hot value is spread over every reducer.  The dimension
    side grows by ``buckets - 1`` rows per dimension row of a hot value.
    """
    if how not in ("left", "inner"):
        raise ValueError("salted_join supports left and inner joins")
    hot = list(hot_values)
    spark = fact.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_col = F.col(key)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(n)).cast("int")
    salted_fact = fact.withColumn(
        "_salt", F.when(key_col.isNull() | key_col.isin(hot), spread).otherwise(F.lit(0)))
    salts = F.when(key_col.isin(hot), F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.select("*", F.explode(salts).alias("_salt"))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
