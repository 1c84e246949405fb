"""Generic cleaning steps: key filtering, first-copy deduplication, key repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.config import UNKNOWN

ORDERING = ("data_extracao", "_seq")


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL; an empty string is a key like any other."""
    return df.where(F.col(key).isNotNull())


def keep_one_copy(df: DataFrame, key: str, order_by: tuple[str, ...] = ORDERING,
                  keep: str = "first") -> DataFrame:
    """One row per key: the copy that sorts first (or last) by ``order_by``.

    Planned as ``row_number() = 1``, which Spark turns into a per-task group
    limit before the shuffle, so a key with millions of copies sends at most
    one row per map task across the network.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    orders = [F.col(c).asc() if keep == "first" else F.col(c).desc() for c in order_by]
    w = Window.partitionBy(key).orderBy(*orders)
    return (df.withColumn("_copy", F.row_number().over(w))
              .where(F.col("_copy") == 1)
              .drop("_copy"))


def repair_orphan_keys(child: DataFrame, column: str, parent_keys: DataFrame,
                       parent_column: str | None = None, sentinel: str = UNKNOWN) -> DataFrame:
    """Replace a foreign key that no parent row has (or NULL) by ``sentinel``.

    A left join against the distinct parent keys: row count and order of
    columns are unchanged.  Rows without a parent by definition (NULL or already
    the sentinel), which a shuffle would send to a single task, join on a hash
    of the row that no id equals.  The parent keys stay plain and distinct, so
    Spark drops the whole join where the repaired column is not used.
    """
    parent_column = parent_column or column
    keys = parent_keys.select(F.col(parent_column).alias("_parent")).distinct()
    cols = child.columns
    spread = F.concat(F.lit("\0"), F.xxhash64(*cols).cast("string"))
    join_key = F.when(F.col(column) != sentinel, F.col(column)).otherwise(spread)
    joined = child.withColumn("_child", join_key).join(keys, F.col("_child") == F.col("_parent"), "left")
    return joined.select(*[
        F.coalesce("_parent", F.lit(sentinel)).alias(column) if c == column else F.col(c) for c in cols
    ])


def not_null_all(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
