"""Distributed running counts and exact order statistics.

A window ordered over a whole column runs in a single task.  Here values are
first collapsed into a histogram (value, count), which Spark pre-aggregates on
the map side, then range-partitioned; each partition's total is combined into
small per-partition offsets, and running counts are finished inside each
partition.  No task ever holds more than one range of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.config import written


def running_counts(hist: DataFrame, group_cols: list[str], order_cols: list[str],
                   count_col: str = "n", partitions: int | None = None) -> DataFrame:
    """Add ``_before`` and ``_through``: rows strictly before, and up to, each row.

    ``hist`` has one row per (group, ordered value) with its weight
    ``count_col``; order is by ``order_cols`` within ``group_cols``.  The
    range-partitioned histogram is written down so both passes see the same
    partitioning.
    """
    spark = hist.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = written(hist.repartitionByRange(parts, *group_cols, *order_cols)
                     .withColumn("_pid", F.spark_partition_id()), "ranged")
    totals = ranged.groupBy("_pid", *group_cols).agg(F.sum(count_col).alias("_part_total"))
    # At most (partitions x groups) rows: small enough to broadcast.
    prior = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group_cols,
                            F.coalesce(F.sum("_part_total").over(prior), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), ["_pid", *group_cols])
    out = out.withColumn("_through", F.col("_offset") + F.sum(count_col).over(local))
    return (out.withColumn("_before", F.col("_through") - F.col(count_col))
               .drop("_pid", "_offset"))


def exact_quantiles(long: DataFrame, group_cols: list[str], probs: list[float],
                    value_col: str = "value") -> DataFrame:
    """Quantiles with linear interpolation at position (n - 1) * p, per group.

    ``long`` holds one row per non-missing value.  Returns one row per group
    with columns ``q<index>`` in the order of ``probs``.
    """
    hist = long.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n"))
    cum = running_counts(hist, group_cols, [value_col])
    sizes = hist.groupBy(*group_cols).agg(F.sum("n").alias("_size"))
    wanted = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(float(p)).alias("_p"))
                       for i, p in enumerate(probs)])
    pos = F.col("_p") * (F.col("_size") - 1)
    # Two target ranks per group and probability: small, so broadcast to every task.
    targets = (sizes.select(*group_cols, "_size", F.inline(wanted))
               .select(*group_cols, "_i", pos.alias("_pos"),
                       F.floor(pos).cast("bigint").alias("_lo"),
                       F.ceil(pos).cast("bigint").alias("_hi")))
    hit = cum.join(F.broadcast(targets), group_cols)
    at_lo = F.max(F.when((F.col("_before") <= F.col("_lo")) & (F.col("_lo") < F.col("_through")),
                         F.col(value_col)))
    at_hi = F.max(F.when((F.col("_before") <= F.col("_hi")) & (F.col("_hi") < F.col("_through")),
                         F.col(value_col)))
    picked = (hit.where(((F.col("_before") <= F.col("_lo")) & (F.col("_lo") < F.col("_through")))
                        | ((F.col("_before") <= F.col("_hi")) & (F.col("_hi") < F.col("_through"))))
              .groupBy(*group_cols, "_i", "_pos", "_lo")
              .agg(at_lo.alias("_vlo"), at_hi.alias("_vhi")))
    q = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_pos") - F.col("_lo"))
    wide = picked.groupBy(*group_cols).pivot("_i", list(range(len(probs)))).agg(F.first(q))
    return wide.select(*group_cols, *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])


def exact_quantiles_of_many(long: DataFrame, group_cols: list[str], probs: list[float],
                            value_col: str = "value", hot: int = 1000) -> DataFrame:
    """``exact_quantiles`` for any number of groups, some of them very large.

    Groups with at least one in ``hot`` of all rows (no more than ``hot`` groups)
    are ranked in a distributed way; each of the others fits into one task by
    far and is finished by Spark's own exact percentile.  ``long`` should be
    stored, since it is read several times.
    """
    sizes = long.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_size"))
    total = long.count()
    # At most ``hot`` rows, so they are sent to every task.
    large = F.broadcast(sizes.where(F.col("_size") * hot >= total).select(
        *[F.col(c).alias(f"_hot_{c}") for c in group_cols]))
    in_large = F.lit(True)
    for c in group_cols:
        in_large = in_large & F.col(c).eqNullSafe(F.col(f"_hot_{c}"))
    few = long.join(large, in_large, "left_anti").groupBy(*group_cols).agg(
        F.percentile(value_col, [float(p) for p in probs]).alias("_q"))
    # The ranking joins on the group's columns, so a NULL in them travels inside JSON.
    named = F.to_json(F.struct(*group_cols))
    ranked = exact_quantiles(long.join(large, in_large, "left_semi").select(named.alias("_group"), value_col),
                             ["_group"], probs, value_col)
    back = F.from_json("_group", long.select(*group_cols).schema)
    return (few.select(*group_cols, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
            .unionByName(ranked.withColumn("_of", back).select(*[F.col(f"_of.{c}").alias(c) for c in group_cols],
                                                              *[f"q{i}" for i in range(len(probs))])))
