"""Running contract-failure counts over raw orders arriving as a stream.

Per order id, a stateful streaming aggregation keeps the number of rows seen
and how many of them failed each row check; Spark checkpoints that state.
Each micro-batch emits the keys it changed, stored by batch id, and the
report sums the latest value of every key.  Repeated ids across micro-batches
count all their copies, as in the batch report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, fresh_dir
from vitrine.plans.contracts import cast_orders, orders_contract
from vitrine.schemas import ORDERS
from vitrine.streaming.common import latest_per_key, read_stream, run_until_drained, write_batch


def monitor_orders(spark: SparkSession, stream_dir: str, work: str | None = None,
                   as_of: str = DEFAULT_AS_OF, files_per_batch: int = 1) -> DataFrame:
    work = work or fresh_dir(spark, "monitor")
    checks = orders_contract(as_of).checks
    raw = cast_orders(read_stream(spark, stream_dir, ORDERS.schema, files_per_batch))
    per_key = raw.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(c.fails).alias(f"f{i}") for i, c in enumerate(checks)])
    run_until_drained(per_key, f"{work}/checkpoint",
                      lambda df, batch_id: write_batch(df, f"{work}/key_counts", batch_id),
                      output_mode="update")
    stored = spark.read.parquet(f"{work}/key_counts")
    current = latest_per_key(stored, ["order_id"])
    totals = current.agg(
        *[F.sum(f"f{i}").alias(f"f{i}") for i in range(len(checks))],
        F.sum(F.when(F.col("order_id").isNotNull() & (F.col("n") > 1), F.col("n"))).alias("u"))
    pairs = [f"'{c.column}', '{c.check}', cast(f{i} as bigint)" for i, c in enumerate(checks)]
    pairs.append("'order_id', 'unique', cast(coalesce(u, 0) as bigint)")
    report = totals.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)}) "
                               "as (column_name, check_name, failures)")
    return report.where(F.col("failures") > 0)
