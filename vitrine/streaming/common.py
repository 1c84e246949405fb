"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "_batch"

# State on disk, without reserving megabytes for each partition of it in advance.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, so it may outgrow the executors' memory."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_stream(spark: SparkSession, folder: str, schema: StructType,
                files_per_trigger: int = 1) -> DataFrame:
    """Parquet files arriving anywhere below ``folder`` as a stream, a few per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true").parquet(folder))


def write_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: list[str] | None = None) -> None:
    """Store one micro-batch under ``_batch=<id>``, replacing that batch if replayed."""
    out = df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    (out.write.format("parquet").mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH, *(extra_partitions or [])).save(path))


def run_until_drained(stream: DataFrame, checkpoint: str,
                      handle: Callable[[DataFrame, int], None] | None = None,
                      output_mode: str = "append") -> None:
    """Process everything available in as many micro-batches as the source allows."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if handle is not None:
        writer = writer.foreachBatch(handle)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the highest batch per key (the current value of an updated key)."""
    from vitrine.operators.cleaning import keep_one_copy

    keyed = stored.withColumn("_key", F.struct(*keys))
    return keep_one_copy(keyed, "_key", order_by=(BATCH,), keep="last").drop("_key")
