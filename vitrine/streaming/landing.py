"""Land API responses arriving as a stream into raw feed rows.

Within a micro-batch the best successful response per page window is kept
(highest attempt); a window is (re)landed only when that response beats the
one already landed, so a response logged twice or a window answered twice
lands its records once.  Rows are stored per extraction date and batch.  Of a
window that landed again, the rows of its last batch count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitrine.config import fresh_dir
from vitrine.schemas import API_PAGES_SCHEMA, FEEDS
from vitrine.sources.api_pages import WINDOW, records_of, usable_responses
from vitrine.sources.lake import read_if_stored
from vitrine.streaming.common import BATCH, latest_per_key, read_stream, run_until_drained, write_batch
from vitrine.streaming.upsert import stored_before


def better_than_landed(best: DataFrame, landed_path: str, batch_id: int) -> DataFrame:
    """Responses that beat the one already landed for their window (or are the first)."""
    before = stored_before(best.sparkSession, landed_path, batch_id)
    if before is None:
        return best
    prev = latest_per_key(before, WINDOW).select(
        *WINDOW, F.struct("attempt", "request_id").alias("_prev"))
    return (best.join(prev, WINDOW, "left")
            .where(F.col("_prev").isNull() | (F.struct("attempt", "request_id") > F.col("_prev")))
            .drop("_prev"))


def land_pages_stream(spark: SparkSession, stream_dir: str, work: str | None = None,
                      resource: str = "order_items", files_per_batch: int = 1) -> DataFrame:
    """Run the response stream to the end and return the landed feed rows."""
    work = work or fresh_dir(spark, "landing")
    feed_path = f"{work}/{FEEDS[resource].table}.parquet"
    landed_path = f"{work}/landed_windows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = better_than_landed(usable_responses(batch, resource), landed_path, batch_id).persist()
        try:
            (records_of(fresh, resource, keep_window=True).withColumn(BATCH, F.lit(batch_id).cast("long"))
             .write.format("parquet").mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("data_extracao", BATCH).save(feed_path))
            write_batch(fresh.select(*WINDOW, "attempt", "request_id"), landed_path, batch_id)
        finally:
            fresh.unpersist()

    run_until_drained(read_stream(spark, stream_dir, API_PAGES_SCHEMA, files_per_batch),
                      f"{work}/checkpoint", handle)
    schema = FEEDS[resource].schema
    stored = StructType([*schema, StructField("_window", LongType()), StructField(BATCH, LongType())])
    landed, windows = read_if_stored(spark, feed_path, stored), read_if_stored(spark, landed_path)
    if landed is None or windows is None:
        return spark.createDataFrame([], schema)
    current = latest_per_key(windows, ["data_extracao", "page_offset"]).select(
        "data_extracao", F.col("page_offset").alias("_window"), BATCH)
    return landed.join(current, ["data_extracao", "_window", BATCH], "left_semi").select(*schema.fieldNames())
