"""Raw ("bronze") layer: landing logged extractions and reporting on the feeds.

Landing turns the responses of one extraction date into rows of the six
feeds and replaces only that date's partition of each feed in the lake, so
earlier extractions are untouched and a rerun of the same date is
idempotent.  A resource with a window that never answered 200, a gap between
its windows, an unreadable response or no response at all fails and writes
nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, DEFAULT_RUN_DATE
from vitrine.schemas import FEEDS
from vitrine.sources.api_pages import extraction_fault, listings, parse_pages, window_health
from vitrine.sources.feeds import read_api_pages, read_feed, read_snapshot_range
from vitrine.sources.lake import ensure_database, read_if_stored, read_table, register_table, write_partitioned


class IncompleteExtraction(Exception):
    """The logged responses do not hold the whole extraction of a resource."""


def bronze_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/bronze"


def _progress_path(lake: str) -> str:
    return f"{lake.rstrip('/')}/_progress/bronze"


def failed_windows(pages: DataFrame, resource: str, run_date: str) -> DataFrame:
    return (window_health(pages.where((F.col("resource") == resource)
                                      & (F.col("data_extracao") == run_date)))
            .where(~F.col("succeeded")))


def landed_resources(spark: SparkSession, lake: str, run_date: str) -> set[str]:
    """Resources whose landing for ``run_date`` completed (from the progress log)."""
    done = read_if_stored(spark, _progress_path(lake), "landed boolean, resource string, data_extracao string")
    if done is None:
        return set()
    rows = done.where(F.col("data_extracao") == run_date).select("resource").distinct().collect()
    return {r.resource for r in rows}


def land_resource(spark: SparkSession, pages: DataFrame, lake: str, resource: str,
                  run_date: str, database: str | None = "bronze") -> None:
    """Replace the ``run_date`` partition of one feed with that date's records."""
    bad = failed_windows(pages, resource, run_date).limit(1).collect()
    if bad:
        w = bad[0]
        raise IncompleteExtraction(
            f"{resource} {run_date}: window offset {w.page_offset} limit {w.page_limit} never "
            f"answered 200 (last status {w.last_status}); nothing written")
    fault = extraction_fault(pages, resource, run_date)
    if fault:
        raise IncompleteExtraction(f"{resource} {run_date}: {fault}; nothing written")
    feed = FEEDS[resource]
    rows = parse_pages(pages, resource, run_date)
    path = f"{bronze_root(lake)}/{feed.table}.parquet"
    write_partitioned(rows, path, ["data_extracao"], replace="partitions")
    if database:
        register_table(spark, database, feed.table, path, feed.schema, ["data_extracao"])
    # Each resource records its own marker folder, so concurrent landings never
    # write into the same output path.
    marker = spark.createDataFrame([(True,)], "landed boolean")
    marker.write.mode("overwrite").parquet(
        f"{_progress_path(lake)}/resource={resource}/data_extracao={run_date}")


def land_bronze(spark: SparkSession, api_source: str, lake: str,
                run_date: str = DEFAULT_RUN_DATE, resources: list[str] | None = None,
                resume: bool = False, parallelism: int = 6) -> list[str]:
    """Land the extraction of ``run_date`` for each resource, in dependency order.

    With ``resume=True`` resources already recorded as landed for that date
    are skipped; redoing one is harmless because only its date is replaced.
    Up to ``parallelism`` resources land at once.  Returns the resources
    landed by this call.
    """
    pages = read_api_pages(spark, api_source)
    todo = [r for r in (resources or list(FEEDS)) if r in FEEDS]
    done = landed_resources(spark, lake, run_date) if resume else set()
    pending = [r for r in todo if r not in done]
    ensure_database(spark, "bronze", bronze_root(lake))
    # Resources are independent, so their Spark jobs are submitted side by side;
    # a failing resource writes nothing and is reported after the others finish.
    failures: list[Exception] = []
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(pending) or 1))) as pool:
        futures = {pool.submit(land_resource, spark, pages, lake, r, run_date): r for r in pending}
        for future in futures:
            try:
                future.result()
            except Exception as err:
                failures.append(err)
    if failures:
        raise failures[0]
    return pending


def landing_summary(spark: SparkSession, lake: str, run_date: str) -> DataFrame:
    """Per resource: rows of ``run_date`` and rows kept from other dates."""
    parts = []
    for resource in FEEDS:
        df = read_feed(spark, bronze_root(lake), resource)
        parts.append(df.agg(
            F.count_if(F.col("data_extracao") == run_date).alias("landed"),
            F.count_if(F.col("data_extracao") != run_date).alias("kept"))
            .select(F.lit(resource).alias("resource"), F.lit(run_date).alias("data_extracao"),
                    "landed", "kept"))
    return _union(parts)


def partition_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Rows per feed and extraction date in the lake."""
    return _union([read_feed(spark, bronze_root(lake), r).groupBy("data_extracao")
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(r).alias("resource"), "data_extracao", "rows")
                   for r in FEEDS])


def build_bronze(spark: SparkSession, api_source: str, lake: str,
                 run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Land all six resources of ``run_date`` and summarise the feeds."""
    land_bronze(spark, api_source, lake, run_date)
    return landing_summary(spark, lake, run_date)


def resume_bronze(spark: SparkSession, api_source: str, lake: str,
                  run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Finish an interrupted landing: land what the progress log lacks."""
    land_bronze(spark, api_source, lake, run_date, resume=True)
    return partition_counts(spark, lake)


def daily_batch(spark: SparkSession, api_source: str, lake: str,
                run_date: str = DEFAULT_RUN_DATE, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Land the day's extraction, then rebuild the cleaned tables from the lake.

    ``run_date`` and ``as_of`` are fixed once for the whole run.  Silver stops
    at the first table that fails validation (raising); tables written
    before it stay written.
    """
    from vitrine.plans.layers import build_silver

    land_bronze(spark, api_source, lake, run_date)
    silver = build_silver(spark, bronze_root(lake), lake, as_of)
    order = {r: i for i, r in enumerate(FEEDS)}
    landed = landing_summary(spark, lake, run_date).select(
        F.lit("bronze").alias("stage"), F.col("resource").alias("table_name"),
        F.col("landed").alias("rows"))
    cleaned = silver.select(F.lit("silver").alias("stage"), "table_name",
                            F.col("rows_out").alias("rows"))
    out = landed.unionByName(cleaned)
    rank = F.create_map(*[x for r, i in order.items() for x in (F.lit(r), F.lit(i))])
    return out.orderBy(F.col("stage"), rank[F.col("table_name")])


# --- reports over the raw feeds ------------------------------------------------

def parse_api_pages(spark: SparkSession, source: str, resource: str = "order_items") -> DataFrame:
    """Typed rows of one resource from the logged responses of every extraction."""
    return parse_pages(read_api_pages(spark, source), resource)


def failed_page_report(spark: SparkSession, source: str) -> DataFrame:
    """Attempts, failures, final status and timing of every logged page window."""
    return window_health(read_api_pages(spark, source))


def landing_completeness_report(spark: SparkSession, source: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Per resource and listing of a logged extraction: what is missing before it can be landed."""
    return listings(read_api_pages(spark, source), run_date, list(FEEDS))


def snapshot_range_scan(spark: SparkSession, source: str, lo: str = "2026-01-02",
                        hi: str = "2026-01-04", resource: str = "orders") -> DataFrame:
    """Raw rows of the extractions dated ``lo`` to ``hi`` inclusive."""
    return read_snapshot_range(spark, source, resource, lo, hi)


def snapshot_volume_report(spark: SparkSession, source: str) -> DataFrame:
    """Per feed and date: rows, NULL keys, keys, new and re-extracted keys, exact copies."""
    parts = []
    for resource, feed in FEEDS.items():
        df = read_feed(spark, source, resource)
        key = F.col(feed.key)
        per_date = df.groupBy("data_extracao").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(key.isNull()).alias("null_keys"))
        # First date each key was seen: one row per (key, date), then the minimum.
        key_dates = df.where(key.isNotNull()).select(feed.key, "data_extracao").distinct()
        first_seen = Window.partitionBy(feed.key)
        keyed = key_dates.withColumn("_first", F.min("data_extracao").over(first_seen))
        keys = keyed.groupBy("data_extracao").agg(
            F.count(F.lit(1)).alias("keys"),
            F.count_if(F.col("_first") == F.col("data_extracao")).alias("new_keys"))
        distinct_rows = df.distinct().groupBy("data_extracao").agg(
            F.count(F.lit(1)).alias("_distinct"))
        parts.append(per_date.join(keys, "data_extracao", "left").join(
            distinct_rows, "data_extracao", "left").select(
            F.lit(feed.table).alias("table_name"), "data_extracao", "rows", "null_keys",
            F.coalesce("keys", F.lit(0)).alias("keys"),
            F.coalesce("new_keys", F.lit(0)).alias("new_keys"),
            (F.coalesce("keys", F.lit(0)) - F.coalesce("new_keys", F.lit(0))).alias("seen_before"),
            (F.col("rows") - F.col("_distinct")).alias("exact_copies")))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_landed(spark: SparkSession, lake: str, resource: str) -> DataFrame:
    feed = FEEDS[resource]
    return read_table(spark, f"{bronze_root(lake)}/{feed.table}.parquet", feed.schema)
