"""Reading raw feeds.

A source folder holds one Parquet dataset per feed, named ``bronze_<resource>.parquet``.
It may be a single file or a folder partitioned by ``data_extracao``; both are
read with the feed's declared schema, so a drifted file fails loudly instead
of being silently reinterpreted, and the partition column stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.schemas import API_PAGES_SCHEMA, FEEDS, ORDER_EVENTS_SCHEMA, Feed


class DriftedFeed(Exception):
    """A feed's files do not have the declared columns."""


def feed_path(root: str, resource: str) -> str:
    return f"{root.rstrip('/')}/{FEEDS[resource].table}.parquet"


def api_pages_path(root: str) -> str:
    return f"{root.rstrip('/')}/api_pages.parquet"


def read_feed(spark: SparkSession, root: str, resource: str) -> DataFrame:
    """All extractions of one feed, with the declared columns in declared order.

    Raises ``DriftedFeed`` when a declared column is missing or renamed.
    """
    feed: Feed = FEEDS[resource]
    found = read_feed_as_found(spark, root, resource).columns
    missing = [c for c in feed.schema.fieldNames() if c not in found]
    if missing:
        raise DriftedFeed(f"{feed_path(root, resource)} lacks {', '.join(missing)}; it has {', '.join(found)}")
    df = spark.read.schema(feed.schema).parquet(feed_path(root, resource))
    return df.select(*feed.schema.fieldNames())


def read_feed_as_found(spark: SparkSession, root: str, resource: str) -> DataFrame:
    """A feed with whatever schema its files carry (for schema checks)."""
    return spark.read.parquet(feed_path(root, resource))


def read_feed_with_gains(spark: SparkSession, root: str, resource: str) -> DataFrame:
    """A feed with all columns of its files: declared ones as declared, and any others as they are."""
    declared = {f.name: f for f in read_feed(spark, root, resource).schema}
    found = StructType([declared.get(f.name, f) for f in read_feed_as_found(spark, root, resource).schema])
    return spark.read.schema(found).parquet(feed_path(root, resource))


def read_snapshot_range(spark: SparkSession, root: str, resource: str,
                        lo: str, hi: str) -> DataFrame:
    """Rows of the extractions dated ``lo`` to ``hi`` inclusive (``yyyy-MM-dd``).

    The bounds are compared as text, which orders ISO dates correctly and lets
    the predicate reach the scan: a partitioned feed reads only the matching
    folders, and a file feed skips row groups by their statistics.
    """
    lo_s, hi_s = _iso(lo), _iso(hi)
    return read_feed(spark, root, resource).where(
        (F.col("data_extracao") >= F.lit(lo_s)) & (F.col("data_extracao") <= F.lit(hi_s)))


def read_api_pages(spark: SparkSession, root: str) -> DataFrame:
    df = spark.read.schema(API_PAGES_SCHEMA).parquet(api_pages_path(root))
    return df.select(*API_PAGES_SCHEMA.fieldNames())


def read_order_events(spark: SparkSession, root: str) -> DataFrame:
    """The order system's log of status changes, in all its exports."""
    df = spark.read.schema(ORDER_EVENTS_SCHEMA).parquet(f"{root.rstrip('/')}/bronze_order_events.parquet")
    return df.select(*ORDER_EVENTS_SCHEMA.fieldNames())


def _iso(day: str) -> str:
    """Normalise a date given as text to ``yyyy-MM-dd`` (raises on a bad date)."""
    import datetime as _dt

    return _dt.date.fromisoformat(str(day)[:10]).isoformat()
