"""Logged API responses: pick the usable response per page window and parse it.

Each logged response is one row with its request window and the raw JSON
body.  Parsing stays in the JVM: ``from_json`` with the feed's record schema,
then ``posexplode`` so each record keeps its listing position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from vitrine.config import written
from vitrine.schemas import FEEDS

WINDOW = ["resource", "data_extracao", "page_offset", "page_limit"]


def page_schema(resource: str) -> StructType:
    """``{"total": n, "data": [records]}`` with the feed's record fields."""
    return StructType([StructField("total", LongType()),
                       StructField("data", ArrayType(FEEDS[resource].record_schema))])


def usable_responses(pages: DataFrame, resource: str | None = None,
                     run_date: str | None = None) -> DataFrame:
    """One successful response per data window (count probes excluded).

    A response logged twice is one response; when a window answered 200
    more than once, the highest attempt wins.  Filters on resource and date
    are applied before anything else, so they reach the scan.
    """
    df = pages.where((F.col("http_status") == 200) & (F.col("page_limit") > 1))
    if resource is not None:
        df = df.where(F.col("resource") == resource)
    if run_date is not None:
        df = df.where(F.col("data_extracao") == run_date)
    pick = Window.partitionBy(*WINDOW).orderBy(F.col("attempt").desc(), F.col("request_id").desc())
    return df.withColumn("_pick", F.row_number().over(pick)).where("_pick = 1").drop("_pick")


def records_of(responses: DataFrame, resource: str, keep_window: bool = False) -> DataFrame:
    """One row per record of the responses, typed as the feed declares.

    ``_seq`` is the page offset plus the record's index in ``data``; JSON
    null or a missing field gives NULL and text is kept as sent.  With
    ``keep_window`` the page offset is kept as ``_window``.
    """
    feed = FEEDS[resource]
    parsed = responses.select("data_extracao", "page_offset",
                              F.from_json("body", page_schema(resource)).alias("_page"))
    exploded = parsed.select("data_extracao", "page_offset",
                             F.posexplode(F.col("_page.data")).alias("_pos", "_rec"))
    extra = [F.col("page_offset").alias("_window")] if keep_window else []
    return exploded.select(
        *[F.col(f"_rec.{name}").alias(name) for name in feed.payload],
        "data_extracao",
        (F.col("page_offset") + F.col("_pos")).cast("bigint").alias("_seq"), *extra)


def parse_pages(pages: DataFrame, resource: str, run_date: str | None = None) -> DataFrame:
    """Typed feed rows of the usable responses of one resource."""
    return records_of(usable_responses(pages, resource, run_date), resource)


# Positions are checked in stretches of this many, so that a long listing is spread over many tasks.
STRETCH = 1 << 24


def _in_stretches(spans: DataFrame) -> DataFrame:
    """Ranges ``_from`` to ``_to`` (exclusive), cut where a stretch ends; empty ones are dropped."""
    stretches = F.sequence(F.floor(F.col("_from") / STRETCH), F.floor((F.col("_to") - 1) / STRETCH))
    return (spans.where("_from < _to").select("*", F.explode(stretches).alias("_stretch"))
            .withColumn("_from", F.greatest("_from", F.col("_stretch") * STRETCH))
            .withColumn("_to", F.least("_to", (F.col("_stretch") + 1) * STRETCH)))


def _covered(probes: DataFrame, windows: DataFrame) -> DataFrame:
    """Announced positions of each listing that a window of its resource covers; overlaps count once."""
    announced = _in_stretches(probes.select("resource", "listing_start", F.col("listing_start").alias("_from"),
                                            (F.col("listing_start") + F.col("announced")).alias("_to")))
    asked = _in_stretches(windows.select("resource", F.col("page_offset").alias("_from"),
                                         (F.col("page_offset") + F.col("page_limit")).alias("_to")))
    asked = asked.withColumnsRenamed({"_from": "_first", "_to": "_end"})
    shared = (announced.join(asked, ["resource", "_stretch"]).where("_first < _to AND _end > _from")
              .withColumns({"_from": F.greatest("_from", "_first"), "_to": F.least("_to", "_end")}))
    before = (Window.partitionBy("resource", "listing_start", "_stretch").orderBy("_from", "_to")
              .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.coalesce(F.max("_to").over(before), F.col("_from"))
    new = F.greatest(F.lit(0), F.col("_to") - F.greatest("_from", reached))
    return shared.withColumn("_new", new).groupBy("resource", "listing_start").agg(F.sum("_new").alias("_covered"))


def _until_short_page(probes: DataFrame, placed: DataFrame) -> DataFrame:
    """``probes`` that announce nothing behind a last page with fewer records than asked for."""
    end = F.when(F.col("value") < F.col("page_limit"), F.col("page_offset") + F.col("page_limit"))
    ends = placed.groupBy("resource", "listing_start").agg(F.max_by(end, "page_offset").alias("_end"))
    delivered = F.least("announced", F.col("_end") - F.col("listing_start"))
    return (probes.join(ends, ["resource", "listing_start"], "left")
            .withColumn("announced", F.when(F.col("announced").isNotNull(), delivered)).drop("_end"))


def listings(pages: DataFrame, run_date: str, resources: list[str], short_page_ends: bool = False) -> DataFrame:
    """Whether the logged responses of one extraction hold the whole of each listing.

    A count probe opens a listing, which the windows from its offset up to the
    next probe's belong to.  Windows of a resource before its first probe, and
    resources without one, are reported with ``listing_start`` NULL.  A total
    may exceed the records there are: with ``short_page_ends`` a listing whose
    last page is short announces nothing behind that page.
    """
    logged = pages.where((F.col("data_extracao") == run_date) & F.col("resource").isin(resources))
    body = F.try_parse_json(F.when(F.col("http_status") == 200, F.col("body")))
    data = F.size(F.try_variant_get(body, "$.data", "array<variant>"))
    total = F.try_variant_get(body, "$.total", "bigint")
    value = F.when(F.col("page_limit") == 1, total).otherwise(F.when(data >= 0, data))
    answers = logged.select("resource", "page_offset", "page_limit", "attempt", "request_id", value.alias("value"))
    windows = answers.groupBy("resource", "page_offset", "page_limit").agg(
        F.max(F.when(F.col("value").isNotNull(), F.struct("attempt", "request_id", "value")))["value"].alias("value"))
    windows = written(windows, "windows")
    probes = windows.where("page_limit = 1").select(
        "resource", F.col("page_offset").alias("listing_start"), F.col("value").alias("announced"))
    starts = probes.groupBy("resource").agg(F.collect_list("listing_start").alias("starts"))
    placed = windows.where("page_limit != 1").join(starts, "resource", "left").withColumn(
        "listing_start", F.array_max(F.filter("starts", lambda s: s <= F.col("page_offset"))))
    counts = placed.groupBy("resource", "listing_start").agg(
        F.count(F.lit(1)).alias("windows"), F.count_if(F.col("value").isNull()).alias("unanswered"),
        F.sum("value").alias("records"))
    if short_page_ends:
        probes = _until_short_page(probes, placed)
    covered = _covered(probes, placed)
    listed = pages.sparkSession.createDataFrame([(r,) for r in resources], "resource string")
    without = listed.join(starts, "resource", "left_anti").select("resource", F.lit(None).cast("long").alias(
        "listing_start")).unionByName(counts.where("listing_start IS NULL").select("resource", "listing_start")).distinct()
    rows = probes.unionByName(without.withColumn("announced", F.lit(None).cast("long")))
    counts, covered = (df.withColumnsRenamed({"resource": "_r", "listing_start": "_s"}) for df in (counts, covered))
    same = (F.col("resource") == F.col("_r")) & F.col("listing_start").eqNullSafe(F.col("_s"))
    found = (rows.join(counts, same, "left").drop("_r", "_s").join(covered, same, "left")
             .fillna(0, ["windows", "unanswered", "records", "_covered"])
             .withColumn("gap", F.greatest(F.lit(0), F.coalesce(F.col("announced") - F.col("_covered"), F.lit(0)))))
    return found.select("resource", "listing_start", "announced", "windows", "unanswered", "records", "gap",
                        F.expr("announced IS NOT NULL AND unanswered = 0 AND gap = 0").alias("complete"))


def extraction_fault(pages: DataFrame, resource: str, run_date: str) -> str | None:
    """What keeps the successful responses of one extraction from being complete, if anything.

    The count probes have to name a total, every body has to parse, and the
    windows have to cover every announced position up to a short last page.
    """
    unreadable = (usable_responses(pages, resource, run_date)
                  .where(F.get_json_object("body", "$.data").isNull()).count())
    if unreadable:
        return f"{unreadable} responses cannot be read"
    for listing in listings(pages, run_date, [resource], short_page_ends=True).where(
            "NOT complete").orderBy("listing_start").collect():
        if listing.announced is None:
            return "no count probe with a total"
        if listing.unanswered:
            return f"{listing.unanswered} windows were not answered"
        return f"no window covers {listing.gap} of {listing.announced} records"
    return None


def early_short_pages(pages: DataFrame, resource: str, run_date: str) -> DataFrame:
    """Listings with pages that hold fewer records than asked for though the listing goes on behind them.

    Where listings overlap, a page may also be short because another one ends in it.
    """
    total = F.get_json_object("body", "$.total").cast("bigint")
    probes = pages.where((F.col("resource") == resource) & (F.col("data_extracao") == run_date)
                         & (F.col("page_limit") == 1) & (F.col("http_status") == 200))
    bounds = probes.agg(F.collect_set("page_offset").alias("starts"),
                        F.collect_set(F.col("page_offset") + total).alias("ends"))
    first, after = F.col("page_offset"), F.col("page_offset") + F.col("page_limit")
    records = F.coalesce(F.json_array_length(F.get_json_object("body", "$.data")), F.lit(0))
    asked = usable_responses(pages, resource, run_date).select("page_offset", "page_limit", records.alias("records"))
    placed = asked.crossJoin(F.broadcast(bounds)).select(
        "page_offset", F.array_max(F.filter("starts", lambda s: s <= first)).alias("listing_start"),
        ((F.col("records") < F.col("page_limit")) & ~F.exists("ends", lambda e: (e > first) & (e <= after))).alias("short"))
    return placed.groupBy("listing_start").agg(
        F.count_if("short").alias("short"), F.max_by("short", "page_offset").cast("int").alias("last")).where("short > last")


def window_health(pages: DataFrame) -> DataFrame:
    """Fetch health per page window: attempts, failures, final status, timing.

    Only the response metadata is read (the bodies are pruned at the scan);
    duplicate log rows are dropped by request id before counting.
    """
    meta = pages.select(*WINDOW, "request_id", "attempt", "http_status", "fetched_at")
    unique = meta.dropDuplicates(["request_id"])
    return unique.groupBy(*WINDOW).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") != 200).alias("failures"),
        F.max_by("http_status", F.struct("attempt", "request_id")).alias("last_status"),
        F.max(F.col("http_status") == 200).alias("succeeded"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    ).select(*WINDOW, "attempts", "failures", "last_status", "succeeded",
             (F.col("attempts") > 1).alias("retried"), "first_fetched", "last_fetched")
