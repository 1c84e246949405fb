"""Read an offset/limit HTTP resource as a Spark table.

The driver sends one count probe (``limit=1``) to learn ``total`` and plans
the page offsets ``0, page_size, ...`` into at most ``max_partitions`` input
partitions, which bounds how many requests run at once.  Executors fetch
their pages: each request gets a timeout and up to five attempts, retried
with exponential backoff on 429/500/502/503/504, on transport errors and on
bodies that are not JSON; any other status fails at once.  A short page that
is not the last one fails the read instead of silently losing rows.  Rows
carry the extraction date and ``_seq`` = page offset + index in the page.

A recorded response log (one row per response, with window and attempt) is
read by Spark itself, so it may be larger than any one machine's memory.  It
gives the same rows, and is held to the same rule of whole pages.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from vitrine.schemas import FEEDS
from vitrine.sources.api_pages import early_short_pages, extraction_fault, parse_pages
from vitrine.sources.feeds import read_api_pages

RETRY_STATUSES = {429, 500, 502, 503, 504}
MAX_ATTEMPTS = 5
BACKOFF_CAP = 30.0


class FetchError(Exception):
    """A page could not be fetched; ``retry`` says whether another attempt may help."""

    def __init__(self, message: str, retry: bool):
        super().__init__(message)
        self.retry = retry


@dataclass
class PageRange(InputPartition):
    """The page offsets one task fetches, and the offset of the resource's last page."""

    offsets: list[int]
    last_offset: int


class HttpTransport:
    def __init__(self, base_url: str, timeout: float = 10.0):
        self.base_url, self.timeout = base_url.rstrip("/"), timeout

    def get(self, resource: str, offset: int, limit: int) -> tuple[int, str | None]:
        url = f"{self.base_url}/{resource}?offset={offset}&limit={limit}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, None
        except (urllib.error.URLError, TimeoutError, ConnectionError) as err:
            raise FetchError(f"transport error on {url}: {err}", retry=True) from err


def fetch_page(transport, resource: str, offset: int, limit: int,
               backoff: float = 1.0, sleep=time.sleep) -> dict:
    """One page as parsed JSON, with retries and exponential backoff."""
    last: Exception | None = None
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            status, body = transport.get(resource, offset, limit)
            if status == 200:
                try:
                    return json.loads(body)
                except (TypeError, ValueError) as err:
                    raise FetchError(f"{resource}@{offset}: body is not JSON", retry=True) from err
            raise FetchError(f"{resource}@{offset}: HTTP {status}", retry=status in RETRY_STATUSES)
        except FetchError as err:
            last = err
            if not err.retry or attempt == MAX_ATTEMPTS:
                break
            sleep(min(backoff * 2 ** (attempt - 1), BACKOFF_CAP))
    raise last


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.resource = options["resource"]
        self.page_size = int(options.get("page_size", "2000"))
        self.backoff = float(options.get("backoff", "1"))
        self.transport = HttpTransport(options["base_url"], float(options.get("timeout", "10")))

    def partitions(self):
        probe = fetch_page(self.transport, self.resource, 0, 1, self.backoff)
        if probe.get("total") is None:
            raise FetchError(f"{self.resource}: the count probe has no total", retry=False)
        offsets = list(range(0, int(probe["total"]), self.page_size))
        n = max(1, min(int(self.options.get("max_partitions", "8")), len(offsets)))
        # Pages dealt round-robin so every task gets a similar share.
        last = offsets[-1] if offsets else 0
        return [PageRange(offsets[i::n], last) for i in range(n)] if offsets else []

    def read(self, partition):
        if partition is None:
            return
        fields = FEEDS[self.resource].payload
        run_date = self.options.get("run_date")
        last = partition.last_offset
        for offset in partition.offsets:
            page = fetch_page(self.transport, self.resource, offset, self.page_size, self.backoff)
            data = page.get("data")
            if not isinstance(data, list):
                raise FetchError(f"{self.resource}@{offset}: the page has no data", retry=False)
            if offset != last and len(data) < self.page_size:
                raise FetchError(f"{self.resource}@{offset}: short page of {len(data)} rows",
                                 retry=False)
            for i, rec in enumerate(data):
                yield tuple(rec.get(f) for f in fields) + (run_date, offset + i)


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api")``: options resource, base_url, run_date,
    page_size, max_partitions, backoff, timeout."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self):
        return FEEDS[self.options["resource"]].schema

    def reader(self, schema):
        return PagedApiReader(dict(self.options))


def read_paged_api(spark: SparkSession, resource: str, run_date: str, **options) -> DataFrame:
    spark.dataSource.register(PagedApiDataSource)
    reader = spark.read.format("paged_api").option("resource", resource).option("run_date", run_date)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def paged_api_scan(spark: SparkSession, source: str, resource: str = "order_items",
                   run_date: str = "2026-01-06") -> DataFrame:
    """The records of a logged extraction; fails if the log does not hold all of them."""
    pages = read_api_pages(spark, source)
    fault = extraction_fault(pages, resource, run_date)
    if fault:
        raise FetchError(f"{resource} {run_date}: {fault}", retry=False)
    if early_short_pages(pages, resource, run_date).limit(1).collect():
        raise FetchError(f"{resource} {run_date}: short pages before the last one", retry=False)
    return parse_pages(pages, resource, run_date)
