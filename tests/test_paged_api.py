"""The paged API reader: retries, backoff, failures and a replayed extraction."""

import io
import json
from urllib.parse import parse_qs, urlparse

import pytest

from tests.compare import assert_same, duck
from vitrine.plans import bronze_sql
from vitrine.schemas import API_PAGES_SCHEMA
from vitrine.sources import paged_api
from vitrine.sources.paged_api import FetchError, fetch_page


class ScriptedTransport:
    """Made-up API for the test: answers each call from a fixed script."""

    def __init__(self, answers):
        self.answers, self.calls = list(answers), 0

    def get(self, resource, offset, limit):
        self.calls += 1
        answer = self.answers[min(self.calls - 1, len(self.answers) - 1)]
        if isinstance(answer, Exception):
            raise answer
        return answer


def page(n, total=10):
    return json.dumps({"total": total, "data": [{"order_id": f"o{i}"} for i in range(n)]})


def test_retries_listed_statuses_with_exponential_backoff():
    waits = []
    transport = ScriptedTransport([(503, None), (429, None),
                                   FetchError("reset", retry=True), (200, page(2))])
    got = fetch_page(transport, "orders", 0, 2, backoff=1.0, sleep=waits.append)
    assert len(got["data"]) == 2 and transport.calls == 4 and waits == [1.0, 2.0, 4.0]


def test_other_statuses_fail_at_once():
    transport = ScriptedTransport([(404, None), (200, page(1))])
    with pytest.raises(FetchError):
        fetch_page(transport, "orders", 0, 1, sleep=lambda s: None)
    assert transport.calls == 1


def test_gives_up_after_five_attempts():
    transport = ScriptedTransport([(502, None)])
    with pytest.raises(FetchError):
        fetch_page(transport, "orders", 0, 1, sleep=lambda s: None)
    assert transport.calls == 5


def test_body_that_is_not_json_is_retried():
    transport = ScriptedTransport([(200, "<html>"), (200, page(1))])
    assert fetch_page(transport, "orders", 0, 1, sleep=lambda s: None)["data"]
    assert transport.calls == 2


@pytest.mark.parametrize("resource", ["customers", "sellers", "orders", "order_items", "payments"])
@pytest.mark.parametrize("scale", ["sf0001", "sf001"])
def test_replayed_extraction_equals_the_logged_pages(spark, request, scale, resource):
    folder = request.getfixturevalue(scale)
    df = paged_api.paged_api_scan(spark, folder, resource)
    assert_same(df, duck(folder), bronze_sql.parsed_pages_sql(resource, "2026-01-06"))


def answering(total, broken=None):
    """Made-up API behind urlopen: pages of customers; ``broken`` replaces the page at that offset."""
    def urlopen(url, timeout):
        query = {k: int(v[0]) for k, v in parse_qs(urlparse(url).query).items()}
        offset, limit = query["offset"], query["limit"]
        records = [{"customer_id": f"c{i}", "city": None} for i in range(offset, min(total, offset + limit))]
        content = {"total": total, "data": records}
        if limit > 1 and broken and broken[0] == offset:
            content = broken[1]
        response = io.BytesIO(json.dumps(content).encode())
        response.status = 200
        return response
    return urlopen


def read_live(total):
    reader = paged_api.PagedApiReader({"resource": "customers", "base_url": "http://api.invalid", "page_size": "3",
                                       "run_date": "2026-01-06", "max_partitions": "2"})
    return [row for part in reader.partitions() for row in reader.read(part)]


@pytest.mark.parametrize("total", [0, 1, 7, 9])
def test_live_reader_gives_every_record_its_position(monkeypatch, total):
    monkeypatch.setattr(paged_api.urllib.request, "urlopen", answering(total))
    rows = read_live(total)
    assert sorted((r[0], r[-2], r[-1]) for r in rows) == [(f"c{i}", "2026-01-06", i) for i in range(total)]


@pytest.mark.parametrize("broken, fault", [((6, {"total": 7}), "no data"), ((3, {"total": 7, "data": None}), "no data"),
                                           ((0, {"total": 7, "data": [{}]}), "short page")])
def test_live_reader_fails_on_pages_without_data(monkeypatch, broken, fault):
    monkeypatch.setattr(paged_api.urllib.request, "urlopen", answering(7, broken))
    with pytest.raises(FetchError, match=fault):
        read_live(7)


def test_count_probe_without_a_total_fails(monkeypatch):
    monkeypatch.setattr(paged_api.HttpTransport, "get", lambda *_: (200, json.dumps({"data": []})))
    reader = paged_api.PagedApiReader({"resource": "orders", "base_url": "http://api.invalid"})
    with pytest.raises(FetchError, match="no total"):
        reader.partitions()


@pytest.mark.parametrize("bodies, fault", [
    ([page(1, 4), page(2, 4), page(2, 4)], None),
    ([page(1, 4), page(1, 4), page(2, 4)], "short pages"),
    ([json.dumps({"data": []}), page(2, 4), page(2, 4)], "total"),
])
def test_logged_extraction_has_to_be_whole(spark, scratch, bodies, fault):
    # Made-up responses: the count probe, then two pages of two orders.
    rows = [{"request_id": i, "resource": "orders", "data_extracao": "2026-01-06", "page_offset": offset,
             "page_limit": limit, "attempt": 1, "http_status": 200, "body": body}
            for i, ((offset, limit), body) in enumerate(zip([(0, 1), (0, 2), (2, 2)], bodies))]
    spark.createDataFrame(rows, API_PAGES_SCHEMA).write.parquet(f"{scratch}/api_pages.parquet")
    if fault:
        with pytest.raises(FetchError, match=fault):
            paged_api.paged_api_scan(spark, scratch, "orders")
    else:
        # The log is an ordinary scan of Spark, so its size does not matter.
        scan = paged_api.paged_api_scan(spark, scratch, "orders")
        assert scan.count() == 4 and scan.inputFiles()


def test_last_page_of_every_listing_may_be_short(spark, scratch):
    # Made-up responses: two listings, each a count probe and two pages, the last of them short.
    asked = [(0, 1, page(1, 3)), (0, 2, page(2, 3)), (2, 2, page(1, 3)), (4, 1, page(1, 9)), (4, 2, page(2, 9)), (6, 2, page(1, 9))]
    rows = [{"request_id": i, "resource": "orders", "data_extracao": "2026-01-06", "page_offset": offset,
             "page_limit": limit, "attempt": 1, "http_status": 200, "body": body}
            for i, (offset, limit, body) in enumerate(asked)]
    spark.createDataFrame(rows, API_PAGES_SCHEMA).write.parquet(f"{scratch}/api_pages.parquet")
    assert paged_api.paged_api_scan(spark, scratch, "orders").count() == 6
