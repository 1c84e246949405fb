"""Web archives: an exact round trip, revisits, and damage, on pages made up for the tests."""

import gzip
import hashlib
import io

import pytest

from vitrine.config import written
from vitrine.llm import warc

PAGES = [(1, "http://a/", "<p>" + "x" * 200), (2, "http://b/", "<p>" + "x" * 200), (3, None, "short"), (4, "u", "short"),
         (5, "u\r\nv", None), (None, "http://c/", "<p>" + "x" * 200), (6, "u", "é\r\n\r\n" * 90_000), (1, "http://a/", "")]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)
    paths = written(warc.write_archives(pages, f"{scratch}/warc"), "paths")
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in warc.read_archives(paths).collect() if r.page_id)
    want = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        again = page_id == 2
        if page_id:
            want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                         1 if again else None))
    assert got == sorted(want)
    assert warc.read_archives(written(warc.write_archives(pages.limit(0), f"{scratch}/none"), "paths")).count() == 0


def test_damage_is_noticed():
    data = b"<html>" * 50
    record = warc.record(1, "http://a/", data, hashlib.sha256(data).hexdigest(), None)
    assert [p for *_, p in warc.read_archive(io.BytesIO(record * 3))] == [data] * 3
    plain = gzip.decompress(record)
    for damaged in (record[:-20], gzip.compress(plain.replace(b"<html>", b"<htmx>", 1)), gzip.compress(plain[:-9])):
        with pytest.raises(ValueError):
            list(warc.read_archive(io.BytesIO(damaged)))
