"""Exact copies over several arrivals against grouping by the texts themselves."""

import random

import pytest

from vitrine.llm import arrivals

SCHEMA = "digest string, doc_id long, text string, file string"


def made_up(seed, first_id, n=60):
    """Texts made up for the test: many copies, empty and missing ones, repeated rows, rows without an id."""
    rnd = random.Random(seed)
    texts = [None, "", "a", "ab", "é 🙂", "long " * 5000, *(f"text {i}" for i in range(30))]
    rows = [("own", first_id + i, texts[min(rnd.randrange(40), rnd.randrange(len(texts)))
                                        if rnd.random() < .9 else 3], "own") for i in range(n)]
    return [*rows, rows[0], rows[5], ("own", None, "ab", "own"), ("own", None, "only without an id", None)]


def expected(rows):
    groups = {}
    for _, doc_id, text, _ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids)) for i in ids]
    return sorted(out, key=repr), len(groups)


def check(found, rows):
    found = found.collect()
    want, texts = expected(rows)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=repr) == want
    kept = [r for r in found if r.kept]
    assert len(kept) == texts and all(r.doc_id == r.keep_id for r in kept)


@pytest.mark.parametrize("digest", [arrivals.sha256, lambda text: arrivals.sha256(text)[:1][:len(text)]],
                         ids=["sha256", "digests that clash"])
def test_copies_over_arrivals(spark, scratch, digest):
    first, second = made_up(1, 100), made_up(2, 50)
    for rows, seen in ((first, first), (second, first + second), ([], first + second)):
        docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
        check(arrivals.find_copies(docs, scratch, files_per_batch=2, digest=digest), seen)


def test_a_run_stopped_after_landing_goes_on(spark, scratch):
    rows = made_up(3, 1)
    docs = spark.createDataFrame(rows, SCHEMA)
    arrivals.land(docs.limit(0), scratch)
    arrivals.land(docs, scratch)
    check(arrivals.find_copies(docs.limit(0), scratch), rows)


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    assert arrivals.find_copies(docs, scratch).count() == 0
