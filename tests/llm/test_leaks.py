"""Benchmark leaks: what looks alike without being one, and verbatim copies against a plain search."""

import random

import pytest

from vitrine.llm import decontaminate


def leaks(spark, items, texts, **kwargs):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, window string")
    bench = spark.createDataFrame([(i, t, "own") for i, t in enumerate(items)], "item_id long, text string, view string")
    return {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench, **kwargs).collect()}


@pytest.mark.parametrize("item, others, copies", [
    ("WHAT IS THE LARGEST PLANET IN OUR SOLAR SYSTEM",
     ["BREAKING NEWS STOCKS FELL SHARPLY AFTER BANK RAISED RATES", "Breaking News Stocks Fell Sharply After Bank Raised"],
     ["so what is the largest planet in our solar system again", "What Is The Largest Planet In Our Solar System?"]),
    ("Present: Anna Berg, Boris Cole, Clara Diaz, Dora Evans, Emil Frank, Fay Gold",
     ["Present: Ian Hill, Jane Kent, Karl Lund, Lena Moss, Max Nash, Nora Ortiz", "Anna Berg, Karl Lund"],
     ["They wrote: present: Anna Berg, Boris Cole, Clara Diaz, Dora Evans, Emil Frank, Fay Gold."]),
    ("12 15 18 21 24 27 30 33", ["1 2 3 4 5 6 7 8 9 10 11 12"], ["count 12, 15, 18, 21, 24, 27, 30, 33!"])])
def test_placeholders_alone_are_no_leak(spark, item, others, copies):
    assert leaks(spark, [item], others + copies) == {(i, 0) for i in range(len(others), len(others) + len(copies))}


def test_copies_match_a_plain_search(spark):
    """Made-up items, some sharing their start, in texts that hold whole, partial or no copies of them."""
    rnd = random.Random(6)
    vocabulary = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(2, 7))) for _ in range(400)]

    def words(n):
        return [rnd.choice(vocabulary) for _ in range(n)]

    start = words(8)
    items = [start + words(12) if i % 2 else words(rnd.randrange(5, 30)) for i in range(30)]
    texts = []
    for _ in range(120):
        item = rnd.choice(items)
        texts.append(words(rnd.randrange(30)) + item[:rnd.randrange(1, len(item) + 1)] + words(rnd.randrange(30)))

    def windows(text):
        return [tuple(text[i:i + 5]) for i in range(len(text) - 4)]

    want = set()
    for d, text in enumerate(texts):
        there = set(windows(text))
        want |= {(d, i) for i, item in enumerate(items)
                 if sum(w in there for w in windows(item)) >= 0.8 * len(windows(item))}
    assert want
    assert leaks(spark, [" ".join(i) for i in items], [" ".join(t) for t in texts]) == want


def test_odd_rows(spark):
    assert leaks(spark, [], ["a b c d e f"]) == set()
    assert leaks(spark, ["a b c d e f", None, "", " \n"], []) == set()
    assert leaks(spark, ["a b c d e f", None, "", " \n"], [None, "", "\n", "a b c d e f", "x" * 50_000]) == {(3, 0)}
