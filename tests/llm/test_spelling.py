"""Spelling variants against comparing all pairs, on words made up for the test."""

import random

import pytest

from vitrine.llm import spelling, words


def slow_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up():
    rnd = random.Random(4)
    found = {"".join(rnd.choice("aenéüt") for _ in range(rnd.randrange(1, 6))) for _ in range(250)}
    for base in ("x" * 40, "ab" * 30, "n" * 32, "banana" * 3):
        found |= {base, base + "a", base[1:], "e" + base[1:], base[:10] + "t" + base[10:], base[:-1] + "u"}
    return {w: rnd.choice([1, 2, 7, 40, 41]) for w in found}


@pytest.mark.parametrize("node_words", [20, 1 << 15])
def test_near_words(spark, node_words):
    counts = made_up()
    df = spark.createDataFrame([(w, n, "own") for w, n in counts.items()], "word string, n long, node string")
    found = {r.word: (r.n_near, r.best.n, r.best.word) for r in spelling.near_words(df, node_words).collect()}
    want = {}
    for w in counts:
        near = [o for o in counts if slow_near(w, o)]
        if near:
            best = min(near, key=lambda o: (-counts[o], o))
            want[w] = (len(near), counts[best], best)
    assert found == want


def test_forms_and_roots(spark):
    text = "wordings " * 130 + "wording " * 26 + "wordin, Wordin " * 1 + "wordin " * 3 + "others " * 5 + "Ärgernis ärgernis "
    docs = spark.createDataFrame([(text, "own"), (None, None), ("", "own")], "text string, n string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert found == {
        "wordings": (None, "wordings", 130, 1, None),
        "wording": ("wordings", "wordings", 26, 2, 130),
        "wordin": ("wording", "wordings", 5, 1, 26),
        "others": (None, "others", 5, 0, None)}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([("Größe×x, don't ŁÓDŹ 日本a\u0000b ÉTÉ",), ("größe×X",), (None,)], "text string")
    found = {r.word: r.n for r in words.word_counts(docs).collect()}
    assert found == {"größe×x": 2, "don": 1, "t": 1, "Ód": 1, "a": 1, "b": 1, "ÉtÉ": 1}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([("a b",)], "text string")).count() == 0
