"""Each stage of the corpus pipeline does its work and leaves the documents' other columns alone."""

import random

import pytest

import corpus_pipeline

CLASHING = ["lang", "n_chars", "kept", "n_words", "_order", "_words", "_lines", "_chars", "_anchors", "_spans", "others",
            "clean_text", "a.b"]


def prose(seed, n=90):
    """Lines of made-up words."""
    rnd = random.Random(seed)

    def word():
        return "".join(rnd.choice("aeioubcdlmnrst") for _ in range(rnd.randrange(3, 9)))

    return "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(n // 12 + 1))


ITEM = "A made up question about seven wise owls that live beside the old mill, and what they eat at night."


@pytest.fixture(scope="module")
def texts():
    return {1: prose(1), 2: prose(2), 3: prose(2) + " And more.", 4: prose(4) + "\nHome | News | Sport | Shop",
            5: prose(5) + "\n" + prose(1)[:300] + "\n" + prose(6), 6: prose(7) + "\n" + ITEM, 7: "Too short.", 8: None,
            9: prose(9)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    schema = "doc_id long, text string, " + ", ".join(f"`{c}` {'long' if c == 'n_chars' else 'string'}" for c in CLASHING)
    return spark.createDataFrame([(i, t, *[len(t or "") if c == "n_chars" else f"{c} {i}" for c in CLASHING])
                                  for i, t in texts.items()], schema).repartition(2).cache()


@pytest.fixture()
def bench(spark, scratch):
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.mark.parametrize("name, changed, gone", [
    ("quality rules", {4}, {7, 8}), ("near-duplicates", set(), {3}), ("repeated passages", {3, 5}, set()),
    ("benchmark leaks", set(), {6})])
def test_stage(spark, docs, texts, bench, name, changed, gone):
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, bench)
    assert found.columns == docs.columns
    rows = {r.doc_id: r for r in found.collect()}
    assert set(texts) - set(rows) == gone
    assert {i for i, r in rows.items() if (r.text or "") != (texts[i] or "")} == changed
    for i, row in rows.items():
        assert row.n_chars == len(row.text or "")
        assert all(row[c] == f"{c} {i}" for c in CLASHING if c != "n_chars")


def test_whole_pipeline_packs_what_the_stages_keep(spark, docs, bench):
    docs.write.parquet(f"{bench}/documents.parquet")
    pieces = corpus_pipeline.run(spark, bench).collect()
    assert {p.doc_id for p in pieces} == {1, 2, 4, 5, 9}
    assert all(0 < p.length <= 4096 for p in pieces)
