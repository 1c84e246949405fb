"""Training-data operators against brute-force versions, on rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import (decontaminate, language, licenses, packing, quality_model, quality_rules, repeats, simhash,
                         token_counts)
from vitrine.llm.documents import hash_bound
from vitrine.llm.tokens import Pieces

SCHEMA = "doc_id long, text string, lang string, kept string, _order string, fingerprint string"
WORDS = [f"{a}{b}" for a in "ka lo mi ne ru sta thor vel".split() for b in "an do ish ku mer ion".split()]


def sentence(rnd, n):
    return " ".join(rnd.choice(WORDS) for _ in range(n)).capitalize() + "."


def rows():
    """Ordinary texts with copies, near copies and shared passages, and odd ones."""
    rnd = random.Random(5)
    texts = ["\n".join(sentence(rnd, 12) for _ in range(rnd.randrange(1, 9))) for _ in range(40)]
    shared = sentence(rnd, 60)
    texts += [texts[3], texts[3], texts[4].replace("an", "on", 1), texts[5] + " more"]
    texts += [sentence(rnd, 9) + "\n" + shared + "\n" + sentence(rnd, 7) for _ in range(4)]
    texts += [None, "", " \n\t ", "one", "é" * 130, "x" * 400, "ab" * 300, "🙂 señor día " * 30, shared * 50]
    ids = [i * 3 % 101 for i in range(len(texts))]
    return [(i, t, "xx", "own", "own", "own") for i, t in zip(ids, texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated ids, repeated rows and rows without an id."""
    return spark.createDataFrame([*rows()[:6], *rows()[:3], (None, "a b c d e", None, None, None, None),
                                  (None, None, None, None, None, None), (3, "other text", "xx", "", "", "")], SCHEMA)


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest id reachable over links of at most 4 bits, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_match_all_pairs(docs):
    got = simhash.near_duplicates(docs).collect()
    prints = {r[0]: slow_fingerprint(r[1]) for r in rows()}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == components(prints)


@pytest.mark.parametrize("block_rows", [1 << 18, 8])
def test_links_match_all_pairs_in_dense_groups(spark, block_rows):
    rnd = random.Random(2)
    prints = {0}
    for base in [rnd.getrandbits(64) for _ in range(6)]:
        for _ in range(40):  # a cloud of fingerprints a few bits apart
            base ^= 1 << rnd.randrange(64) | 1 << rnd.randrange(64)
            prints.add(base ^ 1 << rnd.randrange(64))
    nodes = {p - 2**64 if p >> 63 else p: p for p in prints}
    found = simhash.links(spark.createDataFrame([(n,) for n in nodes], "fingerprint long"), block_rows=block_rows)
    label = {n: n for n in nodes}
    links = found.collect()
    for _ in nodes:
        for r in links:
            label[r.node] = label[r["group"]] = min(label[r.node], label[r["group"]])
    assert label == components(nodes)


def slow_repeats(texts, length=100):
    seen, out = set(), {}
    for i, text in sorted(texts):
        data, gone = (text or "").encode(), set()
        for s in range(len(data) - length + 1):
            window = data[s:s + length]
            gone |= set(range(s, s + length)) if window in seen else set()
            seen.add(window)
        kept = bytes(b for at, b in enumerate(data) if at not in gone)
        out[i] = (len(data), len(gone), len([at for at in gone if at - 1 not in gone]), kept)
    return out


def test_repeats_match_all_windows(docs):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           repeats.remove_repeats(docs).collect()}
    assert got == slow_repeats([r[:2] for r in rows()])


def test_repeats_around_a_hot_phrase_match_all_windows(spark):
    """One phrase amid different texts, some of which agree on one side of it or on both."""
    rnd = random.Random(8)
    phrase = "please read our terms before use, thanks"
    sides = [sentence(rnd, 20) for _ in range(9)]
    texts = [(i, f"{rnd.choice(sides)[-rnd.randrange(20, 90):]} {phrase} {rnd.choice(sides)[:rnd.randrange(20, 90)]}")
             for i in range(120)]
    texts += [(200 + i, sentence(rnd, 20) + phrase + sentence(rnd, 20)) for i in range(60)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    for hot_rows in (1, 12):
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
               repeats.remove_repeats(table, hot_rows=hot_rows).collect()}
        assert got == slow_repeats(texts)


def plain_line_passes(line):
    rest = re.sub(rf"(?<![^\W_])(?:{'|'.join(quality_rules.BOILERPLATE)})(?![^\W_])", "", line.lower())
    symbols = len(re.findall(quality_rules.SYMBOLS, line))
    return not (line.count("|") >= 3 or symbols * 10 > len(line) or ("!!" in line and line.upper() == line)
                or re.search(r"(\[(\.\.\.|…)\]|[›→▸►])[ \t-\r]*$", line) or 2 * len(rest) < len(line))


def test_quality_verdicts_match_a_plain_version(spark, docs):
    rnd = random.Random(6)
    odd_lines = ["Weiterlesen", "Tous droits réservés.", "Leer más ›", "Home | A | B | C", "BUY NOW!!", "$$$ ### &&&",
                 "Es steht im Impressum des alten Buches.", "The mayor said that [...]", "read more " * 30]
    made = [(i, "\n".join(rnd.choice([sentence(rnd, 12), rnd.choice(odd_lines)]) for _ in range(12)))
            for i in range(1000, 1080)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    verdicts = set()
    for r in quality_rules.clean_documents(table).collect():
        text = r.text or ""
        clean = "\n".join(filter(plain_line_passes, text.split("\n")))
        assert r.clean_text == clean
        assert r.n_symbols == len(re.findall(quality_rules.SYMBOLS, text))
        assert r.kept == (not r.base_failed and 2 * len(clean) >= len(text))
        verdicts.add((r.base_failed, r.kept))
    assert len(verdicts) == 3


def test_windows_that_share_a_hash_are_no_repeats(spark):
    """So many different windows that some share half a hash by chance."""
    text = " ".join(map(str, range(300_000)))
    got = quality_rules.clean_documents(spark.createDataFrame([(1, text), (2, text + " 5 6 7")],
                                                              "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_repeat_words for r in got} == {1: 0, 2: 6}


def test_quality_counts_match_a_plain_count(docs):
    for r in quality_rules.clean_documents(docs).collect():
        text, windows = r.text or "", defaultdict(list)
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        for i in range(len(words) - 2):
            windows[tuple(words[i:i + 3])].append(i)
        again = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))


def test_quality_rules_reject_what_loses_its_text(spark):
    rnd = random.Random(1)
    good = "\n".join(sentence(rnd, 20) for _ in range(5))
    menu = "\n".join(" | ".join(rnd.sample(WORDS, 8)) for _ in range(12))
    got = quality_rules.clean_documents(spark.createDataFrame(
        [(1, good), (2, menu), (3, good + "\nHome | News | Sport | More")], "doc_id long, text string"))
    kept = {r.doc_id: r.clean_text for r in got.where("kept").collect()}
    assert kept == {1: good, 3: good}


def test_quality_rules_keep_sentences_that_hold_a_boilerplate_phrase(spark):
    rnd = random.Random(1)
    good = "\n".join([*(sentence(rnd, 20) for _ in range(5)), "She began her blog in 2019.", "A catalog in print.",
                      "They spread more rumours.", "Subscribers came.", "You can read more about it in the last chapter."])
    furniture = "\n".join(["Read more »", "Log in | Sign up", "© 2024. All rights reserved."])
    docs = spark.createDataFrame([(1, f"{good}\n{furniture}")], "doc_id long, text string")
    assert quality_rules.clean_documents(docs).first().clean_text == good


def test_tokens_match_the_library(docs):
    folder = os.environ["TOKENIZER_DIR"]
    path, words = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "word_bpe_49k.json")
    plain, packer = Tokenizer.from_file(path), Tokenizer.from_file(words)
    rnd = random.Random(4)
    parts = [*" \n\t", " ", " ", " ", " ", "it's", "Thor,", "Élan!", "12", "\x1c", "🙂", "<|endoftext|>", "..."]
    mixed = ["".join(rnd.choices(parts, k=rnd.randrange(30))) for _ in range(300)]
    table = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(
        [(1000 + i, t) for i, t in enumerate(mixed)], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(table, path).collect()}
    assert got == {i: len(plain.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    pieces = packing.pack(table, words, window=256).collect()
    back, sequences = defaultdict(bytes), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(back[p.doc_id]) == 4 * p.start and len(p.ids) == 4 * p.length
        back[p.doc_id] += bytes(p.ids)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert {i: np.frombuffer(b, "<u4").tolist() for i, b in back.items()} == {
        i: [*packer.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}
    for spans in sequences.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_cuts_cost_as_little_as_trying_all():
    rnd = random.Random(9)
    for _ in range(60):
        places = sorted(rnd.sample(range(1, 60), 12))
        places = [p for p, q in zip(places, [0, *places]) if p - q <= 16]
        costs = [rnd.choice([0, 2, 9]) for _ in places]
        if any(q - p > 16 for p, q in zip([0, *places], places)):
            continue

        def cost(a, b, last):
            size = b - a
            exact = size & size - 1 == 0 and (last or size >= 2)
            return min(16 - size, packing.SHORT_COST if exact and size < 16 else 16 - size)

        best = {0: 0}
        for place, own in zip(places, costs):
            best[place] = own + min(best[p] + cost(p, place, place == places[-1]) for p in best if place - p <= 16)
        cuts = packing.best_cuts(places, costs, 16)
        spent = sum(cost(a, b, b == places[-1]) + costs[places.index(b)] for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == places[-1] and spent == best[places[-1]]


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    table = spark.read.parquet(folder)
    got = language.identify_languages(table).join(table, "doc_id").where("held_out").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.98 * len(got) > 200


def test_hash_bound_leaves_enough_rows(spark):
    for rows, wanted in [(0, 10), (5, 10), (100_000, 1000)]:
        left = spark.range(rows).where(F.xxhash64("id") <= hash_bound(rows, wanted)).count()
        assert min(rows, wanted) <= left <= 3 * wanted


def test_rare_labels_are_not_learned(spark):
    rows = [(i, "ab cd ef", "xx") for i in range(5)] + [(9, "gh ij kl", "typo")]
    langs, _ = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_languages=1)
    assert langs == ["xx"]


def test_language_of_texts_without_letters(docs):
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs).collect()}
    for doc_id, text, *_ in rows():
        assert got[doc_id][0] == ("xx" if re.search(r"[^\W\d_]", text or "") else "und")


def test_licences_are_told_apart_by_wording(spark):
    texts = {"Licensed under CC BY-NC 4.0.": {"CC-BY-NC-4.0"}, "Licensed under CC BY 4.0.": {"CC-BY-4.0"},
             "© Ana 2024. Released under the MIT License. Enjoy!": {"MIT"},
             "Licensed under the Apache License, Version 3.0.": set(), "A fishing licence costs little.": set()}
    found = licenses.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [{r.licence for r in found if r.doc_id == i} for i in range(len(texts))] == list(texts.values())


def licences_by_text(spark, texts):
    found = licenses.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [{r.licence for r in found if r.doc_id == i} for i in range(len(texts))]


def test_every_licence_of_a_line_is_reported(spark):
    texts = {"This work is licensed under the GNU General Public License, version 3. Released under the MIT License.":
             {"GPL-3.0", "MIT"},
             "Licensed under CC BY-NC-SA 4.0. All rights reserved.": {"CC-BY-NC-SA-4.0", "Proprietary"}}
    assert licences_by_text(spark, texts) == list(texts.values())


def test_licences_are_found_in_long_lines_and_across_line_breaks(spark):
    prose = " ".join(sentence(random.Random(3), 12) for _ in range(300))
    texts = {f"{prose} {text} {prose}": {name} for name, text in licenses.TEMPLATES}
    texts |= {"\n# ".join(text.split(" ")): {name} for name, text in licenses.TEMPLATES}
    assert licences_by_text(spark, texts) == list(texts.values())


def test_leaks_are_found_with_other_names_and_numbers(spark):
    item = "A farmer called Anna sells 12 apples to Peter and keeps 5 kg of pears. How many apples has Anna left?"
    other = item.replace("Anna", "Zoe").replace("Peter", "Omar").replace("12", "31").replace("5 kg", "8 lb")
    mixed = other.replace("has Zoe", "has Omar")
    texts = [f"Some words first.\n{item}\nAnd more.", other, mixed, "A farmer sells pears.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (None, item)], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.changed_values) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert got == {0: (7, 0), 1: (7, 5)}


def leaks_by_text(spark, item, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    return sorted(r.doc_id for r in found)


def test_leaks_are_found_when_equal_numbers_change_apart(spark):
    item = "a shop sells 5 red pens and 5 blue pens for 3 coins each, so how much are all of them"
    texts = [item.replace("5 blue", "6 blue"), item.replace("5 red", "3 red").replace("5 blue", "3 blue")]
    assert leaks_by_text(spark, item, texts) == [0, 1]


def test_leaks_are_found_when_names_start_sentences(spark):
    item = "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have now?"
    texts = [item.replace("Tom", "Ann"), item.replace("Tom buys", "Ann buys"), "He asked: " + item.replace("How", "how")]
    assert leaks_by_text(spark, item, texts) == [0, 2]
    item = "What is the capital of France?"
    assert leaks_by_text(spark, item, ["Question: " + item, "Rome is the capital of Italy.", item]) == [0, 2]


def test_short_items_are_found_by_their_own_words(spark):
    texts = ["Some words first. Who wrote Hamlet? And more.", "Shakespeare wrote Macbeth.", "who wrote hamlet", "Who",
             None]
    assert leaks_by_text(spark, "Who wrote Hamlet?", texts) == [0, 2]


def test_quality_model_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = quality_model.score_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("good")),
                       "doc_id").collect()
    assert sum(r.kept for r in rows if r.good) >= 0.98 * sum(1 for r in rows if r.good)
    assert sum(not r.kept for r in rows if not r.good) >= 0.6 * sum(1 for r in rows if not r.good)


def test_long_pieces_are_not_kept():
    pieces = Pieces(len)
    assert pieces["x" * 300] == 300 and pieces["short"] == 5
    assert list(pieces) == ["short"]


JOBS = {
    "near duplicates": simhash.near_duplicates, "repeats": repeats.remove_repeats,
    "quality rules": quality_rules.clean_documents, "languages": language.identify_languages,
    "quality model": quality_model.score_quality,
    "tokens": lambda d: token_counts.token_counts(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
}


@pytest.mark.parametrize("name", JOBS)
def test_odd_rows_and_empty_tables(odd, name):
    assert JOBS[name](odd).count() == odd.count()
    assert JOBS[name](odd.limit(0)).count() == 0


def test_repeated_rows_count_as_further_documents(odd):
    got = repeats.remove_repeats(odd).groupBy("doc_id", "text").agg(F.count("*").alias("n"), F.sum("n_removed").alias("r"))
    for r in got.where("n > 1").collect():
        assert r.r >= len(r.text.encode()) >= 100 or len(r.text.encode()) < 100


def test_hash_of_kept_bytes_is_of_the_whole_text(docs):
    row = repeats.remove_repeats(docs.where("doc_id = 0")).select(F.sha2("kept", 256), "text").first()
    assert row[0] == hashlib.sha256(row[1].encode()).hexdigest()
