"""Benchmark items inside training documents, reworded values included.

Numbers, names and units are replaced by typed placeholders, so that a question
asked again about other people and other amounts keeps its template.  Windows
of ``WINDOW`` words are joined by hash between the benchmark and the documents,
in two views: the words themselves, whatever their case, and the template.

A template says little where it has hardly any words of its own, as in a
headline or a list of names.  So only windows with ``ORDINARY`` ordinary words or
more count in that view, and words written in capitals throughout are not names.
Where templates meet, the names have to correspond one to one over the whole
passage: the same name in the item is always the same name in the document.
Numbers and units are free, since equal amounts need not stay equal when they
are changed.  An item counts as leaked if enough of its windows are found in one
of the views.

An item shorter than a window is looked up by its own words, in windows of its
own length.

Before the join, the documents' windows pass a bitmap of the benchmark's
hashes.  It has a fixed size whatever the benchmark's, so it can be broadcast,
and lets only a small share of other windows through.  Documents and items are
then paired by each item's rarest windows alone: as many as can be missing at
most, and one more, so that no leak is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.config import written
from vitrine.llm.words import distinct_words, runs

WINDOW = 5
ORDINARY = 3
BITMAP_BITS = 24
TEXT_AT_ONCE = 1 << 22
# What a word is; a unit counts as one only after a number.
WORD, NAME, NUMBER, MEASURE, UNIT = range(5)
PLACEHOLDERS = ["", "<name>", "<number>", "<number><unit>", "<unit>"]
CODES = np.array([xxhash.xxh64_intdigest(p) for p in PLACEHOLDERS], np.uint64)
# A replaced value starts with its kind; OPENING is a capitalised word that starts a sentence.
AMOUNTS, NAMED, OPENING = "#", "@", "^"
# Units of measure and money that may follow a number.
UNITS = frozenset("mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l s sec min h hr hrs hour hours minute minutes "
                  "second seconds day days week weeks month months year years % percent $ € £ usd eur gbp dollar "
                  "dollars euro euros pound pounds cent cents mph kmh kwh w kw v °c °f".split())
AMOUNT = re.compile(r"([$€£]?)(\d[\d.,:/]*)(.*)", re.DOTALL)
EDGES = "\"'()[]{}<>,;:.!?…«»“”‘’-–—*_"
BLANKS = bytes(32 if 9 <= c <= 13 else c for c in range(256))


def described(word: bytes) -> tuple[int, int, bool, bool]:
    """A word's hash, what it is, whether it ends a sentence, and whether a unit may follow it."""
    text = word.decode("utf-8", "replace")
    core = text.strip(EDGES) or text
    ends = not text[-1].isalnum() and text.rstrip("\"')]»”’")[-1:] in (".", "!", "?")
    amount = AMOUNT.fullmatch(core) if core[0] in "$€£" or core[0].isdecimal() else None
    lower = core.lower()
    if amount:
        kind = MEASURE if amount[1] or amount[3].lower() in UNITS else NUMBER
    elif lower in UNITS:
        kind = UNIT
    else:
        kind = NAME if core[0].isupper() and core != core.upper() else WORD
    return xxhash.xxh64_intdigest(lower), kind, ends, amount is not None and not ends and text[-1] != ":"


# Short words come again and again; longer ones are not worth the memory.
known = lru_cache(maxsize=1 << 18)(described)


class Words:
    """The words of some texts, one after the other, with their codes in both views."""

    def __init__(self, texts: list[bytes]):
        joined = b"\n".join(texts).replace(b"\xc2\xa0", b"  ")
        letters = np.frombuffer(joined.translate(BLANKS), np.uint8)
        starts, _ = runs(letters)
        self.words, self.which = distinct_words(letters)
        told = [known(w) if len(w) <= 32 else described(w) for w in self.words.to_pylist()]
        codes, kinds, ends, before_unit = (np.array(c, t)[self.which] for c, t in zip(
            zip(*told) if told else ([],) * 4, (np.uint64, np.uint8, bool, bool)))
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.owner = np.searchsorted(first, starts, "right") - 1
        self.place = np.arange(starts.size) - np.searchsorted(self.owner, self.owner)
        line = np.searchsorted(np.flatnonzero(np.frombuffer(joined, np.uint8) == 10), starts)
        # A line starts a sentence.
        self.opening = np.append(True, (line[1:] != line[:-1]) | ends[:-1])[:starts.size]
        after_number = np.append(False, before_unit[:-1])[:starts.size] & ~self.opening
        self.kinds = np.where((kinds == UNIT) & ~after_number, WORD, kinds)
        self.codes, self.template = codes, np.where(self.kinds == WORD, codes, CODES[self.kinds])

    def windows(self, size: int = WINDOW) -> np.ndarray:
        """Whether a window of ``size`` words that starts here stays inside its text."""
        return self.owner[:max(0, self.owner.size - size + 1)] == self.owner[size - 1:]

    def telling(self) -> tuple[np.ndarray, np.ndarray]:
        """Which windows have enough ordinary words, and which have placeholders."""
        ordinary = np.cumsum(np.append(0, self.kinds == WORD))
        ordinary = (ordinary[WINDOW:] - ordinary[:-WINDOW])[:max(0, self.owner.size - WINDOW + 1)]
        return self.windows() & (ordinary >= ORDINARY), ordinary < WINDOW

    def slots(self, at: int) -> list[str | None]:
        """The values that placeholders stand for in the window that starts here."""
        found = []
        for i in range(at, at + WINDOW):
            value = None
            if self.kinds[i] != WORD:
                text = self.words[self.which[i]].as_py().decode("utf-8", "replace")
                kind = AMOUNTS if self.kinds[i] != NAME else OPENING if self.opening[i] else NAMED
                value = kind + (text.strip(EDGES) or text).lower()
            found.append(value)
        return found


def window_hashes(codes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """One hash per window of ``size`` words."""
    total = np.full(max(0, codes.size - size + 1), size, np.uint64)
    for i in range(size):
        total = (total ^ codes[i:i + total.size]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total


def _in_slices(batch: pa.RecordBatch, key: str) -> Iterator[tuple[np.ndarray, Words]]:
    """The batch's ids and words, ``TEXT_AT_ONCE`` bytes of text or one longer text at a time."""
    ids, texts, size, start = batch.column(key).to_numpy(), [], 0, 0
    for at, text in enumerate(batch.column("text")):
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= TEXT_AT_ONCE or at == len(ids) - 1:
            yield ids[start:at + 1], Words(texts)
            texts, size, start = [], 0, at + 1


ITEM = "item_id long, view int, item_position long, item_windows long, window long, item_slots array<string>, size int"
FOUND = "doc_id long, position long, window long, slots array<string>"


def item_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the items, in both views; ``item_windows`` is their number in the view."""
    for batch in batches:
        for ids, words in _in_slices(batch, "item_id"):
            lengths = np.bincount(words.owner, minlength=ids.size)
            telling, changed = words.telling()
            views = [(0, WINDOW, words.windows(), words.codes)]
            views += [(0, size, words.windows(size) & (lengths[words.owner[:words.owner.size - size + 1]] == size),
                       words.codes) for size in range(1, WINDOW) if (lengths == size).any()]
            if changed.any():
                has_values = np.bincount(words.owner, words.kinds != WORD, ids.size) > 0
                views.append((1, WINDOW, telling & has_values[words.owner[:telling.size]], words.template))
            for view, size, there, codes in views:
                at = np.flatnonzero(there)
                owner = words.owner[at]
                slots = [words.slots(i) for i in at.tolist()] if view else [None] * at.size
                yield pa.record_batch({
                    "item_id": ids[owner], "view": np.full(at.size, view, np.int32), "item_position": words.place[at],
                    "item_windows": np.bincount(owner, minlength=ids.size)[owner],
                    "window": window_hashes(codes, size)[at].view(np.int64),
                    "item_slots": pa.array(slots, pa.list_(pa.string())), "size": np.full(at.size, size, np.int32)})


def document_windows(bitmap, short: list[int]):
    """The documents' windows that the bitmap lets through; ``short`` are the lengths of items below WINDOW."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, words in _in_slices(batch, "doc_id"):
                telling, changed = words.telling()
                views = [(size, words.windows(size), words.codes) for size in (WINDOW, *short)]
                for i, (size, there, codes) in enumerate([*views, (WINDOW, telling & changed, words.template)]):
                    hashes = window_hashes(codes, size)
                    bit = (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
                    at = np.flatnonzero(there & (bitmap.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool))
                    slots = [words.slots(k) for k in at.tolist()] if i == len(views) else [None] * at.size
                    yield pa.record_batch({
                        "doc_id": ids[words.owner[at]], "position": words.place[at], "window": hashes[at].view(np.int64),
                        "slots": pa.array(slots, pa.list_(pa.string()))})
    return of_batches


def rarest(items: DataFrame, found: DataFrame, min_share: float) -> DataFrame:
    """(item_id, window): of each item and view, the windows that fewest documents have.

    They are one more than can be missing from a leak.
    """
    common = found.groupBy("window").agg(F.count(F.lit(1)).alias("times"))
    order = Window.partitionBy("item_id", "view").orderBy("times", "item_position")
    missing = F.col("item_windows") - F.ceil(F.col("item_windows") * min_share - 1e-9)
    return (items.join(common, "window", "left").fillna(0, ["times"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= missing + 1).select("item_id", "window").distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, share, changed_values): benchmark items found in documents.

    ``share`` is the part of the item's windows found in the document under
    consistent names, at least ``min_share``.  ``changed_values`` counts the
    values that differ from the item's.  Rows without an id or words, in either
    table, match nothing; repeated rows count once.  Other columns are ignored.
    """
    spark = docs.sparkSession

    def rows(table: DataFrame, key: str) -> DataFrame:
        return table.select(F.col(key).cast("long").alias(key), F.col("text").cast("binary").alias("text")).where(
            F.col(key).isNotNull())

    items = written(rows(benchmark, "item_id").mapInArrow(item_windows, ITEM).distinct(), "item-windows")
    # At most 2^BITMAP_BITS / 8 bytes, whatever the benchmark holds.
    place = F.shiftrightunsigned("window", 64 - BITMAP_BITS)
    used = (items.select(F.shiftright(place, 3).alias("byte"), place.bitwiseAND(F.lit(7)).cast("int").alias("bit"))
            .groupBy("byte").agg(F.bit_or(F.expr("shiftleft(1, bit)")).alias("bits")).toPandas())
    short = [r[0] for r in items.where(F.col("size") < WINDOW).select("size").distinct().orderBy("size").collect()]
    bitmap = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    bitmap[used["byte"].to_numpy(np.int64)] = used["bits"].to_numpy(np.uint8)
    found = written(rows(docs, "doc_id").mapInArrow(document_windows(spark.sparkContext.broadcast(bitmap), short), FOUND),
                    "found-windows")
    candidates = found.join(rarest(items, found, min_share), "window").select("doc_id", "item_id").distinct()
    pairs = F.filter(F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc")),
                     lambda p: p["item"].isNotNull())
    pairs = F.coalesce(pairs, F.array().cast("array<struct<item: string, doc: string>>"))
    # One row per passage: the windows of an item that line up with a document at one offset.
    passages = (found.join(candidates, "doc_id").join(items, ["item_id", "window"])
                .groupBy("doc_id", "item_id", "view", "item_windows",
                         (F.col("position") - F.col("item_position")).alias("at"))
                .agg(F.collect_set("item_position").alias("positions"),
                     F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")))

    def values(kind: Column) -> Column:
        """The pairs of a kind, without the kinds."""
        return F.array_distinct(F.transform(kind, lambda p: F.struct(
            F.substring(p["item"], 2, 1 << 30).alias("item"), F.substring(p["doc"], 2, 1 << 30).alias("doc"))))

    def is_opening(p: Column) -> Column:
        return p["item"].startswith(OPENING) | F.coalesce(p["doc"].startswith(OPENING), F.lit(False))

    passages = passages.select(
        "*", values(F.filter("pairs", lambda p: p["item"].startswith(NAMED) & ~is_opening(p))).alias("names"),
        values(F.filter("pairs", is_opening)).alias("openings"), values(F.col("pairs")).alias("values"))
    # A word that starts a sentence is held to the mapping if it is one of the names elsewhere.
    passages = passages.withColumn("names", F.array_union("names", F.filter("openings", lambda p: (
        F.array_contains("names.item", p["item"]) | F.array_contains("names.doc", p["doc"])))))
    one_to_one = ((F.size(F.array_distinct(F.col("names.item"))) == F.size("names"))
                  & (F.size(F.array_distinct(F.col("names.doc"))) == F.size("names")))
    # Of an item this short too little is left otherwise: "Rome is the capital of Italy" would pass for a question.
    same_openings = (F.col("item_windows") >= WINDOW) | F.forall("openings", lambda p: p["item"] == p["doc"])
    changed = F.size(F.filter("values", lambda p: ~p["item"].eqNullSafe(p["doc"])))
    by_view = (passages.where(one_to_one & ((F.col("view") == 0) | same_openings))
               .select("doc_id", "item_id", "view", "item_windows", changed.alias("changed"),
                       F.explode("positions").alias("p"))
               .groupBy("doc_id", "item_id", "view", "item_windows")
               .agg((F.count_distinct("p") / F.col("item_windows")).alias("share"), F.max("changed").alias("changed"))
               .where(F.col("share") >= min_share))
    best = F.min_by(F.struct("share", "changed"), F.struct("view"))
    return by_view.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.share", F.col("best.changed").alias("changed_values"))
