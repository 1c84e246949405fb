"""Words of Latin letters in texts, cut out for a whole batch of documents at a time.

A word is a maximal run of A-Z, a-z and the code points U+00C0 to U+00FF.  All
of them have one byte in Latin-1, so a text in that encoding has one byte per
code point, and word boundaries come from comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = 32
TEXT_AT_ONCE = 1 << 24
# A-Z become a-z, other letters stay, and everything else separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else SPACE for c in range(256))


def one_byte_each(text: bytes | None) -> bytes:
    """The letters of a UTF-8 text, A-Z in lower case, with one space for every other code point."""
    return (text or b"").decode("utf-8", "replace").encode("latin-1", "replace").translate(LETTERS)


def runs(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in what ``one_byte_each`` gives."""
    inside = np.concatenate([[False], letters != SPACE, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def distinct_words(letters: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words (as Latin-1 bytes) and, for each word in turn, which of them it is."""
    starts, ends = runs(letters)
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    kept = letters[letters != SPACE]
    found = pa.Array.from_buffers(pa.binary(), starts.size, [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    coded = found.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def slices(texts: Iterable[bytes | None]) -> Iterator[bytes]:
    """Texts joined by spaces, about ``TEXT_AT_ONCE`` bytes at a time; a longer text comes alone."""
    held, size = [], 0
    for text in texts:
        held.append(one_byte_each(text))
        size += len(held[-1]) + 1
        if size >= TEXT_AT_ONCE:
            yield b" ".join(held)
            held, size = [], 0
    if held:
        yield b" ".join(held)


def word_counts(docs: DataFrame, min_letters: int = 1) -> DataFrame:
    """(word, n): how often each word of ``min_letters`` letters or more stands in ``docs``.

    Words are compared with A-Z in lower case.  A NULL text has none.  Columns
    other than text are ignored.
    """
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for joined in slices(t.as_py() for t in batch.column("text")):
                words, which = distinct_words(np.frombuffer(joined, np.uint8))
                counts = np.bincount(which, minlength=len(words))
                long = [(w.decode("latin-1"), n) for w, n in zip(words.to_pylist(), counts.tolist())
                        if len(w) >= min_letters]
                if long:
                    names, n = zip(*long)
                    yield pa.record_batch({"word": pa.array(names, pa.string()), "n": pa.array(n, pa.int64())})

    return (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(of_batches, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))
