"""Training sequences cut from the stream of documents by dynamic programming.

Documents stay in their order.  Their tokens form one stream, and a cut may
fall after a document (free), after a sentence (costs ``sentence_cost``), or,
inside a sentence longer than a window, at its every ``window`` / 8 tokens
(costs ``hard_cost``).  The cheapest cuts minimise these costs plus padding.
For a window that ends at position p, the padding is window - p plus its
start, so the best start is the one with the least (cost so far + start) among
those within reach: a monotone queue holds exactly the candidates, and each
cut enters and leaves it once.  Windows whose length is a power of two need no
padding, and their few possible starts are looked up directly.

Every task packs the documents it reads, so nothing is shuffled, and only the
end of a task's stream can leave a short sequence.  A task decides its cuts a
stretch of about ``STRETCH`` tokens at a time and carries the last window over.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tokens import Pieces, letters_encoder, piece_encoder, tokenizer, word_and_marks

END = 2
STRETCH = 1 << 20
BYTES_AT_ONCE = 1 << 25
SHORT_COST = 16  # of a sequence that is short but needs no padding
PACKED = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


@lru_cache(maxsize=None)
def worker_ids(path: str) -> Pieces:
    """This worker's lookup from words to their ids in bytes, for a tokenizer that ignores case."""
    encode, encode_letters = piece_encoder(path), letters_encoder(path)

    def ids(word: bytes) -> bytes:
        text = word.decode(errors="replace")
        parts = word_and_marks(text)
        if parts and text != parts[0].lower():
            return b"".join(found[part.lower().encode()] for part in parts if part)
        return array("I", (encode_letters if parts else encode)(text)).tobytes()

    found = Pieces(ids)
    return found


def best_cuts(places: list[int], costs: list[int], window: int) -> list[int]:
    """The cheapest increasing cuts from 0 to the last place, at most ``window`` apart.

    ``places`` are the allowed cuts, in order, with neighbours at most
    ``window`` apart, and ``costs`` what each costs besides padding.
    """
    places, costs = [0, *places], [0, *costs]
    at = {place: i for i, place in enumerate(places)}
    exact = [1 << k for k in range(window.bit_length() - 1)]
    total, back = [0] * len(places), [0] * len(places)
    queue = deque([0])
    for i in range(1, len(places)):
        place = places[i]
        while places[queue[0]] < place - window:
            queue.popleft()
        start = queue[0]
        least = total[start] + places[start] + window - place
        # Only the stream's end may be shorter than an eighth of a window.
        for size in exact if i == len(places) - 1 else exact[-3:]:
            j = at.get(place - size)
            if j is not None and total[j] + SHORT_COST < least:
                least, start = total[j] + SHORT_COST, j
        total[i], back[i] = least + costs[i], start
        while queue and total[queue[-1]] + places[queue[-1]] >= total[i] + place:
            queue.pop()
        queue.append(i)
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(places[i])
        i = back[i]
    return cuts[::-1]


def allowed_cuts(ends: np.ndarray, sentences: np.ndarray, window: int, sentence_cost: int,
                 hard_cost: int) -> tuple[list[int], list[int]]:
    """Document ends, sentence ends and, in gaps over a window, hard cuts, with their costs."""
    cost = np.full(ends[-1] + 1, -1)
    cost[sentences] = sentence_cost
    cost[ends] = 0
    places = np.flatnonzero(cost >= 0)
    gaps = np.diff(np.append(0, places))
    for at in np.flatnonzero(gaps > window):
        cost[places[at] - gaps[at] + window // 8:places[at]:window // 8] = hard_cost
    places = np.flatnonzero(cost >= 0)
    return places.tolist(), cost[places].tolist()


def sentence_tokens(path: str) -> np.ndarray:
    """For every token id, whether the token ends a sentence."""
    tok = tokenizer(path)
    ends = np.zeros(tok.get_vocab_size(), bool)
    for word, i in tok.get_vocab().items():
        ends[i] = word.removesuffix("</w>").endswith((".", "!", "?"))
    return ends


def token_ids(texts: pa.Array, pieces: Pieces) -> Iterator[np.ndarray]:
    """Every document's ids, closed by END; each distinct word is looked up once per BYTES_AT_ONCE of text."""
    blocks = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
    for start, stop in zip(edges, edges[1:]):
        block = pc.fill_null(texts.slice(start, stop - start), b"").cast(pa.string(), safe=False)
        split = pc.ascii_split_whitespace(block)
        words = split.flatten().dictionary_encode()
        known = [pieces[word] for word in words.dictionary.cast(pa.binary()).to_pylist()]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids, firsts, word = np.frombuffer(b"".join(known), "<u4"), np.cumsum(sizes) - sizes, words.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[word]))
        stream = ids[np.repeat(firsts[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])]
        of_docs = ends[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))].tolist()
        for a, b in zip(of_docs, of_docs[1:]):
            yield np.append(stream[a:b], np.uint32(END))


def pack(docs: DataFrame, path: str, window: int = 4096, sentence_cost: int = 2, hard_cost: int = 64) -> DataFrame:
    """Pieces of all documents in sequences of at most ``window`` tokens.

    One row per piece: doc_id, start (its document's tokens before it), length,
    doc_tokens (the document's tokens with its end token), sequence_id, offset
    (there) and ids (little-endian unsigned 32-bit).  Every token lies in one
    piece, and the pieces of a sequence follow each other without a gap.  A
    NULL or empty text is its end token alone.  Repeated rows are packed like
    any other.  The tokenizer file at ``path`` must drop white space
    and case.
    """
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ends_sentence = sentence_tokens(path)
        pieces = worker_ids(path)
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, start, doc_tokens, ids still to pack

        def packed(last: bool) -> pa.RecordBatch:
            """Pack what is held; unless it is the last, keep the final window for the next stretch."""
            nonlocal held, sequence
            stream = np.concatenate([ids for *_, ids in held])
            ends = np.cumsum([ids.size for *_, ids in held])
            cuts = best_cuts(*allowed_cuts(ends, np.flatnonzero(ends_sentence[stream]) + 1, window,
                                           sentence_cost, hard_cost), window)
            if not last:
                cuts = cuts[:-1]
            rows, left, doc, from_doc = [], [], 0, 0
            at = 0
            for cut in cuts:
                offset = 0
                while at < cut:
                    doc_id, start, doc_tokens, ids = held[doc]
                    size = min(cut - at, ids.size - from_doc)
                    rows.append((doc_id, start + from_doc, size, doc_tokens, sequence, offset,
                                 ids[from_doc:from_doc + size].tobytes()))
                    at, offset, from_doc = at + size, offset + size, from_doc + size
                    if from_doc == ids.size:
                        doc, from_doc = doc + 1, 0
                sequence += 1
            for doc_id, start, doc_tokens, ids in held[doc:]:
                left.append((doc_id, start + from_doc, doc_tokens, ids[from_doc:]))
                from_doc = 0
            held = left
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds],
                names=[c.split()[0] for c in PACKED.split(", ")])

        waiting = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), token_ids(batch.column("text"), pieces)):
                held.append((doc_id, 0, ids.size, ids))
                waiting += ids.size
                if waiting >= STRETCH:
                    yield packed(last=False)
                    waiting = sum(ids.size for *_, ids in held)
        if held:
            yield packed(last=True)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(of_batches, PACKED))
