"""Exact removal of repeated passages with column-wise suffix sorting.

Every byte covered by a string of ``length`` bytes that also starts earlier in
the collection is removed.  Suffix-sorting the whole text in one place does not
spread over machines, so the text is first cut where its content says so:

1. **Anchors.**  Each window of ``length`` bytes picks its k-gram with the
   smallest hash, the leftmost on a tie.  Equal windows pick the same k-gram at
   the same offset, wherever they stand.  Windows next to each other mostly
   share their anchor.  Anchors whose k-gram stands once in the collection
   cannot hold a repeat and are dropped before any text moves.
2. **Columns.**  The stretches of text around the remaining anchors are short
   documents, aligned at their anchor and spread over tasks by k-gram.  A task
   builds their suffix order column by column from the right: each round
   inserts one symbol of every document, sorts by it on top of the order so far
   (the symbols in that order are the collection's Burrows-Wheeler transform)
   and updates the common prefix of neighbours.  Neighbours that share
   ``length`` bytes hold the same string; all but its first place are removed.
   A k-gram that stands amid very many different texts is a hot key.  Its
   documents are split in two, by whether a window lies mostly before or mostly
   after the k-gram, and spread again by the longer string that all windows of a
   half share; halves that are still hot are split further.  Equal windows
   always meet, since they hold their k-gram at the same place.
3. **Removal.**  The removed spans go back to their documents by key.

A task works on ``SEGMENTS_AT_ONCE`` documents at a time, whole k-gram groups
together.  Copies of one stretch that meet before the shuffle are reduced to
the first of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import written
from vitrine.llm.batches import whole_groups
from vitrine.llm.documents import in_order

GRAM = 32
CHUNK = 1 << 16
SEGMENTS_AT_ONCE = 1 << 15
HOT_SLOTS = 1 << 20  # bounds the table of hot keys that every task gets
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
POSITION = np.uint64((1 << 20) - 1)
# An anchor: its place in its document, how far before it its first and last window start, and the document.
# The zeros of small numbers lie at the outer ends, so that shuffled rows compress well.
ANCHOR = np.dtype([("place", ">u4"), ("before", "u1"), ("after", "u1"), ("order", "<i8")])


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each position on, joining neighbours of doubling size."""
    hashes, base, size = BYTE_CODES[text], BASE, 1
    while size < GRAM:
        hashes = hashes[:-size] * base + hashes[size:]
        base = (base.reshape(1) * base)[0]
        size *= 2
    return hashes


def anchors(text: np.ndarray, ends: np.ndarray, orders: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """K-gram hashes and ANCHOR rows of the documents that lie end to end in ``text``."""
    starts = np.append(0, ends[:-1])
    window = length - GRAM + 1
    grams, rows = [np.empty(0, np.uint64)], [np.empty(0, ANCHOR)]
    for at in range(0, text.size - length + 1, CHUNK):
        hashes = gram_hashes(text[at:at + CHUNK + length - 1])
        # Smallest mixed hash in each window, the leftmost on a tie.
        least = ((hashes ^ (hashes >> np.uint64(29))) * BASE) & ~POSITION
        least |= np.arange(least.size, dtype=np.uint64)
        size = 1
        while 2 * size <= window:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < window:
            least = np.minimum(least[:size - window], least[window - size:])
        last = np.append(np.flatnonzero(least[1:] != least[:-1]), least.size - 1)
        first = np.append(0, last[:-1] + 1)
        place = (least[last] & POSITION).astype(np.int64)
        gram, place, first, last = hashes[place], place + at, first + at, last + at
        # Windows that reach over a document's edge are not windows of the collection.
        doc = np.searchsorted(ends, place, "right")
        first, last = np.maximum(first, starts[doc]), np.minimum(last, ends[doc] - length)
        whole = first <= last
        row = np.empty(int(whole.sum()), ANCHOR)
        row["order"], row["place"] = orders[doc[whole]], (place - starts[doc])[whole]
        row["before"], row["after"] = (place - first)[whole], (place - last)[whole]
        grams.append(gram[whole])
        rows.append(row)
    return np.concatenate(grams), np.concatenate(rows, dtype=ANCHOR)  # else it turns to native byte order


def _binary(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _contents(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column end to end, and where each value ends."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], (offsets[1:] - offsets[0]).astype(np.int64)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:values.size])


def find_anchors(length: int):
    """Documents to (gram, places): one row per batch and k-gram, its ANCHOR rows packed."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, ends = _contents(batch.column("text"))
            grams, rows = anchors(text, ends, batch.column("_order").to_numpy(), length)
            grams >>= np.uint64(16)  # 48 bits tell enough apart: a clash costs a comparison, not a wrong result
            order = np.argsort(grams, kind="stable")
            grams, rows = grams[order], rows[order]
            starts = _changes(grams)
            yield pa.record_batch({"gram": grams[starts].astype(np.int64),
                                   "places": _binary(np.append(starts, grams.size) * ANCHOR.itemsize, rows)})
    return of_batches


def packed(rows: np.ndarray) -> np.ndarray:
    """Place, before and after of ANCHOR rows in one number."""
    return rows["place"].astype(np.int64) << 16 | rows["before"].astype(np.int64) << 8 | rows["after"]


def unpacked(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return at >> 16, at >> 8 & 255, at & 255


def keep_repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors, one row each, whose k-gram stands at two places or more; the rows come sorted by gram."""
    def rows_of(batch: pa.RecordBatch, repeated: np.ndarray) -> pa.RecordBatch:
        data, ends = _contents(batch.column("places"))
        counts = np.diff(np.append(0, ends)) // ANCHOR.itemsize
        kept = np.repeat(repeated | (counts > 1), counts)
        rows = data.view(ANCHOR)[kept]
        grams = np.repeat(batch.column("gram").to_numpy(), counts)[kept]
        return pa.record_batch({"gram": grams, "order": np.ascontiguousarray(rows["order"]), "at": packed(rows)})

    held, held_repeats = None, False  # the last row, until the next gram is known
    for batch in batches:
        if not batch.num_rows:
            continue
        grams = batch.column("gram").to_numpy()
        same = grams[1:] == grams[:-1]
        joins_held = held is not None and held.column("gram")[0].as_py() == grams[0]
        if held is not None:
            yield rows_of(held, np.array([held_repeats or joins_held]))
        repeated = np.append(same, False) | np.append(joins_held, same)
        yield rows_of(batch.slice(0, batch.num_rows - 1), repeated[:-1])
        held, held_repeats = batch.slice(batch.num_rows - 1), bool(repeated[-1])
    if held is not None:
        yield rows_of(held, np.array([held_repeats]))


SEGMENTS = "gram long, order long, at long, segment binary"


def cut_segments(length: int):
    """Documents with their anchors to the stretches of text around them.

    Of equal stretches in one batch only the first keeps its text; the others
    hold nothing that does not stand earlier, and are spread by document.
    """
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("_anchors")
            fields = lists.flatten()
            gram, at = fields.field("gram").to_numpy().copy(), fields.field("at").to_numpy()
            place, before, after = unpacked(at)
            counts = np.diff(lists.offsets.to_numpy())
            order = np.repeat(batch.column("_order").to_numpy(), counts)
            segments, done = [None] * gram.size, 0
            starts, stops = (place - before).tolist(), (place - after + length).tolist()
            for text, n in zip(batch.column("text").cast(pa.binary()), counts.tolist()):
                text = text.as_py()
                for i in range(done, done + n):
                    segments[i] = text[starts[i]:stops[i]]
                done += n
            yield segment_rows(gram, order, place, before, after, segments)
    return of_batches


def segment_rows(gram: np.ndarray, order: np.ndarray, place: np.ndarray, before: np.ndarray, after: np.ndarray,
                 segments: list[bytes | None]) -> pa.RecordBatch:
    """Rows of SEGMENTS; equal segments aligned alike keep the text of the first alone."""
    seen = set()
    for i in np.lexsort((place, order)).tolist():
        stretch = (segments[i], int(before[i]))
        if stretch in seen:
            segments[i], gram[i] = None, order[i]
        seen.add(stretch)
    return pa.record_batch({"gram": gram, "order": order, "at": place << 16 | before << 8 | after,
                            "segment": pa.array(segments, pa.binary())})


def halve_segments(length: int, level: int):
    """Segments of hot keys to one row for each half of their windows, keyed by what all windows of the half share.

    Windows are told apart by how far before its anchor one starts, 0 to
    ``length - GRAM``.  That range has been halved ``level`` times already.
    """
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = batch.column("order").to_numpy()
            place, before, after = unpacked(batch.column("at").to_numpy())
            least, most = np.zeros_like(before), np.full_like(before, length - GRAM)
            for _ in range(level + 1):
                middle = (least + most + 1) // 2
                upper = after >= middle
                parts = [(least, middle - 1), (middle, most)]  # the lower half of a single distance is empty
                least, most = np.where(upper, middle, least), np.where(upper, most, middle - 1)
            segments = batch.column("segment").to_pylist()
            rows = []
            for low, high in parts:
                first, last = np.minimum(before, high), np.maximum(after, low)
                for i in np.flatnonzero(last <= first).tolist():
                    b, f, t = int(before[i]), int(first[i]), int(last[i])
                    segment = segments[i][b - f:b - t + length]
                    shared = segment[f - int(low[i]):f - int(high[i]) + length]
                    rows.append((xxhash.xxh64_intdigest(shared) >> 1, order[i], place[i], f, t, segment))
            if rows:
                *numbers, pieces = zip(*rows)
                yield segment_rows(*(np.array(n, np.int64) for n in numbers), list(pieces))
    return of_batches


def repeated_windows(columns: np.ndarray, first: np.ndarray, last: np.ndarray, rank: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which each document has a window that stands earlier, or -1.

    ``columns`` holds one symbol of every document per row.  A document's own
    windows start in its columns ``first`` to ``last``; ``rank`` orders places.
    """
    n = rank.size
    order, shared = np.arange(n), np.zeros(n, np.uint8)
    low, high = np.full(n, -1), np.full(n, -1)
    log2 = np.frexp(np.arange(1, n + 1))[1] - 1
    for column in range(len(columns) - 1, -1, -1):
        # Insert this round's symbols: stable by symbol, so the order so far breaks ties.
        transform = columns[column][order]
        moved = np.argsort(transform, kind="stable")
        # Common prefix of new neighbours: one more than the least over the gap between them.
        least = [shared]
        while 2 << (len(least) - 1) <= n:
            half = 1 << (len(least) - 1)
            least.append(np.minimum(least[-1][:-half], least[-1][half:]))
        levels = np.zeros((len(least), n), np.uint8)
        for level, values in enumerate(least):
            levels[level, :values.size] = values
        before, here = moved[:-1], moved[1:]
        gap = here - before
        equal = transform[before] == transform[here]
        level = log2[np.where(equal, gap, 1) - 1]
        left = np.where(equal, before + 1, here)
        prefix = np.minimum(levels[level, left], levels[level, here - (1 << level) + 1])
        shared = np.append(0, np.where(equal, prefix + 1, 0)).astype(np.uint8)
        order = order[moved]
        if column > last.max():
            continue
        own = (first[order] <= column) & (column <= last[order])
        starts = np.flatnonzero(shared < length)
        ranks = np.where(own, rank[order], n)
        earliest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, n)))
        removed = order[own & (ranks > earliest)]
        low[removed] = column
        high[removed] = np.maximum(high[removed], column)
    return low, high


def find_repeats(length: int):
    """Segments sorted by gram to the spans of their documents that stand earlier."""
    reach = length - GRAM  # an anchor has this much text of its windows on either side

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["gram"], SEGMENTS_AT_ONCE):
            order = table.column("order").to_numpy()
            place, before, after = unpacked(table.column("at").to_numpy())
            low, high = reach - before, reach - after
            segment = table.column("segment").combine_chunks()
            kept = np.flatnonzero(segment.is_valid().to_numpy(zero_copy_only=False))
            if kept.size > 1:
                data, ends = _contents(segment.take(pa.array(kept)))
                starts = np.append(0, ends[:-1])
                columns = np.zeros((2 * reach + GRAM, kept.size), np.uint8)
                doc = np.repeat(np.arange(kept.size), ends - starts)
                columns[np.arange(data.size) - starts[doc] + low[kept][doc], doc] = data
                rank = np.empty(kept.size, np.int64)
                rank[np.lexsort((place[kept], order[kept]))] = np.arange(kept.size)
                low[kept], high[kept] = repeated_windows(columns, low[kept], high[kept], rank, length)
            else:
                low[kept] = -1
            found = low >= 0
            start = place - reach
            yield pa.record_batch({"order": order[found], "start": (start + low)[found],
                                   "stop": (start + high + length)[found]})
    return of_batches


def merged(spans: np.ndarray) -> np.ndarray:
    """Maximal runs of the given (start, stop) rows."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    until = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > until[:-1])
    return np.column_stack([spans[new, 0], until[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]])


def repeated_spans(segments: DataFrame, length: int, hot_rows: int) -> DataFrame:
    """(order, start, stop) of what stands earlier, with no more than ``hot_rows`` segments of a key in a task.

    Once a half holds windows at a single distance, all of a key's windows are
    equal, and what is left of them are the first of each batch.
    """
    spans = None
    for level in range((length - GRAM).bit_length() + 1):
        segments = written(segments, "segments")
        slot = F.pmod("gram", F.lit(HOT_SLOTS))
        hot = (segments.where("segment IS NOT NULL").groupBy("gram").count().where(F.col("count") > hot_rows)
               .select(slot.alias("_slot")).distinct())
        hot = written(hot.coalesce(1), "hot-keys") if level < (length - GRAM).bit_length() else hot.limit(0)
        split = not hot.isEmpty()
        calm = segments
        if split:
            marked = segments.withColumn("_slot", F.when(F.col("segment").isNotNull(), slot))
            calm = marked.join(F.broadcast(hot), "_slot", "left_anti").select(*segments.columns)
            segments = (marked.join(F.broadcast(hot), "_slot", "left_semi").select(*segments.columns)
                        .sortWithinPartitions("gram").mapInArrow(halve_segments(length, level), SEGMENTS))
        found = (calm.repartition("gram").sortWithinPartitions("gram")
                 .mapInArrow(find_repeats(length), "order long, start long, stop long"))
        spans = found if spans is None else spans.union(found)
        if not split:
            return spans
    return spans


def remove_repeats(docs: DataFrame, length: int = 100, hot_rows: int = 1 << 17) -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans and kept, the UTF-8 bytes left of each text.

    A byte goes when a string of ``length`` bytes covers it that also starts
    earlier: in a document with a smaller doc_id, or earlier in the same one.
    Strings are judged on the input and never cross documents.  ``n_spans``
    counts maximal removed runs.  A NULL text is empty.  Rows that repeat a
    doc_id count as further documents, ordered by text, and rows without a
    doc_id come last.  Columns of these names in ``docs`` are replaced.

    A task holds at most about ``hot_rows`` stretches of text around one
    string; the result does not depend on it.
    """
    if not GRAM < length <= 150:
        raise ValueError("length must be over 32 and at most 150")
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    own = [c for c in docs.columns if c.lower() not in added]
    # Both joins below take the same columns of it, so the texts are shuffled once.
    keyed = in_order(docs.select(*own)).where("_order IS NOT NULL")
    found = (keyed.select("_order", "text").mapInArrow(find_anchors(length), "gram long, places binary")
             .repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(keep_repeated, "gram long, order long, at long")
             .groupBy(F.col("order").alias("_order"))
             .agg(F.collect_list(F.struct("gram", "at")).alias("_anchors")))
    segments = keyed.select("_order", "text").join(found, "_order").mapInArrow(cut_segments(length), SEGMENTS)
    spans = (repeated_spans(segments, length, hot_rows)
             .groupBy(F.col("order").alias("_order"))
             .agg(F.collect_list(F.struct("start", "stop")).alias("_spans")))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text").cast(pa.binary()), batch.column("_spans")):
                text = text.as_py() or b""
                runs = np.empty((0, 2), np.int64)
                if found.is_valid:
                    runs = merged(np.column_stack([found.values.field(c).to_numpy() for c in ("start", "stop")]))
                edges = [0, *runs.ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(text), len(text) - len(kept), len(runs), kept))
            new = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), *map(pa.array, new, kinds)],
                                             names=[*own, *added])

    schema = keyed.select(*own).schema
    for name, kind in zip(added, ("long", "long", "long", "binary")):
        schema = schema.add(name, kind)
    return keyed.join(spans, "_order", "left").mapInArrow(cut, schema)
