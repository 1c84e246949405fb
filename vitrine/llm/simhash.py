"""Near-duplicate documents by 64-bit SimHash fingerprints and pigeonring filtering.

A fingerprint is cut into one segment more than the largest bit distance d,
laid out as a ring.  If two fingerprints differ in at most d bits, some start
segment exists from which every chain of l segments differs in at most
floor(l * d / (d + 1)) = l - 1 bits (the pigeonring principle).  So the start
segment is equal, and the next one differs in at most one bit, which leaves
one of its halves equal as well.  Fingerprints therefore meet by a plain key
of one and a half segments, and a pair has to keep within every chain's
budget before its full distance counts.

Equal fingerprints are collapsed before the search.  Inside a bucket, linked
fingerprints are reported as members of a group, never as pairs, and a bucket
over ``block_rows`` is split into blocks that meet pairwise in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.config import written
from vitrine.llm.batches import whole_groups
from vitrine.operators.components import connected_components

BITS = 64
SHINGLES_AT_ONCE = 1 << 14


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the XXH64 (seed 42) of each word shingle; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text shorter than one shingle counts as a single shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1]).tolist()
    ends = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``; a NULL text has fingerprint 0."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(found, pa.int64())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(of_batches, "doc_id long, fingerprint long"))


def segments(max_distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the ring's segments."""
    cuts = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _bits(column: str, low: int, width: int) -> Column:
    return F.shiftrightunsigned(column, low).bitwiseAND(F.lit((1 << width) - 1))


def chain_keys(max_distance: int) -> Column:
    """Array of (band, value): for each start segment, its bits with either half of the next one."""
    ring = segments(max_distance)
    keys = []
    for start, (low, width) in enumerate(ring):
        next_low, next_width = ring[(start + 1) % len(ring)]
        half = next_width // 2
        for side, (at, size) in enumerate([(next_low, half), (next_low + half, next_width - half)]):
            value = F.shiftleft(_bits("fingerprint", low, width), size).bitwiseOR(_bits("fingerprint", at, size))
            keys.append(F.struct(F.lit(2 * start + side).alias("band"), value.alias("value")))
    return F.array(*keys)


def chain_masks(max_distance: int, start: int) -> np.ndarray:
    """Masks of the chains of 1, 2, ... segments from ``start``; chain l may differ in l - 1 bits."""
    ring = segments(max_distance)
    mask, masks = 0, []
    for step in range(len(ring)):
        low, width = ring[(start + step) % len(ring)]
        mask |= ((1 << width) - 1) << low
        masks.append(mask)
    return np.array(masks, np.uint64)


def within_budgets(differing: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Which XORs keep every chain within its budget; the last chain is the full distance."""
    kept = np.arange(differing.size)
    for budget, mask in enumerate(masks):
        kept = kept[np.bitwise_count(differing[kept] & mask) <= budget]
    return kept


def linked_groups(values: np.ndarray, masks: np.ndarray) -> Iterator[np.ndarray]:
    """Connected groups of two or more distinct fingerprints of one bucket.

    Each fingerprint is compared with those not reached yet, so a dense group
    of copies is used up after a few steps.
    """
    left = values
    while left.size > 1:
        group, left = [left[:1]], left[1:]
        waiting = [group[0]]
        while waiting and left.size:
            found = waiting.pop()
            for value in found:
                near = within_budgets(left ^ value, masks)
                if near.size:
                    waiting.append(left[near])
                    group.append(left[near])
                    left = np.delete(left, near)
                if not left.size:
                    break
        if len(group) > 1:
            yield np.concatenate(group)


def links(distinct: DataFrame, max_distance: int = 4, block_rows: int = 1 << 18) -> DataFrame:
    """(node, group): fingerprints of a group are connected by steps of at most ``max_distance`` bits."""
    keyed = distinct.select("fingerprint", F.inline(chain_keys(max_distance)))
    large = (keyed.groupBy("band", "value").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
             .where("blocks > 1"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long")))
                      .otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = (keyed.join(large, ["band", "value"], "left")
              .select("band", "value", "fingerprint", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
              .select("band", "value", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high"), "fingerprint"))
    masks = [chain_masks(max_distance, start) for start in range(max_distance + 1)]
    keys = ["band", "value", "low", "high"]

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            columns = [table.column(k).to_numpy() for k in keys]
            values = table.column("fingerprint").to_numpy().astype(np.uint64)
            starts = np.append(0, np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1)
            ends = np.append(starts[1:], values.size)
            nodes, groups = [], []
            for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
                for group in linked_groups(values[a:b], masks[columns[0][a] // 2]):
                    nodes.append(group)
                    groups.append(np.full(group.size, group[0]))
            if nodes:
                yield pa.record_batch({"node": np.concatenate(nodes).view(np.int64),
                                       "group": np.concatenate(groups).view(np.int64)})

    return (placed.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(of_batches, "node long, group long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_distance`` differing bits.  Texts without words share fingerprint 0
    and are linked like any other.  A row with a NULL doc_id takes part in the
    links but never names a component unless no row of it has an id.  Other
    columns of ``docs`` are ignored.
    """
    found = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(links(distinct.select("fingerprint"), max_distance))
    members = (distinct.join(labels, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")))
    firsts = members.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return (found.join(members.join(firsts, "label").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
