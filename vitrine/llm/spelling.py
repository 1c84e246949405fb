"""Spelling variants: words one letter apart, and the form each of them stands for.

One inserted, deleted or replaced letter changes how often the letters of each
group (``GROUPS``) occur in a word by one at most in each direction.  So the
words are arranged in a trie by their counts, one group per level.  The search
for a word's neighbours goes down this trie with a budget of one letter too
many and one too few, leaves a branch once either is overdrawn, and compares
letters only at the leaves.

The trie is spread over the cluster by its upper levels: a task holds the words
below one node, and every word is sent to the nodes that it can reach within
its budget.  The upper part is as deep as it takes to keep each node's words
under ``node_words``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import written
from vitrine.llm.batches import whole_groups
from vitrine.llm.words import word_counts

# Letters that are counted together, in the order of the trie's levels; the last
# group also takes every letter that is not named here.
GROUPS = ["eèéêë", "aàáâãäåæ", "nñ", "iìíîïyýÿ", "t", "oòóôõöøœ", "r", "sß", "h", "l", "dðþ", "uùúûüw", "cçm", "gfpb",
          "vkxjqz"]
LEVEL_BITS = 4
HIGHEST = (1 << LEVEL_BITS) - 1
STATES_AT_ONCE = 1 << 17
WIDTH = 32

LEVEL_OF = np.full(256, len(GROUPS) - 1, np.uint8)
for _level, _letters in enumerate(GROUPS):
    for _letter in _letters:
        if ord(_letter) < 256:
            LEVEL_OF[ord(_letter)] = _level


def letter_counts(words: list[bytes]) -> np.ndarray:
    """Per word (Latin-1) and level, how many of its letters belong to the level's group."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    levels = LEVEL_OF[np.frombuffer(b"".join(words), np.uint8)]
    cells = np.repeat(np.arange(len(words)), lengths) * len(GROUPS) + levels
    return np.bincount(cells, minlength=len(words) * len(GROUPS)).reshape(-1, len(GROUPS))


def node_codes(counts: np.ndarray) -> np.ndarray:
    """Counts (those over 15 as 15) as one number, the first level highest."""
    shifts = LEVEL_BITS * np.arange(counts.shape[1])[::-1]
    return (np.minimum(counts, HIGHEST) << shifts).sum(axis=1)


def reachable(counts: np.ndarray) -> Iterator[np.ndarray]:
    """``counts`` with every change that one letter can make: none, one more, one fewer, or one of each."""
    levels = range(counts.shape[1])
    for more in [None, *levels]:
        for fewer in [None, *levels]:
            if more is None or more != fewer:
                changed = counts.copy()
                if more is not None:
                    changed[:, more] += 1
                if fewer is not None:
                    changed[:, fewer] -= 1
                yield changed


def one_letter_apart(a: bytes, b: bytes) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


class Letters:
    """Words as two matrices, aligned left and right, to compare many pairs at once."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        short = [w if len(w) <= WIDTH else b"" for w in words]
        self.left = np.array([w.ljust(WIDTH, b" ") for w in short], f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH)
        self.right = np.array([w.rjust(WIDTH, b" ") for w in short], f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH)

    def apart(self, i: np.ndarray, others: Letters, j: np.ndarray) -> np.ndarray:
        """For each pair, whether the words are exactly one letter apart."""
        shorter = np.minimum(self.lengths[i], others.lengths[j])
        longer = np.maximum(self.lengths[i], others.lengths[j])
        # The words are as long as their equal start and equal end together, but for one letter.
        start = np.argmax(np.pad(self.left[i] != others.left[j], ((0, 0), (0, 1)), constant_values=True), axis=1)
        end = np.argmax(np.pad((self.right[i] != others.right[j])[:, ::-1], ((0, 0), (0, 1)), constant_values=True),
                        axis=1)
        found = (longer - shorter <= 1) & (start < WIDTH) & (np.minimum(start, shorter) + end >= longer - 1)
        for at in np.flatnonzero(longer > WIDTH):
            found[at] = one_letter_apart(self.words[i[at]], others.words[j[at]])
        return found


class Trie:
    """Words arranged by their letter counts, one group of letters per level."""

    def __init__(self, words: list[bytes]):
        counts = letter_counts(words)
        self.order = np.lexsort(counts.T[::-1])
        self.letters = Letters([words[i] for i in self.order])
        counts = counts[self.order]
        self.base = int(counts.max(initial=0)) + 3
        # Per level, every node as parent * base + count, ascending; a node's number is its place there.
        self.levels, node = [], np.zeros(len(words), np.int64)
        for level in range(counts.shape[1]):
            keys, node = np.unique(node * self.base + counts[:, level], return_inverse=True)
            self.levels.append(keys)
        self.first = np.append(np.flatnonzero(np.diff(node, prepend=-1)), len(words))

    def neighbours(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (place in ``words``, place in the trie) of words one letter apart."""
        asked, counts = Letters(words), np.minimum(letter_counts(words), self.base - 2)
        start = np.arange(len(words))
        # Blocks of searches that stand on one level; the deepest block moves on first.
        waiting = [(0, start[at:at + STATES_AT_ONCE]) for at in range(0, len(words), STATES_AT_ONCE)]
        waiting = [(level, who, np.zeros_like(who), np.ones((2, who.size), bool)) for level, who in waiting]
        while waiting:
            level, who, node, budget = waiting.pop()
            if who.size > STATES_AT_ONCE:
                half = who.size // 2
                waiting += [(level, who[:half], node[:half], budget[:, :half]),
                            (level, who[half:], node[half:], budget[:, half:])]
            elif level == len(self.levels):
                yield from self._verified(asked, who, node)
            elif who.size:
                waiting.append((level + 1, *self._step(level, who, node, budget, counts[who, level])))

    def _step(self, level: int, who: np.ndarray, node: np.ndarray, budget: np.ndarray,
              count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The searches that go on: with the word's own count, one more (surplus) or one fewer (deficit)."""
        keys, ways = self.levels[level], []
        for change, spent in ((0, None), (1, 0), (-1, 1)):
            can = np.flatnonzero((count + change >= 0) & (True if spent is None else budget[spent]))
            key = node[can] * self.base + count[can] + change
            at = np.minimum(np.searchsorted(keys, key), keys.size - 1)
            hit = keys[at] == key
            left = budget[:, can[hit]]
            if spent is not None:
                left[spent] = False
            ways.append((who[can[hit]], at[hit], left))
        return tuple(np.concatenate(parts, axis=-1) for parts in zip(*ways))

    def _verified(self, asked: Letters, who: np.ndarray, leaf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = self.first[leaf + 1] - self.first[leaf]
        ends = np.cumsum(sizes)
        at = 0
        while at < who.size:
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + STATES_AT_ONCE)))
            size = sizes[at:upto]
            i = np.repeat(who[at:upto], size)
            j = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(
                self.first[leaf[at:upto]], size)
            near = asked.apart(i, self.letters, j)
            yield i[near], j[near]
            at = upto


def _depth(words: DataFrame, node_words: int) -> int:
    """Upper levels needed to leave at most ``node_words`` words below each node (all levels if none do)."""
    levels = F.sequence(F.lit(1), F.lit(len(GROUPS)))
    kept = words.select("code", F.explode(levels).alias("depth")).withColumn(
        "node", F.expr(f"shiftright(code, {LEVEL_BITS} * ({len(GROUPS)} - depth))"))
    largest = kept.groupBy("depth", "node").count().groupBy("depth").agg(F.max("count").alias("words")).collect()
    return min((d for d, n in largest if n <= node_words), default=len(GROUPS))


def near_words(words: DataFrame, node_words: int = 1 << 15) -> DataFrame:
    """(word, n_near, best): of the words that have others one letter away, how many and the most frequent one.

    ``words`` has each word once, with its count n.  ``best`` is a struct of n
    and word; of equally frequent words it is the first in code-point order.
    """
    def with_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
            yield pa.record_batch({"word": batch.column("word"), "n": batch.column("n"),
                                   "code": node_codes(letter_counts(texts))})

    coded = written(words.select("word", F.col("n").cast("long").alias("n"))
                    .mapInArrow(with_codes, "word string, n long, code long"), "letter-counts")
    depth = _depth(coded, node_words)
    below = LEVEL_BITS * (len(GROUPS) - depth)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word under its own node, and as a search under all nodes that it can reach."""
        for batch in batches:
            counts = letter_counts([w.encode("latin-1") for w in batch.column("word").to_pylist()])[:, :depth]
            yield pa.record_batch({"node": node_codes(counts), "asks": np.zeros(len(counts), bool),
                                   "word": batch.column("word"), "n": batch.column("n")})
            options = [(np.flatnonzero((c >= 0).all(axis=1)), c) for c in reachable(counts)]
            who = np.concatenate([w for w, _ in options])
            node = np.concatenate([node_codes(c[w]) for w, c in options])
            # Counts over 15 share a code, so two changes can lead to the same node: ask there once.
            once = np.unique(np.stack([who, node]), axis=1)
            for at in range(0, once.shape[1], STATES_AT_ONCE):
                who, node = once[:, at:at + STATES_AT_ONCE]
                rows = batch.take(pa.array(who))
                yield pa.record_batch({"node": node, "asks": np.ones(who.size, bool), "word": rows.column("word"),
                                       "n": rows.column("n")})

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["node"]):
            nodes, asks = table.column("node").to_numpy(), table.column("asks").to_numpy()
            texts = np.array([w.encode("latin-1") for w in table.column("word").to_pylist()], object)
            n = table.column("n").to_numpy()
            starts = np.append(np.flatnonzero(np.diff(nodes, prepend=nodes[0] - 1)), nodes.size)
            for a, b in zip(starts, starts[1:]):
                held = a + int(np.searchsorted(asks[a:b], True))
                if held > a:
                    yield from _answers(texts[a:held], n[a:held], texts[held:b])

    answers = (coded.select("word", "n").mapInArrow(placed, "node long, asks boolean, word string, n long")
               .repartition("node").sortWithinPartitions("node", "asks")
               .mapInArrow(searched, "word string, n_near long, best_n long, best_word string"))
    first = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best_word").alias("word")))
    return (answers.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.n")).alias("n"), F.col("best.word").alias("word"))
                    .alias("best")))


def _answers(held: np.ndarray, n: np.ndarray, asking: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per word that asks and has neighbours among ``held``: their number and the best of them."""
    trie = Trie(held.tolist())
    # Places of the trie's words by falling count, then code points.
    rank = np.empty(len(held), np.int64)
    by_rank = sorted(range(len(held)), key=lambda i: (-n[trie.order[i]], trie.letters.words[i]))
    rank[by_rank] = np.arange(len(held))
    n_near, best = np.zeros(len(asking), np.int64), np.full(len(asking), len(held))
    for i, j in trie.neighbours(asking.tolist()):
        n_near += np.bincount(i, minlength=len(asking))
        np.minimum.at(best, i, rank[j])
    found = np.flatnonzero(n_near)
    if found.size:
        places = [by_rank[r] for r in best[found]]
        yield pa.record_batch({
            "word": pa.array([asking[i].decode("latin-1") for i in found], pa.string()),
            "n_near": n_near[found],
            "best_n": n[trie.order[places]],
            "best_word": pa.array([trie.letters.words[p].decode("latin-1") for p in places], pa.string())})


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached from each word of ``forms`` (word, form) by following forms.

    Every round lets a word jump to where its present root has got to, so a
    chain of k forms takes about log2 k rounds.  Forms must not run in circles.
    """
    now = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = written(now.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        now = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return now


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, factor: int = 5,
                      node_words: int = 1 << 15) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent word in the texts of ``docs``.

    A word's form is the most frequent word one letter away, if that occurs at
    least ``factor`` times as often (else NULL); its root is the last form
    reached from it, or the word itself.  Only words of ``min_letters`` letters
    and ``min_count`` occurrences take part.  A NULL text has no words, and a
    table without such words gives no rows.  Other columns of ``docs`` are
    ignored.
    """
    words = written(word_counts(docs, min_letters).where(F.col("n") >= min_count), "words")
    near = near_words(words, node_words)
    stands_for = F.when(F.col("best.n") >= factor * F.col("n"), F.col("best"))
    found = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), stands_for.alias("best")), "forms")
    last = roots(found.where("best IS NOT NULL").select("word", F.col("best.word").alias("form")))
    return found.join(last, "word", "left").select(
        "word", F.col("best.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("best.n").alias("form_n"))
