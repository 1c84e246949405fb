"""A quality classifier learned without labels.

Several rough labellers each call a document good or bad, or abstain.  How
often they are right is estimated from their agreement alone, by expectation
maximisation over the counts of vote patterns in all documents.  The posterior
of each pattern then serves as a soft label, and a linear scorer over hashed
words and word shapes learns from a sample of documents what the labellers'
patterns look like in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.documents import hash_bound
from vitrine.llm.tokens import Pieces

BAD, GOOD, ABSTAIN = 0, 1, 2
SYMBOLS = b"#*$%&|<>=~^_{}[]\\"
CAPITALS = bytes(range(65, 91))
STOP_WORDS = frozenset(b"the and of to in is that it was for der die das und ist zu den mit von ein "
                       b"le la les de des et un une est que el los las y en por con una del".split())
BUCKETS = 1 << 16
REPEATED, BIAS = BUCKETS, BUCKETS + 1
LETTERS, UPPER, DIGITS = re.compile("[a-zß-öø-ÿ]+"), re.compile("[A-ZÀ-ÖØ-Þ]+"), re.compile("[0-9]+")


def repeated_share(words: list[bytes]) -> float:
    """Share of word pairs that the text already had."""
    pairs = len(words) - 1
    return 1 - len(set(zip(words, words[1:]))) / pairs if pairs > 0 else 0.0


def votes(text: bytes, words: list[bytes], repeated: float) -> tuple[int, ...]:
    """What each labeller says of a text."""
    size, n = len(text), len(words)
    symbols = size - len(text.translate(None, SYMBOLS))
    capitals = size - len(text.translate(None, CAPITALS))
    furniture = text.count(b" | ") + text.count(b"!!")
    sentences = text.count(b".") + text.count(b"?") + text.count(b"!")
    stops = sum(word in STOP_WORDS for word in words)
    return (
        BAD if symbols * 20 > size else ABSTAIN,
        BAD if capitals * 4 > size else ABSTAIN,
        BAD if repeated > 0.5 else ABSTAIN,
        BAD if furniture * 10 > n else ABSTAIN,
        BAD if n > 80 * (sentences + 1) else GOOD if n >= 20 else ABSTAIN,
        GOOD if stops * 10 > n else BAD if n >= 20 and stops * 25 < n else ABSTAIN,
    )


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior of being good for each pattern of votes.

    Labellers err independently given the truth.  For each class a labeller
    has a distribution over its three votes, first set to favour the truth.
    """
    says = np.eye(3)[patterns]  # pattern, labeller, vote
    start = np.array([[0.5, 0.1, 0.4], [0.02, 0.38, 0.6]])
    chance = np.repeat(start[:, None], patterns.shape[1], axis=1)  # class, labeller, vote
    prior = np.array([0.1, 0.9])
    for _ in range(rounds):
        log = np.log(prior) + np.einsum("plv,clv->pc", says, np.log(chance))
        posterior = np.exp(log - log.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        weight = posterior * counts[:, None]
        prior = (weight.sum(axis=0) + 1) / (counts.sum() + 2)
        chance = np.einsum("pc,plv->clv", weight, says) + start[:, None]
        chance /= chance.sum(axis=2, keepdims=True)
    return posterior[:, 1]


@lru_cache(maxsize=1 << 17)
def word_buckets(word: bytes) -> tuple[int, int]:
    """Hash buckets of a word and of its shape, such as ``A.`` or ``a%``."""
    shape = DIGITS.sub("0", UPPER.sub("A", LETTERS.sub("a", word.decode(errors="replace"))))
    return (xxhash.xxh32_intdigest(word.lower()) % BUCKETS, xxhash.xxh32_intdigest("shape " + shape) % BUCKETS)


def features(words: list[bytes], repeated: float) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text with their shares of its words."""
    used, counts = np.unique(np.array([b for w in words for b in word_buckets(w)], np.int64), return_counts=True)
    return np.append(used, [REPEATED, BIAS]), np.append(counts / max(1, len(words)), [repeated, 1.0])


def fit_scorer(buckets: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray,
               rounds: int = 300, rate: float = 0.5) -> np.ndarray:
    """Logistic regression on soft labels, by gradient steps scaled per weight."""
    weights, squares = np.zeros(BUCKETS + 2), np.full(BUCKETS + 2, 1e-8)
    if not buckets:
        return weights
    starts = np.cumsum([0, *map(len, buckets[:-1])])
    doc = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    bucket, share = np.concatenate(buckets), np.concatenate(shares)
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-np.add.reduceat(weights[bucket] * share, starts)))
        gradient = np.bincount(bucket, (score - labels)[doc] * share, BUCKETS + 2) / len(labels) + 1e-6 * weights
        squares += gradient ** 2
        weights -= rate * gradient / np.sqrt(squares)
    return weights


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def _count_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column("text"):
            text = text.as_py()
            words = text.split()
            found.append("".join(map(str, votes(text, words, repeated_share(words)))))
        yield pa.record_batch({"pattern": pa.array(found, pa.string())})


def _sample_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py()
            words = text.split()
            repeated = repeated_share(words)
            rows.append(("".join(map(str, votes(text, words, repeated))), *features(words, repeated)))
        if rows:
            pattern, buckets, shares = zip(*rows)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "pattern": pa.array(pattern),
                                   "buckets": pa.array(buckets, pa.list_(pa.int64())),
                                   "shares": pa.array(shares, pa.list_(pa.float64()))})


def fit(docs: DataFrame, sample_docs: int = 2000) -> np.ndarray:
    """Weights of the scorer; patterns count all of ``docs``, the scorer sees up to ``sample_docs`` of them.

    The sample is the documents with the smallest hash of doc_id, one row of each.
    """
    texts = _texts(docs)
    counted = texts.mapInArrow(_count_votes, "pattern string").groupBy("pattern").count().toPandas()
    if counted.empty:
        return np.zeros(BUCKETS + 2)
    posterior = dict(zip(counted["pattern"], fit_labellers(
        np.array([list(map(int, p)) for p in counted["pattern"]]), counted["count"].to_numpy(float))))
    bound = hash_bound(texts.agg(F.approx_count_distinct("doc_id")).first()[0], sample_docs)
    chosen = (texts.select("doc_id").where(F.xxhash64("doc_id") <= bound).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    sample = (texts.join(F.broadcast(chosen), "doc_id", "left_semi")
              .mapInArrow(_sample_features, "doc_id long, pattern string, buckets array<long>, shares array<double>")
              .groupBy("doc_id").agg(F.min(F.struct("pattern", "buckets", "shares")).alias("row"))
              .select("doc_id", "row.*").toPandas().sort_values("doc_id"))
    return fit_scorer(list(sample["buckets"]), list(sample["shares"]),
                      np.array([posterior[p] for p in sample["pattern"]]))


def score_quality(docs: DataFrame, sample_docs: int = 2000, min_score: float = 0.5) -> DataFrame:
    """(doc_id, quality, kept) of every row: the chance that the document is good, and whether it suffices.

    A NULL or empty text scores what the scorer gives a text without words and
    is never kept.  Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, sample_docs))

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        worth = Pieces(lambda word: sum(weights[b] for b in word_buckets(word)))
        for batch in batches:
            scores, kept = [], []
            for text in batch.column("text"):
                words = text.as_py().split()
                total = (sum(map(worth.__getitem__, words)) / max(1, len(words))
                         + weights[REPEATED] * repeated_share(words) + weights[BIAS])
                scores.append(float(1 / (1 + np.exp(-total))))
                kept.append(bool(words) and scores[-1] >= min_score)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "quality": pa.array(scores, pa.float64()),
                                   "kept": pa.array(kept, pa.bool_())})

    return _texts(docs).mapInArrow(of_batches, "doc_id long, quality double, kept boolean")
