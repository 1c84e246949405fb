"""Language of texts by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.documents import hash_bound

SIZES = (2, 3)
BUCKETS = 1 << 16
UNKNOWN = "und"
BLOCK = 1 << 18


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of the text's n-grams, a block at a time; a space stands at either end."""
    text = f" {text.lower()} "
    for at in range(0, len(text), BLOCK):
        part = text[at:at + BLOCK + max(SIZES) - 1]
        points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        found = []
        for size in SIZES:
            n = min(BLOCK, points.size - size + 1)
            if n > 0:
                mixed = np.full(n, size, np.uint32)
                for i in range(size):
                    mixed = (mixed ^ points[i:i + n]) * np.uint32(0x9E3779B1)
                found.append(mixed >> np.uint32(16))
        yield np.concatenate(found) if found else np.empty(0, np.uint32)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, bucket, n) over all texts of a task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            if has_letter(text.as_py()):
                total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in gram_buckets(text.as_py()):
                    total += np.bincount(buckets, minlength=BUCKETS)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.record_batch({"lang": pa.array([lang] * used.size, pa.string()), "bucket": used, "n": total[used]})


def learn(labelled: DataFrame, per_language: int = 1000,
          max_languages: int = 200) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities, one row per bucket.

    Learns from up to ``per_language`` rows of each value of ``lang``, those
    with the smallest hash of doc_id; rows without text or lang are left out.
    Only the ``max_languages`` values with the most documents are learned, so
    that misspelt labels do not make the model grow.  Languages count as
    equally likely beforehand.
    """
    usable = labelled.select("doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = (usable.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("n"))
             .orderBy(F.desc("n"), "lang").limit(max_languages).collect())
    bounds = labelled.sparkSession.createDataFrame(
        [(r.lang, hash_bound(r.n, per_language)) for r in sizes], "lang string, _bound long")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").join(F.broadcast(bounds), "lang")
              .where(F.xxhash64("doc_id") <= F.col("_bound")).select("doc_id", "lang").distinct()
              .withColumn("_place", F.row_number().over(by_hash))
              .where(F.col("_place") <= per_language).select("doc_id", "lang"))
    counted = (usable.join(chosen, ["doc_id", "lang"], "left_semi").select("lang", "text")
               .mapInArrow(_count_grams, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counted["lang"].unique())
    counts = np.ones((BUCKETS, len(langs)))
    counts[counted["bucket"].to_numpy(int), np.searchsorted(langs, counted["lang"].to_numpy(str))] += counted["n"]
    return langs, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred and score, the prediction's posterior probability.

    A text that is NULL or has no letter, or a model without languages, gives
    ``und`` with score 0.  Columns of these names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    own = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, log_probs = shared.value
        for batch in batches:
            named = []
            sums = np.zeros((batch.num_rows, len(langs)))
            for row, text in enumerate(batch.column("text")):
                known = bool(langs) and has_letter(text.as_py())
                if known:
                    for buckets in gram_buckets(text.as_py()):
                        sums[row] += log_probs.take(buckets, axis=0).sum(axis=0)
                named.append(known)
            best = sums.argmax(axis=1) if langs else np.zeros(batch.num_rows, int)
            scores = 1 / np.exp(sums - sums.max(axis=1, initial=-np.inf, keepdims=True)).sum(axis=1) if langs else best
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in own),
                 pa.array([langs[b] if k else UNKNOWN for b, k in zip(best, named)], pa.string()),
                 pa.array([float(s) if k else 0.0 for s, k in zip(scores, named)], pa.float64())],
                names=[*own, "lang_pred", "score"])

    schema = docs.select(*own).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*own).mapInArrow(of_batches, schema)


def identify_languages(docs: DataFrame, folds: int = 3, held_out: int = 1, per_language: int = 1000) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): languages learned from ``docs`` itself, without one fold.

    A row's fold is the CRC-32 of its doc_id as text, modulo ``folds``.  A row
    without a doc_id is in no fold: it is predicted but never learned from.
    """
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))
    model = learn(docs.where(fold != held_out), per_language)
    rows = docs.select("doc_id", F.coalesce(fold == held_out, F.lit(False)).alias("held_out"), "text")
    return predict(rows, model).select("doc_id", "held_out", "lang_pred", "score")
