"""Exact copies among documents that keep arriving.

An arrival is landed first: its texts go into a store of compressed contents,
once per batch of rows, and each document leaves a short row with the digest of
its text and the place of its content (file, offset, length).  A streaming
aggregation reads these rows.  Its state is keyed by digest, lies on disk
(RocksDB) and never expires.  Per digest it keeps how often it came, the
document that stays and the place of the first content.

Equal digests are only a hint.  Before an arrival counts, each new content whose
digest was known is fetched from its place and compared with the first one, byte
by byte.  Should a digest ever stand for different texts, its documents are
grouped by the texts themselves.

Everything lies below one folder, which all executors must reach.  A run that was
stopped goes on where it was: landed rows are read once, a repeated batch
replaces its own output, and contents of failed tasks stay unused.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.sources.lake import read_if_stored
from vitrine.streaming.common import latest_per_key, read_stream, run_until_drained, state_on_disk, write_batch

LANDED = "doc_id long, digest binary, file string, row long, offset long, length long, arrival long"
GROUPS = ("digest binary, copies long, stays struct<doc_id: long, file: string, row: long>, "
          "first struct<arrival: long, file: string, offset: long, length: long>, _batch long")
PLACE = ["file", "offset", "length"]
# A digest that at least one row in this many has is hot; so there are no more hot digests than this.
HOT = 1000


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", folder))


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def land(docs: DataFrame, store: str, digest: Callable[[bytes], bytes] = sha256) -> None:
    """Put the texts of ``docs`` into the store and note every row; a NULL text is empty."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _file_system(f"{store}/contents")
        files.create_dir(base, recursive=True)
        name, pack, row, out = uuid.uuid4().hex, zstandard.ZstdCompressor(1), 0, None
        for batch in batches:
            known: dict[bytes, tuple[bytes, int, int]] = {}
            digests, offsets, lengths = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or b""
                key = digest(text)
                held = known.get(key)
                if held is None or held[0] != text:
                    out = out or files.open_output_stream(f"{base}/{name}", compression=None)
                    packed = pack.compress(text)
                    held = known[key] = (text, out.tell(), len(packed))
                    out.write(packed)
                digests.append(key)
                offsets.append(held[1])
                lengths.append(held[2])
            n = len(digests)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "digest": pa.array(digests, pa.binary()),
                                   "file": pa.array([name] * n, pa.string()),
                                   "row": pa.array(range(row, row + n), pa.int64()),
                                   "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64())})
            row += n
        if out:
            out.close()

    landed = read_if_stored(docs.sparkSession, f"{store}/rows", LANDED)
    before = landed.agg(F.max("arrival")).first()[0] if landed is not None else None
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
     .mapInArrow(of_batches, LANDED.rpartition(",")[0])
     .withColumn("arrival", F.lit((before or 0) + 1).cast("long"))
     .write.mode("append").parquet(f"{store}/rows"))


def count_copies(spark: SparkSession, store: str, files_per_batch: int = 1000) -> None:
    """Bring the state up to date with all landed rows, at most ``files_per_batch`` files of them in a batch.

    Of each digest it holds the number of rows, the row that stays (largest
    doc_id, and of repeated rows the last one) and the first content's place.
    """
    rows = read_stream(spark, f"{store}/rows", StructType.fromDDL(LANDED), files_per_batch)
    groups = rows.groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.struct("doc_id", "file", "row")).alias("stays"),
        F.min(F.struct("arrival", *PLACE)).alias("first"))
    with state_on_disk(spark):
        run_until_drained(groups, f"{store}/checkpoint", lambda df, i: write_batch(df, f"{store}/groups", i), "update")


def _groups(spark: SparkSession, store: str) -> DataFrame:
    """The state as of the last batch."""
    return latest_per_key(spark.read.schema(GROUPS).parquet(f"{store}/groups"), ["digest"])


def _reader(store: str) -> Callable[[str, int, int], bytes]:
    """Reads contents by their place; files stay open while they are in use."""
    files, base = _file_system(f"{store}/contents")
    opened = lru_cache(64)(lambda name: files.open_input_file(f"{base}/{name}"))

    @lru_cache(1)
    def read(name: str, offset: int, length: int) -> bytes:
        file = opened(name)
        file.seek(offset)
        return zstandard.decompress(file.read(length))

    return read


def compare_contents(spark: SparkSession, store: str) -> None:
    """Compare the contents that came since the last comparison with the first of their digest."""
    checked = read_if_stored(spark, f"{store}/compared", "arrival long, digest binary")
    since = (checked.agg(F.max("arrival")).first()[0] if checked is not None else None) or 0
    rows = spark.read.schema(LANDED).parquet(f"{store}/rows").where(F.col("arrival") > since)
    upto = rows.agg(F.max("arrival")).first()[0]
    if upto is None:
        return
    known = _groups(spark, store).where("copies > 1")
    hits = (rows.select("digest", *PLACE).distinct()
            .join(known.select("digest", *[F.col(f"first.{c}").alias(f"first_{c}") for c in PLACE]), "digest")
            .where("(file, offset) != (first_file, first_offset)"))

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_hit, of_first = _reader(store), _reader(store)
        for batch in batches:
            differ = [row["digest"] for row in batch.to_pylist()
                      if of_hit(*(row[c] for c in PLACE)) != of_first(*(row[f"first_{c}"] for c in PLACE))]
            yield pa.record_batch({"digest": pa.array(differ, pa.binary())})

    differing = hits.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(of_batches, "digest binary")
    mark = spark.range(1).select(F.lit(upto).cast("long").alias("arrival"), F.lit(None).cast("binary").alias("digest"))
    (differing.distinct().select(F.lit(upto).cast("long").alias("arrival"), "digest").unionByName(mark)
     .write.mode("append").parquet(f"{store}/compared"))


def _by_text(rows: DataFrame, store: str) -> DataFrame:
    """(file, row, copies, stays) of rows whose digests stand for several texts, grouped by the texts."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _reader(store)
        for batch in batches:
            texts = [read(*place) for place in zip(*(batch.column(c).to_pylist() for c in PLACE))]
            yield pa.record_batch({"text": pa.array(texts, pa.binary()),
                                   **{c: batch.column(c) for c in ("doc_id", "file", "row")}})

    texts = rows.mapInArrow(of_batches, "text binary, doc_id long, file string, row long")
    groups = texts.groupBy("text").agg(F.count(F.lit(1)).alias("copies"),
                                       F.max(F.struct("doc_id", "file", "row")).alias("stays"))
    return texts.join(groups, "text").select("file", "row", "copies", "stays")


def verdicts(spark: SparkSession, store: str) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) of every row that has arrived."""
    rows = spark.read.schema(LANDED).parquet(f"{store}/rows")
    groups = _groups(spark, store).select("digest", "copies", "stays")
    compared = read_if_stored(spark, f"{store}/compared", "digest binary")
    shared = None if compared is None else compared.where("digest IS NOT NULL").distinct()
    by_text = None
    if shared is not None and not shared.isEmpty():
        regrouped = rows.join(shared, "digest", "left_semi")
        by_text = regrouped.join(_by_text(regrouped, store), ["file", "row"])
        rows, groups = (df.join(shared, "digest", "left_anti") for df in (rows, groups))
    # At most HOT digests are hot, whatever the number of rows, so they can be broadcast.
    is_hot = F.col("copies") * HOT >= rows.count()
    hot, rest = groups.where(is_hot), groups.where(~is_hot & (F.col("copies") > 1))
    found = (rows.join(F.broadcast(hot), "digest").unionByName(
        rows.join(F.broadcast(hot.select("digest")), "digest", "left_anti").join(rest, "digest", "left")))
    if by_text is not None:
        found = found.unionByName(by_text)
    own = F.struct("doc_id", "file", "row")
    return found.select(
        "doc_id", F.when(F.col("stays").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("stays") == own, F.lit(True)).alias("kept"), "digest")


def find_copies(docs: DataFrame, store: str, files_per_batch: int = 1000,
                digest: Callable[[bytes], bytes] = sha256) -> DataFrame:
    """Take in the arrival ``docs`` (doc_id, text) and return the verdict on every row that ``store`` has seen.

    Of equal texts the row with the largest doc_id stays; of repeated rows only
    one does.  A row without an id stays only if no row of its text has one.
    NULL and empty texts are equal.  Other columns are ignored, and an empty
    arrival changes nothing.
    """
    spark = docs.sparkSession
    land(docs, store, digest)
    count_copies(spark, store, files_per_batch)
    compare_contents(spark, store)
    return verdicts(spark, store)
