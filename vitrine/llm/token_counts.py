"""Token counts of whole texts from lengths of pre-tokens, without a shuffle.

A count needs no token ids, only how many tokens each pre-token has.  Two
tiers of lookups give that inside the tasks that read the texts: a compact
table of frequent pre-tokens, broadcast once, and a cache in each worker for
the others, which the tokenizer encodes at their first use.  The frequent
pre-tokens are those that the tokenizer's own vocabulary holds whole, alone or
with a comma or full stop, so the table's size depends on the vocabulary only.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tokens import Pieces, piece_encoder, tokenizer, word_and_marks

# White space as Unicode and the tokenizers have it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the space before it, or a run of white space short of the one before a word.
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")

_caches: dict[str, Pieces] = {}


def worker_lengths(path: str, frequent: dict[str, int]) -> Pieces:
    """This worker's lookup: the frequent lengths, and every other piece at its first use."""
    if path not in _caches:
        encode = piece_encoder(path)

        def length(piece: str) -> int:
            parts = word_and_marks(piece)
            return sum(map(found.__getitem__, parts)) if parts and parts[1] else len(encode(piece))

        found = _caches[path] = Pieces(length, frequent)
    return _caches[path]


def frequent_lengths(path: str) -> dict[str, int]:
    """Number of tokens of the pieces that the vocabulary itself holds."""
    tok = tokenizer(path)
    words = {tok.decode([i]) for i in range(tok.get_vocab_size())}
    pieces = [w + end for w in words if PIECE.fullmatch(w) and "\ufffd" not in w for end in ("", ",", ".")]
    pieces = [p for p in dict.fromkeys(pieces) if PIECE.fullmatch(p)]
    return {p: len(e.ids) for p, e in zip(pieces, tok.encode_batch(pieces, add_special_tokens=False))}


def count_tokens(text: str, lengths: dict[str, int], special: re.Pattern | None) -> int:
    """Tokens of a text; special strings count as one token and end the text before them."""
    parts = special.split(text) if special else [text]
    return len(parts) - 1 + sum(sum(map(lengths.__getitem__, PIECE.findall(part))) for part in parts)


def token_counts(docs: DataFrame, path: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row, as the byte-level BPE file at ``path`` gives them.

    Counts have no begin or end tokens, and no truncation.  A NULL text is
    empty.  Special strings inside texts are single tokens, the library's
    default.  ``path`` must be readable on every worker.  Other columns of
    ``docs`` are ignored.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(path))

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tok = tokenizer(path)
        lengths = worker_lengths(path, table.value)
        added = [re.escape(t.content) for t in tok.get_added_tokens_decoder().values()]
        special = re.compile("|".join(added)) if added else None
        for batch in batches:
            counts = [count_tokens(text.as_py() or "", lengths, special) for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                                   "n_tokens": pa.array(counts, pa.int64())})

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), n_bytes.alias("n_bytes"), "text")
            .mapInArrow(of_batches, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
