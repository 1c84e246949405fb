"""Public tokenizers inside Spark tasks, with lookups that outlive a task.

Tokenizers split a text into pre-tokens before they merge characters, and no
token crosses a pre-token.  Texts are therefore cut at white space, where a
pre-token always ends, and each piece is encoded once per worker.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import islice

from tokenizers import Tokenizer

# The most entries of a worker's cache and their longest piece, together about 150 MB.
CACHED = 800_000
LONGEST = 64
MARKS = ".,;:!?"
LATIN_END = "\u0250"


class Pieces(dict):
    """What ``encode`` gives for a piece of text, computed at its first use.

    A full cache forgets the newer half of its entries: pieces that are common
    everywhere turn up early.  Long pieces seldom come again and aren't kept.
    """

    def __init__(self, encode: Callable, known: dict | None = None):
        super().__init__(known or {})
        self.encode = encode

    def __missing__(self, piece):
        found = self.encode(piece)
        if len(piece) > LONGEST:
            return found
        if len(self) >= CACHED:
            older = list(islice(self.items(), CACHED // 2))
            self.clear()
            self.update(older)
        self[piece] = found
        return found


def word_and_marks(piece: str) -> tuple[str, str] | None:
    """A piece that is letters, then perhaps punctuation, as these two parts.

    Tokenizers never merge over that boundary.  Only Latin letters count, whose
    class no Unicode version changes; None stands for any other piece.
    """
    word = piece.rstrip(MARKS)
    letters = word.removeprefix(" ")
    if letters.isalpha() and max(letters) < LATIN_END:
        return word, piece[len(word):]
    return None


@lru_cache(maxsize=None)
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def piece_encoder(path: str) -> Callable[[str], list[int]]:
    """Ids of a short piece of text.

    Runs the tokenizer's own steps one by one, which costs a third of a call
    to ``encode``; only pieces with a special string take that call.
    """
    tok = tokenizer(path)
    special = [t.content for t in tok.get_added_tokens_decoder().values()]
    normalizer, splitter, model = tok.normalizer, tok.pre_tokenizer, tok.model

    def encode(piece: str) -> list[int]:
        if any(s in piece for s in special):
            return tok.encode(piece, add_special_tokens=False).ids
        if normalizer:
            piece = normalizer.normalize_str(piece)
        return [token.id for part, _ in splitter.pre_tokenize_str(piece) for token in model.tokenize(part)]

    return encode


def letters_encoder(path: str) -> Callable[[str], list[int]]:
    """Ids of a word of Latin letters that the tokenizer's normaliser leaves alone.

    Such a word is one pre-token, so it goes straight to the merges, in the
    characters that the tokenizer writes its letters with.  That costs a third
    of ``piece_encoder``.
    """
    tok = tokenizer(path)
    model, split = tok.model, tok.pre_tokenizer.pre_tokenize_str
    written = {i: "".join(part for part, _ in split(chr(i))) for i in range(ord(LATIN_END)) if chr(i).isalpha()}

    def encode(word: str) -> list[int]:
        return [token.id for token in model.tokenize(word.translate(written))]

    return encode
