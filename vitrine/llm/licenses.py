"""Licence notices in documents, found by conditional compression.

Wherever a document has a word that notices are recognised by, the words around
it are cut out as a block, within the sentence and across line breaks.  A block
is compressed with zstandard once plainly and once with each template as a raw
dictionary: the more of it a template explains, the smaller it gets.  The
templates that help are tried in the order of what they save.

Notices are worded freely, so a template is confirmed by what tells licences
apart: names, versions and conditions such as NC or ND.  All of the template's
have to be in the block, and of templates that others include ("GNU" and "GNU
Lesser") only the most specific counts.  A licence text has no such short
name; nearly all of its words have to be there.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Usual wordings of licence notices, by SPDX identifier ("Proprietary" for none).
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Use of this source code is governed by a BSD-style license."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("GFDL-1.3", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
                 "Documentation License, Version 1.3"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("Proprietary", "All rights reserved."),
)
# Every notice has one of these words.
ANCHOR = "licen[sc]e[ds]?|permission|redistribution|unencumbered|reserved"
ANCHORS = re.compile(ANCHOR)
WORD = re.compile(r"[\w.-]*\w")
# Words on either side of an anchor that belong to a notice; licence texts go on for longer.
REACH = 14
TEXT_WORDS = 20
TEXT_SHARE = 0.85
CONDITIONS = {"by", "nc", "sa", "nd"}
NAMES = {"mit", "apache", "gnu", "lesser", "affero", "documentation", "mozilla", "bsd", "cc", "cc0", "unencumbered",
         "rights", "reserved", *CONDITIONS}
# Other ways to write the same.
SAME = {"creative": ["cc"], "attribution": ["by"], "noncommercial": ["nc"], "sharealike": ["sa"],
        "noderivatives": ["nd"], "noderivs": ["nd"], "gpl": ["gnu"], "lgpl": ["gnu", "lesser"],
        "agpl": ["gnu", "affero"], "mpl": ["mozilla"]}
VERSION = re.compile(r"v?(\d)(?:\.\d+)*")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


@lru_cache(maxsize=1 << 14)
def told_apart_by(word: str) -> frozenset[str]:
    """The names, conditions and version that a word stands for: "BY-NC" for two, "GPLv3" for a name and a version."""
    found = set()
    for part in re.sub(r"([a-z])v(\d)", r"\1-\2", word).split("-"):
        version = VERSION.fullmatch(part)
        found |= {version[1]} if version else {part} & NAMES | set(SAME.get(part, ()))
    return frozenset(found)


def marks(block: list[str]) -> frozenset[str]:
    """What tells the block's licence from others; conditions count only for Creative Commons."""
    found = frozenset().union(*map(told_apart_by, block))
    return found if "cc" in found else found - CONDITIONS


WORDINGS = tuple(words(text) for _, text in TEMPLATES)
MARKS = tuple(marks(wording) for wording in WORDINGS)


@lru_cache(maxsize=None)
def packer(template: int | None) -> zstandard.ZstdCompressor:
    """A compressor that knows a template, or a plain one."""
    known = None if template is None else zstandard.ZstdCompressionDict(
        " ".join(WORDINGS[template]).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=known)


@lru_cache(maxsize=1 << 14)
def ranked(block: str) -> list[tuple[int, int]]:
    """(bytes saved, template) of the templates that shrink the compressed block, the best first."""
    data = block.encode(errors="replace")
    plain = len(packer(None).compress(data))
    saved = [(plain - len(packer(i).compress(data)), i) for i in range(len(TEMPLATES))]
    return sorted((s for s in saved if s[0] > 0), key=lambda s: (-s[0], s[1]))


def confirmed(block: list[str]) -> Iterator[tuple[int, int]]:
    """(bytes saved, template) for every licence of the block, by its best template."""
    there, names = marks(block), set()
    candidates = [(saved, i) for saved, i in ranked(" ".join(block)) if (
        (Counter(WORDINGS[i]) - Counter(block)).total() <= (1 - TEXT_SHARE) * len(WORDINGS[i])
        if len(WORDINGS[i]) >= TEXT_WORDS else MARKS[i] and MARKS[i] <= there)]
    for saved, i in candidates:
        if TEMPLATES[i][0] not in names and not any(MARKS[i] < MARKS[k] for _, k in candidates):
            names.add(TEMPLATES[i][0])
            yield saved, i


def blocks(text: str, spans: list[tuple[int, int]], own: list[str]) -> Iterator[tuple[int, int]]:
    """(first, end) of the words around each anchor: as far as a notice, and as far as a licence text, may reach."""
    done = set()
    for at, word in enumerate(own):
        if not ANCHORS.fullmatch(word.split("-")[0]):
            continue
        first, end = at, at + 1
        while first > max(0, at - REACH) and not _between(text, spans, first - 1):
            first -= 1
        while end < min(len(own), at + REACH) and not _between(text, spans, end - 1):
            end += 1
        for block in ((first, end), (at, min(len(own), at + 2 * TEXT_WORDS))):
            if block not in done:
                done.add(block)
                yield block


def _between(text: str, spans: list[tuple[int, int]], at: int) -> bool:
    """Whether a sentence or paragraph ends between this word and the next."""
    gap, following = text[spans[at][1]:spans[at + 1][0]], text[spans[at + 1][0]]
    return "\n\n" in gap or (gap.lstrip("\"')]")[:1] in (".", "!", "?", ";") and not following.isdigit()
                            and not following.islower())


def licences_of(text: str) -> Iterator[tuple[int, str, int, int, str]]:
    """(line, licence, bytes saved, other words of its lines, its lines), once per licence and line it starts on."""
    spans = [m.span() for m in WORD.finditer(text)]
    own = [text[a:b].lower() for a, b in spans]
    breaks = [m.start() for m in re.finditer("\n", text)]
    seen = set()
    for first, end in blocks(text, spans, own):
        for saved, i in confirmed(own[first:end]):
            # The notice runs from the first to the last word that tells its licence, or that its text has.
            belongs = [k for k in range(first, end) if (
                own[k] in WORDINGS[i] if len(WORDINGS[i]) >= TEXT_WORDS else
                told_apart_by(own[k]) & MARKS[i] or ANCHORS.fullmatch(own[k]))]
            line, last = (bisect_right(breaks, spans[k][0]) for k in (belongs[0], belongs[-1]))
            name = TEMPLATES[i][0]
            if (line, name) not in seen:
                seen.add((line, name))
                notice = text[breaks[line - 1] + 1 if line else 0:breaks[last] if last < len(breaks) else len(text)]
                yield line, name, saved, max(0, len(words(notice)) - len(WORDINGS[i])), notice


def scan_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, line, licence, saved_bytes, other_words, notice): every licence notice of ``docs``.

    ``line`` is the line a notice starts on, from 0, and ``notice`` all lines it
    stands on.  Documents without a notice, and NULL texts, have no row; a
    repeated row repeats its notices.  Other columns of ``docs`` are ignored.
    """
    candidates = docs.select("doc_id", "text").where(F.col("text").rlike(f"(?i){ANCHOR}"))

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *licence) for row, text in enumerate(batch.column("text"))
                     for licence in licences_of(text.as_py())]
            if found:
                row, line, name, saved, other, notice = zip(*found)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(row)), "line": pa.array(line, pa.int32()),
                    "licence": pa.array(name), "saved_bytes": pa.array(saved, pa.int32()),
                    "other_words": pa.array(other, pa.int32()), "notice": pa.array(notice)})

    return candidates.mapInArrow(
        of_batches, "doc_id long, line int, licence string, saved_bytes int, other_words int, notice string")
