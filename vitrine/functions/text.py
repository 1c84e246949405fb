"""Text normalisation that behaves like Python's ``str.strip`` and ``str.title``.

Spark's ``trim`` only removes ASCII spaces and ``initcap`` only starts a word
after a space, so ``'credit_card'`` would become ``'Credit_card'``.  These
expressions stay inside the JVM: a regular expression for stripping, and a
split after every character that is neither upper-, lower- nor title-case
followed by ``initcap`` on each piece for title case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode white space (which
# includes tab, newline and the no-break space) plus the ASCII separators
# 0x1C-0x1F.
_SPACE = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = rf"(?U)^{_SPACE}+|{_SPACE}+\z"

# A word starts after any character that has no case.
_WORD_BREAK = r"(?<=[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs, newlines and no-break spaces."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    A word starts at the beginning or after any uncased character, so
    ``'tv 4k' -> 'Tv 4K'`` and ``'credit_card' -> 'Credit_Card'``.  Accents
    are kept.
    """
    pieces = F.split(_col(c), _WORD_BREAK)
    return F.array_join(F.transform(pieces, lambda piece: F.initcap(piece)), "")


def clean_title(c: Column | str) -> Column:
    """Strip, then title-case."""
    return title_case(strip_text(c))


def clean_upper(c: Column | str) -> Column:
    """Strip, then upper-case."""
    return F.upper(strip_text(c))
