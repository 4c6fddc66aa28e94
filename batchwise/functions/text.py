"""Text helpers: trimming, record splitting, tokenising and n-grams.

All of them are JVM-side expressions (regular expressions and higher-order
array functions), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: spaces, tabs, line breaks, form feeds.
_EDGE_WHITESPACE = r"^\s+|\s+$"
# The word pattern of the autocomplete model: maximal runs of a to z.
WORD_PATTERN = "[a-z]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(_col(text), _EDGE_WHITESPACE, "")


def drop_blank(text: Column | str) -> Column:
    """Null when the text is null, empty or white space only; else the text."""
    c = _col(text)
    return F.when(strip_whitespace(c) != F.lit(""), c)


def split_records(text: Column | str, separator: str = ".") -> Column:
    """Cut text at every ``separator`` character; blank pieces are dropped.

    The pieces keep their own white space, case and punctuation. Returns an
    array whose positions are the record numbers (0-based, blanks skipped).
    """
    pieces = F.split(_col(text), re.escape(separator))
    return F.filter(pieces, lambda p: F.regexp_replace(p, r"\s", "") != F.lit(""))


def words_of(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Lower-case the text and return its words: maximal runs of ``pattern``.

    Any other character separates words, so ``"it's"`` gives ``it``, ``s``.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0)


def ngrams_of(words: Column | str, max_n: int, min_n: int = 2) -> Column:
    """Every run of ``min_n``..``max_n`` consecutive words, joined by spaces.

    Arrays shorter than ``min_n`` give an empty array. Runs never cross the
    array's end; order is by start position, then length.
    """
    if min_n < 1 or max_n < min_n:
        raise ValueError(f"need 1 <= min_n <= max_n, got {min_n}, {max_n}")
    w = _col(words)
    size = F.size(w)
    runs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), size - F.lit(min_n)),
            lambda i: F.transform(
                F.sequence(F.lit(min_n), F.least(F.lit(max_n), size - i)),
                lambda n: F.array_join(F.slice(w, i + 1, n), " "),
            ),
        )
    )
    return F.when(size >= F.lit(min_n), runs).otherwise(F.array().cast("array<string>"))
