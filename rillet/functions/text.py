"""Tokenizers for the word-count jobs, as Java regular expressions run inside Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space between raw tokens: Unicode category Z (no-break space included),
# tab, line feed, vertical tab, form feed, carriage return, U+0085, U+001C..U+001F.
WHITESPACE_RUN = r"[\p{Z}\t\n\x{0B}\f\r\x{85}\x{1C}-\x{1F}]+"
# Anything that is not a Unicode letter, number or underscore.
UNICODE_NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
# Anything that is not an ASCII letter, digit or underscore.
ASCII_NON_WORD_RUN = r"[^A-Za-z0-9_]+"
# One character above U+007F.
NON_ASCII_CHAR = r"[^\x{00}-\x{7F}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: str | Column, separator: str) -> Column:
    """Array of the non-empty pieces of ``text`` between runs of ``separator``.

    ``array_remove`` (not a lambda filter) keeps the expression inside
    generated code; a split never yields null pieces.
    """
    return F.array_remove(F.split(_col(text), separator), "")


def whitespace_tokens(text: str | Column) -> Column:
    """Raw tokens: case, punctuation and marks kept."""
    return split_tokens(text, WHITESPACE_RUN)


def unicode_words(text: str | Column) -> Column:
    """Lower-cased runs of Unicode letters, numbers and underscore."""
    return split_tokens(F.lower(_col(text)), UNICODE_NON_WORD_RUN)


def ascii_words(text: str | Column) -> Column:
    """Runs of ASCII letters, digits and underscore, lower-cased after splitting.

    Splitting must come first: lower-casing can turn a non-ASCII letter into an
    ASCII one (the Kelvin sign becomes "k").  The words hold no spaces, so they
    are joined with spaces, lower-cased as one string and split again, which
    keeps the whole expression in generated code.
    """
    words = split_tokens(text, ASCII_NON_WORD_RUN)
    return F.array_remove(F.split(F.lower(F.array_join(words, " ")), " "), "")


def strip_non_ascii(text: str | Column) -> Column:
    """Delete every character above U+007F, keeping the rest in order."""
    return F.regexp_replace(_col(text), NON_ASCII_CHAR, "")
