"""Tokens of adjacency lines "vertex nbr nbr ..."."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TOKEN = r"^[+-]?[0-9]+$"
# A whole line of integer tokens separated by white space, with optional white space around;
# \z is the very end (a final U+2028 or U+0085 does not end the line early as with $).  The
# group repeats possessively: otherwise the regular-expression engine recurses once per
# token, and a hub's line overflows the stack.
INTEGER_LINE = r"^\s*[+-]?[0-9]+(?:\s+[+-]?[0-9]+)*+\s*\z"
# A run of digits long enough to overflow a long.
LONG_DIGIT_RUN = r"[0-9]{19,}"


def adjacency_tokens(line: str | Column) -> Column:
    """The line split on runs of white space, without the empty ends."""
    line = F.col(line) if isinstance(line, str) else line
    return F.array_remove(F.split(line, r"\s+"), "")


def all_integer_tokens(tokens: Column, line: str | Column | None = None) -> Column:
    """True when there is at least one token and every token is a long integer.

    Given the ``line`` the tokens came from, the test is one whole-line pattern,
    which stays in generated code; only a line holding a run of 19 or more
    digits (the only tokens that can overflow a long) is checked token by
    token.
    """
    exact = (F.size(tokens) > 0) & F.forall(
        tokens, lambda t: t.rlike(INTEGER_TOKEN) & t.try_cast("bigint").isNotNull()
    )
    if line is None:
        return exact
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.rlike(LONG_DIGIT_RUN), exact).otherwise(F.coalesce(line.rlike(INTEGER_LINE), F.lit(False)))
