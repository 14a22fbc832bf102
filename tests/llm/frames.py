"""Small made-up tables for the tests of the language-model jobs."""

import random

DOCS = "doc_id bigint, text string, source string"


def words(rng: random.Random, n: int, size: int = 500) -> list[str]:
    """Random words of lower-case letters from a vocabulary of the given size."""
    return ["".join(chr(97 + int(d)) for d in str(rng.randrange(size))) + "x" for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, multi-byte and control characters, and repeats."""
    return [None, "", "  \n\t ", "one", "a b", "é ü 日本 😀 ﬁ", "x\x00y \x01", "word " * 20_000, "same text here now", "same text here now"]
