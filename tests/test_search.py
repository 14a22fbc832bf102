"""Phrase search through the stored index against a plain scan of the text."""

import random
import re
from collections import defaultdict

from rillet.plans.search import read_index, search_phrases, write_index
from rillet.sources.tables import BOOK_LINES_SCHEMA
from tests.conftest import rows

WORDS = ["the", "The", "sea", "SEA,", "wind", "--", "é", "n0", "'tis"]


def some_lines():
    """Made-up lines of four books, one of them long, with empty lines and phrases across line ends."""
    rng, out = random.Random(7), []
    for i in range(300):
        book = rng.choice([1, 1, 1, 2, 3, 4])
        out.append((i, book, 1_000 - i, " ".join(rng.choices(WORDS, k=rng.randrange(6)))))
    return out


def scan(lines, phrases, k=10):
    split = lambda text: [w for w in re.split(r"[^\w]+", text.lower()) if w]
    books = defaultdict(list)
    for line_id, book, _, text in sorted(lines, key=lambda r: (r[1], r[2], r[0])):
        books[book] += [(word, line_id) for word in split(text)]
    out = []
    for phrase in {tuple(split(p)) for p in phrases} - {()}:
        hits = []
        for book, found in books.items():
            at = [i for i in range(len(found)) if tuple(w for w, _ in found[i:i + len(phrase)]) == phrase]
            if at:
                hits.append((-len(at), book, found[at[0]][1]))
        out += [(" ".join(phrase), i + 1, book, -n, line) for i, (n, book, line) in enumerate(sorted(hits)[:k])]
    return sorted(out, key=repr)


def test_hits_and_ranks_equal_a_plain_scan(spark, scratch):
    lines = some_lines()
    write_index(spark.createDataFrame(lines, BOOK_LINES_SCHEMA), f"{scratch}/index")
    index = read_index(spark, f"{scratch}/index")
    phrases = ["the", "THE sea", "the, sea!", "sea sea", "the the the", "wind é the sea", "absent", "sea absent", "", "--", "tis the"]
    assert rows(search_phrases(index, phrases)) == scan(lines, phrases)
    assert rows(search_phrases(index, phrases, k=2)) == scan(lines, phrases, 2)
    assert rows(search_phrases(index, [])) == []
