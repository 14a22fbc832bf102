import random
import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
from pyspark.sql import functions as F

from rillet.llm import divergence
from rillet.llm.divergence import shares, source_audit, source_divergences
from tests.conftest import rows
from tests.llm.frames import odd_texts

TEXTS = "text string, lang string, source string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(docs, least=10, top=10):
    """Every term of every two sources compared with whole numbers of any size."""
    having, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        counts[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    out, gap = [], lambda p, q: (p - q) ** 2 // (p + q)
    for lang, docs_with in having.items():
        kept = [t for t, n in docs_with.items() if n >= least]
        sources = {s: c for (of, s), c in counts.items() if of == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[u] for u in kept) + 2 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in sources.items()}, share(sum(sources.values(), Counter()))
        for s in sources:
            pairs = sorted((-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((-gap(p[s][t], q[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t])[:top]
            out += [(lang, s, part, item.decode(), -value, i + 1) for part, found in (("pair", pairs), ("term", terms))
                    for i, (value, item) in enumerate(found)]
    return sorted(out, key=repr)


def some_docs():
    rng = random.Random(8)
    words = ["The", "the", "a", "é", "É", "日本", "x1y", "don't", "_", "zebra", *(chr(97 + i) * 3 for i in range(20))]
    docs = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "en", "de", None]),
             rng.choice(["a", "a", "a", "b", "c", None, "é"])) for _ in range(400)]
    return docs + [(t, "en", "odd") for t in odd_texts()] + [(None, "en", "nothing"), ("alone", "fr", "a"), (None, None, None)]


def test_equals_brute_force(spark, scratch):
    docs = some_docs()
    frame = spark.createDataFrame(docs, TEXTS)
    frame.withColumns({"rank": F.lit(1), "item": F.lit("own")}).write.parquet(f"{scratch}/documents.parquet")
    wanted = expected(docs)
    assert rows(source_audit(spark, scratch)) == wanted
    assert {r[2] for r in wanted} == {"pair", "term"}
    assert rows(source_divergences(frame, least_docs=1, top=3)) == expected(docs, 1, 3)


def test_memory_and_layout_do_not_matter(spark, monkeypatch):
    docs = some_docs()
    monkeypatch.setattr(divergence, "fold_documents", partial(divergence.fold_documents, held_bytes=2_000))
    monkeypatch.setattr(divergence, "_CELLS", 10)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert rows(source_divergences(spark.createDataFrame(docs, TEXTS).repartition(5))) == expected(docs)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_long_texts_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(divergence, "_PIECE_BYTES", 10)
    text = "One two,three FOURFOURFOURFOUR  five\n"
    assert sum(divergence.letter_runs(text.encode()), []) == b"one two three fourfourfourfour five".split()
    assert list(divergence.letter_runs(b"")) == []


def test_shares_of_large_counts_are_exact():
    counts = np.array([0, 1, 10**12, 3 * 10**14 - 1], np.int64)
    total, terms = int(counts.sum()), 4
    assert shares(counts, total, terms).tolist() == [1 + 10**9 * (c + 2) // (total + 2 * terms) for c in counts.tolist()]


def test_no_documents_and_no_terms(spark):
    frame = spark.createDataFrame([("a", "en", "x"), ("b", "en", "y")], TEXTS)
    assert rows(source_divergences(frame)) == [("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]
    assert source_divergences(frame.limit(0)).count() == 0
