import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet.llm.fill_in_middle import Marks, move_middles, moved_middle_digests, original_text
from tests.conftest import rows
from tests.llm.frames import DOCS, odd_texts


def expected(key, text, units=None, marks=("<P>", "<S>", "<M>")):
    """Form, number of units, characters in prefix and middle, and output, by cutting a list of units."""
    text = text or ""
    units = list(text) if units is None else units
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    draw = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((draw[0] % (len(units) + 1), draw[1] % (len(units) + 1)))
    if not text or any(m in text for m in marks) or draw[2] % 100 >= 90:
        return "plain", len(units), None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    first = [(marks[0], prefix), (marks[1], suffix)]
    form = "spm" if draw[3] % 100 < 20 else "psm"
    output = "".join(m + part for m, part in [*(first[::-1] if form == "spm" else first), (marks[2], middle)])
    return form, len(units), len(prefix), len(middle), output


def test_texts_are_cut_by_their_draws_and_can_be_rebuilt(spark):
    texts = odd_texts() + ["has <P> inside", "<", "S><", "a<S", "\r\n\u2028x"] + [f"line {i}\nof text {i} é" for i in range(200)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] + [(None, "no id", None)], DOCS)
    docs = docs.withColumn("form", F.lit(7)).withColumn("n", F.lit("own"))
    moved = move_middles(docs)
    assert moved.columns == ["doc_id", "source", "text", "form", "n", "prefix_chars", "middle_chars"]
    found = {r.doc_id: r for r in moved.withColumn("before", original_text()).collect()}
    for key, text in [*enumerate(texts), (None, "no id")]:
        r = found[key]
        assert (r.form, r.n, r.prefix_chars, r.middle_chars, r.text) == expected(key, text)
        assert r.before == (text or "")
    assert {"psm", "spm", "plain"} == set(Counter(r.form for r in found.values()))


def test_units_can_be_words_and_marks_can_be_chosen(spark):
    texts = ["one two  three\nfour", " leading and trailing ", "", "x"] * 20
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    marks = Marks("[pre.]", "[suf*]", "[mid?]")
    found = move_middles(docs, unit=r"\S+\s*|\s+", marks=marks).withColumn("before", original_text(marks=marks)).collect()
    words = {texts[0]: ["one ", "two  ", "three\n", "four"], texts[1]: [" ", "leading ", "and ", "trailing "], "": [], "x": ["x"]}
    for r in found:
        text = texts[r.doc_id]
        assert (r.form, r.n, r.prefix_chars, r.middle_chars, r.text) == expected(r.doc_id, text, words[text], marks)
        assert r.before == text


def test_a_unit_that_leaves_a_gap_is_an_error(spark):
    with pytest.raises(Exception, match="does not cover"):
        move_middles(spark.createDataFrame([(1, "a b", "s")], DOCS), unit="[a-z]").collect()


def test_digests_are_those_of_output_and_text(spark, scratch):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = []
    for i, t in enumerate(texts):
        form, n, prefix, middle, output = expected(i, t)
        wanted.append((i, n, form, prefix, middle, digest(output), digest(t or "")))
    assert rows(moved_middle_digests(spark, scratch)) == sorted(wanted, key=repr)
    assert move_middles(docs.limit(0)).count() == 0
