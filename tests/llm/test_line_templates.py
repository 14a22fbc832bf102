import random

from pyspark.sql import functions as F

from rillet.llm.line_templates import drop_recurring_lines
from tests.llm.frames import DOCS, odd_texts, words


def kept(frame, **options):
    return {r.doc_id: r.text for r in drop_recurring_lines(frame, **options).collect()}


def test_lines_that_differ_in_one_field_are_dropped(spark):
    rng = random.Random(9)
    own = {i: [" ".join(words(rng, 12, 5_000)) for _ in range(6)] for i in range(12)}
    data = []
    for i, lines in own.items():
        lines = list(lines)
        if i < 4:
            lines.insert(2, f"Page {i * 37} of 100 printed")
        if 4 <= i < 8:
            lines.insert(0, f"this work was written by {['Ann', 'Bo', 'Cy', 'Di'][i - 4]} and may be shared by all")
        if 8 <= i < 10:
            lines.append("only two documents have this line of text")
        data.append((i, "\n".join(lines), "s"))
    found = kept(spark.createDataFrame(data, DOCS))
    first = (0, 4)  # the first document with a line keeps it
    assert {i: found[i] for i in range(8) if i not in first} == {i: "\n".join(own[i]) for i in range(8) if i not in first}
    assert {i: found[i] for i in (*first, 8, 9, 10, 11)} == {i: data[i][1] for i in (*first, 8, 9, 10, 11)}


def test_short_lines_recur_word_for_word(spark):
    own = [" ".join(words(random.Random(i), 9, 5_000)) for i in range(4)]
    frame = spark.createDataFrame([(i, f"All rights reserved.\n{text}\nPage {i}", "s") for i, text in enumerate(own)], DOCS)
    assert kept(frame) == {i: "All rights reserved.\n" * (i == 0) + f"{text}\nPage {i}" for i, text in enumerate(own)}


def test_two_documents_suffice_for_a_long_line(spark):
    rng = random.Random(5)
    shared, own = " ".join(words(rng, 50, 5_000)), [" ".join(words(rng, 60, 5_000)) for _ in range(4)]
    data = [(i, f"{text}\n{shared} {i // 2}", "s") for i, text in enumerate(own[:3])]
    assert kept(spark.createDataFrame(data[:2], DOCS)) == {0: data[0][1], 1: own[1]}
    assert kept(spark.createDataFrame(data[1:], DOCS)) == {1: data[1][1], 2: data[2][1]}  # they differ in a number


def test_several_fields_can_vary(spark):
    rng, fields = random.Random(6), [("Ann", "Sports"), ("Bob", "Music"), ("Cy", "Travel"), ("Di", "Food")]
    own = [" ".join(words(rng, 9, 5_000)) for _ in fields]
    short = [f"Posted by {name} in {topic}" for name, topic in fields]
    long = [f"this page by {name} was first shown to all our readers in the part on {topic} today" for name, topic in fields]
    for lines in (short, long):
        data = [(i, f"{line}\n{text}", "s") for i, (line, text) in enumerate(zip(lines, own))]
        assert kept(spark.createDataFrame(data, DOCS)) == {0: data[0][1]} | {i: own[i] for i in (1, 2, 3)}


def test_copies_of_a_document_stay_whole(spark):
    text = "\n".join(" ".join(words(random.Random(i), 9, 5_000)) for i in range(5))
    frame = spark.createDataFrame([(i, text, "s") for i in range(6)], DOCS)
    assert set(kept(frame).values()) == {text}


def test_copies_lose_their_lines_when_they_are_not_spared(spark):
    text = "\n".join(" ".join(words(random.Random(i), 9, 5_000)) for i in range(5))
    frame = spark.createDataFrame([(i, text, "s") for i in range(6)], DOCS)
    assert kept(frame, copy_share=None) == {0: text} | dict.fromkeys(range(1, 6), "")


def test_pages_of_boilerplate_are_no_copies(spark):
    rng, notice = random.Random(4), "this work may be shared by all"
    own = ["\n".join(" ".join(words(rng, 9, 5_000)) for _ in range(5)) for _ in range(4)]
    data = [(i, f"{text}\n{notice}", "s") for i, text in enumerate(own)] + [(8, notice, "s")]
    data += [(i, f"{own[3]}\n{notice}", "s") for i in (5, 6)]  # copies lose what their original loses
    assert kept(spark.createDataFrame(data, DOCS)) == {
        0: data[0][1], 1: own[1], 2: own[2], 3: own[3], 5: own[3], 6: own[3], 8: ""}


def test_odd_texts_repeated_ids_and_clashing_columns(spark):
    data = [(i, t, "s") for i, t in enumerate(odd_texts())] + [(None, "a line of five words\nx", "s"), (0, "another text of one id", "s")]
    frame = spark.createDataFrame(data, DOCS).withColumn("_key", F.lit("own")).withColumn("line", F.lit(1))
    result = drop_recurring_lines(frame, dropped="n").collect()
    assert sorted((repr(r.doc_id), repr(r.text)) for r in result) == sorted((repr(i), repr(t)) for i, t, _ in data)
    assert {(r._key, r.line, r.n) for r in result} == {("own", 1, 0)}
    assert drop_recurring_lines(frame.limit(0)).count() == 0


def test_texts_of_very_many_lines(spark):
    """Every second line is of the text's own; at 60,000 lines, work per pair of lines would not end in time."""
    n = 60_000
    word = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    shared = [f"the shared line {word(i)} stands here" for i in range(n // 2)]
    texts = ["\n".join(x for i, line in enumerate(shared) for x in (line, f"{own}{word(i)} {own}")) for own in "xyz"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in drop_recurring_lines(docs, copy_share=None, dropped="n").collect()}
    assert [found[i].n for i in range(3)] == [0, n // 2, n // 2] and found[0].text == texts[0]
    for i, own in ((1, "y"), (2, "z")):
        assert found[i].text == "\n".join(f"{own}{word(j)} {own}" for j in range(n // 2))
