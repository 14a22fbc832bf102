import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from rillet.llm.pieces import ChunkEncoder, default_model, encode_texts, token_ids
from tests.llm.frames import DOCS, odd_texts


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def test_chunks_give_the_librarys_ids_and_text(library):
    with open(default_model(), "rb") as f:
        coder = ChunkEncoder(f.read())
    assert coder.separable
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "\t", "▁", "é", "😀", "①", "\x00", "x1", "\xa0", "<s>", "\r", "̈"]
    for _ in range(3_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        expected = library.encode(text, add_bos=True, add_eos=True)
        ids, decoded = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded == library.decode(expected)


def test_a_full_table_starts_anew(library, monkeypatch):
    monkeypatch.setattr("rillet.llm.pieces._TABLE_SIZE", 3)
    with open(default_model(), "rb") as f:
        coder = ChunkEncoder(f.read())
    for text in ["one two three four five", "five four three", "six", "one six"]:
        assert np.frombuffer(coder.encode(text)[0], "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_odd_texts_and_clashing_columns(spark, library):
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(odd_texts())], DOCS).withColumn("decoded", F.lit(1))
    found = {r.doc_id: r for r in encode_texts(docs, default_model()).withColumn("ids", token_ids("token_ids")).collect()}
    for i, text in enumerate(odd_texts()):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert found[i].ids == expected and found[i].decoded == library.decode(expected) and found[i].source == "s"
    assert encode_texts(docs.limit(0), default_model()).count() == 0


def test_default_model_lies_in_the_named_folder():
    assert os.path.dirname(default_model()) == os.environ["TOKENIZER_DIR"].rstrip("/")
