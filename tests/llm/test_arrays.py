import random
import re

import numpy as np
import pyarrow as pa

from rillet.llm import arrays
from rillet.llm.arrays import LOWER, WORD, shingle_hashes, spans_of_texts, text_bytes, word_hashes
from tests.llm.frames import odd_texts


def test_equal_words_and_only_they_have_equal_hashes(monkeypatch):
    monkeypatch.setattr(arrays, "_CHUNK", 64)  # words cross many chunks, and one is longer than a chunk
    rng = random.Random(5)
    texts = odd_texts()[:7] + ["".join(rng.choice("abC \n\x0bé") for _ in range(rng.randint(0, 90))) for _ in range(300)]
    texts.append("x" * 500 + " y")
    data, offsets = text_bytes(pa.array(texts))
    found, starts = word_hashes(data, offsets, LOWER)
    expected = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(WORD, t or "")] for t in texts]
    assert np.diff(starts).tolist() == [len(w) for w in expected]
    flat = [w for words in expected for w in words]
    assert len(set(zip(flat, found.tolist()))) == len(set(flat)) == len(set(found.tolist()))


def test_shingles_stay_within_texts():
    data, offsets = text_bytes(pa.array(["a b c d", "b c", "", "c d", "b c d", None, "d"]))
    shingles, starts = shingle_hashes(*word_hashes(data, offsets), 3)
    assert np.diff(starts).tolist() == [2, 1, 0, 1, 1, 0, 1]
    assert shingles[1] == shingles[4] and len(set(shingles.tolist())) == 5


def test_slices_of_a_column_and_ranges_of_texts():
    column = pa.array(["aa", "bbb", None, "c", "dddd"]).slice(1, 4)
    data, offsets = text_bytes(column)
    assert data.tobytes() == b"bbbcdddd" and offsets.tolist() == [0, 3, 3, 4, 8]
    assert list(spans_of_texts(offsets, 4)) == [(0, 3), (3, 4)]
    assert list(spans_of_texts(offsets, 1)) == [(0, 1), (1, 3), (3, 4)]
    assert list(spans_of_texts(text_bytes(pa.array([], pa.string()))[1])) == []
