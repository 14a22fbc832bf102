"""The jobs that read a folder of tables, on a small folder, against brute-force answers."""

import hashlib
import math
import random
import tempfile

import pytest
import sentencepiece

from rillet.llm import mixture, near_vectors, pieces, secrets, set_join, shared_passages, topk_search
from tests.conftest import rows
from tests.llm.frames import DOCS, odd_texts, words
from tests.llm.test_secrets import KEY, expected

sha256 = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def some_texts():
    """Made-up texts: odd ones, copies, near copies, a shared passage and something like a credential."""
    rng = random.Random(12)
    passage = " ".join(words(rng, 60, 9_000))
    texts = odd_texts() + [" ".join(words(rng, rng.randint(2, 150), 9_000)) for _ in range(40)]
    texts += [texts[20], texts[21] + " more", f"{texts[22]} {passage}", f"é {passage} {texts[23]}", f"password = abcdef1 {KEY}"]
    return texts


def some_vectors():
    """Made-up vectors: groups of near copies, equal ones, and some that can't be compared."""
    rng, out = random.Random(13), []
    for group in range(30):
        centre = [rng.gauss(0, 1) for _ in range(16)]
        for _ in range(rng.choice([1, 1, 2, 5])):
            out.append(([x + rng.gauss(0, 0.001) for x in centre], group % 3))
    out += [(out[0][0], out[0][1]), (out[1][0], None), ([0.0] * 16, 1), (None, 1), ([math.nan] + [1.0] * 15, 1),
            ([None] + [1.0] * 15, 1), ([math.inf] + [1.0] * 15, 0)]
    return [(i, *row) for i, row in enumerate(out)]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="rillet-jobs-")
    texts = [(3 * i, t, f"s{i % 4}" if i % 9 else None) for i, t in enumerate(some_texts())]
    spark.createDataFrame(texts, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(some_vectors(), "vec_id bigint, embedding array<double>, label int").write.parquet(
        f"{path}/embeddings.parquet")
    return path


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def components(ids, linked):
    """The smallest id that each id reaches by links."""
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_nearest_embeddings(spark, folder):
    steps = {i: [math.floor(1024 * x) for x in v] for i, v, _ in some_vectors() if usable(v)}
    wanted = []
    for query in (i for i in steps if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(steps[query], v)), i) for i, v in steps.items() if i != query)
        wanted += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:10])]
    assert rows(topk_search.nearest_embeddings(spark, folder, every=10)) == sorted(wanted, key=repr)


def test_near_duplicate_embeddings(spark, folder):
    found = {i: (v, label) for i, v, label in some_vectors() if usable(v) and any(v) and label is not None}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    linked = [(i, j) for i in found for j in found if i < j and found[i][1] == found[j][1]
              and cosine(found[i][0], found[j][0]) >= 0.98]
    least = components([i for i, *_ in some_vectors()], linked)
    wanted = [(i, sum(i in pair for pair in linked), c, i == c) for i, c in least.items()]
    assert len(linked) > 20
    assert rows(near_vectors.near_duplicate_embeddings(spark, folder)) == sorted(wanted, key=repr)


def test_documents_without_shared_passages(spark, folder):
    seen, wanted = set(), []
    for i, text in enumerate(some_texts()):
        data = (text or "").encode()
        starts = [p for p in range(len(data) - 49) if data[p:p + 50] in seen]
        gone = bytearray(len(data))
        for p in starts:
            gone[p:p + 50] = b"\x01" * 50
        seen |= {data[p:p + 50] for p in range(len(data) - 49)}
        spans = sum(gone[p] and not (p and gone[p - 1]) for p in range(len(data)))
        wanted.append((3 * i, len(data), sum(gone), spans, sha256(bytes(b for b, g in zip(data, gone) if not g))))
    assert sum(row[2] > 0 for row in wanted) >= 4
    assert rows(shared_passages.documents_without_shared_passages(spark, folder)) == sorted(wanted, key=repr)


def test_mixture_report(spark, folder):
    found = mixture.mixture_report(spark, folder).collect()
    sizes = {3 * i: len((t or "").translate({c: 32 for c in range(9, 14)}).replace(" ", "\n").split("\n")) for i, t in enumerate(some_texts())}
    for i, t in enumerate(some_texts()):
        sizes[3 * i] = sum(1 for w in "".join(" " if c in "\t\n\v\f\r" else c for c in t or "").split(" ") if w)
    assert {r.doc_id: r["size"] for r in found} == sizes
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own) / 2 + 1
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in own)


def test_token_digests(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    wanted = []
    for i, text in enumerate(some_texts()):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        wanted.append((3 * i, len(ids), sha256(b"".join(n.to_bytes(4, "little") for n in ids)), sha256(library.decode(ids))))
    assert rows(pieces.token_digests(spark, folder)) == sorted(wanted, key=repr)


def test_secret_spans(spark, folder):
    wanted = []
    for i, text in enumerate(some_texts()):
        found = expected(text)
        listed = ",".join(f"{kind}:{start}:{stop}" for start, _, kind, stop in found)
        wanted.append((3 * i, *(sum(f[2] == kind for f in found) for kind in ("assign", "access", "hex")), sha256(listed), listed))
    got = secrets.secret_spans(spark, folder).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert rows(got) == sorted(wanted, key=repr) and any(row[1] and row[2] for row in wanted)


def test_similar_documents(spark, folder):
    sets = {}
    for i, text in enumerate(some_texts()):
        found = [w for w in "".join(" " if c in "\t\n\v\f\r" else c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
        sets[3 * i] = {tuple(found[p:p + 3]) for p in range(max(len(found) - 2, min(len(found), 1)))}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    least = components(list(sets), linked)
    assert len(linked) >= 3
    got = set_join.similar_documents(spark, folder).select("doc_id", "n_shingles", "component_id")
    assert rows(got) == sorted([(i, len(s), least[i]) for i, s in sets.items()], key=repr)
