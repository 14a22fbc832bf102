import math
import random
from collections import Counter

import pytest

from rillet.llm.language_model import score_against_target
from tests.llm.frames import DOCS, odd_texts, words


def expected(data, target, weight):
    """The same losses from plain dictionaries of counts."""
    texts = {i: (t or "").lower().split() for i, t, _ in data}
    grams = {i: (Counter(w), Counter(["<s>", *w]), Counter(zip(["<s>", *w], w))) for i, w in texts.items()}
    totals = [[sum((g[k] for i, g in grams.items() if i in ids), Counter()) for k in range(3)] for ids in (target, set(texts))]
    out = {}
    for i, text in texts.items():
        losses = []
        for total, inside, smooth in ((totals[0], i in target, weight), (totals[1], True, 0)):
            mine = grams[i] if inside else (Counter(),) * 3
            size = sum(total[0].values()) - sum(mine[0].values())
            rest = sum(totals[1][0].values()) - len(text)
            loss = 0.0
            for before, word in zip(["<s>", *text], text):
                base = max(totals[1][0][word] - grams[i][0][word], 1) / max(rest, 1)
                share = (total[0][word] - mine[0][word] + smooth * base) / (size + smooth) if smooth else base
                both = total[2][before, word] - mine[2][before, word]
                loss -= math.log((both + weight * share) / (total[1][before] - mine[1][before] + weight))
            losses.append(loss / len(text) if text else None)
        out[i] = (len(text), *losses)
    return out


def test_losses_equal_those_of_plain_counts(spark):
    rng = random.Random(16)
    data = [(i, " ".join(words(rng, rng.randint(0, 60), 40 if i % 2 else 400)), "s") for i in range(120)]
    data += [(200 + i, t, "s") for i, t in enumerate(odd_texts()) if i != 6]
    docs = spark.createDataFrame(data, DOCS)
    target = spark.createDataFrame([(i,) for i in range(1, 90, 2)] + [(None,), (999,)], "doc_id bigint")
    found = {r.doc_id: r for r in score_against_target(docs, target, 20.0).collect()}
    for i, (n, a, b) in expected(data, set(range(1, 90, 2)), 20.0).items():
        assert found[i].n_words == n
        assert (found[i].target_loss, found[i].background_loss) == ((None, None) if n == 0 else pytest.approx((a, b)))
    held_out = [found[i].difference for i in range(90, 120) if found[i].n_words > 5]
    near = [found[i].difference for i in range(91, 120, 2) if found[i].n_words > 5]
    assert sum(near) / len(near) < sum(held_out) / len(held_out)


def test_without_target_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (None, "a b", "s"), (1, "c", "s")], DOCS)
    assert sorted(r.n_words for r in score_against_target(docs, docs.select("doc_id").limit(0)).collect()) == [1, 2, 2]
    assert score_against_target(docs.limit(0), docs.select("doc_id")).count() == 0
