"""The corpus pipeline, stage by stage, on a small made-up corpus."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.frames import odd_texts, words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BAD = ["vile", "rotten", "grim"]  # stand-ins for toxic words


@pytest.fixture(scope="module")
def folder(spark):
    rng, path, data, labels = random.Random(17), tempfile.mkdtemp(prefix="rillet-corpus-"), [], []
    for i in range(400):
        lines = [" ".join(words(rng, 12, 5_000)) for _ in range(4)]
        if i % 5 == 0:
            lines[1] += " " + " ".join(rng.choice(BAD) for _ in range(4))
            lines[2] = rng.choice(BAD) + " " + lines[2]
        if i % 7 == 3:
            lines.append("all rights to this text are reserved by its owner")
        data.append([i, "\n".join(lines), "en", f"s{i % 4}", 0])
        labels.append((i, i % 2, int(i % 5 == 0)))
    data += [[1_000 + i, data[1][1] + f" more{i}", "en", "s0", 0] for i in range(6)]
    data += [[2_000 + i, t, None, None, 0] for i, t in enumerate(odd_texts())]
    frame = spark.createDataFrame([tuple(r) for r in data], SCHEMA).withColumn("n_chars", F.char_length("text").cast("long"))
    frame.write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    return path


def test_each_stage_acts_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        if name != "tokens":
            assert docs.columns == before.columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(range(400)) - set(kept["toxicity"]) == set(range(0, 400, 5))
    assert sum("all rights to this text" in (r.text or "") for r in kept["line_dedup"].values()) == 1
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in kept["line_dedup"].values())
    assert set(kept["line_dedup"]) == set(kept["toxicity"])
    assert set(kept["toxicity"]) - set(kept["near_copies"]) == {*range(1_000, 1_006), 2_009}
    assert kept["tokens"].keys() == kept["mixture"].keys() and all(r.token_ids for r in kept["tokens"].values())


def test_run_writes_and_rereads_every_stage(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert "text" not in result.columns and result.where("token_ids is null").count() == 0
    assert result.count() > 200
