"""SentencePiece encoding and decoding by a table of distinct chunks.

When no piece of a model holds a white-space marker after another character, a
text can be cut before every run of markers without changing its pieces.  Each
distinct chunk is then segmented once per task, and a text's ids are the ids of
its chunks joined in order.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.arrays import spans_of_texts, text_bytes

MARK = "▁"
_CHUNKS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_DECODED = re.compile(" *[^ ]+")
_TABLE_SIZE = 250_000
_OUT_BYTES = 2 << 20


class ChunkEncoder:
    """Encodes and decodes texts exactly as the model's library does, one distinct chunk at a time."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.marked = np.array([p.startswith(MARK) for p in pieces])
        self.blank = np.array([p.strip(MARK) == "" for p in pieces])
        self.separable = (self.model.normalize("a b") == f"{MARK}a{MARK}b"
                          and self.model.piece_to_id(MARK) != self.model.unk_id()
                          and not any(MARK in p.lstrip(MARK) for p in pieces))
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        self.table: dict[str, tuple[bytes, str]] = {}

    def _learn(self, chunks: list[str]) -> None:
        """Segment chunks that are not in the table, all in one text: it is cut at the same places again."""
        if MARK * len(chunks[-1]) == chunks[-1]:  # markers alone end a text and would join the next chunk
            ids = self.model.encode(chunks[-1][1:]) if len(chunks[-1]) > 1 else [self.model.piece_to_id(MARK)]
            self.table[chunks[-1]] = np.array(ids, "<u4").tobytes(), " " * len(chunks[-1])
            chunks = chunks[:-1]
        if not chunks:
            return
        # The library puts a marker before a text, which is the first chunk's own.
        ids = self.model.encode("".join(chunks)[1:])
        texts = _DECODED.findall(" " + self.model.decode(ids))
        ids = np.array(ids, "<u4")
        begins = self.marked[ids]
        begins[1:] &= ~self.blank[ids[:-1]]
        at = [*(np.flatnonzero(begins) * 4).tolist(), len(ids) * 4]
        packed = ids.tobytes()
        for chunk, text, i, j in zip(chunks, texts, at[:-1], at[1:], strict=True):
            self.table[chunk] = packed[i:j], text

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids with begin and end, packed as little-endian 32-bit integers, and the text decoded from them."""
        if not self.separable:
            ids = self.model.encode(text, add_bos=True, add_eos=True)
            return np.array(ids, "<u4").tobytes(), self.model.decode(ids)
        chunks = _CHUNKS.findall(self.model.normalize(text))
        if len(self.table) > _TABLE_SIZE:  # segmenting a chunk again costs time, not memory
            self.table.clear()
        if new := [c for c in dict.fromkeys(chunks) if c not in self.table]:
            self._learn(new)
        found = [self.table[c] for c in chunks]
        ids = b"".join([self.begin, *(ids for ids, _ in found), self.end])
        return ids, "".join([text for _, text in found])[1:]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> ChunkEncoder:
    return ChunkEncoder(model)


def default_model() -> str:
    """The 32,000-piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model_path: str, text: str = "text",
                 ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Replace the text column by its token ids and the text decoded from them.

    ``ids`` is binary, unsigned 32-bit little-endian integers one after another
    (``numpy.frombuffer(x, "<u4")`` reads them), with begin and end ids.  A null
    text counts as empty.  Other columns stay; one named ``ids`` or ``decoded``
    is replaced.  The model file is read on the driver and sent to the executors.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in docs.columns if c not in (text, ids, decoded)]
    schema = T.StructType([*(docs.schema[c] for c in kept),
                           T.StructField(ids, T.BinaryType()), T.StructField(decoded, T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(model.value)
        for batch in batches:
            column = batch.column(len(kept))
            for first, last in spans_of_texts(text_bytes(column)[1], _OUT_BYTES):
                part = [coder.encode(t or "") for t in column.slice(first, last - first).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(first, last - first) for i in range(len(kept))),
                     pa.array([i for i, _ in part], pa.binary()), pa.array([t for _, t in part], pa.string())],
                    names=[*kept, ids, decoded])

    return docs.select(*kept, text).mapInArrow(encode, schema)


def token_ids(packed: Column | str) -> Column:
    """Packed ids as an array of integers."""

    @F.udf(T.ArrayType(T.IntegerType()), useArrow=True)
    def unpack(x: bytes | None) -> list[int] | None:
        return None if x is None else np.frombuffer(x, "<u4").tolist()

    return unpack(packed)


def token_digests(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Number of ids, and digests of the ids and of the decoded text, of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, model_path or default_model()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
