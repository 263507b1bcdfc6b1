"""SentencePiece encoding and decoding of whole documents through a table of distinct marked words."""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.llm.batches import ChunkTable, slices

MARK = "▁"
_MARKED_WORD = re.compile(" +[^ ]*")


@functools.lru_cache(maxsize=2)
def _processor(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@functools.lru_cache(maxsize=2)
def _words_are_independent(model_file: str) -> bool:
    """Whether texts can be cut before white space: no piece goes on with a marker after another character,
    and normalization only turns spaces into markers."""
    sp = _processor(model_file)
    crossing = any(re.search(f"[^{MARK}]{MARK}", sp.id_to_piece(i)) for i in range(sp.vocab_size()))
    sample = " ﬁ  á\t　 x\r\n "
    return not crossing and sp.decode(sp.encode(sample)) == sample


@functools.lru_cache(maxsize=2)
def _word_table(model_file: str) -> ChunkTable:
    sp = _processor(model_file)
    single = np.array([sp.piece_to_id(MARK)], "<i4").tobytes()

    def encode(words: list[str]) -> list[bytes]:
        # encode() puts one marker in front, which stands for the word's first space
        ids = sp.encode([w[1:] for w in words], num_threads=1)
        return [np.array(x, "<i4").tobytes() if w != " " else single for w, x in zip(words, ids)]

    return ChunkTable(encode)


def encode_texts(texts: list[str], model_file: str) -> list[np.ndarray]:
    """Piece ids of each text, exactly as the library encodes it whole, without begin or end ids."""
    if not _words_are_independent(model_file):
        return [np.array(x, np.int32) for x in _processor(model_file).encode(texts, num_threads=1)]
    words = [_MARKED_WORD.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
    return [np.frombuffer(x, "<i4") for x in _word_table(model_file).join(pa.array(words, pa.list_(pa.large_string())))]


def encode_and_decode(
    df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns ``id_col``, ``token_ids`` (array of int) and ``decoded`` (string), one
    row per input row, repeats included.  A null text counts as empty: no ids and
    an empty decoded text.  Other columns are not carried.  ``model_file`` must be
    readable on every worker.  Nothing is shuffled.
    """

    def run(batches):
        for part in slices(batches, "text"):
            ids = encode_texts(part.column("text").to_pylist(), model_file)
            decode = _processor(model_file).decode
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = np.concatenate([*ids, np.empty(0, np.int32)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                 pa.array([decode(x.tolist()) if len(x) else "" for x in ids], pa.string())],
                names=["id", "token_ids", "decoded"],
            )

    source = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, token_ids array<int>, decoded string").withColumnRenamed("id", id_col)
