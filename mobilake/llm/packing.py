"""Best-fit packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import bisect
import functools
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from mobilake.llm.batches import ChunkTable, slices, split_words
from mobilake.session import shared_dir


_LETTERS = "a-zß-öø-ÿ"
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+")
# the tokenizer always splits between a letter and ASCII punctuation after it; a bar may belong to a special token
_WORD_THEN_MARK = rf"([{_LETTERS}])([!-/:-@\[-`{{}}~])"


@functools.lru_cache(maxsize=2)
def _word_table(tokenizer_path: str) -> ChunkTable:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    letters_only = Tokenizer.from_file(tokenizer_path)
    letters_only.normalizer = normalizers.Sequence([])
    letters_only.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    suffix, vocabulary = tokenizer.model.end_of_word_suffix, tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def encode_plain(words: list[str]) -> dict[str, bytes]:
        """Runs of lower-case letters need neither normalizing nor splitting, the larger part of the time.

        They are encoded as one text, since every word's last id tells that it ends there.
        """
        ids = np.array(letters_only.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        cuts = [0, *(4 * np.flatnonzero(ends_word[ids]) + 4).tolist()]
        ids = ids.tobytes()
        return dict(zip(words, (ids[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))

    def encode_any(words: list[str]) -> dict[str, bytes]:
        found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return {w: np.array(x.ids, "<u4").tobytes() for w, x in zip(words, found)}

    def encode(words: list[bytes]) -> list[bytes]:
        texts = [w.decode() for w in words]
        plain = list(filter(_PLAIN_WORD.fullmatch, texts))
        found = encode_plain(plain)
        found |= encode_any([t for t in texts if t not in found])
        return [found[t] for t in texts]

    return ChunkTable(encode)


def _lowered(text: str) -> str:
    """Lower ASCII capitals, as the tokenizer does anyway.

    Texts that canonical composition would still change stay, and so do those that might hold a special token in capitals.
    """
    if "<|" in text:
        return text
    lowered = text.encode().lower().decode()
    composed = text.isascii() or unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lowered)
    return lowered if composed else text


def _chunks(texts: list[str]) -> pa.ListArray:
    """Parts of each text that can be encoded alone: words between white space, which the tokenizer drops, without the marks after them."""
    lowered = pa.array(map(_lowered, texts), pa.large_string())
    return split_words(pc.replace_substring_regex(lowered, _WORD_THEN_MARK, r"\1 \2"))


def token_pieces(
    df: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    ``tokenizer_path`` names a lower-casing word-BPE file for the tokenizers library
    that drops white space.  Returns ``id_col``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    ids).  A null or empty text gives one piece holding only ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        table = _word_table(tokenizer_path)
        for part in slices(batches, "text"):
            rows, pieces, starts, ids = [], [], [], []
            for row, found in enumerate(table.join(_chunks(part.column("text").to_pylist()))):
                found += end
                for piece, at in enumerate(range(0, len(found), 4 * capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    ids.append(found[at : at + 4 * capacity])
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["id", "piece", "start", "length", "ids"],
            )

    source = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    out = source.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary")
    return out.withColumnRenamed("id", id_col)


def best_fit_sweeps(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Match runs of equally long pieces to runs of equally large gaps, longest pieces first.

    Each sweep takes the pieces of one length to their successor, the smallest
    gap that holds them; pieces beyond that run's room go on to the next gap
    size and in the end to new sequences.  Rows: length, rank of the first
    piece placed, pieces per sequence, first sequence, offset there.  Lengths and gaps
    are at most ``capacity``, so the work depends on the capacity, not on the
    number of documents.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    placed, opened = [], 0

    def give_back(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                n = -(-left // (capacity // length))
                give_back(capacity, opened, n)
                opened += n
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = gap // length
            full = min(n, left // each)
            rest = 0 if full == n else left - full * each
            placed.append((length, rank, each, first, capacity - gap))
            give_back(gap - each * length, first, full)
            if full < n:
                give_back(gap - rest * length, first + full, 1 if rest else 0)
                give_back(gap, first + full + bool(rest), n - full - bool(rest))
            rank += full * each + rest
            left -= full * each + rest
    return np.array(placed, np.int64).reshape(-1, 5)


def pack_best_fit(pieces: DataFrame, capacity: int = 4096, length_col: str = "length", order_by: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in as few sequences of ``capacity`` as best fit finds.

    Pieces are range-sorted by length; their rank among equal lengths decides
    which gap of a run each one takes, so equal pieces never compete.  The
    pieces sit gapless from offset 0.  All columns are kept (``sequence_id`` and
    ``offset`` are replaced if present); carry only what is needed, since every
    row is shuffled once.  Lengths must lie between 1 and ``capacity``.
    """
    shared_dir(pieces.sparkSession)
    # range sorting reads its input twice, so the tokenizing before it is stored first
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    keys = [F.col(length_col).desc(), *(F.col(c) for c in order_by)]
    ranged = (
        pieces.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    )
    # one row per partition and length: at most the number of partitions plus the capacity
    runs = (
        ranged.groupBy(F.shiftright("_at", 33).alias("part"), F.col(length_col).cast("long").alias("length"))
        .agg(F.min("_at").alias("first"), F.count("*").alias("n")).toPandas().sort_values(["length", "part"])
    )
    if len(runs) and not 1 <= runs["length"].min() <= runs["length"].max() <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    before = runs.groupby("length")["n"].cumsum() - runs["n"]
    shift = (before - runs["first"]).to_numpy()
    run_key = list(zip(runs["length"].tolist(), runs["part"].tolist()))
    shift_of = dict(zip(run_key, shift.tolist()))
    plan = best_fit_sweeps(runs.groupby("length")["n"].sum().to_dict(), capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    ranks = 1 << 44
    plan_key = plan[:, 0] * ranks + plan[:, 1]

    def place(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            length = batch.column(length_col).to_numpy().astype(np.int64)
            at = batch.column("_at").to_numpy()
            keys_here, where = np.unique(length * ranks + (at >> 33), return_inverse=True)
            shifts = np.array([shift_of[k // ranks, k % ranks] for k in keys_here.tolist()], np.int64)
            rank = at + shifts[where]
            row = plan[np.searchsorted(plan_key, length * ranks + rank, side="right") - 1]
            nth = rank - row[:, 1]
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "_at"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(row[:, 3] + nth // row[:, 2]), pa.array(row[:, 4] + nth % row[:, 2] * length)],
                names=[*(x for x in batch.schema.names if x != "_at"), "sequence_id", "offset"],
            )

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranged.mapInArrow(place, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Join the ids of packed pieces into one row per sequence: ``sequence_id``, ``ids`` (binary), ``length``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda acc, x: F.concat(acc, x["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("length"))
