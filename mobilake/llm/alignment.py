"""Alignment of two tokenizations of the same texts, and how common each aligned pair of tokens is."""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mobilake.llm.batches import slices, stored
from mobilake.llm.pieces import MARK, _processor, encode_texts

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Groups with more links than this are counted by distinct ids instead of link by link.
SMALL_GROUP = 64
#: Bytes of text aligned at once; lists of offsets take some forty times as much memory.
BLOCK_BYTES = 1 << 20
#: An id pair is one number, the first id above this many bits for the second.
ID_BITS = 21


def group_ends(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each token of two tokenizations of one text: whether the other has a token ending there too.

    Takes the byte offsets where tokens end; both lists rise and have the same last
    offset.  While tokens correspond one to one, the two lists agree at a constant index
    shift, and slices of doubling length are compared at once.  Where they part, the
    side that is behind moves on until both end together, which gives the next shift.
    """
    i, shift, n = 0, 0, len(a_ends)
    a_marks, b_marks = bytearray(n), bytearray(len(b_ends))
    while i < n:
        first, step = i, 1
        while i < n and a_ends[i : i + step] == b_ends[i + shift : i + shift + step]:
            i += step
            step *= 2
        while step > 1:
            step //= 2
            if i < n and a_ends[i : i + step] == b_ends[i + shift : i + shift + step]:
                i += step
        i = min(i, n)
        a_marks[first:i] = b_marks[first + shift : i + shift] = b"\1" * (i - first)
        if i < n:
            j = i + shift
            a, b = a_ends[i], b_ends[j]
            while a != b:
                if a < b:
                    i += 1
                    a = a_ends[i]
                else:
                    j += 1
                    b = b_ends[j]
            a_marks[i] = b_marks[j] = 1
            i, shift = i + 1, j - i
    return np.frombuffer(a_marks, bool), np.frombuffer(b_marks, bool)


class _Vocabulary:
    """Bytes of each token, and each id as text with the separators that can follow it."""

    def __init__(self, tokens: list[bytes]):
        self.size, self.tokens = len(tokens), pa.array(tokens, pa.large_binary())
        self.lengths = pc.binary_length(self.tokens).to_numpy()
        self.written = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(len(tokens))], pa.large_string())

    def spell(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The joined bytes of each text's tokens."""
        return pc.binary_join(pa.LargeListArray.from_arrays(bounds, self.tokens.take(pa.array(ids))), pa.scalar(b"", pa.large_binary()))


@functools.lru_cache(maxsize=2)
def _byte_level(ranks_file: str) -> tuple[tiktoken.Encoding, _Vocabulary]:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), _Vocabulary(tokens)


@functools.lru_cache(maxsize=2)
def _piece_level(model_file: str) -> _Vocabulary:
    sp = _processor(model_file)
    pieces = [sp.id_to_piece(i) for i in range(sp.vocab_size())]
    return _Vocabulary([bytes([int(p[1:-1], 16)]) if sp.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)])


def _links(a_ids, b_ids, a_starts, b_starts, a_sizes, b_sizes, text_of_group) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, a id, b id) over all links, packed into one sorted number each, and how many links each has."""
    links = a_sizes * b_sizes
    small = np.flatnonzero(links <= SMALL_GROUP)
    group = np.repeat(small, links[small])
    nth = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
    a = a_ids[a_starts[group] + nth // b_sizes[group]].astype(np.int64)
    b = b_ids[b_starts[group] + nth % b_sizes[group]]
    keys, times = np.unique((text_of_group[group] << 2 * ID_BITS) + (a << ID_BITS) + b, return_counts=True)
    large = np.flatnonzero(links > SMALL_GROUP)
    if not len(large):
        return keys, times
    parts = [(keys, times)]
    for g in large.tolist():
        own_a, a_times = np.unique(a_ids[a_starts[g] : a_starts[g] + a_sizes[g]], return_counts=True)
        own_b, b_times = np.unique(b_ids[b_starts[g] : b_starts[g] + b_sizes[g]], return_counts=True)
        own = ((text_of_group[g] << 2 * ID_BITS) + (own_a.astype(np.int64) << ID_BITS))[:, None] + own_b
        parts.append((own.ravel(), np.outer(a_times, b_times).ravel()))
    keys, times = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(times, first)


def _bounds(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)


def _align_texts(texts: list[str], ranks_file: str, model_file: str) -> dict[str, pa.Array]:
    """The columns of ``align_tokens`` that come from the texts alone."""
    encoding, a_words = _byte_level(ranks_file)
    b_words = _piece_level(model_file)
    none = np.empty(0, np.int32)
    a_lists = [encoding.encode_to_numpy(" " + t) if t else none for t in texts]
    b_lists = encode_texts(texts, model_file)
    wanted = pa.array([" " + t if t else "" for t in texts], pa.large_string()).cast(pa.large_binary())
    a_ids, b_ids = np.concatenate([none, *a_lists]).astype(np.int32), np.concatenate([none, *b_lists]).astype(np.int32)
    n_a, n_b = np.array([len(x) for x in a_lists]), np.array([len(x) for x in b_lists])
    same = pc.and_(pc.equal(a_words.spell(a_ids, _bounds(n_a)), wanted), pc.equal(b_words.spell(b_ids, _bounds(n_b)), wanted))
    same = same.to_numpy(zero_copy_only=False) & (n_a > 0)
    if not same.all():
        a_ids, b_ids = a_ids[np.repeat(same, n_a)], b_ids[np.repeat(same, n_b)]
        n_a, n_b = np.where(same, n_a, 0), np.where(same, n_b, 0)
    a_bounds, b_bounds = _bounds(n_a), _bounds(n_b)

    # every text ends with both of its last tokens, so all texts can be aligned as one
    a_marks, b_marks = group_ends(np.cumsum(a_words.lengths[a_ids]).tolist(), np.cumsum(b_words.lengths[b_ids]).tolist())
    a_stops, b_stops = np.flatnonzero(a_marks) + 1, np.flatnonzero(b_marks) + 1
    a_sizes, b_sizes = np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)
    text_of_group = np.searchsorted(a_bounds, a_stops) - 1

    # a group's tokens of the first side are written before those of the second
    parts = np.empty(len(a_ids) + len(b_ids), np.int64)
    parts[np.arange(len(a_ids)) + np.repeat(b_stops - b_sizes, a_sizes)] = a_ids + a_marks * a_words.size
    closing = b_marks * 2
    closing[b_bounds[1:][same] - 1] = 3
    parts[np.arange(len(b_ids)) + np.repeat(a_stops, b_sizes)] = b_ids + closing * b_words.size + len(a_words.written)
    written = pa.concat_arrays([a_words.written, b_words.written]).take(pa.array(parts))

    keys, times = _links(a_ids, b_ids, a_stops - a_sizes, b_stops - b_sizes, a_sizes, b_sizes, text_of_group)
    text_of_pair, pairs = keys >> 2 * ID_BITS, keys & (1 << 2 * ID_BITS) - 1
    of_text = pa.array(np.searchsorted(text_of_pair, np.arange(len(texts) + 1)), pa.int32())
    return {
        "n_a": pa.array(n_a, pa.int64()),
        "n_b": pa.array(n_b, pa.int64()),
        "n_groups": pa.array(np.bincount(text_of_group, minlength=len(texts)), pa.int64()),
        "groups": pc.binary_join(pa.LargeListArray.from_arrays(a_bounds + b_bounds, written), pa.scalar("", pa.large_string())).cast(pa.string()),
        "pairs": pa.ListArray.from_arrays(of_text, pa.array(pairs, pa.int64())),
        "times": pa.ListArray.from_arrays(of_text, pa.array(times, pa.int64())),
    }


def align_tokens(df: DataFrame, ranks_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode a space and each whole text with a byte-level and a piece vocabulary and align the tokens.

    Tokens fall into groups at the offsets where both tokenizations have an end; every
    token of a group is linked to all tokens of its other side.  Returns ``id_col``, the
    token counts ``n_a`` and ``n_b``, ``n_groups``, ``groups`` (ids written as
    ``a1,a2|b1;a3|b2``), and the distinct linked ids as ``pairs`` (``a << ID_BITS | b``, sorted)
    with their number of links, ``times``.  ``block`` tells which rows were worked on
    together, about a megabyte of text each.

    A null or empty text has no tokens, nor has one that either vocabulary does not give
    back exactly, such as text with the piece marker in it.  Other columns are not carried.  Both files must be
    readable on every worker.  Nothing is shuffled.
    """
    columns = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", BLOCK_BYTES):
            block = pa.repeat(part.column("row")[0], part.num_rows)
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "block": block, **_align_texts(part.column("text").to_pylist(), ranks_file, model_file)})

    source = df.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, block long, {columns}").withColumnRenamed("id", id_col)


def count_links(aligned: DataFrame) -> DataFrame:
    """Add how common each row's links are over all rows of ``align_tokens``.

    The count of an id pair is the number of rows that hold it linked.  Adds ``n_links``,
    ``n_best`` (links whose count is the highest of their first id, ties included) and
    ``count_sum`` (over links) and drops ``block``, ``pairs`` and ``times``; all other columns
    stay.

    Counts travel once per block and distinct pair, not once per row or link, so a pair
    that is in every text costs one row per block.
    """
    rows = stored(aligned, "aligned")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, sizes = batch.column("block").to_numpy(), pc.list_value_length(batch.column("pairs")).to_numpy()
            pairs = batch.column("pairs").flatten().to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1]])) if len(blocks) else []
            ends = _bounds(sizes)
            for first, stop in zip(starts, [*starts[1:], len(blocks)]):
                own, n = np.unique(pairs[ends[first] : ends[stop]], return_counts=True)
                yield pa.RecordBatch.from_pydict({"block": pa.repeat(blocks[first], len(own)), "pair": own, "n": n})

    def look_up(found: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        pairs, times = found.column("pairs").combine_chunks(), found.column("times").combine_chunks().flatten().to_numpy()
        at = np.searchsorted(counts.column("pair").to_numpy(), pairs.flatten().to_numpy())
        ends = _bounds(pc.list_value_length(pairs).to_numpy())

        def total(values: np.ndarray) -> np.ndarray:
            return np.diff(_bounds(values)[ends])

        sums = {"n_links": total(times), "n_best": total(times * counts.column("best").to_numpy()[at]), "count_sum": total(times * counts.column("n").to_numpy()[at])}
        for name, values in sums.items():
            found = found.append_column(name, pa.array(values, pa.int64()))
        return found.drop_columns(["block", "pairs", "times"])

    in_blocks = stored(rows.select("block", "pairs").mapInArrow(tally, "block long, pair long, n long"), "pairs")
    counts = in_blocks.groupBy("pair").agg(F.sum("n").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    counts = counts.select("pair", "n", (F.col("n") == highest).cast("long").alias("best"))
    wanted = in_blocks.select("block", "pair").distinct().join(counts, "pair")
    kept = [f for f in rows.schema if f.name not in ("block", "pairs", "times")]
    schema = StructType([*kept, *(StructField(n, LongType()) for n in ("n_links", "n_best", "count_sum"))])
    return rows.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(look_up, schema)
