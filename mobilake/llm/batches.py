"""Helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame

from mobilake.session import work_root

SLICE_BYTES = 4 << 20


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """The same rows read back from a new compressed table in the shared folder, which outlives lost executors."""
    path = f"{work_root(df.sparkSession, 'llm')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``limit`` bytes of ``column``; one longer value stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            yield batch.slice(a, b - a)


def split_words(texts: pa.Array, lower: bool = False) -> pa.ListArray:
    """The words between ASCII white space of each text, as UTF-8; ``lower`` lowers ASCII capitals."""
    lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    words = lists.flatten()
    # lowering comes after the split: ascii_lower misreads an array that is a slice of another
    words = (pc.ascii_lower(words) if lower else words).cast(pa.large_binary())
    full = pc.greater(pc.binary_length(words), 0)  # white space at an end leaves an empty word there
    ends = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return pa.ListArray.from_arrays(pa.array(ends[lists.offsets.to_numpy()], pa.int32()), words.filter(full))


class ChunkTable:
    """Results for distinct text chunks: each is computed once and joined back by position.

    ``compute`` maps a list of chunks to one ``bytes`` value each.  The table is
    emptied when it would pass ``limit`` chunks, so memory stays bounded and only
    repeated work is lost.  A worker process keeps the entries of one table only, the last
    one used.
    """

    _last: ChunkTable | None = None

    def __init__(self, compute: Callable[[list], list[bytes]], limit: int = 600_000):
        self._compute, self._limit, self._known = compute, limit, {}

    def results(self, distinct: list) -> list[bytes]:
        """The result of each of some different chunks."""
        if ChunkTable._last not in (None, self):
            ChunkTable._last._known.clear()
        ChunkTable._last = self
        new = [c for c in distinct if c not in self._known]
        if len(self._known) + len(new) > self._limit:
            self._known.clear()
            new = distinct
        self._known.update(zip(new, self._compute(new)))
        return [self._known[c] for c in distinct]

    def join(self, documents: pa.ListArray) -> list[bytes]:
        """Concatenate the results of every document's chunks, in order."""
        chunks = documents.flatten().dictionary_encode()
        found = pa.array(self.results(chunks.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(chunks.indices)
        return pc.binary_join(pa.ListArray.from_arrays(documents.offsets, found), pa.scalar(b"", pa.large_binary())).to_pylist()


def whole_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by ``key`` so that no run of one key is torn; also the bounds of the runs."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        keys = table.column(key).to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or keys[0] != held[-1].column(key)[0].as_py()):
            yield cut(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        elif last:
            yield cut(pa.Table.from_batches([batch.slice(0, last)]))
        held.append(batch.slice(last))
    if held:
        yield cut(pa.Table.from_batches(held))


def grow_groups(n: int, linked: Callable[[np.ndarray, np.ndarray], np.ndarray], block: int = 256) -> np.ndarray:
    """Split 0..n-1 into groups joined by links; returns for each the first member of its group.

    ``linked(some, others)`` tells as a matrix which pairs are linked.  A group grows
    from its members outwards and only meets items that no group has yet, so one
    dense group costs about n comparisons, not n squared.
    """
    root = np.full(n, -1)
    free = np.arange(n)
    while len(free):
        root[free[0]] = free[0]
        seed, edge, free = free[0], free[:1], free[1:]
        while len(edge) and len(free):
            hit = linked(edge[:block], free).any(axis=0)
            root[free[hit]] = seed
            edge, free = np.concatenate([edge[block:], free[hit]]), free[~hit]
    return root
