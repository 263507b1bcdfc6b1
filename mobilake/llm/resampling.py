"""Quality selection by importance resampling with hashed n-gram models."""

from __future__ import annotations

import functools
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.llm.batches import ChunkTable, slices, split_words
from mobilake.operators.joins import stored_keys
from mobilake.session import shared_dir

BUCKETS = 1 << 14
_SHAPES = [(re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[A-Z]{2,}"), b"B"), (re.compile(rb"[0-9]+"), b"0")]


def _hash_words(words: list[bytes]) -> list[bytes]:
    """Two hashes per word: of its lower-case text, and of its shape (letters, capitals, digits, marks)."""
    out = []
    for word in words:
        shape = word
        for pattern, mark in _SHAPES:
            shape = pattern.sub(mark, shape)
        out.append((zlib.crc32(word.lower()) | zlib.crc32(shape[:8], 1) << 32).to_bytes(8, "little"))
    return out


@functools.lru_cache(maxsize=1)
def _word_table() -> ChunkTable:
    return ChunkTable(_hash_words)


def ngram_buckets(texts: pa.Array) -> list[np.ndarray]:
    """Hashed single words and pairs of each text, over the words and over their shapes.

    A word that repeats the one before it gives one common pair, whatever the word is.
    """
    out = []
    for found in _word_table().join(split_words(texts)):
        both = np.frombuffer(found, "<u4").reshape(-1, 2).astype(np.uint64)
        pairs = both[:-1] * np.uint64(0x9E3779B1) + both[1:] * np.uint64(0x85EBCA77)
        pairs[both[:-1, 0] == both[1:, 0], 0] = 1
        out.append((np.concatenate([both.ravel(), pairs.ravel() >> np.uint64(7)]) % np.uint64(BUCKETS)).astype(np.int64))
    return out


def _source(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def log_ratios(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Per bucket, log probability in the documents whose ``id`` is in ``target`` less that in all documents."""

    def count(batches):
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for part in slices(batches, "text"):
            wanted = part.column("wanted").is_valid().to_pylist()
            for buckets, good in zip(ngram_buckets(part.column("text")), wanted):
                own = np.bincount(buckets, minlength=BUCKETS)
                raw += own
                if good:
                    target += own
        some = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(raw[some]), pa.array(target[some])], names=["bucket", "raw", "target"])

    marked = _source(docs, id_col, text_col).join(stored_keys(target.select("id", F.lit(True).alias("wanted"))), "id", "left")
    sums = marked.mapInArrow(count, "bucket long, raw long, target long")
    sums = sums.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toPandas().to_numpy(np.int64)
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[sums[:, 0]] += sums[:, 1]
    target[sums[:, 0]] += sums[:, 2]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def _kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest ``key`` by narrowing a histogram, without sorting all rows."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while True:
        width = (high - low) / 4096
        if width <= abs(high) * 1e-15 or width == 0:
            return low
        place = F.least(F.lit(4095), F.floor((F.col("key") - low) / width)).alias("bin")
        bins = keys.where(F.col("key").between(low, high)).groupBy(place).agg(
            F.count("*").alias("n"), F.min("key").alias("least"), F.max("key").alias("most")
        ).orderBy(F.desc("bin")).collect()
        for b in bins:
            if k <= b["n"]:
                break
            k -= b["n"]
        if b["n"] == 1 or b["least"] == b["most"]:
            return b["least"]
        low, high = b["least"], b["most"]


def resample_by_quality(
    docs: DataFrame, labels: DataFrame, max_labelled: int | None = None, keep: int | None = None, seed: int = 11,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> DataFrame:
    """Draw documents that read like the ones labelled good.

    A document's weight is the ratio of its n-grams' probability in good text to that in
    all text.  ``keep`` documents are drawn without replacement by the largest sums of log weight and Gumbel noise.
    Without ``keep`` the number is that of documents whose weight lies above the
    cut that best tells good from bad labels, over all labelled documents.  The text of every document labelled good teaches what good text is,
    unless the caller allows only ``max_labelled`` labels, chosen by hash; the counts of n-grams in all text cover every document.

    Returns ``id_col``, ``log_weight``, ``kept`` and ``version`` (hash of the text, which tells rows of one id apart) per row.  Null texts count as
    empty, with log weight 0.  Without labels of both kinds nothing is rejected.
    """
    shared_dir(docs.sparkSession)
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        (F.min(label_col) == 1).alias("good")
    )
    teaching = known if max_labelled is None else known.orderBy(F.pmod(F.xxhash64("id"), F.lit(1 << 32)), "id").limit(max_labelled)
    ratios = log_ratios(docs, teaching.where("good"), id_col, text_col)

    def weigh(batches):
        for part in slices(batches, "text"):
            weights = [float(ratios[b].sum()) for b in ngram_buckets(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("version"), pa.array(weights, pa.float64())], names=["id", "version", "log_weight"])

    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = _source(docs, id_col, text_col).withColumn("version", F.xxhash64("text")).mapInArrow(weigh, "id long, version long, log_weight double")
    scored = scored.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint()
    if keep is None:
        keep = _number_to_keep(scored, known)
    cut = _kth_largest(scored, keep) if keep and scored.head(1) else float("inf") if keep == 0 else float("-inf")
    return scored.select(F.col("id").alias(id_col), "log_weight", (F.col("key") >= cut).alias("kept"), "version")


def _number_to_keep(scored: DataFrame, known: DataFrame, steps: int = 4000) -> int:
    """Documents above the weight that best tells good from bad labels, tried at ``steps`` quantiles of all labelled documents."""
    labelled = scored.join(known, "id").select("log_weight", "good").checkpoint()
    quantiles = F.percentile_approx("log_weight", [i / steps for i in range(steps + 1)], 10 * steps)
    cuts = np.unique(np.array(labelled.agg(quantiles).first()[0] or [], np.float64))

    def count(batches):
        sums = np.zeros((2, len(cuts) + 1), np.int64)
        for batch in batches:
            place = np.searchsorted(cuts, batch.column("log_weight").to_numpy())
            np.add.at(sums, (batch.column("good").to_numpy(zero_copy_only=False).astype(int), place), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cuts) + 1)), pa.array(sums[0]), pa.array(sums[1])], names=["place", "bad", "good"])

    sums = labelled.mapInArrow(count, "place long, bad long, good long").groupBy("place").agg(F.sum("bad"), F.sum("good")).orderBy("place").collect()
    bad, good = np.array(sums, np.int64).reshape(-1, 3)[:, 1:].T
    if not bad.sum() or not good.sum():
        return scored.count()
    # share of bad ones up to each cut less share of good ones up to it
    at = int(np.argmax((np.cumsum(bad) / bad.sum() - np.cumsum(good) / good.sum())[: len(cuts)]))
    return scored.where(F.col("log_weight") > (cuts[at] + cuts[min(at + 1, len(cuts) - 1)]) / 2).count()
