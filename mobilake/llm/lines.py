"""Removal of line runs that repeat across a corpus, found with a suffix array over line ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobilake.llm.batches import slices
from mobilake.session import shared_dir

DOC = ["id", "version"]


def _line_ids(docs: DataFrame) -> DataFrame:
    """Lines that hold words: document, raw line number, place among such lines, 128-bit id, word count."""

    def run(batches):
        digest = xxhash.xxh3_128_digest
        for part in slices(batches, "text"):
            rows, numbers, places, hashes, words = [], [], [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                place = 0
                for number, line in enumerate(text.encode().split(b"\n")):
                    if n := len(line.split()):
                        rows.append(row)
                        numbers.append(number)
                        places.append(place)
                        hashes.append(digest(line.strip()))
                        words.append(n)
                        place += 1
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(at), part.column("version").take(at), pa.array(numbers, pa.int32()),
                 pa.array(places, pa.int32()), pa.array(hashes, pa.binary()), pa.array(words, pa.int32())],
                names=[*DOC, "line", "place", "hash", "words"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, version long, line int, place int, hash binary, words int")


def _ranked(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add ``name``: a number per distinct key that follows the order of the keys."""
    order = rows.select(*keys).distinct().repartitionByRange(*keys).sortWithinPartitions(*keys)
    order = order.withColumn(name, F.monotonically_increasing_id()).checkpoint()
    return rows.join(order, keys)


def _has_longer(rows: DataFrame, by_doc, n: int, min_words: int) -> bool:
    """Whether some shortest run with ``min_words`` words has ``n`` lines or more."""
    some = rows.select(
        (F.lead("place", n - 1).over(by_doc) == F.col("place") + n - 1).alias("whole"),
        F.sum("words").over(by_doc.rowsBetween(0, n - 2)).alias("front"),
        F.sum("words").over(by_doc.rowsBetween(1, n - 1)).alias("back"),
    )
    return bool(some.where(F.col("whole") & (F.least("front", "back") < min_words)).head(1))


def repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Line runs of at least ``min_words`` words that already occurred earlier.

    Order is by id, then line.  A run that overlaps its own first copy does not count, so text that only repeats itself keeps
    one whole copy.  Returns ``id``, ``version`` (hash of the text) and ``runs``, an array of first and last
    line numbers.  The suffixes that start at repeated lines are
    sorted by prefix doubling: round k orders them by their first 2^k lines.
    Suffixes that share a run of m lines are an interval of that order with a common
    prefix of m lines, named by the ranks of the run's first and last 2^k
    lines (2^k <= m).  The shortest runs that reach ``min_words``, forwards and backwards from
    every line, cover each maximal repeated run, so no round goes beyond
    ``min_words`` lines.
    """
    shared_dir(docs.sparkSession)
    source = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")
    )
    lines = _line_ids(source).checkpoint()
    often = lines.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    rows = _ranked(lines.join(often, "hash"), ["hash"], "r0").drop("hash")
    by_doc = Window.partitionBy(*DOC).orderBy("place")
    level = 0
    while _has_longer(rows, by_doc, 2 << level, min_words):
        step = 1 << level
        # a missing next part sorts first: the run ends there
        after = F.when(F.lead("place", step).over(by_doc) == F.col("place") + step, F.lead(f"r{level}", step).over(by_doc))
        rows = rows.withColumn("after", F.coalesce(after, F.lit(-1)))
        level += 1
        rows = _ranked(rows, [f"r{level - 1}", "after"], f"r{level}").drop("after").checkpoint()
    ranks = [f"r{k}" for k in range(level + 1)]
    grouped = rows.groupBy(*DOC).agg(F.array_sort(F.collect_list(F.struct("place", "line", "words", *ranks))).alias("lines"))
    spans = _shortest_runs(grouped, min_words, ranks).checkpoint()
    interval = ["m", "head", "tail"]
    first = spans.groupBy(*interval).agg(F.min(F.struct(*DOC, "first", "last")).alias("origin"), F.count("*").alias("n")).where("n > 1")
    own = F.struct(*DOC) == F.struct("origin.id", "origin.version")
    later = spans.join(first, interval).where(F.when(own, F.col("first") > F.col("origin.last")).otherwise(F.struct(*DOC) > F.struct("origin.id", "origin.version")))
    return later.groupBy(*DOC).agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def _shortest_runs(grouped: DataFrame, min_words: int, ranks: list[str]) -> DataFrame:
    def run(batches):
        for batch in batches:
            out = []
            for row, lines in enumerate(batch.column("lines")):
                table = pa.RecordBatch.from_struct_array(lines.values)
                place, line, words = (table.column(k).to_numpy() for k in ("place", "line", "words"))
                rank = np.stack([table.column(k).to_numpy() for k in ranks])
                total = np.concatenate([[0], np.cumsum(words)])
                torn = np.concatenate([[0], np.cumsum(np.diff(place) != 1)])
                here = np.arange(len(place))
                stop = np.searchsorted(total, total[:-1] + min_words)  # forwards: first..stop-1
                start = np.searchsorted(total, total[1:] - min_words, side="right") - 1  # backwards: start..here
                a, b = np.concatenate([here, start]), np.concatenate([stop - 1, here])
                fits = (a >= 0) & (b < len(place))
                a, b = a[fits], b[fits]
                whole = torn[a] == torn[b]
                a, b = a[whole], b[whole]
                if len(a):
                    m = b - a + 1
                    k = np.minimum(np.log2(m).astype(int), len(ranks) - 1)
                    found = np.unique(np.stack([m, rank[k, a], rank[k, b + 1 - (1 << k)], line[a], line[b]]), axis=1)
                    out.append((np.full(found.shape[1], row), found))
            if out:
                at = pa.array(np.concatenate([x for x, _ in out]))
                found = np.concatenate([x for _, x in out], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(at), batch.column("version").take(at), *(pa.array(x.astype(np.int64)) for x in found)],
                    names=[*DOC, "m", "head", "tail", "first", "last"],
                )

    kind = grouped.schema["id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"id {kind}, version long, m long, head long, tail long, first long, last long")


def _without(text: Column, runs: Column) -> Column:
    kept = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.exists(runs, lambda r: i.between(r["first"], r["last"])))
    return F.array_join(kept, "\n")


def drop_repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Delete every later copy of line runs with at least ``min_words`` words.

    All rows and columns stay; ``text_col`` loses the repeated lines and is empty if
    nothing else was in it.  The first copy, by id and line, is kept.  Lines are
    compared without surrounding white space, and lines without words never
    break a run.  Null texts and rows with a null id stay as they are.  Rows equal in id and text count once.
    """
    runs = repeated_runs(docs, min_words, id_col, text_col).select(
        F.col("id").alias("_id"), F.col("version").alias("_version"), F.col("runs").alias("_runs")
    )
    joined = docs.join(runs, (docs[id_col] == F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_version")), "left")
    text = F.when(F.col("_runs").isNull(), docs[text_col]).otherwise(_without(docs[text_col], F.col("_runs")))
    return joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns))
