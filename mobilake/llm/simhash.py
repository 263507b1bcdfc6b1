"""SimHash near-duplicate groups of documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.llm.batches import grow_groups, slices, whole_runs
from mobilake.llm.buckets import by_part, deal_buckets
from mobilake.llm.components import connected_components
from mobilake.session import shared_dir


def fingerprint_texts(texts: list[str], words_per_shingle: int = 3) -> np.ndarray:
    """64-bit SimHash of each text's word shingles, repeats included, as unsigned integers.

    Words lie between ASCII white space and ASCII capitals are lowered.  Shorter
    texts are one shingle; a text without words has fingerprint 0.
    """
    digest, hashes, sizes = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = text.encode().lower().split()
        n = max(1, len(words) - words_per_shingle + 1) if words else 0
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate([[0], ends[:-1]])[:n].tolist()
        stops = (ends[min(words_per_shingle, len(words)) - 1 :] - 1).tolist() if words else []
        hashes += [digest(joined[a:b], 42) for a, b in zip(starts, stops)]
        sizes.append(n)
    out, sizes = np.zeros(len(texts), np.uint64), np.array(sizes)
    has = np.flatnonzero(sizes)
    if len(has):
        starts = np.concatenate([[0], np.cumsum(sizes[has])])
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.stack([bits[a:b].sum(axis=0, dtype=np.int64) for a, b in zip(starts, starts[1:])])
        out[has] = np.packbits(2 * ones > sizes[has, None], axis=1).view(">u8").ravel()
    return out


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a signed long) per row; null texts count as empty."""

    def run(batches):
        for part in slices(batches, "text"):
            marks = fingerprint_texts(part.column("text").to_pylist(), words_per_shingle)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(marks.view(np.int64))], names=["id", "fingerprint"])

    source = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def link_fingerprints(distinct: DataFrame, max_bits: int = 3, bucket_rows: int = 1 << 16) -> DataFrame:
    """Edges ``a``, ``b`` that connect distinct fingerprints reachable over links of at most ``max_bits`` bits.

    The 64 bits are cut into so few segments that one of them differs by at most
    one bit.  Each fingerprint is indexed once for every bit of every segment, with that bit
    blanked; linked fingerprints meet under at least one such key and their full distance is checked
    there.  A key's members are joined to the first of their group
    instead of pair by pair, and keys with over ``bucket_rows`` members are dealt to several tasks.
    """
    segments = max_bits // 2 + 1
    width = -(-64 // segments)
    bounds = [(a, min(64, a + width)) for a in range(0, 64, width)]

    def variants(batches):
        for batch in batches:
            marks = batch.column("fingerprint").to_numpy().view(np.uint64)
            for low, high in bounds:
                mask = np.uint64(((1 << (high - low)) - 1) << low)
                for bit in range(low, high):
                    blanked = marks & mask & ~np.uint64(1 << bit)
                    # the bit's number joins the key by an odd factor, so keys of other segments rarely agree
                    key = blanked ^ np.uint64((bit + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(marks.view(np.int64))], names=["key", "fingerprint"])

    def link(batches):
        for table, bounds_ in whole_runs(batches, "part"):
            marks = table.column("fingerprint").to_numpy().view(np.uint64)
            size = np.diff(bounds_)
            first = bounds_[:-1][size == 2]
            near = first[np.bitwise_count(marks[first] ^ marks[first + 1]) <= max_bits]
            a, b = [marks[near]], [marks[near + 1]]
            for start, n in zip(bounds_[:-1][size > 2].tolist(), size[size > 2].tolist()):
                own = marks[start : start + n]
                root = grow_groups(n, lambda x, y: np.bitwise_count(own[x][:, None] ^ own[y][None, :]) <= max_bits)
                tied = root != np.arange(n)
                a.append(own[root[tied]])
                b.append(own[tied])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    keyed = distinct.select("fingerprint").mapInArrow(variants, "key long, fingerprint long")
    return by_part(deal_buckets(keyed, "fingerprint", bucket_rows)).mapInArrow(link, "a long, b long").distinct()


def near_duplicate_groups(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id``, the smallest id reachable over near fingerprints.

    Equal fingerprints are collapsed before any comparison, so groups of copies
    cost one row.  Null texts count as empty; rows with a null id are compared
    too and take the smallest known id of their group.
    """
    shared_dir(df.sparkSession)
    marked = fingerprints(df, id_col, text_col, words_per_shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(id_col).alias("least")).checkpoint()
    members = connected_components(link_fingerprints(distinct, max_bits)).checkpoint()
    tied = distinct.join(members, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = tied.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(tied.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Keep the row with the smallest id of each near-duplicate group, with all its columns.

    Of several rows with that id one is kept.  Rows with a null id are all kept.
    """
    shared_dir(docs.sparkSession)
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    found = near_duplicate_groups(rows, "_row", **options).join(rows.select("_row", F.col(id_col).alias("_id")), "_row")
    first = found.where("_id IS NOT NULL").groupBy("component_id").agg(F.min(F.struct("_id", "_row"))["_row"].alias("_row")).select("_row")
    kept = first.union(found.where("_id IS NULL").select("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)
