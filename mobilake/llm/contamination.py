"""Passages of documents that a benchmark holds too."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobilake.llm.batches import SLICE_BYTES, slices, stored

#: Words per shingle; the rarest shingle of a window leads to the places where the window may lie.
SHINGLE = 5
#: At most this many bits tell which shingles a benchmark may hold (16 MB), however large it is.
MOST_BITS = 1 << 27
_MAP_BITS = 8 * 4096  # of one bitmap as Spark builds it

_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.where(_WORD, np.arange(256), 0x20).astype(np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE, _STEP = 0x9E3779B97F4A7C15 | 1, 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


@functools.lru_cache(maxsize=2)
def _usual_powers(base: int) -> np.ndarray:
    return _new_powers(base, SLICE_BYTES + (SLICE_BYTES >> 2))


def _new_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from 0; those for an ordinary slice of text are computed once."""
    usual = _usual_powers(base)
    return usual[:n] if n <= len(usual) else _new_powers(base, n)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes, lowered and with blanks between words; where words start and stop; where each text's words begin."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    # a blank between texts keeps their words apart
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    raw = np.insert(_LOWER[raw], offsets[1:] - offsets[0], 0x20)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (raw != 0x20).view(np.int8), [0]])))
    starts, stops = edges[::2], edges[1::2]
    bounds = np.searchsorted(starts, offsets - offsets[0] + np.arange(len(offsets)))
    return raw, starts, stops, bounds


def _shingle_hashes(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """A number for each run of ``length`` words; equal runs have equal numbers."""
    if len(starts) < length:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(raw * _powers(_BASE, len(raw)), out=sums[1:])
        words = (sums[stops] - sums[starts]) * _powers(_INVERSE, len(raw))[starts]
        words ^= words >> np.uint64(29)
        n = len(words) - length + 1
        out = np.full(n, length, np.uint64)
        for k in range(length):
            out = (out + words[k : k + n]) * np.uint64(_STEP)
            out ^= out >> np.uint64(32)
    return out


def _known_shingles(windows: DataFrame, n_windows: int) -> tuple[np.ndarray, int]:
    """A bit for each shingle of the windows in a table whose size depends on their number up to ``MOST_BITS``."""
    bits = min(MOST_BITS, max(_MAP_BITS, 1 << (256 * n_windows).bit_length()))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for length in np.unique(batch.column("shingle").to_numpy()).tolist():
                own = batch.filter(pa.array(batch.column("shingle").to_numpy() == length))
                raw, starts, stops, bounds = _words(own.column("text"))
                inside = np.searchsorted(bounds, np.arange(len(starts) - length + 1), side="right")
                found.append(_shingle_hashes(raw, starts, stops, length)[np.arange(len(inside)) + length <= bounds[inside]])
            places = np.unique(np.concatenate([_places(x, bits) for x in found]))
            yield pa.RecordBatch.from_pydict({"place": pa.array(places, pa.int64())})

    # bitmap functions count places from 1
    place = F.col("place") + 1
    maps = windows.select("text", "shingle").mapInArrow(hashed, "place long").groupBy(F.bitmap_bucket_number(place).alias("map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(bits // 8, np.uint8)
    for row in maps.collect():
        table[(row["map"] - 1) * 4096 :][:4096] = np.frombuffer(row["bits"], np.uint8)
    return table, bits


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two bits for each hash."""
    return np.concatenate([hashes & np.uint64(bits - 1), hashes >> np.uint64(32) & np.uint64(bits - 1)]).astype(np.int64)


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def benchmark_windows(items: DataFrame, window: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The different runs of ``window`` words of all items, with the ``items`` that hold each.

    An item with fewer words, but at least one, is one window.  Columns: ``text`` (words
    joined by blanks), ``length`` and ``shingle`` (words in the window and in its
    shingles) and ``items`` (distinct ids).
    """
    words = F.array_remove(F.split(F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    read = items.select(F.col(item_col).alias("item"), words.alias("words")).where("size(words) > 0").withColumn("length", F.least(F.size("words"), F.lit(window)))
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    cut = read.select("item", "words", "length", starts.alias("start"))
    cut = cut.select("item", "length", _joined(F.col("words"), F.col("start"), F.col("length")).alias("text"))
    return cut.groupBy("text", "length").agg(F.collect_set("item").alias("items")).withColumn("shingle", F.least("length", F.lit(SHINGLE)))


def _shared_runs(docs: DataFrame, table: np.ndarray, bits: int, needs: dict[int, int]) -> DataFrame:
    """Add ``n_words`` and ``runs``: where at least as many known shingles follow each other as a window has."""
    known = docs.sparkSession.sparkContext.broadcast(table)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        for part in slices(batches, "text"):
            raw, starts, stops, bounds = _words(part.column("text"))
            covered = np.zeros(len(starts) + 1, np.int64)
            for length, least in needs.items():
                hashes = _shingle_hashes(raw, starts, stops, length)
                hit = np.ones(len(hashes), bool)
                for places in np.split(_places(hashes, bits), 2):
                    hit &= (table[places >> 3] >> (places & 7) & 1).astype(bool)
                # shingles that reach into the next text do not count
                for back in range(1, length):
                    ends = bounds[1:] - back
                    hit[ends[(ends >= 0) & (ends < len(hit))]] = False
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
                first, stop = edges[::2], edges[1::2]
                long = stop - first >= least
                np.add.at(covered, first[long], 1)
                np.add.at(covered, stop[long] + length - 1, -1)
            inside = np.cumsum(covered)[:-1] > 0
            # a run also ends where its text does
            text = np.searchsorted(bounds, np.arange(len(starts)), side="right")
            turn = np.flatnonzero(np.diff(np.concatenate([[0], np.where(inside, text, 0), [0]])))
            first = turn[:-1][inside[turn[:-1]]] if len(turn) else turn
            stop = turn[1:][inside[turn[:-1]]] if len(turn) else turn
            row = text[first] - 1
            runs = pa.StructArray.from_arrays(
                [pa.array(first - bounds[row], pa.int64()), pa.array([raw[a:b].tobytes().decode() for a, b in zip(starts[first], stops[stop - 1])], pa.string())],
                names=["start", "text"])
            of_row = np.searchsorted(row, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("row"), pa.array(np.diff(bounds), pa.int64()), pa.ListArray.from_arrays(pa.array(of_row, pa.int32()), runs)],
                names=["id", "row", "n_words", "runs"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "row", "text").mapInArrow(search, f"id {kind}, row long, n_words long, runs array<struct<start: long, text: string>>")


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Find the words of each document that lie in a run of ``window`` words which a benchmark item holds too.

    Words are ASCII letters and digits and all other characters beyond ASCII; case of ASCII letters does not
    count.  An item with fewer words is looked for as a whole.  Returns ``id_col``,
    ``n_words``, ``n_hit`` (words inside any such run) and ``items`` (distinct ids of the items with such runs) for each
    row of ``docs``, repeats included.  Null texts have no words.

    One pass over the texts keeps only stretches that may be in the benchmark.  There, shingles are counted, and each window
    is joined to the places of its rarest shingle alone.  The shingle's place in the window says where the window would begin and end;
    if that lies inside the stretch, its words are compared.
    """
    windows = stored(benchmark_windows(items, window, item_col, item_text_col), "windows")
    shape = windows.groupBy("shingle").agg(F.min(F.col("length") - F.col("shingle") + 1).alias("least"), F.count("*").alias("n")).collect()
    table, bits = _known_shingles(windows, sum(r["n"] for r in shape))
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = stored(_shared_runs(rows, table, bits, {r["shingle"]: r["least"] for r in shape}), "runs")

    runs = found.select("row", F.explode("runs").alias("run")).select("row", "run.start", F.split("run.text", " +").alias("words"))
    lengths = F.array(*[F.lit(r["shingle"]) for r in shape]).cast("array<int>")
    places = runs.select("*", F.explode(lengths).alias("shingle")).where("size(words) >= shingle")
    places = places.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("shingle"))).alias("at"))
    places = places.withColumn("key", _joined(F.col("words"), F.col("at"), F.col("shingle")))

    split = F.split("text", " ")
    own = windows.select("text", "length", "shingle", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("shingle"))).alias("offset"))
    own = own.withColumn("key", _joined(split, F.col("offset"), F.col("shingle")))
    usual = places.groupBy("key").agg(F.count("*").alias("n"))
    # windows with a shingle that no document holds are nowhere
    rarest = own.join(usual, "key").groupBy("text", "length", "shingle").agg(F.count("*").alias("found"), F.min(F.struct("n", "key", "offset")).alias("first"))
    rarest = rarest.where("found = length - shingle + 1").select("text", "length", "first.key", "first.offset")

    begin = F.col("at") - F.col("offset")
    hits = places.join(rarest, "key").where((begin >= 0) & (begin + F.col("length") <= F.size("words")))
    hits = hits.where(_joined(F.col("words"), F.greatest(begin, F.lit(0)), F.col("length")) == F.col("text"))
    hits = stored(hits.select("row", (F.col("start") + begin).alias("start"), "length", "text"), "hits")

    before = F.max(F.col("start") + F.col("length")).over(Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    new = F.col("start") + F.col("length") - F.greatest("start", F.coalesce(before, F.lit(0)))
    words = hits.select("row", "start", "length").distinct().select("row", F.greatest(new, F.lit(0)).alias("new")).groupBy("row").agg(F.sum("new").alias("n_hit"))
    named = hits.select("row", "text").distinct().join(windows.select("text", "items"), "text").select("row", F.explode("items").alias("item"))
    named = named.groupBy("row").agg(F.collect_set("item").alias("items"))
    none = F.array().cast(named.schema["items"].dataType)
    return found.select("id", "row", "n_words").join(words, "row", "left").join(named, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))
