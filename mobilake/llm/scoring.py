"""Language-model scores of documents: word counts of the corpus mixed with a self-attention model over subwords."""

from __future__ import annotations

import functools
import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilake.llm import attention
from mobilake.llm.batches import ChunkTable, slices, split_words, stored
from mobilake.session import shared_dir

END, END_PIECE = b"", 2


@functools.lru_cache(maxsize=2)
def _word_pieces(model_file: str) -> ChunkTable:
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def encode(words: list[bytes]) -> list[bytes]:
        ids = sp.encode([w.decode() for w in words], num_threads=1)
        return [np.array(x or [END_PIECE], "<i4").tobytes() for x in ids]

    return ChunkTable(encode)


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Words between ASCII white space with ASCII capitals lowered, then the end of the text."""
    lists = split_words(texts, lower=True)
    words, bounds = lists.flatten(), lists.offsets.to_numpy()
    order = np.insert(np.arange(len(words)), bounds[1:], len(words))
    tokens = pa.concat_arrays([words, pa.array([END], words.type)]).take(pa.array(order))
    return pa.ListArray.from_arrays(pa.array(bounds + np.arange(len(bounds)), pa.int32()), tokens)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _read(model_file: str, kind: np.dtype, block_bytes: int):
    """Texts as numbers: each text's words by their place in its block's own list, and its pieces as ``kind`` if it teaches.

    The list follows, with each word's count in the block's training texts.  A block is some ``block_bytes`` of text that lie together.
    """
    def run(batches):
        for part in slices(batches, "text", block_bytes):
            lists = split_tokens(part.column("text"))
            words, bounds = lists.flatten().dictionary_encode(), lists.offsets.to_numpy()
            teaches = ~part.column("held_out").to_numpy(zero_copy_only=False)
            counts = np.bincount(words.indices, np.repeat(teaches, np.diff(bounds)), len(words.dictionary)).astype(np.int64)
            found = iter(_word_pieces(model_file).join(lists.filter(pa.array(teaches))))
            ids = [np.frombuffer(next(found), "<i4").astype(kind).tobytes() if t else None for t in teaches.tolist()]
            n, block = len(counts), part.column("row")[0]
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "held_out": part.column("held_out"), "block": pa.repeat(block, part.num_rows),
                "tokens": pa.ListArray.from_arrays(lists.offsets, words.indices.cast(pa.int32())), "pieces": pa.array(ids, pa.binary()),
                "place": pa.nulls(part.num_rows, pa.int32()), "word": pa.nulls(part.num_rows, pa.binary()), "n": pa.nulls(part.num_rows, pa.int64())})
            yield pa.RecordBatch.from_pydict({
                "id": pa.nulls(n, part.column("id").type), "held_out": pa.nulls(n, pa.bool_()), "block": pa.repeat(block, n),
                "tokens": pa.nulls(n, pa.list_(pa.int32())), "pieces": pa.nulls(n, pa.binary()),
                "place": pa.array(np.arange(n), pa.int32()), "word": words.dictionary.cast(pa.binary()), "n": pa.array(counts)})
    return run


def _piece_counts(words: DataFrame, model_file: str, size: int) -> np.ndarray:
    """How often each piece occurs in the training texts, from the counts of distinct words."""
    def run(batches):
        total = np.zeros(size)
        for batch in batches:
            found = _word_pieces(model_file).results(batch.column("word").to_pylist())
            lengths = np.array([len(x) // 4 for x in found], np.int64)
            total += np.bincount(np.frombuffer(b"".join(found), "<i4"), np.repeat(batch.column("n").to_numpy(), lengths), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["piece", "n"])

    out = np.zeros(size)
    for piece, n in words.mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect():
        out[piece] = n
    return out


def _fit(texts: DataFrame, kind: np.dtype, vocabulary: attention.Vocabulary, rounds: int) -> tuple[dict, np.ndarray]:
    """Train on every piece of all texts once, an equal share of them in each round.

    Every task starts from the shared weights, and the means of what the tasks learned start the next round.
    """
    classes = vocabulary.classes

    def windows(batches):
        for part in slices(batches, "pieces", 1 << 20):
            ids = part.column("pieces").to_pylist()
            yield attention.windows(np.frombuffer(b"".join(ids), kind), np.array([len(x) // kind.itemsize for x in ids]), vocabulary)

    def count(batches):
        total = np.zeros((attention.SLOTS + 2) * classes, np.int64)
        for inputs, targets in windows(batches):
            real = targets >= 0
            total += np.bincount(inputs[real] * classes + targets[real], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["pair", "n"])

    pairs = np.zeros((attention.SLOTS + 2) * classes)
    for pair, n in texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        pairs[pair] = n
    pairs = pairs.reshape(-1, classes)
    overall = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * classes)
    expected = np.tile(overall, (len(pairs), 1))
    # a text begins with a word
    expected[attention.START] *= np.where(vocabulary.starts > 0, 1, 1e-6)
    after = np.log((pairs + 20 * expected) / (pairs.sum(axis=1, keepdims=True) + 20)).astype(np.float32)
    weights = attention.initial(1, classes)
    for round_ in range(rounds):
        def learn(batches, weights=weights, turn=round_):
            own = ((inputs[turn::rounds], targets[turn::rounds]) for inputs, targets in windows(batches))
            new, n = attention.train(weights, after, own, seed=turn)
            if n:
                names = sorted(new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array([new[k].astype(np.float64).ravel() * n for k in names], pa.list_(pa.float64())),
                     pa.array([float(n)] * len(names))], names=["name", "sums", "n"])

        parts = texts.mapInArrow(learn, "name string, sums array<double>, n double")
        flat = parts.select("name", "n", F.posexplode("sums").alias("at", "x")).groupBy("name", "at").agg((F.sum("x") / F.sum("n")).alias("x"))
        found = flat.toPandas()  # one row per model weight
        if not len(found):
            break
        for name, own in found.groupby("name"):
            weights[name] = own.sort_values("at")["x"].to_numpy(np.float32).reshape(weights[name].shape)
    return weights, after


def score_documents(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
    block_bytes: int = 8 << 20, rounds: int = 2, share: float = 0.4,
) -> DataFrame:
    """Log10 probability of every whole text under a model of the other texts.

    Texts whose id, as text, has a CRC-32 with remainder 2 modulo 7 are held out; all others teach.  A word's probability is ``share`` of the attention model's
    plus the rest of its add-one corpus frequency.  Any word never seen in training counts as the one unknown word; in
    ``score`` its frequency is shared out over all spellings, by the frequencies of their pieces, so that the probabilities of all
    texts sum to one at most.  The attention model reads pieces of ``model_file`` (SentencePiece) in half-overlapping
    windows and scores each once.  Word counts, piece counts and the attention weights are learned from the whole of every training text.

    Texts are read once, in blocks of about ``block_bytes``, and only as numbers from then on.  Each block gets the corpus
    counts of its own words, so no vocabulary is broadcast.  Returns ``id_col``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens``, ``base_score`` (add-one word counts alone) and ``score``.  Null texts count as empty;
    rows with a null id teach.
    """
    shared_dir(docs.sparkSession)
    source = docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(F.crc32(F.col(id_col).cast("string")) % 7 == 2, F.lit(False)).alias("held_out"))
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    kind, id_type = np.min_scalar_type(sp.vocab_size()), source.schema["id"].dataType.simpleString()
    seen = stored(source.mapInArrow(_read(model_file, kind, block_bytes),
        f"id {id_type}, held_out boolean, block long, tokens array<int>, pieces binary, place int, word binary, n long"), "seen_texts", "zstd")
    words, texts = seen.where("word IS NOT NULL"), seen.where("word IS NULL")
    # a block lists a word once, so one shuffle gives every block its words' corpus counts and marks each word's first block
    everywhere = Window.partitionBy("word")
    met = stored(words.select("block", "place", "word", F.sum("n").over(everywhere).alias("n"), (F.col("block") == F.min("block").over(everywhere)).alias("first")),
        "met_words", "zstd")
    counts = met.where("first AND n > 0").select("word", "n")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    begins = np.array([sp.id_to_piece(i).startswith("▁") or i == END_PIECE for i in range(sp.vocab_size())])
    frequency = _piece_counts(counts, model_file, sp.vocab_size())
    vocabulary = attention.Vocabulary.build(frequency, begins)
    # a spelling is a run of pieces drawn by frequency up to an end, which comes as often as words do
    ends = max(total, 1)
    spelling = np.log10((frequency + 0.5) / ((frequency + 0.5).sum() + ends)), np.log10(ends / ((frequency + 0.5).sum() + ends))
    weights, after = _fit(texts.where("pieces IS NOT NULL").select("pieces"), kind, vocabulary, rounds)
    model = docs.sparkSession.sparkContext.broadcast(pickle.dumps((weights, after, vocabulary, spelling)))  # size set by the vocabulary file

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        *learned, (piece_log, end_log) = pickle.loads(model.value)
        scorer, known = attention.Scorer(*learned), known.sort_by("place")
        n = known.column("n").to_numpy()
        base = np.log10((n + 1) / (total + distinct + 1))
        pieces = _word_pieces(model_file).results(known.column("word").to_pylist())
        length = np.array([len(x) // 4 for x in pieces], np.int64)
        flat, first = np.frombuffer(b"".join(pieces), "<i4"), np.concatenate([[0], np.cumsum(length)[:-1]]).astype(np.int64)
        counted = np.where(n > 0, base, base + np.add.reduceat(piece_log[flat], first) + end_log)
        out = []
        tokens = table.column("tokens").combine_chunks()
        sizes = np.cumsum(pc.list_value_length(tokens).to_numpy(), dtype=np.int64)
        for part in np.split(np.arange(len(tokens)), np.flatnonzero(np.diff(sizes // 150_000)) + 1):
            own_tokens = tokens.slice(part[0], len(part))
            at = own_tokens.flatten().to_numpy()
            ends = np.cumsum(pc.list_value_length(own_tokens).to_numpy(), dtype=np.int64)
            own = length[at]
            heads = np.cumsum(own) - own
            ids = flat[_ranges(first[at], own)]
            begin = np.concatenate([[0], ends[:-1]])
            chance, start = scorer.score(ids, np.add.reduceat(own, begin))
            # a word takes the event that the next one starts, not that it starts itself
            follows = np.append(start[heads[1:]], 0)
            follows[ends - 1] = 0
            attended = np.add.reduceat(chance, heads) - start[heads] + follows
            mixed = np.logaddexp(attended + np.log(share), counted[at] * np.log(10) + np.log(1 - share)) / np.log(10)
            sums = lambda x: np.add.reduceat(x, begin)
            out.append((ends - begin, sums((n[at] > 0).astype(np.int64)), sums(base[at]), sums(mixed)))
        n_tokens, n_known, base_score, mixed_score = (np.concatenate(x) for x in zip(*out))
        return pa.table({
            "id": table.column("id"), "held_out": table.column("held_out"), "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
            "train_tokens": pa.array([total] * table.num_rows, pa.int64()), "base_score": pa.array(base_score, pa.float64()), "score": pa.array(mixed_score, pa.float64()),
        })

    known = met.select(F.col("block").alias("of"), "place", "word", "n")
    scored = texts.select("id", "held_out", "block", "tokens").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(
        score, f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
