"""Jobs over a folder of tables: each takes ``(spark, source_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake.llm import alignment, contamination, filters, lines, neighbours, packing, pages, personal, pieces, resampling, scoring, simhash, vectors
from mobilake.llm.batches import tokenizer_file
from mobilake.sources.lake import source_table


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: number of pieces and fingerprints of its ids and of the text decoded from them."""
    out = pieces.encode_and_decode(source_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return out.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return pack_documents(source_table(spark, source_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize, checksum and pack documents; the ids themselves are not carried through the packing."""
    cut = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    cut = cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_best_fit(cut)


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its SimHash over 3-word shingles and the smallest document within 3 bits, step by step."""
    found = simhash.near_duplicate_groups(source_table(spark, source_dir, "documents"), words_per_shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per embedding: how many of equal label are nearly parallel to it, and the row that stands for its group."""
    return vectors.near_duplicate_vectors(source_table(spark, source_dir, "embeddings"), cosine=0.98)


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the later copies of line runs of 50 words or more."""
    return lines.drop_repeated_runs(source_table(spark, source_dir, "documents"), min_words=50)


def quality_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how much it reads like text labelled good, and whether it is drawn."""
    return resampling.resample_by_quality(source_table(spark, source_dir, "documents"), source_table(spark, source_dir, "labels")).drop("version")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: counts of personal data by kind, and where it stands."""
    found = personal.find_personal_data(source_table(spark, source_dir, "documents"))
    kinds = F.array(*map(F.lit, personal.KINDS))
    sure = F.filter("spans", lambda s: s["rule"])

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["place"]), s["start"], s["end"])), ",")

    def number(place):
        return F.size(F.filter(sure, lambda s: s["place"] == place)).cast("long")

    counts = [number(k).alias(f"n_{kind}") for k, kind in enumerate(personal.KINDS)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(written(sure), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per web page: the main text and its length."""
    return pages.extract_main_text(source_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner product."""
    rows = source_table(spark, source_dir, "embeddings")
    return neighbours.nearest_neighbours(rows.where("vec_id % 20 = 0"), rows, k=20)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: log10 probability under word counts alone and under the attention model mixed with them."""
    return scoring.score_documents(source_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def aligned_tokenizations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how its byte-level tokens correspond to its pieces, and how usual these links are in all documents."""
    aligned = alignment.align_tokens(source_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many of its words lie in passages of ten words that a benchmark item holds too, and which items these are."""
    found = contamination.find_contamination(source_table(spark, source_dir, "documents"), source_table(spark, source_dir, "benchmark"), window=10)
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source, order of five text filters and step: what the filter removes there and what it would have removed anyway."""
    docs, labels = source_table(spark, source_dir, "documents"), source_table(spark, source_dir, "labels")
    marked = filters.mark_text_failures(docs)
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return filters.audit_filter_orders(marked.join(known, "doc_id", "left"), "ABCDE", part_col="source", lost=("good", "toxic"))
