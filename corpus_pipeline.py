"""Prepare documents for training: quality, repeated passages, near duplicates, personal data, packing.

Each stage takes the session, the documents that the stage before it kept, and the folder of
source tables.  All but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake.llm import jobs, lines, personal, resampling, simhash
from mobilake.session import work_root
from mobilake.sources.lake import source_table


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the stated length in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def select_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents drawn for reading like text labelled good; the rest goes."""
    found = resampling.resample_by_quality(docs, source_table(spark, source_dir, "labels"))
    gone = found.where("not kept").select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
    own = F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.join(gone, (F.col("doc_id") == F.col("_id")) & (own == F.col("_version")), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without later copies of passages of 50 words or more; one that only had such passages goes."""
    cleaned = lines.drop_repeated_runs(docs.withColumn("_had", F.col("text").rlike("[^\\x20\\x09-\\x0D]")), min_words=50)
    emptied = F.coalesce(F.col("_had") & ~F.col("text").rlike("[^\\x20\\x09-\\x0D]"), F.lit(False))
    return _measured(cleaned.where(~emptied).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose SimHash over 3-word shingles differs by at most 3 bits."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=3, max_bits=3)


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _measured(personal.redact(docs))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality", select_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result in a new folder of the shared storage."""
    docs, folder = source_table(spark, source_dir, "documents"), f"{work_root(spark, 'corpus')}/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
