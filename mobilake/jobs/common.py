"""Shared plumbing for jobs: raw inputs and output locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobilake.session import shared_dir, work_root
from mobilake.sources.lake import source_table

WAREHOUSE_DATABASE = "mobilake"


def raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return source_table(spark, source_dir, table)


def lake_root(spark: SparkSession, job: str) -> str:
    return work_root(spark, job) + "/lake"


def warehouse_dir(spark: SparkSession) -> str:
    """One warehouse for every job, so each table has a single home."""
    return f"{shared_dir(spark)}/mobilake/warehouse"
