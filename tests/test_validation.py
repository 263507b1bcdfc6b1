"""Quarantine before a load: every row lands in exactly one table, also after a rerun or a load that breaks off."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from mobilake.plans.validation import load_validated, standard_label
from mobilake.sources.catalog import read_table, replace_tables


def test_labels_are_standardised(spark):
    texts = ["Anual", " anual ", "ANUAL\t", " Ocasional\n", "", "Anual x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(standard_label(F.col("t"), ["Anual", "Ocasional"])).collect()] == ["Anual", "Anual", "Anual", "Ocasional", None, None, None]


def test_each_row_is_loaded_or_quarantined_also_after_a_rerun(spark, tmp_path):
    database = f"validation_{uuid.uuid4().hex[:8]}"
    first = [(1, "anual", 1.0), (2, "otro", 2.0), (3, None, float("nan")), (4, "Ocasional ", 4.0)]
    second = [(1, None, 1.0), (2, "Anual", 2.0)]
    for rows in (first, second):
        df = spark.createDataFrame(rows, "id long, tipo string, km double")
        sound, wrong = load_validated(df, "viajes", {"tipo": ["Anual", "Ocasional"]}, str(tmp_path), database)
        got = sorted(map(tuple, sound.collect())), sorted((r.id, r.tipo, r.fallos) for r in wrong.collect())
        if rows is first:
            assert got == ([(1, "Anual", 1.0), (4, "Ocasional", 4.0)], [(2, "otro", ["tipo"]), (3, None, ["tipo", "km"])])
    assert got == ([(2, "Anual", 2.0)], [(1, None, ["tipo"])])


def test_a_failed_replacement_leaves_all_tables_as_they_were(spark, tmp_path):
    database = f"replace_{uuid.uuid4().hex[:8]}"
    assert replace_tables({"a": spark.range(3), "b": spark.range(2)}, str(tmp_path), database) == {"a": 3, "b": 2}
    broken = spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        replace_tables({"a": spark.range(9), "b": broken}, str(tmp_path), database)
    assert (read_table(spark, "a", database).count(), read_table(spark, "b", database).count()) == (3, 2)
    early = read_table(spark, "a", database)
    replace_tables({"a": spark.range(9), "b": spark.range(1).withColumn("x", F.lit("new column"))}, str(tmp_path), database)
    assert early.count() in (3, 9) and read_table(spark, "a", database).count() == 9
    assert read_table(spark, "b", database).columns == ["id", "x"]
