"""Typed rows of one table out of a SQL dump (CREATE TABLE plus multi-row INSERT statements).

The dump is split before each ``INSERT INTO`` at the start of a line by Spark's
text reader, so a large dump is read in parallel splits.  A statement ends at the first ';' outside
text and comments; comments go, blank lines and CRLF do no harm, and anything left
between tuples but commas fails the job.  Each statement is cut into tuples and each tuple into fields with regular
expressions evaluated inside the JVM.  Fields are matched to columns by the
statement's own column list, unquoted (both ``''`` and ``\\'`` escape a
quote), ``NULL`` (bare) becomes null while ``'NULL'`` stays text, and each
column is cast to the caller's schema.  A tuple whose field count differs
from its column list fails the job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# One SQL string literal: quotes escaped as '' or backslash-quote.  Possessive, so long values need no stack.
STRING_LITERAL = r"'[^'\\]*+(?:(?:''|\\.)[^'\\]*+)*+'"
# A field: a string literal, or a bare value (number, NULL, TRUE, ...).
FIELD = STRING_LITERAL + r"|[^,\s()']+"
# A parenthesised tuple of fields; parentheses inside literals are skipped.
TUPLE = r"\((?:[^'()]++|" + STRING_LITERAL + r")*+\)"
# What a statement is made of: literals, comments, its end, and the rest.
PART = STRING_LITERAL + r"|--[^\n]*+|;|[^';-]++|-|'"


def read_dump_rows(spark: SparkSession, path: str, table: str, schema: StructType) -> DataFrame:
    """Rows of ``table`` from the dump at ``path``, typed to ``schema``."""
    records = spark.read.option("lineSep", "\nINSERT INTO ").text(path)
    header = rf"(?is)^(?:\s*INSERT\s+INTO\s+)?[`\"]?{re.escape(table)}[`\"]?\s*\(([^)]*)\)\s*VALUES"
    parts = F.regexp_extract_all("value", F.lit("(?s)" + PART), F.lit(0))
    own = records.where(F.col("value").rlike(header)).select(parts.alias("parts"))
    # the statement ends at its first semicolon outside text and comments
    end = F.array_position("parts", F.lit(";")).cast("int")
    kept = F.filter(F.slice("parts", F.lit(1), F.when(end > 0, end - 1).otherwise(F.size("parts"))), lambda p: ~p.startswith("--"))
    statements = own.select(F.array_join(kept, "").alias("stmt"))
    rest = F.regexp_replace(F.regexp_replace("stmt", header, ""), "(?s)" + TUPLE, "")
    inserts = statements.select(
        F.when(rest.rlike(r"[^,\s]"), F.raise_error(F.concat(F.lit(f"cannot read this part of an INSERT into {table}: "), F.left(F.trim(rest), F.lit(200)))).cast("string"))
        .otherwise(F.col("stmt")).alias("stmt")
    )
    parsed = inserts.select(
        F.transform(
            F.split(F.regexp_extract(F.col("stmt"), header, 1), ","),
            lambda c: F.lower(F.regexp_replace(F.trim(c), "[`\"]", "")),
        ).alias("cols"),
        F.explode(
            F.regexp_extract_all(F.regexp_replace(F.col("stmt"), header, ""), F.lit("(?s)" + TUPLE), F.lit(0))
        ).alias("tuple"),
    )
    fields = parsed.select(
        "cols", "tuple", F.regexp_extract_all(F.expr("substring(tuple, 2, length(tuple) - 2)"), F.lit("(?s)" + FIELD), F.lit(0)).alias("vals")
    )
    checked = fields.withColumn(
        "vals",
        F.when(
            F.size("vals") != F.size("cols"),
            F.raise_error(F.concat(F.lit(f"wrong number of fields in a {table} tuple: "), F.col("tuple"))).cast("array<string>"),
        ).otherwise(F.col("vals")),
    )
    by_name = checked.select(F.map_from_arrays("cols", "vals").alias("row"))
    tokens = by_name.select([F.element_at("row", F.lit(f.name.lower())).alias(f.name) for f in schema.fields])
    return tokens.select([_decode(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _decode(name: str):
    """Field token to text: literals unquoted and unescaped, bare NULL to null."""
    token = F.col(name)
    inner = F.expr(f"substring(`{name}`, 2, length(`{name}`) - 2)")
    unescaped = F.regexp_replace(F.regexp_replace(inner, "''", "'"), r"(?s)\\(.)", "$1")
    return (
        F.when(token.startswith("'"), unescaped)
        .when(token.isNull() | (F.upper(token) == "NULL"), F.lit(None).cast("string"))
        .otherwise(token)
    )
