"""Strict CSV reading with a declared schema.

Every field is read as text first, missing-value tokens become nulls, and
each column is then converted to its declared type.  A field that does not
convert fails the job (whatever the session's ANSI setting) instead of being
guessed or silently nulled.  Timestamps are parsed as naive wall-clock values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

FULL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"
DEFAULT_NULL_TOKENS = ("NA", "null", "NaN", "N/A")


def _strict(text: Column, target, column: str) -> Column:
    if isinstance(target, StringType):
        return text
    if isinstance(target, (TimestampNTZType, TimestampType)):
        # the cast alone would take partial dates; it never goes through the session zone
        converted = F.when(text.rlike(FULL_TIMESTAMP), text.try_cast("timestamp_ntz"))
    else:
        converted = text.try_cast(target)
    message = F.concat(F.lit(f"cannot parse column {column} from text: "), text)
    return F.when(text.isNotNull() & converted.isNull(), F.raise_error(message).cast(target)).otherwise(converted)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
    sep: str = ",",
) -> DataFrame:
    """Rows of a headed, UTF-8 CSV file (or folder of files) typed to ``schema``.

    Empty fields and the listed tokens (exact case) are nulls.  Text values
    keep their spaces and case.  A line with too few or too many fields fails the job.
    """
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("columnPruning", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )
    tokens = list(null_tokens)
    cols = []
    for field in schema.fields:
        text = F.col(field.name)
        text = F.when(text.isin(tokens), F.lit(None).cast("string")).otherwise(text)
        cols.append(_strict(text, field.dataType, field.name).alias(field.name))
    return raw.select(cols)
