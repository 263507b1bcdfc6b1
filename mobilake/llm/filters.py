"""How filters for documents overlap: what each removes in every order in which they can run."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from mobilake.llm.batches import stored

_SPACE = "[\\x20\\x09-\\x0D]+"
#: More filters than this have too many orders to list.
MOST_FILTERS = 7


def mark_text_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Test each whole text against five filters.

    Returns ``id_col``, ``part_col``, ``failures`` (one bit for each failed filter, the first
    in the lowest) and ``rows``, the number of equal input rows that the row stands for.  A document fails

    - the first, with under 200 words (between ASCII white space),
    - the second, when under half of its words are different,
    - the third, when over 2 % of its characters are ASCII capitals,
    - the fourth, when it holds any of ``# $ % & * |``,
    - the fifth, when a row with a smaller id has the same text.

    A null text counts as empty and a null part as an empty string.  Rows of one id never
    fail the fifth filter because of each other; a row with a null id never fails it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.col("words")
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text")).select(
        "id", "part", "text", F.array_remove(F.split("text", _SPACE), "").alias("words"))
    failed = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    bits = sum((f.cast("int") * (1 << k) for k, f in enumerate(failed)), F.lit(0))
    rows = stored(read.select("id", "part", bits.alias("bits"), F.sha2("text", 256).alias("digest")), "failures")
    rows = rows.groupBy("id", "part", "bits", "digest").agg(F.count("*").alias("rows"))
    # one row for each different text meets the rows on their id, so a text with many copies stays spread out
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["id", "digest"], "left").select(
        F.col("id").alias(id_col), F.col("part").alias(part_col), (F.col("bits") + copy.cast("int") * 16).alias("failures"), "rows")


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """For each order of the filters and each set of failed ones, the step (from 0) that removes a document.

    Row ``o`` of the first result lists the filters in their order; entry ``[m, o]`` of the second is the
    smallest position that any filter of bit set ``m`` has in that order, or ``n_filters`` for the empty set.
    """
    orders = np.array(list(itertools.permutations(range(n_filters))))
    positions = orders.argsort(axis=1)
    sets = np.arange(1 << n_filters)
    passed = np.where(sets[:, None] >> np.arange(n_filters) & 1, 0, n_filters)
    return orders, np.minimum((passed[:, None, :] + positions[None, :, :]).min(axis=2), n_filters)


def audit_filter_orders(marked: DataFrame, names: Sequence[str], part_col: str = "source", lost: Sequence[str] = ()) -> DataFrame:
    """What each filter removes in every part of the data, for every order of the filters.

    ``marked`` has ``failures`` (bits in the order of ``names``), ``rows`` and a column of 0, 1 or null for each
    name in ``lost``.  Returns one row for each value of ``part_col`` in the data, ``filter_order`` (the names in
    their order, joined) and ``step`` (from 1), with the number of documents

    - ``kept`` after the step and ``removed`` by it,
    - ``redundant``: failing the step's filter, but removed before,
    - ``unique_fails``: failing only the step's filter,
    - ``{name}_lost``: removed by the step and marked in column ``name``,
    - ``shapley``: removed by the step's filter, summed over all orders.

    Only the number of documents for each part and set of failures leaves the
    distributed aggregation, so the rest does not depend on how many documents there are.
    """
    if not 1 <= len(names) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters, not {len(names)}")
    n = len(names)
    orders, steps = removal_steps(n)
    written = ["".join(names[f] for f in order) for order in orders.tolist()]
    counts = ["kept", "removed", "redundant", "unique_fails", *(f"{c}_lost" for c in lost), "shapley"]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, step = np.arange(len(orders))[None, :], np.arange(n)[None, :]
        for batch in batches:
            for row in batch.to_pylist():
                weights = np.zeros((1 + len(lost), 1 << n), np.int64)
                for found in row["found"]:
                    weights[:, found["failures"]] += [found["rows"], *(found[c] for c in lost)]
                gone = np.zeros((1 + len(lost), len(orders), n + 1), np.int64)
                for total, weight in zip(gone, weights):
                    np.add.at(total, (order, steps), weight[:, None])
                removed = gone[0, :, :n]
                failing = np.array([weights[0, np.arange(1 << n) >> f & 1 == 1].sum() for f in range(n)])[orders]
                shapley = np.zeros(n, np.int64)
                np.add.at(shapley, orders, removed)
                columns = [weights[0].sum() - removed.cumsum(axis=1), removed, failing - removed, weights[0, 1 << orders], *gone[1:, :, :n], shapley[orders]]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.repeat(pa.scalar(row["part"], batch.schema.field("part").type), orders.size), "filter_order": np.repeat(written, n),
                    "step": np.broadcast_to(step + 1, orders.shape).ravel().astype(np.int32), **{c: v.ravel() for c, v in zip(counts, columns)}})

    sums = [F.sum(F.col("rows") * F.coalesce(F.col(c), F.lit(0))).alias(c) for c in lost]
    found = marked.groupBy(F.col(part_col).alias("part"), "failures").agg(F.sum("rows").alias("rows"), *sums)
    found = found.groupBy("part").agg(F.collect_list(F.struct("failures", "rows", *lost)).alias("found"))
    schema = StructType([found.schema["part"], StructField("filter_order", StringType()), StructField("step", IntegerType()), *(StructField(c, LongType()) for c in counts)])
    return found.mapInArrow(scatter, schema).withColumnRenamed("part", part_col)
