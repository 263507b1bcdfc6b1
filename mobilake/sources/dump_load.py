"""Load every table of a SQL dump in one pass, with the column types that its CREATE TABLE statements declare.

A dump is one long text in which a quoted value may hold line breaks, semicolons
and whole statements.  Where a split of the file begins, only the text before it tells whether a value is
open, and in which statement.  So the dump is read twice: first each split reports how it
would end from every state in which it could begin, and these reports are chained in file
order; then each split is read from its true state.  Statements may thus be longer than
any split, and no split waits for another.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake.session import run_concurrently, work_root
from mobilake.sources.catalog import LoadResult, load_table
from mobilake.sources.dump import FIELD, TUPLE

_STRING_END = re.compile(r"(?:[^'\\]+|''|\\.)*+'", re.S)
_MARK = re.compile(r"'|--|;")
_NAME = r'[`"]?(?:\w+[`"]?\.[`"]?)?(\w+)[`"]?'
_INSERT = re.compile(rf"\s*INSERT\s+INTO\s+{_NAME}\s*(?:\(([^()]*)\))?\s*VALUES", re.I)
_CREATE = re.compile(rf"\s*CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?{_NAME}", re.I)

#: Spark's types for those of dumps; other types are read as text.
SQL_TYPES = {
    "SMALLINT": "SMALLINT", "INT": "INT", "INTEGER": "INT", "SERIAL": "INT", "BIGINT": "BIGINT", "BIGSERIAL": "BIGINT",
    "REAL": "DOUBLE", "FLOAT": "DOUBLE", "DOUBLE": "DOUBLE", "NUMERIC": "DECIMAL", "DECIMAL": "DECIMAL",
    "BOOLEAN": "BOOLEAN", "BOOL": "BOOLEAN", "DATE": "DATE", "TIMESTAMP": "TIMESTAMP_NTZ", "DATETIME": "TIMESTAMP_NTZ",
}


@dataclass(frozen=True)
class Place:
    """Where a reader stands between two lines.

    ``statement`` is empty between statements, and else its kind, table and column list.  Inside a quoted value,
    ``opened`` is the number of the line on which its tuple began.
    """

    statement: tuple[str, ...] = ()
    opened: int | None = None


def read_line(line: str, number: int, place: Place) -> tuple[Place, list[tuple[tuple[str, ...], str]]]:
    """The place after a line, and the line's code, without comments, by the statements that it belongs to."""
    quoted, statement = place.opened is not None, place.statement
    segments, kept, at = [], [], 0
    while True:
        if quoted:
            end = _STRING_END.match(line, at)
            if not end:
                kept.append(line[at:])
                break
            kept.append(end[0])
            quoted, at = False, end.end()
        mark = _MARK.search(line, at)
        kept.append(line[at : mark.start() if mark else None])
        if not mark or mark[0] == "--":
            break
        at = mark.end()
        if mark[0] == "'":
            kept.append("'")
            quoted = True
        else:
            segments.append("".join(kept))
            kept = []
    found = []
    for k, text in enumerate([*segments, "".join(kept)]):
        if not statement and text.strip():
            if head := _INSERT.match(text):
                statement, text = ("INSERT", head[1], head[2] or ""), text[head.end() :]
            elif head := _CREATE.match(text):
                statement, text = ("CREATE", head[1], ""), text[head.end() :]
            else:
                statement = ("OTHER", "", "")
        if statement:
            found.append((statement, text))
        if k < len(segments):
            statement = ()
    same = place.opened is not None and len(found) == 1
    return Place(statement, (place.opened if same else number) if quoted else None), found


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bool, list[str]]]:
    """Lines by the split that holds them: its file and place there, whether it begins here, its next lines."""
    last = None
    for batch in batches:
        files, splits, lines = (batch.column(c).to_pylist() for c in ("file", "split", "line"))
        start = 0
        for k in range(1, batch.num_rows + 1):
            own = files[start], splits[start]
            if k == batch.num_rows or (files[k], splits[k]) != own:
                yield own, own != last, lines[start:k]
                last, start = own, k


#: The states in which a split can begin: between statements, in some statement, in a value there that began earlier.
_STARTS = (Place(), Place(("?",)), Place(("?",), -1))


def _outlook(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split, the state at its end for each state in which it could begin."""

    def report() -> pa.RecordBatch:
        ends = [{"statement": list(place.statement), "opened": place.opened} for place in now]
        return pa.RecordBatch.from_pydict({"file": [own[0]], "split": [own[1]], "ends": pa.array([ends], _ENDS)})

    own, now, number = None, [], 0
    for split, new, lines in _splits(batches):
        if new:
            if own:
                yield report()
            own, now, number = split, list(_STARTS), 0
        for line in lines:
            after = {place: read_line(line, number, place)[0] for place in set(now)}
            now = [after[place] for place in now]
            number += 1
    if own:
        yield report()


_ENDS = pa.list_(pa.struct([("statement", pa.list_(pa.string())), ("opened", pa.int64())]))
_SPLIT_LINES = 1 << 40


def _begins(reports: Sequence) -> tuple[dict[tuple[str, int], tuple[int, Place]], Place]:
    """Each split's first line number and true state there, and the state at the end of the dump."""
    place, begins = Place(), {}
    for k, row in enumerate(reports):
        begins[row["file"], row["split"]] = (k * _SPLIT_LINES, place)
        end = row["ends"][0 if not place.statement else 1 if place.opened is None else 2]
        opened = end["opened"]
        place = Place(
            place.statement if end["statement"] == ["?"] else tuple(end["statement"]),
            opened if opened is None else place.opened if opened < 0 else k * _SPLIT_LINES + opened)
    return begins, place


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """The code inside a dump's statements without comments: ``kind`` (INSERT, CREATE or OTHER), ``tabla``, ``columns``, ``text`` and ``number``.

    ``columns`` is the list that an INSERT names and ``text`` one line of code, longer where a value has line
    breaks; ``number`` gives their order.  ``path`` may be a file, or a folder of files that continue each other in the order of
    their names.  A dump that ends inside a statement fails.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    first = lines.where("_metadata.file_block_start = 0").first()
    if first and first["value"].endswith("\r"):  # then line breaks inside values have these ends too
        lines = lines.withColumn("value", F.regexp_replace("value", "\r$", ""))
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))
    outlook = lines.mapInArrow(_outlook, "file string, split long, ends array<struct<statement: array<string>, opened: long>>")
    begins, end = _begins(outlook.orderBy("file", "split").collect())
    if end != Place():
        raise ValueError(f"the dump {path!r} ends inside a statement: {' '.join(end.statement)}")
    known = spark.sparkContext.broadcast(begins)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, place = 0, Place()
        for split, new, lines in _splits(batches):
            if new:
                number, place = known.value[split]
            rows = []
            for line in lines:
                after, found = read_line(line, number, place)
                for k, (statement, text) in enumerate(found):
                    opened = place.opened if k == 0 and place.opened is not None else after.opened if k == len(found) - 1 else None
                    if opened is not None or text.strip():
                        rows.append((*statement, text, opened, number))
                place, number = after, number + 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string()] * 4 + [pa.int64()] * 2)]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, names=["kind", "tabla", "columns", "text", "opened", "number"])

    code = lines.mapInArrow(read, "kind string, tabla string, columns string, text string, opened long, number long")
    torn = code.where("opened IS NOT NULL").groupBy("kind", "tabla", "columns", "opened").agg(F.array_sort(F.collect_list(F.struct("number", "text"))).alias("parts"))
    torn = torn.select("kind", "tabla", "columns", F.array_join(F.col("parts.text"), "\n").alias("text"), "opened")
    return code.where("opened IS NULL").select("kind", "tabla", "columns", "text", "number").union(torn)


def table_ddl(definition: str) -> dict[str, str]:
    """Column names and Spark types from the inside of a CREATE TABLE statement; constraints are left out."""
    body = re.sub(r"'(?:[^']|'')*'", "", definition.partition("(")[2].rpartition(")")[0])
    body = re.sub(r"\(\s*(\d+)\s*,\s*(\d+)\s*\)", r"<\1;\2>", body)
    while "(" in body:
        body, n = re.subn(r"\([^()]*\)", "", body)
        if not n:
            raise ValueError(f"cannot read this table definition: {definition}")
    columns = {}
    for part in filter(str.strip, body.split(",")):
        name, kind = (part.split(maxsplit=1) + ["TEXT"])[:2]
        if name.upper() in ("FOREIGN", "PRIMARY", "UNIQUE", "CHECK", "CONSTRAINT", "KEY", "INDEX"):
            continue
        size = re.search(r"<(\d+);(\d+)>", kind)
        known = SQL_TYPES.get(re.match(r"\w*", kind)[0].upper(), "STRING")
        columns[name.strip('`"')] = f"DECIMAL({size[1]},{size[2]})" if known == "DECIMAL" and size else "DOUBLE" if known == "DECIMAL" else known
    return columns


def _value(token: Column) -> Column:
    """A field's text: quotes and escapes gone, NULL without quotes as null."""
    inner = F.regexp_replace(F.regexp_replace(F.substring(token, F.lit(2), F.length(token) - 2), "''", "'"), r"(?s)\\(.)", "$1")
    return F.when(token.startswith("'"), inner).when(F.upper(token) != "NULL", token)


def typed_rows(inserts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The tuples of one table's INSERT code with the given names and types.

    Values go to columns by the names that their own statement lists, or by place where it lists none.  Code that is no tuple, a tuple
    with more or fewer values than names and an unknown name fail the job.
    """
    def failing(text: Column) -> Column:
        return F.raise_error(F.concat(F.lit("cannot load this part of the dump: "), F.left(text, F.lit(300))))

    other = F.regexp_replace("text", "(?s)" + TUPLE, "").rlike(r"[^,\s]")
    tuples = inserts.select(
        F.transform(F.split("columns", ","), lambda c: F.lower(F.regexp_replace(c, r'[\s`"]', ""))).alias("names"),
        F.explode(F.when(other, failing(F.col("text")).cast("array<string>")).otherwise(F.regexp_extract_all("text", F.lit("(?s)" + TUPLE), F.lit(0)))).alias("tuple"))
    listed = F.when(F.col("names") == F.array(F.lit("")), F.array(*[F.lit(c.lower()) for c in columns])).otherwise(F.col("names"))
    values = F.regexp_extract_all(F.expr("substring(tuple, 2, length(tuple) - 2)"), F.lit("(?s)" + FIELD), F.lit(0))
    read = tuples.select("tuple", listed.alias("names"), values.alias("vals"))
    right = (F.size("names") == F.size("vals")) & (F.size(F.array_except("names", F.array(*[F.lit(c.lower()) for c in columns]))) == 0)
    read = read.select("names", F.when(right, F.col("vals")).otherwise(failing(F.col("tuple")).cast("array<string>")).alias("vals"))
    return read.select([
        _value(F.get("vals", (F.array_position("names", F.lit(name.lower())) - 1).cast("int"))).cast(kind).alias(name) for name, kind in columns.items()])


def load_dump(spark: SparkSession, path: str, warehouse_dir: str, database: str) -> dict[str, LoadResult]:
    """Load all tables that a dump defines into catalog tables of the same names, replacing earlier contents.

    Nothing is cleaned.  The dump's text is read once for all tables; a table without rows
    is loaded empty.  A dump that ends inside a statement fails before any table changes.
    """
    staged = f"{work_root(spark, 'dump')}/{uuid.uuid4().hex}"
    read_statements(spark, path).where("kind != 'OTHER'").write.partitionBy("kind", "tabla").parquet(staged)
    code = spark.read.schema("columns string, text string, number long, kind string, tabla string").parquet(staged)
    definitions = code.where("kind = 'CREATE'").groupBy("tabla").agg(F.array_sort(F.collect_list(F.struct("number", "text"))).alias("parts"))
    defined = {r["tabla"]: "\n".join(part["text"] for part in r["parts"]) for r in definitions.collect()}
    missing = {r["tabla"] for r in code.where("kind = 'INSERT'").select("tabla").distinct().collect()} - set(defined)
    if missing:
        raise ValueError(f"the dump has rows for tables that it does not define: {sorted(missing)}")

    def load(name: str) -> LoadResult:
        columns = table_ddl(defined[name])
        rows = typed_rows(code.where((F.col("kind") == "INSERT") & (F.col("tabla") == name)), columns)
        return load_table(rows, name, ", ".join(f"`{c}` {kind}" for c, kind in columns.items()), warehouse_dir, database)

    return run_concurrently({name: (lambda name=name: load(name)) for name in defined})
