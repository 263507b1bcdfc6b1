"""Loading whole SQL dumps: values that span lines and splits, both quote styles, comments, and dumps that must fail."""

from __future__ import annotations

import random
import uuid

import pytest

from mobilake.operators.quality import audit_columns
from mobilake.sources import dump_load

# A made-up dump: a value holds an INSERT of its own, comments end in semicolons, and one table has no rows.
DUMP = """-- copia completa;
DROP TABLE IF EXISTS obra;
CREATE TABLE obra (
    id BIGINT PRIMARY KEY,
    título TEXT NOT NULL CHECK (título IN ('a, (b', 'c')),
    precio NUMERIC(8, 2),
    peso REAL, -- en kilos; sin caja
    abierta BOOLEAN,
    desde DATE,
    FOREIGN KEY (id) REFERENCES otra(id)
);
CREATE TABLE vacia (id INTEGER, nota VARCHAR(10));

-- filas de obra;
INSERT INTO obra (id, título, precio, peso, abierta, desde) VALUES
(1, 'O''Donnell', 10.50, 1.5, true, '2024-02-29'),
-- falta; revisar
(2, 'dos líneas;
INSERT INTO obra (id, título) VALUES
(7, ''no es una fila'');
-- tampoco un comentario

fin', NULL, NULL, NULL, NULL),
(3, 'D\\'Artagnan', -1, 1e3, false, NULL), (4, 'NULL', NULL, NULL, NULL, NULL);
INSERT INTO obra (título, id) VALUES ('al revés', 5);
"""
ROWS = [
    (1, "O'Donnell", "10.50", 1.5, True, "2024-02-29"),
    (2, "dos líneas;\nINSERT INTO obra (id, título) VALUES\n(7, 'no es una fila');\n-- tampoco un comentario\n\nfin", None, None, None, None),
    (3, "D'Artagnan", "-1.00", 1000.0, False, None), (4, "NULL", None, None, None, None), (5, "al revés", None, None, None, None),
]


def _load(spark, tmp_path, text: str, split_bytes: int = 1 << 27):
    path, database = tmp_path / f"{uuid.uuid4().hex}.sql", f"dump_{uuid.uuid4().hex[:8]}"
    path.write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        return dump_load.load_dump(spark, str(path), str(tmp_path / database), database), database
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _obra(spark, database):
    rows = spark.table(f"{database}.obra").selectExpr("id", "`título`", "string(precio)", "peso", "abierta", "string(desde)").orderBy("id").collect()
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("split_bytes", [60, 1 << 27])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_all_tables_load_wherever_the_splits_fall(spark, tmp_path, split_bytes, line_end):
    loads, database = _load(spark, tmp_path, DUMP.replace("\n", line_end), split_bytes)
    assert {name: load.rows_loaded for name, load in loads.items()} == {"obra": 5, "vacia": 0}
    assert _obra(spark, database) == ROWS
    assert dict(spark.table(f"{database}.obra").dtypes) == {
        "id": "bigint", "título": "string", "precio": "decimal(8,2)", "peso": "double", "abierta": "boolean", "desde": "date"}


def test_a_dump_in_several_files_is_read_in_the_order_of_their_names(spark, tmp_path):
    folder, database = tmp_path / "parts", f"dump_{uuid.uuid4().hex[:8]}"
    folder.mkdir()
    lines = DUMP.splitlines(keepends=True)
    for k, start in enumerate(range(0, len(lines), 5)):
        (folder / f"part-{k:03}.sql").write_text("".join(lines[start : start + 5]), encoding="utf-8")
    dump_load.load_dump(spark, str(folder), str(tmp_path / "warehouse"), database)
    assert _obra(spark, database) == ROWS


@pytest.mark.parametrize("bad, reason", [
    ("INSERT INTO t (a, b) VALUES\n(1, 'x'),\n(2);\n", "cannot load"),
    ("INSERT INTO t (a, b) VALUES\n(1, 'x') (2;\n", "cannot load"),
    ("INSERT INTO t (a, c) VALUES\n(1, 'x');\n", "cannot load"),
    ("INSERT INTO t (a, b) VALUES\n(1, 'x'),\n", "ends inside a statement"),
    ("INSERT INTO t (a, b) VALUES\n(1, 'x);\n", "ends inside a statement"),
    ("INSERT INTO u (a, b) VALUES\n(1, 'x');\n", "does not define"),
])
def test_broken_dumps_fail(spark, tmp_path, bad, reason):
    with pytest.raises(Exception, match=reason):
        _load(spark, tmp_path, "CREATE TABLE t (a INT, b TEXT);\n" + bad)


def test_random_values_survive_random_splits(spark, tmp_path):
    # made-up values of the characters that matter to a reader of SQL
    rng = random.Random(4)
    values = ["".join(rng.choices(["'", "\n", ";", "--", "(", ")", ",", "a", "é", "\\", "\r\n", " ", "VALUES"], k=rng.randint(0, 12))) for _ in range(300)]
    tuples = [f"({k}, '{v.replace(chr(92), chr(92) * 2).replace(chr(39), rng.choice([chr(39) * 2, chr(92) + chr(39)]))}')" for k, v in enumerate(values)]
    text = "CREATE TABLE t (k INT, v TEXT);\nINSERT INTO t (k, v) VALUES\n" + ",\n".join(tuples) + ";\n"
    _, database = _load(spark, tmp_path, text, 200)
    assert [r["v"] for r in spark.table(f"{database}.t").orderBy("k").collect()] == values


def test_audit_of_columns(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, "a", float("nan")), (3, None, None)], "id long, t string, x double")
    found = audit_columns({"uno": df, "dos": df.select("id").limit(0)})
    assert sorted(map(tuple, found.collect())) == [("dos", "id", 0, 0, 0), ("uno", "id", 3, 0, 3), ("uno", "t", 3, 1, 1), ("uno", "x", 3, 2, 1)]
