"""Running SQL files by path."""

from __future__ import annotations

import pytest

from orderlens.plans.sql_files import run_sql_files, statements
from orderlens.sources.tables import MissingInputError


def test_semicolons_in_comments_and_quotes_separate_nothing():
    text = """-- one; two
SELECT 'a;b', "c;--d", `e;f`, 'it\\'s;' /* ; ' */ FROM t ; ;
SELECT 2 -- end;"""
    assert statements(text) == ["""SELECT 'a;b', "c;--d", `e;f`, 'it\\'s;'   FROM t""", "SELECT 2"]


def test_files_run_in_order_and_report_errors(spark, odd, tmp_path):
    texts = ["SELECT count(*) AS n FROM customers", "CREATE OR REPLACE TEMP VIEW v AS SELECT 1 AS a; SELECT nope FROM v;",
             "SELECT a FROM v UNION ALL SELECT 2", "-- nothing"]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.sql").write_text(text)
    paths = [str(tmp_path / f"{i}.sql") for i in range(len(texts))] + [str(tmp_path / "absent.sql")]
    rows = run_sql_files(spark, odd, paths, str(tmp_path / "out")).collect()
    assert [(r.position, r.file, r.rows_returned, r.error is None) for r in rows] == [
        (1, "0.sql", 1, True), (2, "1.sql", None, False), (3, "2.sql", 2, True), (4, "3.sql", 0, True),
        (5, "absent.sql", None, False)]
    assert "nope" in rows[1].error
    assert spark.read.parquet(str(tmp_path / "out" / "3_2")).count() == 2


def test_a_missing_table_is_named(spark, tmp_path):
    with pytest.raises(MissingInputError, match="customers"):
        run_sql_files(spark, str(tmp_path), [], str(tmp_path / "out"))
