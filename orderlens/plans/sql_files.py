"""Running the user's own SQL files over the registered raw tables."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.sources.schemas import RAW_TABLES
from orderlens.sources.tables import read_tables, register_tables

RESULTS = T.StructType([T.StructField("position", T.LongType(), False), T.StructField("file", T.StringType(), False),
                        T.StructField("rows_returned", T.LongType()), T.StructField("error", T.StringType())])
#: Comments, quoted texts and names, the semicolon that ends a statement, or any other character.
_PARTS = re.compile(r"""--[^\n]*|/\*.*?\*/|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|;|.""", re.DOTALL)


def statements(text: str) -> list[str]:
    """The statements of a SQL file, without comments and empty ones."""
    found = [""]
    for part in _PARTS.findall(text):
        if part == ";":
            found.append("")
        else:
            found[-1] += " " if part.startswith(("--", "/*")) else part
    return [statement.strip() for statement in found if statement.strip()]


def run_sql_files(spark: SparkSession, tables_dir: str, files: Iterable[str], folder: str,
                  show: bool = True) -> DataFrame:
    """Run each file in turn and store its last statement's result under ``folder/<position>_<name>``.

    A missing table stops the job before anything runs. A statement that fails ends its file,
    whose row then holds the error; the next file still runs.
    """
    register_tables(read_tables(spark, tables_dir, RAW_TABLES))
    outcomes = []
    for position, path in enumerate(files, 1):
        name = os.path.basename(path)
        try:
            [text] = spark.read.text(path, wholetext=True).collect()
            result = None
            for statement in statements(text.value):
                result = spark.sql(statement)
            rows = 0
            if result is not None and result.columns:
                target = f"{folder}/{position}_{os.path.splitext(name)[0]}"
                result.write.mode("overwrite").parquet(target)
                written = spark.read.schema(result.schema).parquet(target)
                rows = written.count()
                if show:
                    written.show(10, truncate=False)
            outcomes.append((position, name, rows, None))
        except Exception as exc:  # reported for its file; the others still run
            outcomes.append((position, name, None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(outcomes, RESULTS)
