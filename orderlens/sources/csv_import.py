"""Importing a delivery of CSV files as typed, stored tables.

In the files NULL is an empty field and an empty text is two double quotes. A table may come as one
file or as a folder of files, each with its own column order. All columns are read as text, by
name, and each value must fit its column's declared type. Rows with one that doesn't are set
aside with their original text. The jobs run on the folder of imported tables.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import job_folder
from orderlens.sources.schemas import RAW_TABLES
from orderlens.sources.tables import MissingInputError, read_table, table_path

_BROKEN = "_broken_row"
#: Values may hold quotes, commas and line breaks. The reader turns an empty field into
#: ``nullValue`` and then into NULL; were that the empty text, quoted empty texts would go too.
CSV_FORMAT = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
              "nullValue": "\u0000", "emptyValue": ""}


def _files_by_header(spark: SparkSession, path: str, table: str) -> dict[tuple[str, ...], list[str]]:
    """The table's files, together where they name the same columns in the same order."""
    try:
        files = [row.path for row in spark.read.format("binaryFile").load(path).select("path").collect()]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise MissingInputError(f"table {table!r} not found at {path}") from exc
        raise
    found: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file in sorted(files):
        header = spark.read.options(**CSV_FORMAT).csv(file).columns
        found[tuple(name.lstrip("\ufeff") for name in header)].append(file)
    return found


def _read_text(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """The declared columns as text, and ``row_text`` where a row has too many or too few fields."""
    parts = []
    for header, files in _files_by_header(spark, path, table).items():
        missing = [name for name in schema.names if name not in header]
        if missing:
            raise MissingInputError(f"table {table!r} lacks column(s) in {files[0]}: {', '.join(missing)}")
        fields = [T.StructField(name, T.StringType()) for name in [*header, _BROKEN]]
        text = (spark.read.options(**CSV_FORMAT, columnNameOfCorruptRecord=_BROKEN)
                .schema(T.StructType(fields)).csv(files))
        parts.append(text.select(*schema.names, _BROKEN, F.to_json(F.struct("*")).alias("row_text")))
    if not parts:
        raise MissingInputError(f"table {table!r} has no files at {path}")
    return reduce(DataFrame.unionByName, parts)


def _split(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns, ``outcome`` and, for rows that don't fit, their text as JSON."""
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    misfits = [F.col(name).isNotNull() & value.isNull() for name, value in typed.items()]
    fits = F.col(_BROKEN).isNull() & ~reduce(lambda a, b: a | b, misfits)
    return text.select(*[value.alias(name) for name, value in typed.items()],
                       F.when(~fits, F.col("row_text")).alias("rejected_row"),
                       F.when(fits, "clean").otherwise("quarantine").alias("outcome"))


def stored_table(spark: SparkSession, folder: str, name: str, outcome: str = "clean") -> DataFrame:
    """The imported rows of one table, or the quarantined ones with their original text."""
    return (read_table(spark, folder, name) if outcome == "clean"
            else spark.read.schema("rejected_row string").parquet(f"{folder}/quarantine/{name}.parquet"))


def _profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs and distinct values of each column."""
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(c).alias(f"{c}_filled") for c in df.columns],
                 *[F.countDistinct(c).alias(f"{c}_distinct") for c in df.columns])
    facts = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                               F.col("_rows").alias("row_count"),
                               (F.col("_rows") - F.col(f"{c}_filled")).alias("null_count"),
                               F.col(f"{c}_distinct").alias("distinct_count")) for c in df.columns])
    return row.select(F.explode(facts).alias("fact")).select("fact.*")


def store_csv_tables(spark: SparkSession, csv_dir: str, folder: str, names: Iterable[str] = RAW_TABLES) -> None:
    """Store the tables ``<csv_dir>/<name>.csv`` as ``<folder>/<name>.parquet``, where jobs read them.

    Rows that don't fit go to ``<folder>/quarantine``. A missing file or column raises before
    anything is stored. Files are parsed once, to a work folder, before any table is replaced.
    """
    texts = {name: _read_text(spark, table_path(csv_dir, name, "csv"), RAW_TABLES[name], name) for name in names}
    work = job_folder(spark, "csv_parsed")
    for name, text in texts.items():
        _split(text, RAW_TABLES[name]).write.parquet(f"{work}/{name}")
    for name in texts:
        rows = spark.read.parquet(f"{work}/{name}")
        clean, misfits = rows.where("outcome = 'clean'"), rows.where("outcome != 'clean'")
        clean.select(*RAW_TABLES[name].names).write.mode("overwrite").parquet(table_path(folder, name))
        misfits.select("rejected_row").write.mode("overwrite").parquet(f"{folder}/quarantine/{name}.parquet")


def import_csv_tables(spark: SparkSession, csv_dir: str, folder: str) -> DataFrame:
    """Store all raw tables of a delivery and profile their columns. A rerun replaces the tables."""
    store_csv_tables(spark, csv_dir, folder)
    return reduce(DataFrame.unionByName, [_profile(stored_table(spark, folder, name), name) for name in RAW_TABLES])
