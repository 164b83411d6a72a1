"""Reading raw tables with declared schemas, registering them, and CSV sinks."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.schemas import ALL_TABLES, RAW_TABLES


class MissingInputError(ValueError):
    """A required table or column is absent."""


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base_dir, f"{name}.{fmt}")


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns by name with their declared types.

    Extra columns are dropped; a missing column raises ``MissingInputError``
    naming it. Casting is by name, so column order in the file does not matter.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingInputError(f"table {table!r} lacks column(s): {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table ``<base_dir>/<name>.<fmt>`` and conform it to its schema.

    Parquet carries its own types, so only the footer is read to check columns;
    CSV is read with the declared schema as text with a header, never inferred.
    """
    schema = schema or ALL_TABLES.get(name)
    path = table_path(base_dir, name, fmt)
    if fmt == "csv":
        raw = read_csv(spark, path, schema)
    else:
        try:
            raw = spark.read.format(fmt).load(path)
        except Exception as exc:  # the reader raises a generic analysis error
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                raise MissingInputError(f"table {name!r} not found at {path}") from exc
            raise
    return raw if schema is None else conform(raw, schema, name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None,
             infer: bool = False) -> DataFrame:
    """CSV with a header; values are read as text and cast by column name.

    With no ``schema``, columns stay text unless ``infer`` asks Spark to infer
    their types, which costs one extra pass over the files and may turn ids such
    as ``01234`` into numbers; declared schemas are the default for that reason.

    Reading as text first keeps ids such as ``01234`` intact and drops a UTF-8
    byte-order mark from the header, whatever the column order in the file.
    """
    try:
        text = (spark.read.option("header", True).option("escape", '"')
                .option("inferSchema", infer and schema is None).csv(path))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"file not found: {path}") from exc
        raise
    text = text.toDF(*[c.lstrip("\ufeff") for c in text.columns])
    return text if schema is None else conform(text, schema, path)


def read_tables(spark: SparkSession, base_dir: str, names: Iterable[str],
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several tables; fails naming the first missing one before any job runs."""
    return {name: read_table(spark, base_dir, name, fmt) for name in names}


def register_tables(tables: dict[str, DataFrame]) -> None:
    """Expose each table to SQL under its own name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def load_raw_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the six raw tables with declared schemas, register them, count rows.

    Returns ``table_name, row_count`` (repeated rows included). A missing table or
    documented column raises before anything is registered.
    """
    tables = read_tables(spark, base_dir, RAW_TABLES, fmt)
    register_tables(tables)
    counts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name, df in tables.items()]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def write_csv_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a result as CSV with a header, replacing earlier output at ``path``.

    Small summaries may be written as one part file; large results keep their
    partitioning. Spark writes the header even when there are no data rows
    (an empty part file carries it).
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .csv(path))
