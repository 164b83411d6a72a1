"""Report export and the SQL runner.

``report_export`` computes the six standard reports from one load of the raw
tables and one ``as_of`` and writes each as CSV with a header. The per-customer
metrics feed three reports, so they are materialised once in the checkpoint
folder instead of being recomputed per report.

``run_sql_analyses`` registers the raw tables under their names and runs the four
standard analyses written as Spark SQL (the ``sql/`` folder next to this file),
reporting row counts and errors per analysis.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.plans import funnel, retention, revenue, segments
from orderlens.session import cut_lineage
from orderlens.sources.tables import MissingInputError, register_tables, write_csv_report

REPORTS = ("funnel_summary", "retention_cohort_counts", "retention_cohort_pivot",
           "revenue_quintiles", "customer_segments", "action_segment_counts")

MANIFEST_SCHEMA = T.StructType([T.StructField("report", T.StringType(), False),
                                T.StructField("row_count", T.LongType(), False)])


def build_reports(customers: DataFrame, shop_orders: DataFrame, payments: DataFrame,
                  as_of: dt.date, pivot_offsets=range(36)) -> dict[str, DataFrame]:
    """The six report frames, sharing one materialised metrics table."""
    counts = retention.retention_cohort_counts(shop_orders)
    metrics = cut_lineage(segments.customer_metrics(shop_orders, payments))
    revenue_rows = metrics.select("customer_id", "total_orders", "total_revenue")
    table = segments.segment_table(metrics, as_of)
    return {
        "funnel_summary": funnel.funnel_summary(customers, shop_orders),
        "retention_cohort_counts": counts.orderBy(F.col("cohort_month").asc_nulls_last(),
                                                  F.col("month_number").asc_nulls_last()),
        "retention_cohort_pivot": retention.retention_cohort_pivot(counts, pivot_offsets),
        "revenue_quintiles": revenue.revenue_quintiles(revenue_rows),
        "customer_segments": table.orderBy(F.col("total_revenue").desc_nulls_last(),
                                           F.col("customer_id").asc_nulls_last()),
        "action_segment_counts": segments.action_segment_counts(table),
    }


def report_export(customers: DataFrame, shop_orders: DataFrame, payments: DataFrame,
                  out_dir: str, as_of: dt.date) -> DataFrame:
    """Write the six reports under ``out_dir/<report>`` and return the manifest.

    Each report replaces its earlier output. Summaries are written as a single
    CSV file; the per-customer table keeps its partitions. Row counts are read
    back from what was written, so the manifest describes the files on disk.
    """
    spark = shop_orders.sparkSession
    frames = build_reports(customers, shop_orders, payments, as_of)
    manifest = []
    for name in REPORTS:
        path = os.path.join(out_dir, name)
        write_csv_report(frames[name], path, single_file=(name != "customer_segments"))
        written = spark.read.option("header", True).csv(path).count()
        manifest.append((name, int(written)))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


SQL_ANALYSES = ("funnel_summary", "retention_cohort_counts", "revenue_concentration", "customer_segments")
SQL_TABLES = ("customers", "shop_orders", "payments", "order_items")
_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

RUNNER_SCHEMA = T.StructType([T.StructField("analysis", T.StringType(), False),
                              T.StructField("rows_returned", T.LongType(), True),
                              T.StructField("error", T.StringType(), True)])


def _register_inputs(name: str, tables: Mapping[str, DataFrame], as_of: dt.date) -> None:
    """Views for what SQL alone would compute in a single task: global ranks and the median."""
    orders, payments = tables["shop_orders"], tables["payments"]
    if name == "revenue_concentration":
        ranked = revenue.customer_revenue_quintile(revenue.customer_revenue(orders, payments))
        register_tables({"customer_revenue_quintile": ranked})
    elif name == "customer_segments":
        metrics = cut_lineage(segments.customer_metrics(orders, payments))
        register_tables({"customer_metrics": metrics,
                         "segment_benchmarks": segments.benchmark_row(metrics, as_of)})


def analysis_sql(name: str) -> str:
    """The Spark SQL text of a standard analysis."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()


def run_sql_analyses(spark: SparkSession, tables: Mapping[str, DataFrame | None], as_of: dt.date,
                     show: bool = True) -> DataFrame:
    """Register the tables, run the four SQL analyses in order, report each.

    A missing table stops the job before anything runs. An analysis that fails
    is reported with its error and the remaining ones still run.
    """
    for name in SQL_TABLES:
        if tables.get(name) is None:
            raise MissingInputError(f"table {name!r} is missing")
    register_tables({name: tables[name] for name in SQL_TABLES})
    results = []
    for name in SQL_ANALYSES:
        try:
            _register_inputs(name, tables, as_of)
            df = spark.sql(analysis_sql(name))
            rows = df.count()
            if show:
                df.show(10, truncate=False)
            results.append((name, int(rows), None))
        except Exception as exc:  # reported per analysis; the others still run
            results.append((name, None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(results, RUNNER_SCHEMA)
