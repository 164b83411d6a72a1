"""The four standard questions answered straight from a delivery of CSV files."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import MONEY
from orderlens.operators.dedupe import current_orders
from orderlens.plans import funnel, reports, retention, revenue, segments
from orderlens.session import cut_lineage
from orderlens.sources.csv_import import store_csv_tables
from orderlens.sources.tables import read_tables


def delivery_reports(spark: SparkSession, csv_dir: str, folder: str, as_of: dt.date) -> DataFrame:
    """Import a delivery into ``folder`` and return the rows of its funnel, retention, revenue and segment reports.

    ``item`` is the stage, cohort month, revenue bucket or action segment. The current orders, which all reports
    need, and the metrics, which the segments and the revenue buckets share, are computed and saved once.
    """
    store_csv_tables(spark, csv_dir, folder, reports.SQL_TABLES)
    tables = read_tables(spark, folder, reports.SQL_TABLES)
    orders = cut_lineage(current_orders(tables["shop_orders"]).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"))
    # The segment table saves the metrics, so the revenue buckets read them from there.
    table = segments.segment_table(segments.customer_metrics(orders, tables["payments"], current=True), as_of)
    quintiles = revenue.revenue_quintiles(table.select("customer_id", "total_orders", "total_revenue"))
    counts = segments.action_segment_counts(table)
    return reduce(DataFrame.unionByName, [
        _rows("funnel_summary", funnel.funnel_summary(tables["customers"], orders, current=True), "stage", "customers"),
        _rows("retention_cohort_counts", retention.retention_cohort_counts(orders, current=True), "cohort_month",
              "active_customers", month_number=F.col("month_number")),
        _rows("revenue_quintiles", quintiles, "revenue_quintile", "customers", total_revenue=F.col("total_revenue")),
        _rows("action_segment_counts", counts, "action_segment", "count")])


def _rows(report: str, answer: DataFrame, item: str, customers: str, month_number: Column | None = None,
          total_revenue: Column | None = None) -> DataFrame:
    """A report's rows in the form that all reports share."""
    nothing = F.lit(None)
    return answer.select(
        F.lit(report).alias("report"), F.col(item).cast("string").alias("item"),
        (nothing if month_number is None else month_number).cast("long").alias("month_number"),
        F.col(customers).cast("long").alias("customers"),
        (nothing if total_revenue is None else total_revenue).cast(MONEY).alias("total_revenue"))
