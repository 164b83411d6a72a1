"""The nightly run: clean tables and customer segments, published together.

All tables of a run go to a new numbered version. Readers only see versions with a commit
marker, which is written last. So they never mix two runs, and a run that
fails leaves the previous tables in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.plans.quality import ORDER_ITEMS_VALIDATION_SQL, ORDERS_FEED_VALIDATION_SQL, PAYMENTS_VALIDATION_SQL
from orderlens.plans.quality import tag_order_items, tag_orders, tag_payments
from orderlens.plans.segments import customer_segments
from orderlens.session import cut_lineage
from orderlens.streaming.state import VersionedTables

PUBLISHED = ("orders", "payments", "order_items", "customer_segments")


def published(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """The named tables of the newest complete run, all of the same one.

    Quarantined rows are under ``quarantine/<table>``.
    """
    tables = VersionedTables(spark, folder)
    version = tables.latest()
    if version is None:
        raise FileNotFoundError(f"no complete run in {folder}")
    return [tables.read(version, name) for name in names]


def refresh_tables(shop_orders: DataFrame, payments: DataFrame, order_items: DataFrame, products: DataFrame,
                   folder: str, as_of: dt.date) -> DataFrame:
    """Validate the raw tables, publish them with the customer segments, and count the rows.

    ``orders`` holds each order's latest valid version. Valid payments and lines whose order isn't among
    them are quarantined as ``unpublished_order``. Returns ``table_name, rows_published, rows_quarantined``.
    """
    tables = VersionedTables(shop_orders.sparkSession, folder)
    version = tables.unused()

    def publish(tagged: DataFrame, name: str) -> DataFrame:
        """Write the valid and the failing rows; both come from one saved pass over the input."""
        saved = cut_lineage(tagged)
        tables.write(saved.where(F.col("reason").isNotNull()), version, f"quarantine/{name}")
        return tables.write(saved.where(F.col("reason").isNull()).drop("reason"), version, name)

    newest = F.row_number().over(Window.partitionBy("order_id", F.col("reason").isNull()).orderBy(F.desc("ingested_at")))
    orders = publish(tag_orders(shop_orders).withColumn("_newest", newest)
                     .where(F.col("reason").isNotNull() | (F.col("_newest") == 1)).drop("_newest"), "orders")
    known = orders.select("order_id", F.lit(True).alias("_published"))

    def of_published(tagged: DataFrame) -> DataFrame:
        missing = F.when(F.col("_published").isNull(), "unpublished_order")
        return (tagged.join(known, "order_id", "left").withColumn("reason", F.coalesce("reason", missing))
                .drop("_published"))

    paid = publish(of_published(tag_payments(payments, shop_orders)), "payments")
    publish(of_published(tag_order_items(order_items, shop_orders, products)), "order_items")
    tables.write(customer_segments(orders, paid, as_of), version, "customer_segments")
    counts = None
    for name in PUBLISHED:
        kept = tables.read(version, name).agg(F.count(F.lit(1)).alias("rows_published"))
        failed = (F.lit(0).cast("long") if name == "customer_segments" else
                  tables.read(version, f"quarantine/{name}").agg(F.count(F.lit(1))).scalar())
        row = kept.select(F.lit(name).alias("table_name"), "rows_published", failed.alias("rows_quarantined"))
        counts = row if counts is None else counts.union(row)
    tables.commit(version)
    return counts


NIGHTLY_REFRESH_SQL = f"""
WITH bad_orders AS ({ORDERS_FEED_VALIDATION_SQL}), bad_payments AS ({PAYMENTS_VALIDATION_SQL}),
bad_items AS ({ORDER_ITEMS_VALIDATION_SQL}),
o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders) ANTI JOIN bad_orders USING (order_id, ingested_at)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
), p AS (
  SELECT * FROM (SELECT DISTINCT * FROM payments) ANTI JOIN bad_payments USING (order_id, payment_sequential)
  SEMI JOIN o USING (order_id)
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM order_items) ANTI JOIN bad_items USING (order_id, order_item_id)
  SEMI JOIN o USING (order_id)
)
SELECT 'orders' AS table_name, (SELECT count(*) FROM o)::BIGINT AS rows_published,
       (SELECT count(*) FROM bad_orders)::BIGINT AS rows_quarantined
UNION ALL SELECT 'payments', (SELECT count(*) FROM p),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) - (SELECT count(*) FROM p)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM i),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) - (SELECT count(*) FROM i)
UNION ALL SELECT 'customer_segments', (SELECT count(DISTINCT coalesce(customer_id, '')) FROM o SEMI JOIN p USING (order_id)), 0
"""
