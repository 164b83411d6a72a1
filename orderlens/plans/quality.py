"""Data quality: validating raw feeds, quarantining bad rows, and consistency reports.

Validation jobs make one pass over the input: each row gets the first failing
reason (or none), and a single write partitioned by ``outcome`` produces both
the clean table and the quarantine table, so the input is scanned once. Clean
order rows carry the normalised status; quarantined rows keep the raw values
and their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import money_sum, to_cents
from orderlens.functions.text import (
    KNOWN_PAYMENT_TYPES,
    is_known_status,
    normalize_city,
    normalize_status,
)
from orderlens.operators.dedupe import current_orders, distinct_lines
from orderlens.plans._sql import CURRENT_ORDERS_CTE

TS = "order_purchase_timestamp"
# Purchase times before this are treated as implausible.
EARLIEST_PLAUSIBLE = "2000-01-01 00:00:00"


def _feed_order_ids(shop_orders: DataFrame) -> DataFrame:
    """Distinct order ids present anywhere in the feed, flagged for outer joins."""
    return shop_orders.select("order_id").distinct().withColumn("_in_feed", F.lit(True))


def _outcome_write(tagged: DataFrame, out_dir: str) -> DataFrame:
    """Write clean and quarantined rows in one pass, partitioned by outcome.

    ``out_dir/outcome=clean`` holds valid rows, ``out_dir/outcome=quarantine``
    the failing ones with their ``reason``. The write replaces earlier output,
    so a rerun gives the same two tables. Returns the quarantine table read
    back (empty, with its schema, when nothing failed).
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    written = tagged.withColumn("outcome", outcome)
    written.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    return read_outcome(tagged.sparkSession, out_dir, "quarantine", written.schema)


def read_outcome(spark, out_dir: str, outcome: str, schema=None) -> DataFrame:
    """Read back the clean or quarantine rows of a validation output."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(out_dir).where(F.col("outcome") == outcome).drop("outcome")


def order_feed_reason() -> Column:
    cid, ts = F.col("customer_id"), F.col(TS)
    return (F.when(cid.isNull() | (F.trim(cid) == ""), F.lit("missing_customer"))
            .when(ts.isNull(), F.lit("missing_purchase_time"))
            .when((ts < F.lit(EARLIEST_PLAUSIBLE).cast("timestamp_ntz")) | (ts > F.col("ingested_at")), F.lit("purchase_time_out_of_range"))
            .when(~is_known_status("order_status"), F.lit("unknown_status")))


def tag_orders(shop_orders: DataFrame) -> DataFrame:
    """Distinct feed rows with their first failing reason; valid ones get the normalised status."""
    tagged = shop_orders.dropDuplicates().withColumn("reason", order_feed_reason())
    return tagged.withColumn(
        "order_status",
        F.when(F.col("reason").isNull(), normalize_status("order_status")).otherwise(F.col("order_status")))


def validate_orders_feed(shop_orders: DataFrame, out_dir: str) -> DataFrame:
    """Validate the order feed; write clean and quarantine tables; return failures.

    Returns ``order_id, ingested_at, reason`` for each distinct failing row,
    read back from the written quarantine table.
    """
    return _outcome_write(tag_orders(shop_orders), out_dir).select("order_id", "ingested_at", "reason")


def payment_reason(in_feed: Column) -> Column:
    value = F.col("payment_value")
    return (F.when(value.isNull(), F.lit("missing_value"))
            .when(value < 0, F.lit("negative_value"))
            .when(~F.coalesce(in_feed, F.lit(False)), F.lit("orphan_order"))
            .when(~F.coalesce(F.col("payment_type").isin(*KNOWN_PAYMENT_TYPES), F.lit(False)),
                  F.lit("undefined_type")))


def tag_payments(payments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Distinct payment rows with their first failing reason (NULL when valid)."""
    rows = payments.dropDuplicates().join(_feed_order_ids(shop_orders), "order_id", "left")
    return rows.withColumn("reason", payment_reason(F.col("_in_feed"))).drop("_in_feed")


def validate_payments(payments: DataFrame, shop_orders: DataFrame, out_dir: str) -> DataFrame:
    """Validate payments against the feed; write clean/quarantine; return failures."""
    return _outcome_write(tag_payments(payments, shop_orders), out_dir) \
        .select("order_id", "payment_sequential", "reason")


def tag_order_items(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines with their first failing reason (NULL when valid)."""
    known_products = products.select("product_id").withColumn("_known", F.lit(True))
    rows = (order_items.dropDuplicates()
            .join(known_products, "product_id", "left")
            .join(_feed_order_ids(shop_orders), "order_id", "left"))
    reason = (F.when(F.col("product_id").isNull(), F.lit("missing_product"))
              .when(F.col("price").isNull(), F.lit("missing_price"))
              .when((F.col("price") < 0) | F.coalesce(F.col("freight_value") < 0, F.lit(False)),
                    F.lit("negative_amount"))
              .when(~F.coalesce(F.col("_known"), F.lit(False)), F.lit("unknown_product"))
              .when(~F.coalesce(F.col("_in_feed"), F.lit(False)), F.lit("orphan_order")))
    return rows.withColumn("reason", reason).drop("_known", "_in_feed")


def validate_order_items(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame,
                         out_dir: str) -> DataFrame:
    """Validate order lines against orders and products; return failing lines."""
    return _outcome_write(tag_order_items(order_items, shop_orders, products), out_dir) \
        .select("order_id", "order_item_id", "reason")


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per account with normalised city and state and conflict counts."""
    rows = (customers.where(F.col("customer_id").isNotNull())
            .withColumn("_city", normalize_city("customer_city"))
            .withColumn("_state", F.upper(F.trim(F.col("customer_state")))))
    return rows.groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id"),
        F.count(F.lit(1)).alias("registration_rows"),
        F.countDistinct("_city").alias("distinct_cities"),
        F.min("_city").alias("customer_city"),
        F.min("_state").alias("customer_state"),
        F.min("customer_zip_code_prefix").alias("customer_zip_code_prefix"))


def customers_cleanup(customers: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Reduce registrations to one row per account; optionally write the table."""
    cleaned = clean_customers(customers)
    if out_dir is None:
        return cleaned.select("customer_id", "customer_unique_id", "registration_rows", "distinct_cities")
    cleaned.write.mode("overwrite").parquet(out_dir)
    return (customers.sparkSession.read.parquet(out_dir)
            .select("customer_id", "customer_unique_id", "registration_rows", "distinct_cities"))


def orphan_payments(payments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Payments whose order never appears in the feed, per order id."""
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"), money_sum("payment_value").alias("payment_total"))
    return per_order.join(shop_orders.select("order_id"), "order_id", "left_anti")


def unpaid_orders(shop_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Current orders with no payment row at all (a NULL-valued payment counts)."""
    orders = current_orders(shop_orders.select("order_id", "customer_id", "order_status", TS, "ingested_at"))
    return (orders.join(payments.select("order_id"), "order_id", "left_anti")
            .select("order_id", "customer_id", "order_status", TS))


def unregistered_buyers(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buying accounts absent from the registrations, with order counts and dates.

    Orders are reduced per account first, so the anti-join is one row per buyer.
    """
    orders = current_orders(shop_orders.select("order_id", "customer_id", TS, "ingested_at"))
    per_buyer = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.min(TS).alias("first_purchase"), F.max(TS).alias("last_purchase")))
    return per_buyer.join(customers.select("customer_id"), "customer_id", "left_anti")


def order_status_profile(shop_orders: DataFrame) -> DataFrame:
    """Raw status values of current orders with their normalised form and counts."""
    orders = current_orders(shop_orders.select("order_id", "order_status", "ingested_at"))
    return (orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
            .select("order_status", normalize_status("order_status").alias("normalized_status"),
                    "orders", is_known_status("order_status").alias("known")))


def order_payment_totals(payments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per paid order id: rows, NULL values, total, and whether the feed knows it."""
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_if(F.col("payment_value").isNull()).alias("null_values"),
        money_sum("payment_value", via_thousandths=True).alias("payment_total"))
    return (per_order.join(_feed_order_ids(shop_orders), "order_id", "left")
            .select("order_id", "payment_rows", "null_values", "payment_total",
                    F.coalesce(F.col("_in_feed"), F.lit(False)).alias("in_order_feed")))


def order_payment_reconciliation(shop_orders: DataFrame, payments: DataFrame,
                                 order_items: DataFrame) -> DataFrame:
    """Current orders whose payments differ from price plus freight by over a cent.

    Lines and payments are each reduced to one row per order before the joins,
    so all three inputs meet as one row per order. The lines are hash-partitioned
    on ``order_id`` once, and so are the payments; each side's de-duplication
    (keyed by order and line, or order and sequence) and its per-order sum run
    inside that one partitioning.
    """
    orders = shop_orders.select("order_id").distinct()
    lines = (distinct_lines(order_items, "price", "freight_value", by_order=True).groupBy("order_id")
             .agg(F.sum(F.col("price").cast("decimal(30,10)") + F.col("freight_value").cast("decimal(30,10)"))
                  .alias("_items"),
                  F.count_if(F.col("price").isNull()).alias("_null_price")))
    paid = (payments.select("order_id", "payment_sequential", "payment_value").repartition("order_id")
            .dropDuplicates(["order_id", "payment_sequential"])
            .groupBy("order_id").agg(money_sum("payment_value").alias("payments_total")))
    items_total = F.when(F.col("_null_price") > 0, F.lit(None)).otherwise(to_cents(F.col("_items")))
    paid_flag = paid.withColumn("_has_payment", F.lit(True))
    lines_flag = lines.withColumn("_has_line", F.lit(True))
    both = orders.join(lines_flag, "order_id", "left").join(paid_flag, "order_id", "left")
    both = both.where(F.col("_has_line").isNotNull() | F.col("_has_payment").isNotNull())
    both = both.withColumn("items_total", items_total)
    difference = (F.col("payments_total") - F.col("items_total")).cast("decimal(28,2)")
    return (both.withColumn("difference", difference)
            .where(F.col("items_total").isNull() | F.col("payments_total").isNull()
                   | (F.abs(F.col("difference")) > F.lit(0.01).cast("decimal(28,2)")))
            .select("order_id", "items_total", "payments_total", "difference"))


_CUR = CURRENT_ORDERS_CTE

ORDERS_FEED_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders)
SELECT order_id, ingested_at, reason FROM (
  SELECT order_id, ingested_at,
    CASE WHEN customer_id IS NULL OR trim(customer_id) = '' THEN 'missing_customer'
         WHEN order_purchase_timestamp IS NULL THEN 'missing_purchase_time'
         WHEN order_purchase_timestamp < TIMESTAMP '2000-01-01' OR order_purchase_timestamp > ingested_at
           THEN 'purchase_time_out_of_range'
         WHEN order_status IS NULL OR lower(trim(order_status)) NOT IN
           ('delivered','shipped','canceled','unavailable','invoiced','processing','created','approved')
           THEN 'unknown_status' END AS reason
  FROM d) WHERE reason IS NOT NULL
"""

PAYMENTS_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM payments), f AS (SELECT DISTINCT order_id FROM shop_orders)
SELECT order_id, payment_sequential, reason FROM (
  SELECT d.order_id, d.payment_sequential,
    CASE WHEN payment_value IS NULL THEN 'missing_value'
         WHEN payment_value < 0 THEN 'negative_value'
         WHEN f.order_id IS NULL THEN 'orphan_order'
         WHEN payment_type IS NULL OR payment_type NOT IN ('credit_card','bank_slip','voucher','debit_card')
           THEN 'undefined_type' END AS reason
  FROM d LEFT JOIN f ON f.order_id = d.order_id) WHERE reason IS NOT NULL
"""

ORDER_ITEMS_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_items), f AS (SELECT DISTINCT order_id FROM shop_orders),
p AS (SELECT DISTINCT product_id FROM products)
SELECT order_id, order_item_id, reason FROM (
  SELECT d.order_id, d.order_item_id,
    CASE WHEN d.product_id IS NULL THEN 'missing_product'
         WHEN price IS NULL THEN 'missing_price'
         WHEN price < 0 OR freight_value < 0 THEN 'negative_amount'
         WHEN p.product_id IS NULL THEN 'unknown_product'
         WHEN f.order_id IS NULL THEN 'orphan_order' END AS reason
  FROM d LEFT JOIN p ON p.product_id = d.product_id LEFT JOIN f ON f.order_id = d.order_id)
WHERE reason IS NOT NULL
"""

ORPHAN_PAYMENTS_SQL = """
SELECT order_id, count(*)::BIGINT AS payment_rows,
       round(sum(payment_value::DECIMAL(30,10)), 2)::DECIMAL(28,2) AS payment_total
FROM payments WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
"""

UNPAID_ORDERS_SQL = _CUR + """
SELECT order_id, customer_id, order_status, order_purchase_timestamp FROM cur
WHERE order_id NOT IN (SELECT order_id FROM payments)
"""

UNREGISTERED_BUYERS_SQL = _CUR + """
SELECT customer_id, count(*)::BIGINT AS orders, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM cur WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

ORDER_STATUS_PROFILE_SQL = _CUR + """
SELECT order_status, lower(trim(order_status)) AS normalized_status, count(*)::BIGINT AS orders,
       coalesce(lower(trim(order_status)) IN
         ('delivered','shipped','canceled','unavailable','invoiced','processing','created','approved'), false)
         AS known
FROM cur GROUP BY order_status
"""

ORDER_PAYMENT_TOTALS_SQL = """
SELECT p.order_id, count(*)::BIGINT AS payment_rows,
       count(*) FILTER (WHERE payment_value IS NULL)::BIGINT AS null_values,
       round(round(sum(payment_value::DECIMAL(30,10)), 3), 2)::DECIMAL(28,2) AS payment_total,
       bool_or(f.order_id IS NOT NULL) AS in_order_feed
FROM payments p LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) f ON f.order_id = p.order_id
GROUP BY p.order_id
"""

ORDER_PAYMENT_RECONCILIATION_SQL = _CUR + """, l AS (
  SELECT order_id, sum(price::DECIMAL(30,10) + freight_value::DECIMAL(30,10)) AS items,
         count(*) FILTER (WHERE price IS NULL) AS null_price
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
), p AS (
  SELECT order_id, round(sum(payment_value::DECIMAL(30,10)), 2)::DECIMAL(28,2) AS payments_total
  FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM payments) GROUP BY order_id
), j AS (
  SELECT cur.order_id,
         CASE WHEN l.null_price > 0 THEN NULL ELSE round(l.items, 2)::DECIMAL(28,2) END AS items_total,
         p.payments_total, l.order_id IS NOT NULL AS has_line, p.order_id IS NOT NULL AS has_pay
  FROM cur LEFT JOIN l USING (order_id) LEFT JOIN p USING (order_id)
)
SELECT order_id, items_total, payments_total, (payments_total - items_total)::DECIMAL(28,2) AS difference
FROM j WHERE (has_line OR has_pay)
  AND (items_total IS NULL OR payments_total IS NULL OR abs(payments_total - items_total) > 0.01)
"""

CUSTOMERS_CLEANUP_SQL = """
SELECT customer_id, min(customer_unique_id) AS customer_unique_id, count(*)::BIGINT AS registration_rows,
       count(DISTINCT lower(trim(regexp_replace(strip_accents(customer_city), '\\s+', ' ', 'g'))))::BIGINT
         AS distinct_cities
FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
