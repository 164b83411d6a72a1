"""Tables that bring an order, or a customer, together from all raw tables.

Lines, payments and registrations are each reduced to one row per order or account
before they are joined, so no join multiplies rows. Aggregates that meet raw orders are
saved first, which lets adaptive execution split a very active account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import day_offset, month_start
from orderlens.functions.money import money_sum, percent
from orderlens.functions.text import normalize_status
from orderlens.operators.dedupe import current_orders, distinct_lines
from orderlens.plans._sql import CURRENT_ORDERS_CTE, pct_sql
from orderlens.plans.catalog import with_category
from orderlens.plans.funnel import account_persons
from orderlens.plans.retention import order_payment_sums
from orderlens.plans.segments import metrics_of_paid, segment_table
from orderlens.session import cut_lineage

TS = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
PROMISED_AT = "order_estimated_delivery_date"


def order_fact_table(shop_orders: DataFrame, customers: DataFrame, order_items: DataFrame, products: DataFrame,
                     category_translation: DataFrame, payments: DataFrame, folder: str) -> DataFrame:
    """Write one wide row per current order to ``folder`` and return the stored table.

    An order without lines has zero items and no categories; sums over nothing are NULL.
    A rerun replaces the table.
    """
    orders = current_orders(shop_orders.select("order_id", "customer_id", "order_status", TS, DELIVERED_AT,
                                               "ingested_at"))
    lines = distinct_lines(order_items, "product_id", "seller_id", "price", "freight_value")
    per_order = (with_category(lines, products, category_translation).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("items"),
                      F.size(F.collect_set("seller_id")).cast("long").alias("sellers"),
                      F.array_sort(F.collect_set("category")).alias("categories"),
                      money_sum("price").alias("price_total"),
                      money_sum("freight_value").alias("freight_total")))
    paid = payments.groupBy("order_id").agg(
        money_sum("payment_value", via_thousandths=True).alias("payment_total"))
    persons = cut_lineage(account_persons(customers))
    purchase_date = F.col(TS).cast("date")
    facts = (orders.join(per_order, "order_id", "left").join(paid, "order_id", "left")
             .join(persons, "customer_id", "left")
             .select("order_id", "customer_id", F.col("person_id").alias("customer_unique_id"),
                     normalize_status("order_status").alias("order_status"),
                     purchase_date.alias("purchase_date"),
                     day_offset(purchase_date, F.col(DELIVERED_AT).cast("date")).alias("delivery_days"),
                     F.coalesce("items", F.lit(0)).cast("long").alias("items"),
                     F.coalesce("sellers", F.lit(0)).cast("long").alias("sellers"),
                     F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                     "price_total", "freight_total", "payment_total"))
    facts.write.mode("overwrite").parquet(folder)
    return shop_orders.sparkSession.read.schema(facts.schema).parquet(folder)


def _most_frequent(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Per customer the value on most rows; of equally frequent ones the first in order."""
    counts = rows.groupBy("customer_id", value).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("_less"), F.col(value).alias("_value")))
    return counts.groupBy("customer_id").agg(best.alias("_best")).select(
        "customer_id", F.col("_best._value").alias(name))


def customer_profiles(customers: DataFrame, shop_orders: DataFrame, payments: DataFrame, order_items: DataFrame,
                      products: DataFrame, category_translation: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per account that registered or ordered, with what marketing asks about it.

    Spending, last purchase and action are NULL without a paid order, favourites without
    lines or payments.
    """
    orders = cut_lineage(current_orders(
        shop_orders.select("order_id", "customer_id", TS, DELIVERED_AT, PROMISED_AT, "ingested_at")))
    known = orders.where(F.col("customer_id").isNotNull())
    late = F.coalesce(F.col(DELIVERED_AT).cast("date") > F.col(PROMISED_AT).cast("date"), F.lit(False))
    activity = known.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                                F.count_if(late).alias("late_deliveries"))
    accounts = (customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
                .withColumn("registered", F.lit(True)))
    buyers = known.select("order_id", "customer_id")
    lines = buyers.join(distinct_lines(order_items, "product_id"), "order_id")
    categories = _most_frequent(with_category(lines, products, category_translation), "category",
                                "favourite_category")
    payment_types = _most_frequent(buyers.join(payments.select("order_id", "payment_type"), "order_id"),
                                   "payment_type", "favourite_payment_type")
    metrics = metrics_of_paid(orders.join(order_payment_sums(payments), "order_id"))
    segments = segment_table(metrics, as_of).select("customer_id", "total_revenue", "last_purchase_date",
                                                    "action_segment")
    return (accounts.join(activity, "customer_id", "full_outer")
            .join(segments, "customer_id", "left")
            .join(categories, "customer_id", "left")
            .join(payment_types, "customer_id", "left")
            .select("customer_id", F.coalesce("registered", F.lit(False)).alias("registered"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("late_deliveries", F.lit(0)).cast("long").alias("late_deliveries"),
                    "total_revenue", "last_purchase_date", "favourite_category", "favourite_payment_type",
                    "action_segment"))


def category_cross_sell(shop_orders: DataFrame, order_items: DataFrame, products: DataFrame,
                        category_translation: DataFrame) -> DataFrame:
    """For each category, how many of its buyers order from each category later on.

    A customer's first and last purchase time in each category decide it: a later order
    exists exactly when the last time in one category is after the first in the other. So a
    customer weighs as many rows as there are categories, however many orders they place.
    """
    orders = (current_orders(shop_orders.select("order_id", "customer_id", TS, "ingested_at"))
              .where(F.col("customer_id").isNotNull() & F.col(TS).isNotNull()))
    lines = orders.join(order_items.select("order_id", "product_id"), "order_id")
    bought = (with_category(lines, products, category_translation).groupBy("customer_id", "category")
              .agg(F.min(TS).alias("first"), F.max(TS).alias("last"))
              .groupBy("customer_id").agg(F.collect_list(F.struct("category", "first", "last")).alias("all")))
    each = bought.select("all", F.explode("all").alias("one"))
    later = F.transform(F.filter("all", lambda other: other["last"] > F.col("one.first")), lambda o: o["category"])
    # The NULL entry counts the buyers of the category themselves.
    pairs = each.select(F.col("one.category").alias("category"),
                        F.explode(F.array_append(later, F.lit(None).cast("string"))).alias("later_category"))
    counts = pairs.groupBy("category", "later_category").agg(F.count(F.lit(1)).alias("customers"))
    buyers = F.max(F.when(F.col("later_category").isNull(), F.col("customers"))).over(Window.partitionBy("category"))
    return (counts.withColumn("buyers", buyers).where(F.col("later_category").isNotNull())
            .withColumn("pct_of_buyers", percent("customers", "buyers")))


def delivery_delay_by_month(shop_orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, the share that came late, and the median days late."""
    orders = current_orders(shop_orders.select("order_id", "order_status", TS, DELIVERED_AT, PROMISED_AT,
                                               "ingested_at"))
    days = day_offset(F.col(PROMISED_AT).cast("date"), F.col(DELIVERED_AT).cast("date"))
    # The exact percentile keeps one count per number of days, so its size is bounded.
    return (orders.where((F.col("order_status") == "delivered") & F.col(TS).isNotNull())
            .select(month_start(TS).alias("purchase_month"), DELIVERED_AT, days.alias("_days"))
            .groupBy("purchase_month")
            .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count(DELIVERED_AT).alias("dated_orders"),
                 F.count_if(F.coalesce(F.col("_days") > 0, F.lit(False))).alias("late_orders"),
                 F.percentile(F.when(F.col("_days") > 0, F.col("_days")), 0.5).alias("median_days_late"))
            .select("purchase_month", "delivered_orders", "dated_orders", "late_orders",
                    percent("late_orders", "dated_orders").alias("late_pct"), "median_days_late"))


CATEGORY_LINES_CTE = CURRENT_ORDERS_CTE + """, dict AS (
  SELECT lower(trim(product_category_name)) AS k, min(product_category_name_english) AS english
  FROM category_translation GROUP BY 1
), cat AS (
  SELECT product_id, coalesce(dict.english, lower(trim(product_category_name)), 'unknown') AS category
  FROM products LEFT JOIN dict ON dict.k = lower(trim(product_category_name))
), line AS (
  SELECT i.*, coalesce(cat.category, 'unknown') AS category
  FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN cat USING (product_id)
)"""

ORDER_FACT_TABLE_SQL = CATEGORY_LINES_CTE + """, per AS (
  SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers,
         list_sort(list(DISTINCT category)) AS categories,
         round(sum(price::DECIMAL(30,10)), 2)::DECIMAL(28,2) AS price_total,
         round(sum(freight_value::DECIMAL(30,10)), 2)::DECIMAL(28,2) AS freight_total
  FROM line GROUP BY 1
), paid AS (
  SELECT order_id, round(round(sum(payment_value::DECIMAL(30,10)), 3), 2)::DECIMAL(28,2) AS payment_total
  FROM payments GROUP BY 1
), person AS (SELECT customer_id, min(customer_unique_id) AS pid FROM customers GROUP BY 1)
SELECT order_id, customer_id, pid AS customer_unique_id, lower(trim(order_status)) AS order_status,
       order_purchase_timestamp::DATE AS purchase_date,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::BIGINT AS delivery_days,
       coalesce(items, 0)::BIGINT AS items, coalesce(sellers, 0)::BIGINT AS sellers,
       coalesce(categories, []) AS categories, price_total, freight_total, payment_total
FROM cur LEFT JOIN per USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN person USING (customer_id)
"""

CATEGORY_CROSS_SELL_SQL = CATEGORY_LINES_CTE + """, b AS (
  SELECT DISTINCT customer_id, category, order_purchase_timestamp AS t FROM cur JOIN line USING (order_id)
  WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), n AS (SELECT category, count(DISTINCT customer_id) AS buyers FROM b GROUP BY 1
), p AS (
  SELECT a.category, z.category AS later_category, count(DISTINCT a.customer_id) AS customers
  FROM b a JOIN b z ON z.customer_id = a.customer_id AND z.t > a.t GROUP BY 1, 2
)
SELECT category, later_category, customers::BIGINT AS customers, buyers::BIGINT AS buyers, {pct} AS pct_of_buyers
FROM p JOIN n USING (category)
""".replace("{pct}", pct_sql("customers", "buyers"))

DELIVERY_DELAY_BY_MONTH_SQL = CURRENT_ORDERS_CTE + """, d AS (
  SELECT date_trunc('month', order_purchase_timestamp)::DATE AS m, order_delivered_customer_date AS came,
         order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days
  FROM cur WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
), s AS (
  SELECT m, count(*) AS delivered, count(came) AS dated, count(*) FILTER (WHERE days > 0) AS late,
         median(days) FILTER (WHERE days > 0) AS med
  FROM d GROUP BY m
)
SELECT m AS purchase_month, delivered::BIGINT AS delivered_orders, dated::BIGINT AS dated_orders,
       late::BIGINT AS late_orders, {pct} AS late_pct, med::DOUBLE AS median_days_late FROM s
""".replace("{pct}", pct_sql("late", "dated"))

#: ``{as_of}`` stands for the reference date; ``{segments}`` for the segment table's SQL.
CUSTOMER_PROFILES_SQL = CATEGORY_LINES_CTE + """, ids AS (
  SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
  UNION SELECT customer_id FROM cur WHERE customer_id IS NOT NULL
), o AS (
  SELECT customer_id, count(*) AS orders,
         count(*) FILTER (WHERE order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE) AS late
  FROM cur GROUP BY 1
), c AS (
  SELECT customer_id, category FROM (
    SELECT customer_id, category, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) AS rk
    FROM cur JOIN line USING (order_id) GROUP BY 1, 2) WHERE rk = 1
), t AS (
  SELECT customer_id, payment_type FROM (
    SELECT customer_id, payment_type,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, payment_type) AS rk
    FROM cur JOIN payments USING (order_id) GROUP BY 1, 2) WHERE rk = 1
), s AS ({segments})
SELECT ids.customer_id, ids.customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
         AS registered,
       coalesce(o.orders, 0)::BIGINT AS orders, coalesce(o.late, 0)::BIGINT AS late_deliveries,
       s.total_revenue, s.last_purchase_date, c.category AS favourite_category,
       t.payment_type AS favourite_payment_type, s.action_segment
FROM ids LEFT JOIN o USING (customer_id) LEFT JOIN c USING (customer_id) LEFT JOIN t USING (customer_id)
     LEFT JOIN s USING (customer_id)
"""
