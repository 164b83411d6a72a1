"""What to offer customers next, and which first orders bring them back."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import day_offset
from orderlens.functions.money import percent
from orderlens.operators.dedupe import current_orders
from orderlens.plans._sql import pct_sql
from orderlens.plans.catalog import UNKNOWN, with_category
from orderlens.plans.order_facts import (
    CATEGORY_CROSS_SELL_SQL,
    CATEGORY_LINES_CTE,
    DELIVERED_AT,
    PROMISED_AT,
    TS,
    category_cross_sell,
)
from orderlens.session import cut_lineage


def new_categories(bought: DataFrame, followed: DataFrame, most: int) -> DataFrame:
    """For each category in a customer's array ``bought``, the ``most`` likeliest ones new to them.

    Whatever is among a customer's first offers is also among the first of the category it is
    offered for, so no others need to be compared.
    """
    ranked = followed.groupBy("category").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("pct_of_buyers")).alias("less"), F.col("later_category").alias("offer")))).alias("ranked"))
    new = F.filter("ranked", lambda later: ~F.array_contains("bought", later["offer"]))
    return (bought.withColumn("category", F.explode("bought")).join(ranked, "category")
            .select("customer_id", "category", F.explode(F.slice(new, 1, most)).alias("later"))
            .select("customer_id", F.col("later.offer").alias("offer"),
                    F.struct("later.less", F.col("category").alias("because_of")).alias("reason")))


def next_category_offers(shop_orders: DataFrame, order_items: DataFrame, products: DataFrame,
                         category_translation: DataFrame, offers: int = 3) -> DataFrame:
    """For each customer up to ``offers`` categories they haven't bought, the likeliest first.

    A category is as likely as among the buyers of that category of the customer's, named in
    ``because_of``, whose buyers most often went on to it. Ties go to the first name. A customer
    weighs at most one row for each category, however many orders they place.
    """
    orders = (current_orders(shop_orders.select("order_id", "customer_id", TS, "ingested_at"))
              .where(F.col("customer_id").isNotNull() & F.col(TS).isNotNull()).select("order_id", "customer_id"))
    lines = orders.join(order_items.select("order_id", "product_id"), "order_id")
    bought = (with_category(lines, products, category_translation)
              .groupBy("customer_id").agg(F.collect_set("category").alias("bought")))
    followed = category_cross_sell(shop_orders, order_items, products, category_translation).where(
        F.col("later_category") != UNKNOWN)
    reasons = new_categories(bought, followed, offers)
    best = reasons.groupBy("customer_id", "offer").agg(F.min("reason").alias("reason"))
    order = Window.partitionBy("customer_id").orderBy("reason.less", "offer")
    return (best.withColumn("position", F.row_number().over(order).cast("long")).where(F.col("position") <= offers)
            .select("customer_id", "position", "offer", "reason.because_of",
                    (-F.col("reason.less")).alias("pct_of_buyers")))


def first_order_repeat_drivers(shop_orders: DataFrame, customers: DataFrame, payments: DataFrame,
                               order_items: DataFrame, products: DataFrame, category_translation: DataFrame,
                               as_of: dt.date, window_days: int = 90) -> DataFrame:
    """Per trait of first orders and its value: customers, and how many ordered again within ``window_days``.

    Traits are the order's categories, payment types and punctual delivery, and the account's
    region. A customer counts once under each value, or under NULL without any. First orders that
    haven't had the whole window by ``as_of`` are left out.
    """
    orders = (current_orders(shop_orders.select("order_id", "customer_id", TS, DELIVERED_AT, PROMISED_AT, "ingested_at"))
              .where(F.col("customer_id").isNotNull() & F.col(TS).isNotNull()))
    # Two orders are enough to tell, so a very active account weighs no more than others.
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(TS, "order_id"))
    early = orders.withColumn("place", place).where(F.col("place") <= 2)
    is_first, day = F.col("place") == 1, F.col(TS).cast("date")
    late = F.when(F.col(DELIVERED_AT).cast("date") > F.col(PROMISED_AT).cast("date"), "late").otherwise("on time")
    firsts = early.groupBy("customer_id").agg(
        F.max(F.when(is_first, F.col("order_id"))).alias("order_id"), F.max(F.when(is_first, day)).alias("first"),
        F.max(F.when(~is_first, day)).alias("second"),
        F.max(F.when(is_first & F.col(DELIVERED_AT).isNotNull(), late)).alias("delivery"))
    repeats = F.coalesce(day_offset(F.col("first"), F.col("second")) <= window_days, F.lit(False))
    firsts = cut_lineage(firsts.where(day_offset(F.col("first"), F.lit(as_of)) >= window_days)
                         .select("customer_id", "order_id", "delivery", repeats.alias("repeats")))

    lines = with_category(order_items.select("order_id", "product_id"), products, category_translation)
    traits = {"category": ("order_id", lines, "category"), "payment_type": ("order_id", payments, "payment_type"),
              "customer_state": ("customer_id", customers, "customer_state"),
              "delivery": ("customer_id", firsts, "delivery")}
    counts = []
    for trait, (key, rows, column) in traits.items():
        values = rows.select(key, F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
        counts.append(firsts.select(key, "repeats").join(values, key, "left").groupBy("value")
                      .agg(F.count(F.lit(1)).alias("customers"), F.count_if("repeats").alias("repeaters"))
                      .select(F.lit(trait).alias("trait"), "value", "customers", "repeaters",
                              percent("repeaters", "customers").alias("repeat_pct")))
    return reduce(DataFrame.unionByName, counts)


NEXT_CATEGORY_OFFERS_SQL = CATEGORY_LINES_CTE + """, h AS (
  SELECT DISTINCT customer_id, category FROM cur JOIN line USING (order_id)
  WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), c AS (
  SELECT h.customer_id, x.later_category AS offer, x.category AS because_of, x.pct_of_buyers,
         row_number() OVER (PARTITION BY h.customer_id, x.later_category
                            ORDER BY x.pct_of_buyers DESC, x.category) AS nth
  FROM h JOIN ({cross_sell}) x ON x.category = h.category
  WHERE x.later_category <> 'unknown'
    AND NOT EXISTS (SELECT 1 FROM h o WHERE o.customer_id = h.customer_id AND o.category = x.later_category)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY pct_of_buyers DESC, offer) AS position
  FROM c WHERE nth = 1
)
SELECT customer_id, position::BIGINT AS position, offer, because_of, pct_of_buyers FROM r WHERE position <= 3
""".replace("{cross_sell}", CATEGORY_CROSS_SELL_SQL)

#: ``{as_of}`` stands for the reference date.
FIRST_ORDER_REPEAT_DRIVERS_SQL = CATEGORY_LINES_CTE + """, o AS (
  SELECT *, order_purchase_timestamp::DATE AS d,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_purchase_timestamp, order_id) AS nth
  FROM cur WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), f AS (
  SELECT a.customer_id, a.order_id,
         EXISTS (SELECT 1 FROM o b WHERE b.customer_id = a.customer_id AND b.nth > 1 AND b.d - a.d <= 90) AS again,
         CASE WHEN order_delivered_customer_date IS NULL THEN NULL
              WHEN order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE THEN 'late'
              ELSE 'on time' END AS delivery
  FROM o a WHERE nth = 1 AND DATE '{as_of}' - d >= 90
), v AS (
  SELECT DISTINCT 'category' AS trait, f.customer_id, again, category AS value FROM f LEFT JOIN line USING (order_id)
  UNION ALL SELECT DISTINCT 'payment_type', f.customer_id, again, payment_type FROM f LEFT JOIN payments USING (order_id)
  UNION ALL SELECT DISTINCT 'customer_state', f.customer_id, again, customer_state
  FROM f LEFT JOIN (SELECT * FROM customers WHERE customer_state IS NOT NULL) USING (customer_id)
  UNION ALL SELECT 'delivery', customer_id, again, delivery FROM f
), n AS (SELECT trait, value, count(*) AS customers, count(*) FILTER (WHERE again) AS repeaters FROM v GROUP BY 1, 2)
SELECT trait, value, customers::BIGINT AS customers, repeaters::BIGINT AS repeaters, {pct} AS repeat_pct FROM n
""".replace("{pct}", pct_sql("repeaters", "customers"))
