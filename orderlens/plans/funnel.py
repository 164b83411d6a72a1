"""Order funnel: registered, ordered, delivered and repeat customers.

The four stages are independent counts, each shown as a share of registered
customers (never of the stage before), so buyers who never registered can push
a share above 100. One scan of the current orders feeds the three order stages:
orders are first reduced to one row per customer (partial aggregation keeps a
very large guest account cheap), then counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import percent
from orderlens.operators.dedupe import current_orders
from orderlens.operators.scalars import with_row

STAGE_REGISTERED = "Registered customers"
STAGE_ORDERED = "Placed any order"
STAGE_DELIVERED = "Delivered order"
STAGE_REPEAT = "Repeat purchasers (>1 order)"


def _per_buyer(orders: DataFrame, key: str, delivered_status: str) -> DataFrame:
    """Orders and a delivered flag per buyer key (NULL forms one group)."""
    delivered = F.coalesce(F.col("order_status") == delivered_status, F.lit(False))
    return orders.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"),
        F.max(delivered.cast("int")).alias("delivered"))


def stage_rows(registered: DataFrame, per_buyer: DataFrame, key: str, min_orders: int) -> DataFrame:
    """Four stage rows from a one-row registered count and per-buyer stats."""
    has_key = F.col(key).isNotNull()
    stats = per_buyer.agg(
        F.count_if(has_key).alias("ordered"),
        F.count_if(has_key & (F.col("delivered") == 1)).alias("delivered"),
        F.count_if(F.col("orders") >= min_orders).alias("repeat"))
    # Both sides are global aggregates of exactly one row.
    both = with_row(stats, registered.select("registered"))
    stages = F.array(
        F.struct(F.lit(STAGE_REGISTERED).alias("stage"), F.col("registered").alias("customers")),
        F.struct(F.lit(STAGE_ORDERED).alias("stage"), F.col("ordered").alias("customers")),
        F.struct(F.lit(STAGE_DELIVERED).alias("stage"), F.col("delivered").alias("customers")),
        F.struct(F.lit(STAGE_REPEAT).alias("stage"), F.col("repeat").alias("customers")))
    rows = both.select(F.col("registered"), F.explode(stages).alias("s"))
    return (rows.select(
        F.col("s.stage").alias("stage"),
        F.col("s.customers").cast("long").alias("customers"),
        F.when(F.col("s.stage") == STAGE_REGISTERED, F.lit(100.0))
         .otherwise(percent(F.col("s.customers"), F.col("registered"))).alias("pct_of_total"))
        .orderBy("stage"))


def funnel_summary(customers: DataFrame, shop_orders: DataFrame, delivered_status: str = "delivered",
                   min_orders: int = 2, current: bool = False) -> DataFrame:
    """``stage, customers, pct_of_total``: four rows, always, sorted by stage.

    Status must match ``delivered_status`` exactly; a NULL customer id is not a
    buyer but its orders form one group for the repeat stage. ``current`` says that
    ``shop_orders`` holds only the current version of each order.
    """
    orders = shop_orders if current else current_orders(
        shop_orders.select("order_id", "customer_id", "order_status", "ingested_at"))
    registered = customers.agg(F.countDistinct("customer_id").alias("registered"))
    return stage_rows(registered, _per_buyer(orders, "customer_id", delivered_status),
                       "customer_id", min_orders)


def repeat_purchasers(shop_orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """``customer_id, orders_count`` for customers with ``min_orders`` or more orders."""
    orders = current_orders(shop_orders.select("order_id", "customer_id", "ingested_at"))
    return (orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_count"))
            .where(F.col("orders_count") >= min_orders))


def account_persons(customers: DataFrame) -> DataFrame:
    """``customer_id, person_id``: each account's smallest non-NULL person id."""
    return (customers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.min("customer_unique_id").alias("person_id")))


def person_funnel_summary(customers: DataFrame, shop_orders: DataFrame,
                          delivered_status: str = "delivered", min_orders: int = 2) -> DataFrame:
    """The funnel counted by person: accounts are merged through their person id.

    An account with no registration is its own person. Orders are reduced per
    account before the join, so the join is one row per account on both sides.
    """
    orders = current_orders(shop_orders.select("order_id", "customer_id", "order_status", "ingested_at"))
    per_account = _per_buyer(orders.where(F.col("customer_id").isNotNull()), "customer_id", delivered_status)
    persons = account_persons(customers)
    person_key = F.when(F.col("person_id").isNotNull(), F.concat(F.lit("p:"), F.col("person_id"))) \
        .otherwise(F.concat(F.lit("a:"), F.col("customer_id")))
    per_person = (per_account.join(persons, "customer_id", "left")
                  .groupBy(person_key.alias("person"))
                  .agg(F.sum("orders").alias("orders"), F.max("delivered").alias("delivered")))
    registered = customers.agg(F.countDistinct("customer_unique_id").alias("registered"))
    return stage_rows(registered, per_person, "person", min_orders)


FUNNEL_SUMMARY_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1
), reg AS (SELECT count(DISTINCT customer_id) AS n FROM customers),
per AS (
  SELECT customer_id, count(*) AS orders, max(CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END) AS d
  FROM cur GROUP BY customer_id
), st AS (
  SELECT count(customer_id) AS ordered,
         count(CASE WHEN customer_id IS NOT NULL AND d = 1 THEN 1 END) AS delivered,
         count(CASE WHEN orders >= 2 THEN 1 END) AS rep
  FROM per
), rows AS (
  SELECT 'Registered customers' AS stage, n AS customers, n AS reg FROM reg
  UNION ALL SELECT 'Placed any order', ordered, n FROM st, reg
  UNION ALL SELECT 'Delivered order', delivered, n FROM st, reg
  UNION ALL SELECT 'Repeat purchasers (>1 order)', rep, n FROM st, reg
)
SELECT stage, customers::BIGINT AS customers,
       CASE WHEN stage = 'Registered customers' THEN 100.0
            WHEN reg = 0 THEN NULL
            ELSE ((customers::HUGEINT * 20000 + reg) // (2 * reg))::DOUBLE / 100
       END AS pct_of_total
FROM rows ORDER BY stage
"""

REPEAT_PURCHASERS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1
)
SELECT customer_id, count(DISTINCT order_id)::BIGINT AS orders_count
FROM cur GROUP BY customer_id HAVING count(DISTINCT order_id) >= 2
"""

PERSON_FUNNEL_SUMMARY_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1 AND customer_id IS NOT NULL
), acc AS (
  SELECT customer_id, min(customer_unique_id) AS pid FROM customers
  WHERE customer_id IS NOT NULL GROUP BY customer_id
), o AS (
  SELECT CASE WHEN acc.pid IS NOT NULL THEN 'p:' || acc.pid ELSE 'a:' || cur.customer_id END AS person,
         cur.order_id, cur.order_status
  FROM cur LEFT JOIN acc USING (customer_id)
), per AS (
  SELECT person, count(DISTINCT order_id) AS orders,
         max(CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END) AS d
  FROM o GROUP BY person
), reg AS (SELECT count(DISTINCT customer_unique_id) AS n FROM customers),
st AS (
  SELECT count(*) AS ordered, count(CASE WHEN d = 1 THEN 1 END) AS delivered,
         count(CASE WHEN orders >= 2 THEN 1 END) AS rep FROM per
), rows AS (
  SELECT 'Registered customers' AS stage, n AS customers, n AS reg FROM reg
  UNION ALL SELECT 'Placed any order', ordered, n FROM st, reg
  UNION ALL SELECT 'Delivered order', delivered, n FROM st, reg
  UNION ALL SELECT 'Repeat purchasers (>1 order)', rep, n FROM st, reg
)
SELECT stage, customers::BIGINT AS customers,
       CASE WHEN stage = 'Registered customers' THEN 100.0
            WHEN reg = 0 THEN NULL
            ELSE ((customers::HUGEINT * 20000 + reg) // (2 * reg))::DOUBLE / 100
       END AS pct_of_total
FROM rows ORDER BY stage
"""
