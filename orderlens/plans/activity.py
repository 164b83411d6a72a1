"""Monthly order activity: orders, buyers, new buyers, deliveries and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.functions.money import to_cents
from orderlens.operators.dedupe import current_orders
from orderlens.plans._sql import CURRENT_ORDERS_CTE
from orderlens.plans.retention import order_payment_sums

TS = "order_purchase_timestamp"


def monthly_order_activity(shop_orders: DataFrame, payments: DataFrame,
                           delivered_status: str = "delivered") -> DataFrame:
    """One row per purchase month with an order.

    ``new_buyers`` counts customers whose first purchase (over all current
    orders) falls in the month; it is computed per customer and joined on the
    month, a table bounded by the calendar.
    """
    orders = current_orders(shop_orders.select("order_id", "customer_id", "order_status", TS, "ingested_at"))
    dated = orders.where(F.col(TS).isNotNull()).withColumn("purchase_month", month_start(TS))
    with_paid = dated.join(order_payment_sums(payments), "order_id", "left")
    per_month = with_paid.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("buyers"),
        F.count_if(F.coalesce(F.col("order_status") == delivered_status, F.lit(False))).alias("delivered_orders"),
        to_cents(F.sum("paid")).alias("revenue"))
    newcomers = (dated.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.min("purchase_month").alias("purchase_month"))
                 .groupBy("purchase_month").agg(F.count(F.lit(1)).alias("new_buyers")))
    return (per_month.join(newcomers, "purchase_month", "left")
            .select("purchase_month", "orders", "buyers",
                    F.coalesce("new_buyers", F.lit(0)).cast("long").alias("new_buyers"),
                    "delivered_orders", "revenue"))


MONTHLY_ORDER_ACTIVITY_SQL = CURRENT_ORDERS_CTE + """, d AS (
  SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS m FROM cur
  WHERE order_purchase_timestamp IS NOT NULL
), f AS (SELECT customer_id, min(m) AS fm FROM d WHERE customer_id IS NOT NULL GROUP BY 1),
nb AS (SELECT fm AS m, count(*) AS n FROM f GROUP BY 1),
p AS (SELECT order_id, sum(payment_value::DECIMAL(30,10)) AS paid FROM payments GROUP BY 1),
pm AS (
  SELECT d.m, count(*) AS orders, count(DISTINCT d.customer_id) AS buyers,
         count(*) FILTER (WHERE d.order_status = 'delivered') AS delivered_orders,
         round(sum(p.paid), 2)::DECIMAL(28,2) AS revenue
  FROM d LEFT JOIN p USING (order_id) GROUP BY d.m
)
SELECT pm.m AS purchase_month, orders::BIGINT AS orders, buyers::BIGINT AS buyers,
       coalesce(nb.n, 0)::BIGINT AS new_buyers, delivered_orders::BIGINT AS delivered_orders, revenue
FROM pm LEFT JOIN nb USING (m)
"""
