"""Product, category and seller views of the order lines.

Lines are deduplicated, then joined to the product catalogue and the category
dictionary. Neither join carries a broadcast hint: the planner broadcasts a side
only when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``,
and adaptive execution re-checks with the measured size at run time, so the
dictionary (a few dozen rows) is broadcast while a catalogue or dictionary that
grows falls back to a shuffled join instead of overflowing executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import money_sum
from orderlens.operators.dedupe import distinct_lines

UNKNOWN = "unknown"


def _category_key(c: str) -> F.Column:
    return F.lower(F.trim(F.col(c)))


def product_categories(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """``product_id, category``: English name when translated, else the cleaned name.

    A NULL category becomes 'unknown'.
    """
    dictionary = category_translation.select(
        _category_key("product_category_name").alias("_key"),
        F.col("product_category_name_english").alias("_english"))
    dictionary = dictionary.dropDuplicates(["_key"])
    cats = products.select("product_id", _category_key("product_category_name").alias("_key"))
    return (cats.join(dictionary, "_key", "left")
            .select("product_id", F.coalesce("_english", "_key", F.lit(UNKNOWN)).alias("category")))


def with_category(lines: DataFrame, products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """``lines`` with the ``category`` of their product; 'unknown' for products not in the catalogue."""
    return (lines.join(product_categories(products, category_translation), "product_id", "left")
            .withColumn("category", F.coalesce("category", F.lit(UNKNOWN))))


def category_revenue(order_items: DataFrame, products: DataFrame,
                     category_translation: DataFrame) -> DataFrame:
    """``category, orders, items, revenue, freight`` per English category."""
    lines = distinct_lines(order_items, "product_id", "price", "freight_value")
    return with_category(lines, products, category_translation).groupBy("category").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        money_sum("price").alias("revenue"),
        money_sum("freight_value").alias("freight"))


def seller_revenue(order_items: DataFrame) -> DataFrame:
    """``seller_id, orders, items, distinct_products, revenue, freight`` per seller.

    One marketplace seller holds a large share of lines; the plain aggregates
    combine map-side, and the distinct counts are planned by Spark as a
    two-level aggregation keyed by (seller, value), which spreads that seller's
    rows over many tasks before the final count.
    """
    lines = distinct_lines(order_items, "seller_id", "product_id", "price", "freight_value")
    return lines.groupBy("seller_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("product_id").alias("distinct_products"),
        money_sum("price").alias("revenue"),
        money_sum("freight_value").alias("freight"))


def untranslated_categories(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Cleaned categories with no dictionary entry, with their product counts."""
    dictionary = category_translation.select(_category_key("product_category_name").alias("category"))
    cats = products.select("product_id", _category_key("product_category_name").alias("category")) \
        .where(F.col("category").isNotNull())
    return (cats.join(dictionary.distinct(), "category", "left_anti")
            .groupBy("category").agg(F.countDistinct("product_id").alias("products")))


CATEGORY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
d AS (SELECT lower(trim(product_category_name)) AS k, min(product_category_name_english) AS en
      FROM category_translation GROUP BY 1),
pc AS (SELECT p.product_id, coalesce(d.en, lower(trim(p.product_category_name)), 'unknown') AS category
       FROM products p LEFT JOIN d ON d.k = lower(trim(p.product_category_name)))
SELECT coalesce(pc.category, 'unknown') AS category, count(DISTINCT l.order_id)::BIGINT AS orders,
       count(*)::BIGINT AS items,
       round(sum(l.price::DECIMAL(30,10)), 2)::DECIMAL(28,2) AS revenue,
       round(sum(l.freight_value::DECIMAL(30,10)), 2)::DECIMAL(28,2) AS freight
FROM l LEFT JOIN pc ON pc.product_id = l.product_id
GROUP BY 1
"""

SELLER_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT seller_id, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS items,
       count(DISTINCT product_id)::BIGINT AS distinct_products,
       round(sum(price::DECIMAL(30,10)), 2)::DECIMAL(28,2) AS revenue,
       round(sum(freight_value::DECIMAL(30,10)), 2)::DECIMAL(28,2) AS freight
FROM l GROUP BY seller_id
"""

UNTRANSLATED_CATEGORIES_SQL = """
SELECT lower(trim(product_category_name)) AS category, count(DISTINCT product_id)::BIGINT AS products
FROM products
WHERE product_category_name IS NOT NULL
  AND lower(trim(product_category_name)) NOT IN
      (SELECT lower(trim(product_category_name)) FROM category_translation)
GROUP BY 1
"""
