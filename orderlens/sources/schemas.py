"""Declared schemas of the raw marketplace tables.

Ids are always text so that leading zeros and case survive; timestamps have no
time zone. Jobs read with these schemas instead of inferring types from values.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

SHOP_ORDERS = _schema(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
    ("ingested_at", _TS),
)

PAYMENTS = _schema(
    ("order_id", _S),
    ("payment_sequential", _I),
    ("payment_type", _S),
    ("payment_installments", _I),
    ("payment_value", _D),
)

ORDER_ITEMS = _schema(
    ("order_id", _S),
    ("order_item_id", _I),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _TS),
    ("price", _D),
    ("freight_value", _D),
)

PRODUCTS = _schema(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_name_length", _I),
    ("product_description_length", _I),
    ("product_photos_qty", _I),
    ("product_weight_g", _I),
    ("product_length_cm", _I),
    ("product_height_cm", _I),
    ("product_width_cm", _I),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", _S),
    ("product_category_name_english", _S),
)

EVENTS = _schema(
    ("event_id", _L),
    ("ts", _TS),
    ("user_id", _L),
    ("event_type", _S),
    ("value", _D),
    ("props", _S),
)

SIGNUPS = _schema(("customer_id", _S), ("registered_at", _TS))

PAYMENT_ARRIVALS = _schema(("order_id", _S), ("payment_sequential", _I), ("received_at", _TS))

EXPERIMENT_ASSIGNMENTS = _schema(
    ("experiment_id", _S),
    ("customer_id", _S),
    ("variant", _S),
    ("assigned_at", _TS),
)

RAW_TABLES: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "payments": PAYMENTS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "category_translation": CATEGORY_TRANSLATION,
}

ALL_TABLES: dict[str, T.StructType] = {
    **RAW_TABLES,
    "events": EVENTS,
    "signups": SIGNUPS,
    "payment_arrivals": PAYMENT_ARRIVALS,
    "experiment_assignments": EXPERIMENT_ASSIGNMENTS,
}
