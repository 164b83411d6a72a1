"""Streams that keep current orders and per-key summaries up to date.

Each micro-batch appends its changes to a set of versioned tables (see ``state``):

1. ``orders``: every order the batch brings a newer version of, once as it was (``sign`` -1)
   and once as it is now (``sign`` 1). Older rows arriving late change nothing.
2. Every summary (per customer, per purchase date, ...): the sums by which those rows change
   its keys. An order that moves to another customer is taken from the old one and added to the new.

A batch therefore writes in proportion to its own rows. Stored orders and payments are read, but
only those that may belong to the batch's orders are shuffled. Readers add up the changes. Every
``merge_every`` batches the tables are written whole, which bounds what readers combine.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.dates import month_start
from orderlens.functions.money import to_cents
from orderlens.operators.dedupe import latest_per_key
from orderlens.plans.funnel import stage_rows
from orderlens.plans.retention import order_payment_sums
from orderlens.session import cut_lineage
from orderlens.streaming.state import VersionedTables

TS = "order_purchase_timestamp"
MERGE_EVERY = 100
# Bits that mark a batch's orders. Packed 64 to a row, they make at most half a million rows.
MARK_BITS = 1 << 25


@dataclass(frozen=True)
class KeyedSummary:
    """Sums per key over the current orders.

    ``values`` turns orders into rows of ``keys`` and ``sums``. The first sum counts orders; a key whose
    count falls to 0 is gone.
    """

    name: str
    keys: Sequence[str]
    sums: Sequence[str]
    values: Callable[[DataFrame], DataFrame]

    def changes(self, signed: DataFrame) -> DataFrame:
        """What orders with a ``sign`` add to each key."""
        rows = self.values(signed)
        added = [F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c)).alias(c) for c in self.sums]
        return self._summed(rows.select(*self.keys, *added))

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.sums])

    def total(self, changes: DataFrame) -> DataFrame:
        return self._summed(changes).where(F.col(self.sums[0]) > 0)


def _current(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes.where("sign > 0"), ["order_id"], "ingested_at")


def rows_of_orders(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """The ``rows`` that may belong to ``orders``: all that do, and few others.

    Each order marks one bit, chosen by its id. The marks stay small however many orders there are,
    so they are sent to the ``rows``, which needn't be shuffled. An exact join must follow.
    """
    bit = F.pmod(F.xxhash64("order_id"), F.lit(MARK_BITS))
    word, place = F.shiftright(bit, 6), (bit % 64).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    marks = orders.groupBy(word.alias("_word")).agg(F.bit_or(mark).alias("_marks"))
    return (rows.join(F.broadcast(marks), (word == F.col("_word")) & (F.getbit("_marks", place) == 1))
            .select(*rows.columns))


def order_changes(batch: DataFrame, held: DataFrame | None) -> DataFrame:
    """The orders that ``batch`` brings newer than those ``held``, and the versions they replace."""
    arriving = latest_per_key(batch, ["order_id"], "ingested_at")
    added = arriving.withColumn("sign", F.lit(1))
    if held is None:
        return added
    before = _current(rows_of_orders(held, batch)).select(
        "order_id", F.struct(*arriving.columns, F.lit(-1).alias("sign")).alias("_before"))
    # Choosing the latest versions has dealt both sides by order_id, so a join on that column shuffles nothing.
    both = (added.select("order_id", F.struct(*added.columns).alias("_now"))
            .join(before, "order_id", "left")
            .where(F.col("_before").isNull() | (F.col("_now.ingested_at") > F.col("_before.ingested_at"))))
    return both.select(F.explode(F.array_compact(F.array("_now", "_before"))).alias("_row")).select("_row.*")


def advance(batch: DataFrame, batch_id: int, tables: VersionedTables, summaries: Sequence[KeyedSummary],
            merge_every: int = MERGE_EVERY) -> None:
    """Apply one micro-batch of feed rows to the current orders and summaries."""
    version = batch_id + 1
    if batch.isEmpty() or version in tables.committed():
        return
    parts = tables.parts(batch_id)
    held = tables.read_parts(parts, "orders") if parts else None
    changes = cut_lineage(order_changes(batch, held))
    whole = len(parts) >= merge_every
    tables.write(_current(held.unionByName(changes)) if whole else changes, version, "orders")
    for summary in summaries:
        added = summary.changes(changes)
        if whole:
            added = summary.total(tables.read_parts(parts, summary.name).unionByName(added))
        tables.write(added, version, summary.name)
    tables.commit(version, whole)


def start_current_tables(feed: DataFrame, root: str, checkpoint: str, summaries: Sequence[KeyedSummary] = (),
                         trigger: dict | None = None, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start the stream that maintains ``orders`` and the given summaries under ``root``."""
    tables = VersionedTables(feed.sparkSession, root)
    writer = (feed.writeStream
              .foreachBatch(lambda batch, batch_id: advance(batch, batch_id, tables, summaries, merge_every))
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def _changes(spark: SparkSession, root: str, name: str) -> DataFrame:
    tables = VersionedTables(spark, root)
    parts = tables.parts()
    if not parts:
        raise FileNotFoundError(f"no committed version under {root}")
    return tables.read_parts(parts, name)


# Summaries

def _one() -> Column:
    return F.lit(1).cast("long")


def _known(c: str) -> Column:
    return F.col(c).isNotNull().cast("long")


def customer_revenue_summary(payments: DataFrame | None = None) -> KeyedSummary:
    """Paid orders and exact revenue per customer (rounded when read). Only writing needs ``payments``."""
    paid = None if payments is None else cut_lineage(order_payment_sums(payments))

    def values(orders: DataFrame) -> DataFrame:
        return (orders.join(rows_of_orders(paid, orders), "order_id")
                .select("sign", "customer_id", _one().alias("total_orders"), "paid", _known("paid").alias("amounts")))

    return KeyedSummary("customer_revenue", ["customer_id"], ["total_orders", "paid", "amounts"], values)


def daily_revenue_summary(payments: DataFrame | None = None) -> KeyedSummary:
    """Orders, paid orders and exact revenue per purchase date. Only writing needs ``payments``."""
    paid = None if payments is None else cut_lineage(order_payment_sums(payments).withColumn("_paid_row", F.lit(True)))

    def values(orders: DataFrame) -> DataFrame:
        return (orders.where(F.col(TS).isNotNull()).join(rows_of_orders(paid, orders), "order_id", "left")
                .select("sign", F.col(TS).cast("date").alias("purchase_date"), _one().alias("orders"),
                        _known("_paid_row").alias("paid_orders"), "paid"))

    return KeyedSummary("daily_revenue", ["purchase_date"], ["orders", "paid_orders", "paid"], values)


def funnel_buyer_summary(delivered_status: str = "delivered") -> KeyedSummary:
    """Orders and delivered orders per buyer (NULL id included)."""

    def values(orders: DataFrame) -> DataFrame:
        delivered = F.coalesce(F.col("order_status") == delivered_status, F.lit(False))
        return orders.select("sign", "customer_id", _one().alias("orders"), delivered.cast("long").alias("delivered"))

    return KeyedSummary("funnel_buyers", ["customer_id"], ["orders", "delivered"], values)


def cohort_member_summary() -> KeyedSummary:
    """Orders per customer and purchase month, which may be NULL."""

    def values(orders: DataFrame) -> DataFrame:
        return (orders.where(F.col("customer_id").isNotNull())
                .select("sign", "customer_id", month_start(TS).alias("month"), _one().alias("orders")))

    return KeyedSummary("cohort_members", ["customer_id", "month"], ["orders"], values)


def read_summary(spark: SparkSession, root: str, summary: KeyedSummary) -> DataFrame:
    return summary.total(_changes(spark, root, summary.name))


# Readers of the final results

def customer_revenue_result(spark: SparkSession, root: str) -> DataFrame:
    table = read_summary(spark, root, customer_revenue_summary())
    paid = F.when(F.col("amounts") > 0, F.col("paid"))
    return table.select("customer_id", "total_orders", to_cents(paid, via_thousandths=True).alias("total_revenue"))


def daily_revenue_result(spark: SparkSession, root: str) -> DataFrame:
    table = read_summary(spark, root, daily_revenue_summary())
    return table.select("purchase_date", "orders", "paid_orders",
                        to_cents(F.coalesce(F.col("paid"), F.lit(0).cast("decimal(38,10)"))).alias("revenue"))


def funnel_result(spark: SparkSession, root: str, customers: DataFrame, min_orders: int = 2) -> DataFrame:
    per_buyer = read_summary(spark, root, funnel_buyer_summary()) \
        .withColumn("delivered", (F.col("delivered") > 0).cast("int"))
    registered = customers.agg(F.countDistinct("customer_id").alias("registered"))
    return stage_rows(registered, per_buyer, "customer_id", min_orders)


def cohort_counts_result(spark: SparkSession, root: str) -> DataFrame:
    from orderlens.functions.dates import month_offset
    from orderlens.plans.retention import _explode_periods

    members = read_summary(spark, root, cohort_member_summary()).groupBy("customer_id").agg(
        F.min("month").alias("cohort"), F.collect_set("month").alias("periods"),
        F.max(F.col("month").isNull()).alias("has_null"))
    rows = _explode_periods(members, "customer_id", keep_null=True)
    return (rows.groupBy(F.col("cohort").alias("cohort_month"),
                         month_offset("cohort", "period").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("active_customers")))


def current_orders_result(spark: SparkSession, root: str) -> DataFrame:
    return _current(_changes(spark, root, "orders")).drop("sign")

