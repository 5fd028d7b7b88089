"""Store receipts: current status per receipt, refund rates, and the
reconciliation of client payment events against the stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.payload import with_payload
from playtally.functions.timefns import month_start
from playtally.sources.tables import STORE_RECEIPTS_SCHEMA

RECEIPT_COLUMNS = tuple(STORE_RECEIPTS_SCHEMA.fieldNames())

MICROS = 1_000_000
USD_TYPE = "decimal(18,6)"


def status_rank() -> Column:
    """Among notifications of the same instant, refunded beats purchased beats pending."""
    s = F.col("status")
    return F.when(s == "refunded", 3).when(s == "purchased", 2).when(s == "pending", 1).otherwise(0)


def current_receipts(notifications: DataFrame) -> DataFrame:
    """One row per receipt_id: the notification with the latest updated_time.

    The reduction is a max per receipt, so it gives the same table whatever
    the order of notifications and however often one is repeated; merging
    new notifications into a stored result is the same reduction again.
    """
    rest = [c for c in RECEIPT_COLUMNS if c != "receipt_id"]
    order = F.struct(F.col("updated_time"), status_rank(), *[F.col(c) for c in rest])
    latest = F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("r")
    return (
        notifications.select(*RECEIPT_COLUMNS)
        .groupBy("receipt_id")
        .agg(latest)
        .select("receipt_id", *[F.col("r")[c].alias(c) for c in rest])
    )


def merge_receipts(stored: DataFrame | None, notifications: DataFrame) -> DataFrame:
    """Upsert notifications into a stored current-status table by receipt_id."""
    if stored is None:
        return current_receipts(notifications)
    return current_receipts(stored.select(*RECEIPT_COLUMNS).unionByName(notifications.select(*RECEIPT_COLUMNS)))


def refund_rates(receipts: DataFrame) -> DataFrame:
    """Refund rate and refunded dollars per store, product and purchase month."""
    cur = current_receipts(receipts).filter(
        (~F.col("is_sandbox")) & F.col("status").isin("purchased", "refunded")
    )
    refunded = F.col("status") == "refunded"
    return (
        cur.groupBy("store", "product_sku", month_start("purchase_time").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.count_if(refunded).alias("refunds"),
            F.coalesce(F.sum(F.when(refunded, F.col("price_usd_micros"))), F.lit(0)).alias("micros"),
        )
        .select(
            "store",
            "product_sku",
            "month_start",
            "receipts",
            "refunds",
            (F.col("refunds") / F.col("receipts")).alias("refund_rate"),
            (F.col("micros").cast("decimal(38,0)") / MICROS).cast(USD_TYPE).alias("refunded_usd"),
        )
    )


def revenue_reconciliation(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every order id seen by the client or a store, classified.

    Outcomes: 'no_receipt', 'no_event', 'refunded', 'mismatch' (unreadable
    or different amount) and 'matched'.  Both sides are reduced to one row
    per order before the full outer join.
    """
    ev = with_payload(events) if "amount" not in events.columns else events
    client = (
        ev.filter((F.col("event_name") == "payment_completed") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("event_rows"), F.max("amount").alias("event_amount"))
    )
    cur = current_receipts(receipts).filter(F.col("order_id").isNotNull())
    # the order's receipt with the latest purchase_time, ties to the smallest receipt_id
    store = cur.groupBy("order_id").agg(
        F.min_by(
            F.struct("receipt_id", "status", "price_usd_micros"),
            F.struct(-F.unix_micros("purchase_time"), F.col("receipt_id")),
        ).alias("r")
    )
    joined = client.join(store, "order_id", "full")
    usd = (F.col("r.price_usd_micros").cast("decimal(38,0)") / MICROS).cast(USD_TYPE)
    outcome = (
        F.when(F.col("r").isNull(), "no_receipt")
        .when(F.coalesce(F.col("event_rows"), F.lit(0)) == 0, "no_event")
        .when(F.col("r.status") == "refunded", "refunded")
        .when(F.col("event_amount").isNull() | (F.col("event_amount") != usd), "mismatch")
        .otherwise("matched")
    )
    return joined.select(
        "order_id",
        F.coalesce("event_rows", F.lit(0)).cast("bigint").alias("event_rows"),
        F.col("event_amount"),
        F.col("r.receipt_id").alias("receipt_id"),
        F.col("r.status").alias("receipt_status"),
        usd.alias("receipt_usd"),
        outcome.alias("outcome"),
    )
