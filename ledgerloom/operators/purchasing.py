"""Purchasing: what was ordered, received and invoiced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.periods import month_start
from ledgerloom.operators.joins import join_spreading_hot_keys
from ledgerloom.operators.versions import latest_version


def fct_purchase_orders(orders: DataFrame, partners: DataFrame, movements: DataFrame) -> DataFrame:
    """Purchase orders that are not cancelled, with their vendor and what has arrived for them.

    Receipts name their order by its number and count for every order of that
    number in the company.  They are summed before they meet their order.
    """
    vendors = partners.select("source_company", F.col("partner_id").alias("vendor_id"), F.col("partner_name").alias("vendor_name"))
    receipts = (
        movements.where((F.col("movement_type") == "Incoming") & F.col("origin").isNotNull())
        .groupBy("source_company", F.col("origin").alias("order_number"))
        .agg(
            F.count(F.lit(1)).alias("receipt_count"),
            F.sum("movement_value").alias("received_value"),
            F.min("scheduled_date").alias("first_receipt"),
            F.max("scheduled_date").alias("last_receipt"),
        )
    )
    current = (
        latest_version(orders)
        .where(F.col("state") != "cancel")
        .withColumnsRenamed({"name": "order_number", "partner_id": "vendor_id"})
    )
    joined = join_spreading_hot_keys(current, vendors, ["source_company", "vendor_id"], "left").join(
        receipts, ["source_company", "order_number"], "left"
    )
    return joined.select(
        surrogate_key("source_company", "id").alias("purchase_order_key"),
        F.col("id").alias("purchase_order_id"),
        "source_company",
        "order_number",
        surrogate_key("source_company", "vendor_id").alias("vendor_key"),
        "vendor_id",
        "vendor_name",
        F.col("state").alias("order_state"),
        "invoice_status",
        F.col("date_order").alias("order_date"),
        month_start("date_order").alias("order_month"),
        F.col("date_planned").alias("planned_date"),
        "amount_untaxed",
        "amount_tax",
        "amount_total",
        F.coalesce("receipt_count", F.lit(0)).cast("bigint").alias("receipt_count"),
        F.coalesce("received_value", F.lit(0)).cast("decimal(38,8)").alias("received_value"),
        "first_receipt",
        "last_receipt",
    )


def purchase_three_way_match(orders: DataFrame, order_lines: DataFrame, movements: DataFrame) -> DataFrame:
    """Ordered, received and invoiced quantity per confirmed purchase order and product, with a status.

    Receipts name their order by its number and count for every order of that
    number.  Lines and receipts are summed before they meet their order.  Lines
    without a product form a group of their own.
    """
    confirmed = (
        latest_version(orders)
        .where(F.col("state").isin("purchase", "done"))
        .select("source_company", F.col("id").alias("purchase_order_id"), F.col("name").alias("order_number"))
    )
    none, no_value = F.lit(0).cast("decimal(28,4)"), F.lit(0).cast("decimal(38,8)")
    ordered = (
        latest_version(order_lines)
        .groupBy("source_company", F.col("order_id").alias("purchase_order_id"), "product_id")
        .agg(
            F.sum("product_qty").alias("ordered_quantity"),
            none.alias("received_quantity"),
            F.sum("qty_invoiced").alias("invoiced_quantity"),
            F.sum("price_subtotal").alias("ordered_value"),
            no_value.alias("received_value"),
        )
        .join(confirmed, ["source_company", "purchase_order_id"])
    )
    received = (
        movements.where((F.col("movement_type") == "Incoming") & F.col("origin").isNotNull())
        .groupBy("source_company", F.col("origin").alias("order_number"), "product_id")
        .agg(
            none.alias("ordered_quantity"),
            F.sum("quantity_actual").alias("received_quantity"),
            none.alias("invoiced_quantity"),
            F.lit(0).cast("decimal(28,2)").alias("ordered_value"),
            F.sum("movement_value").alias("received_value"),
        )
        .join(confirmed, ["source_company", "order_number"])
    )
    types = {
        "ordered_quantity": "decimal(28,4)",
        "received_quantity": "decimal(28,4)",
        "invoiced_quantity": "decimal(28,4)",
        "ordered_value": "decimal(28,2)",
        "received_value": "decimal(38,8)",
    }
    matched = (
        ordered.unionByName(received)
        .groupBy("source_company", "purchase_order_id", "order_number", "product_id")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in types.items()))
    )
    status = (
        F.when(F.col("invoiced_quantity") > F.col("received_quantity"), "over-invoiced")
        .when(F.col("received_quantity") < F.col("ordered_quantity"), "to receive")
        .when(F.col("invoiced_quantity") < F.col("received_quantity"), "to invoice")
        .otherwise("matched")
    )
    return matched.withColumn("status", status)
