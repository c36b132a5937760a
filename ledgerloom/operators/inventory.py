"""Inventory marts: completed stock movements and the stock-to-ledger bridge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.classify import movement_type
from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.periods import month_start
from ledgerloom.operators.finance import build_time
from ledgerloom.operators.joins import join_spreading_hot_keys


def fct_stock_movements(
    stock_moves: DataFrame,
    products: DataFrame,
    vendor_location_id: int = 8,
    loaded_at: Column | None = None,
) -> DataFrame:
    """Completed stock moves with SKU, direction, exact value and month.

    Direction is relative to the vendor location: from it is Incoming, to it
    is Outgoing, anything else (NULL locations too) Internal.  The value is
    ``quantity_done * price_unit`` in exact decimals with a NULL price as 0.
    """
    loaded_at = build_time() if loaded_at is None else loaded_at
    skus = products.select("source_company", "product_id", F.col("sku").alias("product_sku"))
    done = stock_moves.where(F.col("move_state") == "done")
    joined = join_spreading_hot_keys(done, skus, ["source_company", "product_id"], "left")
    price = F.coalesce(F.col("price_unit"), F.lit(0).cast("decimal(18,4)"))
    return joined.select(
        "stock_move_key",
        "stock_move_id",
        "source_company",
        surrogate_key("source_company", "product_id").alias("product_key"),
        "product_id",
        "product_sku",
        "move_name",
        "reference",
        "origin",
        F.col("quantity").alias("quantity_planned"),
        F.col("quantity_done").alias("quantity_actual"),
        "source_location_id",
        "destination_location_id",
        movement_type("source_location_id", "destination_location_id", vendor_location_id).alias(
            "movement_type"
        ),
        "picking_id",
        "picking_type_id",
        "price_unit",
        (F.col("quantity_done") * price).cast("decimal(37,8)").alias("movement_value"),
        "move_state",
        "scheduled_date",
        "date_deadline",
        month_start("scheduled_date").alias("movement_month"),
        "company_id",
        "created_at",
        "updated_at",
        loaded_at.cast("timestamp").alias("loaded_at"),
    )


def bridge_stock_to_gl(movements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each completed move with its valuation ledger lines (same company and move id)."""
    valuation = ledger.where(F.col("stock_move_id").isNotNull()).select(
        "source_company",
        "stock_move_id",
        "gl_line_key",
        "gl_line_id",
        "move_key",
        F.col("move_name").alias("journal_entry"),
        "posting_date",
        "account_key",
        "account_code",
        "account_name",
        "account_type",
        "financial_statement_section",
        "debit",
        "credit",
        "balance",
    )
    moves = movements.select(
        "stock_move_key",
        "stock_move_id",
        "source_company",
        "product_id",
        "product_sku",
        "movement_type",
        "quantity_actual",
        F.col("movement_value").alias("stock_move_value"),
        "scheduled_date",
    )
    joined = moves.join(valuation, ["source_company", "stock_move_id"], "inner")
    return joined.select(
        "stock_move_key",
        "stock_move_id",
        "source_company",
        "product_id",
        "product_sku",
        "movement_type",
        "quantity_actual",
        "stock_move_value",
        "scheduled_date",
        "gl_line_key",
        "gl_line_id",
        "move_key",
        "journal_entry",
        "posting_date",
        "account_key",
        "account_code",
        "account_name",
        "account_type",
        "financial_statement_section",
        "debit",
        "credit",
        "balance",
    )
