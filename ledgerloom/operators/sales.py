"""Sales marts: order fact, customer dimension, order-to-ledger bridge and lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.classify import customer_segment
from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.periods import month_start, quarter_start
from ledgerloom.operators.finance import build_time
from ledgerloom.operators.joins import join_spreading_hot_keys

CONFIRMED_STATES = ("sale", "done")


def fct_sales_orders(
    orders: DataFrame,
    partners: DataFrame,
    moves: DataFrame,
    loaded_at: Column | None = None,
    one_row_per_order: bool = False,
) -> DataFrame:
    """Staged orders with customer details and their posted customer invoices.

    Invoices match on ``invoice_origin == order_number`` in the same company,
    exactly; an order with N invoices becomes N rows, each carrying the full
    order total and the variance against that one invoice.  A hot customer
    only skews the partner join, which adaptive execution can split.

    With ``one_row_per_order`` the invoices of an order are summed first, so
    every order is one row and the variance is against all its invoices; the
    invoice id, number, date, payment state are then those of the latest
    invoice (highest id).
    """
    loaded_at = build_time() if loaded_at is None else loaded_at
    customers = partners.select(
        "source_company",
        F.col("partner_id").alias("customer_id"),
        F.col("partner_name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        F.col("city").alias("customer_city"),
        F.col("is_company").alias("is_business_customer"),
    )
    invoices = moves.where(F.col("move_type") == "out_invoice").select(
        "source_company",
        F.col("invoice_origin").alias("order_number"),
        F.col("move_id").alias("invoice_id"),
        F.col("move_name").alias("invoice_number"),
        "invoice_date",
        F.col("amount_total").alias("invoiced_amount"),
        "payment_state",
        F.col("amount_due").alias("invoice_amount_due"),
    )
    if one_row_per_order:
        invoices = invoices.groupBy("source_company", "order_number").agg(
            F.max(F.struct("invoice_id", "invoice_number", "invoice_date", "payment_state")).alias("_last"),
            F.sum("invoiced_amount").cast("decimal(18,2)").alias("invoiced_amount"),
            F.sum("invoice_amount_due").cast("decimal(18,2)").alias("invoice_amount_due"),
        ).select("source_company", "order_number", "_last.*", "invoiced_amount", "invoice_amount_due")
    joined = join_spreading_hot_keys(orders, customers, ["source_company", "customer_id"], "left").join(
        invoices, ["source_company", "order_number"], "left"
    )
    gl_invoiced = F.coalesce(F.col("invoiced_amount"), F.lit(0).cast("decimal(18,2)"))
    return joined.select(
        "sale_order_key",
        "sale_order_id",
        "source_company",
        "order_number",
        surrogate_key("source_company", "customer_id").alias("customer_key"),
        "customer_id",
        "customer_name",
        "customer_email",
        "customer_city",
        "is_business_customer",
        "order_state",
        "invoice_status",
        "order_date",
        month_start("order_date").alias("order_month"),
        quarter_start("order_date").alias("order_quarter"),
        F.year("order_date").alias("order_year"),
        "validity_date",
        "commitment_date",
        "amount_untaxed",
        "amount_tax",
        "amount_total",
        "salesperson_id",
        "sales_team_id",
        "invoice_id",
        "invoice_number",
        "invoice_date",
        "invoiced_amount",
        "payment_state",
        "invoice_amount_due",
        gl_invoiced.cast("decimal(18,2)").alias("gl_invoiced_amount"),
        (F.col("amount_total") - gl_invoiced).cast("decimal(19,2)").alias("invoice_variance"),
        "created_at",
        "updated_at",
        loaded_at.cast("timestamp").alias("loaded_at"),
    )


def dim_customers(
    partners: DataFrame,
    sales_orders: DataFrame,
    ledger: DataFrame,
    bands: tuple[int, int, int] = (100_000, 50_000, 10_000),
    loaded_at: Column | None = None,
) -> DataFrame:
    """Active customers with lifetime order metrics, ledger revenue and a segment.

    Order metrics come from ``fct_sales_orders`` rows of confirmed orders (an
    order with two invoices counts twice); ledger revenue is credit minus
    debit on Revenue lines with a partner.  Both are aggregated before the
    join, with partial aggregation, so a customer holding a large share of
    the lines is reduced map-side.
    """
    loaded_at = build_time() if loaded_at is None else loaded_at
    metrics = (
        sales_orders.where(F.col("order_state").isin(*CONFIRMED_STATES))
        .groupBy("customer_key")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("amount_total").alias("_revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.avg("amount_total").alias("_avg"),
        )
        .withColumnRenamed("customer_key", "partner_key")
    )
    revenue = (
        ledger.where((F.col("financial_statement_section") == "Revenue") & F.col("partner_id").isNotNull())
        .groupBy("partner_key")
        .agg(F.sum(F.col("credit") - F.col("debit")).alias("_gl_revenue"))
    )
    customers = partners.where(F.col("customer_rank") > 0)
    joined = customers.join(metrics, "partner_key", "left").join(revenue, "partner_key", "left")
    total_sales = F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(28,2)")
    return joined.select(
        F.col("partner_key").alias("customer_key"),
        "partner_id",
        "source_company",
        "partner_name",
        "display_name",
        "email",
        "phone",
        "mobile",
        "website",
        "street",
        "street2",
        "city",
        "postal_code",
        "country_id",
        "state_id",
        "tax_id",
        "is_company",
        "customer_rank",
        "supplier_rank",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        total_sales.alias("total_sales_revenue"),
        "first_order_date",
        "last_order_date",
        F.coalesce(F.col("_avg"), F.lit(0)).cast("decimal(22,6)").alias("avg_order_value"),
        F.coalesce(F.col("_gl_revenue"), F.lit(0)).cast("decimal(29,2)").alias("total_gl_revenue"),
        customer_segment(total_sales, bands).alias("customer_segment"),
        "is_active",
        "created_at",
        "updated_at",
        loaded_at.cast("timestamp").alias("loaded_at"),
    )


def bridge_sales_to_gl(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each staged order with every ledger line of its customer invoices, on any account.

    ``order_total`` repeats on every line and must not be summed.  Refunds
    never match.  The ledger is filtered to invoice lines before the join,
    and NULL origins never reach the shuffle.
    """
    invoice_lines = ledger.where(F.col("move_type") == "out_invoice").select(
        "source_company",
        F.col("invoice_origin").alias("order_number"),
        "gl_line_key",
        "gl_line_id",
        "move_key",
        "move_name",
        "move_type",
        "posting_date",
        "account_key",
        "account_code",
        "account_name",
        "account_type",
        "financial_statement_section",
        "debit",
        "credit",
        "balance",
        "product_id",
        "partner_id",
    )
    order_side = orders.select(
        "sale_order_key",
        "sale_order_id",
        "order_number",
        "source_company",
        "order_date",
        F.col("amount_total").alias("order_total"),
        "order_state",
    )
    joined = order_side.join(invoice_lines, ["source_company", "order_number"], "inner")
    return joined.select(
        "sale_order_key",
        "sale_order_id",
        "order_number",
        "source_company",
        "order_date",
        "order_total",
        "order_state",
        "gl_line_key",
        "gl_line_id",
        "move_key",
        "move_name",
        "move_type",
        "posting_date",
        "account_key",
        "account_code",
        "account_name",
        "account_type",
        "financial_statement_section",
        "debit",
        "credit",
        "balance",
        "product_id",
        "partner_id",
    )


def order_drill_through(bridge: DataFrame, order_number: str, company: str | None = None) -> DataFrame:
    """Ledger lines behind one order number, in every company or in ``company``.

    Both filters are plain equalities, so on a stored bridge they reach the
    Parquet scan as pushed filters.
    """
    cond = F.col("order_number") == F.lit(order_number)
    if company is not None:
        cond = cond & (F.col("source_company") == F.lit(company))
    return bridge.where(cond).select(
        "source_company", "gl_line_key", "order_number", "account_code", "debit", "credit"
    )
