"""Receivables: aging, payment delays, duplicate and unmatched invoices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.versions import latest_version


def ar_aging(ledger: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Open receivable amounts per company, partner and due-date bucket as of ``as_of``.

    Lines count when they are on a receivable account, posted on or before
    ``as_of``, not reconciled and with a non-zero residual.  Days overdue run
    from the due date, or the posting date when there is none.
    """
    residual = F.col("amount_residual")
    return _aging(ledger, "asset_receivable", as_of, residual, residual != 0)


def ap_aging(ledger: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Open payable amounts owed per company, vendor and due-date bucket as of ``as_of``.

    The mirror of :func:`ar_aging` on payable accounts, with amounts owed
    shown positive.  Extracts often leave the residual of vendor bills
    untracked (zero); an unreconciled payable line with no matching number
    and a zero residual is then open for its whole balance.
    """
    untracked = (F.col("amount_residual") == 0) & F.col("matching_number").isNull()
    owed = -F.when(untracked, F.col("balance")).otherwise(F.col("amount_residual"))
    return _aging(ledger, "liability_payable", as_of, owed, owed != 0)


def _aging(ledger: DataFrame, account_type: str, as_of: dt.date, amount, is_open) -> DataFrame:
    cutoff = F.lit(as_of)
    open_lines = ledger.where(
        (F.col("account_type") == account_type)
        & (F.col("posting_date") <= cutoff)
        & ~F.coalesce(F.col("is_reconciled"), F.lit(False))
        & F.coalesce(is_open, F.lit(False))
    )
    overdue = F.datediff(cutoff, F.coalesce(F.col("due_date"), F.col("posting_date")))
    bucket = (
        F.when(overdue <= 0, "current")
        .when(overdue <= 30, "1-30")
        .when(overdue <= 60, "31-60")
        .when(overdue <= 90, "61-90")
        .otherwise("over 90")
    )
    return open_lines.groupBy("source_company", "partner_id", bucket.alias("bucket")).agg(
        F.sum(amount).cast("decimal(28,2)").alias("open_amount"), F.count(F.lit(1)).alias("lines")
    )


def customer_payment_delay(ledger: DataFrame) -> DataFrame:
    """Average and longest days to pay per customer, from reconciled receivable invoice lines.

    The payment date of an invoice line is the latest posting date among
    lines of *other* entries sharing its matching number.  Per matching
    number only the two latest entries matter, so it is found with two
    aggregations and no pairing of lines within a group.
    """
    matched = ledger.where(F.col("matching_number").isNotNull())
    per_entry = matched.groupBy("source_company", "matching_number", "move_id").agg(
        F.max("posting_date").alias("_entry_date")
    )
    best = per_entry.groupBy("source_company", "matching_number").agg(
        F.max(F.struct("_entry_date", "move_id")).alias("_best")
    )
    runner_up = (
        per_entry.join(best, ["source_company", "matching_number"])
        .where(F.col("move_id") != F.col("_best.move_id"))
        .groupBy("source_company", "matching_number")
        .agg(F.max("_entry_date").alias("_second_date"))
    )
    latest_other = best.join(runner_up, ["source_company", "matching_number"], "left")
    invoices = ledger.where(
        (F.col("move_type") == "out_invoice")
        & (F.col("account_type") == "asset_receivable")
        & F.coalesce(F.col("is_reconciled"), F.lit(False))
        & F.col("matching_number").isNotNull()
    )
    paid = invoices.join(latest_other, ["source_company", "matching_number"], "inner").withColumn(
        "_paid_on",
        F.when(F.col("move_id") != F.col("_best.move_id"), F.col("_best._entry_date")).otherwise(
            F.col("_second_date")
        ),
    )
    paid = paid.where(F.col("_paid_on").isNotNull()).withColumn(
        "_days", F.datediff("_paid_on", "posting_date")
    )
    return paid.groupBy("source_company", "partner_id").agg(
        F.countDistinct("move_id").alias("invoices"),
        F.avg("_days").cast("double").alias("avg_days_to_pay"),
        F.max("_days").cast("int").alias("max_days_to_pay"),
        F.sum("debit").alias("paid_amount"),
    )


def duplicate_invoice_suspects(moves: DataFrame, max_days: int = 3) -> DataFrame:
    """Pairs of posted customer invoices with the same company, partner and total within ``max_days``.

    A band join: invoice dates are cut into buckets ``max_days + 1`` days
    wide and each invoice of the right side is offered to its own and the two
    neighbouring buckets, so every pair within the band meets exactly once on
    an equality key and no group is paired with itself wholesale.
    """
    width = max_days + 1
    invoices = moves.where(
        (F.col("move_type") == "out_invoice") & F.col("partner_id").isNotNull() & F.col("invoice_date").isNotNull()
    ).select(
        "source_company",
        "partner_id",
        "amount_total",
        "move_id",
        "invoice_date",
        F.floor(F.unix_date("invoice_date") / width).alias("_bucket"),
    )
    left = invoices.select(
        "source_company",
        "partner_id",
        "amount_total",
        "_bucket",
        F.col("move_id").alias("first_move_id"),
        F.col("invoice_date").alias("_first_date"),
    )
    right = invoices.select(
        "source_company",
        "partner_id",
        "amount_total",
        F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1)).alias("_bucket"),
        F.col("move_id").alias("second_move_id"),
        F.col("invoice_date").alias("_second_date"),
    )
    days_apart = F.abs(F.datediff("_second_date", "_first_date"))
    pairs = left.join(right, ["source_company", "partner_id", "amount_total", "_bucket"]).where(
        (F.col("first_move_id") < F.col("second_move_id")) & (days_apart <= max_days)
    )
    return pairs.select(
        "source_company",
        "partner_id",
        "first_move_id",
        "second_move_id",
        "amount_total",
        days_apart.cast("int").alias("days_apart"),
    )


def unmatched_invoice_origins(moves: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Posted customer invoices whose origin names no order of their company (any state)."""
    names = latest_version(raw_orders.select("source_company", "id", "name", "write_date")).select(
        "source_company", F.col("name").alias("invoice_origin")
    )
    invoices = moves.where(F.col("move_type") == "out_invoice").select(
        "source_company", "move_id", "move_name", "invoice_origin", "amount_total"
    )
    return invoices.join(names, ["source_company", "invoice_origin"], "left_anti").select(
        "source_company", "move_id", "move_name", "invoice_origin", "amount_total"
    )


def invoice_order_allocation(moves: DataFrame, orders: DataFrame) -> DataFrame:
    """Each posted customer invoice shared among the orders that its origin names, separated by commas.

    Shares are in proportion to the orders' totals (equal if none is positive)
    and cut to whole cents; the cents left over go to the orders that lost most
    by the cut, then to the smaller order id.  So the shares add up to the invoice.
    """
    cents = lambda amount: (F.coalesce(amount, F.lit(0)) * 100).cast("decimal(18,0)")
    named = F.array_distinct(F.transform(F.split("invoice_origin", ","), lambda part: F.trim(part)))
    invoices = moves.where(F.col("move_type") == "out_invoice").select(
        "source_company", "move_id", "move_name", F.col("amount_total").alias("invoice_total"), F.explode(named).alias("order_number")
    )
    weighed = orders.select(
        "source_company", "sale_order_id", "order_number", F.greatest(cents(F.col("amount_total")), F.lit(0)).cast("decimal(18,0)").alias("weight")
    )
    invoice = Window.partitionBy("source_company", "move_id")
    total = F.sum("weight").over(invoice)
    shared = (
        invoices.join(weighed, ["source_company", "order_number"])
        .withColumn("amount", cents(F.col("invoice_total")))
        .withColumn("whole", F.when(total > 0, total).otherwise(F.count(F.lit(1)).over(invoice)))
        .withColumn("weight", F.when(total > 0, F.col("weight")).otherwise(1))
        .withColumn("share", F.expr("(amount * weight) div whole"))
        .withColumn("lost", F.abs(F.expr("(amount * weight) % whole")))
    )
    place = F.row_number().over(invoice.orderBy(F.col("lost").desc(), "sale_order_id"))
    left_over = F.col("amount") - F.sum("share").over(invoice)
    extra = F.when(place <= F.abs(left_over), F.signum(left_over)).otherwise(0).cast("bigint")
    return shared.withColumn("cents", F.col("share") + extra).select(
        "source_company",
        "move_id",
        "move_name",
        "sale_order_id",
        "order_number",
        "invoice_total",
        (F.col("cents").cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)").alias("allocated_amount"),
    )


def dso_monthly(ledger: DataFrame) -> DataFrame:
    """Days sales outstanding per company and month.

    ``closing_receivable`` is the running sum of debit minus credit on
    receivable accounts up to the month; ``revenue`` is credit minus debit on
    Revenue lines in the month; ``dso = closing_receivable * days_in_month /
    revenue`` when the month has positive revenue, else NULL.  One row per
    company month with receivable or revenue activity.
    """
    receivable = F.col("account_type") == "asset_receivable"
    revenue = F.col("financial_statement_section") == "Revenue"
    zero = F.lit(0).cast("decimal(19,2)")
    monthly = (
        ledger.where(receivable | revenue)
        .groupBy("source_company", "posting_month")
        .agg(
            F.sum(F.when(receivable, F.col("debit") - F.col("credit")).otherwise(zero)).alias("_ar_change"),
            F.sum(F.when(revenue, F.col("credit") - F.col("debit")).otherwise(zero)).cast("decimal(29,2)").alias("revenue"),
        )
    )
    running = (
        Window.partitionBy("source_company")
        .orderBy(F.col("posting_month").asc_nulls_last())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    days = F.dayofmonth(F.last_day("posting_month"))
    with_balance = monthly.withColumn(
        "closing_receivable", F.sum("_ar_change").over(running).cast("decimal(38,2)")
    )
    return with_balance.select(
        "source_company",
        "posting_month",
        "closing_receivable",
        "revenue",
        days.cast("int").alias("days_in_month"),
        F.when(
            F.col("revenue") > 0,
            (F.col("closing_receivable") * 100).cast("double") * days / (F.col("revenue") * 100).cast("double"),
        ).alias("dso"),
    )
