"""Financial reports over the general ledger and trial balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BALANCE_SHEET_SECTIONS = ("Assets", "Liabilities", "Equity")


def _running(partition: list[str], order: str) -> Window:
    return (
        Window.partitionBy(*partition)
        .orderBy(F.col(order).asc_nulls_last())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )


def profit_and_loss_monthly(ledger: DataFrame) -> DataFrame:
    """Revenue, expenses and net income per company and month, with year-to-date net income."""
    pl = ledger.where(
        (F.col("statement_type") == "Income Statement")
        & F.col("financial_statement_section").isin("Revenue", "Expenses")
    )
    zero = F.lit(0).cast("decimal(19,2)")
    monthly = pl.groupBy("source_company", "posting_month").agg(
        F.sum(
            F.when(F.col("financial_statement_section") == "Revenue", F.col("credit") - F.col("debit")).otherwise(zero)
        ).alias("revenue"),
        F.sum(
            F.when(F.col("financial_statement_section") == "Expenses", F.col("debit") - F.col("credit")).otherwise(zero)
        ).alias("expenses"),
    )
    monthly = monthly.withColumn("net_income", (F.col("revenue") - F.col("expenses")).cast("decimal(30,2)")).withColumn(
        "_year", F.year("posting_month")
    )
    return monthly.select(
        "source_company",
        "posting_month",
        F.col("revenue").cast("decimal(29,2)").alias("revenue"),
        F.col("expenses").cast("decimal(29,2)").alias("expenses"),
        "net_income",
        F.sum("net_income").over(_running(["source_company", "_year"], "posting_month")).cast("decimal(38,2)").alias(
            "ytd_net_income"
        ),
    )


def balance_sheet_month_end(ledger: DataFrame) -> DataFrame:
    """Cumulative balance-sheet positions per company, section and month end.

    The month spine is generated per (company, section) with ``sequence``
    from the section's first month to the company's last month, so idle
    months repeat the previous balance without any cross join.
    """
    bs = ledger.where(F.col("statement_type") == "Balance Sheet")
    monthly = bs.groupBy("source_company", "financial_statement_section", "posting_month").agg(
        F.sum(F.col("debit") - F.col("credit")).alias("_net")
    )
    last_month = bs.groupBy("source_company").agg(F.max("posting_month").alias("_last"))
    first_month = monthly.groupBy("source_company", "financial_statement_section").agg(
        F.min("posting_month").alias("_first")
    )
    spine = first_month.join(last_month, "source_company").select(
        "source_company",
        "financial_statement_section",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    filled = spine.join(
        monthly.withColumnRenamed("posting_month", "month"),
        ["source_company", "financial_statement_section", "month"],
        "left",
    )
    return filled.select(
        "source_company",
        "month",
        "financial_statement_section",
        F.sum(F.coalesce(F.col("_net"), F.lit(0)))
        .over(_running(["source_company", "financial_statement_section"], "month"))
        .cast("decimal(38,2)")
        .alias("closing_balance"),
    )


def consolidated_trial_balance(ledger: DataFrame) -> DataFrame:
    """Group trial balance across companies per trimmed account code and month."""
    return ledger.groupBy(F.trim(F.col("account_code")).alias("account_code"), "posting_month").agg(
        F.countDistinct("source_company").alias("companies"),
        F.sum("debit").alias("total_debit"),
        F.sum("credit").alias("total_credit"),
        F.sum("balance").alias("net_balance"),
        F.count(F.lit(1)).alias("lines"),
    )


def trial_balance_by_code_level(ledger: DataFrame, prefix_lengths: tuple[int, ...] = (2, 4, 6)) -> DataFrame:
    """Monthly balances rolled up by account-code prefixes of 2, 4 and 6 characters.

    Each line is expanded once per level its code is long enough for; partial
    aggregation collapses the expansion before the shuffle.
    """
    levels = F.array(*[F.struct(F.lit(i + 1).alias("level"), F.lit(n).alias("n")) for i, n in enumerate(prefix_lengths)])
    expanded = ledger.where(F.col("account_code").isNotNull()).select(
        "source_company", "posting_month", "account_code", "balance", F.explode(levels).alias("_lv")
    )
    eligible = expanded.where(F.length("account_code") >= F.col("_lv.n"))
    return eligible.groupBy(
        "source_company",
        "posting_month",
        F.col("_lv.level").cast("int").alias("level"),
        F.expr("substring(account_code, 1, _lv.n)").alias("prefix"),
    ).agg(F.sum("balance").alias("net_balance"), F.count(F.lit(1)).alias("lines"))


def vat_return_monthly(ledger: DataFrame) -> DataFrame:
    """Output tax (liability accounts) and input tax (asset accounts) from posted tax lines."""
    tax = ledger.where(F.col("display_type") == "tax")
    zero = F.lit(0).cast("decimal(19,2)")
    monthly = tax.groupBy("source_company", "posting_month").agg(
        F.sum(F.when(F.col("account_type").startswith("liability"), F.col("credit") - F.col("debit")).otherwise(zero))
        .cast("decimal(29,2)")
        .alias("output_tax"),
        F.sum(F.when(F.col("account_type").startswith("asset"), F.col("debit") - F.col("credit")).otherwise(zero))
        .cast("decimal(29,2)")
        .alias("input_tax"),
    )
    return monthly.withColumn("net_payable", (F.col("output_tax") - F.col("input_tax")).cast("decimal(30,2)"))


def cash_movements_monthly(ledger: DataFrame) -> DataFrame:
    """Cash in, out, net and closing balance per company, cash account and month."""
    monthly = (
        ledger.where(F.col("account_type") == "asset_cash")
        .groupBy("source_company", "account_code", "posting_month")
        .agg(F.sum("debit").alias("cash_in"), F.sum("credit").alias("cash_out"))
        .withColumn("net_cash", (F.col("cash_in") - F.col("cash_out")).cast("decimal(29,2)"))
    )
    return monthly.withColumn(
        "closing_cash",
        F.sum("net_cash").over(_running(["source_company", "account_code"], "posting_month")).cast("decimal(38,2)"),
    )


def journal_summary(ledger: DataFrame) -> DataFrame:
    """Entries, lines, debits, credits and move types per company, journal and month."""
    return ledger.groupBy("source_company", "journal_id", "posting_month").agg(
        F.countDistinct("move_id").alias("entries"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("debit").alias("total_debit"),
        F.sum("credit").alias("total_credit"),
        F.array_join(F.array_sort(F.collect_set("move_type")), ",").alias("move_types"),
    )


def currency_exposure_monthly(ledger: DataFrame) -> DataFrame:
    """Balances per company, currency and month in company and transaction currency, unconverted."""
    differing = F.col("amount_currency").isNull() | F.col("balance").isNull() | (
        F.col("amount_currency") != F.col("balance")
    )
    return ledger.groupBy("source_company", "currency_id", "posting_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("balance").alias("balance"),
        F.sum("amount_currency").alias("amount_currency"),
        F.count_if(differing).alias("differing_lines"),
    )
