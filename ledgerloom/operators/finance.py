"""Finance marts: chart of accounts, general ledger and monthly trial balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.classify import (
    account_level,
    financial_statement_section,
    normal_balance,
    signed_account_balance,
    statement_type,
)
from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.periods import month_start, quarter_start
from ledgerloom.operators.joins import broadcast_if_small, join_spreading_hot_keys


def build_time() -> Column:
    """Default ``loaded_at``: the current timestamp of the query."""
    return F.current_timestamp()


def dim_account(accounts: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Classify each staged account by section, statement type, normal balance and level."""
    loaded_at = build_time() if loaded_at is None else loaded_at
    return accounts.select(
        "account_key",
        "account_id",
        "source_company",
        "account_code",
        "account_name",
        "account_type",
        "internal_type",
        "internal_group",
        financial_statement_section("account_type").alias("financial_statement_section"),
        statement_type("account_type").alias("statement_type"),
        normal_balance("account_type").alias("normal_balance"),
        "is_reconcilable",
        "is_deprecated",
        "account_group_id",
        "root_account_id",
        account_level("account_code").alias("account_level"),
        "company_id",
        "created_at",
        "updated_at",
        loaded_at.cast("timestamp").alias("loaded_at"),
    )


ACCOUNT_ATTRIBUTES = (
    "account_code",
    "account_name",
    "account_type",
    "financial_statement_section",
    "statement_type",
    "normal_balance",
)


def fct_general_ledger(
    lines: DataFrame,
    moves: DataFrame,
    accounts: DataFrame,
    loaded_at: Column | None = None,
    max_broadcast_accounts: int = 200_000,
) -> DataFrame:
    """Every staged line whose header is posted, with account attributes and periods.

    ``lines``, ``moves`` and ``accounts`` are the staged lines, the staged
    (posted) headers and ``dim_account``.  Lines without a posted header are
    dropped (inner join); lines on a missing or deprecated account keep NULL
    account attributes (left join).  The chart of accounts is broadcast when
    it is proven small, so the ledger is shuffled only once, for the header
    join.  Foreign keys are hashed from the line's own ids and are never NULL.
    """
    loaded_at = build_time() if loaded_at is None else loaded_at
    headers = moves.select(
        "source_company",
        "move_id",
        F.col("move_name").alias("_h_move_name"),
        "move_type",
        F.col("reference").alias("_h_reference"),
        "invoice_origin",
        "invoice_date",
        "due_date",
    )
    chart = broadcast_if_small(
        accounts.select("source_company", "account_id", *ACCOUNT_ATTRIBUTES), max_broadcast_accounts
    )
    joined = join_spreading_hot_keys(lines, headers, ["source_company", "move_id"]).join(
        chart, ["source_company", "account_id"], "left"
    )
    return joined.select(
        "gl_line_key",
        "gl_line_id",
        surrogate_key("source_company", "move_id").alias("move_key"),
        surrogate_key("source_company", "account_id").alias("account_key"),
        surrogate_key("source_company", "partner_id").alias("partner_key"),
        surrogate_key("source_company", "product_id").alias("product_key"),
        "source_company",
        "company_id",
        "account_id",
        *ACCOUNT_ATTRIBUTES,
        "move_id",
        F.col("_h_move_name").alias("move_name"),
        "move_type",
        F.col("_h_reference").alias("reference"),
        "invoice_origin",
        "partner_id",
        "product_id",
        "journal_id",
        "analytic_account_id",
        "debit",
        "credit",
        "balance",
        "amount_currency",
        "currency_id",
        "quantity",
        "price_unit",
        "discount",
        "price_subtotal",
        "price_total",
        "tax_line_id",
        "tax_base_amount",
        "posting_date",
        "invoice_date",
        "due_date",
        month_start("posting_date").alias("posting_month"),
        quarter_start("posting_date").alias("posting_quarter"),
        F.year("posting_date").alias("posting_year"),
        F.year("posting_date").alias("fiscal_year"),
        "is_reconciled",
        "full_reconcile_id",
        "amount_residual",
        "matching_number",
        "stock_move_id",
        "purchase_line_id",
        "line_description",
        "display_type",
        "is_blocked",
        "created_at",
        loaded_at.cast("timestamp").alias("loaded_at"),
    )


TRIAL_BALANCE_GROUP = (
    "source_company",
    "fiscal_year",
    "posting_month",
    "account_key",
    "account_id",
    *ACCOUNT_ATTRIBUTES,
)


def fct_trial_balance(ledger: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Monthly totals per company and account, signed balance and year-to-date balance.

    ``fiscal_year`` is the date January 1 of the posting year.  The
    year-to-date balance restarts each calendar year; months without lines
    have no row.  Aggregation is partial before the shuffle, so a hot account
    costs no more than a cold one.
    """
    loaded_at = build_time() if loaded_at is None else loaded_at
    monthly = (
        ledger.withColumn("fiscal_year", F.make_date(F.col("posting_year"), F.lit(1), F.lit(1)))
        .groupBy(*TRIAL_BALANCE_GROUP)
        .agg(
            F.sum("debit").alias("total_debit"),
            F.sum("credit").alias("total_credit"),
            F.sum("balance").alias("net_balance"),
            F.count(F.lit(1)).alias("transaction_count"),
            F.countDistinct("move_id").alias("journal_entry_count"),
            F.sum("amount_currency").alias("total_amount_currency"),
        )
        .withColumn(
            "account_balance",
            signed_account_balance("normal_balance", "total_debit", "total_credit"),
        )
    )
    year_to_date = (
        Window.partitionBy("source_company", "account_key", "fiscal_year")
        .orderBy(F.col("posting_month").asc_nulls_last())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        *TRIAL_BALANCE_GROUP,
        "total_debit",
        "total_credit",
        "net_balance",
        F.col("account_balance").cast("decimal(29,2)").alias("account_balance"),
        "transaction_count",
        "journal_entry_count",
        "total_amount_currency",
        loaded_at.cast("timestamp").alias("loaded_at"),
        F.sum("account_balance").over(year_to_date).cast("decimal(38,2)").alias("ytd_balance"),
    ).orderBy(
        F.col("source_company").asc_nulls_last(),
        F.col("account_code").asc_nulls_last(),
        F.col("posting_month").asc_nulls_last(),
    )
