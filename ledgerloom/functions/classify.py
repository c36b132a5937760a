"""Business classification rules for accounts, customers and stock moves."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account types of each financial statement section.
ASSET_TYPES = (
    "asset_receivable",
    "asset_cash",
    "asset_current",
    "asset_non_current",
    "asset_prepayments",
    "asset_fixed",
)
LIABILITY_TYPES = ("liability_payable", "liability_credit_card", "liability_current", "liability_non_current")
EQUITY_TYPES = ("equity", "equity_unaffected")
REVENUE_TYPES = ("income", "income_other")
EXPENSE_TYPES = ("expense", "expense_depreciation", "expense_direct_cost")

SECTIONS = ("Assets", "Liabilities", "Equity", "Revenue", "Expenses", "Other")
STATEMENT_TYPES = ("Balance Sheet", "Income Statement")


def _c(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def financial_statement_section(account_type: str | Column) -> Column:
    """Assets, Liabilities, Equity, Revenue, Expenses, else Other (NULL too)."""
    t = _c(account_type)
    return (
        F.when(t.isin(*ASSET_TYPES), "Assets")
        .when(t.isin(*LIABILITY_TYPES), "Liabilities")
        .when(t.isin(*EQUITY_TYPES), "Equity")
        .when(t.isin(*REVENUE_TYPES), "Revenue")
        .when(t.isin(*EXPENSE_TYPES), "Expenses")
        .otherwise("Other")
    )


def statement_type(account_type: str | Column) -> Column:
    """Balance Sheet for asset, liability and equity types, else Income Statement."""
    t = _c(account_type)
    return F.when(t.isin(*ASSET_TYPES, *LIABILITY_TYPES, *EQUITY_TYPES), "Balance Sheet").otherwise(
        "Income Statement"
    )


def normal_balance(account_type: str | Column) -> Column:
    """Debit when the type starts with asset or expense (case-sensitive), else Credit."""
    t = _c(account_type)
    return F.when(t.startswith("asset") | t.startswith("expense"), "Debit").otherwise("Credit")


def account_level(account_code: str | Column) -> Column:
    """Depth of an account from its code length: up to 2, 4, 6 chars give 1, 2, 3; else 4."""
    n = F.length(_c(account_code))
    return (
        F.when(n <= 2, 1).when(n <= 4, 2).when(n <= 6, 3).otherwise(4).cast("int")
    )


def signed_account_balance(normal: str | Column, debit: str | Column, credit: str | Column) -> Column:
    """Debit minus credit on debit-normal accounts, else credit minus debit."""
    d, c = _c(debit), _c(credit)
    return F.when(_c(normal) == "Debit", d - c).otherwise(c - d)


def customer_segment(spend: str | Column, bands: tuple[int, int, int] = (100_000, 50_000, 10_000)) -> Column:
    """Enterprise, Mid-Market, SMB by spend bands; Small above 0; else Prospect."""
    s = _c(spend)
    enterprise, mid, smb = bands
    return (
        F.when(s >= enterprise, "Enterprise")
        .when(s >= mid, "Mid-Market")
        .when(s >= smb, "SMB")
        .when(s > 0, "Small")
        .otherwise("Prospect")
    )


def movement_type(source_location: str | Column, destination_location: str | Column, vendor_location_id: int = 8) -> Column:
    """Incoming from the vendor location, Outgoing to it, else Internal."""
    return (
        F.when(_c(source_location) == vendor_location_id, "Incoming")
        .when(_c(destination_location) == vendor_location_id, "Outgoing")
        .otherwise("Internal")
    )
