"""Declarative data tests: uniqueness, not-null and accepted values.

Each test is a lazy DataFrame of violations; only small aggregates reach the
driver.  The suite over the stored marts is in :mod:`ledgerloom.plans.warehouse`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.classify import SECTIONS, STATEMENT_TYPES


def check_unique(df: DataFrame, column: str, checked: str | None = None) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once: checked, value, occurrences."""
    label = checked or column
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(label).alias("checked"), F.col(column).cast("string").alias("value"), "occurrences")
    )


def check_not_null(df: DataFrame, column: str, checked: str | None = None) -> DataFrame:
    """One row: checked, null_rows (0 when none)."""
    label = checked or column
    return df.agg(F.count_if(F.col(column).isNull()).alias("null_rows")).select(
        F.lit(label).alias("checked"), F.col("null_rows").cast("bigint").alias("null_rows")
    )


def rows_with_null(df: DataFrame, column: str) -> DataFrame:
    """The rows that fail a not-null test on ``column``."""
    return df.where(F.col(column).isNull())


def check_accepted_values(
    df: DataFrame, column: str, values: Iterable[str], checked: str | None = None
) -> DataFrame:
    """Values outside ``values`` (exact match, NULL passes): checked, value, occurrences."""
    label = checked or column
    allowed = list(values)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(label).alias("checked"), F.col(column).cast("string").alias("value"), "occurrences")
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def unique_key_checks(dim_account: DataFrame, ledger: DataFrame) -> DataFrame:
    """Duplicated account keys and ledger line keys."""
    return union_all(
        [
            check_unique(dim_account, "account_key", "dim_account.account_key"),
            check_unique(ledger, "gl_line_key", "fct_general_ledger.gl_line_key"),
        ]
    )


def not_null_checks(dim_account: DataFrame, ledger: DataFrame, trial_balance: DataFrame) -> DataFrame:
    """NULL counts of the five declared not-null columns, five rows always."""
    return union_all(
        [
            check_not_null(dim_account, "account_key", "dim_account.account_key"),
            check_not_null(dim_account, "account_code", "dim_account.account_code"),
            check_not_null(ledger, "gl_line_key", "fct_general_ledger.gl_line_key"),
            check_not_null(ledger, "source_company", "fct_general_ledger.source_company"),
            check_not_null(trial_balance, "account_key", "fct_trial_balance.account_key"),
        ]
    )


def accepted_value_checks(dim_account: DataFrame, ledger: DataFrame, companies: Iterable[str]) -> DataFrame:
    """Sections, statement types and ledger companies outside their lists."""
    return union_all(
        [
            check_accepted_values(
                dim_account, "financial_statement_section", SECTIONS, "dim_account.financial_statement_section"
            ),
            check_accepted_values(dim_account, "statement_type", STATEMENT_TYPES, "dim_account.statement_type"),
            check_accepted_values(ledger, "source_company", companies, "fct_general_ledger.source_company"),
        ]
    )
