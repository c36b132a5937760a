"""Reconciliations of operational marts against the general ledger.

Each returns the failing rows; an empty result means the check passes.
Both sides are aggregated to one row per company (and month) before the
full outer join, so the join itself is tiny whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.sales import CONFIRMED_STATES

COGS_ACCOUNT_TYPES = ("expense_direct_cost", "expense")


def sales_vs_revenue(sales_orders: DataFrame, ledger: DataFrame, max_pct: float | None = 5.0) -> DataFrame:
    """Companies whose confirmed order totals differ from ledger revenue by more than ``max_pct`` percent.

    ``variance_pct`` is 0 when sales are 0 and negative when sales are
    negative; exactly ``max_pct`` passes.  ``max_pct=None`` returns every
    company.
    """
    sales = (
        sales_orders.where(F.col("order_state").isin(*CONFIRMED_STATES))
        .groupBy("source_company")
        .agg(F.sum("amount_total").alias("sales_total"))
    )
    revenue = (
        ledger.where(F.col("financial_statement_section") == "Revenue")
        .groupBy("source_company")
        .agg(F.sum(F.col("credit") - F.col("debit")).alias("gl_revenue"))
    )
    both = sales.join(revenue, ["source_company"], "full")
    s = F.coalesce(F.col("sales_total"), F.lit(0)).cast("decimal(28,2)")
    r = F.coalesce(F.col("gl_revenue"), F.lit(0)).cast("decimal(29,2)")
    variance = F.abs(s - r).cast("decimal(30,2)")
    result = both.select(
        "source_company",
        s.alias("sales_total"),
        r.alias("gl_revenue"),
        variance.alias("variance"),
    ).withColumn(
        "variance_pct",
        # one division of two exactly representable whole numbers, so the
        # percentage is the correctly rounded value of the exact quotient
        F.when(F.col("sales_total") == 0, F.lit(0.0)).otherwise(
            (F.col("variance") * 10000).cast("double") / (F.col("sales_total") * 100).cast("double")
        ),
    )
    if max_pct is not None:
        result = result.where(F.col("variance_pct") > F.lit(float(max_pct)))
    return result


def inventory_vs_cogs(
    movements: DataFrame,
    ledger: DataFrame,
    max_variance: float | None = 10_000,
    code_prefix: str = "5",
) -> DataFrame:
    """Company months whose outgoing stock value differs from COGS by more than ``max_variance``.

    COGS is debit minus credit on direct-cost and expense accounts whose
    code starts with ``code_prefix``.  A month present on one side only is
    compared with 0.  Sorted by company and period, NULLs last.
    """
    stock = (
        movements.groupBy("source_company", F.col("movement_month").alias("period"))
        .agg(
            F.sum(
                F.when(F.col("movement_type") == "Outgoing", F.col("movement_value")).otherwise(
                    F.lit(0).cast("decimal(37,8)")
                )
            ).alias("stock_outgoing")
        )
    )
    cogs = (
        ledger.where(
            F.col("account_type").isin(*COGS_ACCOUNT_TYPES) & F.col("account_code").startswith(code_prefix)
        )
        .groupBy("source_company", F.col("posting_month").alias("period"))
        .agg(F.sum(F.col("debit") - F.col("credit")).alias("gl_cogs"))
    )
    both = stock.join(cogs, ["source_company", "period"], "full")
    so = F.coalesce(F.col("stock_outgoing"), F.lit(0)).cast("decimal(38,8)")
    gc = F.coalesce(F.col("gl_cogs"), F.lit(0)).cast("decimal(29,2)")
    # With 37 digits on both sides the difference keeps all eight decimals.
    gap = F.abs(so.cast("decimal(37,8)") - gc.cast("decimal(37,8)"))
    result = both.select(
        "source_company",
        "period",
        so.alias("stock_outgoing"),
        gc.alias("gl_cogs"),
        gap.cast("decimal(38,8)").alias("variance"),
    )
    if max_variance is not None:
        result = result.where(F.col("variance") > F.lit(max_variance))
    return result.orderBy(F.col("source_company").asc_nulls_last(), F.col("period").asc_nulls_last())
