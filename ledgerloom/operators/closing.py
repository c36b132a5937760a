"""Month-end closing, group balances and the cash outlook."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import rank_within_groups
from ledgerloom.operators.versions import latest_version


def _sum_where(condition: Column, amount: Column, kind: str = "decimal(38,2)") -> Column:
    """Sum of ``amount`` over the rows that meet ``condition``; 0 when none does."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast(kind)


def month_end_close_report(ledger: DataFrame, trial_balance: DataFrame) -> DataFrame:
    """Key figures and ledger checks per company and month.

    Profit and loss figures cover the month; cash, receivables and payables are
    balances at its end.  The ledger is read once: rows are summed per entry and
    month, which also shows the entries that do not balance.
    """
    debit, credit = F.col("debit") - F.col("credit"), F.col("credit") - F.col("debit")
    section, kind = F.col("financial_statement_section"), F.col("account_type")
    figures = {
        "revenue": (section == "Revenue", credit),
        "expenses": (section == "Expenses", debit),
        "cash": (kind == "asset_cash", debit),
        "receivables": (kind == "asset_receivable", debit),
        "payables": (kind == "liability_payable", credit),
    }
    entries = ledger.groupBy("source_company", "posting_month", "move_id").agg(
        *(_sum_where(condition, amount).alias(name) for name, (condition, amount) in figures.items()),
        (F.sum("debit") != F.sum("credit")).alias("unbalanced"),
    )
    months = entries.groupBy("source_company", "posting_month").agg(
        *(F.sum(name).alias(name) for name in figures), F.count_if("unbalanced").alias("unbalanced_entries")
    )
    gaps = trial_balance.groupBy("source_company", "posting_month").agg(F.sum("net_balance").alias("gap"))
    upto = Window.partitionBy("source_company").orderBy("posting_month")
    return months.join(gaps, ["source_company", "posting_month"], "left").select(
        "source_company",
        "posting_month",
        F.col("revenue").cast("decimal(29,2)").alias("revenue"),
        F.col("expenses").cast("decimal(29,2)").alias("expenses"),
        (F.col("revenue") - F.col("expenses")).cast("decimal(30,2)").alias("net_income"),
        *(F.sum(name).over(upto).cast("decimal(38,2)").alias(name) for name in ("cash", "receivables", "payables")),
        "unbalanced_entries",
        F.coalesce("gap", F.lit(0)).cast("decimal(38,2)").alias("trial_balance_gap"),
    )


def intercompany_elimination(ledger: DataFrame, companies: DataFrame) -> DataFrame:
    """Group balances per account code and month, without business between the group's own companies.

    A ledger row is intercompany when its partner is one of the legal entities
    listed by the same company database.  Rows are summed per partner first.
    """
    parties = (
        companies.where(F.col("partner_id").isNotNull())
        .select("source_company", "partner_id", F.lit(True).alias("in_group"))
        .distinct()
    )
    per_partner = ledger.groupBy(
        "source_company", "partner_id", F.trim("account_code").alias("account_code"), "posting_month"
    ).agg(F.sum("balance").alias("balance"), F.count(F.lit(1)).alias("lines"))
    inside = F.coalesce("in_group", F.lit(False))
    summed = (
        per_partner.join(parties, ["source_company", "partner_id"], "left")
        .groupBy("account_code", "posting_month")
        .agg(
            F.coalesce(F.sum("balance"), F.lit(0)).cast("decimal(28,2)").alias("gross_balance"),
            _sum_where(inside, F.col("balance"), "decimal(28,2)").alias("intercompany_balance"),
            F.coalesce(F.sum(F.when(inside, F.col("lines"))), F.lit(0)).cast("bigint").alias("intercompany_lines"),
        )
    )
    return summed.select(
        "account_code",
        "posting_month",
        "gross_balance",
        "intercompany_balance",
        (F.col("gross_balance") - F.col("intercompany_balance")).cast("decimal(29,2)").alias("group_balance"),
        "intercompany_lines",
    )


def liquidity_forecast_weekly(ledger: DataFrame, moves: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Expected cash per company and week, from cash at ``as_of`` and the due dates of open documents.

    Overdue documents count in the first week.  Weeks start on Monday and have
    no gaps up to the last week with an open document.
    """
    cutoff = F.lit(as_of)
    due = F.col("amount_due_signed")
    unpaid = F.col("payment_state").isNull() | (F.col("payment_state") != "paid")
    open_documents = moves.where((F.col("posting_date") <= cutoff) & (F.col("move_type") != "entry") & (due != 0) & unpaid)
    week = F.trunc(F.greatest(F.coalesce("due_date", "posting_date"), cutoff), "week")
    weekly = open_documents.groupBy("source_company", week.alias("week_start")).agg(
        _sum_where(due > 0, due, "decimal(28,2)").alias("inflow"), _sum_where(due < 0, -due, "decimal(28,2)").alias("outflow")
    )
    every_week = F.sequence(F.trunc(cutoff, "week"), F.max("week_start"), F.expr("interval 7 days"))
    weeks = weekly.groupBy("source_company").agg(every_week.alias("weeks")).select("source_company", F.explode("weeks").alias("week_start"))
    cash = (
        ledger.where((F.col("account_type") == "asset_cash") & (F.col("posting_date") <= cutoff))
        .groupBy("source_company")
        .agg(F.sum(F.col("debit") - F.col("credit")).alias("opening"))
    )
    flows = weeks.join(weekly, ["source_company", "week_start"], "left").join(cash, "source_company", "left")
    flows = flows.fillna(0, ["inflow", "outflow", "opening"])
    upto = Window.partitionBy("source_company").orderBy("week_start")
    closing = F.col("opening") + F.sum(F.col("inflow") - F.col("outflow")).over(upto)
    return flows.select("source_company", "week_start", "inflow", "outflow", closing.cast("decimal(38,2)").alias("closing_cash"))


def open_item_matching(journal_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Pairs of open debit and credit lines of one partner, account and amount that carry no matching number.

    Debits and credits of equal amount are numbered by date, and equal numbers
    meet, so every line is used at most once and no group is paired with itself.
    """
    columns = ["source_company", "id", "account_id", "partner_id", "date", "balance"]
    tables = {"account_move_line": journal_lines, "open_payment_line": payment_lines}
    needed = [*columns, "write_date", "parent_state", "account_internal_type", "matching_number"]
    is_open = (
        (F.col("parent_state") == "posted")
        & F.col("account_internal_type").isin("receivable", "payable")
        & F.col("matching_number").isNull()
        & (F.col("balance") != 0)
        & F.col("account_id").isNotNull()
        & F.col("partner_id").isNotNull()
    )
    first, second = (
        latest_version(lines.select(needed)).where(is_open).select(*columns, F.lit(name).alias("table"))
        for name, lines in tables.items()
    )
    items = first.union(second).withColumn("amount", F.abs("balance")).withColumn("is_debit", F.col("balance") > 0)
    same = ["source_company", "account_id", "partner_id", "amount"]
    numbered = rank_within_groups(items, [*same, "is_debit"], [F.col(name).asc() for name in ("date", "table", "id")], "place")

    def side(name: str, chosen: Column) -> DataFrame:
        return numbered.where(chosen).select(
            *same,
            "place",
            F.col("table").alias(f"{name}_table"),
            F.col("id").alias(f"{name}_line_id"),
            F.col("date").alias(f"{name}_date"),
        )

    pairs = side("debit", F.col("is_debit")).join(side("credit", ~F.col("is_debit")), [*same, "place"])
    return pairs.select(
        "source_company",
        "debit_table",
        "debit_line_id",
        "credit_table",
        "credit_line_id",
        "account_id",
        "partner_id",
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.datediff("credit_date", "debit_date").alias("days_apart"),
    )


def year_end_closing(ledger: DataFrame) -> DataFrame:
    """Closing of every company's fiscal years, with one row per account and one for retained earnings.

    Balances are debit minus credit.  Balance sheet accounts carry theirs into
    each later year in which the company posts.  All other accounts, unknown ones
    included, are closed into retained earnings, so closing entries add up to zero.
    """
    years = ledger.select("source_company", "fiscal_year").distinct()
    carried = F.coalesce(F.col("statement_type") == "Balance Sheet", F.lit(False)).alias("carried")
    moved = ledger.groupBy("source_company", "fiscal_year", "account_id", carried).agg(
        F.sum(F.col("debit") - F.col("credit")).cast("decimal(38,2)").alias("movement")
    ).select("source_company", "fiscal_year", "account_id", "carried", "movement")
    none = F.lit(0).cast("decimal(38,2)")
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("fiscal_year").rowsBetween(Window.unboundedPreceding, -1)

    # A row of zero for every year from an account's first one on keeps its balance alive.
    first = moved.where("carried").groupBy("source_company", "account_id").agg(F.min("fiscal_year").alias("first_year"))
    idle = first.join(years, "source_company").where("fiscal_year >= first_year").select("source_company", "fiscal_year", "account_id", none.alias("movement"))
    balances = (
        moved.where("carried").drop("carried").unionByName(idle)
        .groupBy("source_company", "fiscal_year", "account_id").agg(F.sum("movement").cast("decimal(38,2)").alias("movement"))
        .withColumn("opening_balance", F.sum("movement").over(earlier("source_company", "account_id")))
        .withColumns({"row_type": F.lit("balance sheet"), "closing_entry": none})
    )
    results = moved.where("not carried").drop("carried")
    closed = results.withColumns({"row_type": F.lit("income statement"), "opening_balance": none, "closing_entry": -F.col("movement")})
    retained = (
        results.select("source_company", "fiscal_year", "movement").unionByName(years.withColumn("movement", none))
        .groupBy("source_company", "fiscal_year").agg(F.sum("movement").cast("decimal(38,2)").alias("closing_entry"))
        .withColumn("opening_balance", F.sum("closing_entry").over(earlier("source_company")))
        .withColumns({"row_type": F.lit("retained earnings"), "account_id": F.lit(None).cast("bigint"), "movement": none})
    )
    amounts = {name: F.coalesce(name, none).cast("decimal(38,2)") for name in ("opening_balance", "movement", "closing_entry")}
    return (
        balances.unionByName(closed).unionByName(retained)
        .select("source_company", F.col("fiscal_year").cast("int"), "row_type", "account_id", *(value.alias(name) for name, value in amounts.items()))
        .withColumn("closing_balance", F.expr("opening_balance + movement + closing_entry").cast("decimal(38,2)"))
    )


#: Account types of investing and financing.  Depreciation stands beside the assets that it writes down.
INVESTING = ("asset_fixed", "asset_non_current", "expense_depreciation")
FINANCING = ("liability_non_current", "equity", "equity_unaffected")


def cash_flow_statement(ledger: DataFrame) -> DataFrame:
    """Change in cash per company and month, explained by the activities on all other accounts.

    ``unexplained`` is what remains where a month's debits and credits differ.
    """
    kind = F.col("account_type")
    activity = (
        F.when(kind == "asset_cash", "cash").when(kind.isin(*INVESTING), "investing").when(kind.isin(*FINANCING), "financing").otherwise("operating")
    )
    received = F.col("credit") - F.col("debit")
    total = lambda name: F.coalesce(F.sum(F.when(activity == name, received)), F.lit(0)).cast("decimal(38,2)").alias(name)
    monthly = ledger.groupBy("source_company", "posting_month").agg(*map(total, ("cash", "operating", "investing", "financing")))
    so_far = Window.partitionBy("source_company").orderBy("posting_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    amount = lambda text: F.expr(text).cast("decimal(38,2)")
    return monthly.withColumn("closing_cash", (-F.sum("cash").over(so_far)).cast("decimal(38,2)")).select(
        "source_company",
        "posting_month",
        amount("closing_cash + cash").alias("opening_cash"),
        "operating",
        "investing",
        "financing",
        amount("-cash - operating - investing - financing").alias("unexplained"),
        "closing_cash",
    )
