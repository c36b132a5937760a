"""Integrity checks on the general ledger and its sources.

Every check aggregates before it joins, so a hot key (one entry, account or
partner holding a large share of the lines) is reduced map-side and never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.periods import month_start
from ledgerloom.operators.joins import join_spreading_hot_keys
from ledgerloom.operators.versions import latest_version


def unbalanced_entries(ledger: DataFrame) -> DataFrame:
    """Posted entries whose debits and credits differ (exact decimals, no tolerance)."""
    return (
        ledger.groupBy("source_company", "move_id", "move_name")
        .agg(
            F.sum("debit").alias("total_debit"),
            F.sum("credit").alias("total_credit"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .where(F.col("total_debit") != F.col("total_credit"))
        .select(
            "source_company",
            "move_id",
            "move_name",
            "total_debit",
            "total_credit",
            (F.col("total_debit") - F.col("total_credit")).cast("decimal(29,2)").alias("difference"),
            "line_count",
        )
    )


def ledger_to_source_variance(moves: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices and bills whose header amounts differ from the sums of their journal lines.

    Tax lines are compared with the tax, payment term lines with the total and
    all other lines with the untaxed amount; missing amounts and lines count as 0.
    """
    tax = F.coalesce(F.col("display_type") == "tax", F.lit(False))
    term = F.coalesce(F.col("display_type") == "payment_term", F.lit(False))
    credit, debit = F.col("credit") - F.col("debit"), F.col("debit") - F.col("credit")
    sums = lines.groupBy("source_company", "move_id").agg(
        F.sum(F.when(~tax & ~term, credit)).alias("lines_untaxed"),
        F.sum(F.when(tax, credit)).alias("lines_tax"),
        F.sum(F.when(term, debit)).alias("lines_total"),
    )
    headers = moves.where(F.col("move_type") != "entry")
    zero = F.lit(0)
    amounts = []
    for part in ("untaxed", "tax", "total"):
        header, own = F.coalesce(f"amount_{part}_signed", zero), F.coalesce(f"lines_{part}", zero)
        amounts += [header.cast("decimal(18,2)").alias(f"header_{part}"), own.cast("decimal(29,2)").alias(f"lines_{part}")]
    compared = headers.join(sums, ["source_company", "move_id"], "left").select(
        "source_company", "move_id", "move_name", "move_type", *amounts
    )
    return compared.where("header_untaxed != lines_untaxed or header_tax != lines_tax or header_total != lines_total")


def trial_balance_zero_check(trial_balance: DataFrame) -> DataFrame:
    """Company months whose trial balance does not net to exactly zero."""
    return (
        trial_balance.groupBy("source_company", "posting_month")
        .agg(F.sum("net_balance").cast("decimal(38,2)").alias("net"), F.count(F.lit(1)).alias("accounts"))
        .where(F.col("net") != 0)
    )


def orphan_ledger_lines(lines: DataFrame, raw_moves: DataFrame) -> DataFrame:
    """Posted lines the ledger drops: header missing, or header not posted.

    ``lines`` are the staged lines; ``raw_moves`` the raw header extract,
    reduced here to its latest version in every state.
    """
    headers = latest_version(raw_moves.select("source_company", "id", "state", "write_date")).select(
        "source_company", F.col("id").alias("move_id"), F.col("state").alias("_header_state"), F.lit(True).alias("_found")
    )
    own = lines.select("source_company", "gl_line_id", "move_id", "posting_date", "debit", "credit")
    joined = join_spreading_hot_keys(own, headers, ["source_company", "move_id"], "left")
    reason = (
        F.when(F.col("_found").isNull(), F.lit("missing header"))
        .when(F.col("_header_state").isNull(), F.lit("header NULL"))
        .otherwise(F.concat(F.lit("header "), F.col("_header_state")))
    )
    return joined.where(
        F.col("_found").isNull() | F.col("_header_state").isNull() | (F.col("_header_state") != "posted")
    ).select("source_company", "gl_line_id", "move_id", "posting_date", "debit", "credit", reason.alias("reason"))


# (child table, foreign id column, referenced table)
RELATIONS: tuple[tuple[str, str, str], ...] = (
    ("account_move_line", "move_id", "account_move"),
    ("account_move_line", "account_id", "account_account"),
    ("account_move_line", "partner_id", "res_partner"),
    ("account_move_line", "product_id", "product_product"),
    ("account_move_line", "stock_move_id", "stock_move"),
    ("sale_order", "partner_id", "res_partner"),
    ("sale_order_line", "order_id", "sale_order"),
    ("sale_order_line", "product_id", "product_product"),
    ("stock_move", "product_id", "product_product"),
)


def referential_integrity_report(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Per relation: non-NULL foreign ids checked and those with no target row in the same company.

    Each child table is deduplicated once and gives the ids of all its relations
    in one pass.  Rows are counted per distinct id before the join, so an id that
    many rows share counts once there.
    """
    references = []
    for child in dict.fromkeys(child for child, _, _ in RELATIONS):
        ids = [
            F.struct(
                F.lit(f"{child}.{column}").alias("relation"),
                F.lit(parent).alias("target"),
                F.col(column).cast("bigint").alias("ref"),
            )
            for table, column, parent in RELATIONS
            if table == child
        ]
        references.append(latest_version(extracts[child]).select("source_company", F.inline(F.array(*ids))))
    counted = (
        reduce(DataFrame.unionByName, references)
        .where(F.col("ref").isNotNull())
        .groupBy("source_company", "relation", "target", "ref")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    targets = reduce(
        DataFrame.unionByName,
        (
            extracts[parent].select("source_company", F.lit(parent).alias("target"), F.col("id").cast("bigint").alias("ref"))
            for parent in dict.fromkeys(parent for _, _, parent in RELATIONS)
        ),
    )
    found = targets.distinct().withColumn("found", F.lit(True))
    checked = counted.join(found, ["source_company", "target", "ref"], "left")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).cast("bigint")

    report = []
    for child, column, _ in RELATIONS:
        own = F.col("relation") == f"{child}.{column}"
        report.append(
            F.struct(
                F.lit(f"{child}.{column}").alias("relation"),
                total(own).alias("checked_rows"),
                total(own & F.col("found").isNull()).alias("dangling_rows"),
            )
        )
    return checked.agg(F.array(*report).alias("report")).select(F.inline("report"))


def late_postings(lines: DataFrame, days: int = 31) -> DataFrame:
    """Company months with lines entered more than ``days`` days after their posting date."""
    late = lines.where(
        F.col("created_at") > F.date_add(F.col("posting_date"), days).cast("timestamp_ntz")
    )
    return late.groupBy("source_company", month_start("posting_date").alias("posting_month")).agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.sum("debit").alias("late_debit"),
        F.max(F.datediff(F.col("created_at").cast("date"), F.col("posting_date"))).cast("int").alias("max_delay_days"),
    )


def reconciliation_groups(ledger: DataFrame) -> DataFrame:
    """Per matching number: lines, entries, net balance, whether it nets to zero, partners."""
    return (
        ledger.where(F.col("matching_number").isNotNull())
        .groupBy("source_company", "matching_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("move_id").alias("entries"),
            F.sum("balance").alias("net"),
            F.countDistinct("partner_id").alias("partners"),
        )
        .select(
            "source_company",
            "matching_number",
            "lines",
            "entries",
            "net",
            (F.col("net") == 0).alias("balanced"),
            "partners",
        )
    )
