"""Landing the declared company tables that the marts do not read.

Journals, pickings, locations, product templates, currencies, purchase
orders and purchase order lines are declared sources of every company
database but feed no mart.  When their extracts are available they are
landed as they are (latest version of each record).  When they are not, the landing job reconstructs each table's keys and
usage from the references that the read extracts hold (for example every
``journal_id`` of the journal entries), so downstream users get a complete
list of the entities the warehouse refers to.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerloom.operators.versions import latest_version
from ledgerloom.sources.extracts import extract_path
from ledgerloom.sources.schemas import UNREAD_SOURCE_TABLES

# Names of the stock location roles used by the inventory marts.
LOCATION_ROLES = {8: "vendors", 9: "customers", 12: "main stock", 13: "output", 14: "inventory adjustment", 15: "scrap"}


def _roles(column: str):
    expr = None
    for location_id, role in LOCATION_ROLES.items():
        expr = (F.when(F.col(column) == location_id, role) if expr is None else expr.when(F.col(column) == location_id, role))
    return expr


def derived_unread_sources(extracts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Key tables of the unread sources, rebuilt from the references in the read extracts."""
    moves = latest_version(extracts["account_move"])
    lines = latest_version(extracts["account_move_line"])
    stock = latest_version(extracts["stock_move"])
    products = latest_version(extracts["product_product"])
    companies = latest_version(extracts["res_company"])

    journals = (
        moves.where(F.col("journal_id").isNotNull())
        .groupBy("source_company", F.col("journal_id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.array_join(F.array_sort(F.collect_set("move_type")), ",").alias("move_types"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    pickings = (
        stock.where(F.col("picking_id").isNotNull())
        .groupBy("source_company", F.col("picking_id").alias("id"))
        .agg(
            F.min("reference").alias("name"),
            F.min("picking_type_id").alias("picking_type_id"),
            F.min("origin").alias("origin"),
            F.count(F.lit(1)).alias("moves"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    ends = stock.select(
        "source_company",
        F.explode(
            F.array(
                F.struct(F.col("location_id").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("in")),
                F.struct(F.col("location_dest_id").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("in")),
            )
        ).alias("_end"),
    ).select("source_company", "_end.*")
    locations = (
        ends.where(F.col("id").isNotNull())
        .groupBy("source_company", "id")
        .agg(F.sum("out").alias("moves_out"), F.sum("in").alias("moves_in"))
        .withColumn("role", _roles("id"))
    )
    templates = products.groupBy("source_company", F.col("product_tmpl_id").alias("id")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.count_if(F.coalesce(F.col("active"), F.lit(False))).alias("active_variants"),
    )
    currency_refs = reduce(
        DataFrame.unionByName,
        [
            companies.select("source_company", F.col("currency_id").alias("id"), F.lit("res_company").alias("used_by")),
            moves.select("source_company", F.col("currency_id").alias("id"), F.lit("account_move").alias("used_by")),
            lines.select("source_company", F.col("currency_id").alias("id"), F.lit("account_move_line").alias("used_by")),
        ],
    )
    currencies = (
        currency_refs.where(F.col("id").isNotNull())
        .groupBy("source_company", "id")
        .agg(
            F.count(F.lit(1)).alias("references"),
            F.array_join(F.array_sort(F.collect_set("used_by")), ",").alias("used_by"),
        )
    )
    purchase_lines = (
        lines.where(F.col("purchase_line_id").isNotNull())
        .groupBy("source_company", F.col("purchase_line_id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("bill_lines"),
            F.sum("debit").alias("billed_debit"),
            F.sum("credit").alias("billed_credit"),
            F.min("product_id").alias("product_id"),
        )
    )
    return {
        "account_journal": journals,
        "stock_picking": pickings,
        "stock_location": locations,
        "product_template": templates,
        "res_currency": currencies,
        "purchase_order_line": purchase_lines,
    }


def read_unread_extract(spark: SparkSession, source_dir: str, table: str) -> DataFrame | None:
    """An extract of a declared-but-unread table as landed, or None when there is none.

    Its columns are not declared, so the extract is taken as it is; it must
    carry ``source_company`` and ``id``, and is reduced to the latest version
    of every record when it has a ``write_date``.
    """
    try:
        df = spark.read.parquet(extract_path(source_dir, table))
    except AnalysisException:
        return None
    missing = {"source_company", "id"} - set(df.columns)
    if missing:
        raise ValueError(f"{table}: extract lacks {sorted(missing)}")
    return latest_version(df) if "write_date" in df.columns else df.dropDuplicates(["source_company", "id"])


def unread_sources(spark: SparkSession, source_dir: str, extracts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each unread source table: its own extract when landed, else rebuilt from references.

    A table that has neither (purchase orders, when no extract is landed) is
    left out.
    """
    derived = derived_unread_sources(extracts)
    out = {}
    for table in UNREAD_SOURCE_TABLES:
        landed = read_unread_extract(spark, source_dir, table)
        if landed is not None:
            out[table] = landed
        elif table in derived:
            out[table] = derived[table]
    return out
