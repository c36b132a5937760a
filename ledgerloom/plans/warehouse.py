"""The warehouse: staged views, marts, checks and the build that publishes them.

:class:`Warehouse` wires the operators together lazily from a mapping of raw
extracts.  Every property is a DataFrame whose plan starts at the extracts,
so a single mart can be computed without building the others.
:func:`build_warehouse` publishes the marts in dependency order and has each
downstream mart read the *stored* upstream mart, so the ledger is computed
once and read back by its six consumers instead of being recomputed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT_CONFIG, WarehouseConfig
from ledgerloom.operators import finance, inventory, quality, reconcile, sales, staging
from ledgerloom.plans.publish import new_build_id, publish_table, publish_view
from ledgerloom.sources.extracts import load_extracts

MARTS: tuple[str, ...] = (
    "dim_account",
    "fct_general_ledger",
    "fct_trial_balance",
    "fct_sales_orders",
    "dim_customers",
    "bridge_sales_to_gl",
    "fct_stock_movements",
    "bridge_stock_to_gl",
)
CORE_MARTS: tuple[str, ...] = ("dim_account", "fct_general_ledger", "fct_trial_balance")

# Catalog descriptions of the published marts.
MART_DESCRIPTIONS: dict[str, str] = {
    "dim_account": "Chart of accounts with statement section, statement type, normal balance and level",
    "fct_general_ledger": "Every posted journal line with its posted header, account attributes and periods",
    "fct_trial_balance": "Monthly debit, credit and signed balance per company and account, with year-to-date balance",
    "fct_sales_orders": "Sales orders with customer details and matching posted customer invoices, one row per invoice",
    "dim_customers": "Active customers with lifetime order metrics, ledger revenue and spend segment",
    "bridge_sales_to_gl": "Sales orders linked to every ledger line of their customer invoices; order_total repeats",
    "fct_stock_movements": "Completed stock moves with SKU, direction relative to the vendor location and value",
    "bridge_stock_to_gl": "Completed stock moves linked to their valuation ledger lines; stock_move_value repeats",
}

# Parquet writer options per mart: bloom filters on keys looked up one at a time.
MART_OPTIONS: dict[str, dict[str, str]] = {
    "fct_general_ledger": {"parquet.bloom.filter.enabled#gl_line_key": "true"},
    "bridge_sales_to_gl": {"parquet.bloom.filter.enabled#order_number": "true"},
}

# File layout of each published mart: (partition folders, clustering columns).
MART_LAYOUT: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "dim_account": ((), ()),
    "fct_general_ledger": (("source_company", "fiscal_year"), ("posting_date", "gl_line_id")),
    "fct_trial_balance": ((), ()),
    "fct_sales_orders": (("source_company",), ("order_date", "sale_order_id")),
    "dim_customers": (("source_company",), ("customer_key",)),
    "bridge_sales_to_gl": ((), ("source_company", "order_number")),
    "fct_stock_movements": (("source_company",), ("scheduled_date", "stock_move_id")),
    "bridge_stock_to_gl": ((), ("source_company", "stock_move_id")),
}


def fixed_build_time() -> Column:
    """One timestamp literal for every mart of a build."""
    return F.lit(datetime.now(timezone.utc)).cast("timestamp")


class Warehouse:
    """Lazy staged tables and marts over raw company extracts."""

    def __init__(
        self,
        extracts: Mapping[str, DataFrame],
        config: WarehouseConfig = DEFAULT_CONFIG,
        loaded_at: Column | None = None,
    ) -> None:
        self.extracts = extracts
        self.config = config
        self.loaded_at = fixed_build_time() if loaded_at is None else loaded_at
        self._staged: dict[str, DataFrame] = {}
        self._overrides: dict[str, DataFrame] = {}
        self._laid_out: set[str] = set()

    @classmethod
    def from_directory(
        cls, spark: SparkSession, source_dir: str, config: WarehouseConfig = DEFAULT_CONFIG
    ) -> "Warehouse":
        return cls(load_extracts(spark, source_dir), config)

    # staging -----------------------------------------------------------
    def staged(self, name: str) -> DataFrame:
        if name not in self._staged:
            self._staged[name] = staging.staged(name, self.extracts)
        return self._staged[name]

    def mart(self, name: str) -> DataFrame:
        """A mart, read from its stored version when this build published it."""
        if name in self._overrides:
            return self._overrides[name]
        return getattr(self, f"_{name}")

    def use_stored(self, name: str, df: DataFrame, laid_out: bool = False) -> None:
        """Have downstream marts read ``df`` (a stored mart) instead of recomputing it.

        ``laid_out`` tells that it is stored in the layout of published marts.
        """
        self._overrides[name] = df
        (self._laid_out.add if laid_out else self._laid_out.discard)(name)

    def is_laid_out(self, name: str) -> bool:
        """Whether a mart is read from a table in the layout of published marts."""
        return name in self._laid_out

    # marts -------------------------------------------------------------
    @cached_property
    def _dim_account(self) -> DataFrame:
        return finance.dim_account(self.staged("stg_account_account"), self.loaded_at)

    @cached_property
    def _fct_general_ledger(self) -> DataFrame:
        return finance.fct_general_ledger(
            self.staged("stg_account_move_line"),
            self.staged("stg_account_move"),
            self.mart("dim_account"),
            self.loaded_at,
            self.config.max_broadcast_accounts,
        )

    @cached_property
    def _fct_trial_balance(self) -> DataFrame:
        return finance.fct_trial_balance(self.mart("fct_general_ledger"), self.loaded_at)

    @cached_property
    def _fct_sales_orders(self) -> DataFrame:
        return sales.fct_sales_orders(
            self.staged("stg_sale_order"),
            self.staged("stg_res_partner"),
            self.staged("stg_account_move"),
            self.loaded_at,
        )

    @cached_property
    def _dim_customers(self) -> DataFrame:
        return sales.dim_customers(
            self.staged("stg_res_partner"),
            self.mart("fct_sales_orders"),
            self.mart("fct_general_ledger"),
            self.config.segment_bands,
            self.loaded_at,
        )

    @cached_property
    def _bridge_sales_to_gl(self) -> DataFrame:
        return sales.bridge_sales_to_gl(self.staged("stg_sale_order"), self.mart("fct_general_ledger"))

    @cached_property
    def _fct_stock_movements(self) -> DataFrame:
        return inventory.fct_stock_movements(
            self.staged("stg_stock_move"),
            self.staged("stg_product_product"),
            self.config.vendor_location_id,
            self.loaded_at,
        )

    @cached_property
    def _bridge_stock_to_gl(self) -> DataFrame:
        return inventory.bridge_stock_to_gl(self.mart("fct_stock_movements"), self.mart("fct_general_ledger"))

    # shortcuts ---------------------------------------------------------
    dim_account = property(lambda self: self.mart("dim_account"))
    fct_general_ledger = property(lambda self: self.mart("fct_general_ledger"))
    fct_trial_balance = property(lambda self: self.mart("fct_trial_balance"))
    fct_sales_orders = property(lambda self: self.mart("fct_sales_orders"))
    dim_customers = property(lambda self: self.mart("dim_customers"))
    bridge_sales_to_gl = property(lambda self: self.mart("bridge_sales_to_gl"))
    fct_stock_movements = property(lambda self: self.mart("fct_stock_movements"))
    bridge_stock_to_gl = property(lambda self: self.mart("bridge_stock_to_gl"))

    # reconciliations and checks -------------------------------------------
    def sales_vs_revenue(self) -> DataFrame:
        return reconcile.sales_vs_revenue(
            self.fct_sales_orders, self.fct_general_ledger, self.config.sales_gap_max_pct
        )

    def inventory_vs_cogs(self) -> DataFrame:
        return reconcile.inventory_vs_cogs(
            self.fct_stock_movements,
            self.fct_general_ledger,
            self.config.cogs_gap_max_variance,
            self.config.cogs_code_prefix,
        )

    def test_results(self) -> DataFrame:
        """Failing-row count of every declared data test and both reconciliations."""
        dim, gl, tb = self.dim_account, self.fct_general_ledger, self.fct_trial_balance
        companies = self.config.companies

        def n_rows(label: str, violations: DataFrame) -> DataFrame:
            return violations.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(label).alias("test"), "failures"
            )

        def n_sum(label: str, violations: DataFrame, column: str) -> DataFrame:
            return violations.agg(F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias("failures")).select(
                F.lit(label).alias("test"), "failures"
            )

        parts = [
            n_rows("unique dim_account.account_key", quality.check_unique(dim, "account_key")),
            n_sum("not_null dim_account.account_key", quality.check_not_null(dim, "account_key"), "null_rows"),
            n_sum("not_null dim_account.account_code", quality.check_not_null(dim, "account_code"), "null_rows"),
            n_sum(
                "accepted_values dim_account.financial_statement_section",
                quality.check_accepted_values(dim, "financial_statement_section", quality.SECTIONS),
                "occurrences",
            ),
            n_sum(
                "accepted_values dim_account.statement_type",
                quality.check_accepted_values(dim, "statement_type", quality.STATEMENT_TYPES),
                "occurrences",
            ),
            n_rows("unique fct_general_ledger.gl_line_key", quality.check_unique(gl, "gl_line_key")),
            n_sum(
                "not_null fct_general_ledger.gl_line_key", quality.check_not_null(gl, "gl_line_key"), "null_rows"
            ),
            n_sum(
                "not_null fct_general_ledger.source_company",
                quality.check_not_null(gl, "source_company"),
                "null_rows",
            ),
            n_sum(
                "accepted_values fct_general_ledger.source_company",
                quality.check_accepted_values(gl, "source_company", companies),
                "occurrences",
            ),
            n_sum(
                "not_null fct_trial_balance.account_key", quality.check_not_null(tb, "account_key"), "null_rows"
            ),
            n_rows("sales_vs_revenue", self.sales_vs_revenue()),
            n_rows("inventory_vs_cogs", self.inventory_vs_cogs()),
        ]
        return quality.union_all(parts).select(
            "test", F.col("failures").cast("bigint").alias("failures"), (F.col("failures") == 0).alias("passed")
        )


def publish_staging(warehouse: Warehouse) -> None:
    """Expose the nine staged tables as session views named after them."""
    for name in staging.STAGING:
        publish_view(warehouse.staged(name), name)


def build_warehouse(
    spark: SparkSession,
    warehouse: Warehouse,
    marts: Iterable[str] = MARTS,
    database: str = "marts",
    build_id: str | None = None,
) -> DataFrame:
    """Publish ``marts`` in dependency order; return (mart, row_count) of the stored tables.

    Each mart is written as a new table version and its view is repointed
    only after the write commits, so readers never see a half-built mart.
    Downstream marts read the stored upstream version, which also cuts the
    lineage of long plans.
    """
    build_id = build_id or new_build_id()
    wanted = [m for m in MARTS if m in set(marts)]
    publish_staging(warehouse)
    published: dict[str, DataFrame] = {}
    for name in wanted:
        partition_by, cluster_by = MART_LAYOUT[name]
        stored = publish_table(
            spark,
            warehouse.mart(name),
            name,
            database=database,
            build_id=build_id,
            partition_by=partition_by,
            cluster_by=cluster_by,
            options=MART_OPTIONS.get(name),
            comment=MART_DESCRIPTIONS.get(name),
            laid_out=warehouse.is_laid_out(name),
        )
        warehouse.use_stored(name, stored, laid_out=True)
        published[name] = stored
    counts = [
        published[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart"), "row_count")
        for name in wanted
    ]
    return quality.union_all(counts)


def load_warehouse(spark: SparkSession, source_dir: str, config: WarehouseConfig = DEFAULT_CONFIG) -> Warehouse:
    """A lazy warehouse over the extracts in ``source_dir``."""
    return Warehouse(load_extracts(spark, source_dir), config)


def open_published(spark: SparkSession, marts: Iterable[str] = MARTS, database: str = "marts") -> Warehouse:
    """A warehouse that reads the published ``marts`` of ``database`` and no raw extracts.

    Reports over it cost a scan of the marts they read.  Asking it for a mart
    that was not opened fails.
    """
    warehouse = Warehouse({})
    for name in marts:
        warehouse.use_stored(name, spark.table(f"{database}.{name}"))
    return warehouse
