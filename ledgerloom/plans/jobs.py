"""Job entry points: each takes a session and the folder of raw extracts.

A job reads the extracts it needs with their declared schemas, runs one
query of the warehouse, publishes what the query publishes (staged views,
mart tables) and returns the result as a DataFrame.  Parameters have the
documented defaults; call the operators directly for other values.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT_CONFIG
from ledgerloom.functions.money import cents_to_dollars as cents_to_dollars_expr
from ledgerloom.operators import (
    analytics,
    closing,
    costing,
    hierarchy,
    ledger_checks,
    master_data,
    purchasing,
    quality,
    receivables,
    reporting,
    sales,
    sales_analytics,
    sampling,
    stock,
)
from ledgerloom.operators.versions import latest_version
from ledgerloom.plans.audit import export_for_audit
from ledgerloom.plans.history import snapshot_history
from ledgerloom.plans.publish import new_build_id, publish_table, publish_view
from ledgerloom.plans.warehouse import (
    CORE_MARTS,
    MART_DESCRIPTIONS,
    MART_LAYOUT,
    MART_OPTIONS,
    MARTS,
    Warehouse,
    build_warehouse,
    open_published,
)
from ledgerloom.sources import landing, validation
from ledgerloom.sources.extracts import extract_path, load_extracts, read_extract
from ledgerloom.sources.schemas import SOURCE_TABLES

log = logging.getLogger(__name__)


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(load_extracts(spark, source_dir), DEFAULT_CONFIG)


def _staged_view(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return publish_view(_warehouse(spark, source_dir).staged(name), name)


def _published_mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Compute one mart (upstream marts stay lazy) and publish it as a new version."""
    warehouse = _warehouse(spark, source_dir)
    partition_by, cluster_by = MART_LAYOUT[name]
    stored = publish_table(
        spark,
        warehouse.mart(name),
        name,
        build_id=new_build_id(),
        partition_by=partition_by,
        cluster_by=cluster_by,
        options=MART_OPTIONS.get(name),
        comment=MART_DESCRIPTIONS.get(name),
    )
    _log_declared_checks(name, stored)
    return stored


def _log_declared_checks(name: str, stored: DataFrame) -> None:
    """Run the declared tests of a just-published mart; failures are logged, not raised."""
    checks = {
        "dim_account": lambda d: quality.union_all(
            [
                quality.check_unique(d, "account_key").select("checked"),
                quality.check_not_null(d, "account_key").where("null_rows > 0").select("checked"),
                quality.check_not_null(d, "account_code").where("null_rows > 0").select("checked"),
                quality.check_accepted_values(d, "financial_statement_section", quality.SECTIONS).select("checked"),
                quality.check_accepted_values(d, "statement_type", quality.STATEMENT_TYPES).select("checked"),
            ]
        ),
        "fct_general_ledger": lambda d: quality.union_all(
            [
                quality.check_unique(d, "gl_line_key").select("checked"),
                quality.check_not_null(d, "gl_line_key").where("null_rows > 0").select("checked"),
                quality.check_not_null(d, "source_company").where("null_rows > 0").select("checked"),
                quality.check_accepted_values(d, "source_company", DEFAULT_CONFIG.companies).select("checked"),
            ]
        ),
        "fct_trial_balance": lambda d: quality.check_not_null(d, "account_key")
        .where("null_rows > 0")
        .select("checked"),
    }
    if name in checks:
        failing = [r["checked"] for r in checks[name](stored).distinct().collect()]
        if failing:
            log.warning("mart %s fails declared tests on: %s", name, ", ".join(failing))


# staging -------------------------------------------------------------------
def stg_account_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged_view(spark, source_dir, "stg_account_account")


def stg_account_move(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged_view(spark, source_dir, "stg_account_move")


def stg_account_move_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged_view(spark, source_dir, "stg_account_move_line")


def stg_sale_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged_view(spark, source_dir, "stg_sale_order")


def stg_sale_order_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged_view(spark, source_dir, "stg_sale_order_line")


def stg_stock_move(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged_view(spark, source_dir, "stg_stock_move")


def stg_res_partner(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged_view(spark, source_dir, "stg_res_partner")


def stg_product_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged_view(spark, source_dir, "stg_product_product")


def stg_res_company(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged_view(spark, source_dir, "stg_res_company")


# marts ---------------------------------------------------------------------
def dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published_mart(spark, source_dir, "dim_account")


def fct_general_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published_mart(spark, source_dir, "fct_general_ledger")


def fct_trial_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published_mart(spark, source_dir, "fct_trial_balance").orderBy(
        F.col("source_company").asc_nulls_last(),
        F.col("account_code").asc_nulls_last(),
        F.col("posting_month").asc_nulls_last(),
    )


def fct_sales_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published_mart(spark, source_dir, "fct_sales_orders")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published_mart(spark, source_dir, "dim_customers")


def bridge_sales_to_gl(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published_mart(spark, source_dir, "bridge_sales_to_gl")


def fct_stock_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published_mart(spark, source_dir, "fct_stock_movements")


def bridge_stock_to_gl(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published_mart(spark, source_dir, "bridge_stock_to_gl")


def order_drill_through(
    spark: SparkSession, source_dir: str, order_number: str = "SO1003", company: str | None = None
) -> DataFrame:
    """Ledger lines behind one order number (default SO1003, every company)."""
    return sales.order_drill_through(_warehouse(spark, source_dir).bridge_sales_to_gl, order_number, company)


def published_order_drill_through(
    spark: SparkSession, order_number: str, company: str | None = None, database: str = "marts"
) -> DataFrame:
    """The same lookup on the bridge that the last build published: one filtered scan and no rebuild."""
    return sales.order_drill_through(open_published(spark, ("bridge_sales_to_gl",), database).bridge_sales_to_gl, order_number, company)


# reconciliations and checks --------------------------------------------------
def sales_vs_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).sales_vs_revenue()


def inventory_vs_cogs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).inventory_vs_cogs()


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return quality.unique_key_checks(w.dim_account, w.fct_general_ledger)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return quality.not_null_checks(w.dim_account, w.fct_general_ledger, w.fct_trial_balance)


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return quality.accepted_value_checks(w.dim_account, w.fct_general_ledger, w.config.companies)


def cents_to_dollars(spark: SparkSession, source_dir: str, precision: int = 2) -> DataFrame:
    """Ledger debits as integer cents (every raw row, repeats kept), converted back to amounts."""
    lines = read_extract(spark, extract_path(source_dir, "account_move_line"), "account_move_line")
    cents = lines.select(
        "source_company",
        F.col("id").alias("line_id"),
        (F.col("debit") * 100).cast("bigint").alias("cents"),
    )
    return cents.withColumn("amount", cents_to_dollars_expr("cents", precision))


# builds --------------------------------------------------------------------
def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage, build and publish all eight marts; (mart, row_count) of the stored tables."""
    return build_warehouse(spark, _warehouse(spark, source_dir), MARTS)


def core_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the chart of accounts, ledger and trial balance only."""
    return build_warehouse(spark, _warehouse(spark, source_dir), CORE_MARTS)


def quality_test_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then run every declared test and both reconciliations on the stored marts."""
    warehouse = _warehouse(spark, source_dir)
    build_warehouse(spark, warehouse, MARTS).collect()
    return warehouse.test_results()


def month_end_close_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the core marts, then report on the stored marts alone."""
    core_build(spark, source_dir).collect()
    return published_month_end_close(spark)


def published_month_end_close(spark: SparkSession, database: str = "marts") -> DataFrame:
    """Month-end report over marts that an earlier build published."""
    marts = open_published(spark, CORE_MARTS, database)
    return closing.month_end_close_report(marts.fct_general_ledger, marts.fct_trial_balance)


def source_history_snapshot(spark: SparkSession, source_dir: str, series: str | None = None) -> DataFrame:
    """Add the extracts' record versions to a stored history.

    ``series`` names the history, so that extracts landed in a new folder can
    continue an earlier one.  Without it every landing folder has its own.
    """
    series = series or hashlib.md5(source_dir.rstrip("/").encode()).hexdigest()[:8]
    return snapshot_history(spark, load_extracts(spark, source_dir), series)


# ledger checks and reports ---------------------------------------------------
def unbalanced_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_checks.unbalanced_entries(_warehouse(spark, source_dir).fct_general_ledger)


def trial_balance_zero_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_checks.trial_balance_zero_check(_warehouse(spark, source_dir).fct_trial_balance)


def orphan_ledger_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return ledger_checks.orphan_ledger_lines(w.staged("stg_account_move_line"), w.extracts["account_move"])


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_checks.referential_integrity_report(load_extracts(spark, source_dir))


def late_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_checks.late_postings(_warehouse(spark, source_dir).staged("stg_account_move_line"))


def reconciliation_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_checks.reconciliation_groups(_warehouse(spark, source_dir).fct_general_ledger)


def profit_and_loss_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.profit_and_loss_monthly(_warehouse(spark, source_dir).fct_general_ledger)


def balance_sheet_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.balance_sheet_month_end(_warehouse(spark, source_dir).fct_general_ledger)


def consolidated_trial_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.consolidated_trial_balance(_warehouse(spark, source_dir).fct_general_ledger)


def trial_balance_by_code_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.trial_balance_by_code_level(_warehouse(spark, source_dir).fct_general_ledger)


def vat_return_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.vat_return_monthly(_warehouse(spark, source_dir).fct_general_ledger)


def cash_movements_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.cash_movements_monthly(_warehouse(spark, source_dir).fct_general_ledger)


def journal_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.journal_summary(_warehouse(spark, source_dir).fct_general_ledger)


def currency_exposure_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.currency_exposure_monthly(_warehouse(spark, source_dir).fct_general_ledger)


def ledger_to_source_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return ledger_checks.ledger_to_source_variance(w.staged("stg_account_move"), w.staged("stg_account_move_line"))


def intercompany_elimination(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return closing.intercompany_elimination(w.fct_general_ledger, w.extracts["res_company"])


def cash_flow_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    return closing.cash_flow_statement(_warehouse(spark, source_dir).fct_general_ledger)


def year_end_closing(spark: SparkSession, source_dir: str) -> DataFrame:
    return closing.year_end_closing(_warehouse(spark, source_dir).fct_general_ledger)


def liquidity_forecast_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected cash by week as of 2024-12-31."""
    w = _warehouse(spark, source_dir)
    return closing.liquidity_forecast_weekly(w.fct_general_ledger, w.staged("stg_account_move"))


# receivables -------------------------------------------------------------------
def ar_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open receivables by due-date bucket as of 2024-12-31."""
    return receivables.ar_aging(_warehouse(spark, source_dir).fct_general_ledger)


def ap_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open payables by due-date bucket as of 2024-12-31."""
    return receivables.ap_aging(_warehouse(spark, source_dir).fct_general_ledger)


def dso_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivables.dso_monthly(_warehouse(spark, source_dir).fct_general_ledger)


def customer_payment_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivables.customer_payment_delay(_warehouse(spark, source_dir).fct_general_ledger)


def duplicate_invoice_suspects(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivables.duplicate_invoice_suspects(_warehouse(spark, source_dir).staged("stg_account_move"))


def unmatched_invoice_origins(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return receivables.unmatched_invoice_origins(w.staged("stg_account_move"), w.extracts["sale_order"])


def invoice_order_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return receivables.invoice_order_allocation(w.staged("stg_account_move"), w.staged("stg_sale_order"))


def open_item_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = load_extracts(spark, source_dir, ("account_move_line", "open_payment_line"))
    return closing.open_item_matching(tables["account_move_line"], tables["open_payment_line"])


# stock -----------------------------------------------------------------------
def stock_on_hand(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock.stock_on_hand(_warehouse(spark, source_dir).staged("stg_stock_move"))


def inventory_valuation_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock.inventory_valuation_monthly(_warehouse(spark, source_dir).fct_stock_movements)


def delivery_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock.delivery_punctuality(_warehouse(spark, source_dir).staged("stg_stock_move"))


def stock_moves_without_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return stock.stock_moves_without_valuation(w.fct_stock_movements, w.fct_general_ledger)


def stock_shortage_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    locations = read_extract(spark, extract_path(source_dir, "stock_location"), "stock_location")
    return stock.stock_shortage_forecast(_warehouse(spark, source_dir).staged("stg_stock_move"), locations)


def fifo_stock_costing(spark: SparkSession, source_dir: str) -> DataFrame:
    locations = read_extract(spark, extract_path(source_dir, "stock_location"), "stock_location")
    return costing.fifo_stock_costing(_warehouse(spark, source_dir).fct_stock_movements, locations)


def fct_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the purchase order mart and return what was stored."""
    w, bought = _warehouse(spark, source_dir), load_extracts(spark, source_dir, ("purchase_order",))
    orders = purchasing.fct_purchase_orders(bought["purchase_order"], w.staged("stg_res_partner"), w.fct_stock_movements)
    comment = "Purchase orders with vendor details and receipts, one row per order"
    layout = {"partition_by": ("source_company",), "cluster_by": ("order_date", "purchase_order_id")}
    return publish_table(spark, orders, "fct_purchase_orders", comment=comment, **layout)


def purchase_three_way_match(spark: SparkSession, source_dir: str) -> DataFrame:
    bought = load_extracts(spark, source_dir, ("purchase_order", "purchase_order_line"))
    movements = _warehouse(spark, source_dir).fct_stock_movements
    return purchasing.purchase_three_way_match(bought["purchase_order"], bought["purchase_order_line"], movements)


# sales analytics ----------------------------------------------------------------
def gross_margin_by_product_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_analytics.gross_margin_by_product_month(_warehouse(spark, source_dir).fct_general_ledger)


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return sales_analytics.open_order_backlog(w.staged("stg_sale_order"), w.staged("stg_sale_order_line"))


def order_to_cash_status(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return sales_analytics.order_to_cash_status(
        w.staged("stg_sale_order"), w.staged("stg_sale_order_line"), w.staged("stg_account_move")
    )


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return sales_analytics.sales_by_month(w.staged("stg_sale_order"), w.fct_general_ledger)


def top_customers_by_gl_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return sales_analytics.top_customers_by_gl_revenue(w.fct_general_ledger, w.extracts["res_partner"])


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return sales_analytics.top_products_by_revenue(w.staged("stg_sale_order"), w.staged("stg_sale_order_line"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return sales_analytics.products_bought_together(w.staged("stg_sale_order"), w.staged("stg_sale_order_line"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_analytics.customer_cohort_retention(_warehouse(spark, source_dir).staged("stg_sale_order"))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM scores as of 2025-01-01."""
    return sales_analytics.customer_rfm_scores(_warehouse(spark, source_dir).staged("stg_sale_order"))


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_analytics.approx_distinct_customers_monthly(_warehouse(spark, source_dir).fct_general_ledger)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_analytics.approx_order_value_quantiles(_warehouse(spark, source_dir).staged("stg_sale_order"))


# hierarchies, matching and sampling ------------------------------------------------
def company_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_extract(spark, extract_path(source_dir, "res_company"), "res_company")
    return hierarchy.company_hierarchy(latest_version(raw))


def partner_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return hierarchy.partner_hierarchy_rollup(latest_version(w.extracts["res_partner"]), w.fct_general_ledger)


def cross_company_customer_match(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_extract(spark, extract_path(source_dir, "res_partner"), "res_partner")
    return hierarchy.cross_company_customer_match(latest_version(raw))


def audit_sample_lines(spark: SparkSession, source_dir: str, rate: float = 0.01, seed: int = 20240101) -> DataFrame:
    return sampling.audit_sample_lines(_warehouse(spark, source_dir).fct_general_ledger, rate, seed)


# extract checks and landing ---------------------------------------------------------
def _run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for this run's side outputs under the session's warehouse folder."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{purpose}/run={new_build_id()}"


def audit_file_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export every company's fiscal years to a new folder and return their control totals."""
    w = _warehouse(spark, source_dir)
    return export_for_audit(spark, w.fct_general_ledger, w.extracts["account_account"], w.extracts["res_partner"], _run_folder(spark, "audit"))


def source_extract_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine unstageable rows of every extract; counts per table and company."""
    _, summary = validation.validate_extracts(
        load_extracts(spark, source_dir), DEFAULT_CONFIG.companies, _run_folder(spark, "quarantine")
    )
    return summary


def source_duplicate_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.duplicate_profile(load_extracts(spark, source_dir))


def schema_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = {t: spark.read.parquet(extract_path(source_dir, t)) for t in SOURCE_TABLES}
    return validation.schema_drift(spark, raw)


def partner_data_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_extract(spark, extract_path(source_dir, "res_partner"), "res_partner")
    return master_data.partner_data_quality(latest_version(raw))


def unread_source_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the unread source tables (their extracts, or rebuilt from references); rows per table and company."""
    tables = landing.unread_sources(spark, source_dir, load_extracts(spark, source_dir))
    build_id = new_build_id()
    counts = []
    for table, df in tables.items():
        stored = publish_table(spark, df, table, database="landing", build_id=build_id)
        counts.append(
            stored.groupBy("source_company")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "source_company", "rows")
        )
    return quality.union_all(counts)


# predictive analytics ---------------------------------------------------------------
def revenue_forecast_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_forecast_monthly(_warehouse(spark, source_dir).fct_general_ledger)


def payment_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payment_delay_model(_warehouse(spark, source_dir).fct_general_ledger)


def ledger_anomaly_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ledger_anomaly_scoring(_warehouse(spark, source_dir).fct_general_ledger)


def customer_spend_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _warehouse(spark, source_dir)
    return analytics.customer_spend_clusters(w.staged("stg_sale_order"), latest_version(w.extracts["res_partner"]))
