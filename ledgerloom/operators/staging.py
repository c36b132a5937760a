"""Staging: consolidated, latest-version, renamed and keyed source tables.

Each staged table reduces its extract to the latest version of every
``(source_company, id)``, applies its business filter, adds a surrogate key
hashed from ``(source_company, id)`` and renames columns to warehouse names.
Values are copied unchanged.  Staged tables are lazy: they become part of the
plan of whatever mart reads them, so Catalyst prunes their columns and pushes
company filters into the scans.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.keys import NULL_KEY_PART, surrogate_key
from ledgerloom.operators.versions import NATURAL_KEY, latest_version

_SAME = None  # marks a column that keeps its raw name


@dataclass(frozen=True)
class StagingSpec:
    """How one source table is staged."""

    table: str
    key: str
    id_name: str
    columns: tuple[tuple[str, str | None], ...]  # (raw name, staged name or _SAME) after id, source_company
    keep: str = "true"  # SQL condition on raw columns, applied after versioning; NULL drops the row

    def output_columns(self) -> list[str]:
        return [self.key, self.id_name, "source_company"] + [t or s for s, t in self.columns]


#: False or NULL is kept.
_NOT_DEPRECATED = "NOT coalesce(deprecated, false)"


STAGING: dict[str, StagingSpec] = {
    "stg_account_account": StagingSpec(
        "account_account",
        "account_key",
        "account_id",
        (
            ("code", "account_code"),
            ("name", "account_name"),
            ("account_type", _SAME),
            ("internal_type", _SAME),
            ("internal_group", _SAME),
            ("group_id", "account_group_id"),
            ("root_id", "root_account_id"),
            ("reconcile", "is_reconcilable"),
            ("deprecated", "is_deprecated"),
            ("currency_id", _SAME),
            ("company_id", _SAME),
            ("create_date", "created_at"),
            ("write_date", "updated_at"),
        ),
        _NOT_DEPRECATED,
    ),
    "stg_account_move": StagingSpec(
        "account_move",
        "move_key",
        "move_id",
        (
            ("name", "move_name"),
            ("move_type", _SAME),
            ("state", "move_state"),
            ("date", "posting_date"),
            ("invoice_date", _SAME),
            ("invoice_date_due", "due_date"),
            ("create_date", "created_at"),
            ("write_date", "updated_at"),
            ("ref", "reference"),
            ("invoice_origin", _SAME),
            ("payment_reference", _SAME),
            ("journal_id", _SAME),
            ("partner_id", _SAME),
            ("commercial_partner_id", _SAME),
            ("company_id", _SAME),
            ("currency_id", _SAME),
            ("invoice_user_id", "responsible_user_id"),
            ("amount_untaxed", _SAME),
            ("amount_tax", _SAME),
            ("amount_total", _SAME),
            ("amount_residual", "amount_due"),
            ("amount_untaxed_signed", _SAME),
            ("amount_tax_signed", _SAME),
            ("amount_total_signed", _SAME),
            ("amount_residual_signed", "amount_due_signed"),
            ("payment_state", _SAME),
            ("to_check", "needs_review"),
        ),
        "state = 'posted'",
    ),
    "stg_account_move_line": StagingSpec(
        "account_move_line",
        "gl_line_key",
        "gl_line_id",
        (
            ("move_id", _SAME),
            ("move_name", _SAME),
            ("account_id", _SAME),
            ("account_internal_type", _SAME),
            ("date", "posting_date"),
            ("date_maturity", _SAME),
            ("create_date", "created_at"),
            ("name", "line_description"),
            ("ref", "reference"),
            ("debit", _SAME),
            ("credit", _SAME),
            ("balance", _SAME),
            ("amount_currency", _SAME),
            ("currency_id", _SAME),
            ("quantity", _SAME),
            ("price_unit", _SAME),
            ("discount", _SAME),
            ("price_subtotal", _SAME),
            ("price_total", _SAME),
            ("tax_line_id", _SAME),
            ("tax_base_amount", _SAME),
            ("partner_id", _SAME),
            ("product_id", _SAME),
            ("product_uom_id", _SAME),
            ("journal_id", _SAME),
            ("company_id", _SAME),
            ("analytic_account_id", _SAME),
            ("reconciled", "is_reconciled"),
            ("full_reconcile_id", _SAME),
            ("amount_residual", _SAME),
            ("amount_residual_currency", _SAME),
            ("matching_number", _SAME),
            ("stock_move_id", _SAME),
            ("purchase_line_id", _SAME),
            ("parent_state", "move_state"),
            ("display_type", _SAME),
            ("blocked", "is_blocked"),
        ),
        "parent_state = 'posted'",
    ),
    "stg_sale_order": StagingSpec(
        "sale_order",
        "sale_order_key",
        "sale_order_id",
        (
            ("name", "order_number"),
            ("state", "order_state"),
            ("invoice_status", _SAME),
            ("date_order", "order_date"),
            ("validity_date", _SAME),
            ("commitment_date", _SAME),
            ("create_date", "created_at"),
            ("write_date", "updated_at"),
            ("partner_id", "customer_id"),
            ("partner_invoice_id", _SAME),
            ("partner_shipping_id", _SAME),
            ("user_id", "salesperson_id"),
            ("team_id", "sales_team_id"),
            ("company_id", _SAME),
            ("warehouse_id", _SAME),
            ("pricelist_id", _SAME),
            ("currency_rate", _SAME),
            ("amount_untaxed", _SAME),
            ("amount_tax", _SAME),
            ("amount_total", _SAME),
            ("origin", _SAME),
            ("client_order_ref", "customer_reference"),
            ("analytic_account_id", _SAME),
        ),
        "state != 'cancel'",
    ),
    "stg_sale_order_line": StagingSpec(
        "sale_order_line",
        "order_line_key",
        "order_line_id",
        (
            ("order_id", "sale_order_id"),
            ("product_id", _SAME),
            ("product_uom", "unit_of_measure_id"),
            ("product_uom_qty", "quantity_ordered"),
            ("qty_delivered", "quantity_delivered"),
            ("qty_invoiced", "quantity_invoiced"),
            ("qty_to_invoice", "quantity_to_invoice"),
            ("price_unit", "unit_price"),
            ("discount", "discount_percent"),
            ("price_subtotal", "subtotal"),
            ("price_tax", "tax_amount"),
            ("price_total", "total_amount"),
            ("state", "line_state"),
            ("invoice_status", "line_invoice_status"),
            ("name", "line_description"),
            ("sequence", "line_sequence"),
            ("create_date", "created_at"),
            ("write_date", "updated_at"),
        ),
    ),
    "stg_stock_move": StagingSpec(
        "stock_move",
        "stock_move_key",
        "stock_move_id",
        (
            ("name", "move_name"),
            ("reference", _SAME),
            ("product_id", _SAME),
            ("product_uom", "unit_of_measure_id"),
            ("product_uom_qty", "quantity"),
            ("quantity_done", _SAME),
            ("location_id", "source_location_id"),
            ("location_dest_id", "destination_location_id"),
            ("picking_id", _SAME),
            ("picking_type_id", _SAME),
            ("state", "move_state"),
            ("date", "scheduled_date"),
            ("date_deadline", _SAME),
            ("create_date", "created_at"),
            ("write_date", "updated_at"),
            ("price_unit", _SAME),
            ("origin", _SAME),
            ("group_id", "procurement_group_id"),
            ("company_id", _SAME),
        ),
        "state != 'cancel'",
    ),
    "stg_res_partner": StagingSpec(
        "res_partner",
        "partner_key",
        "partner_id",
        (
            ("name", "partner_name"),
            ("display_name", _SAME),
            ("email", _SAME),
            ("phone", _SAME),
            ("mobile", _SAME),
            ("website", _SAME),
            ("street", _SAME),
            ("street2", _SAME),
            ("city", _SAME),
            ("zip", "postal_code"),
            ("country_id", _SAME),
            ("state_id", _SAME),
            ("vat", "tax_id"),
            ("company_id", _SAME),
            ("parent_id", "parent_partner_id"),
            ("commercial_partner_id", _SAME),
            ("customer_rank", _SAME),
            ("supplier_rank", _SAME),
            ("is_company", _SAME),
            ("active", "is_active"),
            ("create_date", "created_at"),
            ("write_date", "updated_at"),
        ),
        "active",
    ),
    "stg_product_product": StagingSpec(
        "product_product",
        "product_key",
        "product_id",
        (
            ("product_tmpl_id", "product_template_id"),
            ("default_code", "sku"),
            ("barcode", _SAME),
            ("active", "is_active"),
            ("create_date", "created_at"),
            ("write_date", "updated_at"),
        ),
        "active",
    ),
    "stg_res_company": StagingSpec(
        "res_company",
        "company_key",
        "company_id",
        (
            ("name", "company_name"),
            ("partner_id", _SAME),
            ("currency_id", _SAME),
            ("parent_id", "parent_company_id"),
            ("create_date", "created_at"),
            ("write_date", "updated_at"),
        ),
    ),
}


def stage(raw: DataFrame, spec: StagingSpec) -> DataFrame:
    """Latest version per ``(source_company, id)``, filtered, keyed and renamed."""
    return latest_version(raw).where(spec.keep).select(
        surrogate_key("source_company", "id").alias(spec.key),
        F.col("id").alias(spec.id_name),
        F.col("source_company"),
        *[F.col(s).alias(t or s) for s, t in spec.columns],
    )


def view_sql(spec: StagingSpec, source: str) -> str:
    """The query of a permanent view that stages ``source``, a relation with the raw columns.

    States what :func:`stage` computes as text, because a stored view can't hold a DataFrame.
    """
    parts = ", ".join(f"coalesce(CAST(`{part}` AS STRING), '{NULL_KEY_PART}')" for part in NATURAL_KEY)
    columns = "".join(f", `{raw}` AS `{name or raw}`" for raw, name in spec.columns)
    return (
        f"SELECT md5(concat_ws('-', {parts})) AS `{spec.key}`, id AS `{spec.id_name}`, source_company{columns} "
        f"FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(NATURAL_KEY)} ORDER BY write_date DESC NULLS LAST) "
        f"AS version_rank FROM {source}) WHERE version_rank = 1 AND ({spec.keep})"
    )


def staged(name: str, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Build the staged table ``name`` (e.g. ``stg_sale_order``) from raw extracts."""
    spec = STAGING[name]
    return stage(extracts[spec.table], spec)


def stg_account_account(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Chart of accounts: one row per account that is not deprecated (NULL kept)."""
    return staged("stg_account_account", extracts)


def stg_account_move(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Posted journal entry and invoice headers."""
    return staged("stg_account_move", extracts)


def stg_account_move_line(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Journal lines whose own parent state is posted, whatever the header says."""
    return staged("stg_account_move_line", extracts)


def stg_sale_order(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Sales order headers except cancelled ones (NULL state dropped)."""
    return staged("stg_sale_order", extracts)


def stg_sale_order_line(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """All sales order lines, cancelled ones included."""
    return staged("stg_sale_order_line", extracts)


def stg_stock_move(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Stock moves except cancelled ones (NULL state dropped)."""
    return staged("stg_stock_move", extracts)


def stg_res_partner(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Active customers, vendors and contacts (NULL active dropped)."""
    return staged("stg_res_partner", extracts)


def stg_product_product(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Active product variants (NULL active dropped)."""
    return staged("stg_product_product", extracts)


def stg_res_company(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Legal entities, unfiltered."""
    return staged("stg_res_company", extracts)
