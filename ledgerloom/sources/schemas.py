"""Declared schemas of the raw ERP extracts.

Every company database holds the same tables.  An extract lands one table of
one or more companies with a ``source_company`` column naming the database.
Reads always use these declared schemas, so a changed extract cannot silently
change a column type, and a missing column fails the read instead of turning
into NULLs.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Column lists of the nine extracts that the warehouse reads, in extract order.
_DDL = {
    "res_company": """
        id bigint, source_company string, name string, partner_id bigint, currency_id bigint,
        parent_id bigint, create_date timestamp_ntz, write_date timestamp_ntz""",
    "account_account": """
        id bigint, source_company string, code string, name string, account_type string,
        internal_type string, internal_group string, group_id bigint, root_id bigint,
        reconcile boolean, deprecated boolean, currency_id bigint, company_id bigint,
        create_date timestamp_ntz, write_date timestamp_ntz""",
    "res_partner": """
        id bigint, source_company string, name string, display_name string, email string,
        phone string, mobile string, website string, street string, street2 string, city string,
        zip string, country_id bigint, state_id bigint, vat string, company_id bigint,
        parent_id bigint, commercial_partner_id bigint, customer_rank int, supplier_rank int,
        is_company boolean, active boolean, create_date timestamp_ntz, write_date timestamp_ntz""",
    "product_product": """
        id bigint, source_company string, product_tmpl_id bigint, default_code string,
        barcode string, active boolean, create_date timestamp_ntz, write_date timestamp_ntz""",
    "sale_order": """
        id bigint, source_company string, name string, state string, invoice_status string,
        date_order timestamp_ntz, validity_date date, commitment_date timestamp_ntz,
        create_date timestamp_ntz, write_date timestamp_ntz, partner_id bigint,
        partner_invoice_id bigint, partner_shipping_id bigint, user_id bigint, team_id bigint,
        company_id bigint, warehouse_id bigint, pricelist_id bigint, currency_rate decimal(24,12),
        amount_untaxed decimal(18,2), amount_tax decimal(18,2), amount_total decimal(18,2),
        origin string, client_order_ref string, analytic_account_id bigint""",
    "sale_order_line": """
        id bigint, source_company string, order_id bigint, product_id bigint, product_uom bigint,
        product_uom_qty decimal(18,4), qty_delivered decimal(18,4), qty_invoiced decimal(18,4),
        qty_to_invoice decimal(18,4), price_unit decimal(18,4), discount decimal(18,4),
        price_subtotal decimal(18,2), price_tax decimal(18,2), price_total decimal(18,2),
        state string, invoice_status string, name string, sequence int,
        create_date timestamp_ntz, write_date timestamp_ntz""",
    "stock_move": """
        id bigint, source_company string, name string, reference string, product_id bigint,
        product_uom bigint, product_uom_qty decimal(18,4), quantity_done decimal(18,4),
        location_id bigint, location_dest_id bigint, picking_id bigint, picking_type_id bigint,
        state string, date timestamp_ntz, date_deadline timestamp_ntz, create_date timestamp_ntz,
        write_date timestamp_ntz, price_unit decimal(18,4), origin string, group_id bigint,
        company_id bigint""",
    "account_move": """
        id bigint, source_company string, name string, move_type string, state string, date date,
        invoice_date date, invoice_date_due date, create_date timestamp_ntz,
        write_date timestamp_ntz, ref string, invoice_origin string, payment_reference string,
        journal_id bigint, partner_id bigint, commercial_partner_id bigint, company_id bigint,
        currency_id bigint, invoice_user_id bigint, amount_untaxed decimal(18,2),
        amount_tax decimal(18,2), amount_total decimal(18,2), amount_residual decimal(18,2),
        amount_untaxed_signed decimal(18,2), amount_tax_signed decimal(18,2),
        amount_total_signed decimal(18,2), amount_residual_signed decimal(18,2),
        payment_state string, to_check boolean""",
    "account_move_line": """
        id bigint, source_company string, move_id bigint, move_name string, account_id bigint,
        account_internal_type string, date date, date_maturity date, create_date timestamp_ntz,
        write_date timestamp_ntz, name string, ref string, debit decimal(18,2),
        credit decimal(18,2), balance decimal(18,2), amount_currency decimal(18,2),
        currency_id bigint, quantity decimal(18,4), price_unit decimal(18,4),
        discount decimal(18,4), price_subtotal decimal(18,2), price_total decimal(18,2),
        tax_line_id bigint, tax_base_amount decimal(18,2), partner_id bigint, product_id bigint,
        product_uom_id bigint, journal_id bigint, company_id bigint, analytic_account_id bigint,
        reconciled boolean, full_reconcile_id bigint, amount_residual decimal(18,2),
        amount_residual_currency decimal(18,2), matching_number string, stock_move_id bigint,
        purchase_line_id bigint, parent_state string, display_type string, blocked boolean""",
}

# Columns that single reports read from further extracts.
_REPORT_DDL = {
    "purchase_order": """
        id bigint, source_company string, name string, state string, partner_id bigint, invoice_status string,
        date_order timestamp_ntz, date_planned timestamp_ntz, amount_untaxed decimal(18,2), amount_tax decimal(18,2),
        amount_total decimal(18,2), write_date timestamp_ntz""",
    "purchase_order_line": """
        id bigint, source_company string, order_id bigint, product_id bigint, product_qty decimal(18,4),
        qty_invoiced decimal(18,4), price_subtotal decimal(18,2), write_date timestamp_ntz""",
    "stock_location": """
        id bigint, source_company string, usage string, write_date timestamp_ntz""",
    "open_payment_line": """
        id bigint, source_company string, account_id bigint, account_internal_type string, date date,
        balance decimal(18,2), partner_id bigint, matching_number string, parent_state string,
        write_date timestamp_ntz""",
}

# Tables the warehouse reads, in build order.
SOURCE_TABLES: tuple[str, ...] = tuple(_DDL)

# Declared but unread company tables; landed as-is by the landing job.
UNREAD_SOURCE_TABLES: tuple[str, ...] = (
    "account_journal",
    "stock_picking",
    "stock_location",
    "product_template",
    "res_currency",
    "purchase_order",
    "purchase_order_line",
)


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _field_type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal(") : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _parse(ddl: str) -> T.StructType:
    """Build a StructType from a "name type, name type" column list."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", " ".join(ddl.split())):
        name, type_name = item.strip().split(" ")
        fields.append(T.StructField(name, _field_type(type_name), True))
    return T.StructType(fields)


SOURCE_SCHEMAS: dict[str, T.StructType] = {name: _parse(ddl) for name, ddl in (_DDL | _REPORT_DDL).items()}


def source_schema(table: str) -> T.StructType:
    """The declared schema of one extract table."""
    try:
        return SOURCE_SCHEMAS[table]
    except KeyError:
        raise KeyError(f"no declared schema for source table {table!r}") from None
