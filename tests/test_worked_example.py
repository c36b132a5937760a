"""A hand-worked example: expected marts were derived by hand, not by running code.

All companies, accounts, orders and entries below are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans.warehouse import Warehouse

from .builders import extracts

ACCOUNTS = [
    dict(id=1, source_company="co_a", code="11", account_type="asset_receivable", deprecated=False),
    dict(id=2, source_company="co_a", code="4000", account_type="income", deprecated=False),
    dict(id=3, source_company="co_a", code="5000", account_type="expense_direct_cost", deprecated=False),
    dict(id=4, source_company="co_a", code="1400", account_type="asset_current", deprecated=False),
    dict(id=5, source_company="co_a", code="6000", account_type="expense", deprecated=True),
    dict(id=1, source_company="co_b", code="4000", account_type="income", deprecated=False),
    dict(id=2, source_company="co_b", code="11", account_type="asset_receivable", deprecated=False),
]
PARTNERS = [
    dict(id=1, source_company="co_a", name="A one", customer_rank=1, active=True, commercial_partner_id=1),
    dict(id=2, source_company="co_a", name="A two", customer_rank=1, active=True, commercial_partner_id=2),
    dict(id=1, source_company="co_b", name="B one", customer_rank=1, active=True, commercial_partner_id=1),
]
ORDERS = [
    dict(id=1, source_company="co_a", name="S1", state="sale", partner_id=1, amount_total=D("30000"), date_order=dt.datetime(2023, 11, 1)),
    dict(id=2, source_company="co_a", name="S2", state="cancel", partner_id=1, amount_total=D("999"), date_order=dt.datetime(2023, 11, 2)),
    dict(id=3, source_company="co_a", name="S3", state="draft", partner_id=2, amount_total=D("500"), date_order=dt.datetime(2023, 11, 3)),
]
WHEN = dt.datetime(2023, 12, 20)
STOCK = [
    dict(id=1, source_company="co_a", state="done", location_id=12, location_dest_id=8, quantity_done=D("10"), price_unit=D("1500"), date=WHEN, product_id=1),
    dict(id=2, source_company="co_a", state="done", location_id=8, location_dest_id=8, quantity_done=D("2"), price_unit=None, date=WHEN, product_id=1),
    dict(id=3, source_company="co_a", state="assigned", location_id=12, location_dest_id=8, quantity_done=D("1"), price_unit=D("5"), date=WHEN, product_id=1),
]
# (company, id, type, state, date, origin, partner, stock move, debit account, credit account, amount)
ENTRIES = [
    ("co_a", 1, "out_invoice", "posted", dt.date(2023, 11, 15), "S1", 1, None, 1, 2, "10000"),
    ("co_a", 2, "out_invoice", "posted", dt.date(2023, 12, 15), "S1", 1, None, 1, 2, "20000"),
    ("co_a", 3, "out_refund", "posted", dt.date(2024, 1, 10), "S1", 1, None, 2, 1, "3000"),
    ("co_a", 4, "out_invoice", "draft", dt.date(2024, 1, 20), "S3", 2, None, 1, 2, "500"),
    ("co_a", 5, "entry", "posted", dt.date(2023, 12, 20), None, None, 1, 3, 4, "4000"),
    ("co_a", 6, "entry", "posted", dt.date(2023, 12, 21), None, None, None, 5, 4, "70"),
    ("co_b", 1, "out_invoice", "posted", dt.date(2023, 12, 1), "S1", 1, None, 2, 1, "800"),
]


def _entries():
    moves, lines = [], []
    for co, mid, mtype, state, date, origin, partner, smove, debit_acct, credit_acct, amount in ENTRIES:
        value = D(amount)
        moves.append(dict(id=mid, source_company=co, name=f"{co}-E{mid}", move_type=mtype, state=state, date=date,
                          invoice_origin=origin, partner_id=partner, amount_total=value, journal_id=1))
        for side, account in ((0, debit_acct), (1, credit_acct)):
            debit, credit = (value, D(0)) if side == 0 else (D(0), value)
            lines.append(dict(id=mid * 10 + side, source_company=co, move_id=mid, account_id=account, date=date,
                              parent_state=state, partner_id=partner, stock_move_id=smove, debit=debit,
                              credit=credit, balance=debit - credit, amount_currency=debit - credit, journal_id=1))
    return moves, lines


@pytest.fixture(scope="module")
def warehouse(spark):
    moves, lines = _entries()
    data = extracts(
        spark,
        account_account=ACCOUNTS,
        res_partner=PARTNERS,
        sale_order=ORDERS,
        stock_move=STOCK,
        account_move=moves,
        account_move_line=lines,
    )
    return Warehouse(data, loaded_at=F.lit(dt.datetime(2024, 3, 1)).cast("timestamp"))


def test_accounts(warehouse):
    rows = warehouse.dim_account.collect()
    assert len(rows) == 6
    assert ("co_a", 5) not in {(r.source_company, r.account_id) for r in rows}


def test_ledger(warehouse):
    gl = warehouse.fct_general_ledger
    totals = gl.agg(F.sum("debit"), F.sum("credit"), F.count(F.lit(1)), F.count_if(F.col("account_code").isNull())).first()
    assert tuple(totals) == (D("37870.00"), D("37870.00"), 12, 1)


def test_trial_balance(warehouse):
    tb = warehouse.fct_trial_balance
    assert tb.count() == 11
    rev = tb.where("source_company = 'co_a' AND account_id = 2").orderBy("posting_month").collect()
    assert [r.account_balance for r in rev] == [D("10000.00"), D("20000.00"), D("-3000.00")]
    assert [r.ytd_balance for r in rev] == [D("10000.00"), D("30000.00"), D("-3000.00")]
    stock = tb.where("source_company = 'co_a' AND account_id = 4").first()
    assert (stock.account_balance, stock.journal_entry_count) == (D("-4070.00"), 2)
    deprecated = tb.where("source_company = 'co_a' AND account_id = 5").first()
    assert deprecated.account_balance == D("-70.00") and deprecated.account_code is None


def test_sales_orders(warehouse):
    rows = warehouse.fct_sales_orders.collect()
    assert len(rows) == 3
    s1 = sorted(r.invoice_variance for r in rows if r.order_number == "S1")
    assert s1 == [D("10000.00"), D("20000.00")]
    s3 = [r for r in rows if r.order_number == "S3"][0]
    assert s3.invoice_variance == D("500.00") and s3.invoice_id is None


def test_customers(warehouse):
    rows = {(r.source_company, r.partner_id): r for r in warehouse.dim_customers.collect()}
    assert len(rows) == 3
    top = rows[("co_a", 1)]
    assert (top.total_orders, top.total_sales_revenue, top.total_gl_revenue, top.customer_segment) == (
        2, D("60000.00"), D("27000.00"), "Mid-Market")
    assert rows[("co_a", 2)].customer_segment == "Prospect"
    assert rows[("co_b", 1)].customer_segment == "Prospect" and rows[("co_b", 1)].total_gl_revenue == D("800.00")


def test_sales_bridge(warehouse):
    rows = warehouse.bridge_sales_to_gl.collect()
    assert len(rows) == 4
    assert {r.move_name for r in rows} == {"co_a-E1", "co_a-E2"}


def test_stock(warehouse):
    moves = {r.stock_move_id: r for r in warehouse.fct_stock_movements.collect()}
    assert set(moves) == {1, 2}
    assert (moves[1].movement_type, moves[1].movement_value) == ("Outgoing", D("15000"))
    assert (moves[2].movement_type, moves[2].movement_value) == ("Incoming", D("0"))
    bridge = warehouse.bridge_stock_to_gl.collect()
    assert len(bridge) == 2 and {r.stock_move_value for r in bridge} == {D("15000")}


def test_reconciliations(warehouse):
    r1 = warehouse.sales_vs_revenue().collect()
    assert [(r.source_company, r.sales_total, r.gl_revenue, r.variance, r.variance_pct) for r in r1] == [
        ("co_a", D("60000.00"), D("27000.00"), D("33000.00"), 55.0)]
    r2 = warehouse.inventory_vs_cogs().collect()
    assert [(r.source_company, r.period, r.stock_outgoing, r.gl_cogs, r.variance) for r in r2] == [
        ("co_a", dt.date(2023, 12, 1), D("15000"), D("4000.00"), D("11000"))]


def test_drill_through(warehouse):
    from ledgerloom.operators.sales import order_drill_through

    assert order_drill_through(warehouse.bridge_sales_to_gl, "S1").count() == 4
    assert order_drill_through(warehouse.bridge_sales_to_gl, "S1", "co_b").count() == 0
    assert order_drill_through(warehouse.bridge_sales_to_gl, "s1").count() == 0


def test_one_row_per_order_option(warehouse):
    from ledgerloom.operators.sales import fct_sales_orders

    rows = fct_sales_orders(
        warehouse.staged("stg_sale_order"),
        warehouse.staged("stg_res_partner"),
        warehouse.staged("stg_account_move"),
        one_row_per_order=True,
    ).collect()
    by_number = {r.order_number: r for r in rows}
    assert len(rows) == 2
    assert by_number["S1"].invoiced_amount == D("30000.00") and by_number["S1"].invoice_variance == D("0.00")
    assert by_number["S1"].invoice_id == 2


def test_schema_names():
    from ledgerloom.plans.publish import schema_name

    assert schema_name(None, "analytics") == "analytics"
    assert schema_name(" marts ", "analytics", "prod") == "marts"
    assert schema_name("marts", "analytics", "dev") == "analytics_marts"
