"""Staging and ledger edge cases on made-up rows."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerloom.functions.keys import NULL_KEY_PART
from ledgerloom.plans.warehouse import Warehouse

from .builders import extracts

OLD = dt.datetime(2024, 1, 1)
NEW = dt.datetime(2024, 3, 1)


def _w(spark, **tables):
    return Warehouse(extracts(spark, **tables), loaded_at=F.lit(dt.datetime(2024, 4, 1)).cast("timestamp"))


def test_null_filters(spark):
    w = _w(
        spark,
        sale_order=[dict(id=1, source_company="c", state=None), dict(id=2, source_company="c", state="sale"),
                    dict(id=3, source_company="c", state="cancel")],
        res_partner=[dict(id=1, source_company="c", active=None, commercial_partner_id=1),
                     dict(id=2, source_company="c", active=True, commercial_partner_id=2)],
        account_account=[dict(id=1, source_company="c", code="11", deprecated=None),
                         dict(id=2, source_company="c", code="12", deprecated=True)],
    )
    assert [r.sale_order_id for r in w.staged("stg_sale_order").collect()] == [2]
    assert [r.partner_id for r in w.staged("stg_res_partner").collect()] == [2]
    assert [r.account_id for r in w.staged("stg_account_account").collect()] == [1]


def test_latest_version_wins_before_the_filter(spark):
    w = _w(
        spark,
        sale_order=[
            dict(id=1, source_company="c", state="sale", write_date=OLD, amount_total=D("5")),
            dict(id=1, source_company="c", state="cancel", write_date=NEW, amount_total=D("5")),
            dict(id=2, source_company="c", state="draft", write_date=OLD, amount_total=D("1")),
            dict(id=2, source_company="c", state="sale", write_date=NEW, amount_total=D("7")),
            dict(id=2, source_company="c", state="sale", write_date=NEW, amount_total=D("7")),
        ],
    )
    rows = w.staged("stg_sale_order").collect()
    assert [(r.sale_order_id, r.order_state, r.amount_total) for r in rows] == [(2, "sale", D("7.00"))]


def test_ledger_header_rules(spark):
    moves = [
        dict(id=1, source_company="c", name="HDR-1", ref="header ref", state="posted", date=dt.date(2024, 1, 5), move_type="entry", journal_id=1),
        dict(id=2, source_company="c", name="HDR-2", state="draft", date=dt.date(2024, 1, 6), move_type="entry", journal_id=1),
    ]
    lines = [
        dict(id=10, source_company="c", move_id=1, move_name="LINE-NAME", ref="line ref", date=dt.date(2024, 5, 9),
             parent_state="posted", debit=D("1"), credit=D("0"), balance=D("1"), journal_id=1),
        dict(id=11, source_company="c", move_id=2, parent_state="posted", date=dt.date(2024, 1, 6),
             debit=D("1"), credit=D("0"), balance=D("1"), journal_id=1),
        dict(id=12, source_company="c", move_id=99, parent_state="posted", date=dt.date(2024, 1, 6),
             debit=D("1"), credit=D("0"), balance=D("1"), journal_id=1),
    ]
    w = _w(spark, account_move=moves, account_move_line=lines)
    assert sorted(r.gl_line_id for r in w.staged("stg_account_move_line").collect()) == [10, 11, 12]
    gl = w.fct_general_ledger.collect()
    assert [r.gl_line_id for r in gl] == [10]
    row = gl[0]
    assert (row.move_name, row.reference, row.posting_date) == ("HDR-1", "header ref", dt.date(2024, 5, 9))
    assert (row.fiscal_year, row.posting_month, row.posting_quarter) == (2024, dt.date(2024, 5, 1), dt.date(2024, 4, 1))
    import hashlib

    assert row.partner_key == hashlib.md5(f"c-{NULL_KEY_PART}".encode()).hexdigest()
    assert row.account_key == hashlib.md5(f"c-{NULL_KEY_PART}".encode()).hexdigest()
    tb = w.fct_trial_balance.first()
    assert tb.fiscal_year == dt.date(2024, 1, 1) and tb.normal_balance is None and tb.account_balance == D("-1.00")


def test_multi_order_origin_matches_nothing(spark):
    w = _w(
        spark,
        sale_order=[dict(id=1, source_company="c", name="S1", state="sale", amount_total=D("10"), date_order=OLD),
                    dict(id=2, source_company="c", name="S2", state="sale", amount_total=D("20"), date_order=OLD)],
        account_move=[dict(id=5, source_company="c", name="INV5", move_type="out_invoice", state="posted",
                           invoice_origin="S1, S2", amount_total=D("30"), date=dt.date(2024, 1, 1), journal_id=1)],
    )
    rows = w.fct_sales_orders.collect()
    assert len(rows) == 2 and all(r.invoice_id is None for r in rows)
