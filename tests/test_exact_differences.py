"""Stock values differ in the eighth decimal; all rows are invented."""

import datetime as dt
from decimal import Decimal as D

from ledgerloom.operators.reconcile import inventory_vs_cogs
from ledgerloom.operators.stock import inventory_valuation_monthly

MONTH = dt.date(2024, 1, 1)


def test_a_gap_just_above_the_limit_is_reported(spark):
    movements = spark.createDataFrame(
        [("co", MONTH, "Outgoing", D("10000.00000004"))],
        "source_company string, movement_month date, movement_type string, movement_value decimal(37,8)",
    )
    ledger = spark.createDataFrame(
        [],
        "source_company string, posting_month date, account_type string, account_code string, debit decimal(18,2), credit decimal(18,2)",
    )
    assert [row.variance for row in inventory_vs_cogs(movements, ledger).collect()] == [D("10000.00000004")]


def test_net_stock_value_keeps_eight_decimals(spark):
    rows = [("co", 1, MONTH, 8, 12, D("1.00000004")), ("co", 1, MONTH, 12, 9, D("0.00000001"))]
    movements = spark.createDataFrame(
        rows,
        "source_company string, product_id long, movement_month date, source_location_id long, destination_location_id long, movement_value decimal(37,8)",
    )
    assert [row.net_value for row in inventory_valuation_monthly(movements).collect()] == [D("1.00000003")]
