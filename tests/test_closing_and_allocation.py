"""Worked cases with invented amounts."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators.closing import cash_flow_statement, year_end_closing
from ledgerloom.operators.purchasing import fct_purchase_orders
from ledgerloom.operators.receivables import invoice_order_allocation
from ledgerloom.operators.sales_analytics import products_bought_together
from ledgerloom.operators.stock import stock_shortage_forecast
from ledgerloom.plans import jobs

from .builders import extract


def test_invoices_are_shared_to_the_cent(spark):
    orders = spark.createDataFrame(
        [("a", 1, "S1", "10"), ("a", 2, "S2", "10"), ("a", 3, "S3", "10"), ("a", 4, "S4", "-5"), ("a", 5, "S5", None), ("b", 1, "S1", "7")],
        "source_company string, sale_order_id long, order_number string, amount_total string",
    ).withColumn("amount_total", F.col("amount_total").cast("decimal(18,2)"))
    moves = spark.createDataFrame(
        [(1, "S3, S1 ,S2", "100"), (2, "S1,S1", "0.05"), (3, "S4,S5", "0.03"), (4, "s1,S9", "8"), (5, None, "8"), (6, "S2,S1,S3", "-0.02"),
         (7, "S1,S4", None), (8, "S1,S2", "9999999999999999.99")],
        "move_id long, invoice_origin string, amount_total string",
    ).selectExpr("'a' source_company", "move_id", "'n' move_name", "'out_invoice' move_type", "invoice_origin", "cast(amount_total as decimal(18,2)) amount_total")
    found = {(row.move_id, row.sale_order_id): str(row.allocated_amount) for row in invoice_order_allocation(moves, orders).collect()}
    assert found == {
        (1, 1): "33.34", (1, 2): "33.33", (1, 3): "33.33", (2, 1): "0.05", (3, 4): "0.02", (3, 5): "0.01",
        (6, 1): "-0.01", (6, 2): "-0.01", (6, 3): "0.00", (7, 1): "0.00", (7, 4): "0.00",
        (8, 1): "5000000000000000.00", (8, 2): "4999999999999999.99",
    }


def test_years_close_into_retained_earnings(spark):
    rows = [(2021, 1, "Balance Sheet", 100), (2021, 7, "Income Statement", -100), (2023, 7, "Income Statement", 30), (2023, None, None, 10), (2023, 2, "Balance Sheet", -40)]
    ledger = spark.createDataFrame([("a", *row) for row in rows], "source_company string, fiscal_year int, account_id long, statement_type string, debit int")
    ledger = ledger.withColumn("debit", F.col("debit").cast("decimal(18,2)")).withColumn("credit", F.lit(0).cast("decimal(18,2)"))
    found = {(row.fiscal_year, row.row_type[0], row.account_id): tuple(map(int, row[4:])) for row in year_end_closing(ledger).collect()}
    assert found == {
        (2021, "b", 1): (0, 100, 0, 100), (2021, "i", 7): (0, -100, 100, 0), (2021, "r", None): (0, 0, -100, -100),
        (2023, "b", 1): (100, 0, 0, 100), (2023, "b", 2): (0, -40, 0, -40), (2023, "i", 7): (0, 30, -30, 0),
        (2023, "i", None): (0, 10, -10, 0), (2023, "r", None): (-100, 0, 40, -60),
    }


def test_closing_entries_add_up_to_zero(spark, small_dir):
    closing = jobs.year_end_closing(spark, small_dir)
    assert closing.groupBy("source_company", "fiscal_year").agg(F.sum("closing_entry").alias("left")).where("left != 0").isEmpty()


def test_receipts_count_for_every_order_of_their_number(spark):
    orders = extract(spark, "purchase_order", [{"id": i, "source_company": "a", "name": name, "state": state, "partner_id": i}
                                               for i, name, state in ((1, "P1", "done"), (2, "P1", "draft"), (3, "P2", "cancel"), (4, "P3", None), (5, "P4", "sent"))])
    partners = spark.createDataFrame([("a", 1, "Vendor")], "source_company string, partner_id long, partner_name string")
    movements = spark.createDataFrame(
        [("a", "P1", "Incoming", 5), ("a", "P1", "Incoming", None), ("a", "P1", "Outgoing", 9), ("b", "P4", "Incoming", 9), ("a", None, "Incoming", 9)],
        "source_company string, origin string, movement_type string, value int",
    ).selectExpr("*", "cast(value as decimal(37,8)) movement_value", "timestamp_ntz'2024-01-05' scheduled_date")
    found = {row.purchase_order_id: (row.vendor_name, row.receipt_count, row.received_value) for row in fct_purchase_orders(orders, partners, movements).collect()}
    assert found == {1: ("Vendor", 2, Decimal(5)), 2: (None, 2, Decimal(5)), 5: (None, 0, Decimal(0))}


def test_cash_flow_explains_the_change_in_cash(spark):
    rows = [("01", "asset_cash", 100), ("01", "equity", -100), ("03", "asset_fixed", 60), ("03", "asset_cash", -60), ("03", None, 5), ("04", "income", -7)]
    ledger = spark.createDataFrame([("a", *row) for row in rows], "source_company string, month string, account_type string, amount int").selectExpr(
        "*", "to_date('2024-' || month || '-01') posting_month", "cast(amount as decimal(18,2)) debit", "cast(0 as decimal(18,2)) credit")
    found = {row.posting_month.month: tuple(map(int, row[2:])) for row in cash_flow_statement(ledger).collect()}
    assert found == {1: (0, 0, 0, 100, 0, 100), 3: (100, -5, -60, 0, 5, 40), 4: (40, 7, 0, 0, -7, 40)}


def test_shortages_start_on_the_first_day_below_zero(spark):
    # Location 1 is the warehouse, 2 another one of the company, 8 belongs to a vendor.
    rows = [
        (1, "done", 8, 1, 10, "2024-01-01"), (1, "assigned", 1, 8, 6, "2024-02-01"), (1, "waiting", 1, None, 7, "2024-02-03"), (1, "confirmed", 8, 1, 9, "2024-02-04"),
        (2, "done", 8, 1, 5, "2024-01-01"), (2, "assigned", 1, 2, 9, "2024-02-01"), (2, "assigned", 1, 8, 5, "2024-02-01"),
        (3, "assigned", 1, 8, 4, "2024-02-01"), (3, "assigned", 8, 1, 4, "2024-02-01"), (4, "draft", 1, 8, 4, "2024-02-01"), (5, "assigned", 1, 8, 1, "2024-02-09"),
    ]
    moves = spark.createDataFrame(
        [("a", *row) for row in rows],
        "source_company string, product_id long, move_state string, source_location_id long, destination_location_id long, amount int, day string",
    ).selectExpr("*", "cast(amount as decimal(18,4)) quantity", "cast(amount as decimal(18,4)) quantity_done", "cast(day as timestamp_ntz) scheduled_date")
    locations = spark.createDataFrame([("a", 1, "internal"), ("a", 2, "internal"), ("a", 8, "supplier"), ("b", 8, "internal")], "source_company string, id long, usage string")
    found = {row.product_id: (int(row.on_hand), str(row.shortage_date), *map(int, row[4:])) for row in stock_shortage_forecast(moves, locations).collect()}
    assert found == {1: (10, "2024-02-03", -3, 9, 13), 5: (0, "2024-02-09", -1, 0, 1)}


def test_published_bridge_is_searched_without_a_rebuild(spark, small_dir):
    jobs.bridge_sales_to_gl(spark, small_dir)
    found = jobs.published_order_drill_through(spark, "SO1003")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EqualTo(order_number,SO1003)" in plan
    assert sorted(found.collect()) == sorted(jobs.order_drill_through(spark, small_dir).collect())


def test_products_of_one_order_form_pairs(spark):
    orders = spark.createDataFrame([("a", i, state) for i, state in enumerate(["sale", "done", "sale", "draft"])], "source_company string, sale_order_id long, order_state string")
    lines = [(0, 1, None), (0, 2, "sale"), (0, 2, None), (1, 1, None), (1, 2, None), (1, 3, "cancel"), (2, 3, None), (2, None, None), (3, 1, None), (3, 3, None)]
    lines = spark.createDataFrame([("a", *line) for line in lines], "source_company string, sale_order_id long, product_id long, line_state string")
    assert [tuple(row) for row in products_bought_together(orders, lines).collect()] == [("a", 1, 2, 2, 2, 2, 1.5)]
