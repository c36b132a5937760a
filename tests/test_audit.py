from pyspark.sql import functions as F

from ledgerloom.plans.audit import export_for_audit

from .builders import extract


def test_files_keep_texts_and_totals_count_missing_records(spark, tmp_path):
    # Invented texts with everything that could break a line or a field.
    text = 'a "quoted",\nsecond line\r\n\ttab \\ é 漢 😀 '
    rows = [("a/b=1", 2023, 1, 7, 5, text, "10.10"), ("a/b=1", 2023, 1, 8, None, "", "0.01"), ("a/b=1", 2024, 2, 7, 6, None, "9999999999999999.99"), ("12", 2024, 2, None, None, "x", "1")]
    ledger = spark.createDataFrame(rows, "source_company string, fiscal_year int, move_id long, account_id long, partner_id long, line_description string, debit string")
    ledger = ledger.selectExpr("* except (debit)", "cast(debit as decimal(18,2)) debit", "cast(0 as decimal(18,2)) credit", "now() loaded_at")
    accounts = extract(spark, "account_account", [{"id": 7, "source_company": "a/b=1", "name": text}, {"id": 8, "source_company": "12"}])
    partners = extract(spark, "res_partner", [{"id": 5, "source_company": "a/b=1", "active": False}] * 2)
    for attempt in ("first", "second"):
        path = str(tmp_path / attempt)
        found = {tuple(row)[:2]: tuple(map(str, row[2:])) for row in export_for_audit(spark, ledger, accounts, partners, path).collect()}
        assert found == {
            ("a/b=1", 2023): ("1", "2", "10.11", "0.00", "2", "1", "1", "0"),
            ("a/b=1", 2024): ("1", "1", "9999999999999999.99", "0.00", "1", "1", "0", "1"),
            ("12", 2024): ("1", "1", "1.00", "0.00", "0", "0", "0", "0"),
        }
        wanted = ledger.drop("loaded_at")
        stored = spark.read.schema(wanted.schema).json(f"{path}/lines")
        assert sorted(map(repr, stored.select(wanted.columns).collect())) == sorted(map(repr, wanted.collect()))
        names = spark.read.schema("fiscal_year int, name string").json(f"{path}/accounts").select("fiscal_year", "name").collect()
        assert sorted(map(tuple, names)) == [(2023, text), (2024, text)]


def test_an_empty_ledger_has_no_file_sets(spark, tmp_path):
    ledger = spark.createDataFrame([], "source_company string, fiscal_year int, move_id long, account_id long, partner_id long, debit decimal(18,2), credit decimal(18,2)")
    accounts, partners = extract(spark, "account_account", []), extract(spark, "res_partner", [])
    assert export_for_audit(spark, ledger, accounts, partners, str(tmp_path / "none")).isEmpty()
