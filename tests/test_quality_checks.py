"""Data tests must be able to fail: violations planted in made-up marts are reported."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators import quality
from ledgerloom.plans import jobs
from ledgerloom.plans.warehouse import Warehouse, load_warehouse
from ledgerloom.sources.extracts import load_extracts

from .conftest import data_dir


def test_checks_report_planted_violations(spark):
    w = Warehouse(load_extracts(spark, data_dir("sf0.001")), loaded_at=F.lit(dt.datetime(2024, 1, 1)).cast("timestamp"))
    dim, gl, tb = w.dim_account, w.fct_general_ledger, w.fct_trial_balance
    assert quality.unique_key_checks(dim, gl).count() == 0
    assert quality.accepted_value_checks(dim, gl, w.config.companies).count() == 0
    assert [r.null_rows for r in quality.not_null_checks(dim, gl, tb).collect()] == [0, 0, 0, 0, 0]

    one = dim.limit(1)
    bad_dim = (
        dim.unionByName(one)  # a duplicated key
        .unionByName(one.withColumn("account_key", F.lit(None)).withColumn("account_code", F.lit(None)))
        .unionByName(one.withColumn("account_key", F.lit("x")).withColumn("financial_statement_section", F.lit("assets")))
    )
    bad_gl = gl.unionByName(gl.limit(2).withColumn("source_company", F.lit("Kestrel ")))
    unique = sorted((r.checked, r.occurrences) for r in quality.unique_key_checks(bad_dim, bad_gl).collect())
    # the two re-tagged ledger lines keep their keys, so each key now occurs twice
    assert unique == [("dim_account.account_key", 2), ("fct_general_ledger.gl_line_key", 2), ("fct_general_ledger.gl_line_key", 2)]
    assert quality.rows_with_null(bad_dim, "account_code").count() == 1
    nulls = {r.checked: r.null_rows for r in quality.not_null_checks(bad_dim, bad_gl, tb).collect()}
    assert nulls["dim_account.account_key"] == 1 and nulls["dim_account.account_code"] == 1
    accepted = {(r.checked, r.value, r.occurrences) for r in quality.accepted_value_checks(bad_dim, bad_gl, w.config.companies).collect()}
    assert accepted == {
        ("dim_account.financial_statement_section", "assets", 1),
        ("fct_general_ledger.source_company", "Kestrel ", 2),
    }


def test_core_build_counts_the_rows_it_stored(spark):
    source = data_dir("sf0.001")
    built = {row.mart: row.row_count for row in jobs.core_build(spark, source).collect()}
    w = load_warehouse(spark, source)
    assert built == {name: w.mart(name).count() for name in ("dim_account", "fct_general_ledger", "fct_trial_balance")}
    assert min(built.values()) > 0


def test_suite_passes_on_sound_marts_and_reports_planted_failures(spark):
    source = data_dir("sf0.001")
    declared = ("unique", "not_null", "accepted_values")
    sound = {row.test: row.failures for row in jobs.quality_test_suite(spark, source).collect()}
    assert {failures for test, failures in sound.items() if test.startswith(declared)} == {0}

    w = load_warehouse(spark, source)
    dim = w.dim_account
    w.use_stored("dim_account", dim.unionByName(dim.limit(1).withColumn("statement_type", F.lit("made up"))))
    planted = {row.test: row.failures for row in w.test_results().collect()}
    changed = {test: failures for test, failures in planted.items() if failures != sound[test]}
    assert changed["unique dim_account.account_key"] == 1
    assert changed["accepted_values dim_account.statement_type"] == 1
