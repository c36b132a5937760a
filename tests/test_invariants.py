"""Accounting invariants on the shipped extracts."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators import finance
from ledgerloom.plans import jobs
from ledgerloom.plans.warehouse import Warehouse

from .conftest import data_dir


def test_last_ytd_equals_year_sum(spark):
    tb = jobs._warehouse(spark, data_dir("sf0.01")).fct_trial_balance
    last = Window.partitionBy("source_company", "account_key", "fiscal_year").orderBy(F.col("posting_month").desc())
    ends = tb.withColumn("_r", F.row_number().over(last)).where("_r = 1")
    sums = tb.groupBy("source_company", "account_key", "fiscal_year").agg(F.sum("account_balance").alias("year_sum"))
    mismatched = ends.join(sums, ["source_company", "account_key", "fiscal_year"]).where(F.col("ytd_balance") != F.col("year_sum"))
    assert ends.count() > 0 and mismatched.count() == 0


def test_balanced_entries_net_to_zero_each_month(spark):
    gl = jobs._warehouse(spark, data_dir("sf0.01")).fct_general_ledger
    unbalanced = gl.groupBy("source_company", "move_id").agg(F.sum("balance").alias("net")).where("net != 0")
    balanced = gl.join(unbalanced, ["source_company", "move_id"], "left_anti")
    tb = finance.fct_trial_balance(balanced)
    assert tb.count() > 0
    assert tb.groupBy("source_company", "posting_month").agg(F.sum("net_balance").alias("n")).where("n != 0").count() == 0


def test_companies_are_independent(spark):
    source = data_dir("sf0.01")
    everything = jobs._warehouse(spark, source)
    alone = Warehouse({t: df.where(F.col("source_company") == "lumen") for t, df in everything.extracts.items()})
    cols = [c for c in everything.fct_trial_balance.columns if c != "loaded_at"]
    together = everything.fct_trial_balance.where("source_company = 'lumen'").select(*cols)
    assert together.count() > 0
    assert together.exceptAll(alone.fct_trial_balance.select(*cols)).count() == 0
    assert alone.fct_trial_balance.select(*cols).exceptAll(together).count() == 0
