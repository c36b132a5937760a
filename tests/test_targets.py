import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.staging import STAGING, staged
from ledgerloom.plans.publish import publish_table
from ledgerloom.plans.targets import publish_target, publish_targets
from ledgerloom.plans.warehouse import MARTS, Warehouse, load_warehouse
from ledgerloom.sources.extracts import load_extracts

from .conftest import data_dir


@pytest.fixture(scope="module")
def published(spark):
    return publish_targets(spark, data_dir("sf0.001")).collect()


def test_every_relation_is_listed_once_per_target(published):
    names = {(row.target, row.schema_name, row.relation, row.kind) for row in published}
    expected = set()
    for target, prefix in (("dev", "public_"), ("prod", "")):
        expected |= {(target, f"{prefix}staging", name, "view") for name in STAGING}
        expected |= {(target, f"{prefix}marts", name, "table") for name in MARTS}
    assert names == expected and len(published) == 34


def test_another_session_reads_every_relation(spark, published):
    other = spark.newSession()
    for row in published:
        assert other.table(f"{row.schema_name}.{row.relation}").count() == row.row_count


def test_stored_views_equal_the_staged_tables(spark, published):
    extracts = load_extracts(spark, data_dir("sf0.001"))
    for name in STAGING:
        view, table = spark.table(f"public_staging.{name}"), staged(name, extracts)
        assert view.columns == table.columns
        assert view.exceptAll(table).isEmpty() and table.exceptAll(view).isEmpty()


def test_publishing_development_leaves_production_untouched(spark, published):
    before = spark.table("marts.dim_account").agg(F.max("loaded_at"), F.count("*")).first()
    changed = dict(load_extracts(spark, data_dir("sf0.001")))
    changed["account_account"] = changed["account_account"].where("source_company = 'kestrel'")
    publish_target(spark, Warehouse(changed), data_dir("sf0.001"), "dev").collect()
    assert spark.table("marts.dim_account").agg(F.max("loaded_at"), F.count("*")).first() == before
    assert spark.table("public_marts.dim_account").count() < before[1]


def test_publishing_again_gives_the_same_rows(spark, published):
    again = publish_targets(spark, data_dir("sf0.001")).collect()
    assert sorted(again) == sorted(published)
    assert spark.table("marts.fct_sales_orders").count() == load_warehouse(spark, data_dir("sf0.001")).fct_sales_orders.count()


def test_a_stored_mart_is_copied_file_by_file(spark):
    stored = publish_table(spark, spark.range(0, 900, 1, 3), "numbers", database="first_copy")
    copy = publish_table(spark, stored, "numbers", database="second_copy", cluster_by=["id"], laid_out=True)
    assert len(copy.inputFiles()) == len(stored.inputFiles()) == 3
    assert copy.exceptAll(stored).isEmpty() and copy.count() == 900
