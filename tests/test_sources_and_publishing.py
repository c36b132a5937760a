"""Reading with declared schemas, quarantine, drift, safe publishing and plan shape."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import jobs
from ledgerloom.plans.publish import publish_table
from ledgerloom.plans.warehouse import Warehouse, build_warehouse
from ledgerloom.sources import validation
from ledgerloom.sources.extracts import MissingColumnError, conform, consolidate, load_extracts
from ledgerloom.sources.schemas import SOURCE_SCHEMAS

from .builders import extract


def test_missing_declared_column_fails(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/res_company.parquet").drop("currency_id")
    with pytest.raises(MissingColumnError):
        conform(raw, SOURCE_SCHEMAS["res_company"], "res_company")


def test_extra_columns_ignored_and_types_conformed(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/res_company.parquet").withColumn("extra", F.lit(1))
    raw = raw.withColumn("partner_id", F.col("partner_id").cast("int"))
    out = conform(raw, SOURCE_SCHEMAS["res_company"], "res_company")
    assert out.schema == SOURCE_SCHEMAS["res_company"]


def test_consolidate_tags_companies(spark):
    # made-up per-company frames with a different column order
    a = spark.createDataFrame([(1, "A", 2)], "id long, name string, parent_id long")
    b = spark.createDataFrame([("B", 5)], "name string, id long")
    full = [f.name for f in SOURCE_SCHEMAS["res_company"].fields]

    def widen(df):
        for name in full:
            if name not in df.columns and name != "source_company":
                df = df.withColumn(name, F.lit(None))
        return df

    out = consolidate({"north": widen(a), "south": widen(b)}, "res_company")
    assert sorted((r.source_company, r.id, r.name) for r in out.collect()) == [("north", 1, "A"), ("south", 5, "B")]


def test_quarantine_and_counts(spark, tmp_path):
    # made-up rows: one good, one without id, one from an unknown company, one without write_date
    rows = [
        dict(id=1, source_company="kestrel", name="ok", currency_id=1, partner_id=1),
        dict(id=None, source_company="kestrel", name="no id"),
        dict(id=2, source_company="Kestrel", name="case differs"),
        dict(id=3, source_company="lumen", name="no write", write_date=None),
    ]
    frames = {"res_company": extract(spark, "res_company", rows)}
    accepted, summary = validation.validate_extracts(frames, ("kestrel", "lumen"), str(tmp_path / "q"))
    assert [r.id for r in accepted["res_company"].collect()] == [1]
    quarantined = spark.read.parquet(str(tmp_path / "q"))
    assert sorted(r.reason for r in quarantined.collect()) == ["id is NULL", "unknown source_company", "write_date is NULL"]
    assert set(quarantined.columns) >= {"table_name", "reason", "id"}
    got = {r.source_company: (r.rows_read, r.rows_quarantined, r.rows_accepted) for r in summary.collect()}
    assert got == {"kestrel": (2, 1, 1), "Kestrel": (1, 1, 0), "lumen": (1, 1, 0)}


def test_schema_drift_reports_each_difference(spark, small_dir):
    assert jobs.schema_drift_check(spark, small_dir).count() == 0
    raw = spark.read.parquet(f"{small_dir}/res_company.parquet").drop("name").withColumn("extra", F.lit(1))
    raw = raw.withColumn("partner_id", F.col("partner_id").cast("string"))
    got = {(r.column_name, r.issue, r.declared_type, r.found_type) for r in validation.schema_drift(spark, {"res_company": raw}).collect()}
    assert got == {("name", "missing", "string", None), ("extra", "extra", None, "int"), ("partner_id", "type", "bigint", "string")}


def test_failed_rebuild_keeps_previous_version(spark):
    good = spark.createDataFrame([(1, 10), (2, 0)], "k int, v int")
    publish_table(spark, good.select("k", (F.lit(100) / F.col("v")).alias("r")).where("v != 0"), "ratio", database="safety")
    assert spark.table("safety.ratio").count() == 1
    failing = good.select("k", (F.lit(100) / F.col("v")).alias("r"))  # divides by zero under ANSI mode
    with pytest.raises(Exception):
        publish_table(spark, failing, "ratio", database="safety")
    assert [r.k for r in spark.table("safety.ratio").collect()] == [1]


def test_build_publishes_and_prunes_partitions(spark, small_dir):
    w = Warehouse(load_extracts(spark, small_dir), loaded_at=F.lit(dt.datetime(2024, 1, 1)).cast("timestamp"))
    counts = {r.mart: r.row_count for r in build_warehouse(spark, w, database="built").collect()}
    assert len(counts) == 8 and all(n > 0 for n in counts.values())
    again = Warehouse(load_extracts(spark, small_dir), loaded_at=F.lit(dt.datetime(2024, 1, 1)).cast("timestamp"))
    assert {r.mart: r.row_count for r in build_warehouse(spark, again, database="built").collect()} == counts
    described = spark.sql("DESCRIBE TABLE EXTENDED built.fct_general_ledger").where("col_name = 'Comment'").collect()
    assert described and "posted journal line" in described[0].data_type
    ledger = spark.table("built.fct_general_ledger")
    assert ledger.columns[:3] == ["gl_line_key", "gl_line_id", "move_key"]
    plan = ledger.where("source_company = 'kestrel' AND fiscal_year = 2023")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(source_company" in plan
    bridge = spark.table("built.bridge_sales_to_gl").where(F.col("order_number") == "SO1003")
    assert "PushedFilters: [IsNotNull(order_number), EqualTo(order_number,SO1003)]" in bridge._jdf.queryExecution().executedPlan().toString()


def test_ledger_plan_is_jvm_only_and_broadcasts_accounts(spark, small_dir):
    gl = jobs._warehouse(spark, small_dir).fct_general_ledger
    plan = gl._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_company_folders_round_trip(spark, small_dir, tmp_path):
    from ledgerloom.sources.extracts import load_company_folders

    combined = load_extracts(spark, small_dir, ["res_partner", "account_move"])
    companies = [r[0] for r in combined["res_partner"].select("source_company").distinct().collect()]
    folders = {}
    for co in companies:
        folder = tmp_path / co
        for table, df in combined.items():
            df.where(F.col("source_company") == co).drop("source_company").write.parquet(str(folder / f"{table}.parquet"))
        folders[co] = str(folder)
    rebuilt = load_company_folders(spark, folders, ["res_partner", "account_move"])
    for table, df in combined.items():
        assert [(f.name, f.dataType) for f in rebuilt[table].schema] == [(f.name, f.dataType) for f in df.schema]
        assert rebuilt[table].exceptAll(df).count() == 0 and df.exceptAll(rebuilt[table]).count() == 0


def test_unread_sources_prefer_landed_extracts(spark, small_dir, tmp_path):
    import shutil

    from ledgerloom.sources import landing
    from ledgerloom.sources.schemas import SOURCE_TABLES

    folder = tmp_path / "landing"
    folder.mkdir()
    for table in SOURCE_TABLES:
        shutil.copyfile(f"{small_dir}/{table}.parquet", folder / f"{table}.parquet")
    # a made-up journal extract, one journal landed twice in two versions
    journals = spark.createDataFrame(
        [(1, "kestrel", "Sales", dt.datetime(2024, 1, 1)), (1, "kestrel", "Sales journal", dt.datetime(2024, 2, 1))],
        "id long, source_company string, name string, write_date timestamp_ntz",
    )
    journals.write.parquet(str(folder / "account_journal.parquet"))
    tables = landing.unread_sources(spark, str(folder), load_extracts(spark, str(folder)))
    assert [r.name for r in tables["account_journal"].collect()] == ["Sales journal"]
    assert "purchase_order" not in tables and "stock_location" in tables
    assert tables["stock_location"].where("id = 12").select("role").first()[0] == "main stock"


def test_broadcast_only_below_the_bound(spark):
    from ledgerloom.operators.joins import broadcast_if_small, has_at_most

    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    assert has_at_most(small, 10) and not has_at_most(small, 9)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(broadcast_if_small(small, 10), "k")._jdf.queryExecution().executedPlan().toString()
        unhinted = big.join(broadcast_if_small(small, 9), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in unhinted


def test_copies_collapse_before_the_shuffle(spark):
    from ledgerloom.operators.versions import latest_version

    # a made-up extract where one key holds a third of the rows as exact copies
    rows = [("hot", 1, dt.datetime(2024, 1, 1), "same")] * 300 + [("c", i, dt.datetime(2024, 1, 1), "x") for i in range(600)]
    df = spark.createDataFrame(rows, "source_company string, id long, write_date timestamp_ntz, payload string")
    out = latest_version(df)
    plan = out._jdf.queryExecution().executedPlan().toString()
    partial = plan.index("row_number(), 1, Partial")
    assert plan.index("Exchange hashpartitioning") < partial  # the partial limit sits below the exchange
    assert out.count() == 601 and out.where("source_company = 'hot'").count() == 1


def test_a_column_missing_from_one_file_is_noticed(spark, small_dir, tmp_path):
    from ledgerloom.sources.extracts import MissingColumnError, extract_path, read_extract
    from ledgerloom.sources.validation import schema_drift

    path = extract_path(str(tmp_path), "res_company")
    whole = spark.read.parquet(extract_path(small_dir, "res_company"))
    whole.coalesce(1).write.parquet(path)
    assert schema_drift(spark, {"res_company": spark.read.parquet(path)}).isEmpty()
    whole.drop("name").coalesce(1).write.mode("append").parquet(path)
    drift = schema_drift(spark, {"res_company": spark.read.parquet(path)}).collect()
    assert [(row.column_name, row.issue) for row in drift] == [("name", "missing")]
    with pytest.raises(MissingColumnError):
        read_extract(spark, path, "res_company")


def test_a_hot_key_is_spread_over_several_join_tasks(spark):
    from ledgerloom.operators.joins import join_spreading_hot_keys
    from ledgerloom.operators.versions import latest_version

    company = F.when(F.col("id") % 1000 == 1, "b").otherwise("a").alias("source_company")
    version = F.lit(dt.datetime(2024, 1, 1)).alias("write_date")
    partners = spark.range(100_000).select(company, "id", version, F.uuid().alias("name")).repartition(4)
    order_partner = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("id")
    orders = spark.range(100_000).select(order_partner, F.uuid().alias("payload")).select(company, "id", "payload")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = join_spreading_hot_keys(orders, latest_version(partners), ["source_company", "id"], "left")
        rows = joined.select("id", "payload", "name", F.spark_partition_id().alias("task")).collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert len(rows) == 100_000 and all(row.name for row in rows)
    assert len({row.task for row in rows if row.id == 7}) > 1


def test_opening_many_files_starts_few_jobs(spark, small_dir, tmp_path):
    from ledgerloom.sources.extracts import read_extract

    folder = str(tmp_path / "res_partner.parquet")
    spark.read.parquet(f"{small_dir}/res_partner.parquet").repartition(60).write.parquet(folder)
    spark.sparkContext.setJobGroup("open", "open an extract")
    opened = read_extract(spark, folder, "res_partner")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("open")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(opened.inputFiles()) > 16 and len(jobs) <= 3


def test_only_tables_that_a_mart_needs_are_opened(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/account_account.parquet").write.parquet(str(tmp_path / "account_account.parquet"))
    alone = Warehouse(load_extracts(spark, str(tmp_path)))
    assert alone.dim_account.count() == Warehouse(load_extracts(spark, small_dir)).dim_account.count()
