import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators import costing
from ledgerloom.plans import jobs
from ledgerloom.plans.history import snapshot_history
from ledgerloom.sources.extracts import load_extracts

from .builders import extract
from .oracle import assert_same_rows

JANUARY, MARCH, MAY = (dt.datetime(2024, month, 1) for month in (1, 3, 5))


def test_later_extracts_close_the_versions_they_replace(spark):
    def run(*rows):
        companies = extract(spark, "res_company", [{"id": i, "source_company": "lumen", "write_date": at} for i, at in rows])
        found = snapshot_history(spark, {"res_company": companies}, "test").collect()
        return sorted((row.id, row.version, row.valid_from, row.valid_to, row.is_current) for row in found)

    first = [(1, 1, JANUARY, MAY, False), (1, 2, MAY, None, True)]
    assert run((1, JANUARY), (1, MAY), (1, MAY)) == first
    assert run((1, MAY)) == first
    assert run((1, MARCH), (2, MARCH)) == [
        (1, 1, JANUARY, MARCH, False), (1, 2, MARCH, MAY, False), (1, 3, MAY, None, True), (2, 1, MARCH, None, True),
    ]


def test_a_history_continues_with_extracts_in_another_folder(spark, small_dir, tmp_path):
    for table, rows in load_extracts(spark, small_dir).items():
        later = rows.where("id = 1 and source_company = 'lumen'").limit(int(table == "res_company"))
        later.withColumn("write_date", F.lit(dt.datetime(2030, 1, 1))).write.parquet(str(tmp_path / f"{table}.parquet"))
    first = jobs.source_history_snapshot(spark, small_dir, series="shared").collect()
    both = jobs.source_history_snapshot(spark, str(tmp_path), series="shared").collect()
    assert len(both) == len(first) + 1
    mine = [row for row in both if (row.table_name, row.source_company, row.id) == ("res_company", "lumen", 1)]
    assert [row.is_current for row in sorted(mine, key=lambda row: row.version)] == [False] * (len(mine) - 1) + [True]
    assert max(row.valid_from for row in mine) == dt.datetime(2030, 1, 1)


def test_costs_do_not_depend_on_how_moves_are_cut_into_blocks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(costing, "BLOCK_MOVES", 3)
    assert_same_rows(jobs.fifo_stock_costing(spark, small_dir), small_dir, "fifo_stock_costing")


def test_month_end_report_reads_only_published_marts(spark, small_dir):
    built = jobs.month_end_close_report(spark, small_dir)
    again = jobs.published_month_end_close(spark)
    assert sorted(again.collect()) == sorted(built.collect())
    assert again.inputFiles() and not any(file.split("file://")[-1].startswith(small_dir) for file in again.inputFiles())
