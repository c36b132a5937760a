"""The stored current versions and their totals; the orders are invented."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

from ledgerloom.plans.incremental import (
    RUNS_PER_LEVEL,
    VersionStore,
    _added_totals,
    compact,
    current_rows,
    current_totals,
    merge_batch,
)
from ledgerloom.streaming.versions import daily_sales_rollup, trial_balance_rollup

from .builders import extract


def orders(spark, *versions):
    day = dt.datetime(2024, 1, 1)
    rows = [
        dict(id=i, source_company="co", write_date=day + dt.timedelta(days=at), date_order=day, state=state, amount_total=Decimal(amount))
        for i, at, state, amount in versions
    ]
    return extract(spark, "sale_order", rows)


def test_a_batch_leaves_rows_of_earlier_ones_as_written(spark, tmp_path):
    store = VersionStore(str(tmp_path))
    merge_batch(spark, store, orders(spark, (1, 0, "sale", 5), (2, 0, "sale", 7)), "first")
    before = {file: file.stat().st_mtime_ns for file in Path(tmp_path).rglob("*.parquet")}
    merge_batch(spark, store, orders(spark, (1, 1, "cancel", 5), (2, -1, "draft", 0)), "second")
    assert {file: file.stat().st_mtime_ns for file in before if file.exists()} == before
    assert sorted((row.id, row.state) for row in current_rows(spark, store).collect()) == [(1, "cancel"), (2, "sale")]


def test_ten_batches_are_written_once_each(spark, tmp_path):
    store = VersionStore(str(tmp_path))
    for n in range(10):
        merge_batch(spark, store, orders(spark, (n % 3, n, "sale", n)), f"batch-{n}")
    assert not any(row.replaces for row in spark.read.parquet(store.progress_path).collect())
    assert sorted((row.id, row.amount_total) for row in current_rows(spark, store).collect()) == [(0, 9), (1, 7), (2, 8)]


def test_totals_follow_the_latest_versions_over_many_batches(spark, tmp_path):
    store = VersionStore(str(tmp_path), rollup=daily_sales_rollup())
    for n in range(RUNS_PER_LEVEL + 2):
        # order 0 gets a new amount in each batch, order 100 + n is new, and a late old version changes nothing
        batch = orders(spark, (0, n, "sale", n), (0, n, "sale", n), (100 + n, 0, "done", 1), (100, -1, "sale", 99))
        assert merge_batch(spark, store, batch, f"batch-{n}")
        assert not merge_batch(spark, store, batch, f"batch-{n}")
        total = current_totals(spark, store).first()
        assert (total["_rows"], total["amount_total"]) == (n + 2, n + n + 1)
    compact(spark, store)
    assert current_rows(spark, store).count() == RUNS_PER_LEVEL + 3
    assert current_totals(spark, store).first() == total


def test_totals_are_updated_without_broadcasting_stored_rows_or_headers(spark, tmp_path):
    line = dict(id=1, source_company="co", move_id=1, write_date=dt.datetime(2024, 1, 1), parent_state="posted")
    lines = extract(spark, "account_move_line", [line])
    store = VersionStore(str(tmp_path), rollup=trial_balance_rollup(lines.select("source_company", "move_id")))
    merge_batch(spark, store, lines, "first")
    plan = _added_totals(spark, store, lines)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
