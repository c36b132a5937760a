"""Streams into a stored table; the rows are invented."""

import datetime as dt

from ledgerloom.streaming.versions import ledger_stream_upsert

from .builders import extract


def test_a_new_checkpoint_on_an_old_store_loses_nothing(spark, tmp_path):
    store, old, new = (str(tmp_path / name) for name in ("store", "old", "new"))
    for i, landing in enumerate((old, new)):
        lines = [dict(id=10 * i + n, source_company="co", write_date=dt.datetime(2024, 1, 1)) for n in range(5)]
        extract(spark, "account_move_line", lines).coalesce(1).write.parquet(landing)
        ledger_stream_upsert(spark, landing, store, f"{landing}-checkpoint")
    again = ledger_stream_upsert(spark, new, store, f"{new}-checkpoint")
    assert sorted(row.id for row in again.collect()) == [*range(5), *range(10, 15)]
