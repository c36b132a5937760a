"""Merging batches of record versions into a stored current-version table.

Extracts arrive as batches of row versions (new rows, changed rows, exact
repeats, late versions).  :func:`merge_batch` folds one batch into a store
that gives exactly the latest version of every ``(source_company, id)``,
optionally maintaining totals over the current rows (a rollup) by adding
the contribution of each new version and retracting that of the version it
replaces.

Layout under the store folder::

    runs/<id>/rows/         one version per key, from one or more batches
    runs/<id>/totals/       what these batches added to the totals (optional)
    progress/               one row per write: its batch, its run, the runs it replaces

A batch is written as a run of its own, so its cost depends on its own size and
not on that of the store.  Every 32nd run also takes in the 31 before it, and 32
of those make a larger one, so a row is rewritten only a few times however many
batches follow.  Readers take the latest version among the runs;
:func:`compact` leaves a single run, which needs no such choice.

Written runs are never changed.  A run counts from the moment that its row in
``progress/`` exists, which is one small file.  A stopped batch leaves nothing
that is read and is simply merged again; a batch that is replayed after its row
was written changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerloom.operators.versions import latest_version
from ledgerloom.plans.leaves import same_key

_PROGRESS_SCHEMA = "batch_id string, run string, level int, replaces array<string>"

#: Runs of one level that are merged into one of the next.  A merge shuffles and
#: writes all their rows again, while reading more runs only opens more files.
RUNS_PER_LEVEL = 32


@dataclass(frozen=True)
class Rollup:
    """Totals kept over the current rows.

    ``contribution`` maps current rows to the rows they add to the totals,
    with ``group_cols`` and numeric ``measures`` (rows that contribute
    nothing are filtered out).  A ``_rows`` count is kept per group; groups
    whose count falls to zero are hidden when the totals are read.
    """

    contribution: Callable[[DataFrame], DataFrame]
    group_cols: tuple[str, ...]
    measures: tuple[tuple[str, str], ...]  # (name, stored type)


@dataclass(frozen=True)
class VersionStore:
    """A folder holding the current version of every record, and optional totals.

    ``buckets`` is accepted for existing callers and has no effect: Spark sizes the files.
    """

    path: str
    keys: tuple[str, ...] = ("source_company", "id")
    version_col: str = "write_date"
    buckets: int = 16
    rollup: Rollup | None = None

    @property
    def progress_path(self) -> str:
        return f"{self.path}/progress"


@dataclass
class _Progress:
    """Batches merged so far, and the level of every run that counts."""

    batches: set[str]
    runs: dict[str, int]

    def add(self, batch_id: str | None, run: str, level: int, replaces: Iterable[str]) -> None:
        self.batches.add(batch_id)
        self.runs = {name: at for name, at in self.runs.items() if name not in replaces} | {run: level}


# Progress already read or written by this process, per store folder.  The log on
# storage is read once per process; later rows are appended to both.
_PROGRESS: dict[str, _Progress] = {}


def _progress(spark: SparkSession, store: VersionStore) -> _Progress:
    if store.path not in _PROGRESS:
        try:
            log = spark.read.schema(_PROGRESS_SCHEMA).parquet(store.progress_path).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise  # a damaged store must not pass for a new one
            log = []
        if any(row.run is None for row in log):
            raise ValueError(f"{store.path} has the layout of an earlier release; merge its batches into a new folder")
        replaced = {run for row in log for run in row.replaces}
        runs = {row.run: row.level for row in log if row.run not in replaced}
        _PROGRESS[store.path] = _Progress({row.batch_id for row in log}, runs)
    return _PROGRESS[store.path]


def _apply(spark: SparkSession, store: VersionStore, batch_id: str | None, run: str, level: int, replaces: list[str]) -> None:
    """Let a written run count, in place of those that it replaces."""
    row = spark.createDataFrame([(batch_id, run, level, replaces)], _PROGRESS_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(store.progress_path)
    _progress(spark, store).add(batch_id, run, level, replaces)


def _read(spark: SparkSession, store: VersionStore, runs: Iterable[str], part: str = "rows") -> DataFrame:
    return spark.read.parquet(*(f"{store.path}/runs/{run}/{part}" for run in runs))


def _latest(store: VersionStore, rows: DataFrame) -> DataFrame:
    return latest_version(rows, store.keys, store.version_col)


def _sums(rollup: Rollup, rows: DataFrame) -> DataFrame:
    measures = [F.sum(name).cast(kind).alias(name) for name, kind in rollup.measures]
    return rows.groupBy(*rollup.group_cols).agg(*measures, F.sum("_rows").cast("long").alias("_rows"))


def _added_totals(spark: SparkSession, store: VersionStore, incoming: DataFrame) -> DataFrame:
    """What the new versions add to the totals, less what the versions they replace had added."""
    rollup, keys, runs = store.rollup, list(store.keys), _progress(spark, store).runs

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        measures = [(F.col(name) * sign).cast(kind).alias(name) for name, kind in rollup.measures]
        return rollup.contribution(rows).select(*rollup.group_cols, *measures, F.lit(sign).cast("long").alias("_rows"))

    if not runs:
        return _sums(rollup, signed(incoming, 1))
    stored = _read(spark, store, runs)
    # Shuffled, because a broadcast would send every batch's keys through the driver.
    wanted = incoming.select(*keys).hint("shuffle_hash")
    known = stored.join(wanted, same_key(stored, wanted, keys), "left_semi")
    versions = known.withColumn("_new", F.lit(False)).unionByName(incoming.withColumn("_new", F.lit(True)))
    newest_first = Window.partitionBy(*keys).orderBy(F.col(store.version_col).desc_nulls_last(), "_new")
    # Where the batch's row is the newest, the row after it is the version that it replaces.
    placed = versions.select("*", F.first("_new").over(newest_first).alias("_won"), F.row_number().over(newest_first).alias("_place"))
    won, lost = placed.where("_won and _place = 1"), placed.where("_won and _place = 2")
    return _sums(rollup, signed(won, 1).unionByName(signed(lost, -1)))


def _write_run(
    spark: SparkSession, store: VersionStore, batch_id: str | None, level: int, taken: list[str], incoming: DataFrame | None = None
) -> None:
    """Write the runs ``taken`` and a batch's rows as one run, and let it count."""
    run = uuid.uuid4().hex
    parts = [_read(spark, store, taken)] if taken else []
    rows = parts[0] if incoming is None else incoming
    if parts and incoming is not None:
        rows = parts[0].unionByName(incoming)
    (_latest(store, rows) if taken else rows).write.parquet(f"{store.path}/runs/{run}/rows")
    if store.rollup is not None:
        totals = [_read(spark, store, taken, "totals")] if taken else []
        if incoming is not None:
            totals.append(_added_totals(spark, store, incoming))
        merged = totals[0] if len(totals) == 1 else totals[0].unionByName(totals[1])
        (_sums(store.rollup, merged) if taken else merged).write.parquet(f"{store.path}/runs/{run}/totals")
    _apply(spark, store, batch_id, run, level, taken)


def merge_batch(spark: SparkSession, store: VersionStore, batch: DataFrame, batch_id: str) -> bool:
    """Fold ``batch`` into ``store`` exactly once; returns False when it was already applied."""
    progress = _progress(spark, store)
    if batch_id in progress.batches:
        return False
    level, taken = 0, []
    while len(same := [run for run, at in progress.runs.items() if at == level]) >= RUNS_PER_LEVEL - 1:
        taken += same
        level += 1
    _write_run(spark, store, batch_id, level, taken, _latest(store, batch))
    return True


def compact(spark: SparkSession, store: VersionStore) -> None:
    """Merge all runs into one, so that the stored rows are exactly the current ones."""
    runs = _progress(spark, store).runs
    if len(runs) > 1:
        _write_run(spark, store, None, max(runs.values()) + 1, list(runs))


def merge_batches(spark: SparkSession, store: VersionStore, batches: Iterable[tuple[str, DataFrame]]) -> int:
    """Merge batches in order, leaving one stored row per key; returns how many were newly applied."""
    applied = sum(1 for batch_id, batch in batches if merge_batch(spark, store, batch, batch_id))
    compact(spark, store)
    return applied


def current_rows(spark: SparkSession, store: VersionStore) -> DataFrame:
    """The current version of every record."""
    runs = _progress(spark, store).runs
    rows = _read(spark, store, runs)
    return rows if len(runs) == 1 else _latest(store, rows)


def current_totals(spark: SparkSession, store: VersionStore) -> DataFrame:
    """The rollup totals over the current rows (groups with no rows hidden)."""
    runs = _progress(spark, store).runs
    return _sums(store.rollup, _read(spark, store, runs, "totals")).where(F.col("_rows") > 0)
