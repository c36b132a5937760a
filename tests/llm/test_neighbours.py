import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import neighbours
from ledgerloom.llm.neighbours import nearest_neighbours


def search(spark, rows, count=5, every=4):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, row string, shard int, key int")
    return nearest_neighbours(table, F.col("vec_id") % every == 0, count).collect()


def test_recall_order_and_scores_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 400)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 150)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 16))
    points = (centres[draw.integers(0, 6, 1500)] + 0.4 * draw.normal(size=(1500, 16))).astype(np.float32)
    found = search(spark, [(i, point.tolist(), "", 0, 0) for i, point in enumerate(points)])
    exact = points.astype(np.float64) @ points.T.astype(np.float64)
    assert len(found) == 375 * 5
    hits = 0
    for row in found:
        assert abs(row.score - exact[row.query_id, row.vec_id]) < 1e-9 and row.vec_id != row.query_id
        hits += (exact[row.query_id] > row.score + 1e-12).sum() - (exact[row.query_id, row.query_id] > row.score) < 5
    assert hits / len(found) >= 0.9


def test_few_rows_ties_and_unusable_vectors(spark):
    good = [1.0, 0.0]
    unusable = [None, [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [], [1.0]]
    rows = [(0, good), (1, good), (2, good), (3, [0.5, 9.0]), *enumerate(unusable, 4), (None, good), (0, good)]
    found = search(spark, [(*row, "", 0, 0) for row in rows], count=20)
    near = [(row.query_id, row["rank"], row.vec_id, row.score) for row in found]
    one = [(0, 1, 0, 1.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0), (0, 4, None, 1.0), (0, 5, 3, 0.5)]
    assert sorted(near, key=lambda row: row[1]) == sorted(one * 2, key=lambda row: row[1])


def test_of_many_equal_vectors_the_smallest_keys_are_returned(spark):
    rows = [(i, [1.0, 0.0], "", 0, 0) for i in range(47, 0, -1)]
    found = search(spark, rows, count=3, every=47)
    assert [(row["rank"], row.vec_id) for row in sorted(found, key=lambda row: row["rank"])] == [(1, 1), (2, 2), (3, 3)]


def test_empty_table_and_single_row(spark):
    assert search(spark, []) == []
    assert search(spark, [(0, [1.0], "", 0, 0)]) == []
