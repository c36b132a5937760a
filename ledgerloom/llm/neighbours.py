"""Approximate nearest neighbours on one small-world graph per shard.

Vectors are dealt into shards of bounded size.  Each shard is a hierarchical
navigable small-world graph: every layer holds a random sixteenth of the layer below,
and each member links to near but differently placed members.  Links are stored as
flat arrays of row numbers.  Queries descend from the top layer, in blocks; what the
shards find is scored exactly and merged.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard and queries of a block, about.
SHARD_ROWS = 8_192
BLOCK_ROWS = 2_048

#: Links of a member in each direction, and the nearest members that they are chosen from.
LINKS = 16
CANDIDATES = 48

#: Nearest members that a search keeps in view on the lowest layer, and links followed at once.
BEAM = 96
STEP = 4


def nearest_members(vectors: np.ndarray, count: int) -> np.ndarray:
    """For every row the ``count`` rows with the largest inner product, nearest first, without itself."""
    found = []
    for start in range(0, len(vectors), 512):
        scores = vectors[start : start + 512] @ vectors.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        near = np.argpartition(-scores, count - 1, axis=1)[:, :count]
        found.append(np.take_along_axis(near, np.argsort(-np.take_along_axis(scores, near, 1), axis=1), 1))
    return np.concatenate(found)


def spread_links(vectors: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Choose up to ``LINKS`` of the near rows: one is left out when a chosen link lies closer to it."""
    links = np.full((len(near), LINKS), -1, dtype=np.int32)
    for start in range(0, len(near), 512):
        block = near[start : start + 512]
        points = vectors[block]
        own = np.einsum("nd,nkd->nk", vectors[start : start + 512], points)
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(block.shape, dtype=bool)
        for k in range(block.shape[1]):
            closer = np.where(chosen, between[:, :, k], -np.inf).max(axis=1)
            chosen[:, k] = (own[:, k] >= closer) & (chosen.sum(axis=1) < LINKS)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
        kept = np.take_along_axis(block, order, 1)
        links[start : start + 512, : kept.shape[1]] = np.where(np.take_along_axis(chosen, order, 1), kept, -1)
    return links


def both_ways(links: np.ndarray) -> np.ndarray:
    """Links and, in the free places of twice the width, links back."""
    size, width = links.shape
    source, slot = np.nonzero(links >= 0)
    pairs = np.concatenate((np.stack((source, links[source, slot]), 1), np.stack((links[source, slot], source), 1)))
    back = np.repeat([0, 1], len(source))
    order = np.lexsort((back, pairs[:, 0]))
    pairs = pairs[order]
    place = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
    table = np.full((size, 2 * width), -1, dtype=np.int32)
    fits = place < 2 * width
    table[pairs[fits, 0], place[fits]] = pairs[fits, 1]
    return table


def build_graph(vectors: np.ndarray, seed: int = 11) -> list[tuple[np.ndarray, np.ndarray]]:
    """(members, links) of each layer from the lowest up; links are positions among the members."""
    draw = np.random.default_rng(seed)
    members, layers = np.arange(len(vectors)), []
    while True:
        inside = vectors[members]
        count = min(CANDIDATES, len(members) - 1)
        if count < 1:
            layers.append((members, np.full((len(members), 1), -1, dtype=np.int32)))
        else:
            layers.append((members, both_ways(spread_links(inside, nearest_members(inside, count)))))
        if len(members) <= CANDIDATES:
            return layers
        members = np.sort(draw.choice(members, max(1, len(members) // LINKS), replace=False))


def search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, scores) of the nearest members found for all queries, nearest first; -1 where none."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), dtype=bool)
    view = np.full((len(queries), beam), -1, dtype=np.int64)
    view[:, : entries.shape[1]] = entries[:, :beam]
    seen[rows, view] = True
    scores = np.where(view >= 0, np.einsum("qd,qkd->qk", queries, vectors[view]), -np.inf)
    closed = view < 0
    while True:
        step = np.argsort(np.where(closed, np.inf, -scores), axis=1, kind="stable")[:, :STEP]
        going = ~np.take_along_axis(closed, step, 1)
        if not going.any():
            break
        np.put_along_axis(closed, step, True, 1)
        near = np.where(going[:, :, None], links[np.take_along_axis(view, step, 1)], -1).reshape(len(queries), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        fresh = np.where(near >= 0, np.einsum("qd,qkd->qk", queries, vectors[near]), -np.inf)
        view, scores = np.concatenate((view, near), 1), np.concatenate((scores, fresh), 1)
        closed = np.concatenate((closed, near < 0), 1)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        view, scores, closed = (np.take_along_axis(table, best, 1) for table in (view, scores, closed))
    return view, scores


def search_graph(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray) -> np.ndarray:
    """Rows of the nearest vectors found for each query; -1 where there are fewer than ``BEAM``."""
    found = np.tile(layers[-1][0][:BEAM], (len(queries), 1))
    for depth in range(len(layers) - 1, -1, -1):
        members, links = layers[depth]
        entries = np.where(found >= 0, np.searchsorted(members, found), -1)
        beam = BEAM if depth == 0 else 4 * LINKS
        places, _ = search_layer(vectors[members], links, queries, entries, min(beam, max(len(members), entries.shape[1])))
        found = np.where(places >= 0, members[places], -1)
    return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def usable_vector(vector: Column) -> Column:
    """False for vectors that are null, empty, zero or hold null or non-finite components."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, good) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, count: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, key, score): the nearest other rows found for every row where ``is_query`` holds.

    Nearness is the inner product, in double precision; ties go to the smaller
    key.  Rows without a usable vector, or whose vector has another length than
    most, take no part.  Repeated rows are neighbours of each other.
    """
    own = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    own = own.where(usable_vector(F.col("vector"))).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    length = own.agg(F.mode(F.size("vector"), True)).first()[0]
    own = own.where(F.size("vector") == (length or 0))
    rows, asked = own.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(rows / SHARD_ROWS)), max(1, math.ceil(asked / BLOCK_ROWS))

    def build(table: pa.Table) -> pa.Table:
        # In the order of keys, so that of equally near members the one with the smaller key comes first.
        table = table.sort_by([("key", "ascending"), ("row", "ascending")])
        points = _matrix(table["vector"])
        body = pickle.dumps((table["row"].to_numpy(), points, build_graph(points.astype(np.float32))))
        return pa.table({"shard": table["shard"][:1], "keys": pa.array([table["key"].to_pylist()], pa.list_(pa.int64())), "graph": pa.array([body], pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        body = pickle.dumps((table["row"].to_numpy(), _matrix(table["vector"])))
        return pa.table({"block": table["block"][:1], "asked": pa.array([table["key"].to_pylist()], pa.list_(pa.int64())), "queries": pa.array([body], pa.binary())})

    def search(table: pa.Table) -> pa.Table:
        members, points, layers = pickle.loads(table["graph"][0].as_py())
        asking, queries = pickle.loads(table["queries"][0].as_py())
        keys, asked_keys = table["keys"][0].values, table["asked"][0].values
        found = search_graph(points.astype(np.float32), layers, queries.astype(np.float32))
        query, place = np.nonzero((found >= 0) & (members[found] != asking[:, None]))
        near = found[query, place]
        scores = np.einsum("nd,nd->n", queries[query].astype(np.float64), points[near].astype(np.float64))
        # Only the best of this shard can be among the best of all.
        order = np.lexsort((near, -scores, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[rank < 2 * count]
        asked, best = query[order], near[order]
        columns = (asking[asked], asked_keys.take(asked), keys.take(best), scores[order])
        return pa.table(columns, ["query_row", "query_id", "key", "score"])

    dealt = own.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    graphs = dealt.groupBy("shard").applyInArrow(build, "shard long, keys array<long>, graph binary").checkpoint()
    asking = own.where("asks").withColumn("block", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)))
    packed = asking.groupBy("block").applyInArrow(gather, "block long, asked array<long>, queries binary")
    everywhere = packed.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    pairs = everywhere.join(graphs, "shard").groupBy("shard", "block")
    found = pairs.applyInArrow(search, "query_row long, query_id long, key long, score double")
    order = Window.partitionBy("query_row").orderBy(F.col("score").desc(), F.col("key").asc_nulls_last())
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return best.select("query_id", "rank", F.col("key").alias(key), "score")
