"""Mixing sources to target weights, to the word.

Every source gets a word budget.  A budget above the source's size is met by
whole repeats of the source; what remains is a subset-sum problem.  Documents are
counted by exact length, a proportional share of every length is taken, and a
bounded-knapsack program over the counts of the remaining documents closes the
last gap.  Which documents of a length are taken is decided by a seeded hash, so
reruns agree.  Only counts per length are ever gathered, never documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.ranking import rank_within_groups

#: Counts of at most this many (source, length) pairs are broadcast; more are joined by a shuffle.
MAX_BROADCAST_LENGTHS = 200_000

#: Leading bits of the seeded hash that split the documents of one length.
_SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than blank, tab and line breaks; null has 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(lengths: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Word budget ``target`` per source, from ``lengths`` (source, size, documents).

    Sources in code-point order, null last, take the weights in turn and share
    the words of all sources.  A budget stops at ``max_repeats`` times its
    source; the excess is shared again by weight among the others.
    """
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    order = [F.col("source").isNull().asc(), F.col("source").asc()]
    ranked = rank_within_groups(sources, [], order, rank_col="place")
    cycle = F.array(*(F.lit(float(weight)) for weight in weights))
    weighted = ranked.withColumn("weight", F.get(cycle, (F.col("place") - 1) % len(weights))).checkpoint()

    limit, per_weight, capped = F.col("source_size") * float(max_repeats), 0.0, -1
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = F.col("weight") * per_weight > limit
        row = weighted.agg(
            F.count(F.when(full, 1)).alias("capped"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("spent"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if row.capped == capped or not row.open:
            break
        capped, per_weight = row.capped, (total - row.spent) / row.open
    return weighted.select("source", "source_size", F.least(F.col("weight") * per_weight, limit).alias("target"))


def fit_budget(lengths: np.ndarray, documents: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest below ``budget``.

    A proportional share comes first, then single documents in the order of
    what rounding took from them.  The gap is then shorter than one document
    and is closed by :func:`fill_gap`.
    """
    total = int((lengths * documents).sum())
    if budget <= 0 or not total:
        return np.zeros(len(lengths), dtype=np.int64)
    share = documents * min(1.0, budget / total)
    taken = np.floor(share).astype(np.int64)
    gap = budget - int((lengths * taken).sum())
    order = np.argsort(taken - share, kind="stable")
    order = order[(documents > taken)[order] & (lengths[order] > 0)]
    order = order[np.cumsum(lengths[order]) <= gap]
    taken[order] += 1
    gap -= int(lengths[order].sum())
    return taken + fill_gap(lengths, documents - taken, gap)


def fill_gap(lengths: np.ndarray, documents: np.ndarray, gap: int) -> np.ndarray:
    """Bounded knapsack: the subset of the counted documents with the most words up to ``gap``.

    The bits of an integer mark the reachable sums.  Counts are split into
    powers of two, and the program ends as soon as the gap is reachable.
    """
    extra = np.zeros(len(lengths), dtype=np.int64)
    reachable, every, steps = 1, (1 << (max(gap, 0) + 1)) - 1, []
    for i in np.argsort(lengths, kind="stable"):
        length = int(lengths[i])
        left, times = (min(int(documents[i]), gap // length) if 0 < length <= gap else 0), 1
        while left > 0 and not reachable >> gap & 1:
            times = min(times, left)
            steps.append((reachable, i, times))
            reachable |= reachable << (length * times) & every
            left, times = left - times, times * 2
    missing = reachable.bit_length() - 1
    for before, i, times in reversed(steps):
        if not before >> missing & 1:
            missing -= int(lengths[i]) * times
            extra[i] += times
    return extra


def _plan_source(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole repeats of one source and the number of documents per length that get one more."""
    rows = rows.sort_values("size")  # a shuffle gives them in any order, and equal shares are taken in turn
    size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    repeats = int(target // size) if size else 1
    more = fit_budget(rows["size"].to_numpy(), rows["documents"].to_numpy(), round(target - repeats * size))
    return rows.assign(repeats=repeats, more=more)


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    key: Sequence[str] = ("doc_id", "text"),
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target, copies and taken.

    ``copies`` says how often the mix repeats the document and ``taken`` how many
    words that makes.  ``key`` names the columns that the seeded choice hashes;
    rows that agree in all of them share their fate.  Null texts have no words,
    null sources form one source, documents without words are copied as often as
    their source, and an existing column ``mix`` is replaced.
    """
    own = docs.drop("mix")
    pick = F.xxhash64(F.lit(seed), *key)
    sized = own.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), pick.alias("pick"))
    plan = plan_mix(sized.checkpoint(), weights, max_repeats)
    one = F.struct(word_count(F.col(text)).alias("size"), pick.alias("pick"))
    marked = own.withColumn("mix", one)
    plan = broadcast_if_small(plan.select(F.struct("*").alias("mix_plan")), MAX_BROADCAST_LENGTHS)
    same = F.col(source).eqNullSafe(F.col("mix_plan.source")) & (F.col("mix.size") == F.col("mix_plan.size"))
    copies = F.col("mix_plan.repeats") + F.when(F.col("mix.pick") <= F.col("mix_plan.last_pick"), 1).otherwise(0)
    return marked.join(plan, same).withColumn(
        "mix",
        F.struct(
            "mix.size",
            "mix_plan.source_size",
            "mix_plan.target",
            copies.alias("copies"),
            (copies * F.col("mix.size")).alias("taken"),
        ),
    ).drop("mix_plan")


def plan_mix(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Repeats of each (source, size) and the last hash that gets one copy more.

    ``sized`` holds source, size and pick (the seeded hash) of every document.
    """
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")).checkpoint()
    targets = source_targets(lengths, weights, max_repeats).withColumnRenamed("source", "of")
    schema = "source string, size long, documents long, source_size long, target double, repeats long, more long"
    budgets = (
        lengths.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .groupBy("source")
        .applyInPandas(_plan_source, schema)
        .checkpoint()
    )

    # The last document taken of each length: first the slice of hashes it lies in, then its hash.
    part = F.shiftright("pick", 64 - _SLICE_BITS)
    slices = sized.groupBy("source", "size", part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("source", "size").orderBy("part")
    chosen = budgets.where("more > 0").select(F.col("source").alias("of"), F.col("size").alias("length"), "more")
    same_length = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length"))
    borders = (
        slices.withColumn("upto", F.sum("n").over(upto))
        .join(chosen, same_length)
        .where("upto >= more and upto - n < more")
        .select("of", "length", F.col("part").alias("border"), (F.col("more") - F.col("upto") + F.col("n")).alias("nth"))
        .checkpoint()
    )
    inside = sized.join(borders, same_length & (part == F.col("border")))
    nth = F.row_number().over(Window.partitionBy("of", "length").orderBy("pick"))
    last = inside.withColumn("row", nth).where("row = nth").select("of", "length", F.col("pick").alias("last_pick"))
    return budgets.join(last, same_length, "left").select(
        "source", "size", "source_size", "target", "repeats", "last_pick"
    ).checkpoint()
