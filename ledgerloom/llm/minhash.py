"""Near-duplicate documents by MinHash with tensored bands.

A document's words give a set of shingles, and two sets are linked when they share
most of their members.  Each set is summed up by a few *collections* of minimum
hashes.  The key of a table is a pair of collections, so ``c`` collections serve
``c * (c - 1) / 2`` tables, and the number of hashes is about the square root of what
separate tables would need.

No key has all its members compared.  First every member is checked against one of
them, the lead, which connects most groups of copies.  Members of keys that are still
in several pieces are compared further only where they differ from the lead in the same
rare shingles, which two linked sets always do.  Every link is confirmed on the full
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.text import utf8_values

#: Collections of minimum hashes per document, and hashes in each.  Sets that share
#: 80 of 100 members agree in two collections or more in all but about 1 of 80,000 cases.
COLLECTIONS = 20
HASHES = 3

#: Shingles whose minimum hashes are taken together.
_BLOCK = 250_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PRIME = np.uint64(0xD6E8FEB86659FD93)


def _scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _PRIME
    values = (values ^ (values >> np.uint64(32))) * _PRIME
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes, shingle: int = 2) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles.

    A-Z count as a-z.  A text with fewer words than a shingle gives its whole
    sequence as one member, a text without words gives none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(shingle, len(words))
    members = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        members = _scramble(members * _MIX + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(members)


def collection_keys(sets: list[np.ndarray], seed: int = 1) -> np.ndarray:
    """One row of ``COLLECTIONS`` keys for each set; every set has a member."""
    draw = np.random.default_rng(seed)
    masks = draw.integers(0, 2**64, size=COLLECTIONS * HASHES, dtype=np.uint64)
    keys = np.empty((len(sets), COLLECTIONS), dtype=np.uint64)
    sizes = np.array([len(one) for one in sets])
    for rows in _blocks(sizes):
        members = np.concatenate([sets[i] for i in rows])
        starts = np.cumsum(sizes[rows]) - sizes[rows]
        for at in range(COLLECTIONS):
            key = np.full(len(rows), at + 1, dtype=np.uint64)
            for mask in masks[at * HASHES : (at + 1) * HASHES]:
                lowest = np.minimum.reduceat((members ^ mask) * _PRIME, starts)
                key = _scramble(key * _MIX + lowest)
            keys[rows, at] = key
    return keys


def _blocks(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Runs of rows with about ``_BLOCK`` members together, or one larger row."""
    if len(sizes):
        block = np.cumsum(sizes) // _BLOCK
        yield from np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(block)) + 1)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate(values) if values else np.empty(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def sketch_column(text: Column, shingle: int = 2) -> Column:
    """Struct of ``node`` (a hash of the shingle set), ``size`` (its members) and ``keys``, one per collection."""

    @F.arrow_udf("node long, size long, keys array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = [shingle_set(one, shingle) for one in utf8_values(batch)]
            nodes = np.array([xxhash.xxh64_intdigest(one.tobytes()) for one in sets], dtype=np.uint64)
            filled = np.flatnonzero([len(one) > 0 for one in sets])
            keys = [np.empty(0, dtype=np.uint64)] * len(sets)
            for i, row in zip(filled.tolist(), collection_keys([sets[i] for i in filled])):
                keys[i] = row
            fields = [pa.array(nodes.view(np.int64)), pa.array([len(one) for one in sets], pa.int64()), _lists(keys)]
            yield pa.StructArray.from_arrays(fields, ["node", "size", "keys"])

    return sketch(text)


def shingle_column(text: Column, shingle: int = 2) -> Column:
    """The full shingle set of each text as an array of long."""

    @F.arrow_udf("array<long>")
    def members(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _lists([shingle_set(one, shingle) for one in utf8_values(batch)])

    return members(text)


def table_members(nodes: DataFrame) -> DataFrame:
    """(table_key, node, lead) wherever a key is shared, from ``nodes`` (node, keys).

    Collections that no other set agrees with are left out before pairs are
    formed, so most documents give no rows.  Keys with equal members are named once.
    ``lead`` is the member that agrees with most others in single collections: in a
    group of copies, one close to all of them.
    """
    single = nodes.select("node", F.explode("keys").alias("part"))
    shared = single.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own_parts = [F.sort_array(F.collect_list("part")).alias("parts"), F.sum("n").alias("weight")]
    parts = single.join(shared, "part").groupBy("node").agg(*own_parts).where("size(parts) > 1")
    pairs = F.expr("flatten(transform(parts, (a, i) -> transform(slice(parts, i + 2, size(parts)), b -> xxhash64(a, b))))")
    tables = parts.select("node", "weight", F.explode(pairs).alias("table_key")).checkpoint()
    members = tables.groupBy("table_key").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("node", F.struct("weight", "node")).alias("lead"), F.bit_xor(F.xxhash64("node")).alias("print")
    )
    named = members.where("n > 1").groupBy("n", "lead", "print").agg(F.min("table_key").alias("table_key"))
    return tables.join(named.select("table_key", "lead"), "table_key").drop("weight").checkpoint()


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle sets share at least ``percent`` of 100 members.  ``sets``: node, members."""
    one = sets.select(F.col("node").alias("a"), F.col("members").alias("left"))
    two = sets.select(F.col("node").alias("b"), F.col("members").alias("right"))
    both = pairs.join(one, "a").join(two, "b").where(_sizes_fit(F.size("left"), F.size("right"), percent))
    counted = both.withColumn("shared", F.size(F.array_intersect("left", "right")).cast("long"))
    together = F.size("left") + F.size("right") - F.col("shared")
    return counted.where(100 * F.col("shared") >= percent * together).select("a", "b")


def _sizes_fit(one: Column, two: Column, percent: int) -> Column:
    """False where one set is too small to share enough of the other."""
    return 100 * F.least(one, two).cast("long") >= percent * F.greatest(one, two).cast("long")


def difference_pairs(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that may be linked though one of them is not linked with their lead.

    ``compared`` holds lead, lead_size, node, size, root and ``apart``, the shingles
    that only one of lead and node has.  Sets as similar as asked differ in at most
    ``most`` times their sizes.  When a set differs from the lead in more than that,
    any set it is linked with must differ from the lead in many of the same
    shingles, so the two agree in one of the rarest of these.
    """
    most = (100 - percent) / (100 + percent)
    n_apart = F.size("apart")
    excess = n_apart - most * (F.col("size") + F.col("lead_size"))
    common = (n_apart - most * (F.col("size") - F.col("lead_size"))) / 2

    def reach(least: Column) -> Column:
        return n_apart - F.greatest(F.ceil(least - 1e-6), F.lit(1)) + 1

    own = ["lead", "node", "size", "root", "n_apart", "far", "reach", "near_reach"]
    far = excess > 0
    single = compared.withColumn("n_apart", n_apart).withColumn("far", far).withColumn("near_reach", reach(common))
    single = single.withColumn("reach", F.when(far, reach(excess / 2)).otherwise(F.col("near_reach")))
    single = single.select(*own, F.explode("apart").alias("member"))
    spread = single.groupBy("lead", "member").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    order = Window.partitionBy("lead", "node").orderBy("n", "member")
    # Shingles of one set only come first in the order, though they lead to no partner.
    alone = F.col("n_apart") - F.count(F.lit(1)).over(Window.partitionBy("lead", "node"))
    ranked = single.join(spread, ["lead", "member"]).withColumn("place", F.row_number().over(order) + alone)
    rare = ranked.where("place <= reach").withColumn("near", F.expr("place <= near_reach"))
    rare = rare.select("lead", "member", F.struct("node", "size", "root", "n_apart", "far", "near", "place").alias("one")).checkpoint()

    a, b = F.col("one"), F.col("two")
    once = ~b.far & b.near | b.far & a.near & b.near & (a.node < b.node)
    # From the first shingle they agree in, what follows in both must suffice.
    rest = 1 + F.least(a.n_apart - a.place, b.n_apart - b.place)
    enough = 2 * rest + 1e-6 >= a.n_apart + b.n_apart - most * (a["size"] + b["size"])
    met = rare.where("one.far").join(rare.withColumnRenamed("one", "two"), ["lead", "member"])
    fits = (a.root != b.root) & once & enough & _sizes_fit(a["size"], b["size"], percent)
    return met.where(fits).select(a.node.alias("a"), b.node.alias("b")).distinct()


def near_duplicate_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 2, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) of every row of ``docs``.

    Rows are linked when their shingle sets share at least ``percent`` of 100
    members; ``component_id`` is the smallest key reachable over links.  Texts that
    are null or without words have no shingles and are linked with nothing, equal
    texts are linked.  A null key counts only in a component without any other;
    rows that share a key are judged each by its own text.
    """
    own, words = F.col(key), F.col(text)
    place = F.struct(own.alias("id"), F.xxhash64(words).alias("text_key"))
    rows = docs.select(own.alias("id"), place.alias("place"), sketch_column(words, shingle).alias("sketch"))
    rows = rows.select("id", "place", "sketch.*").checkpoint()

    filled = rows.where("size > 0")
    own_set = [F.min("id").alias("first"), F.min("place").alias("place"), F.any_value("keys").alias("keys")]
    first = filled.groupBy("node").agg(*own_set).checkpoint()
    tables = table_members(first)

    chosen = first.join(tables.select("node").distinct(), "node").select("node", F.col("place").alias("chosen"))
    texts = docs.select(place.alias("place"), words.alias("words")).join(chosen, F.col("place").eqNullSafe(F.col("chosen")))
    sets = texts.select("node", shingle_column(F.col("words"), shingle).alias("members")).dropDuplicates(["node"]).checkpoint()

    led = tables.where("node != lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct()
    links = confirmed_links(led, sets, percent).checkpoint()
    groups = connected_components(links)
    groups = sets.select("node").join(groups, "node", "left").select("node", F.coalesce("root", "node").alias("root")).checkpoint()

    pieces = tables.join(groups, "node").groupBy("table_key")
    pieces = pieces.agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"))
    broken = pieces.where("low != high and n > 2").select("table_key")
    left = tables.where("node != lead").join(broken, "table_key").select("lead", "node").distinct().checkpoint()
    if not left.isEmpty():
        leads = sets.select(F.col("node").alias("lead"), F.col("members").alias("lead_members"))
        apart = F.concat(F.array_except("members", "lead_members"), F.array_except("lead_members", "members"))
        compared = left.join(leads, "lead").join(sets, "node").join(groups, "node").select(
            "lead", F.size("lead_members").alias("lead_size"), "node", F.size("members").alias("size"), "root", apart.alias("apart")
        )
        more = confirmed_links(difference_pairs(compared, percent), sets, percent)
        known = groups.where("node != root").select(F.col("root").alias("a"), F.col("node").alias("b"))
        groups = connected_components(known.union(more))

    members = first.join(groups, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "first").checkpoint()
    lowest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = members.join(lowest, "root").select("node", "component_id")
    found = rows.join(named, "node", "left")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"))
