"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Equal fingerprints are collapsed first, so a group of copies counts once.  The
distinct fingerprints are dealt into shards that share two runs of bits: with at
most ``k`` differing bits, one of ``k + 1`` runs is equal, and so is one of
``k + 1`` runs of what is left.  No link is lost, and a shard stays small however
many documents there are.  Each shard becomes a BK-tree (children keyed by their
distance to the parent), which a lookup follows only along edges within reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.text import utf8_values

SEED = 42

#: Shingles hashed at a time, so that one very long text needs little memory.
_BLOCK = 200_000


def fingerprint(text: bytes, shingle: int) -> int:
    """64 majority bits over the hashes of the text's word shingles; 0 for no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    stops = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
    starts = [0, *ends[: len(stops) - 1].tolist()]
    votes, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(stops), _BLOCK):
        spans = zip(starts[i : i + _BLOCK], stops[i : i + _BLOCK])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(stops), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """SimHash of each whole text as a long with the fingerprint's 64 bits; null counts as empty."""

    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = np.array([fingerprint(text, shingle) for text in utf8_values(batch)], dtype=np.uint64)
            yield pa.array(values.view(np.int64))

    return prints(text)


class BKTree:
    """Fingerprints arranged by Hamming distance."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def near(self, value: int, radius: int) -> list[int]:
        """Members within ``radius`` bits of ``value``."""
        found, open_nodes = [], [self.root]
        while open_nodes:
            node = open_nodes.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            for edge, child in self.children[node].items():
                if -radius <= edge - distance <= radius:
                    open_nodes.append(child)
        return found

    def add(self, value: int) -> None:
        node = self.root
        while (distance := (node ^ value).bit_count()) and distance in self.children[node]:
            node = self.children[node][distance]
        if distance:
            self.children[node][distance] = value
            self.children[value] = {}


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all members of a shard that lie within reach of each other.

    Links inside a group that is already connected are left out, so a shard
    gives fewer links than it has members.
    """
    tree, group, links = BKTree(values[0]), {value: value for value in values}, []

    def top(value: int) -> int:
        while group[value] != value:
            group[value] = value = group[group[value]]
        return value

    for value in values[1:]:
        for other in tree.near(value, radius):
            if (one := top(value)) != (two := top(other)):
                group[one] = two
                links.append((value, other))
        tree.add(value)
    return links


def _shard_keys(print_: Column, radius: int) -> Column:
    """The shards of a fingerprint: every pair of a run of bits and a run of the rest."""
    pieces = radius + 1
    cuts = [64 * i // pieces for i in range(pieces + 1)]
    keys = []
    for i in range(pieces):
        low, high = cuts[i], cuts[i + 1]
        width = high - low
        first = F.shiftrightunsigned(print_, low).bitwiseAND((1 << width) - 1)
        # What is left, with the bits above the run moved down to close the hole.
        below = print_.bitwiseAND((1 << low) - 1) if low else F.lit(0).cast("long")
        above = F.shiftleft(F.shiftrightunsigned(print_, high), low) if high < 64 else F.lit(0).cast("long")
        rest, left = below.bitwiseOR(above), 64 - width
        marks = [left * j // pieces for j in range(pieces + 1)]
        for j in range(pieces):
            second = F.shiftrightunsigned(rest, marks[j]).bitwiseAND((1 << (marks[j + 1] - marks[j])) - 1)
            keys.append(F.xxhash64(F.lit(i * pieces + j), first, second))
    return F.array(*keys)


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``radius`` bits apart."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, members = None, []

        def batch_of(links: list[tuple[int, int]]) -> pa.RecordBatch:
            ends = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        for batch in batches:
            shards = batch.column(0).to_numpy()
            values = batch.column(1).to_numpy().view(np.uint64)
            links: list[tuple[int, int]] = []
            borders = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for start, end in zip(borders, borders[1:]):
                if start == end:
                    continue
                if shards[start] != shard:
                    if len(members) > 1:
                        links += shard_links(members, radius)
                    shard, members = shards[start], []
                members += values[start:end].tolist()
            yield batch_of(links)
        if len(members) > 1:
            yield batch_of(shard_links(members, radius))

    shards = prints.select(F.explode(_shard_keys(F.col("print"), radius)).alias("shard"), "print")
    dealt = shards.repartition("shard").sortWithinPartitions("shard", "print")
    return dealt.mapInArrow(search, "a long, b long")


def near_duplicate_groups(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(print, component, component_id) for every distinct fingerprint of ``prints`` (doc_id, print).

    A component holds the fingerprints that are reachable over links of at most
    ``radius`` bits; ``component`` is one of them.  ``component_id`` is the smallest
    document id among them; components share it where documents share their id.
    Null ids are ignored unless a component has no other.
    """
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(first, radius)).checkpoint()
    linked = first.join(roots, F.col("print") == F.col("node"))
    lowest = linked.groupBy("root").agg(F.min("first").alias("lowest")).withColumnRenamed("root", "of")
    members = roots.join(lowest, F.col("root") == F.col("of")).select("node", "root", "lowest")
    return (
        first.join(members, F.col("print") == F.col("node"), "left")
        .select("print", F.coalesce("root", "print").alias("component"), F.coalesce("lowest", "first").alias("component_id"))
        .checkpoint()
    )
