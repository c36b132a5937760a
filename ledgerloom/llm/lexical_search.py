"""Ranked lexical search with hashed max-sketches.

Every document is scored for every item by the items' terms it holds: rare terms
weigh more, repeats count less and less, long documents count less.  Scoring all
pairs term by term would be slow, so each document's impacts are folded into a
short sketch that keeps the largest impact per hashed coordinate.  One matrix
product then gives upper bounds for a block of documents and all items.  Documents
are scored exactly in descending order of their bound, until no bound reaches the
lowest score already in an item's list.

Each task keeps a short list per item; the lists are merged by Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.text import utf8_values

#: Coordinates of a sketch.
WIDTH = 1024

#: Documents whose bounds are computed together, and words that are read together.
BLOCK_DOCUMENTS = 1024
BLOCK_WORDS = 1_000_000

#: Items and bytes of their texts that one scan of the documents serves, on average.
ITEMS_PER_SCAN = 4_000
BYTES_PER_SCAN = 4 << 20

#: Bounds are raised by this share, more than single precision can lose.
_SLACK = 1.0001

#: Documents of one item that are scored together.
_STEP = 64

_NO_KEY = np.iinfo(np.int64).max

#: A-Z become a-z; other ASCII characters than letters and digits part terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and any characters beyond ASCII."""
    return text.translate(_TERM_BYTES).split()


@dataclass
class Postings:
    """The items' terms in a block of documents, sorted by document and term.

    pairs: ``document * vocabulary + term``; times: occurrences; lengths: terms of each document.
    """

    size: int
    pairs: np.ndarray
    times: np.ndarray
    lengths: np.ndarray

    @property
    def documents(self) -> np.ndarray:
        return self.pairs // self.size

    @property
    def terms(self) -> np.ndarray:
        return self.pairs % self.size


def postings(texts: list[bytes], vocabulary: dict[bytes, int]) -> Iterator[tuple[int, Postings]]:
    """Blocks of documents with the place of their first document."""
    size, block, words, first = max(1, len(vocabulary)), [], 0, 0

    def read() -> Postings:
        lengths = np.array([len(one) for one in block], dtype=np.int64)
        known = map(vocabulary.get, chain.from_iterable(block), repeat(-1))
        found = np.fromiter(known, dtype=np.int64, count=int(lengths.sum()))
        pairs = np.repeat(np.arange(len(block)) * size, lengths) + found
        return Postings(size, *np.unique(pairs[found >= 0], return_counts=True), lengths)

    for i, text in enumerate(texts):
        block.append(terms(text))
        words += len(block[-1])
        if len(block) == BLOCK_DOCUMENTS or words > BLOCK_WORDS:
            yield first, read()
            block, words, first = [], 0, i + 1
    if block:
        yield first, read()


class Searcher:
    """Ranks blocks of documents for a fixed set of items and keeps the best of each."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, documents: int, words: int, top: int):
        self.items, self.weights, self.top = items, weights, top
        self.documents, self.words = documents, words
        self.lookup = np.zeros((len(items), WIDTH), dtype=np.float32)
        for row, item in zip(self.lookup, items):
            np.add.at(row, item % WIDTH, weights[item])
        self.scores = np.zeros((len(items), top), dtype=np.int64)
        self.keys = np.full((len(items), top), _NO_KEY, dtype=np.int64)

    def add(self, block: Postings, keys: np.ndarray) -> None:
        """Search a block; ``keys`` names its documents."""
        if not len(block.pairs):
            return
        room = 10 + 90 * block.lengths * self.documents // self.words
        impacts = 1_000_000_000 * block.times // (1000 * block.times + 8 * room[block.documents])
        sketch = np.zeros((WIDTH, len(keys)), dtype=np.float32)
        np.maximum.at(sketch, (block.terms % WIDTH, block.documents), impacts.astype(np.float32))
        bounds = self.lookup @ sketch * np.float32(_SLACK)
        for i in np.flatnonzero(bounds.max(axis=1) >= np.maximum(self.scores[:, -1], 1)):
            self._rescore(i, bounds[i], block, impacts, keys)

    def _rescore(self, i: int, bounds: np.ndarray, block: Postings, impacts: np.ndarray, keys: np.ndarray) -> None:
        """Score documents exactly, highest bound first, while they can still enter the item's list."""
        wanted, weights = self.items[i], self.weights[self.items[i]]
        order = np.flatnonzero(bounds >= max(self.scores[i, -1], 1))
        order = order[np.argsort(-bounds[order])]
        for start in range(0, len(order), _STEP):
            some = order[start : start + _STEP]
            if bounds[some[0]] < self.scores[i, -1]:
                return
            pairs = some[:, None] * block.size + wanted
            at = np.minimum(np.searchsorted(block.pairs, pairs), len(block.pairs) - 1)
            exact = (np.where(block.pairs[at] == pairs, impacts[at], 0) * weights).sum(axis=1)
            scores = np.concatenate([self.scores[i], exact])
            names = np.concatenate([self.keys[i], keys[some]])
            best = np.lexsort((names, -scores))[: self.top]
            self.scores[i], self.keys[i] = scores[best], names[best]

    def found(self) -> pa.RecordBatch:
        item, place = np.nonzero(self.scores)
        keys = self.keys[item, place]
        columns = [pa.array(item), pa.array(keys, mask=keys == _NO_KEY), pa.array(self.scores[item, place])]
        return pa.RecordBatch.from_arrays(columns, ["item", "doc_key", "score"])


def _rank_block(docs: DataFrame, texts: list[bytes], top: int) -> DataFrame:
    """(item, doc_key, score) candidates for the items' ``texts``; ``docs`` holds key and words."""
    spark = docs.sparkSession
    split = [set(terms(text)) for text in texts]
    names = sorted(set().union(*split))
    vocabulary = spark.sparkContext.broadcast({term: i for i, term in enumerate(names)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, words = np.zeros(len(names), dtype=np.int64), 0, 0
        for batch in batches:
            for _, block in postings(utf8_values(batch.column(1)), vocabulary.value):
                held += np.bincount(block.terms, minlength=len(names))[: len(names)]
                documents += int((block.lengths > 0).sum())
                words += int(block.lengths.sum())
        numbers = np.concatenate([[documents, words], held])
        some = np.flatnonzero(numbers)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(numbers[some])], ["place", "n"])

    # One number per term of the items, whatever the number of documents.
    counted = docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    numbers = dict(map(tuple, counted))
    documents, words = numbers.get(0, 0), numbers.get(1, 0)
    held = [numbers.get(i + 2, 0) for i in range(len(names))]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held], dtype=np.int64)
    items = [np.array(sorted(vocabulary.value[term] for term in one), dtype=np.int64) for one in split]
    plan = spark.sparkContext.broadcast((items, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(*plan.value, documents, words, top)
        for batch in batches:
            keys = batch.column(0).fill_null(_NO_KEY).to_numpy(zero_copy_only=False)
            for first, block in postings(utf8_values(batch.column(1)), vocabulary.value):
                searcher.add(block, keys[first : first + len(block.lengths)])
        yield searcher.found()

    return docs.mapInArrow(search, "item long, doc_key long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = 10, key: str = "doc_id", item_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """(item_key, rank, key, score): the ``top`` documents with the highest score above 0 for each row of ``items``.

    Equal scores rank by ascending key, null keys last; rows that repeat are
    ranked each.  Null texts have no terms, and items without terms find nothing.
    ``key`` is an integer column.  Items are served in blocks of bounded size, one
    block per scan of the documents.
    """
    spark = docs.sparkSession
    read = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("words"))
    asked = items.select(F.col(item_key).alias("name"), F.col(text).alias("words")).where("words is not null")
    size = asked.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("words")), F.lit(0))).first()
    scans = max(1, math.ceil(size[0] / ITEMS_PER_SCAN), math.ceil(size[1] / BYTES_PER_SCAN))
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_key"))
    found = []
    for scan in range(scans):
        block = asked.where(F.pmod(F.xxhash64("name", "words"), F.lit(scans)) == scan).collect()
        names = spark.createDataFrame([(i, row["name"]) for i, row in enumerate(block)], _named(asked))
        ranked = _rank_block(read, [row["words"].encode() for row in block], top).withColumn("rank", F.row_number().over(best))
        found.append(ranked.where(F.col("rank") <= top).join(F.broadcast(names), F.col("item") == F.col("no")))
    every = found[0]
    for one in found[1:]:
        every = every.union(one)
    return every.select(F.col("name").alias(item_key), "rank", F.col("doc_key").alias(key), "score")


def _named(asked: DataFrame) -> str:
    return f"no long, name {asked.schema['name'].dataType.simpleString()}"
