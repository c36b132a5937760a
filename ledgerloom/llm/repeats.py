"""Removal of long byte strings that already occur earlier in the corpus.

Every window of ``LENGTH`` bytes is assigned to its *anchor*: the place of the
smallest hash among the shorter strings inside the window.  Equal windows have
equal anchors, so equal strings always meet, and only anchors that occur more than
once in the corpus need their text.  The texts around one anchor are collapsed
when they are equal; what is left is compared through a Burrows-Wheeler transform
(:mod:`ledgerloom.llm.bwt`), which puts equal windows into one interval.

An anchor inside a very common passage can meet more different surroundings than
one task should hold.  Those surroundings are dealt out again by longer anchors,
up to the whole window, which has no surroundings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.bwt import repeat_classes

#: Bytes of a string that counts as a repeat.
LENGTH = 100

#: Anchor lengths: the first for whole texts, the next ones for crowded anchors.
ANCHORS = (40, 84, LENGTH)

#: Different surroundings of one anchor, in bytes, that a task compares at once.
GROUP_BYTES = 4_000_000

#: Bytes of surroundings that share one transform, and of texts that are hashed at a time.
BLOCK_BYTES = 1_000_000
TEXT_BYTES = 400_000

#: Different surroundings that a task remembers before it starts afresh.
MEMO_ROWS = 200_000

_SEPARATOR, _END = b"\xff", b"\xfe"  # neither occurs in UTF-8

_BYTE_CODES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def _string_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position, by doubling."""
    base = 0x9E3779B97F4A7C15
    power, span, part = base, 1, _BYTE_CODES[text]
    whole, done = None, 0
    while True:
        if length & span:
            if whole is None:
                whole = part
            else:
                size = len(part) - done
                whole = whole[:size] * np.uint64(power) + part[done : done + size]
            done += span
        if done == length:
            break
        part = part[:-span] * np.uint64(power) + part[span:]
        power, span = power * power % 2**64, span * 2
    whole = (whole ^ whole >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return whole ^ whole >> np.uint64(29)


def _leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value among ``width`` values from every position."""
    place, span = np.arange(len(values), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        left, right = place[:-step], place[step:]
        best = values[: len(left)] <= values[step:]
        values = np.where(best, values[: len(left)], values[step:])
        place = np.where(best, left, right)
        span += step
    return place


def anchor_runs(texts: list[bytes], anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, windows, hash) of each run of windows that share an anchor."""
    sizes = np.array([len(text) for text in texts], dtype=np.int64)
    joined = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(joined) < LENGTH:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),)
    hashes = _string_hashes(joined, anchor)
    place = _leftmost_minimum(hashes, LENGTH - anchor + 1)
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = owner[: len(place)] == owner[LENGTH - 1 :]
    fresh = np.concatenate(([True], (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])))
    fresh |= np.concatenate(([True], owner[1 : len(place)] != owner[: len(place) - 1]))
    starts = np.flatnonzero(fresh)
    windows = np.diff(np.append(starts, len(place)))
    starts, windows = starts[inside[starts]], windows[inside[starts]]
    firsts = np.cumsum(sizes) - sizes
    return owner[starts], starts - firsts[owner[starts]], windows, hashes[place[starts]]


def _batches(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of bounded size, each with the number of its first text."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > TEXT_BYTES:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]


def _record(names: str, *columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names.split())


def text_anchors(texts: DataFrame) -> DataFrame:
    """(hash, text_key, start, windows, apart) of every anchor of ``texts`` (text_key, text).

    A task skips a text that it has seen, so copies do not crowd their anchors.
    Two anchors of a block prove that their hash is repeated; any more of the same
    hash get a number ``apart``, by which they are dealt instead of crowding one task.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            fresh: dict[int, bytes] = {}
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key not in seen:
                    seen.add(key)
                    fresh[key] = text
            keys, values = np.array(list(fresh), dtype=np.int64), list(fresh.values())
            for first, some in _batches(values):
                owner, starts, windows, hashes = anchor_runs(some, ANCHORS[0])
                places, order = keys[first + owner], np.argsort(hashes, kind="stable")
                proven = np.zeros(len(order), dtype=bool)
                proven[order[2:]] = hashes[order[2:]] == hashes[order[:-2]]
                apart = pa.array(places ^ starts, mask=~proven)
                yield _record(
                    "hash text_key start windows apart", hashes.view(np.int64), places, starts, windows.astype(np.int32), apart
                )

    return texts.mapInArrow(find, "hash long, text_key long, start long, windows int, apart long")


def repeated_anchors(anchors: DataFrame) -> DataFrame:
    """The rows of ``anchors`` whose hash occurs at two places or more."""
    place = F.struct("text_key", "start")
    in_order = Window.partitionBy("hash", "apart").orderBy("text_key", "start")
    beside = (F.lag(place).over(in_order) != place) | (F.lead(place).over(in_order) != place)
    repeated = F.col("apart").isNotNull() | F.coalesce(beside, F.lit(False))
    return anchors.withColumn("repeated", repeated).where("repeated").drop("repeated", "apart")


def pack_texts(texts: DataFrame) -> DataFrame:
    """(text_key, packed) of every text, compressed for the shuffle; a task skips texts it has seen."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, seen = zstandard.ZstdCompressor(level=3), set()
        for batch in batches:
            fresh: dict[int, bytes] = {}
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key not in seen:
                    seen.add(key)
                    fresh[key] = packer.compress(text)
            yield _record("text_key packed", pa.array(fresh, pa.int64()), pa.array(fresh.values(), pa.binary()))

    return texts.mapInArrow(pack, "text_key long, packed binary")


class _Combiner:
    """Spares the shuffle surroundings that a task has already sent on from an earlier place.

    Such a row is a repeat whatever other tasks hold.  It travels as a bare byte
    range under a number of its own, so a very common passage does not crowd the
    task that compares its anchor.
    """

    def __init__(self):
        self.first: dict[bytes, tuple[int, int]] = {}

    def rows(self, hashes: np.ndarray, contexts: list[bytes], ranks: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        if len(self.first) > MEMO_ROWS:
            self.first.clear()
        sent: list[bytes | None] = []
        for context, place in zip(contexts, zip(ranks.tolist(), starts.tolist())):
            if self.first.setdefault(context, place) < place:
                sent.append(None)
            else:
                self.first[context] = place
                sent.append(context)
        sizes = np.fromiter(map(len, contexts), dtype=np.int64, count=len(contexts))
        repeat = np.fromiter((context is None for context in sent), dtype=bool, count=len(sent))
        spread = np.where(repeat, ranks * 1_000_003 + starts, hashes)
        ends = pa.array(starts + sizes, mask=~repeat)
        return _record("hash context rank start end", spread, pa.array(sent, pa.binary()), ranks, starts, ends)


def surroundings(anchors: DataFrame, packed: DataFrame, ranks: DataFrame) -> DataFrame:
    """(hash, context, rank, start, end): the text that the windows of each anchor cover.

    A range that is already known to occur earlier has its end instead of a context.
    """

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker, combiner = zstandard.ZstdDecompressor(), _Combiner()
        for batch in batches:
            for rank, packed_text, runs in zip(*(column for column in batch.columns)):
                text, found = unpacker.decompress(packed_text.as_py()), runs.values
                starts, windows = found.field("start").to_numpy(), found.field("windows").to_numpy()
                context = [text[a:b] for a, b in zip(starts.tolist(), (starts + windows + LENGTH - 1).tolist())]
                yield combiner.rows(found.field("hash").to_numpy(), context, np.full(len(context), rank.as_py()), starts)

    lists = anchors.groupBy("text_key").agg(F.collect_list(F.struct("hash", "start", "windows")).alias("runs"))
    joined = lists.join(ranks.select("text_key", "rank"), "text_key").join(packed, "text_key")
    return joined.select("rank", "packed", "runs").mapInArrow(slices, _CONTEXTS)


_CONTEXTS = "hash long, context binary, rank long, start long, end long"
_FOUND = "rank long, start long, end long, context binary"


def deal_again(crowded: DataFrame, anchor: int) -> DataFrame:
    """Surroundings of crowded anchors, cut up by longer anchors."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combiner = _Combiner()
        for batch in batches:
            contexts = batch.column(0).to_pylist()
            ranks, begins = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for first, some in _batches(contexts):
                owner, starts, windows, hashes = anchor_runs(some, anchor)
                ends = (starts + windows + LENGTH - 1).tolist()
                parts = [some[i][a:b] for i, a, b in zip(owner.tolist(), starts.tolist(), ends)]
                owner = owner + first
                yield combiner.rows(hashes.view(np.int64), parts, ranks[owner], begins[owner] + starts)

    return crowded.select("context", "rank", "start").mapInArrow(cut, _CONTEXTS)


class _Comparison:
    """Collects surroundings anchor by anchor and finds the windows that are not the first of their kind.

    ``found`` gathers (rank, start, end, context): a byte range to remove, or,
    with a context, surroundings of a crowded anchor that must be dealt again.
    """

    def __init__(self):
        self.found: list[tuple[int, int, int, bytes | None]] = []
        self.block: list[tuple[bytes, int, int]] = []
        self.block_bytes = 0
        self.start_anchor(None)

    def start_anchor(self, anchor: int | None) -> None:
        self.anchor, self.last, self.group, self.group_bytes = anchor, (None, None, None), [], 0

    def add(self, anchor: int, context: bytes, rank: int, start: int) -> None:
        """Rows arrive ordered by anchor, context, rank and start."""
        if anchor != self.anchor:
            self.close_anchor()
            self.start_anchor(anchor)
        if (context, rank, start) == self.last:
            return
        if context == self.last[0]:
            self.found.append((rank, start, start + len(context), None))
        else:
            self.group.append((context, rank, start))
            self.group_bytes += len(context)
            if self.group_bytes > GROUP_BYTES:
                self._set_aside()
        self.last = context, rank, start

    def _set_aside(self) -> None:
        self.found += [(rank, start, start, context) for context, rank, start in self.group]
        self.group = []

    def close_anchor(self) -> None:
        if self.group_bytes > GROUP_BYTES:
            self._set_aside()
        elif len(self.group) > 1:
            self.block += self.group
            self.block_bytes += self.group_bytes
            if self.block_bytes > BLOCK_BYTES:
                self.compare_block()

    def compare_block(self) -> None:
        """Classify all windows of the block on one transform."""
        if not self.block:
            return
        contexts = [context for context, _, _ in self.block]
        ranks, begins = (np.array([row[i] for row in self.block], dtype=np.int64) for i in (1, 2))
        sizes = np.array([len(context) for context in contexts])
        text = np.frombuffer(_SEPARATOR.join(contexts) + _END, dtype=np.uint8)
        windows = sizes - LENGTH + 1
        owner = np.repeat(np.arange(len(contexts)), windows)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        classes = repeat_classes(text, LENGTH)[(np.cumsum(sizes + 1) - sizes - 1)[owner] + offset]
        starts = begins[owner] + offset
        order = np.lexsort((starts, ranks[owner], classes))
        later = np.zeros(len(owner), dtype=bool)
        later[order[1:]] = classes[order[1:]] == classes[order[:-1]]
        edges = np.diff(np.concatenate(([False], later, [False])).astype(np.int8))
        # A run of windows ends with its surroundings.
        change = np.flatnonzero(np.diff(owner)) + 1
        begin = np.union1d(np.flatnonzero(edges == 1), change[later[change]])
        stop = np.union1d(np.flatnonzero(edges == -1), change[later[change - 1]])
        ends = starts[stop - 1] + LENGTH
        self.found += zip(ranks[owner[begin]].tolist(), starts[begin].tolist(), ends.tolist(), [None] * len(begin))
        self.block, self.block_bytes = [], 0

    def take(self) -> pa.RecordBatch:
        rows, self.found = self.found, []
        columns = zip(*rows) if rows else [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return _record("rank start end context", *(pa.array(column, kind) for column, kind in zip(columns, kinds)))


def compare_surroundings(contexts: DataFrame) -> DataFrame:
    """Byte ranges that occur earlier, and the surroundings of anchors too crowded to compare."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        comparison = _Comparison()
        for batch in batches:
            known = batch.filter(pc.is_valid(batch.column(4)))
            yield _record("rank start end context", *known.columns[2:], known.column(1))
            rest = batch.filter(pc.is_null(batch.column(4)))
            for row in zip(*(column.to_pylist() for column in rest.columns[:4])):
                comparison.add(*row)
            yield comparison.take()
        comparison.close_anchor()
        comparison.compare_block()
        yield comparison.take()

    dealt = contexts.repartition("hash").sortWithinPartitions("hash", "context", "rank", "start")
    return dealt.mapInArrow(compare, _FOUND)


def repeated_ranges(contexts: DataFrame) -> DataFrame:
    """(rank, start, end) of all byte ranges that occur earlier; ranges may overlap."""
    results = []
    for longer in (*ANCHORS[1:], None):
        found = compare_surroundings(contexts).checkpoint()
        results.append(found.where("context is null").select("rank", "start", "end"))
        crowded = found.where("context is not null")
        if longer is None or crowded.isEmpty():
            break
        contexts = deal_again(crowded, longer)
    whole = results[0]
    for more in results[1:]:
        whole = whole.union(more)
    return whole


def cut_text(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the given ranges, and the ranges merged where they touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.concatenate(([True], starts[1:] > reach[:-1]))
    spans = list(zip(starts[fresh].tolist(), reach[np.append(fresh[1:], True)].tolist()))
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), spans


def cut_texts(ranges: DataFrame, packed: DataFrame, ranks: DataFrame) -> DataFrame:
    """(text_key, spans, kept_sha256) of every text with ranges to remove."""
    schema = "text_key long, spans array<struct<start:long,end:long>>, kept_sha256 string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans, digests = [], []
            for packed_text, found in zip(batch.column(1), batch.column(2)):
                places = found.values
                kept, merged = cut_text(
                    unpacker.decompress(packed_text.as_py()), places.field("start").to_numpy(), places.field("end").to_numpy()
                )
                spans.append([{"start": start, "end": end} for start, end in merged])
                digests.append(hashlib.sha256(kept).hexdigest())
            yield _record("text_key spans kept_sha256", batch.column(0), pa.array(spans, kind), digests)

    lists = ranges.groupBy("rank").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    joined = lists.join(ranks.select("rank", "text_key"), "rank").join(packed, "text_key")
    return joined.select("text_key", "packed", "ranges").mapInArrow(cut, schema)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, spans, kept_sha256) of every document.

    ``spans`` are the byte ranges covered by a string of 100 bytes that also starts
    earlier: in a document with a smaller key, or further left in the same one.
    ``kept_sha256`` is the digest of the bytes outside them.  Null texts are
    empty.  Null keys come last; of rows with equal keys one counts as the first.
    Other columns are not read.  Texts are told apart by a 64-bit hash.
    """
    value = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(key).alias("key"), value.alias("text")).withColumn("text_key", F.xxhash64("text"))
    slim = rows.select(
        "key",
        "text_key",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.sha2("text", 256).alias("whole_sha256"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    place = F.struct(F.col("key").isNull().alias("last"), "key", "row")
    first = slim.where(F.col("n_bytes") >= LENGTH).groupBy("text_key").agg(F.min(place).alias("first"))
    in_order = first.repartitionByRange("first").sortWithinPartitions("first")
    ranks = in_order.select("text_key", "first.row", F.monotonically_increasing_id().alias("rank")).checkpoint()

    texts = rows.where(F.octet_length("text") >= LENGTH).select("text_key", "text")
    anchors = repeated_anchors(text_anchors(texts)).checkpoint()
    ranges = repeated_ranges(surroundings(anchors, pack_texts(texts), ranks))
    cut = cut_texts(ranges, pack_texts(texts), ranks).dropDuplicates(["text_key"]).checkpoint()

    firsts = ranks.select("text_key", F.col("row").alias("first_row"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    copy = F.col("row") != F.col("first_row")
    spans = F.when(copy, whole).otherwise(F.coalesce("spans", F.slice(whole, 1, 0)))
    digest = F.when(copy, F.lit(hashlib.sha256().hexdigest())).otherwise(F.coalesce("kept_sha256", "whole_sha256"))
    return (
        slim.join(firsts, "text_key", "left")
        .join(cut, "text_key", "left")
        .select(F.col("key").alias(key), "n_bytes", spans.alias("spans"), digest.alias("kept_sha256"))
    )
