"""Aligning the tokens of two tokenizers over the same texts.

A byte-level vocabulary (A) and a sentence-piece vocabulary (B) cut a text in
different places.  Where both cut, the text falls into groups, and an A and a B
token are linked where their bytes overlap.  Links that many documents share show
which tokens stand for each other.

Both tokenizers always cut before a blank that follows another character, so a
word is aligned once and remembered.  The character offsets of ``tokenizers`` and
the spans of ``sentencepiece`` give the cuts; inside characters of several bytes
they are refined with the bytes that the tokens decode to.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.processors import ByteLevel

from ledgerloom.config import shared_checkpoint_dir
from ledgerloom.llm.text import str_values
from ledgerloom.llm.vocabulary import byte_symbols, text_chunks
from ledgerloom.operators.joins import broadcast_if_small

#: Aligned words that a Python worker remembers before it starts afresh.
MEMO_WORDS = 400_000

#: Pairs of token ids that are broadcast with their counts; more are joined by a shuffle.
MAX_BROADCAST_PAIRS = 8_000_000

#: A word with the blanks before it.  A blank after white space, or at the end, does not start a new word.
_WORDS = re.compile(r".(?:[^ ]|(?<=\s) | \Z)*", re.DOTALL)

_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class TokenAligner:
    """Aligns words with one pair of vocabularies and remembers them.

    Per word it keeps the number of A tokens, B tokens and groups, the groups as
    text, and the linked ids as ``a << 32 | b``.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.first.no_padding()
        self.first.no_truncation()
        self.first.post_processor = ByteLevel(trim_offsets=False)
        self.second = SentencePieceProcessor(model_proto=pieces)
        to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        tokens = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.first_sizes = np.array([sum(symbol in to_byte for symbol in token) for token in tokens])
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece holds a blank after another character, so words can't be aligned one by one")
        single = [_BYTE_PIECE.fullmatch(name) for name in names]
        self.second_bytes = [
            bytes([int(byte[1], 16)]) if byte else name.replace("▁", " ").encode() for name, byte in zip(names, single)
        ]
        self.is_byte = np.array([byte is not None for byte in single])
        numbers = [str(i) for i in range(max(len(tokens), len(names)))]
        # An id as text: inside a group, and as the last one of its tokenizer.
        self.inner, self.last_a, self.last_b = (np.array([i + end for i in numbers], dtype=object) for end in ",|;")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.empty((0, 3), dtype=np.int64)
        self.links = np.empty(0, dtype=np.int64)
        self.starts = np.zeros(1, dtype=np.int64)
        self.uses = np.empty(0, dtype=np.int64)

    def forget_rare(self) -> None:
        """Keep only words that were met again since they were learned, if these are few enough."""
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > MEMO_WORDS // 2:
            self.forget()
            return
        words, sizes = list(self.known), np.diff(self.starts)[kept]
        self.links = self.links_of(kept)
        self.known = {words[old]: new for new, old in enumerate(kept.tolist())}
        self.groups = [self.groups[i] for i in kept.tolist()]
        self.counts, self.uses = self.counts[kept], np.zeros(len(kept), dtype=np.int64)
        self.starts = np.cumsum(np.append(0, sizes))

    def read(self, texts: list[str]) -> Iterator[np.ndarray | None]:
        """The places of each text's words in the memo; None for a text without tokens."""
        for chunk in text_chunks(texts):
            split = [_WORDS.findall(" " + text) if text else [] for text in chunk]
            if len(self.known) > MEMO_WORDS:
                self.forget_rare()
            new = list(set(chain.from_iterable(split)).difference(self.known))
            # Words at the end of a text may end in white space, which would run into the next word.
            joined = [word for word in new if not word[-1].isspace()]
            self._learn([joined] if joined else [])
            self._learn([[word] for word in new if word[-1].isspace()])
            for words in split:
                places = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
                np.add.at(self.uses, places, 1)
                yield places if len(places) and self.counts[places, 0].all() else None

    def _learn(self, runs: list[list[str]]) -> None:
        """Align words; those of a run are encoded as one text."""
        found = [self._align(run) for run in runs]
        if not found:
            return
        for word in chain.from_iterable(runs):
            self.known[word] = len(self.known)
        for groups, _, _, _ in found:
            self.groups += groups
        self.counts = np.concatenate([self.counts, *(counts for _, counts, _, _ in found)])
        self.links = np.concatenate([self.links, *(links for _, _, links, _ in found)])
        self.uses = np.append(self.uses, np.zeros(len(self.known) - len(self.uses), dtype=np.int64))
        sizes = np.concatenate([sizes for _, _, _, sizes in found])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def _first_cuts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the A tokens and the byte at which each ends."""
        encoding = self.first.encode(text, add_special_tokens=False)
        ids = np.array(encoding.ids, dtype=np.int64)
        spans = np.fromiter(chain.from_iterable(encoding.offsets), dtype=np.int64, count=2 * len(ids)).reshape(-1, 2)
        place = np.arange(len(text) + 1)
        if not text.isascii():
            points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
            place[1:] = np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
        ends = place[spans[:, 1]]
        # Tokens that part a character all end at its last byte by their offsets.
        parted = np.append(spans[1:, 0] < spans[:-1, 1], False)
        return ids, np.where(parted, np.cumsum(self.first_sizes[ids]), ends)

    def _second_cuts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the B tokens and the byte at which each ends; the text's first blank is the one that B adds."""
        pieces = self.second.encode(text[1:], return_type="proto").pieces
        read = chain.from_iterable((piece.id, piece.begin, piece.end) for piece in pieces)
        ids, starts, ends = np.fromiter(read, dtype=np.int64, count=3 * len(pieces)).reshape(-1, 3).T
        # The bytes of a character all start at its first byte by their spans, as does an added blank before them.
        new = np.append(True, (starts[1:] != starts[:-1]) | ~self.is_byte[ids[:-1]])[: len(ids)]
        nth = np.arange(len(ids)) - np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
        return ids, 1 + np.where(self.is_byte[ids], starts + nth + 1, ends)

    def _align(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Groups, counts, links and number of links of each word."""
        text = "".join(words)
        word_ends = np.cumsum([len(word.encode()) for word in words])
        a_ids, a_ends = self._first_cuts(text)
        b_ids, b_ends = self._second_cuts(text)
        same = b"".join(map(self.second_bytes.__getitem__, b_ids.tolist())) == text.encode()
        if not same and len(words) > 1:
            parts = [self._align([word]) for word in words]
            groups, counts, links, sizes = zip(*parts)
            return list(chain.from_iterable(groups)), *map(np.concatenate, (counts, links, sizes))
        if not same:
            return [""], np.zeros((1, 3), dtype=np.int64), np.empty(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
        cut_by = np.zeros(int(word_ends[-1]) + 1, dtype=np.int8)
        cut_by[a_ends] += 1
        cut_by[b_ends] += 2
        cuts, shared = np.flatnonzero(cut_by), np.flatnonzero(cut_by == 3)
        links = a_ids[np.searchsorted(a_ends, cuts)] << 32 | b_ids[np.searchsorted(b_ends, cuts)]
        upto = [np.searchsorted(ends, word_ends, side="right") for ends in (a_ends, b_ends, shared, cuts)]
        sizes = [np.diff(one, prepend=0) for one in upto]

        # All ids as text in the order they are written: each group's A tokens, then its B tokens.
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        a_upto, b_upto = (np.searchsorted(ends, shared, side="right") for ends in (a_ends, b_ends))
        written = np.empty(len(a_ids) + len(b_ids), dtype=object)
        a_last, b_last = cut_by[a_ends] == 3, cut_by[b_ends] == 3
        a_texts = np.where(a_last, self.last_a[a_ids], self.inner[a_ids])
        b_texts = np.where(b_last, self.last_b[b_ids], self.inner[b_ids])
        written[np.arange(len(a_ids)) + np.append(0, b_upto)[a_group]] = a_texts
        written[np.arange(len(b_ids)) + a_upto[b_group]] = b_texts
        written, borders = written.tolist(), [0, *(upto[0] + upto[1]).tolist()]
        groups = ["".join(written[i:j])[:-1] for i, j in zip(borders, borders[1:])]
        return groups, np.stack(sizes[:3], axis=1), links, sizes[3]

    def links_of(self, places: np.ndarray) -> np.ndarray:
        """The links of all words at ``places``, in order."""
        starts, sizes = self.starts[places], self.starts[places + 1] - self.starts[places]
        before = np.cumsum(sizes) - sizes
        return self.links[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> TokenAligner:
    """The process's aligner for a pair of vocabulary files."""
    return TokenAligner(byte_level, pieces)


def align_column(spark: SparkSession, text: Column, byte_level: str, pieces: str) -> Column:
    """How two tokenizers cut each whole text, as a struct.

    ``byte_level`` and ``pieces`` are the paths of a byte-level JSON vocabulary (A)
    and a sentence-piece model (B).  ``n_a``, ``n_b`` and ``n_groups`` count tokens and
    groups; ``groups`` writes the ids of each group, as in ``5,8|7;2|4,4``; ``links`` holds
    the linked pairs of ids as ``a_id << 32 | b_id`` and ``times`` how often each occurs.
    Texts that are null, empty or changed by B have no tokens.
    """
    with open(byte_level, encoding="utf-8") as one, open(pieces, "rb") as two:
        files = spark.sparkContext.broadcast((one.read(), two.read()))

    @F.arrow_udf("n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>")
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(*files.value)
        for batch in batches:
            counts, groups, ends = [], [], [0]
            links, times = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
            for places in aligner.read(str_values(batch)):
                if places is None:
                    places = np.empty(0, dtype=np.int64)
                counts.append(aligner.counts[places].sum(axis=0))
                groups.append(";".join(map(aligner.groups.__getitem__, places.tolist())))
                for values, some in zip((links, times), np.unique(aligner.links_of(places), return_counts=True)):
                    values.append(some)
                ends.append(ends[-1] + len(links[-1]))
            totals, offsets = np.array(counts, dtype=np.int64).reshape(-1, 3), pa.array(ends, pa.int32())
            flat = [pa.array(np.concatenate(links)), pa.array(np.concatenate(times), pa.int32())]
            lists = [pa.ListArray.from_arrays(offsets, values) for values in flat]
            fields = [*map(pa.array, totals.T), pa.array(groups, pa.string()), *lists]
            yield pa.StructArray.from_arrays(fields, ["n_a", "n_b", "n_groups", "groups", "links", "times"])

    return align(text)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without ``links`` and ``times``, but with n_links, n_best and count_sum.

    A link's count is the number of rows that hold its pair of ids.  ``n_best`` counts
    links whose count is the highest of their A id, ties included, and ``count_sum``
    adds up all counts.  The rows are written once below the checkpoint folder,
    because the counts must be known before any row is judged.
    """
    spark = aligned.sparkSession
    written = f"{shared_checkpoint_dir(spark).rstrip('/')}/alignment-{uuid.uuid4().hex[:10]}"
    numbered = aligned.withColumn("link_row", F.monotonically_increasing_id())
    numbered.write.option("compression", "zstd").parquet(written)
    stored = spark.read.schema(numbered.schema).parquet(written)

    counts = stored.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("held")).checkpoint()
    a_id = F.shiftright("link", 32)
    highest = counts.groupBy(a_id.alias("a_id")).agg(F.max("held").alias("most"))
    judged = counts.join(highest, a_id == F.col("a_id")).select("link", "held", (F.col("held") == F.col("most")).alias("best"))

    single = stored.select("link_row", F.explode(F.arrays_zip("links", "times")).alias("one"))
    single = single.select("link_row", F.col("one.links").alias("link"), F.col("one.times").alias("times"))
    summed = single.join(broadcast_if_small(judged, MAX_BROADCAST_PAIRS), "link").groupBy("link_row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("held")).alias("count_sum"),
    )
    found = stored.drop("links", "times").join(summed, "link_row", "left").drop("link_row")
    return found.fillna(0, ["n_links", "n_best", "count_sum"])
