"""Byte-pair vocabularies in the JSON format of the ``tokenizers`` library.

A vocabulary file is read once where the query is planned and its content is
broadcast (a few megabytes, whatever the corpus), so executors need no access
to the file.  Every Python worker parses it once.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import regex

NO_RANK = np.iinfo(np.int32).max

#: Words are merged together with others of up to the same length; above the
#: last length a word is merged alone, with a heap.
WORD_LENGTHS = (6, 9, 12, 16, 24, 48, 128, 512)

#: Bytes of words that are merged together.
BLOCK_BYTES = 400_000

#: Characters that are split and merged at a time.
CHUNK_CHARS = 500_000

#: Character classes (letters, numbers, white space) of Unicode, and of Latin-1,
#: for which the standard library's matcher is twice as fast.
UNICODE_CLASSES = (r"\p{L}", r"\p{N}", r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000")
LATIN_CLASSES = (
    r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff",
    r"0-9\xb2\xb3\xb9\xbc-\xbe",
    r"\t-\r \x85\xa0",
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The file's content, ready to be broadcast."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_symbols() -> list[str]:
    """The printable character that stands for each of the 256 bytes.

    Bytes that print in Latin-1 stand for themselves; the others take the code
    points from 256 upwards, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(byte if byte in printable else next(hidden)) for byte in range(256)]


class WordPattern:
    """A split pattern written once for any text and for texts in Latin-1.

    ``template`` names the character classes ``{L}``, ``{N}`` and ``{S}``.
    """

    def __init__(self, template: str):
        def filled(classes: Sequence[str]) -> str:
            letters, numbers, spaces = classes
            return template.replace("{L}", letters).replace("{N}", numbers).replace("{S}", spaces)

        self._any = regex.compile(filled(UNICODE_CLASSES))
        self._latin = re.compile(filled(LATIN_CLASSES))

    def split(self, text: str) -> list[str]:
        return (self._latin if is_latin(text) else self._any).findall(text)


def is_latin(text: str) -> bool:
    """True when every character is in Latin-1."""
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@dataclass(frozen=True)
class Vocabulary:
    """Token ids and merges of one byte-pair vocabulary.

    first, last: id of each byte as a symbol inside a word and at its end.
    pairs: the mergeable pairs ``left * size + right``, sorted.
    ranks: the rank of each of ``pairs``; merged: the token that a rank makes.
    """

    ids: dict[str, int]
    special: dict[str, int]
    byte_decoder: bool
    first: np.ndarray
    last: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @property
    def size(self) -> int:
        return len(self.ids)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbours; a negative id has no neighbour."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], NO_RANK)

    def merge_words(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word (pre-token) with its token ids, in any order."""
        encoded = [word.encode("utf-8") for word in words]
        lengths = np.array([len(word) for word in encoded])
        lower = 0
        for upper in WORD_LENGTHS:
            chosen = np.flatnonzero((lengths > lower) & (lengths <= upper))
            for some in np.array_split(chosen, 1 + len(chosen) * upper // BLOCK_BYTES):
                if len(some):
                    yield from self._merge_short([words[i] for i in some], [encoded[i] for i in some], lengths[some])
            lower = upper
        for i in np.flatnonzero(lengths > lower):
            yield words[i], self._merge_long(encoded[i])

    def _symbols(self, encoded: bytes, ends: np.ndarray) -> np.ndarray:
        values = np.frombuffer(encoded, dtype=np.uint8)
        symbols = self.first[values]
        symbols[ends] = self.last[values[ends]]
        return symbols

    def _merge_short(self, words: list[str], encoded: list[bytes], lengths: np.ndarray) -> Iterator[tuple[str, list[int]]]:
        """Merge words of similar length together.

        Each row holds the parts of a word, and beside them the rank of each pair
        of neighbours.  Every step scans a row for its lowest rank, deletes that
        boundary and refreshes the ranks on both sides; words without a mergeable
        pair leave the block.
        """
        width = int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        parts = np.full(inside.shape, -1, dtype=np.int32)
        parts[inside] = self._symbols(b"".join(encoded), np.cumsum(lengths) - 1)
        parts = np.pad(parts, ((0, 0), (0, 1)), constant_values=-1)
        near = self.rank(parts[:, :-1], parts[:, 1:])
        names = np.array(words, dtype=object)
        while len(names):
            at = near.argmin(axis=1)
            rows = np.arange(len(names))
            lowest = near[rows, at]
            done = lowest == NO_RANK
            if done.any():
                for word, row in zip(names[done].tolist(), parts[done].tolist()):
                    yield word, row[: row.index(-1)]
                going = ~done
                names, parts, near, at, lowest = names[going], parts[going], near[going], at[going], lowest[going]
                rows = rows[: len(names)]
                if not len(names):
                    return
            parts[rows, at] = self.merged[lowest]
            columns = np.arange(parts.shape[1] - 1)
            parts = np.take_along_axis(parts, columns + (columns > at[:, None]), axis=1)
            near = np.take_along_axis(near, columns[:-1] + (columns[:-1] >= at[:, None]), axis=1)
            near[rows, at] = self.rank(parts[rows, at], parts[rows, at + 1])
            left = np.maximum(at - 1, 0)
            near[rows, left] = np.where(at > 0, self.rank(parts[rows, left], parts[rows, left + 1]), near[rows, left])

    def _merge_long(self, encoded: bytes) -> list[int]:
        """The same merges in n log n steps, with a heap of ranks and linked parts."""
        parts = self._symbols(encoded, np.array([len(encoded) - 1])).tolist()
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        ranks = dict(zip(self.pairs.tolist(), self.ranks.tolist()))

        def entry(i: int) -> tuple[int, int, int, int] | None:
            if i < 0 or after[i] < 0:
                return None
            rank = ranks.get(parts[i] * self.size + parts[after[i]])
            return None if rank is None else (rank, i, parts[i], parts[after[i]])

        heap = [found for i in range(len(parts)) if (found := entry(i))]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for start in (before[i], i):
                if found := entry(start):
                    heapq.heappush(heap, found)
        return [part for part in parts if part >= 0]


@lru_cache(maxsize=4)
def parse_vocabulary(content: str) -> Vocabulary:
    """Parse the content of a vocabulary file, once per process."""
    spec = json.loads(content)
    model = spec["model"]
    ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
    merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    pairs = np.array([ids[left] * len(ids) + ids[right] for left, right in merges], dtype=np.int64)
    order = np.argsort(pairs)
    return Vocabulary(
        ids=ids,
        special={token["content"]: token["id"] for token in spec["added_tokens"]},
        byte_decoder=(spec["decoder"] or {}).get("type") == "ByteLevel",
        first=np.array([ids[symbol] for symbol in byte_symbols()], dtype=np.int32),
        last=np.array([ids[symbol + suffix] for symbol in byte_symbols()], dtype=np.int32),
        pairs=pairs[order],
        ranks=order.astype(np.int32),
        merged=np.array([ids[left + right] for left, right in merges], dtype=np.int32),
    )


def text_chunks(texts: list[str]) -> Iterator[list[str]]:
    """Runs of whole texts, each of about ``CHUNK_CHARS`` characters or one longer text."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk
