"""Byte-pair encoding and decoding of whole texts.

Words repeat, so each Python worker merges a word once and keeps its ids in a
bounded memo.  New words are merged in blocks of contiguous part and rank
arrays, see :mod:`ledgerloom.llm.vocabulary`.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.text import str_values
from ledgerloom.llm.vocabulary import WordPattern, is_latin, parse_vocabulary, read_vocabulary, text_chunks

#: Merged words that a Python worker remembers before it starts afresh.
MEMO_WORDS = 150_000

_WORDS = WordPattern("'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^{S}{L}{N}]+")


def split_words(text: str) -> list[str]:
    """Normalise a text (NFC, lower case) and split it into words, digits and symbol runs."""
    if not is_latin(text):
        # A capital sigma is lower-cased by itself, not by its place in the word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return _WORDS.split(text.lower())


def has_new_characters(text: str) -> bool:
    """True when a text holds characters that Python's Unicode table doesn't know yet."""
    return not is_latin(text) and any(unicodedata.category(character) == "Cn" for character in set(text))


class TextEncoder:
    """Encodes texts with one vocabulary and remembers the words it has merged."""

    def __init__(self, content: str):
        self.content = content
        self.vocabulary = parse_vocabulary(content)
        self.known: dict[str, tuple[int, ...]] = {}
        self.marks = tuple(self.vocabulary.special)
        self.special = re.compile("|".join(f"({re.escape(mark)})" for mark in self.marks) or "(?!)")
        self.tokens = np.empty(1 + max(chain(self.vocabulary.ids.values(), self.vocabulary.special.values())), object)
        for token, number in chain(self.vocabulary.ids.items(), self.vocabulary.special.items()):
            self.tokens[number] = token

    def encode(self, texts: list[str]) -> Iterator[array]:
        """Token ids of each text.  Special tokens written in a text are recognised."""
        for chunk in text_chunks(texts):
            split = [self._words(text) for text in chunk]
            if len(self.known) > MEMO_WORDS:
                self.known.clear()
            new = set(chain.from_iterable(split)).difference(self.known)
            for mark in new.intersection(self.marks):
                self.known[mark] = (self.vocabulary.special[mark],)
                new.discard(mark)
            self.known.update((word, tuple(ids)) for word, ids in self.vocabulary.merge_words(list(new)))
            for words in split:
                yield array("i", chain.from_iterable(map(self.known.__getitem__, words)))

    def _words(self, text: str) -> list[str]:
        if not any(mark in text for mark in self.marks):
            return self._split(text)
        pieces = [piece for piece in self.special.split(text) if piece]
        return list(chain.from_iterable([piece] if piece in self.marks else self._split(piece) for piece in pieces))

    def _split(self, text: str) -> list[str]:
        if not has_new_characters(text):
            return split_words(text)
        # Unicode tables differ in their newest characters, so the library itself splits these texts.
        text = self._library.normalizer.normalize_str(text)
        return [text[start:end] for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(text)]

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self.content)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by blanks, as a vocabulary without a decoder gives them."""
        return " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=2)
def text_encoder(content: str) -> TextEncoder:
    """The process's encoder for a vocabulary file's content."""
    return TextEncoder(content)


def _lists(rows: Iterator[array]) -> pa.ListArray:
    ids, ends = array("i"), [0]
    for row in rows:
        ids.extend(row)
        ends.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(ids, dtype=np.int32)))


def encode_column(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Token ids (array of int) of each whole text; a null or empty text has none.

    ``tokenizer`` is the path of a vocabulary with word ends.  Special tokens
    written in a text are recognised; none are added.
    """
    content = spark.sparkContext.broadcast(read_vocabulary(tokenizer))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(content.value)
        for batch in batches:
            yield _lists(encoder.encode(str_values(batch)))

    return encode(text)


def round_trip_column(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Struct of ``ids``, as :func:`encode_column` gives them, and ``decoded``, the text they decode to.

    Both come from one pass, so a task needs one Python worker and one vocabulary.
    """
    content = spark.sparkContext.broadcast(read_vocabulary(tokenizer))

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(content.value)
        for batch in batches:
            ids = _lists(encoder.encode(str_values(batch)))
            numbers, ends = ids.values.to_numpy(), ids.offsets.to_pylist()
            decoded = pa.array([encoder.decode(numbers[i:j]) for i, j in zip(ends, ends[1:])], pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])
        # An idle worker should not hold on to the words of its last partition.
        encoder.known.clear()

    return both(text)


def decode_column(spark: SparkSession, ids: Column, tokenizer: str) -> Column:
    """The text of each array of token ids, special tokens included; null ids give the empty text."""
    content = spark.sparkContext.broadcast(read_vocabulary(tokenizer))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(content.value)
        for batch in batches:
            values = [encoder.decode(row.values.to_numpy()) if row.is_valid else "" for row in batch]
            yield pa.array(values, pa.string())

    return decode(ids)
