"""Token counts of whole texts without building the token ids.

Most pre-tokens of a text are themselves vocabulary entries.  Before the job
starts, every vocabulary string is merged once; those that come out as a single
token are *whole tokens*.  Tasks count a whole token as one by a dictionary
lookup and merge only what is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.text import str_values
from ledgerloom.llm.vocabulary import WordPattern, byte_symbols, parse_vocabulary, read_vocabulary, text_chunks

#: Merged pre-tokens that a Python worker remembers before it starts afresh.
MEMO_WORDS = 600_000

_PRE_TOKENS = WordPattern("'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+")


def whole_tokens(content: str) -> list[str]:
    """Vocabulary strings that encode alone as exactly one token."""
    vocabulary = parse_vocabulary(content)
    to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    texts = []
    for token in vocabulary.ids:
        try:
            texts.append(bytes(to_byte[symbol] for symbol in token).decode("utf-8"))
        except (KeyError, UnicodeDecodeError):
            continue  # a special token, or part of a character: never a whole pre-token
    return [text for text, ids in vocabulary.merge_words(texts) if len(ids) == 1]


class TextCounter:
    """Counts tokens with one vocabulary and remembers the pre-tokens it has merged."""

    def __init__(self, content: str, whole: list[str]):
        self.vocabulary, self.whole = parse_vocabulary(content), whole
        self.known = dict.fromkeys(whole, 1)
        self.marks = tuple(self.vocabulary.special)
        self.special = re.compile("|".join(map(re.escape, self.marks)) or "(?!)")

    def count(self, texts: list[str]) -> Iterator[int]:
        """Number of tokens of each text; a special token written in a text counts as one."""
        for chunk in text_chunks(texts):
            split, marks = [], []
            for text in chunk:
                pieces = self.special.split(text) if any(mark in text for mark in self.marks) else [text]
                marks.append(len(pieces) - 1)
                split.append(list(chain.from_iterable(map(_PRE_TOKENS.split, pieces))))
            if len(self.known) > MEMO_WORDS:
                self.known = dict.fromkeys(self.whole, 1)
            rest = set(chain.from_iterable(split)).difference(self.known)
            self.known.update((word, len(ids)) for word, ids in self.vocabulary.merge_words(list(rest)))
            for extra, words in zip(marks, split):
                yield extra + sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def _planned(path: str) -> tuple[str, list[str]]:
    content = read_vocabulary(path)
    return content, whole_tokens(content)


_counters: dict[str, TextCounter] = {}


def count_column(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Number of tokens (long) of each whole text; a null or empty text has 0.

    ``tokenizer`` is the path of a byte-level vocabulary.  A special token
    written in a text counts as one token; none are added.
    """
    shared = spark.sparkContext.broadcast(_planned(tokenizer))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        content, whole = shared.value
        if content not in _counters:
            _counters.clear()
            _counters[content] = TextCounter(content, whole)
        for batch in batches:
            yield pa.array(_counters[content].count(str_values(batch)), pa.int64())

    return count(text)
