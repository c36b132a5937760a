"""Quality rules with thresholds that adapt to each language and source.

A sketch counts the documents whose measure rounds to each step of a fixed
logarithmic scale.  Sketches merge by adding counts, so they don't depend on the order
of rows and reruns agree.  There is one per measure, language and source, and they are
merged into one per language.  A document is rejected when a measure
lies far above the usual spread of its own source and of its language: neither a
source with a style of its own nor a rare source is held to someone else's rule.

The usual spread is read from the lowest quarter of the documents, and no limit
exceeds a fixed ceiling.  Noise lies at the upper end, so it cannot raise its own
limit until it fills three quarters of a source or language, and never beyond the
ceiling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.text import utf8_values
from ledgerloom.operators.joins import broadcast_if_small

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: The usual spread of a measure lies between these quantiles.
SPREAD = (0.05, 0.25)

#: Steps of a sketch's scale: quantiles are at most this share too high.
PRECISION = 0.01


class Rule(NamedTuple):
    """How far above the lower quartile of its group a measure may lie."""

    #: Usual spreads above the lower quartile.  Shares are skewed and need more room than word lengths.
    fence: float
    #: Least room: a source whose documents are all alike must not reject tiny differences.
    least: float
    #: Ceiling of the limit, whatever is usual in the group.
    most: float


#: Measures that are judged adaptively.  The ceiling of the word length is a multiple of the language's
#: lower quartile, because languages written without blanks have very long words.
MEASURES = {
    "symbol_share": Rule(16.0, 0.05, 0.2),
    "duplicate_line_share": Rule(16.0, 0.5, 0.8),
    "word_length": Rule(5.0, 1.0, 4.0),
}

#: Limits of at most this many languages and sources are broadcast; more are joined by a shuffle.
MAX_BROADCAST_GROUPS = 50_000

_COUNTS = "struct<n_words:long,word_chars:long,n_symbols:long,n_lines:long,n_dup_lines:long,n_repeat_words:long>"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words (a power of two) that occur twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    if len(numbers) > len(words) - window:
        return 0
    span = 1
    while span < window:
        # Number the runs of twice the length by their two halves; equal runs get equal numbers.
        pairs = codes[:-span] * (int(codes.max()) + 1) + codes[span:]
        _, codes, times = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(times) == len(pairs):
            return 0
        span *= 2
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(times[codes] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure_text(text: bytes) -> tuple[int, ...]:
    """The counts of one whole text, in the order of the result's fields."""
    words = text.split()
    seen: set[bytes] = set()
    lines = duplicates = 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            duplicates += line in seen
            seen.add(line)
    # Bytes that continue a character are not counted again.
    chars = sum(map(len, words)) - (0 if text.isascii() else len(text) - len(text.decode("utf-8")))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), chars, symbols, lines, duplicates, repeated_words(words)


def measure_column(text: Column) -> Column:
    """Counts of each whole text as a struct; a null text counts as empty.

    Words are runs of characters other than blank, tab and line breaks.
    """

    @F.arrow_udf(_COUNTS)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [field.split(":")[0] for field in _COUNTS[7:-1].split(",")]
        for batch in batches:
            rows = [measure_text(text) for text in utf8_values(batch)]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    return measure.asNondeterministic()(text)


def _shares(counts: str) -> dict[str, Column]:
    """The measures of :data:`MEASURES` as doubles."""
    one = lambda name: F.greatest(F.col(f"{counts}.{name}"), F.lit(1)).cast("double")
    return {
        "symbol_share": F.col(f"{counts}.n_symbols") / one("word_chars"),
        "duplicate_line_share": F.col(f"{counts}.n_dup_lines") / one("n_lines"),
        "word_length": F.col(f"{counts}.word_chars") / one("n_words"),
    }


def _base_failed() -> Column:
    """Whether a document has too few words or repeats too many of them."""
    counts = F.col("quality")
    return (counts.n_words < MIN_WORDS) | (100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words)


def _step(share: Column) -> Column:
    """The end of the scale's step that holds a measure; zero has a step of its own."""
    width = math.log1p(PRECISION)
    return F.when(share > 0, F.exp(F.ceil(F.log(share) / width) * width)).otherwise(0.0)


def _spread(sketches: DataFrame, groups: list[str], low: str, high: str) -> DataFrame:
    """The quantiles :data:`SPREAD` of each group, from the merged sketches of its parts."""
    steps = sketches.groupBy(*groups, "step").agg(F.sum("times").alias("times"))
    whole = Window.partitionBy(*groups)
    rank = F.sum("times").over(whole.orderBy("step")) / F.sum("times").over(whole)
    ranked = steps.withColumn("rank", rank)
    quantiles = zip((low, high), SPREAD)
    return ranked.groupBy(*groups).agg(*(F.min(F.when(F.col("rank") >= at, F.col("step"))).alias(name) for name, at in quantiles))


def _limit(name: str, rule: Rule) -> Column:
    """Upper limit of a measure from the spread in its source and in its language."""
    fence = lambda low, high: F.col(high) + F.greatest(rule.fence * (F.col(high) - F.col(low)), F.lit(rule.least))
    ceiling = F.lit(rule.most) * (F.col("all_high") if name == "word_length" else 1)
    return F.least(F.greatest(fence("low", "high"), fence("all_low", "all_high")), ceiling)


def measure_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of each text in a struct column ``quality``.

    An existing column ``quality`` or ``quality_limits`` is replaced.
    """
    return docs.drop("quality", "quality_limits").withColumn("quality", measure_column(F.col(text)))


def thresholds(measured: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Upper limit of each measure per language and source, as a struct ``quality_limits``.

    Documents that fail the base rule are rejected anyway and do not count; a group
    without any other document has no limits.
    """
    shares = F.explode(F.create_map(*(part for name, share in _shares("quality").items() for part in (F.lit(name), share))))
    judged = measured.where(~_base_failed()).select(
        F.col(language).alias("language"), F.col(source).alias("source"), shares.alias("measure", "share")
    )
    sketches = judged.groupBy("language", "source", "measure", _step(F.col("share")).alias("step")).agg(F.count(F.lit(1)).alias("times"))
    own = _spread(sketches, ["language", "source", "measure"], "low", "high")
    whole = _spread(sketches, ["language", "measure"], "all_low", "all_high").select(
        F.col("language").alias("whole"), F.col("measure").alias("of"), "all_low", "all_high"
    )
    both = own.join(whole, F.col("language").eqNullSafe(F.col("whole")) & (F.col("measure") == F.col("of")))
    limits = (F.max(F.when(F.col("measure") == name, _limit(name, rule))).alias(name) for name, rule in MEASURES.items())
    return both.groupBy("language", "source").agg(*limits).select(F.struct("language", "source", *MEASURES).alias("quality_limits"))


def judge(measured: DataFrame, limits: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """``measured`` with the verdicts ``base_failed`` and ``kept`` added to ``quality``.

    A document fails the base rule with fewer than 20 words or with over 30% of
    its words in repeated 8-word windows.  Null texts are empty and fail; null
    languages and sources form groups of their own; repeated rows are judged each.
    """
    limits = broadcast_if_small(limits.checkpoint(), MAX_BROADCAST_GROUPS)
    counts, limit, base_failed = F.col("quality"), F.col("quality_limits"), _base_failed()
    usual = F.lit(True)
    for name, share in _shares("quality").items():
        usual = usual & (share <= limit[name])
    same_group = F.col(language).eqNullSafe(limit.language) & F.col(source).eqNullSafe(limit.source)
    verdicts = counts.withField("base_failed", base_failed).withField("kept", ~base_failed & usual)
    return measured.join(limits, same_group, "left").withColumn("quality", verdicts).drop("quality_limits")
