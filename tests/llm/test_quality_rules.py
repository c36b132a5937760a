import math
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm.quality_rules import MEASURES, PRECISION, judge, measure_documents, measure_text, thresholds


def slow_measure(text):
    """The same counts, written plainly."""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if word.search(line)]
    return (
        len(words), sum(map(len, words)), sum(char in "#*$%&|<>" for char in text),
        len(lines), len(lines) - len(set(lines)), len(repeated),
    )


def test_counts_agree_with_a_plain_version():
    draw = random.Random(3)
    for _ in range(400):
        pieces = draw.choices(["a", "b", "é", "漢", "#x", " ", " ", "\n", "\n", "\xa0", "\x1f", "a b c d e f g h i "], k=draw.randint(0, 60))
        text = " ".join(pieces) if draw.random() < 0.5 else "".join(pieces)
        assert measure_text(text.encode()) == slow_measure(text), repr(text)


def test_thresholds_reject_symbol_noise_and_keep_a_source_with_its_own_style(spark):
    plain = "some words of ordinary prose number {} that follow each other until there are more than twenty of them in one text"
    # Invented noise: every word is followed by symbols.
    noise = " ".join(f"word{i}###" for i in range(40))
    rows = [(i, plain.format(i), "en", "books") for i in range(40)]
    rows += [(100, noise, "en", "books"), (101, None, "en", None), (102, "", None, "books"), (103, plain, None, None)]
    rows += [(103, plain, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumnRenamed("quality", "x")
    measured = measure_documents(docs)
    found = judge(measured, thresholds(measured)).collect()
    assert len(found) == len(rows)
    kept = Counter(row.doc_id for row in found if row.quality.kept)
    assert set(kept) == {*range(40), 103} and kept[103] == 2


@pytest.mark.parametrize("noisy", [30, 60])
def test_noise_does_not_raise_its_own_limit(spark, noisy):
    draw = random.Random(noisy)
    words = [f"{a}{b}" for a in ("ka", "lor", "mi", "sten", "u") for b in ("da", "n", "rik", "to", "vels")]
    prose = lambda: " ".join(draw.choices(words, k=60))
    # Invented noise: symbols after every word (a tenth or a third of all characters), or one line over and over.
    sparse = lambda: " ".join(word + "#" * (i % 2) for i, word in enumerate(draw.choices(words, k=60)))
    dense = lambda: " ".join(f"{word}##|" for word in draw.choices(words, k=60))
    lines = lambda: "\n".join([" ".join(draw.choices(words, k=150)), *["ka da"] * 9])
    kinds = {"sparse": sparse, "dense": dense, "lines": lines}
    texts = [(kind, make() if i < noisy else prose(), i < noisy) for kind, make in kinds.items() for i in range(100)]
    # The noisy source is all there is of its language.
    docs = spark.createDataFrame([(noise, text, kind, kind) for kind, text, noise in texts], "noise boolean, text string, lang string, source string")
    measured = measure_documents(docs)
    found = judge(measured, thresholds(measured)).collect()
    assert not any(row.quality.base_failed for row in found)
    assert Counter((row.source, row.noise) for row in found if row.quality.kept) == {(kind, False): 100 - noisy for kind in kinds}


def test_a_source_with_its_own_style_is_kept_up_to_the_ceiling(spark):
    words = [f"word{chr(97 + i)}" for i in range(26)]
    # Invented markup: a source with symbols in every document, and one made of little else.
    rows = [(" ".join(words), "prose")] * 50 + [(" ".join(f"{w}|" if i % 2 else w for i, w in enumerate(words)), "tables")] * 50
    rows += [(" ".join(f"{w}||||" for w in words), "junk")] * 50
    docs = spark.createDataFrame([(text, "en", source) for text, source in rows], "text string, lang string, source string")
    measured = measure_documents(docs)
    kept = judge(measured, thresholds(measured)).where("quality.kept").collect()
    assert Counter(row.source for row in kept) == {"prose": 50, "tables": 50}


def test_clashing_columns_and_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, quality int, quality_limits int")
    measured = measure_documents(docs)
    result = judge(measured, thresholds(measured))
    assert result.columns == ["doc_id", "text", "lang", "source", "quality"] and result.isEmpty()


def test_usual_word_lengths_decide_which_are_too_long(spark):
    draw = random.Random(4)
    make = lambda sizes: " ".join("".join(draw.choices("abcdefgh", k=draw.choice(sizes))) for _ in range(100))
    # Invented words: about five letters in most texts, eight in one.
    docs = spark.createDataFrame([(i, make((3, 4, 5, 6, 7) if i else (8,)), "en", "books") for i in range(60)], "doc_id long, text string, lang string, source string")
    measured = measure_documents(docs)
    rejected = judge(measured, thresholds(measured)).where("not quality.kept").collect()
    assert [row.doc_id for row in rejected] == [0]


def slow_verdicts(rows):
    """Whether each (text, language, source) is kept, with exact quantiles and no sketches."""
    measures, groups = [], defaultdict(list)
    for text, language, source in rows:
        words, chars, symbols, lines, repeats, repeated = slow_measure(text)
        failed = words < 20 or 100 * repeated > 30 * words
        shares = (symbols / max(chars, 1), repeats / max(lines, 1), chars / max(words, 1))
        measures.append(None if failed else shares)
        if not failed:
            groups[language, source].append(shares)
            groups[language,].append(shares)
    quantile = lambda values, at: sorted(values)[max(0, math.ceil(at * len(values)) - 1)]
    for (_, language, source), shares in zip(rows, measures):
        margins = []
        for i, (name, rule) in enumerate(MEASURES.items() if shares else ()):
            fences = []
            for group in ((language, source), (language,)):
                low, high = (quantile([other[i] for other in groups[group]], at) for at in (0.05, 0.25))
                fences.append(high + max(rule.fence * (high - low), rule.least))
            limit = min(max(fences), rule.most * (high if name == "word_length" else 1))
            margins.append(limit - shares[i])
        yield bool(shares) and min(margins) >= 0, min(map(abs, margins), default=1)


def test_verdicts_agree_with_exact_quantiles_and_between_runs(spark):
    draw = random.Random(12)
    rows = []
    for i in range(600):
        sizes = draw.choice([(3, 4, 5), (4, 5, 6), (4, 5, 6), (9, 14)])
        words = ["".join(draw.choices("abcdefgh", k=draw.choice(sizes))) for _ in range(draw.choice((10, 60, 90)))]
        # Invented noise: symbols after some words, and one line over and over.
        words = [word + "#" * (draw.random() < draw.choice((0, 0, 0.1, 0.9))) for word in words]
        rows.append((" ".join(words) + "\nsame line" * draw.choice((0, 0, 1, 6)), draw.choice(["en", "de", None]), draw.choice(["a", "b", None])))
    found = []
    for parts in (1, 7):
        docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string")
        measured = measure_documents(docs.repartition(parts))
        limits = thresholds(measured)
        found.append((sorted(map(repr, limits.collect())), {row.doc_id: row.quality.kept for row in judge(measured, limits).collect()}))
    assert found[0] == found[1]
    kept = found[0][1]
    assert 100 < sum(kept.values()) < 500
    # Sketches round up by one percent, which the fence multiplies; nearer to a limit either verdict is right.
    for i, (expected, margin) in enumerate(slow_verdicts(rows)):
        assert kept[i] == expected or margin < 20 * PRECISION * 5, (i, margin)
