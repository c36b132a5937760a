import math
import random
import re
from collections import Counter

import pytest

from ledgerloom.llm import lexical_search, queries
from ledgerloom.llm.lexical_search import rank_documents

from ..conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda found: found[0].lower(), text or ""))


def plain_ranks(docs, items, top=10):
    """Every document scored for every item, term by term."""
    counts = [(key, Counter(plain_terms(text))) for key, text in docs]
    filled = [count for _, count in counts if count]
    documents, words = len(filled), sum(count.total() for count in filled)
    held = Counter(term for count in filled for term in count)
    found = []
    for name, text in items:
        scores = []
        for key, count in counts:
            room = 8 * (10 + 90 * count.total() * documents // words) if words else 0
            score = 0
            for term in set(plain_terms(text)) & set(count):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * held[term] + 1)))
                score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + room))
            if score:
                scores.append((-score, key is None, key or 0, key))
        found += [(name, i + 1, one[3], -one[0]) for i, one in enumerate(sorted(scores)[:top])]
    return sorted(found)


@pytest.mark.parametrize("scans", [1, 3])
def test_ranks_agree_with_scoring_all_documents(spark, monkeypatch, scans):
    monkeypatch.setattr(lexical_search, "WIDTH", 16)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 50)
    monkeypatch.setattr(lexical_search, "ITEMS_PER_SCAN", 41 // scans)
    draw = random.Random(3)
    words = [f"{letter}{i}" for i in range(30) for letter in "aBé"] + ["x-y", "x", "É", "\x7f", "漢 字"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 40)))) for i in range(400)]
    docs += [(1000 + i, "same a0 text") for i in range(15)] + [(7, None), (None, "a0 a1 a2"), (8, "a1 " * 5000)]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for i in range(36)]
    items += [(100, None), (101, "..."), (102, "same a0"), (103, "unheard")]
    found = rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert sorted(map(tuple, found.collect())) == plain_ranks(docs, items)


def test_whole_tables(spark):
    tables = [spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in ("documents", "benchmark")]
    docs, items = (list(map(tuple, table.select(table.columns[0], "text").collect())) for table in tables)
    assert sorted(map(tuple, queries.benchmark_matches(spark, data_dir("sf0.001")).collect())) == plain_ranks(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
