import numpy as np
import pytest

from ledgerloom.llm.mixing import fill_gap, fit_budget, mix_sources


def test_gap_is_filled_as_well_as_possible():
    draw = np.random.default_rng(4)
    for _ in range(60):
        lengths = draw.permutation(np.arange(1, 30))[:5]
        documents = draw.integers(0, 4, 5)
        gap = int(draw.integers(0, 80))
        sums = {0}
        for length, count in zip(lengths.tolist(), documents.tolist()):
            sums = {s + length * k for s in sums for k in range(count + 1)}
        taken = fill_gap(lengths, documents, gap)
        assert (taken <= documents).all()
        assert (taken * lengths).sum() == max(s for s in sums if s <= gap)


def test_budget_is_met_with_available_documents():
    draw = np.random.default_rng(5)
    lengths, documents = np.arange(0, 500), draw.integers(0, 50, 500)
    for budget in (0, 1, 12_345, 1_000_000):
        taken = fit_budget(lengths, documents, budget)
        assert (taken <= documents).all() and (taken * lengths).sum() == budget


def mixed(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix int")
    return mix_sources(docs, **options).select("doc_id", "source", "mix.*").collect()


def test_targets_follow_weights_and_stop_at_three_repeats(spark):
    # The first source is tiny: its share would be far more than three times its size.
    rows = [(0, "w " * 10, "a", 1)] + [(i, "w " * (1 + i % 9), "b" if i % 2 else None, 1) for i in range(1, 400)]
    rows += [(900, None, "b", 1), (901, "", "c", 1)]
    found = mixed(spark, rows)
    assert len(found) == len(rows)
    by_source = {}
    for row in found:
        by_source.setdefault(row.source, []).append(row)
    total = sum(row.size for row in found)
    assert by_source["a"][0].target == 30 and by_source["a"][0].taken == 30
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(total)
    for group in by_source.values():
        assert sum(row.taken for row in group) == pytest.approx(group[0].target, abs=10)
        assert all(row.taken <= 3 * row.size for row in group)


def test_reruns_agree_whatever_the_order_of_rows(spark):
    rows = [(i, "w " * (i % 5), f"s{i % 3}", 0) for i in range(200)]
    assert sorted(mixed(spark, rows)) == sorted(mixed(spark, rows[::-1]))


def test_empty_table_and_texts_without_words(spark):
    assert mixed(spark, []) == []
    assert [row.taken for row in mixed(spark, [(1, None, None, 0), (1, " ", None, 0)])] == [0, 0]
