import random

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm.quality_model import fit_machine, fit_quality_model, join_features, score_column, text_features


def test_pairs_are_summed_in_linear_time_without_changing_the_result():
    machine = fit_machine([text_features(b"a b c"), text_features(b"d ## e")], np.array([1.0, 0.0]))
    numbers, values = text_features(b"some words, and more")
    slow = machine.bias + (machine.weights[numbers] * values).sum()
    for i in range(len(numbers)):
        for j in range(i):
            slow += machine.factors[numbers[i]] @ machine.factors[numbers[j]] * values[i] * values[j]
    fast, _ = machine.margins(*join_features([(numbers, values)]))
    assert abs(fast[0] - slow) < 1e-4


def invented_document(draw, good):
    """Made-up prose; bad documents shout, repeat a word or add symbols."""
    words = ["".join(draw.choices("aeiounstrl", k=draw.randint(2, 8))) for _ in range(draw.randint(30, 90))]
    if good:
        return " ".join(words)
    spoil = draw.choice([lambda w: w.upper() + "!!", lambda w: w + "###", lambda w: words[0]])
    return " ".join(map(spoil, words))


def test_held_out_documents_are_told_apart(spark):
    draw = random.Random(9)
    rows = [(i, invented_document(draw, i % 4 > 0), int(i % 4 > 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    machine = fit_quality_model(docs.where("doc_id < 600"))
    scored = docs.where("doc_id >= 600").select("label", score_column(machine, F.col("text")).alias("score")).collect()
    right = sum((row.score >= 0.3) == (row.label == 1) for row in scored)
    assert right / len(scored) > 0.95


def test_null_and_empty_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(None, None), ("", 1), (" \n", None)], "text string, label int")
    for labelled in (docs, docs.limit(0)):
        machine = fit_quality_model(labelled)
        scores = [row.score for row in docs.select(score_column(machine, F.col("text")).alias("score")).collect()]
        assert len(scores) == 3 and all(0 <= score <= 1 for score in scores)
    assert scores == [0.5] * 3
