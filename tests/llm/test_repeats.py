import hashlib
import random

import numpy as np
import pytest

from ledgerloom.llm import repeats
from ledgerloom.llm.bwt import repeat_classes
from ledgerloom.llm.repeats import LENGTH, remove_repeats


def test_classes_are_equal_exactly_for_equal_strings():
    draw = np.random.default_rng(1)
    for _ in range(150):
        length, size = int(draw.integers(1, 12)), int(draw.integers(1, 60))
        text = np.append(draw.integers(0, draw.integers(1, 4), size), 255).astype(np.uint8)
        circle = np.concatenate([text] * (2 + length // len(text)))
        strings = [circle[i : i + length].tobytes() for i in range(len(text))]
        classes = repeat_classes(text, length).tolist()
        assert len(set(zip(classes, strings))) == len(set(classes)) == len(set(strings))


def plain_removal(rows):
    """Every window is looked up in the windows seen before."""
    seen, found = set(), {}
    for key, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            window = data[i : i + LENGTH]
            if window in seen:
                gone[i : i + LENGTH] = b"\1" * LENGTH
            seen.add(window)
        kept = bytes(byte for byte, removed in zip(data, gone) if not removed)
        spans = sum(1 for i, removed in enumerate(gone) if removed and (i == 0 or not gone[i - 1]))
        found[key] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return found


def removed(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, hash int")
    return [
        (row.doc_id, (row.n_bytes, sum(s.end - s.start for s in row.spans), len(row.spans), row.kept_sha256))
        for row in remove_repeats(docs).collect()
    ]


@pytest.mark.parametrize("group_bytes", [4_000_000, 400])
def test_removal_agrees_with_looking_up_every_window(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
    draw = random.Random(group_bytes)
    word = lambda: "".join(draw.choices("abcdefgé ", k=draw.randint(2, 9)))
    passages = [" ".join(word() for _ in range(draw.randint(5, 50))) for _ in range(12)]
    rows = [(200, passages[0] * 9), (201, "a" * 700), (202, "xy" * 300 + "a" * 150), (203, None), (204, "short"), (205, "z" * LENGTH)]
    for i in range(60):
        parts = [draw.choice(passages) if draw.random() < 0.5 else word() * draw.randint(1, 12) for _ in range(draw.randint(1, 6))]
        rows.append((i, "".join(parts)))
    rows += [(100 + i, rows[10][1]) for i in range(5)]
    rows += [(300 + i, word() + passages[1] + passages[2] + word()) for i in range(40)]
    found = removed(spark, [(*row, "x", 1) for row in rows])
    assert len(found) == len(rows) and dict(found) == plain_removal(rows)


def test_repeated_rows_null_keys_and_an_empty_table(spark):
    text = "".join(random.Random(3).choices("abcdefgh", k=300))
    found = removed(spark, [(None, text, "", 0), (7, text, "", 0), (7, text, "", 0)])
    assert sorted(size[1] for _, size in found) == [0, 300, 300]
    assert dict(found)[None][1] == 300
    assert removed(spark, []) == []
