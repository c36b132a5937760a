import random

import xxhash
from pyspark.sql import functions as F

from ledgerloom.llm.simhash import fingerprint, fingerprint_column, near_duplicate_groups, shard_links


def slow_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_shingle_bits():
    draw = random.Random(1)
    for size in [0, 1, 2, 3, 4, 5, 20, 300]:
        text = " ".join(draw.choices(["Aa", "b", "É", "漢", "d\n"], k=size))
        assert fingerprint(text.encode(), 3) == slow_fingerprint(text)


def groups_by_comparing_all(values, radius):
    group = {value: value for value in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_agree_with_comparing_all_fingerprints(spark):
    draw = random.Random(2)
    values = [draw.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    for value in list(values):
        for _ in range(draw.randint(0, 4)):
            for _ in range(draw.randint(1, 5)):
                value ^= 1 << draw.randrange(64)
            values.append(value)
    draw.shuffle(values)
    signed = [value - 2**64 if value >= 2**63 else value for value in values]
    rows = [*enumerate(signed), *((1000 + i, value) for i, value in enumerate(signed)), (None, signed[0])]
    prints = spark.createDataFrame(rows, "doc_id long, print long")
    found = {row.print: row.component_id for row in near_duplicate_groups(prints).collect()}
    expected = groups_by_comparing_all(sorted(set(values)), 3)
    first = {}
    for i, value in enumerate(values):
        first[expected[value]] = min(i, first.get(expected[value], i))
    assert found == {s: first[expected[value]] for s, value in zip(signed, values)}


def test_a_shard_gives_fewer_links_than_members():
    members = [0] + [1 << bit for bit in range(30)]
    assert len(shard_links(members, 3)) == len(members) - 1


def test_null_and_empty_texts_share_the_zero_fingerprint(spark):
    docs = spark.createDataFrame([(3, None), (4, " \n"), (5, "")], "doc_id long, text string")
    prints = docs.select("doc_id", fingerprint_column(F.col("text")).alias("print"))
    assert [tuple(row) for row in near_duplicate_groups(prints).collect()] == [(0, 0, 3)]
    assert near_duplicate_groups(prints.limit(0)).isEmpty()
