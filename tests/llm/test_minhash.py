import random

from ledgerloom.llm import minhash
from ledgerloom.llm.minhash import near_duplicate_sets, shingle_set


def plain_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())


def plain_groups(rows, percent=80):
    """Components by comparing all pairs of rows."""
    sets = [plain_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    ids = [[key for (key, _), g in zip(rows, group) if g == own and key is not None] for own in group]
    return [(key, len(one), min(members, default=None)) for (key, _), one, members in zip(rows, sets, ids)]


def by_key(rows):
    return sorted(map(tuple, rows), key=lambda row: (row[0] is None, row[0] or 0, row[1], row[2] or 0))


def changed(draw, words, share):
    return [draw.choice("ABCDEFGHIJ") * 3 if draw.random() < share else word for word in words]


def test_groups_agree_with_comparing_all_pairs(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = draw.choices(words, k=60)
    texts = []
    for family in range(12):
        first = draw.choices(words, k=draw.choice([5, 30, 120]))
        texts += [" ".join(changed(draw, first, draw.choice([0, 0.01, 0.04, 0.12]))) for _ in range(25)]
    # Documents that share a passage but are not similar enough, and chains of small changes.
    texts += [" ".join(passage + draw.choices(words, k=draw.randint(10, 60))) for _ in range(80)]
    chain = draw.choices(words, k=80)
    for _ in range(30):
        chain = changed(draw, chain, 0.04)
        texts.append(" ".join(chain))
    texts += ["", None, " \n\t", "one", "ONE", "one one", "one one one", "É é", "é é"] * 2
    draw.shuffle(texts)
    rows = [(None if i % 97 == 96 else i - i % 89 % 2, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, node int, size int")
    assert by_key(near_duplicate_sets(docs).collect()) == by_key(plain_groups(rows))


def test_members_of_hot_keys_are_compared_by_rare_shingles(spark):
    """No link is lost where a key holds many documents that are mostly different."""
    draw = random.Random(8)
    passage = [f"p{i}" for i in range(90)]
    tails = [[f"t{i}-{j}" for j in range(40)] for i in range(60)]
    texts = [" ".join(passage + tail) for tail in tails] + [" ".join(passage + changed(draw, tail, 0.05)) for tail in tails]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_key(near_duplicate_sets(docs).collect())
    assert found == by_key(plain_groups(rows))
    assert len({row[2] for row in found}) < len(rows)


def test_empty_table(spark):
    assert near_duplicate_sets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    sets = [shingle_set(" ".join(map(str, range(n))).encode()) for n in (2, 50, 900, 3)]
    whole = minhash.collection_keys(sets)
    monkeypatch.setattr(minhash, "_BLOCK", 10)
    assert (minhash.collection_keys(sets) == whole).all()
