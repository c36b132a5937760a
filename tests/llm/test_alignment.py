import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm import alignment
from ledgerloom.llm.alignment import align_column, weigh_links
from ledgerloom.llm.vocabulary import byte_symbols, tokenizer_file

from ..conftest import data_dir

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain_alignment(rows):
    """Whole texts encoded by both libraries, every pair of tokens compared by its bytes."""
    one = Tokenizer.from_file(FILES[0])
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=FILES[1])
    to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}

    def piece(name):
        found = re.fullmatch("<0x(..)>", name)
        return bytes([int(found[1], 16)]) if found else name.replace("▁", " ").encode()

    found = []
    for key, text in rows:
        a = [(i, bytes(map(to_byte.get, one.id_to_token(i)))) for i in one.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(two.id_to_piece(i))) for i in two.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            found.append((key, [], [], [], []))
            continue
        spans = []
        for tokens in (a, b):
            end, spans_of = 0, []
            for i, part in tokens:
                spans_of.append((i, end, end := end + len(part)))
            spans.append(spans_of)
        links, groups, start, low = [], [], 0, 0
        for i, begin, end in spans[0]:
            while low < len(spans[1]) and spans[1][low][2] <= begin:
                low += 1
            for j, other, stop in spans[1][low:]:
                if other >= end:
                    break
                links.append((i, j))
        for cut in sorted({end for _, _, end in spans[0]} & {end for _, _, end in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, _, end in tokens if start < end <= cut) for tokens in spans))
            start = cut
        found.append((key, a, b, groups, links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    return [
        (
            key, len(a), len(b), len(groups), len(links), sum(counts[pair] == most[pair[0]] for pair in links),
            sum(counts[pair] for pair in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",
        )
        for key, a, b, groups, links in found
    ]


def aligned(spark, docs):
    found = docs.select("doc_id", align_column(spark, F.col("text"), *FILES).alias("cut")).select("doc_id", "cut.*")
    rows = weigh_links(found).collect()
    digest = lambda row: hashlib.sha256(row.groups.encode()).hexdigest() if row.n_a else ""
    return [(row.doc_id, row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, digest(row)) for row in rows]


def by_key(rows):
    return sorted(map(tuple, rows), key=lambda row: (row[0] is None, row))


ODD = [
    None, "", " ", "  ", "\n", " a", "a ", "a  b", "a\n  b", "a\n\n b\n", "漢字 漢 \U0001F600\U0001F468‍\U0001F469 é", "a▁b c",
    "▁", "<s> </s> <|endoftext|> <0x0A> <unk>", "a\xa0b \xa0 c", "ﬁ Ⅷ é", "don't   stop...\t\tnow", "\x00 a\x1fb", "ꙮ ᚠᚢ �",
    "x" * 3000, "12345 67,8", "  a　b", " \n \n", "﻿a", "a​ b",
]


@pytest.mark.parametrize("memo", [5, 1000])
def test_alignment_agrees_with_comparing_all_tokens(spark, monkeypatch, memo):
    monkeypatch.setattr(alignment, "MEMO_WORDS", memo)
    draw = random.Random(4)
    alphabet = ["a", "the", "é", " ", " ", "\n", "漢", "\U0001F600", "ing", "\t", "ß", "1", ".", "ꙮ", "́", "\xa0"]
    texts = ODD + ["".join(draw.choices(alphabet, k=draw.randint(1, 60))) for _ in range(200)]
    rows = [*enumerate(texts), (None, "a b"), (3, "a b"), (3, "a b")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, pair int")
    assert by_key(aligned(spark, docs)) == by_key(plain_alignment(rows))


def test_whole_table_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", 10)
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text").where("length(text) < 20000")
    rows = list(map(tuple, docs.collect()))
    assert by_key(aligned(spark, docs)) == by_key(plain_alignment(rows))


def test_empty_table(spark):
    assert aligned(spark, spark.createDataFrame([], "doc_id long, text string")) == []
