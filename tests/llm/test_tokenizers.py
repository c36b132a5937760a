"""Encoding, decoding and counting against the tokenizers library."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.bpe import TextEncoder, decode_column, encode_column, round_trip_column
from ledgerloom.llm.token_counts import TextCounter, count_column, whole_tokens
from ledgerloom.llm.vocabulary import read_vocabulary, tokenizer_file

WORDS = tokenizer_file("word_bpe_49k.json")
BYTES = tokenizer_file("byte_bpe_50k.json")

# Made-up fragments that stress splitting: white space, letters, numbers and special tokens.
FRAGMENTS = [
    " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "'s", "'S", "'ll", "'", "a", "the", "THE", "é", "e\u0301",
    "Σ", "ΑΣ", "İ", "ß", "½", "²", "Ⅷ", "漢字", "😀", "!!", "#$", "_", "x1", "12", "</w>", "\x00", "ing ",
    "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>",
]


def random_texts(count):
    draw = random.Random(5)
    return ["".join(draw.choices(FRAGMENTS, k=draw.randint(0, 12))) for _ in range(count)] + ["a" * 3000, "thequick" * 300]


def test_encoder_and_decoder_agree_with_the_library():
    texts, library = random_texts(3000), Tokenizer.from_file(WORDS)
    encoder = TextEncoder(read_vocabulary(WORDS))
    for text, ids in zip(texts, encoder.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert list(ids) == expected, repr(text)
        assert encoder.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_every_character_is_encoded_as_the_library_does():
    """All code points, in groups and each after a letter, so that classes and lower case show."""
    points = [chr(point) for point in range(0x110000) if not 0xD800 <= point < 0xE000]
    texts = ["".join(f"a{character}! " for character in points[i : i + 64]) for i in range(0, len(points), 64)]
    library, encoder = Tokenizer.from_file(WORDS), TextEncoder(read_vocabulary(WORDS))
    expected = (one.ids for one in library.encode_batch(texts, add_special_tokens=False))
    wrong = [ascii(text) for text, ids, known in zip(texts, encoder.encode(texts), expected) if list(ids) != known]
    assert not wrong, wrong[:3]


def test_counter_agrees_with_the_library():
    texts, library = random_texts(3000), Tokenizer.from_file(BYTES)
    content = read_vocabulary(BYTES)
    counter = TextCounter(content, whole_tokens(content))
    expected = [len(library.encode(text, add_special_tokens=False).ids) for text in texts]
    assert list(counter.count(texts)) == expected


def test_forgetting_merged_words_changes_nothing(monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.bpe.MEMO_WORDS", 3)
    monkeypatch.setattr("ledgerloom.llm.vocabulary.CHUNK_CHARS", 10)
    content = read_vocabulary(WORDS)
    texts = ["one two three four", "two five", "", "six seven one"]
    library = Tokenizer.from_file(WORDS)
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [list(ids) for ids in TextEncoder(content).encode(texts)] == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (1, ""), (None, "Hello world"), (1, "Hello world")]])
def test_columns_accept_nulls_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = docs.select(encode_column(spark, F.col("text"), WORDS).alias("ids"), count_column(spark, F.col("text"), BYTES).alias("n"))
    found = ids.select("ids", "n", decode_column(spark, F.col("ids"), WORDS).alias("back")).collect()
    both = docs.select(round_trip_column(spark, F.col("text"), WORDS).alias("both")).select("both.*").collect()
    assert [(row.ids, row.back) for row in found] == [tuple(row) for row in both]
    assert [(len(row.ids), row.n, row.back) for row in found] == [
        (0, 0, ""), (0, 0, ""), (2, 2, "hello</w> world</w>"), (2, 2, "hello</w> world</w>"),
    ][: len(rows)]
