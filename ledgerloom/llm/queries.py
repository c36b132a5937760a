"""The corpus operators applied to a folder of tables.

Every function takes a Spark session and the folder and returns one row per
document, page or found neighbour, computed over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.alignment import align_column, weigh_links
from ledgerloom.llm.bpe import round_trip_column
from ledgerloom.llm.lexical_search import rank_documents
from ledgerloom.llm.minhash import near_duplicate_sets
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.neighbours import nearest_neighbours
from ledgerloom.llm.quality_model import TRAINING_ROWS, fit_quality_model, score_column
from ledgerloom.llm.quality_rules import judge, measure_documents, thresholds
from ledgerloom.llm.repeats import remove_repeats
from ledgerloom.llm.secret_scan import KINDS, secret_spans
from ledgerloom.llm.simhash import fingerprint_column, near_duplicate_groups
from ledgerloom.llm.text import prepare_session
from ledgerloom.llm.token_counts import count_column
from ledgerloom.llm.url_rules import apply_url_rules
from ledgerloom.llm.vocabulary import tokenizer_file

#: Largest context, in tokens, that a document should fit into.
TOKEN_LIMIT = 1024

#: Documents that score at least this much are predicted to be good.
GOOD_SCORE = 0.3

#: Host, path and action of the crawl's url rules.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the folder, in a session prepared for jobs over whole texts."""
    prepare_session(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def sha256_text(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the long strings that occur earlier."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model fitted on labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out & F.col("quality").isNotNull())
    # A fixed choice of labelled documents, the same in every run.
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).select("doc_id", F.col("quality").alias("label"))
    machine = fit_quality_model(docs.join(F.broadcast(chosen), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_column(machine, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix of all sources by weight."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.copies")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans"))
    written = lambda span: F.concat_ws(":", span.kind, span.start.cast("string"), span.end.cast("string"))
    kinds = F.transform("spans", lambda span: span.kind)
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = F.transform(F.filter("spans", lambda span: span.kind != "novel"), written)
    return docs.select(
        "doc_id",
        *counts[:3],
        sha256_text(F.array_join(base, ",")).alias("base_sha256"),
        F.array_join(F.transform("spans", written), ",").alias("spans"),
        counts[3],
    )


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of each document, and the text they decode to, as digests."""
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    docs = read_table(spark, folder, "documents")
    encoded = docs.select("doc_id", round_trip_column(spark, F.col("text"), path).alias("found"))
    return encoded.select("doc_id", "found.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256_text(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256_text(F.col("decoded")).alias("decoded_sha256"),
    )


def token_lengths(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the token limit."""
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_column(spark, F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    measured = measure_documents(docs).select("doc_id", "lang", "source", "quality").checkpoint()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judge(measured, thresholds(measured)).select("doc_id", *(f"quality.{name}" for name in names))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest document id of its group of near copies."""
    docs = read_table(spark, folder, "documents")
    prints = docs.select("doc_id", fingerprint_column(F.col("text")).alias("print")).checkpoint()
    groups = near_duplicate_groups(prints).withColumnRenamed("print", "of")
    return prints.join(groups, F.col("print") == F.col("of")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document whose pairs of words are mostly shared, and whether it stands for its group."""
    grouped = near_duplicate_sets(read_table(spark, folder, "documents"))
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Where a byte-level and a sentence-piece tokenizer cut each document alike."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", align_column(spark, F.col("text"), *files).alias("cut"))
    digest = F.when(F.col("cut.n_a") > 0, sha256_text(F.col("cut.groups"))).otherwise("")
    own = [f"cut.{name}" for name in ("n_a", "n_b", "n_groups", "links", "times")]
    weighed = weigh_links(found.select("doc_id", *own, digest.alias("groups_sha256")))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    checked = apply_url_rules(pages, rules)
    return checked.select("page_id", *(f"url_check.{name}" for name in ("host", "path", "rule", "verdict")))
