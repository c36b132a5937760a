"""A training corpus from raw documents, stage by stage.

Every stage takes the documents that the stage before it kept and returns
documents again; the last one returns token ids.  Each stage's result is written
and read back, so that a lost executor never costs more than a stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import shared_checkpoint_dir
from ledgerloom.llm.bpe import round_trip_column
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.quality_rules import judge, measure_documents, thresholds
from ledgerloom.llm.secret_scan import redact
from ledgerloom.llm.simhash import fingerprint_column, near_duplicate_groups
from ledgerloom.llm.text import prepare_session
from ledgerloom.llm.vocabulary import tokenizer_file


#: Columns that stages read.  All others are carried along untouched.
READ_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no stage reads packed into one, so that their names can't clash."""
    others = [name for name in docs.columns if name not in READ_COLUMNS]
    read = [name for name in docs.columns if name in READ_COLUMNS]
    return docs.select(*read, F.struct(*(docs[f"`{name}`"] for name in others)).alias("others")) if others else docs


def bring_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The original ``columns`` of documents from :func:`set_aside`."""
    return docs.select(*(name if name in READ_COLUMNS else F.col("others")[name].alias(name) for name in columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    prepare_session(spark)
    measured = measure_documents(set_aside(docs))
    return bring_back(judge(measured, thresholds(measured)).where("quality.kept"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Documents are told apart by id and text, so different texts that share an id
    are judged each, and of rows that repeat both one stays.  A document without
    an id stays only where its group has no other.
    """
    prepare_session(spark)
    own_id, own_text = docs["doc_id"], F.xxhash64(docs["text"])
    place = F.struct(own_id.isNull().alias("no_id"), own_id.alias("id"), own_text.alias("text_key"))
    prints = docs.select("doc_id", place.alias("place"), fingerprint_column(F.col("text")).alias("print")).checkpoint()

    groups = near_duplicate_groups(prints).withColumnRenamed("print", "of")
    rows = prints.groupBy("print", "place").agg(F.count(F.lit(1)).alias("times"))
    grouped = rows.join(groups, F.col("print") == F.col("of"))
    chosen = grouped.groupBy("component").agg(F.min("place").alias("chosen")).select("chosen").checkpoint()
    marked = rows.join(chosen, F.col("place") == F.col("chosen"), "left")
    marked = marked.where("chosen is null or times > 1").select("place.*", F.col("chosen").isNotNull().alias("stays")).checkpoint()

    same = own_id.eqNullSafe(marked["id"]) & (own_text == marked["text_key"])
    kept = docs.join(marked, same, "left_anti")
    repeated = marked.where("stays")
    if repeated.isEmpty():
        return kept
    once = docs.join(repeated, same, "left_semi")
    return kept.union(once.dropDuplicates(["doc_id", "text"]))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    prepare_session(spark)
    clean = docs.withColumn("text", redact(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that every source meets its share of the words."""
    prepare_session(spark)
    mixed = mix_sources(set_aside(docs))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))
    return bring_back(mixed.withColumn("copy", copies), docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document and the normalised text that they decode to."""
    prepare_session(spark)
    tokenizer = tokenizer_file("word_bpe_49k.json")
    found = docs.select("doc_id", "lang", "source", round_trip_column(spark, F.col("text"), tokenizer).alias("found"))
    ids = F.col("found.ids")
    return found.select("doc_id", "lang", "source", ids.alias("token_ids"), F.size(ids).alias("n_tokens"), "found.decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("source_mix", mix_by_weight),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder.

    What one stage hands to the next stays as Parquet in a new folder under the
    checkpoint folder, because the returned rows are read from it.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = f"{shared_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:10]}"
    *earlier, (_, last) = STAGES
    for name, stage in earlier:
        kept = stage(spark, docs, folder)
        kept.write.parquet(f"{written}/{name}")
        docs = spark.read.schema(kept.schema).parquet(f"{written}/{name}")
    return last(spark, docs, folder)
