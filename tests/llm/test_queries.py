"""Every corpus query over whole small tables, with and without odd rows."""

import hashlib

import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.secret_scan import KINDS, scan_text

from ..conftest import data_dir

DOCUMENT_QUERIES = [
    queries.repeated_passages,
    queries.source_mix,
    queries.secret_findings,
    queries.quality_scores,
    queries.bpe_round_trip,
    queries.token_lengths,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.similar_documents,
    queries.token_alignment,
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", DOCUMENT_QUERIES, ids=lambda query: query.__name__)
def test_every_document_gets_one_row(spark, query, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    found = query(spark, data_dir(folder))
    ids = sorted((row.doc_id is None, row.doc_id or 0) for row in found.select("doc_id").collect())
    assert ids == sorted((row.doc_id is None, row.doc_id or 0) for row in docs.select("doc_id").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pages_and_vectors(spark, folder):
    pages = spark.read.parquet(f"{data_dir(folder)}/pages.parquet")
    assert queries.url_verdicts(spark, data_dir(folder)).count() == pages.count()
    near = queries.similar_vectors(spark, data_dir(folder)).collect()
    assert near and {row["rank"] for row in near} == set(range(1, 21))


def test_secret_digests(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text").collect()
    found = {row.doc_id: row for row in queries.secret_findings(spark, data_dir("sf0.01")).collect()}
    for doc in docs:
        spans = [(KINDS[kind], f"{KINDS[kind]}:{start}:{end}") for start, end, kind in scan_text((doc.text or "").encode())]
        base = ",".join(text for kind, text in spans if kind != "novel")
        row = found[doc.doc_id]
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert row.spans == ",".join(text for _, text in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(k == kind for k, _ in spans) for kind in KINDS[:3])
    assert sum(row.n_assign + row.n_access for row in found.values()) > 0
