import hashlib

import pytest

import corpus_pipeline


def prose(seed, words=60):
    """Invented words without any repetition."""
    return " ".join(hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:6] for i in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i), "en", f"s{i % 2}", 0) for i in range(30)]
    rows += [(100, prose(1), "en", "s1", 0), (101, prose(2), "en", "s0", 0)]  # exact copies
    rows += [(102, "too short", "en", "s0", 0), (103, None, None, None, None)]
    rows += [(104, prose(4) + " password=hunter2hunter2", "en", "s0", 0)]  # a made-up password
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_each_stage_takes_effect_and_keeps_the_rest(spark, docs, tmp_path):
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = sorted(row.doc_id for row in docs.collect())
        assert name == "token_ids" or docs.columns == columns
    assert kept["quality_rules"] == [*range(30), 100, 101, 104]
    assert set(range(30)) == set(kept["near_duplicates"]) - {104}
    assert kept["secrets"] == kept["near_duplicates"]
    assert kept["token_ids"] == kept["source_mix"] and len(kept["source_mix"]) > 20
    assert all("hunter2" not in row.decoded for row in docs.collect())


def test_one_document_of_each_group_stays_when_ids_repeat(spark, docs):
    rows = [(1, prose(1)), (1, prose(1)), (1, prose(2)), (2, prose(2)), (2, prose(3)), (None, prose(3)), (None, prose(4)), (3, None), (3, "")]
    repeated = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as text_key", "3 as stays")
    kept = corpus_pipeline.keep_one_of_each_group(spark, repeated, "").collect()
    assert sorted((row.text or "", row.doc_id) for row in kept) == sorted(
        [(prose(1), 1), (prose(2), 1), (prose(3), 2), (prose(4), None), ("", 3)]
    )


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=lambda value: value if isinstance(value, str) else "")
def test_stages_return_extra_columns_unchanged(spark, docs, name, stage):
    extra = ["quality", "quality_limits", "mix", "mix_plan", "_copy", "copy", "others", "print", "component"]
    own = [f"concat(doc_id, '-{column}') as `{column}`" for column in extra]
    kept = stage(spark, docs.selectExpr("*", *own), "")
    assert kept.columns == [*docs.columns, *extra]
    rows = kept.collect()
    assert len(rows) > 20
    for row in rows:
        assert row[len(docs.columns) :] == tuple(None if row.doc_id is None else f"{row.doc_id}-{column}" for column in extra)


def test_empty_documents_pass_all_stages(spark, docs):
    docs = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.isEmpty()


def test_every_stage_reads_what_the_one_before_it_wrote(spark, docs, tmp_path, monkeypatch):
    read = {}

    def watched(name, stage):
        def run_stage(session, given, folder):
            read[name] = {file.rsplit("/", 2)[-2] for file in given.inputFiles()}
            return stage(session, given, folder)
        return name, run_stage

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in corpus_pipeline.STAGES])
    result = corpus_pipeline.run(spark, str(tmp_path))
    names = list(read)
    assert read == dict(zip(names, [{name} for name in ("documents.parquet", *names)]))
    assert result.count() > 20
