"""End-to-end tests for the five pipeline stages, using synthetic documents with known defects."""

import pytest
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import STAGES, cut_repeated_passages, run
from sentimill.llm.queries import PIECE_MODEL
from sentimill.llm.tables import read_corpus_table
from sentimill.llm.tokenizer_files import tokenizer_path
from tests.llm.rows import (
    EDGE_CASE_DOCS,
    documents,
    conflicting_columns_preserved,
    write_incompressible_documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.work import recorded_work

CLEAN_DOCS = {
    doc_id: random_text(doc_id, 100 + 20 * doc_id) for doc_id in range(100, 160)
}
TOXIC_DOCS = {
    doc_id: f"{random_text(doc_id, 90)} you idiot, you utter idiot"
    for doc_id in range(200, 230)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[100],
    301: CLEAN_DOCS[101].upper(),
    302: f"{CLEAN_DOCS[159]} postscript",
}
OVERLAPPING_DOCS = {
    400: f"{random_text(400, 200)}\n{random_text(102, 60)}\n{random_text(401, 200)}"
}
CONTAMINATED_DOCS = {500: f"{random_text(500, 100)} {random_text(999, 20)}"}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = (
        CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | OVERLAPPING_DOCS | CONTAMINATED_DOCS
    )
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            {"doc_id": doc_id, "text": text, "n_chars": len(text)}
            for doc_id, text in texts.items()
        ],
        labels=[
            {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_DOCS)}
            for doc_id in CLEAN_DOCS | TOXIC_DOCS
            if doc_id % 5
        ],
        benchmark=[{"item_id": 1, "text": random_text(999, 30)}],
    )


def test_each_stage_removes_only_its_target_defects(spark, corpus, out):
    result = run(spark, corpus, out)
    trimmed_docs = {400: f"{random_text(400, 200)}\n{random_text(401, 200)}"}
    expected_by_stage = [
        CLEAN_DOCS | DUPLICATE_DOCS | OVERLAPPING_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | OVERLAPPING_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | trimmed_docs | CONTAMINATED_DOCS,
        CLEAN_DOCS | trimmed_docs,
    ]
    for stage_path, texts in zip(sorted(out.iterdir()), expected_by_stage):
        written_df = spark.read.parquet(str(stage_path))
        assert written_df.dtypes == read_corpus_table(spark, corpus, "documents").dtypes
        expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
        assert_same_rows(written_df["doc_id", "text", "n_chars"], expected)

    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    assert {
        doc_id: tokenizer.decode(ids)
        for doc_id, ids in collect_rows(result["doc_id", "ids"])
    } == expected_by_stage[-1]


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_case_rows(spark, corpus, name, stage):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    result = stage(spark, docs_df, corpus)
    assert result.count() == (9 if name == "near_dedup" else len(EDGE_CASE_DOCS))
    if stage is not STAGES[-1][1]:
        assert result.dtypes == docs_df.dtypes and conflicting_columns_preserved(result)


def test_passage_search_and_removal_each_shuffle_texts_once(spark, data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df, n_bytes = write_incompressible_documents(
        spark, data, ending=random_text(1, 60)
    )
    with recorded_work(spark) as metrics:
        cut_repeated_passages(spark, docs_df, data).write.format("noop").mode(
            "append"
        ).save()
    assert metrics.shuffled_bytes() / n_bytes < 2.3


def test_empty_tables_produce_empty_result(spark, data):
    assert run(spark, write_corpus(spark, data)).isEmpty()
