"""Test benchmark decontamination against a brute-force window search. All questions are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sentimill.llm.decontamination import (
    BenchmarkMatcher,
    drop_contaminated,
    find_contamination,
)
from sentimill.llm.queries import benchmark_overlaps
from sentimill.llm.tables import SCHEMAS, read_corpus_table
from sentimill.sources.literal_rows import create_dataframe
from tests.llm import brute_force
from tests.llm.rows import (
    EDGE_CASE_DOCS,
    documents,
    conflicting_columns_preserved,
    load_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.comparison import assert_same_rows
from tests.support.tables import load_rows

EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (3, "ONE"),
    (10, random_text(9, 20)),
    (10, random_text(9, 20)),
    (9, random_text(9, 30)),
    (9, "la, la"),
    (11, random_text(7, 3_000)),
    (None, random_text(10, 13)),
]
SMALL_VOCAB_TEXTS = st.lists(
    st.text("ab", max_size=25).map(" ".join), min_size=1, max_size=4
)


def benchmark(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return create_dataframe(spark, rows, SCHEMAS["benchmark"])


@settings(deadline=None, database=None, max_examples=300)
@given(SMALL_VOCAB_TEXTS, SMALL_VOCAB_TEXTS, st.integers(1, 7))
def test_tiled_scan_matches_brute_force(items, texts, window):
    items = [(str(index), text) for index, text in enumerate(items)]
    matcher = BenchmarkMatcher(
        pa.table(list(zip(*items)), names=["item_id", "text"]), window
    )
    actual = [
        (
            doc_id,
            hits["n_words"],
            sum(span["end"]["word"] - span["start"]["word"] for span in hits["spans"]),
            hits["item_ids"],
        )
        for doc_id, hits in enumerate(matcher.scan(pa.array(texts)))
    ]
    assert actual == list(brute_force.benchmark_hits(enumerate(texts), items, window))


def test_question_and_answer_spans_use_original_text_offsets(spark):
    item = {"item_id": "q1", "question": "Wie groß ist der Mond?", "answer": "3474 km"}
    items_df = create_dataframe(
        spark, [item], "item_id string, question string, answer string"
    )
    text = "😀 Frage:  WIE groß -- ist\nder Mond?! Ungefähr (3474 KM)"
    result = find_contamination(
        documents(spark, [(1, text)]), items_df, item_columns=["question", "answer"]
    )
    hits = result.first().contamination
    assert [text[start:end] for start, end in hits.spans] == [
        "WIE groß -- ist\nder Mond",
        "3474 KM",
    ]
    assert (hits.n_words, hits.n_hit, hits.item_ids) == (10, 7, ["q1"])


def test_drops_documents_at_five_percent_contamination_threshold(spark):
    item = random_text(1, 40)
    docs = [
        (1, f"{random_text(1, 13)} {random_text(2, 247)}"),
        (2, f"{random_text(1, 13)} {random_text(2, 248)}"),
        (3, random_text(1, 12)),
        (4, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, docs)).withColumnRenamed(
        "lang", "contamination"
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, item)]))
    assert_same_rows(clean_df["doc_id", "text"], docs[1:])
    assert clean_df.dtypes == docs_df.dtypes and conflicting_columns_preserved(clean_df)


@pytest.mark.parametrize(
    "max_bytes", [1 << 20, 6_000], ids=["one automaton", "several"]
)
def test_edge_case_documents_and_items_match_brute_force(spark, max_bytes):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    result = find_contamination(
        docs_df, benchmark(spark, EDGE_CASE_ITEMS), max_automaton_text_bytes=max_bytes
    )
    hits = result.select("doc_id", "contamination.*")[
        "doc_id", "n_words", "n_hit", "item_ids"
    ]
    assert_same_rows(hits, brute_force.benchmark_hits(EDGE_CASE_DOCS, EDGE_CASE_ITEMS))
    assert conflicting_columns_preserved(result)


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, []), benchmark(spark, EDGE_CASE_ITEMS)
    ).isEmpty()
    clean_df = drop_contaminated(documents(spark, EDGE_CASE_DOCS), benchmark(spark, []))
    assert_same_rows(clean_df["doc_id", "text"], EDGE_CASE_DOCS)


def test_scans_documents_once_without_shuffling(spark, small_data, capsys):
    tables = (
        read_corpus_table(spark, small_data, name)
        for name in ("documents", "benchmark")
    )
    drop_contaminated(*tables).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sample_corpus_matches_brute_force(spark, sample_data):
    items = [
        (row["item_id"], row["text"]) for row in load_rows(sample_data, "benchmark")
    ]
    hits = brute_force.benchmark_hits(load_documents(sample_data), items)
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.digest(",".join(item_ids)),
            20 * n_hit >= n_words > 0,
        )
        for doc_id, n_words, n_hit, item_ids in hits
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlaps(spark, sample_data), expected)
