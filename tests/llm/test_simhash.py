"""Test SimHash fingerprints, the Gray-order index and clustering against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sentimill.llm.components import connected_components
from sentimill.llm.gray_index import GrayIndex, gray_rank
from sentimill.llm.queries import near_duplicate_components
from sentimill.llm.scratch import scratch_tables
from sentimill.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.rows import (
    EDGE_CASE_DOCS,
    documents,
    conflicting_columns_preserved,
    load_documents,
    write_incompressible_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.work import recorded_work


def clustered_codes(seed, n_codes, n_centres=6):
    """Generate distinct 64-bit codes, most within a small Hamming distance of another code."""
    rng = random.Random(seed)
    codes = [rng.getrandbits(64) for _ in range(min(n_centres, n_codes))]
    while len(codes) < n_codes:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        codes.append(rng.choice(codes) ^ flip_mask)
    return np.unique(np.array(codes, np.uint64))


def group_by_label(members, labels):
    return {
        frozenset(
            m for m, member_label in zip(members, labels) if member_label == label
        )
        for label in set(labels)
    }


def test_neighbours_in_gray_order_differ_in_one_bit():
    ordered = np.argsort(gray_rank(np.arange(256, dtype=np.uint64) << 56))
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize("n_codes", [0, 1, 2, 17, 500])
@pytest.mark.parametrize(
    ("limit", "exact"), [(0, 0), (3, 0), (7, 0), (3, 0xFFFF << 16)]
)
def test_index_close_pairs_match_brute_force(n_codes, limit, exact):
    index = GrayIndex(clustered_codes(n_codes, n_codes), exact)
    actual = [pair for batch in index.close_pairs(limit) for pair in zip(*batch)]
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(index.codes.tolist()), 2)
        if (a ^ b).bit_count() <= limit and not (a ^ b) & exact
    ]
    assert sorted(actual) == expected


def test_index_prunes_nearly_all_comparisons(monkeypatch):
    index = GrayIndex(clustered_codes(1, 20_000, n_centres=5_000), exact=0xFF)
    visits = []

    def descend_spy(depth, queries, *args, descend=index._descend):
        visits.append(len(queries))
        return descend(depth, queries, *args)

    monkeypatch.setattr(index, "_descend", descend_spy)
    index.components(3)
    assert sum(visits) < 30 * len(index.codes)


@pytest.mark.parametrize("max_cell_size", [60, 10_000])
def test_splitting_oversized_cells_preserves_components(spark, max_cell_size):
    codes = clustered_codes(3, 400, n_centres=2)
    nodes = codes.view(np.int64).tolist()
    with scratch_tables(spark) as store:
        nodes_df = spark.createDataFrame(pa.table({"node": nodes}))
        edges_df = build_fingerprint_edges(nodes_df, store, 3, max_cell_size)
        roots = dict(collect_rows(connected_components(edges_df, store)))
    actual = group_by_label(nodes, [roots.get(node, node) for node in nodes])
    assert actual == group_by_label(nodes, brute_force.hamming_components(codes, 3))


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(100, 300)),
        (500, 500),
    ]
    with scratch_tables(spark) as store:
        edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
        actual = dict(collect_rows(connected_components(edges_df, store)))
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 300), 999], 100
    )


def test_large_corpus_matches_brute_force(spark, large_data):
    expected = brute_force.near_duplicates(load_documents(large_data))
    assert len({group for _, _, group in expected}) < len(
        {code for _, code, _ in expected}
    )
    expected_hex = [(doc_id, f"{code:016x}", group) for doc_id, code, group in expected]
    assert_same_rows(near_duplicate_components(spark, large_data), expected_hex)


@pytest.mark.parametrize(
    "docs", [EDGE_CASE_DOCS, EDGE_CASE_DOCS[:3], []], ids=["odd", "wordless", "none"]
)
def test_edge_case_rows_match_brute_force(spark, docs):
    groups_df = near_duplicate_groups(with_conflicting_columns(documents(spark, docs)))
    actual = collect_rows(groups_df["doc_id", "fingerprint", "component_id"])
    actual_unsigned = [(doc_id, code % 2**64, group) for doc_id, code, group in actual]
    assert_same_rows(actual_unsigned, brute_force.near_duplicates(docs))


def test_keeps_one_document_per_near_duplicate_group(spark):
    edited_doc = (10, f"{random_text(7, 30_000)} and a postscript")
    null_id_doc = (None, random_text(77, 40))
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCS, edited_doc, null_id_doc, null_id_doc])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert_same_rows(
        deduped_df[["doc_id"]],
        [(doc_id,) for doc_id in (-3, 1, 4, 5, 6, 7, 8, 9, 9, None)],
    )
    assert deduped_df.columns == docs_df.columns and conflicting_columns_preserved(
        deduped_df
    )


def test_deduplication_shuffles_texts_once(spark, data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df, n_bytes = write_incompressible_documents(spark, data)
    with recorded_work(spark) as metrics:
        assert len(drop_near_duplicates(docs_df).collect()) == docs_df.count()
    assert metrics.shuffled_bytes() < 1.3 * n_bytes
