"""Test weighted shard assignment and minimal row reassignment when the shard tree changes."""

import zlib
from collections import Counter, defaultdict

import pytest

from sentimill.errors import ConfigurationError
from sentimill.llm.queries import shard_assignments
from sentimill.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.rows import (
    EDGE_CASE_DOCS,
    documents,
    conflicting_columns_preserved,
    load_documents,
    with_conflicting_columns,
)
from tests.support.comparison import assert_same_rows, collect_rows

TREE = ShardTree.uniform(regions=3, racks=2, shards=2)
N_KEYS = 60_000


def moves(spark, new_tree):
    """Count keys by (old shard, new shard) when ``TREE`` is replaced with ``new_tree``."""
    counts_df = (
        spark.range(N_KEYS).groupBy(TREE.locate("id"), new_tree.locate("id")).count()
    )
    return {(old, new): count for old, new, count in counts_df.collect()}


def assert_contiguous_slots(df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(df["shard", "slot"]):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 4.0, 5: 0.0, 7: 0.5}
    sizes = Counter()
    tree = TREE
    for shard_id, weight in weights.items():
        tree = tree.reweighted(shard_id, weight)
    for (_, shard), count in moves(spark, tree).items():
        sizes[shard] += count
    expected = [N_KEYS * weights.get(shard_id, 1) / 13.5 for shard_id in range(12)]
    assert [sizes[shard_id] for shard_id in range(12)] == pytest.approx(
        expected, rel=0.07
    )


def test_increasing_weight_moves_rows_only_into_changed_subtrees(spark):
    moved = [
        pair for pair in moves(spark, TREE.reweighted(0, 3.0)) if pair[0] != pair[1]
    ]
    assert moved
    for old, new in moved:
        assert new < (1 if old < 2 else 2 if old < 4 else 4)


@pytest.mark.parametrize("place", [("region-1", "rack-2"), ("elsewhere", "rack-0")])
def test_adding_shard_rebalances_rows_from_all_shards_to_new_shard_only(spark, place):
    moved = {
        pair: n
        for pair, n in moves(spark, TREE.grown(*place)).items()
        if pair[0] != pair[1]
    }
    assert set(moved) == {(old, 12) for old in range(12)}
    assert sum(moved.values()) == pytest.approx(N_KEYS / 13, rel=0.05)


def test_slots_follow_key_order_across_partitions(spark, many_partitions):
    single_shard_tree = ShardTree.uniform(1, 1, 1)
    sharded_df = assign_shards(spark.range(500).repartition(5), single_shard_tree, "id")
    assert_same_rows(sharded_df, [(key, 0, key) for key in range(500)])


def test_assigns_slot_to_every_edge_case_row(spark, many_partitions):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)), TREE
    )
    assert_same_rows(sharded_df["doc_id", "text"], EDGE_CASE_DOCS)
    assert_contiguous_slots(sharded_df)
    assert conflicting_columns_preserved(sharded_df)
    assert sharded_df["doc_id", "shard"].distinct().count() == len(dict(EDGE_CASE_DOCS))
    assert assign_shards(documents(spark, []), TREE).isEmpty()


def test_writes_every_row_to_its_assigned_shard(spark, out):
    write_shards(documents(spark, EDGE_CASE_DOCS), TREE, out)
    written_df = spark.read.parquet(str(out))
    assert_same_rows(written_df["doc_id", "text"], EDGE_CASE_DOCS)
    assert written_df.where(written_df["shard"] != TREE.locate("doc_id")).isEmpty()


@pytest.mark.parametrize(
    "shards", [[], [(1, 0.0)], [(1, 2.0), (2, -1.0)], [(1, 1.0), (1, 1.0)]]
)
def test_invalid_tree_raises_configuration_error(shards):
    with pytest.raises(ConfigurationError):
        ShardTree(
            tuple(
                Shard(shard_id, "region", "rack", weight) for shard_id, weight in shards
            )
        )


def test_sample_corpus_is_distributed_across_sixteen_shards(spark, sample_data):
    result = shard_assignments(spark, sample_data)
    contents = [(doc_id, text.encode()) for doc_id, text in load_documents(sample_data)]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert_same_rows(result["doc_id", "size", "text_crc32"], expected)
    assert_contiguous_slots(result)
    pairs = collect_rows(result["shard", "grown_shard"])
    assert {shard for shard, _ in pairs} == set(range(16))
    assert {new_shard for shard, new_shard in pairs if new_shard != shard} == {16}
