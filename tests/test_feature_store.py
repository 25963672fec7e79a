"""Tests for feature store builds, upserts and versioning."""

import json

import pytest
from pyspark.sql.functions import col, raise_error, when

from sentimill.errors import MissingInputError
from sentimill.plans.features import build_feature_store, upsert_feature_store
from sentimill.sources.location import Location
from sentimill.sources.tables import feature_store, read_features
from sentimill.sources.versioned_table import VersionedTable
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.tables import feature, review, write_tables


def read_report(output_dir, name):
    return json.loads(
        (output_dir / "reports" / "features" / f"{name}.json").read_text()
    )


def test_rebuild_is_deterministic_and_reports_dropped_reviews(spark, data, out):
    write_tables(data, raw_reviews=[review(1), review(2, title="", review_text="123")])
    for _ in range(2):
        build_feature_store(spark, data, out)
        (row,) = collect_rows(read_features(spark, out))
        assert row == (1, "r1", "bad lamp it is not good", 6, 23, 0)
    assert read_report(out, "build") == {"version": 2, "n_features": 1, "n_dropped": 1}


def test_in_place_upsert_applies_changes_and_is_idempotent(spark, data):
    write_tables(data, raw_reviews=[*map(review, (1, 2, 3)), review(4, review_id=None)])
    build_feature_store(spark, data, data)
    rows_before = collect_rows(read_features(spark, data))
    updates = [
        review(5, data_version=2, review_id="r1", title="", review_text="Edited"),
        review(6, data_version=2, review_id="r2", title="", review_text="!!!"),
        review(7, data_version=2, title="", review_text="New"),
    ]
    write_tables(data, raw_reviews=updates)

    merged_df = upsert_feature_store(spark, data, data).select(
        "review_id", "n_words", "outcome"
    )
    assert_same_rows(
        merged_df, [("r1", 1, "updated"), ("r3", 6, "updated"), ("r7", 1, "inserted")]
    )
    report = read_report(data, "upsert")
    missing_id_counts = (
        report["stored_rows_without_id"],
        report["delivered_rows_without_id"],
    )
    assert (report["removed"], missing_id_counts) == (1, (1, 1))
    assert_same_rows(feature_store(Location(spark, str(data))).read(1), rows_before)

    rows_after = collect_rows(read_features(spark, data))
    assert len({feature_id for feature_id, *_ in rows_after}) == 3
    upsert_feature_store(spark, data, data)
    assert_same_rows(read_features(spark, data), rows_after)


def test_upsert_assigns_unique_ids_when_max_bigint_id_is_in_use(spark, data, out):
    existing_features = [feature(2**63 - 1, "good lamp", 1)]
    write_tables(
        data,
        review_features=existing_features,
        raw_reviews=[review(-(2**63)), review(2**62)],
    )
    upsert_feature_store(spark, data, out)
    assert (
        read_features(spark, out).select("feature_id").distinct().dropna().count() == 3
    )


def test_failed_write_does_not_create_version(spark, out):
    table = VersionedTable(Location(spark, str(out)), "id bigint")
    with pytest.raises(MissingInputError):
        table.read()
    table.publish(spark.range(3))

    failing_expr = when(col("id") < 90, col("id")).otherwise(raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        table.publish(spark.range(100).select(failing_expr.alias("id")))
    assert table.newest() == 1
    assert len(list(out.iterdir())) == 1
    assert table.read().count() == 3


def test_uncommitted_files_from_killed_writer_are_ignored(spark, out):
    table = VersionedTable(Location(spark, str(out)), "id bigint")
    table.publish(spark.range(3))
    spark.range(50).write.parquet(str(out / "v2-dead"))
    assert table.read().count() == 3
    assert table.read(table.publish(spark.range(4))).count() == 4
