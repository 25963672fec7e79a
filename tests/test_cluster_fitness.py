"""Test cluster-specific behaviour: physical plans, size checks and shared storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from sentimill.errors import ConfigurationError
from sentimill.execution import materialize, repartition_if_small
from sentimill.operators import tfidf, vocabulary
from sentimill.operators.documents import review_documents, stored_documents
from sentimill.operators.groups import salted_join
from sentimill.operators.scoring import score
from sentimill.plans import language, log_reports, model_analysis
from sentimill.plans.validation import validate_reviews
from sentimill.sources.model_registry import ModelRegistry
from sentimill.sources.tables import read_table
from sentimill.sources.workspace import (
    resolve_output_folder,
    scratch_folder,
    prepare_checkpoint_folder,
)
from sentimill.streaming.reviews import stream_validate_reviews
from tests.support.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.restated import get_reference_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scoring_cleans_once_and_shuffles_only_partial_sums(spark, small_data, plan_of):
    documents = review_documents(
        read_table(spark, small_data, "prediction_log"), "log_id"
    )
    plan = plan_of(score(documents, ModelRegistry(spark, small_data).load("candidate")))
    # One regexp_replace cleans the lower-cased text; the other prepares joined tokens for bigrams.
    assert sorted(re.findall(r"regexp_replace\((\w+)", plan)) == ["concat_ws", "lower"]
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(
        r"Exchange hashpartitioning\(log_id.*\n.*HashAggregate.*partial_sum", plan
    )
    assert "BroadcastHashJoin" in plan and "Python" not in plan
    assert "struct<log_id:bigint,title:string,review_text:string>" in plan


@pytest.mark.parametrize(
    "job", [model_analysis.compare_candidate_model, language.top_unseen_words]
)
def test_oversized_vocabulary_uses_sort_merge_join(
    spark, small_data, monkeypatch, plan_of, job
):
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_BYTES", 1_000)
    result_df = job(spark, small_data)
    plan = plan_of(result_df)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert_matches_sql(result_df, get_reference_sql(job), small_data)


def test_feature_vectors_match_vocabulary_size_and_store_no_zeros(spark, small_data):
    documents = stored_documents(read_table(spark, small_data, "review_features"))
    term_settings = [vocabulary.TermSettings(1, 30), vocabulary.TermSettings(2, 200)]
    vocabularies = [
        vocabulary.fit_vocabulary(documents, 130, settings)
        for settings in term_settings
    ]
    with tfidf.feature_vectors(documents, vocabularies) as feature_sets:
        for feature_set, vocab_size in zip(feature_sets, (30, 200)):
            vectors = [row.features for row in feature_set.rows.collect()]
            assert {vector.size for vector in vectors} == {vocab_size}
            assert all(vector.values.all() for vector in vectors)


@pytest.mark.parametrize("cap", [1, 25, 30, 500])
def test_vocabulary_is_filtered_before_final_sort(spark, plan_of, cap):
    term_stats_df = spark.range(100).selectExpr(
        "concat('t', 100 + id) AS term", "id div 10 AS occurrences", "2 AS doc_count"
    )
    top_terms_df = vocabulary.select_top_terms(
        term_stats_df, vocabulary.TermSettings(1, cap)
    )
    assert re.search(
        r"(TakeOrdered|Exchange range).*\n(.*\n)?.*Filter .* >= .*Subquery",
        plan_of(top_terms_df),
    )
    assert_same_rows(
        top_terms_df, sorted(collect_rows(term_stats_df), key=lambda row: -row[1])[:cap]
    )


def test_map_side_tfidf_avoids_shuffle(spark, small_data, plan_of):
    documents = stored_documents(
        read_table(spark, small_data, "review_features"), "feature_id"
    )
    deployed_vocab = ModelRegistry(spark, small_data).vocabulary("deployed")
    weights_df = tfidf.compute_tfidf_weights_map_side(documents, deployed_vocab)
    assert "Exchange" not in plan_of(weights_df)
    join_weights_df = tfidf.compute_tfidf_weights(
        documents, "feature_id", deployed_vocab
    )
    assert_same_rows(weights_df, collect_rows(join_weights_df[weights_df.columns]))


def test_top_words_per_tag_are_limited_before_shuffle(spark, small_data, plan_of):
    plan = plan_of(language.top_unseen_words(spark, small_data))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_alerts_push_down_filters_and_prune_text_column(spark, small_data, plan_of):
    plan = plan_of(log_reports.prediction_alerts(spark, small_data), "formatted")
    assert (
        "PushedFilters: [Or(GreaterThan(oov_rate,0.35),LessThan(confidence,0.2))]"
        in plan
    )
    assert "review_text" not in plan


def test_table_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_small(df, "id") is df


def test_checkpoints_scratch_and_default_outputs_use_shared_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert (
        set(shared_dir.glob("*/rdd-*")) - checkpoints_before
        and materialized_df.count() == 5
    )
    assert Path(resolve_output_folder(spark, None).uri).parent == shared_dir

    with scratch_folder(spark) as scratch_dir:
        (scratch_dir / "note.txt").write_text("temporary")
        assert Path(scratch_dir.uri).parent == shared_dir
    assert shared_dir.exists() and not scratch_dir.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        prepare_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_job_does_not_leak_cached_rdds(spark, small_data):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    cached_before = get_cached_rdd_ids()
    validate_reviews(spark, small_data)
    assert get_cached_rdd_ids() <= cached_before


def test_streaming_job_preserves_session_config(spark, small_data):
    conf_before = spark.conf.getAll
    stream_validate_reviews(spark, small_data)
    assert spark.conf.getAll == conf_before


def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, many_partitions, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(9_000).withColumn("key", least("id", lit(100)))
    lookup_df = spark.range(50, 200).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", spread_by="id")

    assert_same_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key")))
    partition_sizes = dict(joined_df.groupBy(spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) < 9_000 / 4
