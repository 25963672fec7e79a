"""Jobs that vectorize cleaned text: term counts, vocabularies and TF-IDF weights."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    row_number,
    when,
)

from sentimill.execution import materialize, repartition_if_small
from sentimill.functions.arithmetic import ratio_or_zero, zero_if_null
from sentimill.functions.labels import binary_label
from sentimill.functions.text import is_token, ngram_size
from sentimill.operators.documents import (
    filter_labelled,
    review_documents,
    stored_documents,
)
from sentimill.operators.groups import aggregate_by_name, merge_aggregates
from sentimill.operators.requests import get_accepted_requests
from sentimill.operators.terms import (
    explode_words,
    term_counts,
    compute_term_statistics,
)
from sentimill.operators.tfidf import (
    compute_tfidf_weights,
    compute_tfidf_weights_map_side,
)
from sentimill.operators.vocabulary import (
    WORDS,
    WORDS_AND_PAIRS,
    TermSettings,
    Vocabulary,
    fit_vocabulary,
    select_top_terms,
    filter_oov_terms,
)
from sentimill.sources.model_registry import CANDIDATE, DEPLOYED, ModelRegistry
from sentimill.sources.sinks import publish_table
from sentimill.sources.tables import read_features, read_table
from sentimill.sources.workspace import resolve_output_folder
from sentimill.thresholds import HIGH_OOV_RATE

COMPARED_CAPS = (WORDS.max_features, WORDS_AND_PAIRS.max_features)


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each stored document."""
    documents = stored_documents(
        repartition_if_small(read_features(spark, data_dir), "feature_id"), "feature_id"
    )
    counts_df = term_counts(documents, ngram_max=2).where(is_token("term"))
    return counts_df.select(
        "feature_id", "term", ngram_size().alias("ngram"), "occurrences"
    )


def unigram_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 5,000 most frequent unigrams in the labelled features to ``vocabularies/words``."""
    vocabulary = _fit_training_vocabulary(spark, data_dir, WORDS)
    target = resolve_output_folder(spark, output_dir) / "vocabularies" / "words"
    return publish_table(vocabulary.terms.drop("ngram"), target)


def bigram_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 20,000 most frequent unigrams and bigrams to ``vocabularies/words_and_pairs``."""
    vocabulary = _fit_training_vocabulary(spark, data_dir, WORDS_AND_PAIRS)
    target = (
        resolve_output_folder(spark, output_dir) / "vocabularies" / "words_and_pairs"
    )
    return publish_table(vocabulary.terms, target)


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unigram vocabulary and return one TF-IDF weight per labelled document and term."""
    labelled_df = repartition_if_small(
        filter_labelled(read_features(spark, data_dir)), "feature_id"
    )
    documents = stored_documents(labelled_df, "feature_id")
    return compute_tfidf_weights_map_side(
        documents, _fit_training_vocabulary(spark, data_dir, WORDS)
    )


def vectorize_requests(
    spark: SparkSession, data_dir: str, *, model_name: str = CANDIDATE
) -> DataFrame:
    """Compute TF-IDF weights for accepted requests using a stored vocabulary, without refitting."""
    vocabulary = ModelRegistry(spark, data_dir).vocabulary(model_name)
    requests_df = get_accepted_requests(read_table(spark, data_dir, "score_requests"))
    weights_df = compute_tfidf_weights(requests_df, "request_id", vocabulary)
    return weights_df.select("request_id", "term", "occurrences", "weight")


def vocabulary_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which terms a refit on the labelled raw reviews would add, drop and keep."""
    reviews = read_table(spark, data_dir, "raw_reviews").where(
        binary_label().isNotNull()
    )
    term_stats_df = materialize(
        compute_term_statistics(
            review_documents(repartition_if_small(reviews, "row_no"))
        )
    )
    deployed_vocabulary = ModelRegistry(spark, data_dir).vocabulary(DEPLOYED)
    merged_terms_df = merge_aggregates(
        [
            select_top_terms(term_stats_df, WORDS).withColumn("in_new", lit(True)),
            term_stats_df.join(deployed_vocabulary.lookup(), "term", "left_semi"),
            deployed_vocabulary.terms.select("term", col("coef").alias("old_coef")),
        ],
        ["term"],
    )
    change_type = (
        when(isnull("old_coef"), "added")
        .when(isnull("in_new"), "dropped")
        .otherwise("kept")
    )
    count_cols = [
        zero_if_null(name).alias(name) for name in ("occurrences", "doc_count")
    ]
    return merged_terms_df.select(
        "term", change_type.alias("movement"), *count_cols, "old_coef"
    )


def vocabulary_cap_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-vocabulary (OOV) rates in logged text at 5,000, 20,000 and all eligible terms."""
    train_df = stored_documents(
        repartition_if_small(
            filter_labelled(read_features(spark, data_dir)), "feature_id"
        )
    )
    eligible_terms_df = materialize(
        compute_term_statistics(train_df).where(col("doc_count") >= WORDS.min_df)
    )
    log_df = repartition_if_small(
        read_table(spark, data_dir, "prediction_log"), "log_id"
    )
    word_counts_df = _count_known_words_by_cap(
        explode_words(stored_documents(log_df, "log_id")), eligible_terms_df
    )

    def build_coverage_aggs(in_vocab_count: Column, vocab_size: int) -> list[Column]:
        oov_count = col("n_words") - in_vocab_count
        oov_rate = ratio_or_zero(oov_count, "n_words")
        return [
            lit(vocab_size).cast("bigint").alias("vocab_size"),
            zero_if_null(F.sum(oov_count)).alias("unknown_words"),
            avg(oov_rate).alias("mean_oov"),
            count_if(oov_rate > HIGH_OOV_RATE).alias("rows_over_limit"),
        ]

    uncapped_size = eligible_terms_df.count()
    aggs_by_cap = {
        str(cap): build_coverage_aggs(col(f"within_{cap}"), min(cap, uncapped_size))
        for cap in COMPARED_CAPS
    }
    in_vocab_uncapped = col(f"within_{max(COMPARED_CAPS)}") + zero_if_null(
        "beyond_caps"
    )
    return aggregate_by_name(
        word_counts_df,
        "cap_name",
        {**aggs_by_cap, "none": build_coverage_aggs(in_vocab_uncapped, uncapped_size)},
    )


def _fit_training_vocabulary(
    spark: SparkSession, data_dir: str, settings: TermSettings
) -> Vocabulary:
    labelled_df = filter_labelled(read_features(spark, data_dir))
    documents = stored_documents(repartition_if_small(labelled_df, "feature_id"))
    return fit_vocabulary(documents, labelled_df.count(), settings)


def _count_known_words_by_cap(
    words: DataFrame, eligible_terms_df: DataFrame
) -> DataFrame:
    """Count each log row's total words, words within each cap, and eligible words beyond all caps.

    The uncapped vocabulary grows with the data and cannot be broadcast. Its most frequent terms can
    be, and they match nearly every word. Only unmatched words are shuffle-joined with the long tail,
    where adaptive query execution handles any skew from a new word that has become frequent.
    """
    max_cap_settings = TermSettings(ngram_max=1, max_features=max(COMPARED_CAPS))
    rank = row_number().over(Window.orderBy(desc("occurrences"), "term"))
    capped_vocabulary = Vocabulary.of(
        materialize(
            select_top_terms(eligible_terms_df, max_cap_settings).withColumn(
                "rank", rank
            )
        )
    )

    within_cap_counts = [
        count_if(col("rank") <= cap).alias(f"within_{cap}") for cap in COMPARED_CAPS
    ]
    ranked_words_df = words.join(capped_vocabulary.lookup("rank"), "term", "left")
    unmatched_df = filter_oov_terms(words.where(is_token("term")), capped_vocabulary)
    long_tail_df = unmatched_df.join(
        eligible_terms_df.select("term"), "term", "left_semi"
    )
    return merge_aggregates(
        [
            ranked_words_df.groupBy("log_id").agg(
                count("term").alias("n_words"), *within_cap_counts
            ),
            long_tail_df.groupBy("log_id").agg(count("*").alias("beyond_caps")),
        ],
        ["log_id"],
    )
