"""Standalone training steps and single-model jobs that use the feature store's labelled rows.

A binary classifier cannot be fitted if a class is missing; its job then returns an empty DataFrame.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sentimill.execution import run_in_parallel, repartition_if_small
from sentimill.functions.labels import POSITIVE, is_sentiment_name
from sentimill.functions.scores import predicted_sentiment, predicts_positive
from sentimill.operators.documents import (
    filter_labelled,
    review_documents,
    stored_documents,
)
from sentimill.operators.groups import aggregate_by_name, union_all
from sentimill.operators.logistic import (
    MAX_ITERATIONS,
    balanced_class_weight,
    fit_logistic,
    value_for_class,
)
from sentimill.operators.metrics import (
    confusion_counts,
    confusion_ratios,
    actual_class_counts,
    join_audit_labels,
)
from sentimill.operators.naive_bayes import (
    build_naive_bayes_model,
    fit_naive_bayes_parameters,
)
from sentimill.operators.scoring import SentimentModel, score, score_with_models
from sentimill.operators.stratify import (
    SEED,
    ClassSizes,
    count_rows_by_class,
    compute_split_sizes,
    with_split,
)
from sentimill.operators.sweep import Logistic, NaiveBayes
from sentimill.operators.tfidf import feature_vectors
from sentimill.operators.vocabulary import (
    WORDS,
    WORDS_AND_PAIRS,
    Vocabulary,
    fit_vocabulary,
)
from sentimill.sources.literal_rows import create_empty_dataframe, create_dataframe
from sentimill.sources.location import Location
from sentimill.sources.model_registry import CANDIDATE, DEPLOYED, ModelRegistry
from sentimill.sources.tables import read_features, read_table
from sentimill.sources.versioned_table import VersionedTable
from sentimill.sources.workspace import resolve_output_folder

INTERCEPT_TERM = "(intercept)"

_NAIVE_BAYES = NaiveBayes(WORDS_AND_PAIRS)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Create a reproducible 80/20 train/test split of the labelled features, stratified by class.

    Both sets are published together to ``split`` as the "train" and "test" partitions, along with a
    ``_split.json`` file that records the seed and split sizes.
    """
    labelled_df = filter_labelled(read_features(spark, data_dir))
    class_sizes = count_rows_by_class(labelled_df)
    split_df = with_split(labelled_df, "feature_id", class_sizes, seed)

    def write_split(path: str) -> None:
        split_df.write.partitionBy("split_name").parquet(path)
        (Location(spark, path) / "_split.json").write_json(
            {"seed": seed, **compute_split_sizes(class_sizes)}
        )

    table = VersionedTable(
        resolve_output_folder(spark, output_dir) / "split", split_df.schema
    )
    return table.read(table.publish_files(write_split)).select(
        "feature_id", "sentiment", "split_name"
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled row so that both classes have the same total weight."""
    labelled_df = filter_labelled(read_features(spark, data_dir))
    class_sizes = count_rows_by_class(labelled_df)
    return labelled_df.select(
        "feature_id",
        "sentiment",
        value_for_class(class_sizes).cast("bigint").alias("class_size"),
        balanced_class_weight(class_sizes).alias("weight"),
    )


def train_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    c: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit class-balanced logistic regression on unigrams and return its coefficients and intercept.

    The model is saved as "logistic_regression". Its lineage records whether the fit converged.
    """
    documents, class_sizes = _read_training_documents(spark, data_dir)
    if len(class_sizes) < 2:
        return create_empty_dataframe(spark, "term string, idf double, coef double")
    experiment = Logistic(WORDS, c)
    model = _fit_logistic(documents, class_sizes, experiment, max_iterations)
    _save_model(
        spark, output_dir, "logistic_regression", model.described(**experiment.params())
    )
    return _get_coefficients(model).select("term", "idf", "coef")


def train_candidate(features: DataFrame, source: str, out: Location) -> DataFrame:
    """Fit the class-balanced unigram model on features from ``source`` and save it as the candidate.

    Returns the coefficients and intercept, with each term's document frequency in the training set.
    """
    labelled_df = filter_labelled(features)
    class_sizes = count_rows_by_class(labelled_df)
    if len(class_sizes) < 2:
        schema = (
            "term string, n_train bigint, doc_count bigint, idf double, coef double"
        )
        return create_empty_dataframe(out.spark, schema)

    documents = stored_documents(
        repartition_if_small(labelled_df, "feature_id"), "sentiment"
    )
    n_train = sum(class_sizes.values())
    vocabulary = fit_vocabulary(documents, n_train, WORDS)
    with feature_vectors(documents, [vocabulary]) as (vectors,):
        model = fit_logistic(vectors, class_sizes).model()
    candidate = model.described(
        **Logistic(WORDS).params(), trained_on=source, n_train=n_train
    )
    _save_model(out.spark, out.uri, CANDIDATE, candidate)

    coefficients_df = _get_coefficients(model).join(
        vocabulary.terms["term", "doc_count"], "term", "left"
    )
    n_train_col = lit(n_train).cast("bigint").alias("n_train")
    return coefficients_df.select("term", n_train_col, "doc_count", "idf", "coef")


def train_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit naive Bayes on unigrams and bigrams, and return its parameters per class and term.

    If both classes are present, the model is saved as "naive_bayes".
    """
    documents, class_sizes = _read_training_documents(spark, data_dir)
    parameters_df, vocabulary = _fit_naive_bayes(documents, class_sizes)
    if len(class_sizes) == 2:
        model = build_naive_bayes_model(parameters_df, vocabulary, class_sizes)
        _save_model(
            spark, output_dir, "naive_bayes", model.described(**_NAIVE_BAYES.params())
        )
    return parameters_df.select(
        "sentiment", "term", "weight_sum", "log_prob", "log_prior"
    )


def naive_bayes_golden_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on unigrams and bigrams, and score the hand-labelled golden set."""
    documents, class_sizes = _read_training_documents(spark, data_dir)
    if len(class_sizes) < 2:
        return create_empty_dataframe(
            spark, "case_id bigint, positive_probability double"
        )
    model = build_naive_bayes_model(
        *_fit_naive_bayes(documents, class_sizes), class_sizes
    )
    golden_df = review_documents(_read_golden_reviews(spark, data_dir), "case_id")
    return score(golden_df, model).select("case_id", "positive_probability")


def bigram_logistic_golden_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on unigrams and bigrams, and score the hand-labelled golden set."""
    documents, class_sizes = _read_training_documents(spark, data_dir)
    if len(class_sizes) < 2:
        return create_empty_dataframe(
            spark, "case_id bigint, positive_probability double, sentiment string"
        )
    model = _fit_logistic(documents, class_sizes, Logistic(WORDS_AND_PAIRS))
    scored_df = score(
        review_documents(_read_golden_reviews(spark, data_dir), "case_id"), model
    )
    sentiment = predicted_sentiment().alias("sentiment")
    return scored_df.select("case_id", "positive_probability", sentiment)


def class_weight_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare golden set metrics for the minority positive class with and without class weights."""
    documents, class_sizes = _read_training_documents(spark, data_dir)
    if len(class_sizes) < 2:
        return create_empty_dataframe(
            spark,
            """weighting string, n_positive bigint, n_negative bigint, true_positives bigint,
            false_positives bigint, recall_score double, precision_score double""",
        )
    vocabulary = fit_vocabulary(documents, sum(class_sizes.values()), WORDS)
    with feature_vectors(documents, [vocabulary]) as (vectors,):
        fit = partial(fit_logistic, vectors, class_sizes)
        balanced_fit, unweighted_fit = run_in_parallel(
            spark, [fit, partial(fit, balanced=False)]
        )
    models = {"balanced": balanced_fit.model(), "none": unweighted_fit.model()}

    golden_df = _read_golden_reviews(spark, data_dir).where(
        is_sentiment_name("expected_sentiment")
    )
    is_positive = (col("expected_sentiment") == POSITIVE).alias("is_positive")
    scored_df = score_with_models(
        review_documents(golden_df, "case_id", is_positive), models
    )
    aggs_by_model = {
        name: actual_class_counts()
        + confusion_counts(predicts_positive(f"{name}.positive_probability"))
        for name in models
    }
    return (
        aggregate_by_name(scored_df, "weighting", aggs_by_model)
        .withColumns(confusion_ratios())
        .select(
            "weighting",
            "n_positive",
            "n_negative",
            col("tp").alias("true_positives"),
            col("fp").alias("false_positives"),
            "recall_score",
            "precision_score",
        )
    )


def refit_deployed_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the deployed model's coefficients on audited traffic, reusing its vocabulary and IDF.

    The result is saved as the candidate; the deployed model is not modified. Returns the old and
    new coefficients for each term.
    """
    audited_df = join_audit_labels(
        read_table(spark, data_dir, "prediction_log"),
        read_table(spark, data_dir, "audit_labels"),
    ).withColumn("sentiment", col("is_positive").cast("int"))
    deployed_model = ModelRegistry(spark, data_dir).load(DEPLOYED)
    class_sizes = count_rows_by_class(audited_df)
    if len(class_sizes) < 2:
        return create_empty_dataframe(
            spark, "term string, old_coef double, new_coef double"
        )

    documents = stored_documents(audited_df, "sentiment")
    with feature_vectors(documents, [deployed_model.vocabulary]) as (vectors,):
        refitted_model = fit_logistic(vectors, class_sizes).model()

    candidate = refitted_model.described(
        run_name="refit_on_audited_traffic",
        model_type="logistic_regression",
        ngram_max=deployed_model.vocabulary.ngram_max,
        refitted_from=deployed_model.version,
        trained_on="prediction_log with audit_labels",
    )
    _save_model(spark, output_dir, CANDIDATE, candidate)
    old_coefs_df = _get_coefficients(deployed_model).select(
        "term", col("coef").alias("old_coef")
    )
    new_coefs_df = _get_coefficients(refitted_model).select(
        "term", col("coef").alias("new_coef")
    )
    return old_coefs_df.join(new_coefs_df, "term")


def _read_training_documents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ClassSizes]:
    labelled_df = filter_labelled(read_features(spark, data_dir))
    documents = stored_documents(
        repartition_if_small(labelled_df, "feature_id"), "sentiment"
    )
    return documents, count_rows_by_class(labelled_df)


def _read_golden_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "golden_reviews"), "case_id"
    )


def _fit_logistic(
    documents: DataFrame,
    class_sizes: ClassSizes,
    experiment: Logistic,
    max_iterations: int = MAX_ITERATIONS,
) -> SentimentModel:
    vocabulary = fit_vocabulary(documents, sum(class_sizes.values()), experiment.terms)
    with feature_vectors(documents, [vocabulary]) as (vectors,):
        fit_result = fit_logistic(
            vectors, class_sizes, experiment.c, max_iterations=max_iterations
        )
    return fit_result.model()


def _fit_naive_bayes(
    documents: DataFrame, class_sizes: ClassSizes
) -> tuple[DataFrame, Vocabulary]:
    vocabulary = fit_vocabulary(
        documents, sum(class_sizes.values()), _NAIVE_BAYES.terms
    )
    with feature_vectors(documents, [vocabulary]) as (vectors,):
        return (
            fit_naive_bayes_parameters(vectors, class_sizes, _NAIVE_BAYES.alpha),
            vocabulary,
        )


def _save_model(
    spark: SparkSession, output_dir: str | None, name: str, model: SentimentModel
) -> None:
    model_with_lineage = model.described(
        run_id=uuid.uuid4().hex, vocab_size=model.vocabulary.size
    )
    ModelRegistry(spark, resolve_output_folder(spark, output_dir)).save(
        {name: model_with_lineage}
    )


def _get_coefficients(model: SentimentModel) -> DataFrame:
    terms_df = model.vocabulary.terms
    intercept_row = {"term": INTERCEPT_TERM, "coef": model.intercept}
    return union_all(
        [
            terms_df,
            create_dataframe(
                terms_df.sparkSession, [intercept_row], "term string, coef double"
            ),
        ]
    )
