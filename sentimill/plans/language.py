"""Term frequency and out-of-vocabulary (OOV) analysis of production traffic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    posexplode_outer,
    when,
)

from sentimill.execution import repartition_if_small
from sentimill.functions.dates import utc_date
from sentimill.functions.text import is_token, ngram_size
from sentimill.operators.documents import stored_documents
from sentimill.operators.groups import top_per_group
from sentimill.operators.sketches import (
    HLL_PRECISION,
    estimate_frequent_items,
    merge_salt,
)
from sentimill.operators.terms import term_counts, term_aggregates, with_terms
from sentimill.operators.vocabulary import filter_oov_terms
from sentimill.sources.model_registry import DEPLOYED, ModelRegistry
from sentimill.sources.tables import read_table


def top_unseen_words(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """Return the most frequent OOV words per traffic batch, such as new slang or product names.

    Single letters are excluded because retraining would never add them to the vocabulary.
    """
    vocabulary = ModelRegistry(spark, data_dir).vocabulary(DEPLOYED)
    term_counts_df = term_counts(
        _read_logged_documents(spark, data_dir, "traffic_batch", "logged_at")
    )
    oov_counts_df = (
        filter_oov_terms(term_counts_df.where(is_token("term")), vocabulary)
        .groupBy("traffic_batch", col("term").alias("word"))
        .agg(*term_aggregates(), F.min("logged_at").alias("first_seen"))
    )
    order_by = [desc("occurrences"), "word"]
    return top_per_group(
        oov_counts_df, ["traffic_batch"], order_by, limit, "word_rank"
    ).select(
        "traffic_batch",
        "word",
        "word_rank",
        "occurrences",
        col("doc_count").alias("n_predictions"),
        "first_seen",
    )


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of all words, OOV words and cumulative OOV words per UTC day."""
    vocabulary = ModelRegistry(spark, data_dir).vocabulary(DEPLOYED)
    documents_df = _read_logged_documents(
        spark, data_dir, utc_date("logged_at").alias("log_day")
    )
    words_df = documents_df.select(
        "log_day", posexplode_outer("words").alias("at", "term")
    )
    oov_term = when(isnull("idf"), col("term"))
    daily_sketches_df = (
        words_df.join(vocabulary.lookup("idf"), "term", "left")
        .withColumn("lane", merge_salt())
        .groupBy("log_day", "lane")
        .agg(
            count_if(isnull("at") | (col("at") == 0)).alias("n_rows"),
            hll_sketch_agg("term", HLL_PRECISION).alias("all_words"),
            hll_sketch_agg(oov_term, HLL_PRECISION).alias("unseen"),
        )
        .groupBy("log_day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[hll_union_agg(name).alias(name) for name in ("all_words", "unseen")],
        )
    )
    # The unpartitioned window covers only one sketch per calendar day.
    cumulative_sketch = hll_union_agg("unseen").over(Window.orderBy("log_day"))
    return daily_sketches_df.select(
        "log_day",
        "n_rows",
        hll_sketch_estimate("all_words").alias("distinct_words"),
        hll_sketch_estimate("unseen").alias("distinct_unseen"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_unseen"),
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0005
) -> DataFrame:
    """Find unigrams and bigrams with at least ``min_share`` of occurrences for their n-gram size.

    Terms below half that share are never returned; terms between the two thresholds may be.
    """
    documents_df = with_terms(_read_logged_documents(spark, data_dir), ngram_max=2)
    terms_df = documents_df.select(explode_outer("terms").alias("term")).where(
        is_token("term")
    )
    frequent_terms_df = estimate_frequent_items(
        terms_df.withColumn("ngram", ngram_size()), "term", ["ngram"], min_share
    )
    return frequent_terms_df.select(
        "term", "ngram", "estimated_count", col("n_rows").alias("total_occurrences")
    )


def _read_logged_documents(
    spark: SparkSession, data_dir: str, *keep: Column | str
) -> DataFrame:
    return stored_documents(
        repartition_if_small(read_table(spark, data_dir, "prediction_log"), "log_id"),
        *keep,
    )
