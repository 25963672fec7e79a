"""Extract and count document terms: unigrams and, optionally, bigrams.

Per-document computations run within the document's row. Only per-term or per-document aggregates
are shuffled, never one row per word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode_outer,
    get,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    when,
)

from sentimill.functions.text import is_token

# Both patterns expect a space before every word. The lookahead allows bigrams to overlap.
_SINGLE_LETTER_PATTERN = r" [^ ](?![^ ])"
_BIGRAM_PATTERN = r" (?=([^ ]++ [^ ]++))"


def explode_words(documents: DataFrame) -> DataFrame:
    """Explode ``words`` into ``term``. An empty document yields one row with a null term."""
    return documents.withColumn("term", explode_outer("words")).drop("words")


def with_terms(documents: DataFrame, ngram_max: int) -> DataFrame:
    """Replace ``words`` with ``terms``: the unigrams, followed by bigrams if ``ngram_max`` is 2.

    Single letters are excluded from bigrams ("not a gift" yields "not gift"). They are kept as
    unigrams because they count as out-of-vocabulary words; use ``is_token`` to filter them out.
    """
    if ngram_max == 1:
        return documents.withColumnRenamed("words", "terms")
    if ngram_max != 2:
        raise ValueError(f"ngram_max must be 1 or 2, not {ngram_max}")
    # Use regexes because higher-order array functions would disable codegen for this step.
    padded_text = concat_ws(" ", lit(""), "words")
    token_text = regexp_replace(padded_text, _SINGLE_LETTER_PATTERN, "")
    bigrams = regexp_extract_all(token_text, lit(_BIGRAM_PATTERN), 1)
    return documents.withColumn("terms", concat("words", bigrams)).drop("words")


def term_counts(documents: DataFrame, ngram_max: int = 1) -> DataFrame:
    """Return one row per document and distinct ``term``, with its count in ``occurrences``.

    Other document columns are preserved. An empty document yields one row with a null term and
    a null count.
    """
    sorted_terms_df = with_terms(documents, ngram_max).withColumn(
        "terms", sort_array("terms")
    )
    passthrough_columns = [name for name in sorted_terms_df.columns if name != "terms"]
    # Run-length encode the sorted terms: keep the last term of each run, with the run length.
    # Whole-stage codegen fuses these steps, so the sorted array is not copied for each term.
    return (
        sorted_terms_df.select("*", posexplode_outer("terms").alias("at", "term"))
        .where(_term_differs_at_offset(+1))
        .select(
            *passthrough_columns,
            "term",
            when(isnotnull("term"), _run_length()).alias("occurrences"),
        )
    )


def term_aggregates() -> list[Column]:
    """Return the total ``occurrences`` and ``doc_count`` aggregates for ``term_counts`` rows."""
    return [F.sum("occurrences").alias("occurrences"), count("*").alias("doc_count")]


def compute_term_statistics(
    documents: DataFrame, ngram_max: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``term_aggregates`` per group and term, excluding single letters."""
    counts = term_counts(documents.select(*by, "words"), ngram_max)
    return counts.where(is_token("term")).groupBy(*by, "term").agg(*term_aggregates())


def _term_differs_at_offset(offset: int) -> Column:
    return coalesce(get("terms", col("at") + offset) != col("term"), lit(True))


def _run_length() -> Column:
    """Return the length of the run of equal terms that ends at position ``at``.

    The search for the start of the run uses a lookback window that grows with the run length. This
    avoids scanning a long document from the beginning for every repeated word.
    """
    prefix_length = col("at") + 1
    max_lookback = when(_term_differs_at_offset(-16), 16).when(
        _term_differs_at_offset(-1024), 1024
    )
    lookback = least(max_lookback, prefix_length)
    run_start = array_position(
        F.slice("terms", prefix_length - lookback + 1, lookback), col("term")
    )
    run_length = (lookback - run_start + 1).cast("int")
    return (
        when(_term_differs_at_offset(-1), 1)
        .when(_term_differs_at_offset(-2), 2)
        .otherwise(run_length)
    )
