"""TF-IDF with sublinear term frequency: (1 + ln(count)) * idf, L2-normalized per document."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.feature import (
    CountVectorizer,
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    VectorSlicer,
)
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    from_json,
    inline,
    lit,
    log,
    sqrt,
    transform,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from sentimill.execution import run_in_parallel, with_columns_evaluated_once
from sentimill.operators.groups import union_all
from sentimill.operators.terms import term_counts, with_terms
from sentimill.operators.vocabulary import Vocabulary
from sentimill.sources.literal_rows import create_dataframe
from sentimill.sources.location import Location
from sentimill.sources.workspace import scratch_folder

# Never matches a real term. Pads an empty vocabulary, as MLlib requires at least one dimension.
_PLACEHOLDER_TERM = ""


@dataclass(frozen=True)
class FeatureVectors:
    """Documents with their TF-IDF weights in the MLlib vector column ``features``.

    ``terms`` and ``idf`` are ordered by vector index, with one entry per vocabulary term.
    """

    rows: DataFrame
    vocabulary: Vocabulary
    terms: Sequence[str]
    idf: Sequence[float]

    def where(self, condition: Column) -> "FeatureVectors":
        """Return a copy containing only the documents that match ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def entries(self, *passthrough_columns: str) -> DataFrame:
        """Explode each vector into ``position`` and ``weight`` rows, keeping the given columns."""
        unwrapped_df = self.rows.select(
            *passthrough_columns, unwrap_udt("features").alias("vector")
        )
        entries = arrays_zip("vector.indices", "vector.values")
        return unwrapped_df.select(
            *passthrough_columns, inline(entries).alias("position", "weight")
        )

    def term_table(
        self, column_name: str, data_type: str, values: Sequence[float]
    ) -> DataFrame:
        """Build a table of ``term``, ``idf`` and a column of ``values`` matched by vector index."""
        entries = zip(self.terms, self.idf, values)
        records = (
            {"term": term, "idf": idf, column_name: value}
            for term, idf, value in entries
            if term
        )
        return create_dataframe(
            self.rows.sparkSession,
            records,
            f"term string, idf double, {column_name} {data_type}",
        )


def sublinear(count: Column) -> Column:
    """Return 1 + ln(count), skipping the logarithm in the common case where count is 1."""
    return when(count == 1, 1.0).otherwise(1 + log(count))


def unnormalized_weight(idf_column: str) -> Column:
    """Return the TF-IDF weight of a ``term_counts`` row before L2 normalization."""
    return sublinear(col("occurrences")) * col(idf_column)


def compute_tfidf_weights(
    documents: DataFrame, unique_key: str, vocabulary: Vocabulary, *columns: str
) -> DataFrame:
    """Return the ``weight`` and vocabulary ``columns`` for each document and in-vocabulary term.

    Supports stored vocabularies of any size. Partition the documents by ``unique_key`` while they
    are still plain text to avoid shuffling one row per term here.
    """
    counts = term_counts(documents, vocabulary.ngram_max)
    matched_df = counts.join(vocabulary.lookup("idf", *columns), "term")
    weighted_df = matched_df.withColumn("weight", unnormalized_weight("idf")).drop(
        "idf"
    )
    squared_norm = F.sum(col("weight") * col("weight")).over(
        Window.partitionBy(unique_key)
    )
    return weighted_df.withColumn("weight", col("weight") / sqrt(squared_norm))


def compute_tfidf_weights_map_side(
    documents: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Like ``compute_tfidf_weights``, but normalize within each row to avoid a shuffle.

    Requires a bounded vocabulary, since it is collected to the driver and sent to the tasks.
    """
    vectorizer, idf_by_term = run_in_parallel(
        documents.sparkSession,
        [
            partial(_build_count_vectorizer, [vocabulary]),
            partial(_collect_idf, vocabulary),
        ],
    )
    terms = vectorizer.vocabulary
    term_records = [{"term": term, "idf": idf_by_term.get(term)} for term in terms]
    term_lookup = from_json(
        lit(json.dumps(term_records)), "array<struct<term string, idf double>>"
    )

    terms_df = with_terms(documents, vocabulary.ngram_max)
    passthrough_columns = terms_df.drop("terms").columns
    counts_df = with_columns_evaluated_once(
        vectorizer.transform(terms_df), vector=unwrap_udt("counts")
    )
    weights = zip_with(
        "vector.indices",
        "vector.values",
        lambda index, count: sublinear(count) * term_lookup[index]["idf"],
    )
    weighted_df = with_columns_evaluated_once(counts_df, weights=weights)
    squared_norm = aggregate(
        "weights", lit(0.0), lambda acc, weight: acc + weight * weight
    )
    entries = inline(arrays_zip("vector.indices", "weights")).alias(
        "position", "weight"
    )
    exploded_df = with_columns_evaluated_once(
        weighted_df, length=sqrt(squared_norm)
    ).select(*passthrough_columns, "length", entries)
    return exploded_df.select(
        *passthrough_columns,
        term_lookup[col("position")]["term"].alias("term"),
        (col("weight") / col("length")).alias("weight"),
    )


@contextmanager
def feature_vectors(
    documents: DataFrame, vocabularies: Sequence[Vocabulary]
) -> Iterator[list[FeatureVectors]]:
    """Yield the documents' TF-IDF training vectors for each vocabulary, without a shuffle.

    Terms are counted once over the union of the vocabularies. The counts are persisted in the
    shared folder until the context exits, so a fit that loses an executor only has to reread them.
    Like MLlib model coefficients, the vocabularies are collected and sent to the tasks.
    """
    spark = documents.sparkSession
    idf_tasks = [partial(_collect_idf, vocabulary) for vocabulary in vocabularies]
    vectorizer, *idf_maps = run_in_parallel(
        spark, [partial(_build_count_vectorizer, vocabularies), *idf_tasks]
    )
    terms = vectorizer.vocabulary

    terms_df = with_terms(
        documents, max(vocabulary.ngram_max for vocabulary in vocabularies)
    )
    with scratch_folder(spark) as folder:
        term_frequencies = _materialize_sublinear_tf(
            vectorizer.transform(terms_df).drop("terms"), folder
        )
        yield [
            _build_tfidf_vectors(term_frequencies, terms, *vocabulary_and_idf)
            for vocabulary_and_idf in zip(vocabularies, idf_maps)
        ]


def _collect_idf(vocabulary: Vocabulary) -> dict[str, float]:
    columns = vocabulary.terms.select("term", "idf").toArrow().to_pydict()
    return dict(zip(columns["term"], columns["idf"]))


def _build_count_vectorizer(vocabularies: Sequence[Vocabulary]) -> CountVectorizerModel:
    """Build a vectorizer that maps ``terms`` to ``counts`` over the union of the vocabularies."""
    spark = vocabularies[0].terms.sparkSession
    term_tables = [vocabulary.terms.select("term") for vocabulary in vocabularies]
    if not all(vocabulary.size for vocabulary in vocabularies):
        term_tables.append(
            create_dataframe(spark, [{"term": _PLACEHOLDER_TERM}], "term string")
        )
    all_terms_df = union_all(term_tables)
    max_vocab_size = 1 + sum(vocabulary.size for vocabulary in vocabularies)
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="counts", vocabSize=max_vocab_size
    )
    return vectorizer.fit(all_terms_df.select(array("term").alias("terms")).coalesce(1))


def _materialize_sublinear_tf(counts_df: DataFrame, folder: Location) -> DataFrame:
    """Apply ``sublinear`` to ``counts``, write the result to Parquet and read it back.

    MLlib cannot map a function over a vector, but Spark SQL can transform its underlying struct.
    Parquet stores vectors as that same struct, so the result can be read back as a vector.
    """
    sublinear_tf = col("counts").withField(
        "values", transform("counts.values", sublinear)
    )
    unwrapped_df = counts_df.withColumn("counts", unwrap_udt("counts"))
    unwrapped_df.withColumn("counts", sublinear_tf).write.parquet(folder.uri)
    passthrough_fields = counts_df.drop("counts").schema.fields
    return folder.read_parquet(
        StructType([*passthrough_fields, StructField("counts", VectorUDT())])
    )


def _build_tfidf_vectors(
    term_frequencies: DataFrame,
    terms: Sequence[str],
    vocabulary: Vocabulary,
    idf_by_term: dict[str, float],
) -> FeatureVectors:
    """Slice the shared term frequencies to one vocabulary, apply IDF weights and L2-normalize."""
    idf_by_term = idf_by_term or {_PLACEHOLDER_TERM: 1.0}
    indices = [index for index, term in enumerate(terms) if term in idf_by_term]
    if len(indices) < len(terms):
        slicer = VectorSlicer(inputCol="counts", outputCol="own", indices=indices)
        sliced_df = slicer.transform(term_frequencies)
    else:
        sliced_df = term_frequencies.withColumnRenamed("counts", "own")

    selected_terms = [terms[index] for index in indices]
    idf = [idf_by_term[term] for term in selected_terms]
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(idf), inputCol="own", outputCol="raw"
    )
    normalized_df = Normalizer(inputCol="raw", outputCol="features").transform(
        scaler.transform(sliced_df)
    )
    return FeatureVectors(
        normalized_df.drop("counts", "own", "raw"), vocabulary, selected_terms, idf
    )
