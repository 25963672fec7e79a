"""Multi-label toxicity classification with a chain of linear classifiers.

Each category has a logistic model over the text's terms and the predicted probabilities of the
preceding categories (Read et al., 2011). Training uses out-of-fold probabilities, so later models
learn how reliable the earlier ones are on unseen text.

Terms are lowercased words and their prefixes, which act as stems that match inflected forms. A
term that occurs c times has the value 1 + ln c, divided by the square root of the word count.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from sentimill.execution import materialize
from sentimill.llm.expressions import empty_if_null
from sentimill.llm.sparse_logistic import (
    SparseLogistic,
    SparseRows,
    eligible_feature_mask,
)
from sentimill.llm.words import LOWER_ALPHANUMERIC, Words, run_bounds
from sentimill.llm.workers import Columns, map_partitions, map_slices, make_text_udf

MAX_EXAMPLES = 20_000

# Keywords that assign a toxic text to a category when only an overall label is available.
CATEGORY_CUES = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

_STEM_LENGTHS = (4, 5, 6, 7)
_WORD_END = " "
_CANDIDATES_PER_CATEGORY = 1_000
_FOLDS = 3
# Smoothing added to the word count so that a single word cannot dominate a short text.
_LENGTH_PRIOR = 40


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order, sharing the vocabulary ``terms``."""

    terms: pa.Array
    models: Mapping[str, SparseLogistic]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the probability of each category for each text."""
        features = _extract_features(texts, self.terms)
        prev_probs = np.zeros((len(texts), 0))
        for model in self.models.values():
            prev_probs = np.column_stack(
                [prev_probs, model.predict(features, prev_probs)]
            )
        return pa.StructArray.from_arrays(list(prev_probs.T), list(self.models))


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the distinct ``text`` and 0/1 ``categories`` of up to ``max_examples`` labelled ids.

    Ids are sampled by hash. Duplicate ids or texts take the maximum label. Rows with a null id are
    dropped, and null text is treated as an empty string.
    """
    max_labels = [F.max(name).alias(name) for name in categories]
    by_id = labels.where(isnotnull("doc_id")).groupBy("doc_id").agg(*max_labels)
    # Pre-filter by hash so that each partition does not send max_examples rows to the final limit.
    bucket = pmod(xxhash64("doc_id"), lit(max(by_id.count(), 1)))
    sampled = (
        by_id.where(bucket < 2 * max_examples)
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return materialize(
        examples.groupBy(empty_if_null("text").alias("text")).agg(*max_labels)
    )


def add_cue_labels(
    examples: DataFrame,
    overall_col: str,
    cues: Mapping[str, Sequence[str]] = CATEGORY_CUES,
) -> DataFrame:
    """Add a label per category: 1 if ``overall_col`` is 1 and the text contains a cue word."""

    def build_label(words: Sequence[str]) -> Column:
        has_cue = col("text").rlike(rf"(?i)\b(\Q{r'\E|\Q'.join(words)}\E)\b")
        return ((col(overall_col) == 1) & has_cue).cast("int")

    return examples.withColumns(
        {category: build_label(words) for category, words in cues.items()}
    )


def fit_chain(
    examples: DataFrame, categories: Sequence[str], max_examples: int = MAX_EXAMPLES
) -> ClassifierChain:
    """Fit a classifier chain in ``categories`` order on up to ``max_examples`` labelled texts.

    Feature selection runs in Spark, and only the selected features are collected for fitting.
    A null label excludes the row from that category's model. A category with no positive rows is
    never predicted, so empty input produces a chain that flags nothing.
    """
    labels = array(*[coalesce(col(name).cast("int"), lit(-1)) for name in categories])
    examples = examples.select("text", labels.alias("labels"))
    candidates = _candidate_terms(examples, len(categories))
    terms, features, labels = _collect_features(
        examples, candidates, len(categories), max_examples
    )

    folds = _assign_folds(len(labels))
    models = {}
    prev_probs = np.zeros((len(labels), 0))
    for category, target in zip(categories, labels.T):
        fit = partial(SparseLogistic.fit, features, prev_probs, target > 0)
        models[category] = fit(target >= 0)
        oof_probs = np.zeros(len(target))
        for fold in range(_FOLDS) if len(models) < len(categories) else ():
            is_val = folds == fold
            oof_probs[is_val] = fit((target >= 0) & ~is_val).predict(
                features, prev_probs
            )[is_val]
        prev_probs = np.column_stack([prev_probs, oof_probs])

    active_indices = np.flatnonzero(
        sum(model.sparse_weights for model in models.values())
    )
    pruned_models = {
        category: replace(model, sparse_weights=model.sparse_weights[active_indices])
        for category, model in models.items()
    }
    return ClassifierChain(terms.take(active_indices), pruned_models)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``toxicity`` struct of per-category probabilities, without a shuffle.

    Null and empty texts have no terms and get the models' base rates. Long texts are not truncated,
    and duplicate rows are each scored. Empty input gives empty output. Other columns are preserved
    regardless of name, except that an existing ``toxicity`` column is overwritten.
    """
    return docs.withColumn("toxicity", _predict_probabilities(docs, chain))


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score below ``threshold`` for the chain's last category."""
    return docs.where(
        _predict_probabilities(docs, chain)[list(chain.models)[-1]] < threshold
    )


def _predict_probabilities(docs: DataFrame, chain: ClassifierChain) -> Column:
    fields = ", ".join(f"`{category}`: double" for category in chain.models)
    return make_text_udf(docs.sparkSession, chain.predict, f"struct<{fields}>")("text")


class _Terms:
    """Term extraction over dictionary-encoded words. ``entries`` holds the dictionary indices."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts, LOWER_ALPHANUMERIC)
        encoded = words.as_array().dictionary_encode()
        self.n_words = words.counts
        self.entries = encoded.indices.to_numpy()
        self.texts = np.repeat(np.arange(len(texts)), words.counts)
        self._distinct = pc.utf8_lower(encoded.dictionary).cast(pa.string())

    def by_kind(self) -> Iterator[pa.Array]:
        """Yield the distinct words, then their stems of each length (null if too short)."""
        yield pc.binary_join_element_wise(self._distinct, "", _WORD_END)
        lengths = pc.utf8_length(self._distinct)
        for length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(self._distinct, 0, length)
            yield pc.if_else(pc.greater_equal(lengths, length), stems, None)

    def count(self, term_ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, term id, count) arrays, given a term id or null per distinct word."""
        term_ids = term_ids.fill_null(-1).to_numpy()[self.entries]
        pairs = np.sort((self.texts << 32 | term_ids)[term_ids >= 0])
        first_idx, last_idx = run_bounds(pairs)
        return (
            pairs[first_idx] >> 32,
            pairs[first_idx] & 0xFFFFFFFF,
            last_idx - first_idx + 1,
        )


def _extract_features(texts: pa.Array, terms: pa.Array) -> SparseRows:
    extractor = _Terms(texts)
    by_kind = [
        extractor.count(pc.index_in(kind, terms)) for kind in extractor.by_kind()
    ]
    rows, columns, counts = map(np.concatenate, zip(*by_kind))
    values = (1 + np.log(counts)) / np.sqrt(extractor.n_words[rows] + _LENGTH_PRIOR)
    return SparseRows(rows, columns, values, (len(texts), len(terms)))


def _candidate_terms(examples: DataFrame, n_categories: int) -> pa.Array:
    """Select the terms most significantly associated with each category's positive label."""
    pos_cols = [f"positive_{index}" for index in range(n_categories)]

    def compute_doc_freqs(batch: pa.RecordBatch) -> Columns:
        extractor, tables = _Terms(batch["text"]), []
        labels = batch["labels"].flatten().to_numpy().reshape(len(batch), -1).T > 0
        for kind in map(pc.dictionary_encode, extractor.by_kind()):
            rows, terms, _ = extractor.count(kind.indices)
            term_ids = {
                "texts": terms,
                **{n: terms[y[rows]] for n, y in zip(pos_cols, labels)},
            }
            counts = {
                n: np.bincount(ids, minlength=len(kind.dictionary))
                for n, ids in term_ids.items()
            }
            tables.append(pa.record_batch({"term": kind.dictionary, **counts}))
        return dict(zip(tables[0].column_names, pa.concat_batches(tables).columns))

    count_cols = ["texts", *pos_cols]
    schema = ", ".join(["term string", *[f"{name} bigint" for name in count_cols]])
    by_term = map_slices(examples, compute_doc_freqs, schema).groupBy("term")
    doc_freqs = by_term.agg(*[F.sum(name).alias(name) for name in count_cols])
    frequent_terms = materialize(doc_freqs.where(greatest(lit(0), *pos_cols) > 1))

    base_rates = [
        avg((col("labels")[index] > 0).cast("int")) for index in range(n_categories)
    ]
    terms = set()
    for pos_col, base_rate in zip(pos_cols, examples.agg(*base_rates).first()):
        score = (col(pos_col) - (base_rate or 0) * col("texts")) / sqrt("texts")
        ranked = frequent_terms.where(score > 0).orderBy(score.desc(), "term")
        terms.update(
            row.term for row in ranked.limit(_CANDIDATES_PER_CATEGORY).collect()
        )
    return pa.array(sorted(terms), pa.string())


def _collect_features(
    examples: DataFrame, terms: pa.Array, n_categories: int, max_examples: int
) -> tuple[pa.Array, SparseRows, np.ndarray]:
    """Collect the eligible terms, their features and the labels, sampling rows by text hash.

    Most values belong to common terms that no model would use. These are dropped on the executors.
    """

    def featurize(batch: pa.RecordBatch) -> Columns:
        features = _extract_features(batch["text"], terms)
        return {
            "key": batch["key"],
            "labels": batch["labels"],
            **_to_list_columns(features),
        }

    def unpack(table: pa.Table | pa.RecordBatch) -> tuple[SparseRows, np.ndarray]:
        rows = pc.list_parent_indices(table["columns"]).to_numpy()
        labels, columns, values = (
            pc.list_flatten(table[name]).to_numpy()
            for name in ("labels", "columns", "values")
        )
        features = SparseRows(rows, columns, values, (len(table), len(terms)))
        return features, labels.reshape(-1, n_categories)

    def select_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The limit puts the sample in a single partition, so these folds match the training folds.
        if batch_list := list(batches):
            sample = pa.concat_batches(batch_list)
            features, labels = unpack(sample)
            is_eligible = _eligible_term_mask(features, labels)
            yield {"usable": [np.flatnonzero(is_eligible)]}
            yield {
                "labels": sample["labels"],
                **_to_list_columns(features.only(is_eligible)),
            }

    ddl = "labels array<int>, columns array<int>, values array<double>"
    keyed = examples.withColumn("key", xxhash64("text"))
    sampled = (
        map_slices(keyed, featurize, f"key bigint, {ddl}")
        .orderBy("key")
        .limit(max_examples)
    )
    table = map_partitions(
        sampled, select_features, f"usable array<bigint>, {ddl}"
    ).toArrow()

    eligible_ids = pc.list_flatten(table["usable"]).to_numpy()
    features, labels = unpack(table.filter(table["labels"].is_valid()))
    columns = eligible_ids.searchsorted(features.columns)
    shape = (len(labels), len(eligible_ids))
    return (
        terms.take(eligible_ids),
        replace(features, columns=columns, shape=shape),
        labels,
    )


def _eligible_term_mask(features: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Flag terms eligible for a weight in any category, on all rows or with one fold held out."""
    folds = _assign_folds(len(labels))
    mask = np.zeros(features.shape[1], bool)
    for target in labels.T:
        mask |= eligible_feature_mask(features, target > 0, target >= 0)
        for fold in range(_FOLDS):
            mask |= eligible_feature_mask(
                features, target > 0, (target >= 0) & (folds != fold)
            )
    return mask


def _assign_folds(n_examples: int) -> np.ndarray:
    return np.arange(n_examples) % _FOLDS


def _to_list_columns(features: SparseRows) -> Columns:
    """Convert sparse features to per-row ``columns`` and ``values`` lists."""
    order = np.argsort(features.rows, kind="stable")
    offsets = features.rows[order].searchsorted(np.arange(features.shape[0] + 1))
    return {
        "columns": pa.ListArray.from_arrays(
            offsets, features.columns[order].astype(np.int32)
        ),
        "values": pa.ListArray.from_arrays(offsets, features.values[order]),
    }
