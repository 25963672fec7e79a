"""DuckDB SQL equivalents of the vocabulary jobs."""

from sentimill.plans.shared_sql import (
    ACCEPTED_REQUESTS,
    BINARY_LABEL,
    LOGGED_DOCUMENTS,
    STORED_DOCUMENTS,
    TRAINING_DOCUMENTS,
    WORDS,
    count_where,
    fitted_vocabulary,
    term_counts,
    term_statistics,
    select_model_terms,
    weights,
    with_oov_stats,
)

_NGRAM = "len(string_split(term, ' '))::INT AS ngram"
_TERM_INDEX = "(row_number() OVER (ORDER BY term) - 1)::INT AS term_index"

DOCUMENT_TERM_COUNTS = f"""
SELECT id AS feature_id, term, {_NGRAM}, c::INT AS occurrences
FROM {term_counts(STORED_DOCUMENTS, pairs=True)}
"""

UNIGRAM_VOCABULARY = f"""
SELECT term, {_TERM_INDEX}, occurrences, doc_count, idf
FROM {fitted_vocabulary(TRAINING_DOCUMENTS, pairs=False, cap=5000)}
"""

BIGRAM_VOCABULARY = f"""
SELECT term, {_NGRAM}, {_TERM_INDEX}, occurrences, doc_count, idf
FROM {fitted_vocabulary(TRAINING_DOCUMENTS, pairs=True, cap=20000)}
"""

TFIDF_VECTORS = f"""
SELECT id AS feature_id, term, weight
FROM {weights(TRAINING_DOCUMENTS, fitted_vocabulary(TRAINING_DOCUMENTS, pairs=False, cap=5000))}
"""

VECTORIZE_REQUESTS = f"""
SELECT id AS request_id, term, c::INT AS occurrences, weight
FROM {weights(ACCEPTED_REQUESTS, select_model_terms("candidate"))}
"""

VOCABULARY_TURNOVER = f"""
WITH reviews AS (
    SELECT row_no AS id, {WORDS} AS words FROM raw_reviews WHERE {BINARY_LABEL} IS NOT NULL)
SELECT term,
       CASE WHEN deployed.coef IS NULL THEN 'added' WHEN refit.idf IS NULL THEN 'dropped'
            ELSE 'kept' END AS movement,
       coalesce(counts.occurrences, 0) AS occurrences, coalesce(counts.doc_count, 0) AS doc_count,
       deployed.coef AS old_coef
FROM {fitted_vocabulary("reviews", pairs=False, cap=5000)} refit
FULL JOIN {select_model_terms("deployed")} deployed USING (term)
LEFT JOIN {term_statistics("reviews", pairs=False)} counts USING (term)
"""

VOCABULARY_CAP_COVERAGE = "UNION ALL".join(f"""
(WITH kept AS {fitted_vocabulary(TRAINING_DOCUMENTS, pairs=False, cap=cap)}
 SELECT '{name}' AS cap_name, (SELECT count(*) FROM kept) AS vocab_size,
        coalesce(sum(unknown_words), 0)::BIGINT AS unknown_words, avg(oov) AS mean_oov,
        {count_where("oov > 0.35")} AS rows_over_limit
 FROM {with_oov_stats(LOGGED_DOCUMENTS, "kept")})
""" for name, cap in (("5000", 5000), ("20000", 20000), ("none", None)))
