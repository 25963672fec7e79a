"""DuckDB SQL equivalents of the feature jobs."""

from sentimill.plans.shared_sql import (
    BINARY_LABEL,
    LATEST_DELIVERED_REVIEWS,
    TEXT_FEATURES,
    WORDS,
    count_where,
    extract_words,
)

_CLEANED_REVIEWS = f"""(
    SELECT row_no, data_version, review_id, {TEXT_FEATURES}, {BINARY_LABEL} AS sentiment
    FROM (SELECT *, {WORDS} AS words FROM raw_reviews))"""

BUILD_FEATURE_STORE = f"""
SELECT row_no, review_id, clean_doc, n_words, n_chars, sentiment FROM {_CLEANED_REVIEWS} WHERE n_words > 0
"""

UPSERT_FEATURE_STORE = f"""
WITH incoming AS {LATEST_DELIVERED_REVIEWS},
kept AS (
    SELECT * FROM review_features WHERE review_id <> ''
    QUALIFY feature_id = max(feature_id) OVER (PARTITION BY review_id))
SELECT review_id, clean_doc, n_words, n_chars, sentiment,
       CASE WHEN review_id IN (SELECT review_id FROM kept) THEN 'updated' ELSE 'inserted' END
           AS outcome
FROM incoming WHERE n_words > 0
UNION ALL
SELECT review_id, clean_doc, n_words, n_chars, sentiment, 'kept'
FROM kept WHERE review_id NOT IN (SELECT review_id FROM incoming)
"""

FEATURE_YIELD_BY_DELIVERY = f"""
SELECT data_version, count(*) AS n_rows, {count_where("n_words = 0")} AS n_dropped,
       n_rows - n_dropped AS n_kept, 100.0 * n_dropped / n_rows AS dropped_pct,
       {count_where("n_words > 0 AND NOT regexp_matches(clean_doc, '[a-z][a-z]')")}
           AS n_without_tokens,
       {count_where("n_words > 0 AND sentiment IS NOT NULL")} AS n_trainable,
       avg(nullif(n_words, 0)) AS mean_words, avg(nullif(n_chars, 0)) AS mean_chars
FROM {_CLEANED_REVIEWS} GROUP BY data_version
"""

CLEAN_HTML_PAGES = f"""
SELECT page_id, {TEXT_FEATURES} FROM (SELECT page_id, {extract_words("html")} AS words FROM pages)
"""

TRAINING_SERVING_SKEW_AUDIT = f"""
WITH expected AS (
    SELECT log_id, {TEXT_FEATURES} FROM (SELECT log_id, {WORDS} AS words FROM prediction_log)),
compared AS (
    SELECT log_id, model_version, l.clean_doc <> e.clean_doc AS by_doc,
           l.n_words <> e.n_words AS by_words, l.n_chars <> e.n_chars AS by_chars,
           by_doc OR by_words OR by_chars AS skewed
    FROM prediction_log l JOIN expected e USING (log_id))
SELECT model_version, count(*) AS n_rows, {count_where("by_doc")} AS doc_mismatches,
       {count_where("by_words")} AS word_mismatches, {count_where("by_chars")} AS char_mismatches,
       {count_where("skewed")} AS skewed_rows, skewed_rows / n_rows AS skewed_share,
       min(log_id) FILTER (WHERE skewed) AS first_log_id
FROM compared GROUP BY model_version
"""
