"""DuckDB SQL equivalents of the validation jobs."""

from sentimill.plans.shared_sql import (
    BINARY_LABEL,
    VIOLATES_SCHEMA,
    SPLIT_LINES,
    count_where,
    tukey_fences,
    non_ascii,
)

_MISSING_CELLS = """6 * count(*) - count(review_id) - count(reviewer_name) - count(rating)
    - count(title) - count(review_text) - count(sentiment)"""
_LABEL_CLASS = f"coalesce(({BINARY_LABEL})::VARCHAR, sentiment)"


def _validation_summary_query(reviews_table: str) -> str:
    return f"""
WITH classes AS (
    SELECT count(*) AS n FROM {reviews_table} WHERE sentiment IS NOT NULL GROUP BY {_LABEL_CLASS}),
counts AS (
    SELECT count(*) AS n_rows,
           {count_where(VIOLATES_SCHEMA)} AS schema_error_rows,
           {_MISSING_CELLS} AS missing_cells,
           count(*) - count(DISTINCT [review_id]) AS duplicates,
           {count_where(non_ascii("review_text"))} AS non_ascii_rows,
           {count_where("length(review_text) < lower_fence")} AS short_outliers,
           {count_where("length(review_text) > upper_fence")} AS long_outliers
    FROM (SELECT *, {tukey_fences("length(review_text)")} FROM {reviews_table}))
SELECT *, (SELECT count(*) FROM classes) AS n_classes,
       coalesce((SELECT max(n) FROM classes), 0) * 5 > n_rows * 4 AS imbalanced,
       CASE WHEN schema_error_rows > 0 THEN 'FAILED' ELSE 'PASSED' END AS status,
       missing_cells + duplicates + short_outliers + long_outliers > 0 AS review_recommended
FROM counts
"""


VALIDATE_REVIEWS = _validation_summary_query("raw_reviews")

CLEAN_AND_REVALIDATE_REVIEWS = f"""
WITH sound AS (SELECT * FROM raw_reviews WHERE NOT {VIOLATES_SCHEMA}),
cleaned AS (
    SELECT * FROM sound
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY data_version DESC, row_no DESC) = 1)
SELECT 'before' AS stage, 0 AS n_invalid, 0 AS n_superseded, * FROM ({VALIDATE_REVIEWS})
UNION ALL
SELECT 'after', (SELECT count(*) FROM raw_reviews WHERE {VIOLATES_SCHEMA}),
       (SELECT count(*) FROM sound) - n_rows, *
FROM ({_validation_summary_query("cleaned")})
"""

VALIDATE_LABELLED_TEXT = f"""
WITH sound AS (SELECT review, label AS sentiment FROM {SPLIT_LINES} WHERE NOT malformed),
classes AS (SELECT count(*) AS n FROM sound WHERE sentiment IS NOT NULL GROUP BY {_LABEL_CLASS}),
counts AS (
    SELECT count(*) AS n_rows,
           (SELECT count(*) FROM {SPLIT_LINES} WHERE malformed) AS malformed_lines,
           {count_where(f"review IS NULL OR length(review) > 10000 OR {BINARY_LABEL} IS NULL")}
               AS schema_error_rows,
           2 * count(*) - count(review) - count(sentiment) AS missing_cells,
           count(*) - count(DISTINCT [review, sentiment]) AS duplicates,
           {count_where(non_ascii("review"))} AS non_ascii_rows,
           {count_where("length(review) < lower_fence")} AS short_outliers,
           {count_where("length(review) > upper_fence")} AS long_outliers
    FROM (SELECT *, {tukey_fences("length(review)")} FROM sound))
SELECT *, coalesce((SELECT max(n) FROM classes), 0) * 5 > n_rows * 4 AS imbalanced,
       CASE WHEN schema_error_rows + malformed_lines > 0 THEN 'FAILED' ELSE 'PASSED' END AS status,
       missing_cells + duplicates + short_outliers + long_outliers > 0 AS review_recommended
FROM counts
"""

VALIDATION_STATUS_BY_DELIVERY = f"""
SELECT *, CASE WHEN schema_error_rows > 0 THEN 'FAILED' ELSE 'PASSED' END AS status,
       missing_cells + duplicates + outliers > 0 AS review_recommended
FROM (SELECT data_version, count(*) AS n_rows,
             {count_where(VIOLATES_SCHEMA)} AS schema_error_rows,
             {_MISSING_CELLS} AS missing_cells,
             count(*) - count(DISTINCT [review_id]) AS duplicates,
             {count_where("length(review_text) NOT BETWEEN lower_fence AND upper_fence")}
                 AS outliers
      FROM (SELECT *, {tukey_fences("length(review_text)", "PARTITION BY data_version")} FROM raw_reviews)
      GROUP BY data_version)
"""

QUARANTINE_INVALID_REVIEWS = f"""
SELECT *, len(string_split(reasons, ','))::INT AS n_reasons
FROM (SELECT row_no, data_version, review_id, concat_ws(',',
                 CASE WHEN coalesce(review_id, '') = '' THEN 'id_missing' END,
                 CASE WHEN length(title) > 500 THEN 'title_too_long' END,
                 CASE WHEN coalesce(review_text, '') = '' THEN 'text_missing' END,
                 CASE WHEN length(review_text) > 10000 THEN 'text_too_long' END,
                 CASE WHEN {BINARY_LABEL} IS NULL THEN 'label_invalid' END) AS reasons
      FROM raw_reviews)
WHERE reasons <> ''
"""
