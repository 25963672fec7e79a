"""DuckDB reference SQL for the review streams' output after all input is processed."""

from sentimill.plans.shared_sql import (
    VIOLATES_SCHEMA,
    LATEST_DELIVERED_REVIEWS,
    count_where,
    non_ascii,
)

STREAM_VALIDATE_REVIEWS = f"""
SELECT data_version, count(*) AS n_rows, {count_where(f"NOT {VIOLATES_SCHEMA}")} AS valid_rows,
       {count_where(VIOLATES_SCHEMA)} AS quarantined_rows,
       count(*) - count(DISTINCT [review_id]) AS duplicates,
       {count_where(non_ascii("review_text"))} AS non_ascii_rows,
       CASE WHEN quarantined_rows > 0 THEN 'FAILED' ELSE 'PASSED' END AS status
FROM raw_reviews GROUP BY data_version
"""

STREAM_FEATURE_UPSERTS = f"SELECT * FROM {LATEST_DELIVERED_REVIEWS} WHERE n_words > 0"
