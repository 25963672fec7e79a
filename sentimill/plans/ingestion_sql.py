"""DuckDB SQL equivalents of the ingestion jobs."""

from sentimill.plans.shared_sql import SPLIT_LINES, parse_number

PARSE_LABELLED_LINES = f"""
SELECT line_no, review, {parse_number("label")} AS label, malformed FROM {SPLIT_LINES}
"""

TRIM_REVIEW_FILE = """
SELECT row_number() OVER (ORDER BY row_no) - 1 AS row_index,
       row_no, review_id, reviewer_name, rating, title, review_text, sentiment
FROM raw_reviews ORDER BY row_no LIMIT 3500
"""
