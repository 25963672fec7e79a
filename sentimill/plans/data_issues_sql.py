"""DuckDB SQL reference implementations of the jobs in ``data_issues``."""

from sentimill.plans.shared_sql import (
    BINARY_LABEL,
    EXPLORED_REVIEWS,
    MISSING_VALUE_MARKERS,
    SPLIT_LINES,
    count_where,
    tukey_fences,
    non_ascii,
    parse_number,
)

_LABEL_RULES = f"""sentiment IS NULL AS label_null,
    sentiment IS NOT NULL AND {parse_number("sentiment")} IS NULL AS label_not_number,
    {parse_number("sentiment")} IS NOT NULL AND {BINARY_LABEL} IS NULL AS label_not_binary"""

_REVIEW_CHECKS = f"""(
    SELECT row_no, review_id IS NULL AS id_null, review_id = '' AS id_empty,
           length(title) > 500 AS title_too_long, review_text IS NULL AS text_null,
           review_text = '' AS text_empty, length(review_text) > 10000 AS text_too_long,
           {_LABEL_RULES}
    FROM raw_reviews
) UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (
    id_null, id_empty, title_too_long, text_null, text_empty, text_too_long,
    label_null, label_not_number, label_not_binary))"""

_CELLS = """raw_reviews UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    review_id, reviewer_name, rating, title, review_text, sentiment))"""

SCHEMA_RULE_VIOLATIONS = f"""
SELECT rule_name, {count_where("broken")} AS violations,
       100.0 * {count_where("broken")} / nullif(count(row_no), 0) AS pct,
       min(row_no) FILTER (WHERE broken) AS first_row_no
FROM unnest(['id_null', 'id_empty', 'title_too_long', 'text_null', 'text_empty', 'text_too_long',
             'label_null', 'label_not_number', 'label_not_binary']) rules(rule_name)
LEFT JOIN (SELECT * FROM {_REVIEW_CHECKS}) USING (rule_name)
GROUP BY rule_name
"""

LABELLED_LINE_RULE_VIOLATIONS = f"""
WITH lines AS (SELECT *, label AS sentiment FROM {SPLIT_LINES}),
errors AS (
    SELECT line_no, 'extra_columns' AS rule_name FROM lines WHERE malformed
    UNION ALL
    SELECT line_no, rule_name
    FROM (SELECT line_no, review IS NULL AS text_null, length(review) > 10000 AS text_too_long,
                 {_LABEL_RULES}
          FROM lines WHERE NOT malformed)
         UNPIVOT (broken FOR rule_name IN (
             text_null, text_too_long, label_null, label_not_number, label_not_binary))
    WHERE broken)
SELECT rule_name, count(line_no) AS violations,
       100.0 * count(line_no) / nullif((SELECT count(*) FROM lines), 0) AS pct,
       min(line_no) AS first_line_no
FROM unnest(['extra_columns', 'text_null', 'text_too_long', 'label_null', 'label_not_number',
             'label_not_binary']) rules(rule_name)
LEFT JOIN errors USING (rule_name) GROUP BY rule_name
"""

LIST_SCHEMA_ERRORS = f"SELECT row_no, rule_name FROM {_REVIEW_CHECKS} WHERE broken"

MISSING_VALUES_BY_COLUMN = f"""
SELECT column_name, {count_where("cell IS NULL")} AS n_null, {count_where("cell = ''")} AS n_empty,
       {count_where(f"cell IN {MISSING_VALUE_MARKERS}")} AS n_marker, n_null + n_empty + n_marker AS n_missing,
       100.0 * n_missing / count(*) AS missing_pct
FROM {_CELLS} GROUP BY column_name HAVING n_missing > 0
"""

COLUMN_TYPE_SUMMARY = f"""
SELECT data_version, column_name, count(*) AS n_rows,
       {count_where("kind = 1")} AS n_blank, {count_where("kind = 2")} AS n_integer,
       {count_where("kind = 3")} AS n_decimal, {count_where("kind = 4")} AS n_text,
       ['blank', 'integer', 'decimal', 'text'][max(kind)] AS found_type,
       max(length(cell))::INT AS max_length
FROM (SELECT *, CASE WHEN coalesce(cell, '') = '' THEN 1
                     WHEN regexp_full_match(cell, '-?[0-9]+') THEN 2
                     WHEN regexp_full_match(cell, '-?[0-9]+[.][0-9]+') THEN 3 ELSE 4 END AS kind
      FROM {_CELLS})
GROUP BY data_version, column_name
"""

DUPLICATE_REVIEW_IDS = """
SELECT review_id, count(*) AS n_rows, count(*) - 1 AS duplicates,
       count(DISTINCT [title, review_text, sentiment]) AS n_versions,
       count(DISTINCT data_version) AS n_deliveries,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM raw_reviews GROUP BY review_id HAVING count(*) > 1
"""

DUPLICATE_REVIEW_TEXTS = f"""
SELECT min(row_no) AS first_row_no, review, label, count(*) AS n_rows, count(*) - 1 AS duplicates,
       count(DISTINCT review_id) AS n_ids
FROM {EXPLORED_REVIEWS} GROUP BY review, label HAVING count(*) > 1
"""

LENGTH_OUTLIER_REVIEWS = f"""
SELECT row_no, review_id, length(review_text)::INT AS text_length,
       CASE WHEN text_length < lower_fence THEN 'short' ELSE 'long' END AS side,
       lower_fence, upper_fence
FROM (SELECT *, {tukey_fences("length(review_text)")} FROM raw_reviews)
WHERE text_length NOT BETWEEN lower_fence AND upper_fence
"""

LENGTH_FENCES_BY_DELIVERY = f"""
SELECT data_version, count(*) AS n_texts,
       quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.75) AS q3, lower_fence, upper_fence,
       {count_where("n < lower_fence")} AS short_outliers,
       {count_where("n > upper_fence")} AS long_outliers
FROM (SELECT data_version, length(review_text) AS n,
             {tukey_fences("length(review_text)", "PARTITION BY data_version")}
      FROM raw_reviews WHERE review_text IS NOT NULL)
GROUP BY data_version, lower_fence, upper_fence
"""

LABEL_BALANCE = f"""
SELECT label, (row_number() OVER (ORDER BY label))::INT AS label_rank, n_rows,
       100.0 * n_rows / (SELECT count(*) FROM raw_reviews) AS pct,
       n_rows * 5 > (SELECT count(*) FROM raw_reviews) * 4 AS imbalanced,
       count(*) OVER () <> 2 AS class_count_warning
FROM (SELECT coalesce(({BINARY_LABEL})::VARCHAR, sentiment) AS label, count(*) AS n_rows
      FROM raw_reviews WHERE sentiment IS NOT NULL GROUP BY label)
"""

NON_ASCII_BY_DELIVERY = f"""
SELECT data_version, n_rows, non_ascii_rows, 100.0 * non_ascii_rows / n_rows AS non_ascii_pct,
       found[1] AS example_1, found[2] AS example_2, found[3] AS example_3,
       found[4] AS example_4, found[5] AS example_5
FROM (SELECT data_version, count(*) AS n_rows,
             {count_where(non_ascii("review_text"))} AS non_ascii_rows,
             list(row_no ORDER BY row_no) FILTER (WHERE {non_ascii("review_text")}) AS found
      FROM raw_reviews GROUP BY data_version)
"""
