"""DuckDB SQL equivalents of the profiling jobs."""

from sentimill.plans.shared_sql import (
    BINARY_LABEL,
    EXPLORED_REVIEWS,
    WHITESPACE_CHARS,
    count_where,
    to_lowercase,
    non_ascii,
    ratio_or_zero,
)

_PLAIN_WORDS = rf"""(
    SELECT * FROM (SELECT {BINARY_LABEL} AS label,
                          unnest(regexp_extract_all({to_lowercase("review")}, '[\pL\pN_]+')) AS word
                   FROM {EXPLORED_REVIEWS})
    WHERE regexp_full_match(word, '[a-z]{{3,}}'))"""

_WORD_COUNT = f"len(regexp_extract_all(review, '[^{WHITESPACE_CHARS}]+'))::INT"
_CLASS_COUNTS = f"""{count_where(f"{BINARY_LABEL} = 0")} AS n_negative,
    {count_where(f"{BINARY_LABEL} = 1")} AS n_positive"""

TOP_WORDS = f"""
SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS word_rank,
       count(*) AS occurrences
FROM {_PLAIN_WORDS} GROUP BY word QUALIFY word_rank <= 20
"""

PROFILE_REVIEWS = f"""
SELECT count(*) AS n_rows, count(*) - count(DISTINCT (review, label)) AS duplicates,
       count(*) - count(label) AS missing_labels,
       {count_where("label = 0")} AS n_negative, {count_where("label = 1")} AS n_positive,
       {count_where(non_ascii("review"))} AS non_ascii_rows,
       avg(n) AS length_mean, stddev_samp(n) AS length_std, min(n) AS length_min,
       quantile_cont(n, 0.25) AS length_q1, quantile_cont(n, 0.5) AS length_median,
       quantile_cont(n, 0.75) AS length_q3, max(n) AS length_max,
       (SELECT coalesce(string_agg(word, ' ' ORDER BY word_rank), '') FROM ({TOP_WORDS}))
           AS top_words
FROM (SELECT *, length(review)::INT AS n FROM {EXPLORED_REVIEWS})
"""

REVIEW_TEXT_STATISTICS = f"""
SELECT row_no, review, label, length(review)::INT AS char_length, {_WORD_COUNT} AS word_count,
       {ratio_or_zero(f"length(regexp_replace(review, '[{WHITESPACE_CHARS}]', '', 'g'))", "word_count")}
           AS avg_word_length
FROM {EXPLORED_REVIEWS}
"""

DESCRIBE_TEXT_LENGTHS = f"""
SELECT metric, segment, count(*) AS n_rows, avg(n) AS mean_value, stddev_samp(n) AS std_value,
       min(n) AS min_value, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median_value,
       quantile_cont(n, 0.75) AS q3, max(n) AS max_value
FROM (SELECT unnest(['all', ['negative', 'positive'][1 + {BINARY_LABEL}]]) AS segment,
             length(review)::INT AS char_length, {_WORD_COUNT} AS word_count
      FROM {EXPLORED_REVIEWS}) UNPIVOT (n FOR metric IN (char_length, word_count))
WHERE segment IS NOT NULL GROUP BY metric, segment
"""

TOP_WORDS_BY_SENTIMENT = f"""
SELECT label, word,
       (row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, word))::INT AS word_rank,
       occurrences, occurrences / sum(occurrences) OVER (PARTITION BY label) AS word_share,
       (sum(occurrences) OVER (PARTITION BY word) - occurrences)::BIGINT AS other_occurrences
FROM (SELECT label, word, count(*) AS occurrences
      FROM {_PLAIN_WORDS} WHERE label IS NOT NULL GROUP BY label, word)
QUALIFY word_rank <= 20
"""

RATING_LABEL_CROSSTAB = f"""
SELECT CASE WHEN rating IN ('1', '2', '3', '4', '5') THEN rating::INT END AS stars,
       count(*) AS n_rows, {_CLASS_COUNTS}, n_rows - n_negative - n_positive AS n_unlabelled,
       avg({BINARY_LABEL}) AS positive_share
FROM raw_reviews GROUP BY stars
"""

REVIEWER_LABEL_PROFILE = f"""
SELECT reviewer_name, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share,
       count(DISTINCT review_id) AS n_ids, count(DISTINCT review_text) AS n_texts, {_CLASS_COUNTS},
       quantile_cont(length(review_text), 0.5) AS median_length
FROM raw_reviews GROUP BY reviewer_name
"""
