"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They are written for clarity and share nothing with the Spark code, not even constants, so that a
bug in either implementation shows up as a result mismatch.
"""

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\pZ"

MISSING_VALUE_MARKERS = """('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""

BINARY_LABEL = """CASE WHEN sentiment IN ('0', '0.0') THEN 0
    WHEN sentiment IN ('1', '1.0') THEN 1 END"""

STORED_WORDS = "regexp_extract_all(clean_doc, '[a-z]+')"


def to_lowercase(text: str) -> str:
    """Lowercase the text, preserving the dot of U+0130 that DuckDB would otherwise drop."""
    return f"lower(replace(coalesce({text}, ''), chr(304), 'i' || chr(775)))"


def extract_words(text: str) -> str:
    """Strip HTML tags from raw text and tokenize it into lowercase words."""
    return f"regexp_extract_all(regexp_replace({to_lowercase(text)}, '<[^>]+>', ' ', 'g'), '[a-z]+')"


def parse_number(text: str) -> str:
    """Cast the text to a double if it is a plain decimal, otherwise return null."""
    return rf"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?') THEN {text}::DOUBLE END"


def null_if_missing(text: str) -> str:
    """Replace empty strings and missing-value markers with null."""
    return f"CASE WHEN {text} <> '' AND {text} NOT IN {MISSING_VALUE_MARKERS} THEN {text} END"


def non_ascii(text: str) -> str:
    """Check whether the text contains a character above U+007F."""
    return rf"regexp_matches({text}, '[^\x00-\x7F]')"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def count_where(condition: str) -> str:
    """Count the rows matching a condition, returning 0 rather than null for empty input."""
    return f"count(*) FILTER (WHERE {condition})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if either is null or the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def tukey_fences(length: str, window: str = "") -> str:
    """Build the ``lower_fence`` and ``upper_fence`` select expressions over a window."""
    q1, q3 = (
        f"quantile_cont({length}, {quantile}) OVER ({window})"
        for quantile in (0.25, 0.75)
    )
    return f"{q1} - 1.5 * ({q3} - {q1}) AS lower_fence, {q3} + 1.5 * ({q3} - {q1}) AS upper_fence"


WORDS = extract_words("coalesce(title, '') || ' ' || coalesce(review_text, '')")

TEXT_FEATURES = """coalesce(array_to_string(words, ' '), '') AS clean_doc,
    len(words)::INT AS n_words, length(coalesce(array_to_string(words, ' '), ''))::INT AS n_chars"""

VIOLATES_SCHEMA = f"""(coalesce(review_id, '') = '' OR coalesce(length(title), 0) > 500
    OR coalesce(length(review_text), 0) NOT BETWEEN 1 AND 10000 OR {BINARY_LABEL} IS NULL)"""

EXPLORED_REVIEWS = f"""(
    SELECT *, {parse_number("sentiment")} AS label,
           regexp_replace(
               coalesce({null_if_missing("title")}, '') || ' ' || coalesce({null_if_missing("review_text")}, ''),
               '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g') AS review
    FROM raw_reviews)"""

IS_ACCEPTED = f"""coalesce(regexp_matches(review_text, '[^{WHITESPACE_CHARS}]') AND length(review_text) <= 5000
    AND coalesce(length(title), 0) <= 500 AND len({WORDS}) > 0, false)"""

REJECTION_REASONS = f"""coalesce(nullif(concat_ws(',',
    CASE WHEN review_text IS NULL THEN 'text_missing' END,
    CASE WHEN regexp_full_match(review_text, '[{WHITESPACE_CHARS}]*') THEN 'text_blank' END,
    CASE WHEN length(review_text) > 5000 THEN 'text_too_long' END,
    CASE WHEN length(title) > 500 THEN 'title_too_long' END), ''), 'no_usable_words')"""

# Document subqueries, each with ``id`` and ``words`` columns.
ACCEPTED_REQUESTS = f"""(
    SELECT DISTINCT *, request_id AS id, {WORDS} AS words FROM score_requests WHERE {IS_ACCEPTED})"""
GOLDEN_CASES = f"(SELECT *, case_id AS id, {WORDS} AS words FROM golden_reviews)"
STORED_DOCUMENTS = (
    f"(SELECT *, feature_id AS id, {STORED_WORDS} AS words FROM review_features)"
)
TRAINING_DOCUMENTS = f"(SELECT * FROM {STORED_DOCUMENTS} WHERE sentiment IN (0, 1))"
LOGGED_DOCUMENTS = (
    f"(SELECT *, log_id AS id, {STORED_WORDS} AS words FROM prediction_log)"
)

LATEST_DELIVERED_REVIEWS = f"""(
    SELECT review_id, data_version, row_no, {TEXT_FEATURES}, {BINARY_LABEL} AS sentiment
    FROM (SELECT *, {WORDS} AS words FROM raw_reviews WHERE review_id <> '')
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY data_version DESC, row_no DESC) = 1
)"""


def select_model_terms(model_name: str) -> str:
    """Select the terms of a stored model with their IDF values and coefficients."""
    return (
        f"(SELECT term, idf, coef FROM model_terms WHERE model_name = '{model_name}')"
    )


def term_counts(documents: str, pairs: bool) -> str:
    """Compute the count ``c`` per ``id`` and ``term`` for unigrams, plus bigrams if ``pairs``."""
    return f"""(
    WITH tokens AS (
        SELECT * FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
                       FROM {documents})
        WHERE length(word) > 1)
    SELECT id, term, count(*) AS c
    FROM (SELECT id, word AS term FROM tokens
          UNION ALL
          SELECT id, word || ' ' || lead(word) OVER (PARTITION BY id ORDER BY place)
          FROM tokens WHERE {pairs})
    WHERE term IS NOT NULL GROUP BY id, term)"""


def term_statistics(documents: str, pairs: bool) -> str:
    """Compute ``occurrences`` and ``doc_count`` per term."""
    return f"""(
    SELECT term, sum(c)::BIGINT AS occurrences, count(*) AS doc_count
    FROM {term_counts(documents, pairs)} GROUP BY term)"""


def fitted_vocabulary(documents: str, pairs: bool, cap: int | None) -> str:
    """Select the most frequent terms that appear in at least two documents, with their ``idf``."""
    return f"""(
    SELECT *, 1 + ln((1 + (SELECT count(*) FROM {documents})) / (1 + doc_count)) AS idf
    FROM {term_statistics(documents, pairs)}
    WHERE doc_count >= 2 ORDER BY occurrences DESC, term LIMIT {cap or "ALL"})"""


def weights(documents: str, vocabulary: str) -> str:
    """Compute the L2-normalized TF-IDF ``weight`` of each in-vocabulary term per document."""
    return f"""(
    SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight
    FROM (SELECT *, (1 + ln(c)) * idf AS raw
          FROM {term_counts(documents, True)} JOIN {vocabulary} USING (term)))"""


def with_oov_stats(documents: str, vocabulary: str) -> str:
    """Add out-of-vocabulary counts (``unknown_words``, ``distinct_unknown``) and rate (``oov``)."""
    return f"""(
    SELECT d.*, coalesce(u.n, 0) AS unknown_words, coalesce(u.different, 0) AS distinct_unknown,
           {ratio_or_zero("u.n", "len(d.words)")} AS oov
    FROM {documents} d LEFT JOIN (
        SELECT id, count(*) AS n, count(DISTINCT word) AS different
        FROM (SELECT id, unnest(words) AS word FROM {documents})
        WHERE word NOT IN (SELECT term FROM {vocabulary}) GROUP BY id) u USING (id))"""


def scored_documents(documents: str, model_name: str) -> str:
    """Apply a stored model, adding logit ``z``, probability ``p``, predicted class and ``oov``."""
    return f"""(
    SELECT *, 1 / (1 + exp(-z)) AS p,
           CASE WHEN 1 / (1 + exp(-z)) > 0.5 THEN 'positive' ELSE 'negative' END AS predicted
    FROM (SELECT d.*, coalesce(dot, 0)
                 + (SELECT intercept FROM model_store WHERE model_name = '{model_name}') AS z
          FROM {with_oov_stats(documents, select_model_terms(model_name))} d
          LEFT JOIN (SELECT id, sum(weight * coef) AS dot
                     FROM {weights(documents, select_model_terms(model_name))} GROUP BY id) USING (id)))"""


SPLIT_LINES = f"""(
    SELECT line_no, malformed,
           CASE WHEN NOT malformed THEN {null_if_missing("fields[1]")} END AS review,
           CASE WHEN NOT malformed THEN {null_if_missing("fields[2]")} END AS label
    FROM (SELECT line_no, string_split(line_text, chr(9)) AS fields, len(fields) > 2 AS malformed
          FROM labelled_lines WHERE line_text <> ''))"""

TRAFFIC_MEANS = """count(*) AS requests, avg(n_words) AS mean_words, avg(oov_rate) AS mean_oov,
    avg(confidence) AS mean_confidence, avg(positive_probability) AS mean_p_positive"""

SENTIMENT_COUNTS = f"""{count_where("sentiment = 'positive'")} AS n_positive,
    {count_where("sentiment = 'negative'")} AS n_negative"""
