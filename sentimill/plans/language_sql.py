"""DuckDB SQL equivalent of the exact (non-approximate) language job."""

from sentimill.plans.shared_sql import LOGGED_DOCUMENTS, term_counts, select_model_terms

TOP_UNSEEN_WORDS = f"""
SELECT traffic_batch, term AS word,
       (row_number() OVER (PARTITION BY traffic_batch ORDER BY sum(c) DESC, term))::INT
           AS word_rank,
       sum(c)::BIGINT AS occurrences, count(*) AS n_predictions, min(logged_at) AS first_seen
FROM {term_counts(LOGGED_DOCUMENTS, pairs=False)} JOIN prediction_log ON id = log_id
WHERE term NOT IN (SELECT term FROM {select_model_terms("deployed")})
GROUP BY traffic_batch, term QUALIFY word_rank <= 20
"""
