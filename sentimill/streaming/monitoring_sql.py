"""DuckDB reference SQL for the monitoring streams' output after all input is processed."""

from sentimill.plans.drift_sql import TRAFFIC_BATCH_STATISTICS
from sentimill.plans.shared_sql import (
    ACCEPTED_REQUESTS,
    SENTIMENT_COUNTS,
    term_counts,
    select_model_terms,
)

STREAM_TRAFFIC_BATCH_STATS = TRAFFIC_BATCH_STATISTICS

STREAM_HOURLY_ALERTS = f"""
SELECT to_timestamp(floor(epoch_us(logged_at) / 3600000000) * 3600) AS hour_start,
       count(*) AS requests, avg(oov_rate) AS mean_oov, avg(confidence) AS mean_confidence,
       {SENTIMENT_COUNTS}, round(mean_oov, 9) > 0.35 AS oov_alert,
       round(mean_confidence, 9) < 0.5 AS confidence_alert,
       greatest(n_positive, n_negative) * 5 > requests * 4 AS mix_alert
FROM prediction_log GROUP BY hour_start
"""

STREAM_UNSEEN_WORDS = f"""
WITH requests AS {ACCEPTED_REQUESTS}
SELECT term AS word, sum(c)::BIGINT AS occurrences, count(*) AS n_requests,
       min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM {term_counts("requests", pairs=False)} JOIN requests USING (id)
WHERE term NOT IN (SELECT term FROM {select_model_terms("deployed")}) GROUP BY term
"""
