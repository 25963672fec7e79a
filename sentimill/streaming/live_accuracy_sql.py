"""DuckDB reference SQL for the live accuracy stream's output after all input is processed."""

from sentimill.plans.shared_sql import count_where, utc_date

STREAM_LIVE_ACCURACY = f"""
SELECT {utc_date("logged_at")} AS log_day, model_version, count(DISTINCT log_id) AS n_predictions,
       count(*) AS n_labels, {count_where("expected_sentiment = sentiment")} AS n_agree,
       n_agree / n_labels AS accuracy
FROM prediction_log JOIN (SELECT DISTINCT * FROM audit_labels) USING (log_id)
WHERE expected_sentiment IN ('positive', 'negative')
  AND epoch_us(labelled_at) - epoch_us(logged_at) BETWEEN 0 AND 168 * 3600000000
GROUP BY log_day, model_version
"""
