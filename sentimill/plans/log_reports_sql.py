"""DuckDB SQL equivalents of the exact (non-approximate) prediction log reports."""

from sentimill.plans.shared_sql import SENTIMENT_COUNTS, TRAFFIC_MEANS, count_where

SUMMARIZE_PREDICTION_LOG = f"""
SELECT coalesce(traffic_batch, '(untagged)') AS traffic_batch, {TRAFFIC_MEANS}, {SENTIMENT_COUNTS}
FROM prediction_log GROUP BY 1
"""

TAIL_PREDICTION_LOG = """
SELECT (row_number() OVER (ORDER BY log_id))::INT AS line_no, log_id, logged_at, title, sentiment,
       positive_probability, oov_rate, confidence, latency_ms, traffic_batch,
       (SELECT count(*) FROM prediction_log) AS total_rows
FROM (SELECT * FROM prediction_log ORDER BY log_id DESC LIMIT 10)
"""

EXPORT_TRAFFIC_BATCH = """
SELECT row_number() OVER (ORDER BY log_id) AS line_no, log_id, logged_at, title, review_text,
       sentiment, positive_probability, oov_rate, confidence, latency_ms, model_version
FROM prediction_log WHERE traffic_batch = 'drifted'
"""

PREDICTION_ALERTS = """
SELECT log_id, model_version, traffic_batch, sentiment,
       CASE WHEN sentiment = 'positive' THEN positive_probability ELSE 1 - positive_probability END
           AS class_probability,
       oov_rate > 0.35 AS high_oov, confidence < 0.2 AS low_confidence
FROM prediction_log WHERE high_oov OR low_confidence
"""

LOG_OUTPUT_RULE_CHECK = f"""
SELECT model_version, rule_name, count(*) AS n_rows, {count_where("broken")} AS violations,
       min(log_id) FILTER (WHERE broken) AS first_log_id
FROM (SELECT model_version, log_id, p NOT BETWEEN 0 AND 1 AS probability_range,
             confidence NOT BETWEEN 0 AND 1 AS confidence_range,
             oov_rate NOT BETWEEN 0 AND 1 AS oov_range, latency_ms < 0 AS latency_negative,
             sentiment NOT IN ('positive', 'negative') AS label_unknown,
             sentiment = 'positive' AND p < 0.5 OR sentiment = 'negative' AND p > 0.5
                 AS label_mismatch,
             abs(confidence - 2 * abs(p - 0.5)) > 0.00025 AS confidence_mismatch
      FROM (SELECT *, positive_probability AS p FROM prediction_log))
     UNPIVOT (broken FOR rule_name IN (probability_range, confidence_range, oov_range,
                                       latency_negative, label_unknown, label_mismatch,
                                       confidence_mismatch))
GROUP BY model_version, rule_name
"""

PREDICTION_MIX = """
SELECT sentiment,
       CASE WHEN sentiment IS NOT NULL
            THEN row_number() OVER (ORDER BY sentiment IS NULL, n_rows DESC, sentiment) END::INT
           AS class_rank,
       n_rows, 100.0 * n_rows / max(n_rows) OVER () AS pct, mean_confidence, mean_probability,
       sentiment IS NOT NULL AND pct > 80 AS dominant
FROM (SELECT sentiment, count(*) AS n_rows, avg(confidence) AS mean_confidence,
             avg(positive_probability) AS mean_probability
      FROM prediction_log GROUP BY ROLLUP (sentiment) HAVING count(*) > 0)
"""

SENTIMENT_MIX_BY_TAG = """
SELECT traffic_batch, sentiment,
       row_number() OVER (PARTITION BY traffic_batch ORDER BY count(*) DESC, sentiment)::INT
           AS class_rank,
       count(*) AS n_rows, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY traffic_batch) AS pct
FROM prediction_log GROUP BY traffic_batch, sentiment
"""

LATENCY_PERCENTILES = """
SELECT model_version, count(*) AS n_rows, quantile_cont(latency_ms, 0.5) AS median_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, max(latency_ms) AS max_ms
FROM prediction_log GROUP BY ROLLUP (model_version) HAVING count(*) > 0
"""
