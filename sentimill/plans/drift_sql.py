"""DuckDB SQL equivalents of the drift jobs."""

from sentimill.plans.shared_sql import (
    STORED_DOCUMENTS,
    TRAFFIC_MEANS,
    select_model_terms,
    utc_date,
    with_oov_stats,
)

_DOCUMENTS_WITH_OOV = with_oov_stats(STORED_DOCUMENTS, select_model_terms("deployed"))
_BASELINE_CTE = f"WITH baseline AS (SELECT n_words, n_chars, oov AS oov_rate FROM {_DOCUMENTS_WITH_OOV})"


def _standardized_mean_shift(feature: str) -> str:
    return f"""abs(avg({feature}) - (SELECT avg({feature}) FROM baseline))
        / ((SELECT stddev_samp({feature}) FROM baseline) + 1e-9)"""


def _drift_evidence_query(production_query: str, compared: str = "round({}, 9)") -> str:
    """Build a subquery of production drift metrics, signals and the decision per ``group_key``."""
    return f"""(
    SELECT *, coalesce({compared.format("oov_shift")} > 1, false) AS oov_shifted,
           {compared.format("mean_oov")} > 0.35 AS oov_high,
           coalesce({compared.format("words_shift")} > 1, false) AS length_shifted,
           {compared.format("mean_confidence")} < 0.5 AS confidence_low,
           top_class_pct > 80 AS mix_skewed,
           oov_shifted::INT + oov_high::INT + length_shifted::INT + confidence_low::INT
               + mix_skewed::INT AS triggered,
           CASE triggered WHEN 0 THEN 'no_retrain' WHEN 1 THEN 'monitor'
                          WHEN 2 THEN 'collect_more_data' ELSE 'retrain' END AS decision
    FROM (SELECT group_key, count(*) AS requests, {_standardized_mean_shift("n_words")} AS words_shift,
                 {_standardized_mean_shift("n_chars")} AS chars_shift, {_standardized_mean_shift("oov_rate")} AS oov_shift,
                 avg(oov_rate) AS mean_oov, avg(confidence) AS mean_confidence,
                 100.0 * max(class_rows) / count(*) AS top_class_pct
          FROM (SELECT *, count(*) OVER (PARTITION BY group_key, sentiment) AS class_rows
                FROM ({production_query}))
          GROUP BY group_key))"""


_OVERALL_EVIDENCE = _drift_evidence_query(
    "SELECT *, 'all' AS group_key FROM prediction_log", compared="{}"
)

ANALYZE_DRIFT = f"""{_BASELINE_CTE}
SELECT (SELECT count(*) FROM baseline) AS n_train, requests AS n_logged,
       * EXCLUDE (group_key, requests)
FROM {_OVERALL_EVIDENCE}
"""

RETRAINING_EVIDENCE = f"""{_BASELINE_CTE}, overall AS {_OVERALL_EVIDENCE}""" + "UNION ALL".join(
    f"""
SELECT '{signal}' AS signal, '{metric}' AS measure, max({metric}) AS observed_value,
       '{direction}' AS fires_when, {threshold}::DOUBLE AS limit_value,
       coalesce(bool_or({signal}), false) AS fired
FROM overall
"""
    for signal, metric, direction, threshold in (
        ("oov_shifted", "oov_shift", "above", 1),
        ("oov_high", "mean_oov", "above", 0.35),
        ("length_shifted", "words_shift", "above", 1),
        ("confidence_low", "mean_confidence", "below", 0.5),
        ("mix_skewed", "top_class_pct", "above", 80),
    )
)

NUMERIC_DRIFT = _BASELINE_CTE + "UNION ALL".join(f"""
SELECT '{feature}' AS feature, (SELECT avg({feature}) FROM baseline) AS train_mean,
       (SELECT stddev_samp({feature}) FROM baseline) AS train_std, avg({feature}) AS prod_mean,
       stddev_samp({feature}) AS prod_std, {_standardized_mean_shift(feature)} AS shift_sigma,
       coalesce({_standardized_mean_shift(feature)} > 1, false) AS drifted
FROM prediction_log
""" for feature in ("n_words", "n_chars", "oov_rate"))

BASELINE_OOV_RATES = f"""
SELECT feature_id, unknown_words::INT AS unknown_words, distinct_unknown::INT AS distinct_unknown,
       oov AS oov_rate
FROM {_DOCUMENTS_WITH_OOV}
"""

TRAFFIC_BATCH_STATISTICS = f"""
SELECT traffic_batch, {TRAFFIC_MEANS}, max(logged_at) AS last_logged_at
FROM prediction_log WHERE traffic_batch IS NOT NULL GROUP BY traffic_batch
"""

DRIFT_BY_TRAFFIC_BATCH = f"""{_BASELINE_CTE}
SELECT group_key AS traffic_batch, requests, mean_oov, mean_confidence, oov_shift, words_shift,
       triggered, decision
FROM {_drift_evidence_query("SELECT *, traffic_batch AS group_key FROM prediction_log")}
WHERE group_key IS NOT NULL
"""

DAILY_DRIFT_TREND = f"""{_BASELINE_CTE},
dated AS (SELECT *, {utc_date("logged_at")} AS log_day FROM prediction_log)
SELECT log_day, day_rows, requests AS week_rows, mean_oov, oov_shift, triggered, decision
FROM (SELECT log_day, count(*) AS day_rows FROM dated GROUP BY log_day)
JOIN {_drift_evidence_query("SELECT *, log_day + unnest([0, 1, 2, 3, 4, 5, 6]) AS group_key FROM dated")}
  ON group_key = log_day
"""
