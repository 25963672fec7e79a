"""DuckDB SQL equivalents of the model analysis jobs."""

from sentimill.plans.shared_sql import (
    IS_ACCEPTED,
    ACCEPTED_REQUESTS,
    GOLDEN_CASES,
    REJECTION_REASONS,
    WORDS,
    count_where,
    scored_documents,
    select_model_terms,
    utc_date,
    weights,
)

EVALUATE_GOLDEN_SET = f"""
SELECT count(*) AS total, {count_where("ok AND predicted = expected_sentiment")} AS passed,
       {count_where("ok AND predicted IS DISTINCT FROM expected_sentiment")} AS misclassified,
       {count_where("NOT ok")} AS rejected, passed / nullif(total, 0) AS accuracy,
       avg(2 * abs(p - 0.5)) FILTER (WHERE ok) AS avg_confidence,
       avg(oov) FILTER (WHERE ok) AS avg_oov,
       CASE WHEN passed = total THEN 'success' ELSE 'partial' END AS status
FROM (SELECT *, {IS_ACCEPTED} AS ok FROM {scored_documents(GOLDEN_CASES, "deployed")})
"""

FAILING_GOLDEN_CASES = f"""
SELECT case_id, expected_sentiment, CASE WHEN ok THEN predicted END AS predicted_sentiment,
       CASE WHEN ok THEN 2 * abs(p - 0.5) END AS confidence, CASE WHEN ok THEN oov END AS oov_rate,
       CASE WHEN ok THEN '' ELSE {REJECTION_REASONS} END AS reasons
FROM (SELECT *, {IS_ACCEPTED} AS ok FROM {scored_documents(GOLDEN_CASES, "deployed")})
WHERE NOT ok OR predicted IS DISTINCT FROM expected_sentiment
"""

COMPARE_CANDIDATE_MODEL = f"""
WITH requests AS {ACCEPTED_REQUESTS}
SELECT d.traffic_batch, count(*) AS n_requests,
       {count_where("d.p > 0.5")} AS deployed_positive,
       {count_where("c.p > 0.5")} AS candidate_positive,
       {count_where("d.p <= 0.5 AND c.p > 0.5")} AS to_positive,
       {count_where("d.p > 0.5 AND c.p <= 0.5")} AS to_negative,
       avg(abs(c.p - d.p)) AS mean_abs_change
FROM {scored_documents("requests", "deployed")} d JOIN {scored_documents("requests", "candidate")} c USING (id)
GROUP BY d.traffic_batch
"""

EXPLAIN_PREDICTIONS = f"""
SELECT id AS request_id,
       (row_number() OVER (PARTITION BY id ORDER BY abs(weight * coef) DESC, term))::INT
           AS term_rank,
       term, weight * coef AS contribution
FROM {weights(ACCEPTED_REQUESTS, select_model_terms("deployed"))} QUALIFY term_rank <= 3
"""

MINMAX_DECISION_SCORES = f"""
SELECT case_id, z AS decision_score,
       (z - min(z) OVER ()) / (max(z) OVER () - min(z) OVER () + 1e-8) AS scaled_score
FROM {scored_documents(GOLDEN_CASES, "deployed")}
"""

RESCORE_PREDICTION_LOG = f"""
WITH history AS (SELECT *, log_id AS id, {WORDS} AS words FROM prediction_log)
SELECT log_id, {utc_date("logged_at")} AS log_day, p AS new_probability, predicted AS new_sentiment,
       oov AS new_oov_rate, predicted <> sentiment AS changed
FROM {scored_documents("history", "deployed")}
"""
