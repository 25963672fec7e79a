"""DuckDB reference SQL for the scoring streams' predictions after all input is processed."""

from sentimill.plans.shared_sql import (
    ACCEPTED_REQUESTS,
    TEXT_FEATURES,
    scored_documents,
)

SCORE_REVIEWS_STREAM = f"""
SELECT request_id, sent_at, traffic_batch, {TEXT_FEATURES}, predicted AS sentiment,
       p AS positive_probability, 2 * abs(p - 0.5) AS confidence, oov AS oov_rate
FROM {scored_documents(ACCEPTED_REQUESTS, "deployed")}
"""

PROMOTE_MODEL_AND_RESUME = "UNION ALL".join(f"""
SELECT request_id, '{model_name}' AS model_name, p AS positive_probability, predicted AS sentiment
FROM {scored_documents(ACCEPTED_REQUESTS, model_name)}
WHERE sent_at {operator} (SELECT frozen_at FROM model_store WHERE model_name = 'candidate')
""" for model_name, operator in (("deployed", "<"), ("candidate", ">=")))
