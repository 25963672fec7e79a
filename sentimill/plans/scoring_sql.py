"""DuckDB SQL equivalents of the production scoring jobs."""

from sentimill.plans.shared_sql import (
    IS_ACCEPTED,
    ACCEPTED_REQUESTS,
    REJECTION_REASONS,
    scored_documents,
)

REQUEST_QUARANTINE = f"""
SELECT request_id, traffic_batch, {REJECTION_REASONS} AS reasons, count(*) AS deliveries
FROM score_requests WHERE NOT {IS_ACCEPTED} GROUP BY ALL
"""

SCORE_REVIEWS_BATCH = f"""
SELECT request_id, traffic_batch, predicted AS sentiment, p AS positive_probability,
       2 * abs(p - 0.5) AS confidence, oov AS oov_rate
FROM {scored_documents(ACCEPTED_REQUESTS, "deployed")}
"""
