"""DuckDB SQL equivalents of the training jobs that have a closed-form solution."""

from sentimill.plans.shared_sql import (
    GOLDEN_CASES,
    TRAINING_DOCUMENTS,
    fitted_vocabulary,
    weights,
)

BALANCED_CLASS_WEIGHTS = """
SELECT feature_id, sentiment, count(*) OVER (PARTITION BY sentiment) AS class_size,
       count(*) OVER () / (count(DISTINCT sentiment) OVER () * class_size) AS weight
FROM review_features WHERE sentiment IN (0, 1)
"""

_NAIVE_BAYES = f"""
WITH examples AS {TRAINING_DOCUMENTS},
vocabulary AS {fitted_vocabulary("examples", pairs=True, cap=20000)},
classes AS (
    SELECT sentiment, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
    FROM examples GROUP BY sentiment),
sums AS (
    SELECT sentiment, term, sum(weight) AS total
    FROM {weights("examples", "vocabulary")} JOIN examples USING (id) GROUP BY sentiment, term),
parameters AS (
    SELECT sentiment, term, coalesce(total, 0) AS weight_sum,
           ln((weight_sum + 1) / sum(weight_sum + 1) OVER (PARTITION BY sentiment)) AS log_prob,
           log_prior
    FROM (SELECT term, unnest([0, 1]) AS sentiment FROM vocabulary)
    JOIN classes USING (sentiment) LEFT JOIN sums USING (sentiment, term))
"""

TRAIN_NAIVE_BAYES = f"{_NAIVE_BAYES} SELECT * FROM parameters"

NAIVE_BAYES_GOLDEN_SCORES = f"""{_NAIVE_BAYES},
evidence AS (
    SELECT id AS case_id, sum((2 * sentiment - 1) * weight * log_prob) AS log_odds
    FROM {weights(GOLDEN_CASES, "vocabulary")} JOIN parameters USING (term) GROUP BY id)
SELECT case_id,
       1 / (1 + exp(-coalesce(log_odds, 0)
                    - (SELECT sum((2 * sentiment - 1) * log_prior) FROM classes)))
           AS positive_probability
FROM golden_reviews LEFT JOIN evidence USING (case_id)
WHERE (SELECT count(*) FROM classes) = 2
"""
