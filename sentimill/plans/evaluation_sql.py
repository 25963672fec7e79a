"""DuckDB SQL equivalents of the exact (non-approximate) evaluation jobs."""

from sentimill.plans.shared_sql import count_where, ratio_or_zero

AUDITED_PREDICTIONS = """(
    SELECT *, positive_probability AS p, truth = 'positive' AS actual
    FROM prediction_log JOIN (
        SELECT log_id,
               first(expected_sentiment ORDER BY labelled_at DESC, expected_sentiment) AS truth
        FROM audit_labels WHERE expected_sentiment IN ('positive', 'negative') GROUP BY log_id
    ) USING (log_id))"""


def roc_auc_by(group_expr: str) -> str:
    """Build a subquery of class counts and ROC-AUC (Mann-Whitney rank sum) per ``group_key``."""
    return f"""(
    SELECT group_key, {count_where("actual")} AS n_positive,
           {count_where("NOT actual")} AS n_negative,
           (sum(mid_rank) FILTER (WHERE actual) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY group_key ORDER BY p)
                    + (count(*) OVER (PARTITION BY group_key, p) - 1) / 2 AS mid_rank
          FROM (SELECT *, {group_expr} AS group_key FROM {AUDITED_PREDICTIONS}))
    GROUP BY group_key)"""


CLASSIFICATION_METRICS = f"""
SELECT model_version, count(*) AS n_rows,
       {count_where("sentiment = 'positive' AND actual")} AS tp,
       {count_where("sentiment = 'positive' AND NOT actual")} AS fp,
       {count_where("sentiment <> 'positive' AND actual")} AS fn,
       {count_where("sentiment <> 'positive' AND NOT actual")} AS tn,
       (tp + tn) / n_rows AS accuracy, {ratio_or_zero("tp", "tp + fp")} AS precision_score,
       {ratio_or_zero("tp", "tp + fn")} AS recall_score,
       {ratio_or_zero("2 * tp", "2 * tp + fp + fn")} AS f1_score
FROM {AUDITED_PREDICTIONS} GROUP BY model_version
"""

ROC_AUC_BY_MODEL = f"""
SELECT group_key AS model_version, n_positive, n_negative, roc_auc
FROM {roc_auc_by("model_version")}
UNION ALL
SELECT NULL, coalesce(max(n_positive), 0), coalesce(max(n_negative), 0), max(roc_auc)
FROM {roc_auc_by("'all'")}
"""

THRESHOLD_SWEEP = f"""
SELECT DISTINCT model_version, p AS threshold, tp, fp,
       {ratio_or_zero("tp", "positives")} AS recall_score,
       {ratio_or_zero("fp", "negatives")} AS false_positive_rate,
       {ratio_or_zero("tp", "tp + fp")} AS precision_score
FROM (SELECT *, {count_where("actual")} OVER version AS positives,
             {count_where("NOT actual")} OVER version AS negatives,
             positives - {count_where("actual")} OVER up_to AS tp,
             negatives - {count_where("NOT actual")} OVER up_to AS fp
      FROM {AUDITED_PREDICTIONS}
      WINDOW version AS (PARTITION BY model_version),
             up_to AS (PARTITION BY model_version ORDER BY p))
"""

CALIBRATION_BINS = f"""
SELECT model_version, least(greatest(floor(10 * p), 0), 9)::INT AS bin_no, count(*) AS n_rows,
       {count_where("actual")} AS n_positive, avg(p) AS mean_probability,
       n_positive / n_rows AS positive_rate, avg((p - actual::INT) ** 2) AS brier_score
FROM {AUDITED_PREDICTIONS} GROUP BY model_version, bin_no
"""

ACCURACY_BY_ALERT = f"""
SELECT *, (n_rows - n_wrong) / n_rows AS accuracy,
       n_wrong / nullif(sum(n_wrong) OVER (), 0) AS error_share
FROM (SELECT oov_rate > 0.35 AS high_oov, confidence < 0.2 AS low_confidence, count(*) AS n_rows,
             {count_where("sentiment <> truth")} AS n_wrong
      FROM {AUDITED_PREDICTIONS} GROUP BY high_oov, low_confidence)
"""
