"""DuckDB SQL equivalents of the tracking jobs."""


def _param(name: str) -> str:
    return (
        f"max(text_value) FILTER (WHERE entry_kind = 'param' AND entry_name = '{name}')"
    )


def _metric(name: str) -> str:
    return f"max(metric_value) FILTER (WHERE entry_kind = 'metric' AND entry_name = '{name}')"


def _json_string(path: str) -> str:
    return f"CASE WHEN json_type(lineage, '{path}') = 'VARCHAR' THEN lineage ->> '{path}' END"


def _json_number(path: str) -> str:
    return f"""CASE WHEN json_type(lineage, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (lineage ->> '{path}')::DOUBLE END"""


def _json_integer(path: str) -> str:
    return f"""CASE WHEN json_type(lineage, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(lineage ->> '{path}' AS BIGINT) END"""


_PARSED_MODELS = """(
    SELECT model_name, coalesce(meta_json, legacy_meta_json) AS chosen,
           CASE WHEN json_valid(chosen) THEN CASE WHEN json_type(chosen) = 'OBJECT' THEN chosen END
           END AS lineage,
           CASE WHEN chosen IS NULL THEN 'missing' WHEN lineage IS NULL THEN 'corrupt' ELSE 'ok' END
               AS status
    FROM model_store)"""

_RUNS = f"""(
    WITH latest AS (
        SELECT * FROM run_records
        WHERE CASE entry_kind WHEN 'metric' THEN NOT isnan(metric_value)
                              ELSE text_value IS NOT NULL END
        QUALIFY 1 = row_number() OVER (
            PARTITION BY sweep_id, run_id, entry_kind, entry_name
            ORDER BY logged_at DESC, CASE entry_kind WHEN 'metric' THEN metric_value END DESC,
                     text_value DESC))
    SELECT *
    FROM (SELECT sweep_id, run_id, min(logged_at) AS started_at FROM run_records GROUP BY ALL)
    LEFT JOIN (SELECT sweep_id, run_id, {_param("run_name")} AS run_name,
                      {_param("model_type")} AS model_type, {_param("ngram_max")} AS ngram_max,
                      {_metric("vocab_size")} AS vocab_size, {_metric("accuracy")} AS accuracy,
                      {_metric("roc_auc")} AS roc_auc, {_metric("f1_score")} AS f1_score
               FROM latest GROUP BY sweep_id, run_id) USING (sweep_id, run_id))"""

EXPERIMENT_COMPARISON = f"""
SELECT sweep_id, run_id, run_name, model_type, ngram_max, vocab_size,
       round(accuracy, 3) AS accuracy, round(roc_auc, 3) AS roc_auc,
       round(f1_score, 3) AS f1_score, started_at
FROM {_RUNS}
"""

BEST_RUN_PER_SWEEP = f"""
SELECT sweep_id, count(*) OVER sweep AS n_runs, count(roc_auc) OVER sweep AS n_scored,
       CASE WHEN roc_auc IS NOT NULL THEN runs.run_id END AS run_id,
       CASE WHEN roc_auc IS NOT NULL THEN runs.run_name END AS run_name,
       roc_auc, roc_auc - lead(roc_auc) OVER ranking AS margin
FROM {_RUNS} runs
WINDOW sweep AS (PARTITION BY sweep_id),
       ranking AS (PARTITION BY sweep_id ORDER BY roc_auc DESC NULLS LAST, started_at, runs.run_id)
QUALIFY row_number() OVER ranking = 1
"""

LOAD_MODEL_LINEAGE = f"""
WITH models AS (
    SELECT model_name, status,
           CASE WHEN lineage IS NOT NULL
                THEN coalesce(nullif({_json_string("$.model_version")}, ''),
                              nullif({_json_string("$.run_id")}, ''), 'unknown') END AS served_version,
           {_json_string("$.run_id")} AS run_id, {_json_string("$.run_name")} AS run_name,
           {_json_string("$.model_type")} AS model_type, {_json_number("$.metrics.accuracy")} AS accuracy,
           {_json_number("$.metrics.roc_auc")} AS roc_auc, {_json_number("$.metrics.f1_score")} AS f1_score
    FROM {_PARSED_MODELS})
SELECT *, (SELECT count(*) FROM model_terms t WHERE t.model_name = m.model_name) AS n_terms,
       (SELECT count(*) FROM prediction_log WHERE model_version = served_version) AS n_predictions
FROM models m
"""

DESCRIBE_STORED_MODELS = f"""
SELECT *, vocab_size = n_terms AS vocab_matches
FROM (SELECT model_name, status, {_json_string("$.experiment_name")} AS experiment_name,
             {_json_string("$.trained_on")} AS trained_on, {_json_integer("$.vocab_size")} AS vocab_size,
             {_json_integer("$.ngram_max")} AS ngram_max, {_json_integer("$.max_features")} AS max_features,
             {_json_integer("$.random_state")} AS random_state,
             {_json_number("$.metrics.precision")} AS precision_score,
             {_json_number("$.metrics.recall")} AS recall_score,
             (SELECT count(*) FROM model_terms t WHERE t.model_name = m.model_name) AS n_terms
      FROM {_PARSED_MODELS} m)
"""
