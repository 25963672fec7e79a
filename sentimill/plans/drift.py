"""Drift detection between logged traffic and training data. These jobs never trigger retraining."""

from hashlib import sha256

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    date_add,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from sentimill import reports
from sentimill.errors import NotEnoughDataError
from sentimill.execution import run_in_parallel, materialize, repartition_if_small
from sentimill.functions.arithmetic import ratio_or_zero, zero_if_null
from sentimill.functions.dates import utc_date
from sentimill.operators.documents import stored_documents
from sentimill.operators.drift import (
    SHIFT_NAMES,
    SIGNALS,
    TrafficSummary,
    class_mix,
    compare_features,
    unpivot_signals,
    feature_moments,
    tagged_traffic_statistics,
    traffic_sums,
    training_baseline,
    evaluate_drift,
)
from sentimill.operators.groups import union_all
from sentimill.operators.terms import term_counts
from sentimill.operators.vocabulary import Vocabulary
from sentimill.plans.log_reports import latency_percentiles
from sentimill.sources.literal_rows import create_dataframe
from sentimill.sources.location import Location
from sentimill.sources.model_registry import DEPLOYED, ModelRegistry
from sentimill.sources.sinks import publish_table
from sentimill.sources.tables import read_features, read_table
from sentimill.sources.versioned_table import VersionedTable
from sentimill.sources.workspace import resolve_output_folder

WEEK_DAYS = 7

# Maximum rows per table in the text report. The accompanying files contain all rows.
SHOWN_ROWS = 25

_VERDICT = ("triggered", "decision")
_SAVED_BASELINE = "oov_baseline"
_INPUTS = "_inputs.json"


def analyze_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate five drift signals over the full log and return a one-row retraining recommendation.

    Writes a text report to ``reports/drift`` along with its supporting tables: class distribution,
    latency percentiles and per-batch statistics. Raises ``NotEnoughDataError`` if the log is empty.
    """
    log_df = read_table(spark, data_dir, "prediction_log")
    baseline_df, traffic_summary, latency_df = run_in_parallel(
        spark,
        [
            lambda: materialize(_compute_baseline(spark, data_dir)),
            lambda: TrafficSummary(log_df),
            lambda: latency_percentiles(spark, data_dir),
        ],
    )
    if traffic_summary.sums().isEmpty():
        raise NotEnoughDataError(
            "The prediction log is empty; score some traffic first"
        )

    report_folder = resolve_output_folder(spark, output_dir) / "reports" / "drift"
    drift_df = evaluate_drift(traffic_summary.sums(), baseline_df)
    (drift_row,), feature_rows, class_mix_rows, latency_rows, batch_rows = (
        run_in_parallel(
            spark,
            [
                drift_df.collect,
                lambda: compare_features(
                    baseline_df, traffic_summary.moments()
                ).collect(),
                lambda: _write_report_table(
                    class_mix(traffic_summary.sums()),
                    report_folder / "class_mix",
                    "n_rows",
                ),
                lambda: _write_report_table(
                    latency_df, report_folder / "latency", "n_rows"
                ),
                lambda: _write_report_table(
                    traffic_summary.tagged_statistics(),
                    report_folder / "traffic_batches",
                    "requests",
                ),
            ],
        )
    )
    result_df = create_dataframe(spark, [drift_row.asDict()], drift_df.schema)
    report_tables = {
        "Evidence": unpivot_signals(result_df).collect(),
        "Training against production": feature_rows,
        "Predicted classes (- is the whole log)": class_mix_rows,
        "Latency in ms (- is the whole log)": latency_rows,
        "Largest traffic batches": batch_rows,
    }
    (report_folder / "report.txt").write_text(
        reports.render_drift_report(drift_row, report_tables)
    )
    return result_df.select(
        "n_train",
        col("requests").alias("n_logged"),
        *SHIFT_NAMES.values(),
        "mean_oov",
        "mean_confidence",
        "top_class_pct",
        *SIGNALS,
        *_VERDICT,
    )


def retraining_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed value and threshold for each of the five drift signals."""
    sums_df = traffic_sums(read_table(spark, data_dir, "prediction_log"))
    return unpivot_signals(evaluate_drift(sums_df, _compute_baseline(spark, data_dir)))


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean and stddev of text length and OOV rate between training and production."""
    log_df = read_table(spark, data_dir, "prediction_log")
    return compare_features(
        _compute_baseline(spark, data_dir), feature_moments(log_df, "prod")
    )


def baseline_oov_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each training document's out-of-vocabulary (OOV) rate under the deployed model.

    This is the baseline for production traffic. It is published to ``oov_baseline`` with the model
    version. Drift jobs that run on that folder reuse it instead of rescanning the training text,
    as long as the features and vocabulary are unchanged.
    """
    registry = ModelRegistry(spark, data_dir)
    vocabulary, model_version = run_in_parallel(
        spark,
        [lambda: registry.vocabulary(DEPLOYED), lambda: registry.version(DEPLOYED)],
    )
    features_df = read_features(spark, data_dir)
    documents_df = stored_documents(
        repartition_if_small(features_df, "feature_id"), "feature_id"
    )
    oov_occurrences = when(isnull("idf"), col("occurrences"))
    oov_rates_df = (
        term_counts(documents_df)
        .join(vocabulary.lookup("idf"), "term", "left")
        .groupBy("feature_id")
        .agg(
            zero_if_null(F.sum(oov_occurrences)).cast("int").alias("unknown_words"),
            count(oov_occurrences).cast("int").alias("distinct_unknown"),
            ratio_or_zero(F.sum(oov_occurrences), F.sum("occurrences")).alias(
                "oov_rate"
            ),
            lit(model_version).alias("model_version"),
        )
    )

    def write_baseline(path: str) -> None:
        oov_rates_df.write.parquet(path)
        (Location(spark, path) / _INPUTS).write_json(
            _compute_input_checksums(features_df, vocabulary)
        )

    table = VersionedTable(
        resolve_output_folder(spark, output_dir) / _SAVED_BASELINE, oov_rates_df.schema
    )
    return table.read(table.publish_files(write_baseline)).drop("model_version")


def traffic_batch_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count and mean metrics per traffic batch, excluding untagged traffic."""
    return tagged_traffic_statistics(read_table(spark, data_dir, "prediction_log"))


def drift_by_traffic_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate drift per traffic batch to identify which source is drifting."""
    group_cols = ["traffic_batch"]
    tagged_df = read_table(spark, data_dir, "prediction_log").where(
        isnotnull("traffic_batch")
    )
    drift_df = evaluate_drift(
        traffic_sums(tagged_df, group_cols),
        _compute_baseline(spark, data_dir),
        group_cols,
        rounded=True,
    )
    return drift_df.select(
        *group_cols,
        "requests",
        "mean_oov",
        "mean_confidence",
        "oov_shift",
        "words_shift",
        *_VERDICT,
    )


def daily_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drift metrics and the recommendation for each logged day's trailing 7-day window."""
    log_df = read_table(spark, data_dir, "prediction_log")
    daily_df = traffic_sums(log_df, [utc_date("logged_at").alias("day")])
    # Each day's sums contribute to the windows ending on that day and on each of the next six days.
    rolling_df = (
        daily_df.withColumn("age", explode(sequence(lit(0), lit(WEEK_DAYS - 1))))
        .withColumn("log_day", date_add("day", "age"))
        .withColumn("day_rows", when(col("age") == 0, col("requests")))
        .drop("day", "age")
    )
    drift_df = evaluate_drift(
        rolling_df, _compute_baseline(spark, data_dir), ["log_day"], rounded=True
    )
    week_rows = col("requests").alias("week_rows")
    return drift_df.where(col("day_rows") > 0).select(
        "log_day", "day_rows", week_rows, "mean_oov", "oov_shift", *_VERDICT
    )


def _compute_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = read_features(spark, data_dir)
    vocabulary = ModelRegistry(spark, data_dir).vocabulary(DEPLOYED)
    baseline_table = VersionedTable(
        Location(spark, str(data_dir)) / _SAVED_BASELINE, "oov_rate double"
    )
    if (
        baseline_table.newest()
        and (checksum_file := baseline_table.folder() / _INPUTS).exists()
    ):
        if checksum_file.read_json() == _compute_input_checksums(
            features_df, vocabulary
        ):
            return feature_moments(
                union_all([features_df, baseline_table.read()]), "train"
            )
    return training_baseline(
        repartition_if_small(features_df, "feature_id"), vocabulary
    )


def _compute_input_checksums(
    features: DataFrame, vocabulary: Vocabulary
) -> dict[str, object]:
    """Compute checksums of the baseline's inputs without reading the document text."""
    size_checksum = bit_xor(xxhash64("feature_id", "n_words", "n_chars"))
    return {
        "feature_files": sha256(
            "\n".join(sorted(features.inputFiles())).encode()
        ).hexdigest(),
        "feature_sizes": features.agg(size_checksum).first()[0],
        "terms": vocabulary.terms.agg(bit_xor(xxhash64("term"))).first()[0],
    }


def _write_report_table(rows: DataFrame, target: Location, size_col: str) -> list[Row]:
    """Write the full table and return its largest groups for the text report."""
    published_df = publish_table(rows, target)
    return (
        published_df.orderBy(desc(size_col), published_df.columns[0])
        .limit(SHOWN_ROWS)
        .collect()
    )
