"""Data quality jobs that validate delivered data for training and write validation reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, max_by, size, split, struct, when

from sentimill import reports
from sentimill.execution import cached, run_in_parallel, materialize
from sentimill.functions.rules import failed_rules, quarantine_rules
from sentimill.operators.parsing import split_lines
from sentimill.operators.quality import (
    compute_line_quality_flags,
    compute_review_quality_flags,
    schema_errors,
    split_by_validity,
    summarize_quality,
)
from sentimill.sources.literal_rows import create_dataframe
from sentimill.sources.location import Location
from sentimill.sources.sinks import (
    publish_table,
    overwrite_table,
    partition_overwrite_writer,
)
from sentimill.sources.tables import (
    CLEANED_REVIEWS,
    RAW_REVIEWS,
    REQUIRED_COLUMNS,
    VALID_REVIEWS,
    read_reviews_as_stored,
    read_table,
)
from sentimill.sources.workspace import resolve_output_folder

LISTED_ERRORS = 10
LISTED_EXAMPLES = 5

SUPERSEDED = "superseded"

_ISSUE_COUNTS = (
    "schema_error_rows",
    "missing_cells",
    "duplicates",
    "non_ascii_rows",
    "short_outliers",
    "long_outliers",
)
_VERDICT = ("status", "review_recommended")


def validate_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw reviews and return one row with issue counts and the validation status.

    Any schema violation sets the status to FAILED. Missing values, duplicate IDs and length outliers
    only flag the data for manual review. Reports are written to ``reports/validation/raw_reviews``.
    """
    reviews = read_reviews_as_stored(spark, data_dir, REQUIRED_COLUMNS)
    return _validate_reviews(
        reviews, RAW_REVIEWS, resolve_output_folder(spark, output_dir)
    )


def validate_labelled_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate a tab-separated file of reviews and labels, as ``validate_reviews`` does for CSV.

    The schema is strict: any line with a third field fails the whole file. Reports are written to
    ``reports/validation/labelled_lines``.
    """
    lines_df = split_lines(read_table(spark, data_dir, "labelled_lines"))
    return _validate_and_report(
        compute_line_quality_flags(lines_df),
        source="labelled_lines",
        types=dict(lines_df.select("review", "label").dtypes),
        out=resolve_output_folder(spark, output_dir),
        columns=["n_rows", "malformed_lines", *_ISSUE_COUNTS, "imbalanced", *_VERDICT],
    )


def validation_status_by_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    data_version: int | None = None,
) -> DataFrame:
    """Validate each delivery independently, so that an invalid one does not block the others.

    Writes one JSON report per delivery under ``reports/validation/deliveries``. If ``data_version``
    is set, only that delivery is validated and only its report partition is overwritten.
    """
    reviews = read_reviews_as_stored(
        spark, data_dir, ["data_version", *REQUIRED_COLUMNS]
    )
    if data_version is not None:
        reviews = reviews.where(col("data_version") == data_version)
    with cached(compute_review_quality_flags(reviews, "data_version")) as flags_df:
        summary_df = materialize(summarize_quality(flags_df, ["data_version"]))
    report_dir = (
        resolve_output_folder(spark, output_dir)
        / "reports"
        / "validation"
        / "deliveries"
    )
    partition_overwrite_writer(summary_df, "data_version").json(report_dir.uri)
    count_cols = (
        "n_rows",
        "schema_error_rows",
        "missing_cells",
        "duplicates",
        "outliers",
    )
    return summary_df.select("data_version", *count_cols, *_VERDICT)


def quarantine_invalid_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the raw reviews into ``valid_reviews`` and ``quarantined_reviews``.

    Each input row is written to exactly one table. Returns the quarantined rows' keys and reasons.
    """
    out = resolve_output_folder(spark, output_dir)
    reviews = read_reviews_as_stored(
        spark, data_dir, ["data_version", *REQUIRED_COLUMNS]
    )
    valid_df, invalid_df = split_by_validity(reviews)
    quarantined_df, _ = run_in_parallel(
        spark,
        [
            lambda: overwrite_table(invalid_df, out / "quarantined_reviews"),
            lambda: overwrite_table(valid_df, out / VALID_REVIEWS),
        ],
    )
    n_reasons = size(split("reasons", ",")).alias("n_reasons")
    return quarantined_df.select(
        "row_no", "data_version", "review_id", "reasons", n_reasons
    )


def clean_and_revalidate_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop invalid reviews, deduplicate, and return "before" and "after" validation summary rows.

    The latest valid row per review ID is published unchanged to a new version of
    ``cleaned_reviews``. All other rows are published with their removal reasons to a new version of
    ``removed_reviews``. Each stage has its own directory under ``reports/validation``.
    """
    out = resolve_output_folder(spark, output_dir)
    reviews = read_reviews_as_stored(
        spark, data_dir, ["data_version", *REQUIRED_COLUMNS]
    )
    reasons = failed_rules(quarantine_rules())
    latest_row = max_by(struct("*"), struct("data_version", "row_no")).alias("row")
    deduplicated_df = (
        reviews.where(reasons == "")
        .groupBy("review_id")
        .agg(latest_row)
        .select("row.*")
    )
    cleaned_df = publish_table(deduplicated_df, out / CLEANED_REVIEWS)

    rejected_df = reviews.join(cleaned_df.select("row_no"), "row_no", "left_anti")
    with_reasons_df = rejected_df.withColumn(
        "reasons", when(reasons == "", SUPERSEDED).otherwise(reasons)
    )
    removed_df, before_df, after_df = run_in_parallel(
        spark,
        [
            lambda: publish_table(with_reasons_df, out / "removed_reviews"),
            lambda: _validate_reviews(reviews, RAW_REVIEWS, out),
            lambda: _validate_reviews(cleaned_df, CLEANED_REVIEWS, out),
        ],
    )
    is_superseded = col("reasons") == SUPERSEDED
    removed_counts = removed_df.agg(
        count_if(~is_superseded), count_if(is_superseded)
    ).first()
    return _build_stage_summary(before_df, "before", 0, 0).unionByName(
        _build_stage_summary(after_df, "after", *removed_counts)
    )


def _build_stage_summary(
    summary_df: DataFrame, stage: str, n_invalid: int, n_superseded: int
) -> DataFrame:
    return summary_df.select(
        lit(stage).alias("stage"),
        lit(n_invalid).cast("bigint").alias("n_invalid"),
        lit(n_superseded).cast("bigint").alias("n_superseded"),
        "*",
    )


def _validate_reviews(reviews: DataFrame, source: str, out: Location) -> DataFrame:
    columns = ["n_rows", *_ISSUE_COUNTS, "n_classes", "imbalanced", *_VERDICT]
    return _validate_and_report(
        compute_review_quality_flags(reviews),
        source,
        dict(reviews.dtypes),
        out,
        columns,
    )


def _validate_and_report(
    quality_flags_df: DataFrame,
    source: str,
    types: Mapping[str, str],
    out: Location,
    columns: Sequence[str],
) -> DataFrame:
    """Run all checks, write the JSON and text reports, and return the selected summary columns."""
    with cached(quality_flags_df) as flags_df:
        summary_df = summarize_quality(flags_df)
        errors_df = (
            schema_errors(flags_df)
            .orderBy("position", "rule_name")
            .limit(LISTED_ERRORS)
        )
        non_ascii_df = (
            flags_df.where("non_ascii").select("position").orderBy("position")
        )
        (summary_row,), first_errors, non_ascii_examples = run_in_parallel(
            out.spark,
            [
                summary_df.collect,
                errors_df.collect,
                non_ascii_df.limit(LISTED_EXAMPLES).collect,
            ],
        )

    issues = reports.build_validation_issues(
        summary_row, first_errors, [row.position for row in non_ascii_examples]
    )
    report_dir = out / "reports" / "validation" / source
    (report_dir / "issues.json").write_json(issues)
    (report_dir / "report.txt").write_text(
        reports.render_validation_report(source, types, issues)
    )
    return create_dataframe(
        out.spark, [summary_row.asDict()], summary_df.select(*columns).schema
    )
