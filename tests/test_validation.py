"""Tests for the reports and tables written by the validation and profiling jobs."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from sentimill.errors import MissingInputError
from sentimill.plans import validation
from sentimill.plans.features import build_feature_store
from sentimill.plans.profiling import profile_reviews
from sentimill.sources.tables import read_table
from tests.support.comparison import assert_same_rows
from tests.support.odd_rows import EDGE_CASE_TABLES
from tests.support.tables import review, write_tables


def read_issues(output_dir, source):
    return json.loads(
        (output_dir / "reports" / "validation" / source / "issues.json").read_text()
    )


def store_reviews(reviews_df, data_dir):
    reviews_df.write.parquet(str(data_dir / "raw_reviews.parquet"))
    return data_dir


def test_clean_reviews_pass_and_exactly_eighty_percent_is_not_imbalanced(
    spark, data, out
):
    write_tables(data, raw_reviews=[*map(review, range(4)), review(4, sentiment="1")])
    result = validation.validate_reviews(spark, data, out).first()
    assert result.status == "PASSED"
    assert not result.review_recommended and not result.imbalanced
    assert read_issues(out, "raw_reviews")["warnings"] == []


def test_report_lists_first_ten_errors_and_counts_remainder(spark, data, out):
    rows = [review(row_no, review_id="", sentiment="2") for row_no in range(6)]
    write_tables(
        data, raw_reviews=[*rows, review(6, title=None, review_text="It is nöt good.")]
    )
    validation.validate_reviews(spark, data, out)

    issues = read_issues(out, "raw_reviews")
    assert issues["schema_errors"]["by_rule"] == {"id_empty": 6, "label_not_binary": 6}
    assert len(issues["schema_errors"]["first"]) == 10
    assert issues["missing_values"] == {"title": 1}
    assert issues["non_ascii"] == {"rows": 1, "examples": [6]}
    assert "class '2' has 6 (85.71%)" in issues["warnings"][0]
    report = (out / "reports" / "validation" / "raw_reviews" / "report.txt").read_text()
    for line in (
        "FAILED",
        "row 4: label_not_binary",
        "and 2 others",
        "title: 1 (14.29%)",
    ):
        assert line in report
    assert "row_no: bigint" in report and "row 5:" not in report


def test_each_source_has_its_own_reports(spark, odd_data, out):
    validation.validate_reviews(spark, odd_data, out)
    validation.validate_labelled_text(spark, odd_data, out)
    assert read_issues(out, "raw_reviews")["n_rows"] == len(
        EDGE_CASE_TABLES["raw_reviews"]
    )
    issues = read_issues(out, "labelled_lines")
    assert (
        issues["schema_errors"]["by_rule"]["extra_columns"]
        == issues["malformed_lines"]
        == 2
    )
    assert issues["warnings"] == ["There are 4 label classes instead of two."]


@pytest.mark.parametrize(
    "job", [validation.validate_reviews, profile_reviews, build_feature_store]
)
def test_missing_table_or_column_raises(spark, odd_data, data, job):
    with pytest.raises(MissingInputError, match="raw_reviews"):
        job(spark, data)
    store_reviews(read_table(spark, odd_data, "raw_reviews").drop("title"), data)
    with pytest.raises(MissingInputError, match="title"):
        job(spark, data)


@pytest.mark.parametrize("file_name", ["a-first.parquet", "z-last.parquet"])
def test_required_columns_are_checked_in_every_file(spark, data, file_name):
    write_tables(data, raw_reviews=[review(1, title=None)])
    assert validation.validate_reviews(spark, data).first().status == "PASSED"

    table_dir = data / "raw_reviews.parquet"
    pq.write_table(
        pq.read_table(table_dir).drop_columns(["title", "rating"]),
        table_dir / file_name,
    )
    with pytest.raises(MissingInputError, match="required columns title$"):
        validation.validate_reviews(spark, data)


def test_extra_columns_are_allowed_and_their_nulls_counted(spark, tmp_path, data):
    reviews_df = read_table(
        spark, write_tables(tmp_path, raw_reviews=[review(1)]), "raw_reviews"
    )
    modified_df = reviews_df.drop("rating").withColumn(
        "shop.region", lit(None).cast("int")
    )
    result = validation.validate_reviews(
        spark, store_reviews(modified_df, data)
    ).first()
    assert (result.status, result.missing_cells) == ("PASSED", 1)


def test_revalidating_delivery_overwrites_only_its_report(spark, data, out):
    write_tables(data, raw_reviews=[review(1), review(2, data_version=2)])
    validation.validation_status_by_delivery(spark, data, out)
    write_tables(
        data, raw_reviews=[review(3), review(4, data_version=2, review_text="")]
    )
    validation.validation_status_by_delivery(spark, data, out, data_version=2)
    reports_df = spark.read.json(str(out / "reports" / "validation" / "deliveries"))
    expected = [(1, 1, "PASSED"), (2, 2, "FAILED")]
    assert_same_rows(reports_df.select("data_version", "n_rows", "status"), expected)


def test_each_input_row_is_validated_or_quarantined_exactly_once_after_rerun(
    spark, odd_data, out
):
    for _ in range(2):
        validation.quarantine_invalid_reviews(spark, odd_data, out)
    valid_df = spark.read.parquet(str(out / "valid_reviews"))
    quarantined_df = spark.read.parquet(str(out / "quarantined_reviews"))
    reviews_df = read_table(spark, odd_data, "raw_reviews")
    assert dict(valid_df.dtypes)["sentiment"] == "int"
    assert quarantined_df.drop("reasons").exceptAll(reviews_df).isEmpty()
    combined_df = valid_df.select("row_no").union(quarantined_df.select("row_no"))
    assert_same_rows(
        combined_df, [(row["row_no"],) for row in EDGE_CASE_TABLES["raw_reviews"]]
    )


def test_profiling_writes_summary_and_chart_data(spark, data, out):
    rows = [review(row_no, title=f"Title{row_no}") for row_no in range(6)]
    write_tables(data, raw_reviews=[*rows, review(6, title="NA", sentiment="1")])
    profile_reviews(spark, data, out)

    report_dir = out / "reports" / "profile"
    assert (report_dir / "sentiment_counts.csv").read_text().split()[1:] == [
        "Negative,6",
        "Positive,1",
    ]
    summary = (report_dir / "summary.txt").read_text()
    assert "Title4 It is not good." in summary and "Title5" not in summary
    assert "title: 1 (14.29%)" in summary and "good  7" in summary
