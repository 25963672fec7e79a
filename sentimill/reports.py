"""Human-readable reports built from small result sets that Spark has already aggregated."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Row

Sections = Mapping[str, Sequence[str]]

_RECOMMENDATION_MESSAGES = {
    "no_retrain": "Nothing has drifted; keep the model.",
    "monitor": "One signal alone is weak evidence; keep watching.",
    "collect_more_data": "Two signals agree; gather labelled reviews from current traffic.",
    "retrain": "Several signals agree. If a person approves, run retrain_and_compare.",
}

# How to interpret each drift signal when it is triggered.
_SIGNAL_DESCRIPTIONS = {
    "oov_shifted": "The share of unknown words is unlike that in training: wording has changed.",
    "oov_high": "The model ignores much of each review; top_unseen_words shows what it misses.",
    "length_shifted": "Reviews are far longer or shorter than in training; look for a new source.",
    "confidence_low": "Scores crowd around the boundary, where small changes flip the label.",
    "mix_skewed": "One label dominates: either opinion is one-sided, or scores have collapsed.",
}


def layout(title: str, sections: Sections) -> str:
    """Render a plain-text report with a title, section headings and indented section content."""
    blocks = [f"{title}\n{'=' * len(title)}"]
    for heading, lines in sections.items():
        blocks.append(
            "\n".join([heading, *(f"  {line}" for line in lines or ["none"])])
        )
    return "\n\n".join(blocks) + "\n"


def table(rows: Iterable[Row]) -> list[str]:
    """Format rows as column-aligned lines of text with a header."""
    rows = list(rows)
    if not rows:
        return []
    cells = [
        list(rows[0].asDict()),
        *([_format_cell(value) for value in row] for row in rows),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return ["  ".join(map(str.ljust, line, widths)).rstrip() for line in cells]


def format_count(count: int, total: int) -> str:
    """Format a count, including its percentage of ``total`` unless the total is zero."""
    return f"{count:,} ({count / total:.2%})" if total else f"{count:,}"


def build_validation_issues(
    summary: Row, first_errors: Sequence[Row], non_ascii_examples: Sequence[int]
) -> dict[str, Any]:
    """Build a machine-readable summary of the validation results."""
    warnings = []
    if summary.n_classes != 2:
        warnings.append(f"There are {summary.n_classes} label classes instead of two.")
    if summary.imbalanced:
        majority_count = format_count(summary.top_class_rows, summary.n_rows)
        warnings.append(
            f"The labels are imbalanced: class '{summary.top_class}' has {majority_count} rows."
        )
    return {
        "status": summary.status,
        "review_recommended": summary.review_recommended,
        "n_rows": summary.n_rows,
        "malformed_lines": summary.malformed_lines,
        "schema_errors": {
            "rows": summary.schema_error_rows,
            "by_rule": _nonzero_counts(summary.violations),
            "first": [error.asDict() for error in first_errors],
            "others": sum(summary.violations.values()) - len(first_errors),
        },
        "missing_values": _nonzero_counts(summary.nulls),
        "duplicates": summary.duplicates,
        "non_ascii": {
            "rows": summary.non_ascii_rows,
            "examples": list(non_ascii_examples),
        },
        "outliers": {"short": summary.short_outliers, "long": summary.long_outliers},
        "warnings": warnings,
    }


def render_validation_report(
    source: str, column_types: Mapping[str, str], issues: Mapping[str, Any]
) -> str:
    """Render the output of ``build_validation_issues`` as a plain-text report for a source."""
    n_rows = issues["n_rows"]
    errors = issues["schema_errors"]
    n_lines = n_rows + issues["malformed_lines"]
    first_errors = [
        f"row {error['position']}: {error['rule_name']}" for error in errors["first"]
    ]
    if errors["others"]:
        first_errors.append(f"and {errors['others']:,} others")
    recommendations = (
        ["A manual review is recommended."] if issues["review_recommended"] else []
    )
    examples = ", ".join(map(str, issues["non_ascii"]["examples"])) or "none"
    sections = {
        "Verdict": [issues["status"], *recommendations],
        "Size": [f"{n_rows:,} rows", f"{len(column_types)} columns"],
        "Column types": [f"{name}: {dtype}" for name, dtype in column_types.items()],
        "Schema errors by rule": _format_count_lines(errors["by_rule"], n_lines),
        "First schema errors": first_errors,
        "Missing values": _format_count_lines(issues["missing_values"], n_rows),
        "Duplicates": [format_count(issues["duplicates"], n_rows)],
        "Non-ASCII text": [
            format_count(issues["non_ascii"]["rows"], n_rows),
            f"first rows: {examples}",
        ],
        "Length outliers": _format_count_lines(issues["outliers"], n_rows),
        "Warnings": issues["warnings"],
    }
    return layout(f"Validation of {source}", sections)


def render_profile_report(
    profile: Row,
    columns: Sequence[str],
    label_counts: Sequence[Row],
    length_stats: Sequence[Row],
    top_words: Sequence[Row],
    first_rows: Sequence[Row],
) -> str:
    """Render a data profiling report for a set of reviews."""
    n_rows = profile.n_rows
    label_distribution = {
        "negative": profile.n_negative,
        "positive": profile.n_positive,
        "other numbers": n_rows
        - profile.n_negative
        - profile.n_positive
        - profile.missing_labels,
        "missing": profile.missing_labels,
    }
    sections = {
        "Size": [f"{n_rows:,} rows", f"{len(columns)} columns: {', '.join(columns)}"],
        "First rows": table(first_rows),
        "Duplicates": [format_count(profile.duplicates, n_rows)],
        "Missing values": _format_count_lines(profile.missing.asDict(), n_rows),
        "Non-ASCII text": [format_count(profile.non_ascii_rows, n_rows)],
        "Labels": _format_count_lines(label_distribution, n_rows),
        "Rows by label": [
            f"{label:g}: {format_count(count, n_rows)}" for label, count in label_counts
        ],
        "Characters and words per review": table(length_stats),
        "Most frequent words": table(top_words),
    }
    return layout("Profile of raw_reviews", sections)


def render_drift_report(
    recommendation: Row, tables: Mapping[str, Sequence[Row]]
) -> str:
    """Render the retraining recommendation, followed by a section for each supporting table."""
    sections = {
        "Recommendation": [
            f"{recommendation.decision} ({recommendation.triggered} of 5 signals)",
            _RECOMMENDATION_MESSAGES[recommendation.decision],
            "The signals use no true labels, so they cannot show that predictions are wrong.",
        ],
        "Signals that fired": [
            f"{name}: {description}"
            for name, description in _SIGNAL_DESCRIPTIONS.items()
            if recommendation[name]
        ],
        "Size": [
            f"{recommendation.n_train:,} training rows",
            f"{recommendation.requests:,} logged predictions",
        ],
        **{heading: table(rows) for heading, rows in tables.items()},
    }
    return layout("Drift of production traffic", sections)


def _nonzero_counts(counts: Mapping[str, int]) -> dict[str, int]:
    return {name: count for name, count in sorted(counts.items()) if count}


def _format_count_lines(counts: Mapping[str, int], total: int) -> list[str]:
    return [f"{name}: {format_count(count, total)}" for name, count in counts.items()]


def _format_cell(value: Any) -> str:
    if isinstance(value, float):
        return f"{value:.4f}"
    return "-" if value is None else " ".join(str(value).split())
