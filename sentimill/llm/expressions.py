"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    zip_with,
)


def empty_if_null(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(empty_if_null(text), lit(r"\S+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` refer to it."""
    return transform(array(value), lambda bound: body(bound))[0]


def merge_spans(spans: Column, key: Callable[[Column], Column] = lambda x: x) -> Column:
    """Merge overlapping or adjacent ``(start, end)`` spans and return them sorted.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]

        def has_gap_before(index: Column) -> Column:
            has_gap = key(get(starts, index)) > key(get(ends, index - 1))
            return coalesce(has_gap, lit(True))

        return zip_with(
            F.filter(starts, lambda _, index: has_gap_before(index)),
            F.filter(ends, lambda _, index: has_gap_before(index + 1)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return let(struct(starts.alias("starts"), ends.alias("ends")), merge)
