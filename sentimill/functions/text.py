"""Text cleaning and tokenization expressions.

``words`` is the only place where review text is cleaned. Feature engineering, batch scoring and
stream scoring all use it, which prevents training-serving skew in preprocessing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sha2,
    size,
    unhex,
    when,
)

# Placeholder strings that spreadsheet and dataframe tools write for missing values.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with Unicode's White_Space property, and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a tag, or an unclosed "<" plus the remaining text, which the replacement restores.
# Consuming the remainder in one match keeps the search linear on texts with many unclosed "<".
_TAG_OR_UNCLOSED_REST = r"<(?:[^>]++>|([^>]*+)\z)"

_NOT_WHITE_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"
_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def concat_title_and_body(
    title: Column | str = "title", body: Column | str = "review_text"
) -> Column:
    """Concatenate title and body. Titles are included because they carry much of the sentiment."""
    return concat_ws(" ", title, body)


def words(text: Column | str) -> Column:
    """Lowercase the text, replace tags with spaces and extract a-z words. Null yields no words."""
    lowercased = lower(coalesce(text, lit("")))
    return split_clean_doc(regexp_replace(lowercased, _TAG_OR_UNCLOSED_REST, " $1"))


def split_clean_doc(clean_doc: Column | str = "clean_doc") -> Column:
    """Tokenize an already cleaned document into a-z words."""
    return regexp_extract_all(clean_doc, lit("[a-z]+"), 0)


def text_features(words_col: Column | str = "words") -> dict[str, Column]:
    """Return the cleaned document and length columns for the feature store and prediction log."""
    clean_doc = concat_ws(" ", words_col)
    return {
        "clean_doc": clean_doc,
        "n_words": size(words_col),
        "n_chars": length(clean_doc),
    }


def is_token(word: Column | str) -> Column:
    """Check whether a word is eligible for the vocabulary. Single letters are excluded."""
    return octet_length(word) > 1


def ngram_size(term_col: str = "term") -> Column:
    """Return 1 for a unigram and 2 for a bigram."""
    return when(col(term_col).contains(" "), 2).otherwise(1)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~regexp_like(text, lit(_NOT_WHITE_SPACE))


def has_non_ascii(text: Column | str) -> Column:
    """Check for characters above U+007F, which take more than one byte in UTF-8."""
    return coalesce(octet_length(text) > length(text), lit(False))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def is_missing_marker(text: Column) -> Column:
    """Check whether the field exactly matches one of ``MISSING_MARKERS``."""
    max_marker_length = max(map(len, MISSING_MARKERS))
    return (octet_length(text) <= max_marker_length) & text.isin(*MISSING_MARKERS)


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return when((text != "") & ~is_missing_marker(text), text)


def review_without_missing_markers() -> Column:
    """Concatenate the raw title and body, skipping empty fields and missing-value markers."""
    return concat_title_and_body(
        null_if_missing(col("title")), null_if_missing(col("review_text"))
    )


def pieces(text: Column | str) -> Column:
    """Split the text on whitespace, preserving punctuation."""
    return regexp_extract_all(text, lit(f"{_NOT_WHITE_SPACE}+"), 0)


def extract_ascii_words(text: Column | str) -> Column:
    """Extract lowercased words of three or more letters that contain only a-z.

    Unlike ``words``, this never splits a word: "café", "mk3" and "usb_c" are skipped.
    """
    pattern = rf"([a-z]{{3,}}+(?!{_WORD_CHARACTER}))|{_WORD_CHARACTER}++"
    return array_remove(regexp_extract_all(lower(text), lit(pattern), 1), "")


def fingerprint(*texts: Column | str) -> Column:
    """Compute a SHA-256 digest to avoid shuffling long texts. Null and empty hash differently."""
    length_prefixed = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    ]
    return unhex(sha2(concat(*length_prefixed), 256))
