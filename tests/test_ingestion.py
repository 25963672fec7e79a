"""Tests for reading and writing review files."""

import csv
import io
import random

import pytest

from sentimill.errors import ConfigurationError, MalformedFileError, MissingInputError
from sentimill.functions.text import MISSING_MARKERS
from sentimill.plans import ingestion
from sentimill.sources.review_files import read_review_csv
from sentimill.sources.sinks import read_published
from sentimill.sources.tables import REQUIRED_COLUMNS, REVIEW_COLUMNS, read_table
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.tables import at, load_rows, write_tables

HEADER = "review_id,title,review_text,sentiment"

# Synthetic malformed files, each paired with its expected rejection reason.
INVALID_FILES = [
    (None, "empty_file"),
    ("", "empty_file"),
    ("\N{BYTE ORDER MARK}\r\n\n", "empty_file"),
    (f'{HEADER}\n1,t,"cut off', "broken_quoting"),
    (f'{HEADER}\n1,"t"x,b,0', "broken_quoting"),
    (f'{HEADER}\n1,a 5" or 6" lamp,b,0', "broken_quoting"),
    ("review_id,title,review_text,Sentiment\n1,t,b,0", "missing_columns"),
    (f"{HEADER}\n1,t,b,0\n2,t,b,0,", "too_many_fields"),
]


def make_uploads(texts, first_id=0):
    return [
        {
            "upload_id": upload_id,
            "file_name": "f.csv",
            "uploaded_at": at(upload_id),
            "file_text": text,
        }
        for upload_id, text in enumerate(texts, first_id)
    ]


def parse_csv(text):
    try:
        return [
            row for row in csv.reader(io.StringIO(text, newline=""), strict=True) if row
        ]
    except csv.Error:
        return []


def strip_bom(upload):
    return (upload["file_text"] or "").removeprefix("\N{BYTE ORDER MARK}")


def expected_records(upload):
    header, *records = parse_csv(strip_bom(upload)) or [[]]
    if set(REQUIRED_COLUMNS) - set(header) or any(
        len(row) > len(header) for row in records
    ):
        return
    for record_no, row in enumerate(records, 1):
        padded = row + [""] * len(header)
        values = [
            padded[header.index(name)] if name in header else None
            for name in REVIEW_COLUMNS
        ]
        yield upload["upload_id"], record_no, *values


def random_csv_file(rng):
    """Generate synthetic CSV text with edge-case values and varying field counts."""

    def random_field():
        parts = [*'a ,"\\é😀', "\n", "\r\n", "NA"]
        return "".join(rng.choices(parts, k=rng.randrange(5)))

    header = [*REQUIRED_COLUMNS, *rng.sample(["rating", "title", "", "extra"], 2)]
    rng.shuffle(header)
    buffer = io.StringIO(newline="")
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    widths = rng.choices([0, 1, 3, 6, 6, 6, 6, 7], k=rng.randrange(5))
    writer.writerows(
        [header, *([random_field() for _ in range(width)] for width in widths)]
    )
    return buffer.getvalue()


def test_upload_parsing_matches_csv_module(spark, large_data, data):
    rng = random.Random(4)
    rows = load_rows(large_data, "review_uploads")
    rows += make_uploads(random_csv_file(rng) for _ in range(500))
    result_df = ingestion.ingest_review_uploads(
        spark, write_tables(data, review_uploads=rows)
    )
    assert_same_rows(
        result_df, [record for row in rows for record in expected_records(row)]
    )


def test_large_upload_with_escaped_quotes_is_not_truncated(spark, data):
    text = f'{HEADER}\n0,t,"{'a""' * 100_000}",1\n' + '1,"t",b,0\n' * 50_000
    write_tables(data, review_uploads=make_uploads([text]))
    records_df = ingestion.ingest_review_uploads(spark, data)
    assert records_df.count() == 50_001
    assert records_df.where("record_no = 1").first().review_text == 'a"' * 100_000


def test_invalid_uploads_are_quarantined_and_reruns_are_incremental(spark, data, out):
    valid_csv = f"{HEADER}\n1,t,b,0\n1,t,b,0"
    write_tables(
        data,
        review_uploads=make_uploads([*(text for text, _ in INVALID_FILES), valid_csv]),
    )
    assert ingestion.ingest_review_uploads(spark, data, out).count() == 2

    write_tables(data, review_uploads=make_uploads([valid_csv], first_id=100))
    assert ingestion.ingest_review_uploads(spark, data, out).count() == 4
    rejected_df = spark.read.parquet(str(out / "rejected_uploads"))
    assert_same_rows(rejected_df.select("file_text", "reason"), INVALID_FILES)


def test_header_check_matches_csv_module(spark, large_data, data):
    edge_cases = [
        f'\n\r\n{HEADER},,title\r\nbroken"',
        '"title\nx",sentiment',
        " title,review_text",
        ",",
    ]
    rows = load_rows(large_data, "review_uploads") + make_uploads(
        edge_cases + [t for t, _ in INVALID_FILES]
    )

    def expected_row(upload):
        lines = filter(None, strip_bom(upload).replace("\r\n", "\n").split("\n"))
        header = next(iter(parse_csv(next(lines, ""))), [])
        missing_cols = [name for name in REQUIRED_COLUMNS if name not in header]
        n_extra = sum(name not in REQUIRED_COLUMNS for name in header)
        validity_flags = (not missing_cols, missing_cols in ([], ["review_id"]))
        return (
            upload["upload_id"],
            len(header),
            ",".join(missing_cols),
            n_extra,
            *validity_flags,
        )

    result_df = ingestion.upload_header_check(
        spark, write_tables(data, review_uploads=rows)
    )
    assert_same_rows(result_df, map(expected_row, rows))


def test_malformed_lines_are_quarantined_with_raw_text(spark, odd_data, out):
    ingestion.parse_labelled_lines(spark, odd_data, out)
    malformed_df = read_published(spark, out / "malformed_lines").select("line_text")
    assert_same_rows(malformed_df, [("\t\t",), ("a\t1\textra",)])


def test_trimmed_file_preserves_values_and_is_overwritten_on_rerun(
    spark, odd_data, out
):
    ingestion.trim_review_file(spark, odd_data, out)
    trimmed_df = ingestion.trim_review_file(spark, odd_data, out, limit=20)
    (file,) = (out / "trimmed_reviews").glob("*.csv")
    header, *records = parse_csv(file.read_bytes().decode())
    assert header == trimmed_df.columns
    expected = [
        ["" if cell is None else str(cell) for cell in row]
        for row in collect_rows(trimmed_df)
    ]
    assert records == expected
    assert [record[0] for record in records] == [str(index) for index in range(20)]


def test_csv_blanks_and_missing_markers_are_null_only_when_enabled(spark, tmp_path):
    file = tmp_path / "reviews.csv"
    file.write_text(f',{HEADER}\n0,a,,"two\nlines, ""quoted""",1\n1,b,NA, padded ,\n')
    assert_same_rows(
        read_review_csv(spark, str(file)).drop("reviewer_name"),
        [
            (1, "a", None, "", 'two\nlines, "quoted"', "1"),
            (2, "b", None, "NA", " padded ", ""),
        ],
    )
    nullified_df = read_review_csv(spark, str(file), markers_as_null=True)
    assert_same_rows(
        nullified_df.select("title", "sentiment"), [(None, "1"), (None, None)]
    )


def test_csv_headers_must_match_across_files_ignoring_bom(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"{HEADER}\r\n1,t,b,0\r\n".encode("utf-8-sig"))
    (tmp_path / "b.csv").write_text(f"{HEADER}\n2,t,b,1\n")
    combined_df = read_review_csv(spark, str(tmp_path))
    assert_same_rows(
        combined_df["record_no", "review_id", "sentiment"],
        [(1, "1", "0"), (2, "2", "1")],
    )

    (tmp_path / "c.csv").write_text("title,review_id,review_text,sentiment\nt,3,b,0\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_review_csv(spark, str(tmp_path))


# Synthetic records that are intentionally malformed.
@pytest.mark.parametrize(
    ("records", "reason"),
    [
        (
            "1,t,fine,0\n2,t,good at first, then it broke,0\n",
            "too_many_fields: record 2",
        ),
        ('1,t,"two\r\nlines",0,\r\n', "too_many_fields: record 1"),
        ('1,t,a,0\n2,t,"open,0\n3,t,c,0\n4,t,d,0\n', "broken_quoting"),
        ('1,t,a,"0\n2,t,b,0\n', "broken_quoting"),
        ('1,t,"open,0\n2,t,"open too,0\n', "broken_quoting"),
        ('1,t,"closed" early,0\n', "broken_quoting"),
    ],
)
def test_malformed_csv_is_rejected_without_partial_write(
    spark, tmp_path, data, records, reason
):
    file = tmp_path / "reviews.csv"
    file.write_text(f"{HEADER}\n{records}", newline="")
    with pytest.raises(MalformedFileError, match=rf"reviews.csv \({reason}"):
        ingestion.load_review_delivery(spark, data, csv_path=str(file), data_version=1)
    assert not data.exists()


def test_short_csv_record_is_padded_with_empty_strings(spark, tmp_path):
    file = tmp_path / "reviews.csv"
    file.write_text(f'{HEADER}\n1,"a,b,c,d"\n2,t,b,0')
    records_df = read_review_csv(spark, str(file))
    assert_same_rows(records_df["title", "sentiment"], [("a,b,c,d", ""), ("t", "0")])


@pytest.mark.parametrize("markers_as_null", [False, True])
def test_reviews_written_by_csv_module_round_trip(
    spark, sample_data, tmp_path, markers_as_null
):
    rows = load_rows(sample_data, "raw_reviews")
    records = [[row[name] or "" for name in REVIEW_COLUMNS] for row in rows]
    with open(tmp_path / "reviews.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([REVIEW_COLUMNS, *records])

    null_markers = ("", *MISSING_MARKERS) if markers_as_null else ()
    expected = [
        (record_no, *(None if field in null_markers else field for field in record))
        for record_no, record in enumerate(records, 1)
    ]
    assert_same_rows(read_review_csv(spark, str(tmp_path), markers_as_null), expected)


def test_csv_missing_required_columns_is_rejected(spark, tmp_path):
    file = tmp_path / "reviews.csv"
    file.write_text("review_id,review_text\n1,fine\n")
    with pytest.raises(MissingInputError, match="sentiment, title"):
        read_review_csv(spark, str(file))


def test_deliveries_are_numbered_in_order_and_append_only(spark, tmp_path, data):
    def load_delivery(data_version, *review_ids):
        file = tmp_path / "delivery.csv"
        file.write_text(
            "\n".join([HEADER, *(f"{review_id},t,b,0" for review_id in review_ids)])
        )
        ingestion.load_review_delivery(
            spark, data, csv_path=str(file), data_version=data_version
        )

    load_delivery(1, "a", "b")
    load_delivery(2, "z", "y")
    with pytest.raises(ConfigurationError, match="already"):
        load_delivery(1, "c")
    raw_df = read_table(spark, data, "raw_reviews").orderBy("row_no")
    assert collect_rows(raw_df["data_version", "review_id"]) == [
        (1, "a"),
        (1, "b"),
        (2, "z"),
        (2, "y"),
    ]


def test_lines_are_numbered_in_file_order(spark, tmp_path, data, many_partitions):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "a.txt").write_bytes(b"one\t1\r\n\r\ntwo\rstill two\t0\r\n")
    (input_dir / "b.txt").write_bytes(b"a much longer third line, in a larger file\t1")
    lines_df = ingestion.load_labelled_file(spark, data, text_path=str(input_dir))
    expected_lines = [
        "one\t1",
        "",
        "two\rstill two\t0",
        "a much longer third line, in a larger file\t1",
    ]
    assert_same_rows(lines_df, enumerate(expected_lines, 1))
