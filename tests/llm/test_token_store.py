"""Tests for directly addressable codes (DAC) and token store parity with the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sentimill.errors import ConfigurationError, MissingInputError
from sentimill.llm.dac import SegmentReader, encode_segment
from sentimill.llm.queries import WORD_TOKENIZER, stored_token_digests
from sentimill.llm.text_encoding import build_text_encoder
from sentimill.llm.token_store import TokenStore
from sentimill.llm.tokenizer_files import tokenizer_path
from tests.llm.rows import (
    EDGE_CASE_DOCS,
    documents,
    load_documents,
    with_conflicting_columns,
)
from tests.support.comparison import assert_same_rows, collect_rows

END = 7


def make_segment(values, read_sizes=None):
    content = b"before" + encode_segment(np.array(values, np.uint32))

    def read_at(n_bytes, offset):
        if read_sizes is not None:
            read_sizes.append(n_bytes)
        return content[offset : offset + n_bytes]

    return SegmentReader(read_at, len(b"before"))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def skewed_values():
    return np.minimum(np.random.default_rng(1).zipf(1.2, 20_480), 50_000).tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=70), st.data())
def test_segment_round_trips_arbitrary_ranges(values, data):
    start = data.draw(st.integers(0, len(values)))
    count = data.draw(st.integers(0, len(values) - start))
    assert (
        make_segment(values).read(start, count).tolist()
        == values[start : start + count]
    )


def test_random_access_reads_bounded_bytes(skewed_values):
    read_sizes = []
    segment = make_segment(skewed_values, read_sizes)
    for index in [*range(0, len(segment), 97), 511, 512, 513, len(segment) - 1]:
        read_sizes.clear()
        assert segment[index] == skewed_values[index]
        assert sum(read_sizes) < 160


def test_small_values_are_encoded_compactly(skewed_values):
    assert len(encode_segment(np.array(skewed_values))) < 1.3 * len(skewed_values)


def test_reader_rejects_out_of_range_reads_and_invalid_segments():
    with pytest.raises(IndexError):
        make_segment([1, 2]).read(1, 2)
    with pytest.raises(ValueError, match="No segment"):
        SegmentReader(lambda n_bytes, _: bytes(n_bytes))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_library_with_and_without_whitespace_removal(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encode = build_text_encoder(tokenizer.to_str().encode())
    edge_cases = [*" \t\n\x0b\x85\xa0'sΣİé\u0301\u200b1.", "'ll", "<|endoftext|>"]
    latin = st.text(st.characters(max_codepoint=255), max_size=6)
    fragments = st.sampled_from(edge_cases) | latin | st.text(max_size=4)

    @settings(deadline=None, database=None, max_examples=400)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1, max_size=4))
    def assert_matches_library(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts)).to_pylist() == expected

    assert_matches_library()


def test_sample_corpus_round_trips_in_order(
    spark, sample_data, many_partitions, ids_of, out
):
    expected, offset = [], 0
    for doc_id, text in sorted(load_documents(sample_data)):
        token_ids = np.array([*ids_of(text), 1], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_same_rows(stored_token_digests(spark, sample_data, out), expected)

    files = list(out.glob("token_store/tokens/*.dac"))
    assert len(files) > 1 and sum(file.stat().st_size for file in files) < 2 * offset


def test_edge_case_documents_are_stored_contiguously(
    spark, many_partitions, ids_of, out
):
    store = TokenStore(spark, out / "a folder")
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    store.write(docs_df, tokenizer_path(WORD_TOKENIZER), END)
    (out / "a folder" / "tokens" / "part-of-a-failed-attempt.dac").write_bytes(b"DAC1")

    keys, offsets, payloads = zip(
        *sorted(collect_rows(store.documents()), key=lambda row: row[1])
    )
    token_ids = [np.frombuffer(payload, "<u4").tolist() for payload in payloads]
    assert list(keys) == [
        None,
        None,
        *sorted(key for key, _ in EDGE_CASE_DOCS if key is not None),
    ]
    assert list(offsets) == np.cumsum([0, *map(len, token_ids[:-1])]).tolist()
    assert_same_rows(
        zip(keys, token_ids),
        [(key, [*ids_of(text), END]) for key, text in EDGE_CASE_DOCS],
    )

    spans = [
        (7, 50_000, 3),
        (7, 50_001, 1),
        (7, -2, 4),
        (4, 1, 99),
        (4, 9, 1),
        (404, 0, 1),
    ]
    requests = pa.table(list(zip(*spans)), names=["doc_id", "position", "length"])
    excerpts_df = store.excerpts(spark.createDataFrame(requests))
    actual = [
        (np.frombuffer(row.ids, "<u4").tolist(),) for row in excerpts_df.collect()
    ]
    long_doc = token_ids[keys.index(7)]
    assert_same_rows(
        actual,
        zip([long_doc[50_000:50_003], [long_doc[50_001]], long_doc[:2], [END], []]),
    )


def test_store_allows_empty_input_and_is_write_once(spark, out):
    store = TokenStore(spark, out)
    empty_df = documents(spark, [])
    with pytest.raises(MissingInputError, match="no tokenizer"):
        store.write(empty_df, str(out / "absent.json"), END)
    store.write(empty_df, tokenizer_path(WORD_TOKENIZER), END)
    assert store.documents().isEmpty()
    with pytest.raises(ConfigurationError, match="already"):
        store.write(empty_df, tokenizer_path(WORD_TOKENIZER), END)
