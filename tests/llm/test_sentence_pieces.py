"""Test that prefix-table encoding exactly matches the SentencePiece library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from sentimill.llm.queries import PIECE_MODEL, piece_digests
from sentimill.llm.sentence_pieces import (
    PrefixTableEncoder,
    decode_pieces,
    encode_pieces,
)
from sentimill.llm.tokenizer_files import tokenizer_path
from tests.llm.brute_force import digest
from tests.llm.rows import (
    EDGE_CASE_DOCS,
    documents,
    conflicting_columns_preserved,
    load_documents,
    with_conflicting_columns,
)
from tests.support.comparison import assert_same_rows

# Fragments with tied or overlapping merges, and characters that require byte fallback.
EDGE_CASE_FRAGMENTS = [
    *" ▁\n\t\x00aal=-*.0é漢😀\U0010ffff",
    "  ",
    "        ",
    "<s>",
    "<0x41>",
    "ing",
    "the",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def encoder():
    return PrefixTableEncoder(Path(tokenizer_path(PIECE_MODEL)).read_bytes())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_edge_case_texts_match_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode, texts)
    )


def test_repeated_characters_and_concatenated_pieces_match_sentencepiece(
    encoder, library
):
    pieces = [library.id_to_piece(index) for index in range(len(library))]
    rng = random.Random(1)
    texts = [char * length + "x" for char in " a=-*_/" for length in range(70)]
    texts += ["".join(rng.choices(pieces, k=4)) for _ in range(3_000)]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_sample_corpus_matches_sentencepiece(spark, sample_data, library):
    doc_ids, texts = zip(*load_documents(sample_data))
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in zip(doc_ids, library.encode(list(texts)))
    ]
    assert_same_rows(piece_digests(spark, sample_data), expected)


def test_edge_case_rows_round_trip(spark, library):
    model_path = tokenizer_path(PIECE_MODEL)
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)), model_path
    )
    result = decode_pieces(encoded_df, model_path)
    expected = [
        (doc_id, library.encode(text or ""), (text or "").replace("▁", " "))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(result["doc_id", "ids", "decoded"], expected)
    assert conflicting_columns_preserved(result)

    null_ids_df = spark.range(1).withColumn("ids", lit(None).cast("array<int>"))
    assert decode_pieces(null_ids_df, model_path).first().decoded == ""
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), model_path), model_path
        ).collect()
        == []
    )
