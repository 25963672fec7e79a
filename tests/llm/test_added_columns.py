"""Tests for operators whose output columns already exist in the input DataFrame."""

import pytest
from pyspark.sql.functions import col, lit

from sentimill.llm.decontamination import find_contamination
from sentimill.llm.quality import assess_quality
from sentimill.llm.queries import PIECE_MODEL, SHARD_TREE
from sentimill.llm.sentence_pieces import encode_pieces
from sentimill.llm.sharding import assign_shards
from sentimill.llm.substring_dedup import remove_repeated_passages
from sentimill.llm.tokenizer_files import tokenizer_path
from sentimill.llm.toxicity import fit_chain, score_toxicity
from tests.llm.rows import documents, random_text

DOCS = [(1, random_text(1, 70)), (2, random_text(2, 70)), (3, None)]


def scored(docs):
    examples = docs.select("text", lit(0).alias("toxic"))
    return score_toxicity(docs, fit_chain(examples, ["toxic"]))


def scanned(docs):
    return find_contamination(docs, docs.select(col("doc_id").alias("item_id"), "text"))


def encoded(docs):
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL), also_decode=True)


def sharded(docs):
    return assign_shards(docs, SHARD_TREE)


@pytest.mark.parametrize(
    ("operator", "added"),
    [
        (assess_quality, ["quality"]),
        (remove_repeated_passages, ["removed_spans"]),
        (scored, ["toxicity"]),
        (scanned, ["contamination"]),
        (encoded, ["ids", "decoded"]),
        (sharded, ["shard", "slot"]),
    ],
)
def test_overwrites_existing_output_columns(spark, operator, added):
    docs = documents(spark, DOCS, partitions=1)
    stale_docs = docs.withColumns(dict.fromkeys(added, lit("stale")))
    expected, result = (
        operator(df).toArrow().sort_by("doc_id") for df in (docs, stale_docs)
    )
    assert result.column_names == [*docs.columns, *added]
    assert result.to_pylist() == expected.to_pylist()
