"""Convert raw documents to training tokens in five stages, each reading the previous one's output.

No stage truncates long texts, and empty input produces empty output. All stages but the last
preserve every column, regardless of name or null values. Only the near-duplicate stage removes
duplicate rows; the others process each copy identically.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, size, struct, when

from sentimill.llm.decontamination import drop_contaminated
from sentimill.llm.queries import TOXICITY_THRESHOLD, piece_round_trip, toxicity_chain
from sentimill.llm.simhash import drop_near_duplicates
from sentimill.llm.substring_dedup import remove_repeated_passages
from sentimill.llm.tables import read_corpus_table, read_documents
from sentimill.llm.toxicity import drop_toxic
from sentimill.session import build_session
from sentimill.sources.workspace import resolve_output_folder


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labelled data in ``sf_dir``.

    Null and empty texts are scored at the base toxicity rate. If there are no toxic labels, no
    rows are dropped.
    """
    return drop_toxic(docs, toxicity_chain(spark, sf_dir), TOXICITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest id in each near-duplicate group.

    Null and blank texts form one group, null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document and update ``n_chars``.

    All rows are kept, even if their text becomes empty. Rows with no id or text are unchanged.
    """
    row_without_text = struct("*").withField("text", lit(""))
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", row_without_text.alias("row"))
    )
    n_chars = when(size("removed_spans") > 0, length("text")).otherwise(
        col("row.n_chars")
    )
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return deduped_df.select(updated_row.alias("row")).select("row.*")


def filter_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their content in the benchmark table in ``sf_dir``.

    Null and empty texts are kept. If the benchmark is empty, no rows are dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ``ids``, with digests of the ids and the decoded text.

    Null and empty texts produce no ids. ``doc_id`` is the only input column preserved.
    """
    return piece_round_trip(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", filter_contaminated),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to ``<number>-<name>`` under ``output_dir`` (default: a new shared folder).
    """
    output_folder = resolve_output_folder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        stage_path = output_folder / f"{stage_number}-{name}"
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(stage_path.uri)
        docs = stage_path.read_parquet(result_df.schema)
    return docs


def main() -> None:
    """Run the pipeline on the folders given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the table of each stage"
    )
    args = parser.parse_args()
    tokens_df = run(build_session("sentimill corpus pipeline"), args.data, args.output)
    tokens_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
