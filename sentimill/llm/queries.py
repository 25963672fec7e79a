"""Queries that run each corpus operator with production settings on a data directory's tables.

Results have one narrow row per document, with digests in place of text and token ids, so that
two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from sentimill.llm import chat, toxicity
from sentimill.llm.decontamination import find_contamination
from sentimill.llm.expressions import empty_if_null, split_words
from sentimill.llm.language_model import fit_language_model, score_documents
from sentimill.llm.quality import assess_quality
from sentimill.llm.sentence_pieces import encode_pieces
from sentimill.llm.sharding import ShardTree, assign_shards
from sentimill.llm.simhash import near_duplicate_groups
from sentimill.llm.substring_dedup import remove_repeated_passages
from sentimill.llm.tables import read_corpus_table, read_documents
from sentimill.llm.token_store import TokenStore
from sentimill.llm.tokenizer_files import tokenizer_path
from sentimill.sources.workspace import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TOXICITY_THRESHOLD = 0.5
SHARD_TREE = ShardTree.uniform(regions=2, racks=2, shards=4)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on about 80% of them; the rest are ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = fit_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards by id, and report its shard if a 17th is added."""
    content = empty_if_null("text").cast("binary")
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(
        doc_metadata, SHARD_TREE, tie_breakers=("text_crc32", "size")
    )
    return assigned.withColumn(
        "grown_shard", SHARD_TREE.grown("region-0", "rack-0").locate("doc_id")
    )


def toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ClassifierChain:
    """Fit a classifier chain on labelled documents: the cue-based categories, then ``toxic``."""
    labels = read_corpus_table(spark, data_dir, "labels")
    sample = toxicity.sample_labelled_examples(
        read_documents(spark, data_dir), labels, ["toxic"]
    )
    examples = toxicity.add_cue_labels(sample, "toxic")
    return toxicity.fit_chain(examples, [*toxicity.CATEGORY_CUES, "toxic"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``toxic`` flag and its probability for every category in the chain."""
    chain = toxicity_chain(spark, data_dir)
    return toxicity.score_toxicity(read_documents(spark, data_dir), chain).select(
        "doc_id",
        (col("toxicity.toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
        *[
            col("toxicity")[name].alias(f"{name}_score")
            for name in reversed(chain.models)
        ],
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language profile, and ``kept`` flag."""
    assessed = assess_quality(read_documents(spark, data_dir)).select(
        "doc_id", "quality.*"
    )
    distance_cols = ["char_distance", "word_distance"]
    return assessed.select(*assessed.drop(*distance_cols).columns, *distance_cols)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def stored_token_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to ``token_store``, then read back offsets, lengths and checksums."""
    store = TokenStore(
        spark, (resolve_output_folder(spark, output_dir) / "token_store").uri
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    store.write(docs, tokenizer_path(WORD_TOKENIZER), END_ID)
    return store.documents().select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def piece_round_trip(docs: DataFrame) -> DataFrame:
    """Return each document's SentencePiece ``ids``, with digests of the ids and decoded text."""
    model_path = tokenizer_path(PIECE_MODEL)
    return encode_pieces(
        docs.select("doc_id", "text"), model_path, also_decode=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _digest(col("ids").cast("array<string>"), ",").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through SentencePiece and return token counts and digests."""
    return piece_round_trip(read_documents(spark, data_dir)).drop("ids")


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and remaining text digest."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    span_lengths = transform("removed_spans", lambda span: span["end"] - span["start"])
    n_removed = aggregate(span_lengths, lit(0).cast("bigint"), lambda acc, x: acc + x)
    remaining_words = deduplicated.select(
        "doc_id", n_removed.alias("n_removed"), split_words("text").alias("rest")
    )
    return remaining_words.select(
        "doc_id",
        (size("rest") + col("n_removed")).alias("n_words"),
        "n_removed",
        _digest(col("rest"), " ").alias("kept_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap, matched items and ``contaminated`` flag."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    overlaps = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return overlaps.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and compute counts and digests from the output's turns and loss mask.

    Each piece is parsed independently. Spark cannot compute a digest incrementally, so the two
    hashed texts must fit in one row per conversation.
    """

    def serialise_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def concat_pieces(name: str) -> Column:
        return concat_ws("", sort_array(collect_list(struct("piece", name)))[name])

    parsed = chat.format_conversations(turns).withColumns(
        {
            "turns": chat.parse_turns("formatted", col("open_role")),
            "loss": chat.masked_text("formatted", "loss_spans"),
        }
    )
    counts = {
        "n_turns": size("turns").cast("bigint"),
        "loss_chars": length("loss").cast("bigint"),
        "formatted_chars": length("formatted").cast("bigint"),
    }
    serialised_turns = concat_ws("", transform("turns", serialise_turn))
    pieces = parsed.withColumns({**counts, "spelled_out": serialised_turns})
    reassembled = (
        pieces.where("is_split")
        .groupBy("conv_id")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            *[concat_pieces(name).alias(name) for name in ("spelled_out", "loss")],
        )
    )
    return (
        pieces.where("NOT is_split")
        .select(reassembled.columns)
        .union(reassembled)
        .select(
            "conv_id",
            "n_turns",
            sha2("spelled_out", 256).alias("turns_sha256"),
            "loss_chars",
            sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _digest(strings: Column, separator: str) -> Column:
    return sha2(concat_ws(separator, strings), 256)
