"""Synthetic test documents and helpers for loading them into Spark."""

import random

from pyspark.sql.functions import lit

from sentimill.llm.tables import SCHEMAS
from sentimill.sources.literal_rows import create_dataframe
from tests.support.tables import load_rows

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row doc key node start lane spans rest hits block text_key number first a.b`c".split()


def random_text(seed, n_words, vocab_size=5_000):
    """Generate random words, so that texts with different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "one  TWO\n"),
    (
        6,
        "Größe İSTANBUL naïve\xa0café 漢字 😀 é ́x ▁mark \x00\x1c\x85 <s> <|endoftext|>",
    ),
    (7, random_text(7, 30_000)),
    (8, "x" * 20_000),
    (9, random_text(9, 80)),
    (9, random_text(9, 80)),
    (9, random_text(10, 80)),
    (-3, "la " * 300),
    (2**62, random_text(9, 80).replace(" ", "\n\n")),
    (None, random_text(9, 80)),
    (None, None),
]


def documents(spark, docs, partitions=3):
    """Create a documents DataFrame from (id, text) pairs."""
    rows = [{"doc_id": doc_id, "text": text, "lang": "en"} for doc_id, text in docs]
    return create_dataframe(spark, rows, SCHEMAS["documents"]).repartition(partitions)


def with_conflicting_columns(df):
    """Add each column in ``CONFLICTING_COLUMNS``, with its name as a literal value."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def conflicting_columns_preserved(df):
    """Return whether the ``CONFLICTING_COLUMNS`` values are unchanged in every row."""
    table = df.toArrow()
    return all(set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS)


def write_incompressible_documents(spark, folder, ending=""):
    """Write incompressible documents so that any shuffle of their text shows up in the metrics.

    Returns the stored DataFrame and the total text length.
    """
    rng = random.Random(1)
    docs = [
        (n, f"{rng.randbytes(50_000).hex()} {random_text(n, 40)} {ending}")
        for n in range(10, 30)
    ]
    documents(spark, docs).write.parquet(str(folder))
    return spark.read.parquet(str(folder)), sum(len(text) for _, text in docs)


def load_documents(folder):
    """Load the documents in a data folder as (id, text) pairs."""
    return [(row["doc_id"], row["text"]) for row in load_rows(folder, "documents")]


def write_corpus(spark, folder, **tables):
    """Write all corpus tables to a data folder, leaving unspecified tables empty."""
    for name, schema in SCHEMAS.items():
        create_dataframe(spark, tables.get(name, []), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)
