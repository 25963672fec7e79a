"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random
import re
from itertools import groupby

from pyspark.sql.functions import size

from sentimill.llm.chat import format_conversations, masked_text, parse_turns
from sentimill.llm.queries import conversation_digests
from sentimill.llm.tables import SCHEMAS, read_corpus_table
from sentimill.sources.literal_rows import create_dataframe
from tests.llm.brute_force import digest
from tests.llm.rows import with_conflicting_columns
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.tables import load_rows

MARKUP_FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<text>",
    "</text>\n",
    "&lt;",
    "&amp;",
    *"&<>\n\\ a😀",
    "assistant",
]


def conversations(spark, turns):
    rows = [dict(zip(("conv_id", "turn", "role", "text"), turn)) for turn in turns]
    return create_dataframe(
        spark, random.Random(0).sample(rows, len(rows)), SCHEMAS["conversations"]
    )


def expected_digests(turns):
    """Yield the expected digest row for each conversation. ``turns`` must already be sorted."""
    for conv_id, conv_turns in groupby(turns, key=lambda turn: turn[0]):
        messages = [(role or "", text or "") for _, _, role, text in conv_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), digest(transcript), len(loss_text), digest(
            loss_text
        )


def test_groups_consecutive_turns_by_role_and_limits_loss_to_assistant_text(spark):
    messages = [
        ("user", "Hi 😀"),
        ("user", "Is 1 < 2?"),
        ("assistant", "Yes"),
        ("assistant", "R&D"),
    ]
    turns_df = conversations(
        spark, [(1, index, *turn) for index, turn in enumerate(messages)]
    )
    row = format_conversations(turns_df).first()
    assert row.formatted == (
        "<turn>user\n<text>Hi 😀</text>\n<text>Is 1 &lt; 2?</text>\n</turn>\n"
        "<turn>assistant\n<text>Yes</text>\n<text>R&amp;D</text>\n</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Yes",
        "R&amp;D",
    ]


def test_texts_and_roles_containing_template_markup_round_trip(spark):
    rng = random.Random(2)

    def random_markup():
        return "".join(rng.choices(MARKUP_FRAGMENTS, k=rng.randrange(6)))

    turns = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "assistant", random_markup()]),
            random_markup(),
        )
        for conv_id in range(150)
        for turn in range(rng.randint(1, 7))
    ]
    result = conversation_digests(conversations(spark, turns))
    assert_same_rows(result.drop("formatted_chars"), expected_digests(turns))


def test_handles_edge_case_rows_and_empty_input(spark):
    turns = [
        (None, 0, "user", "no conversation"),
        (1, None, "system", "no number"),
        (1, 0, None, "no role"),
        (1, 0, "assistant", None),
        (1, 0, "assistant", "same number"),
        (1, 5, "user", "twice"),
        (1, 5, "user", "twice"),
        (2, -1, "assistant", "<é" * 200_000),
        (2, 2**62, "assistant", ""),
    ]
    result = conversation_digests(with_conflicting_columns(conversations(spark, turns)))
    assert_same_rows(result.drop("formatted_chars"), expected_digests(turns))
    assert conversation_digests(conversations(spark, [])).isEmpty()


def test_splits_long_conversation_into_bounded_pieces(spark):
    turns = [
        (1, turn, "assistant" if turn % 3 else "user", str(turn))
        for turn in range(2_500)
    ]
    pieces = format_conversations(
        conversations(spark, turns), turns_per_piece=1_000
    ).orderBy("piece")
    parsed, masked = zip(
        *collect_rows(
            pieces.select(
                parse_turns("formatted"), masked_text("formatted", "loss_spans")
            )
        )
    )
    assert list(map(len, parsed)) == [1_000, 1_000, 500]
    assert [turn["text"] for piece in parsed for turn in piece] == [
        turn[3] for turn in turns
    ]
    assert "".join(masked) == "".join(
        text for _, _, role, text in turns if role == "assistant"
    )

    result = conversation_digests(conversations(spark, turns))
    assert_same_rows(result.drop("formatted_chars"), expected_digests(turns))


def test_role_block_continues_across_piece_boundaries(spark):
    roles = ["user"] * 1_000 + ["assistant"] * 2_072 + [""] * 1_030
    turns = [(1, turn, role, f"<{turn}") for turn, role in enumerate(roles)]
    expected = "".join(
        f"<turn>{role}\n"
        + "".join(f"<text>&lt;{turn[1]}</text>\n" for turn in role_turns)
        + "</turn>\n"
        for role, role_turns in groupby(turns, key=lambda turn: turn[2])
    )
    result = conversation_digests(conversations(spark, turns))
    assert_same_rows(result, [(*row, len(expected)) for row in expected_digests(turns)])

    pieces = sorted(format_conversations(conversations(spark, turns)).collect())
    assert "".join(piece.formatted for piece in pieces) == expected
    assert [piece.open_role for piece in pieces] == [
        None,
        "assistant",
        "assistant",
        None,
        "",
    ]


def test_splits_conversation_with_null_id_and_duplicate_turn_numbers(
    spark, many_partitions
):
    turns = [
        *[(None, 0, "user", "again")] * 250,
        (1, -5, "user", "a"),
        (1, 10**12, "user", "b"),
    ]
    result = format_conversations(conversations(spark, turns), turns_per_piece=100)
    assert_same_rows(
        result.select("conv_id", "piece", "is_split", size(parse_turns("formatted"))),
        [
            (None, 0, True, 100),
            (None, 1, True, 100),
            (None, 2, True, 50),
            (1, 0, False, 2),
        ],
    )


def test_sample_digests_use_one_shuffle_and_no_python_udfs(spark, sample_data, capsys):
    turns_df = read_corpus_table(spark, sample_data, "conversations")
    turns = sorted(
        tuple(row.values()) for row in load_rows(sample_data, "conversations")
    )
    assert_same_rows(
        conversation_digests(turns_df).drop("formatted_chars"), expected_digests(turns)
    )

    conversation_digests(turns_df).explain()
    expensive_ops = re.findall(
        "Exchange hash|Exchange range|Python|Arrow|Pandas", capsys.readouterr().out
    )
    assert expensive_ops == ["Exchange hash"]
