"""Chat formatting and loss masking for training data, in plain Spark SQL.

Consecutive turns with the same role are merged into one block, each in its own tags::

    <turn>user
    <text>Hello</text>
    <text>Is 1 &lt; 2?</text>
    </turn>

``&`` and ``<`` in roles and texts are XML-escaped, so content cannot be mistaken for a tag and the
turns can be parsed back losslessly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    left,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from sentimill.execution import materialize
from sentimill.llm.expressions import let, empty_if_null
from sentimill.operators.ordering import with_row_numbers

TURNS_PER_CHUNK = 1_024
MAX_BROADCAST_IDS = 500_000

_OPEN_BLOCK, _CLOSE_BLOCK = "<turn>", "</turn>\n"
_ROLE_SEPARATOR = "\n"
_OPEN_TEXT, _CLOSE_TEXT = "<text>", "</text>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))

_BLOCKS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def format_conversations(
    turns_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_piece: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Build ``formatted`` conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``loss_spans`` holds the code point offsets in ``formatted`` of the texts from ``loss_roles``.
    To avoid collecting a long conversation in one task, any with more than ``turns_per_piece``
    turns is split into chunks of up to that size, one per row, flagged ``is_split`` and indexed
    from 0 by ``piece``. Concatenating the chunks reproduces the full conversation. A chunk that
    starts mid-block has that block's role in ``open_role``.

    Null roles and texts are treated as empty. Null turn numbers sort first, with ties broken by
    role and text. Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form
    one conversation. Texts are never truncated, empty input produces empty output, and other
    columns are ignored.
    """
    turn = struct(
        "turn", empty_if_null("role").alias("role"), empty_if_null("text").alias("text")
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.select(struct("conv_id").alias("key"), turn.alias("turn"))
    counts_df = keyed_df.groupBy("key").count()
    long_keys_df = materialize(
        counts_df.where(col("count") > turns_per_piece).select("key")
    )
    n_long_conversations = long_keys_df.count()
    if n_long_conversations <= MAX_BROADCAST_IDS:
        long_keys_df = broadcast(long_keys_df)

    short_df = keyed_df.join(long_keys_df, "key", "left_anti").withColumn(
        "piece", lit(0).cast("bigint")
    )
    unsplit_df = _format_chunks(
        _aggregate_blocks(short_df), loss_roles, lit(None), lit(False)
    )
    unsplit_df = unsplit_df.withColumn("is_split", lit(False))
    if not n_long_conversations:
        return unsplit_df
    long_df = _assign_chunks(
        keyed_df.join(long_keys_df, "key", "left_semi"), turns_per_piece
    )
    chunks_df = _aggregate_blocks(long_df).join(
        _get_adjacent_roles(long_df, turns_per_piece), ["key", "piece"], "left"
    )
    first_role, last_role = (element_at("blocks", index)["role"] for index in (1, -1))
    open_role = when(first_role == col("before"), first_role)
    ends_mid_block = last_role.eqNullSafe(col("after"))
    split_df = _format_chunks(chunks_df, loss_roles, open_role, ends_mid_block)
    return unsplit_df.union(split_df.withColumn("is_split", lit(True)))


def parse_turns(formatted: Column | str, open_role: Column | None = None) -> Column:
    """Parse a formatted conversation back into each turn's original ``role`` and ``text``.

    In a chunk, turns before the first block header are assigned ``open_role``.
    """

    def parse_block(fields: Column) -> Column:
        header_role = _unescape(
            left(fields[0], length(fields[0]) - len(_ROLE_SEPARATOR))
        )
        role = when(fields[0] != "", header_role).otherwise(open_role)

        def parse_turn(field: Column) -> Column:
            text = _unescape(substring_index(field, _CLOSE_TEXT, 1))
            return struct(role.alias("role"), text.alias("text"))

        return transform(_drop_first(fields), parse_turn)

    blocks = split(formatted, _OPEN_BLOCK)
    return flatten(
        transform(blocks, lambda block: let(split(block, _OPEN_TEXT), parse_block))
    )


def masked_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Concatenate and unescape the text covered by ``loss_spans``."""

    def extract_span(span: Column) -> Column:
        return substr(formatted, span["start"] + 1, span["end"] - span["start"])

    return _unescape(array_join(transform(loss_spans, extract_span), ""))


def _assign_chunks(turns_df: DataFrame, turns_per_piece: int) -> DataFrame:
    numbered_df = with_row_numbers(turns_df, ["key", "turn"], "number")
    offsets_df = materialize(
        numbered_df.groupBy("key").agg(F.min("number").alias("first"))
    )
    indexed_df = numbered_df.join(offsets_df, "key").withColumn(
        "place", col("number") - col("first")
    )
    return indexed_df.withColumn("piece", floor(col("place") / turns_per_piece))


def _get_adjacent_roles(turns_df: DataFrame, turns_per_piece: int) -> DataFrame:
    """Return the roles of the turns immediately ``before`` and ``after`` each chunk."""
    index_in_chunk = col("place") % turns_per_piece
    role = col("turn.role")

    def shift_role(index: int, chunk_offset: int, name: str) -> DataFrame:
        target_chunk = (col("piece") + chunk_offset).alias("piece")
        return turns_df.where(index_in_chunk == index).select(
            "key", target_chunk, role.alias(name)
        )

    before_df = shift_role(turns_per_piece - 1, 1, "before")
    after_df = shift_role(0, -1, "after")
    by_chunk = before_df.unionByName(after_df, allowMissingColumns=True).groupBy(
        "key", "piece"
    )
    return by_chunk.agg(F.max("before").alias("before"), F.max("after").alias("after"))


def _aggregate_blocks(turns_df: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_list("turn"))
    blocks = aggregate(sorted_turns, array().cast(_BLOCKS_TYPE), _add_turn)
    return turns_df.groupBy("key", "piece").agg(blocks.alias("blocks"))


def _format_chunks(
    chunks_df: DataFrame,
    loss_roles: Sequence[str],
    open_role: Column,
    ends_mid_block: Column,
) -> DataFrame:
    def render(block: Column, index: Column) -> Column:
        has_header = open_role.isNull() | (index > 0)
        return _render_block(
            block, has_header, ~ends_mid_block | (index < size("blocks") - 1)
        )

    start_offset = when(open_role.isNull(), 0).otherwise(
        -length(_render_header(col("blocks")[0]))
    )
    return chunks_df.select(
        "key.conv_id",
        "piece",
        array_join(transform("blocks", render), "").alias("formatted"),
        _loss_spans(col("blocks"), loss_roles, start_offset).alias("loss_spans"),
        open_role.cast("string").alias("open_role"),
    )


def _add_turn(blocks: Column, turn: Column) -> Column:
    last_block = try_element_at(blocks, lit(-1))
    text = _escape(turn["text"])
    extended_block = last_block.withField(
        "texts", array_append(last_block["texts"], text)
    )
    new_block = struct(turn["role"].alias("role"), array(text).alias("texts"))
    merged = array_append(F.slice(blocks, 1, size(blocks) - 1), extended_block)
    return when(last_block["role"] == turn["role"], merged).otherwise(
        array_append(blocks, new_block)
    )


def _render_header(block: Column) -> Column:
    return concat(lit(_OPEN_BLOCK), _escape(block["role"]), lit(_ROLE_SEPARATOR))


def _render_block(block: Column, has_header: Column, has_footer: Column) -> Column:
    texts = array_join(block["texts"], _CLOSE_TEXT + _OPEN_TEXT)
    header = when(has_header, _render_header(block))
    footer = when(has_footer, _CLOSE_BLOCK)
    return concat_ws("", header, lit(_OPEN_TEXT), texts, lit(_CLOSE_TEXT), footer)


def _loss_spans(
    blocks: Column, loss_roles: Sequence[str], start_offset: Column
) -> Column:
    """Compute loss spans with a running offset that mirrors the layout of ``_render_block``."""

    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("offset"), spans.alias("spans"))

    def accumulate_block(block_acc: Column, block: Column) -> Column:
        def accumulate_text(text_acc: Column, text: Column) -> Column:
            start = text_acc["offset"] + len(_OPEN_TEXT)
            spans = text_acc["spans"]
            end = start + length(text)
            new_spans = array_append(
                spans, struct(start.alias("start"), end.alias("end"))
            )
            has_loss = block["role"].isin(list(loss_roles))
            return make_state(
                end + len(_CLOSE_TEXT), when(has_loss, new_spans).otherwise(spans)
            )

        return aggregate(
            block["texts"],
            make_state(
                block_acc["offset"] + length(_render_header(block)), block_acc["spans"]
            ),
            accumulate_text,
            lambda acc: make_state(acc["offset"] + len(_CLOSE_BLOCK), acc["spans"]),
        )

    initial_state = make_state(start_offset, array().cast(_SPANS_TYPE))
    return aggregate(blocks, initial_state, accumulate_block, lambda acc: acc["spans"])


def _drop_first(fields: Column) -> Column:
    return F.slice(fields, 2, size(fields))


def _escape(text: Column) -> Column:
    for char, entity in _ESCAPES:
        text = replace(text, lit(char), lit(entity))
    return text


def _unescape(text: Column) -> Column:
    for char, entity in reversed(_ESCAPES):
        text = replace(text, lit(entity), lit(char))
    return text
