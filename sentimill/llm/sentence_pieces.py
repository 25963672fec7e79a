"""SentencePiece BPE encoding (using a prefix table) and decoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
*compatible*: running BPE on their concatenation yields the same two pieces. Each prefix of a word
therefore has exactly one possible last piece. An Aho-Corasick automaton finds the pieces ending at
each position, the one compatible with the preceding piece is stored in a table, and the ids are
recovered by backtracking.
"""

from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from sentencepiece import SentencePieceProcessor

from sentimill.errors import ConfigurationError
from sentimill.llm.tokenizer_files import broadcast_file
from sentimill.llm.word_cache import CACHED_SLICE_BYTES, IDS_TYPE, WordCache
from sentimill.llm.words import string_array, string_buffers
from sentimill.llm.workers import once_per_worker, make_text_udf

SPACE_MARK = "▁"

_PAIR_CACHE_SIZE = 1 << 18
_PIECES_TRIED = 2_000


def encode_pieces(
    docs: DataFrame, model_path: str, also_decode: bool = False
) -> DataFrame:
    """Add an ``ids`` column matching SentencePiece's encoding of ``text``, without BOS or EOS ids.

    ``also_decode`` also adds the output of ``decode_pieces``, in the same pass and worker.

    Null or empty text yields no ids. Texts are never truncated, duplicate rows are encoded
    independently, and no shuffle is needed. The model must be a BPE model with byte fallback.
    Empty input yields empty output. Existing columns are preserved unless an output column has the
    same name, in which case they are overwritten.
    """
    model = broadcast_file(docs.sparkSession, model_path)
    PrefixTableEncoder(model.value).require_supported_model()
    get_encoder = once_per_worker(lambda: PrefixTableEncoder(model.value))

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts)
        decoded = (
            get_encoder().decode(ids)
            if also_decode
            else pa.nulls(len(ids), pa.string())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    result_type = "struct<ids: array<int>, decoded: string>"
    pieces = make_text_udf(docs.sparkSession, encode, result_type, CACHED_SLICE_BYTES)(
        "text"
    )
    encoded = docs.select(struct("*").alias("row"), pieces.alias("pieces"))
    row = col("row").withField("ids", col("pieces.ids"))
    if also_decode:
        row = row.withField("decoded", col("pieces.decoded"))
    return encoded.select(row.alias("row")).select("row.*")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null or empty ``ids`` yield an empty string."""
    model = broadcast_file(encoded.sparkSession, model_path)
    get_encoder = once_per_worker(lambda: PrefixTableEncoder(model.value))
    decode_udf = make_text_udf(
        encoded.sparkSession, lambda ids: get_encoder().decode(ids), "string"
    )
    return encoded.withColumn("decoded", decode_udf("ids"))


class PrefixTableEncoder:
    """Encodes batches of texts using the vocabulary and merge priorities of a serialised model."""

    def __init__(self, model: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = processor.is_control, processor.is_unknown, processor.is_byte
        self._ids = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(len(processor))
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._priority = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]

        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merges_back)
        self._cache = WordCache(
            lambda words: pa.array(map(self._encode_word, words), IDS_TYPE)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        normalised = (self._processor.normalize(text.as_py() or "") for text in texts)
        return self._cache.encode_texts(
            *_split_at_space_marks(pa.array(normalised, pa.large_string()))
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        rows = (row.values.to_numpy().tolist() if row.is_valid else [] for row in ids)
        return pa.array(
            (self._processor.decode(row) if row else "" for row in rows), pa.string()
        )

    def require_supported_model(self) -> None:
        """Raise ``ConfigurationError`` unless the model uses within-word BPE with byte fallback."""
        samples = list(self._ids)[:_PIECES_TRIED]
        samples = [left + right for left, right in zip(samples, reversed(samples))]
        if (
            self._processor.unk_id() in self._byte_ids
            or any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self._ids)
            or self.encode(pa.array(samples)).to_pylist()
            != self._processor.encode(samples)
        ):
            raise ConfigurationError(
                "Expected a BPE model with byte fallback that splits at spaces"
            )

    def _encode_word(self, word: str) -> list[int]:
        # ``last_piece[n]`` is the final piece of ``word[:n]``, defaulting to a single character.
        last_piece = ["", *word]
        matched_end = -1
        is_compatible = self._compatible
        for end, piece in self._automaton.iter(word):
            if end != matched_end and is_compatible(
                last_piece[end + 1 - len(piece)], piece
            ):
                last_piece[end + 1], matched_end = piece, end

        reversed_ids, prefix_len = [], len(word)
        while prefix_len:
            piece = last_piece[prefix_len]
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            else:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                )
            prefix_len -= len(piece)
        return reversed_ids[::-1]

    def _merges_back(self, left: str, right: str) -> bool:
        parts = list(left + right)
        while len(parts) > 1:
            priorities = [
                self._priority.get(a + b, -inf) for a, b in zip(parts, parts[1:])
            ]
            max_priority = max(priorities)
            if max_priority == -inf:
                break
            merge_idx = priorities.index(max_priority)
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return parts == ([left, right] if left else [right])


def _split_at_space_marks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of space marks. Return the words and each text's word offset."""
    data, text_starts = string_buffers(texts)
    first, second, third = SPACE_MARK.encode()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-3] = (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary[3:] &= ~is_boundary[:-3]
    is_boundary[text_starts] = True
    word_starts = np.flatnonzero(is_boundary)
    return string_array(data, word_starts), np.searchsorted(word_starts, text_starts)
