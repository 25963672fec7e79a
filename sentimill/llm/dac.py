"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value, level 1 the second chunk of values that need one, and so on. A bitmap per level marks
which values continue, and the number of set bits before a value, its *rank*, is its index in the
next level (Brisaboa, Ladra and Navarro, 2013).

Segment layout, little-endian::

    "DAC1", number of levels (u32)
    per level: chunk width in bits (u32), number of chunks (u32)
    per level: the chunks, bit-packed and padded to a multiple of eight chunks
               the continuation bitmap, padded to whole bytes       (not in the last level)
               the rank before every 512th bit of the bitmap (u32)  (not in the last level)
"""

import struct
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

MAGIC = b"DAC1"

_HEADER = struct.Struct("<4sI")
_LEVEL = struct.Struct("<II")
_RANK_STEP = 512
_BITS_PER_FLAG = 1 + 32 / _RANK_STEP
_MAX_LEVELS = 3


def encode_segment(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit values using the chunk widths that minimize the encoded size."""
    remaining = values.astype(np.uint32)
    *widths, last_width = _best_widths(remaining)
    level_headers, sections = [], []
    for width in widths:
        level_headers.append(_LEVEL.pack(width, len(remaining)))
        has_next_chunk = remaining >= 1 << width
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        sections += [
            _pack(remaining & (1 << width) - 1, width),
            bitmap,
            _build_rank_directory(bitmap),
        ]
        remaining = remaining.compress(has_next_chunk) >> width
    level_headers.append(_LEVEL.pack(last_width, len(remaining)))
    sections.append(_pack(remaining, last_width))
    return b"".join(
        [_HEADER.pack(MAGIC, len(level_headers)), *level_headers, *sections]
    )


class _LevelLayout(NamedTuple):
    width: int
    size: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class SegmentReader:
    """Random-access reader that fetches only the bytes needed via ``read_at(n_bytes, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0) -> None:
        self._read_at = read_at
        magic, n_levels = _HEADER.unpack(read_at(_HEADER.size, offset))
        if magic != MAGIC:
            raise ValueError(f"No segment of token ids begins at byte {offset}")
        level_headers = read_at(n_levels * _LEVEL.size, offset + _HEADER.size)
        offset += _HEADER.size + len(level_headers)

        self._levels = []
        for width, size in _LEVEL.iter_unpack(level_headers):
            n_groups = (size + 7) // 8
            bitmap_offset = offset + n_groups * width
            self._levels.append(
                _LevelLayout(
                    width, size, offset, bitmap_offset, bitmap_offset + n_groups
                )
            )
            offset = bitmap_offset + n_groups + 4 * (8 * n_groups // _RANK_STEP + 1)

    def __len__(self) -> int:
        return self._levels[0].size

    def __getitem__(self, index: int) -> int:
        return int(self.read(index, 1)[0])

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` values beginning at index ``start``."""
        if not 0 <= start <= start + count <= len(self):
            raise IndexError(
                f"{count} values from {start} on are not among {len(self)}"
            )
        return (
            self._read_from_level(0, start, count) if count else np.zeros(0, np.uint32)
        )

    def _read_from_level(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        group, n_skipped = divmod(start, 8)
        n_groups = (n_skipped + count + 7) // 8
        selection = slice(n_skipped, n_skipped + count)
        packed = self._bytes(
            level.chunks_at + group * level.width, n_groups * level.width
        )
        values = _unpack(packed, level.width)[selection]
        if depth + 1 < len(self._levels):
            flags = np.unpackbits(
                self._bytes(level.bitmap_at + group, n_groups), bitorder="little"
            )
            continued_indices = np.flatnonzero(flags[selection].view(bool))
            if len(continued_indices):
                high_bits = self._read_from_level(
                    depth + 1, self._rank(level, start), len(continued_indices)
                )
                values[continued_indices] |= high_bits << level.width
        return values

    def _rank(self, level: _LevelLayout, index: int) -> int:
        block, n_bits = divmod(index, _RANK_STEP)
        base_rank_bytes = self._read_at(4, level.ranks_at + 4 * block)
        bitmap_bytes = self._read_at(
            n_bits // 8 + 1, level.bitmap_at + block * _RANK_STEP // 8
        )
        rank_in_block = (
            int.from_bytes(bitmap_bytes, "little") & (1 << n_bits) - 1
        ).bit_count()
        return int.from_bytes(base_rank_bytes, "little") + rank_in_block

    def _bytes(self, offset: int, n_bytes: int) -> np.ndarray:
        return np.frombuffer(self._read_at(n_bytes, offset), np.uint8)


def _best_widths(values: np.ndarray) -> tuple[int, ...]:
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]

    @cache
    def minimize_cost(bit: int, levels_left: int) -> tuple[float, tuple[int, ...]]:
        candidates = [(counts_by_bit[bit] * (n_bits - bit), (n_bits - bit,))]
        for width in range(1, n_bits - bit if levels_left > 1 else 0):
            cost, widths = minimize_cost(bit + width, levels_left - 1)
            candidates.append(
                (cost + counts_by_bit[bit] * (width + _BITS_PER_FLAG), (width, *widths))
            )
        return min(candidates)

    return minimize_cost(0, _MAX_LEVELS)[1]


def _build_rank_directory(bitmap: np.ndarray) -> np.ndarray:
    block_size = _RANK_STEP // 8
    full_blocks = bitmap[: len(bitmap) // block_size * block_size].reshape(
        -1, block_size
    )
    return np.cumsum(
        np.append(0, np.bitwise_count(full_blocks).sum(1, np.int64))
    ).astype("<u4")


def _chunk_bit_offsets(width: int) -> Iterator[tuple[int, int, int]]:
    """Yield (chunk index, byte index, bit offset) for eight chunks packed into ``width`` bytes.

    There is one tuple per byte a chunk overlaps. The offset of the chunk's first bit is relative
    to that byte, so it is negative if the chunk starts in an earlier byte.
    """
    for chunk in range(8):
        for byte in range(chunk * width // 8, ((chunk + 1) * width + 7) // 8):
            yield chunk, byte, chunk * width - 8 * byte


def _shift_bits(values: np.ndarray, shift: int) -> np.ndarray:
    return values << shift if shift >= 0 else values >> -shift


def _pack(chunks: np.ndarray, width: int) -> bytes:
    transposed = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8).T.copy()
    packed = np.zeros((width, transposed.shape[1]), np.uint8)
    for chunk, byte, bit_offset in _chunk_bit_offsets(width):
        packed[byte] |= _shift_bits(transposed[chunk], bit_offset).astype(np.uint8)
    return packed.T.tobytes()


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    transposed = packed.reshape(-1, width).T.astype(np.uint32, order="C")
    chunks = np.zeros((8, transposed.shape[1]), np.uint32)
    for chunk, byte, bit_offset in _chunk_bit_offsets(width):
        chunks[chunk] |= _shift_bits(transposed[byte], -bit_offset)
    return chunks.T.ravel() & (1 << width) - 1
