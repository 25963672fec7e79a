"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

_SPACE = ord(" ")
_NOT_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    letters = string.ascii_lowercase if lower_case else string.ascii_uppercase
    return bytes.maketrans(
        (separators + string.ascii_uppercase).encode(),
        (" " * len(separators) + letters).encode(),
    )


# Byte translation tables that map separators to spaces. Lowercasing only applies to A-Z.
VERBATIM = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
LOWER_ALPHANUMERIC = _build_translation_table(_NOT_ALPHANUMERIC, lower_case=True)


class Words:
    """The words of a batch of texts, in order. Null texts have no words.

    Text ``i`` spans the word range ``[bounds[i], bounds[i + 1])``. ``starts``, ``ends`` and
    ``text_starts`` are byte offsets into ``data``, which has one byte per input byte.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = VERBATIM) -> None:
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        terminated = pc.binary_join_element_wise(texts.fill_null(""), empty, space)
        raw, self.text_starts = string_buffers(terminated)
        self.data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        self._in_word = self.data != _SPACE
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(boundaries, self.text_starts) // 2

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def as_array(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return string_array(
            self.data[self._in_word], sizes_to_offsets(self.ends - self.starts)
        )

    @cached_property
    def spaced(self) -> bytes:
        """All words, each followed by one space."""
        mask = self._in_word.copy()
        mask[1:] |= self._in_word[:-1]
        return self.data[mask].tobytes()

    @cached_property
    def spaced_starts(self) -> np.ndarray:
        """The start offset of each word in ``spaced``, followed by the total length."""
        return sizes_to_offsets(self.ends - self.starts + 1)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each range ``[starts[i], ends[i])``, joined by spaces."""
        return [
            self.spaced[start:end] for start, end in self._byte_ranges(starts, ends)
        ]

    def phrase_hashes(
        self, starts: np.ndarray, ends: np.ndarray, seed: int
    ) -> np.ndarray:
        """Return the unsigned XXH64 hash of each phrase in ``phrases(starts, ends)``."""
        spaced = self.spaced
        ranges = self._byte_ranges(starts, ends)
        hashes = (xxh64_intdigest(spaced[start:end], seed) for start, end in ranges)
        return np.fromiter(hashes, np.uint64, len(starts))

    def _byte_ranges(self, starts: np.ndarray, ends: np.ndarray) -> zip:
        return zip(
            memoryview(self.spaced_starts[starts]),
            memoryview(self.spaced_starts[ends] - 1),
        )


def string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and the n + 1 offsets of a string array that has no nulls."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from data and offsets. The inverse of ``string_buffers``."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: their cumulative sum with a leading 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def runs(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each range ``[starts[i], starts[i] + sizes[i])`` into (run id, value) arrays."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_ids,
        np.arange(len(run_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[run_ids],
    )


def run_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index (inclusive) of each run of equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1
