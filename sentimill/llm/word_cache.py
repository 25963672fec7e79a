"""A cache of token ids per word, stored in Arrow arrays to reduce memory usage."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each slice requires a full cache scan, so tokenizers use larger slices than the default.
CACHED_SLICE_BYTES = 8 << 20

IDS_TYPE = pa.list_(pa.int32())


class WordCache:
    """LRU cache of encoded words. Evicts half of its entries when it exceeds ``max_bytes``."""

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], max_bytes: int = 96 << 20
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], IDS_TYPE)
        self._last_used = np.zeros(0, np.int32)
        self._clock = 0

    def encode_texts(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return token ids per text, where text ``i`` is ``words[offsets[i]:offsets[i + 1]]``."""
        encoded = words.dictionary_encode()
        ids_by_word = self._ids_of(encoded.dictionary).take(encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets), ids_by_word.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._keep(
                np.argsort(-self._last_used, kind="stable")[: len(self._words) // 2]
            )

        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._add(distinct_words.take(misses))
        self._clock += 1
        self._last_used[cache_indices] = self._clock
        return self._ids.take(cache_indices)

    def _add(self, words: pa.Array) -> None:
        self._ids = pa.concat_arrays([self._ids, self._encode(words.to_pylist())])
        self._words = pa.concat_arrays([self._words, words])
        self._last_used = np.pad(self._last_used, (0, len(words)))

    def _keep(self, indices: np.ndarray) -> None:
        self._words, self._ids = self._words.take(indices), self._ids.take(indices)
        self._last_used = self._last_used[indices]
