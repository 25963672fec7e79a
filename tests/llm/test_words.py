"""Tests for the array helpers used by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sentimill.llm.word_cache import IDS_TYPE, WordCache
from sentimill.llm.words import Words
from sentimill.llm.workers import iter_slices
from tests.llm import brute_force

TEXTS = st.lists(st.none() | st.text("aB \t\n\x0b\x1c\xa0é😀", max_size=12), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_reference_regex(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [brute_force.words(text) for text in texts]
    flattened = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.as_array().to_pylist() == flattened
    assert words.spaced.decode() == "".join(f"{word} " for word in flattened)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 40))
def test_slices_cover_every_text_once(texts, max_bytes):
    batches = [
        texts[span] for span in iter_slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert all(batches) and [text for batch in batches for text in batch] == texts


def test_cache_retains_recent_words_and_evicts_old_ones():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return pa.array([list(word.encode()) for word in words], IDS_TYPE)

    cache = WordCache(encode, max_bytes=120)
    for rare_word in [*"abcdefghij", "a"]:
        words = pa.array(["the", rare_word, "the"], pa.large_string())
        encoded = cache.encode_texts(words, np.array([0, 0, 2, 3]))
        assert encoded.to_pylist() == [
            [],
            list(f"the{rare_word}".encode()),
            list(b"the"),
        ]
    assert (cache_misses.count("the"), cache_misses.count("a")) == (1, 2)
