"""Encode text to token ids with the ``tokenizers`` library, avoiding redundant work.

Two optimisations apply to many tokenizers, and each is enabled only if it matches the tokenizer's
output on a probe text. If the tokenizer drops whitespace, words are encoded independently and their
ids can be cached. If it also passes a run of letters to the model as one piece, uncached plain
words can skip the normaliser and the pre-tokenizer regex.
"""

import re
import string
from collections.abc import Callable
from functools import lru_cache, partial

import pyarrow as pa
from tokenizers import Tokenizer

from sentimill.llm.word_cache import IDS_TYPE, WordCache
from sentimill.llm.words import Words

Encode = Callable[[str], list[int]]

# Latin-1 letters. None of them combines with an adjacent character under Unicode normalisation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]*)([{re.escape(string.punctuation)}]*)")

_PROBE_TEXT = " ".join(
    [
        " It's 12 o'clock:\ttwo  words,\r\n\nthen\x0bmore\x0c... é ́x camelCase",
        _LETTERS,
        *(f"Word{mark} " for mark in string.punctuation),
    ]
)


def build_text_encoder(tokenizer_json: bytes) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts to ids without special tokens, truncation or padding."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    for encode_word in (_with_plain_word_fast_path(tokenizer, encode), encode):
        cached_encoder = _with_word_cache(encode_word)
        if cached_encoder(pa.array([_PROBE_TEXT])).to_pylist() == [encode(_PROBE_TEXT)]:
            return cached_encoder
    return lambda texts: _encode_each(encode, texts.fill_null("").to_pylist())


def _encode_each(encode: Encode, texts: list[str]) -> pa.Array:
    return pa.array(map(encode, texts), IDS_TYPE)


def _with_word_cache(encode_word: Encode) -> Callable[[pa.Array], pa.Array]:
    cache = WordCache(partial(_encode_each, encode_word))

    def encode(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        return cache.encode_texts(words.as_array(), words.bounds)

    return encode


def _with_plain_word_fast_path(tokenizer: Tokenizer, encode: Encode) -> Encode:
    """Normalise a plain word's letters with a lookup table and pass them directly to the model."""
    model = tokenizer.model
    normaliser = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if (
        normaliser is None
        or pre_tokenizer is None
        or any(map(_PLAIN_WORD.fullmatch, added_tokens))
    ):
        return encode

    def normalise_letter(letter: str) -> str:
        pieces = pre_tokenizer.pre_tokenize_str(normaliser.normalize_str(letter))
        return "".join(piece for piece, _ in pieces)

    translation_table = {ord(letter): normalise_letter(letter) for letter in _LETTERS}
    encode_punctuation = lru_cache(1_024)(encode)

    def encode_word(word: str) -> list[int]:
        if match := _PLAIN_WORD.fullmatch(word):
            tokens = model.tokenize(match[1].translate(translation_table))
            return [token.id for token in tokens] + encode_punctuation(match[2])
        return encode(word)

    return encode_word
