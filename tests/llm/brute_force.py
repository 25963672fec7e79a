"""Brute-force reference implementations of the corpus operators. Documents are (id, text) pairs."""

import re
import string
from collections import Counter, defaultdict
from hashlib import sha256
from math import log10

import numpy as np
from xxhash import xxh64_intdigest

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def digest(text):
    return sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words((text or "").translate(_LOWER))


def sliding_windows(sequence, size):
    return [tuple(sequence[i : i + size]) for i in range(len(sequence) - size + 1)]


def unigram_scores(train_docs, docs):
    """Yield (id, token count, in-vocabulary token count, log10 probability) for each document."""
    counts = Counter(
        token for _, text in train_docs for token in [*tokenize_lowercase(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in docs:
        freqs = [counts[token] for token in [*tokenize_lowercase(text), None]]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            log10((c + 0.5) / total) for c in freqs
        )


def quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = sliding_windows(tokens, 3)
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens),
    )


def simhash(text, size=3):
    tokens = tokenize_lowercase(text)
    shingles = sliding_windows(tokens, min(size, len(tokens))) if tokens else []
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_components(hashes, max_distance):
    """Label each hash by connected component, linking pairs within the given Hamming distance."""
    hashes, labels = np.array(hashes, np.uint64), np.full(len(hashes), -1)
    for start in range(len(hashes)):
        stack = [start] if labels[start] < 0 else []
        while stack:
            is_neighbor = np.bitwise_count(hashes ^ hashes[stack.pop()]) <= max_distance
            unvisited = np.flatnonzero(is_neighbor & (labels < 0))
            labels[unvisited] = start
            stack.extend(unvisited)
    return labels.tolist()


def near_duplicates(docs, max_distance=3):
    """Return (id, SimHash fingerprint, smallest id in its cluster) for each document."""
    fingerprints = [simhash(text) for _, text in docs]
    labels = hamming_components(fingerprints, max_distance)
    clusters = defaultdict(set)
    for (doc_id, _), label in zip(docs, labels):
        clusters[label] |= {doc_id} - {None}
    min_ids = {label: min(ids, default=None) for label, ids in clusters.items()}
    return [
        (doc[0], fp, min_ids[label])
        for doc, fp, label in zip(docs, fingerprints, labels)
    ]


def remove_repeated_spans(docs, size=50):
    """Yield (id, word count, words remaining after span deduplication) for each document."""
    min_doc_id_by_hash = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for window in sliding_windows(words(text), size):
            min_doc_id_by_hash.setdefault(digest(" ".join(window)), doc_id)
    for doc_id, text in docs:
        tokens = words(text)
        keep_mask = np.ones(len(tokens), bool)
        for start, window in enumerate(
            sliding_windows(tokens, size) if doc_id is not None else []
        ):
            if min_doc_id_by_hash[digest(" ".join(window))] < doc_id:
                keep_mask[start : start + size] = False
        yield doc_id, len(tokens), [
            token for token, keep in zip(tokens, keep_mask) if keep
        ]


def benchmark_hits(docs, items, size=13):
    """Yield (id, word count, contaminated word count, matching item ids) for each document."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if tokens := tokenize(text):
            for ngram in sliding_windows(tokens, min(size, len(tokens))):
                ngram_index[ngram].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(sliding_windows(tokens, length)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )
