"""Numerical routines for a hashed maximum-entropy model with a hierarchical softmax.

The vocabulary is split recursively into ``WIDTH`` classes until each leaf holds one token. A
token's probability is the product of the branch probabilities along its path, so a prediction
normalises a few small softmaxes instead of one large one. Each context feature is hashed to one
weight row per softmax, and the rows are added to the log unigram priors of the classes
(Goodman, 2001; Mikolov et al., 2011).

Fetching those rows from memory dominates the runtime. Tokens are therefore processed in id order
rather than text order for cache locality: adjacent tokens share classes, and so many weight rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sentimill.llm.words import run_bounds, sizes_to_offsets

WIDTH = 8

# Lookback offsets of each token feature: a bigram, a trigram and two skip-grams.
TOKEN_FEATURES = ((1,), (1, 2), (2,), (3,))
# Token group features, which remain informative after a rare or unseen token.
GROUP_FEATURES = ((1,), (2,))
N_FEATURES = len(TOKEN_FEATURES) + len(GROUP_FEATURES)
BYTES_PER_ROW = N_FEATURES * WIDTH * np.dtype(np.float32).itemsize

_REACH = 3
_GROUP_REACH = max(map(max, GROUP_FEATURES))
_BEFORE_TEXT = -1
_POSITIONS_PER_BATCH = 1 << 14
_PREVIOUS_TOKEN_BITS = 9
_CACHE_LINE_BYTES = 64
_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Level(NamedTuple):
    """The classes at one tree depth, each with an odd hash key and its child priors (``shares``).

    ``choices`` holds each token's index into the flattened ``shares``, or -1 if already at a leaf.
    """

    keys: np.ndarray
    shares: np.ndarray
    choices: np.ndarray


class _Batch(NamedTuple):
    """A batch of (context, token) events, with the hash of every context feature.

    Event ``i`` occurs at the next ``repeats[i]`` elements of ``positions``. ``entries[i]`` is its
    token's index into the ``choices`` of each level.
    """

    positions: np.ndarray
    repeats: np.ndarray
    contexts: np.ndarray
    entries: np.ndarray
    levels: list[_Level]


class _Softmaxes(NamedTuple):
    """The unnormalised softmax and the weight row indices for each of the ``events``."""

    events: np.ndarray
    outcomes: np.ndarray
    odds: np.ndarray
    feature_rows: np.ndarray


@dataclass(frozen=True)
class ClassTree:
    """A hierarchy of frequency classes over token ids ordered by group, then by mass.

    A class is a range of ids. Tokens with equal group and mass are run-length encoded, so the tree
    is far smaller than the vocabulary. The last element of each array is its total.
    """

    run_starts: np.ndarray
    mass_before: np.ndarray
    group_starts: np.ndarray

    @classmethod
    def of_runs(
        cls, groups: np.ndarray, masses: np.ndarray, sizes: np.ndarray
    ) -> ClassTree:
        """Build a tree from runs of ``sizes[i]`` tokens with ``groups[i]`` and ``masses[i]``."""
        starts, (first_runs, _) = sizes_to_offsets(sizes), run_bounds(groups)
        return cls(
            starts,
            np.append(0, np.cumsum(masses * sizes)),
            starts[np.append(first_runs, -1)],
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.run_starts[-1])

    def levels(self, ids: np.ndarray) -> Iterator[_Level]:
        """Yield the classes containing the given tokens at each level, starting from the root."""
        active = np.argsort(ids)
        low = np.zeros(len(ids), np.int64)
        high = np.full(len(ids), self.run_starts[-1])
        while (non_leaf := high - low > 1).any():
            active = active[non_leaf]
            low = low[non_leaf]
            high = high[non_leaf]
            first_idx, _ = run_bounds(low)
            splits = self._cuts(low[first_idx, None], high[first_idx, None])
            masses = np.diff(self._mass_below(splits)).astype(np.float32)

            starts = splits[:, :-1].ravel()
            ends = splits[:, 1:].ravel()
            child_idx = np.searchsorted(starts, ids[active], "right") - 1
            choices = np.full(len(ids), -1)
            choices[active] = child_idx
            keys = _hash([splits[:, 0], splits[:, -1]]) | 1
            yield _Level(keys, masses / _row_sums(masses)[:, None], choices)
            low, high = starts[child_idx], ends[child_idx]

    def _mass_below(self, ids: np.ndarray) -> np.ndarray:
        return np.interp(ids, self.run_starts, self.mass_before)

    def _cuts(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return bounds that split each class into children of similar mass. Some may be empty."""
        low_mass = self._mass_below(low)
        high_mass = self._mass_below(high)
        targets = low_mass + (high_mass - low_mass) * (np.arange(1, WIDTH) / WIDTH)
        quantiles = np.interp(targets, self.mass_before, self.run_starts)
        splits = np.rint(quantiles).astype(np.int64).clip(low + 1, high - 1)

        # A class that spans multiple groups is split only at group boundaries.
        first = np.searchsorted(self.group_starts, low, "right")
        last = np.searchsorted(self.group_starts, high) - 1
        mixed = np.flatnonzero(first <= last)
        boundary_masses = self._mass_below(self.group_starts)
        nearest = np.rint(
            np.interp(targets[mixed], boundary_masses, np.arange(len(boundary_masses)))
        )
        splits[mixed] = self.group_starts[
            nearest.astype(np.int64).clip(first[mixed], last[mixed])
        ]
        return np.hstack([low, splits, high])


@dataclass(frozen=True)
class MaxentWeights:
    """The fixed unigram prior and the learned weights, with one hashed table per feature."""

    prior: ClassTree
    hashed: np.ndarray

    @classmethod
    def untrained(cls, prior: ClassTree, hash_bits: int) -> MaxentWeights:
        """Create a zero-weight model, which predicts the unigram prior regardless of context."""
        return cls(prior, np.zeros((N_FEATURES, 1 << hash_bits, WIDTH), np.float32))

    def log10_probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Score each token given the preceding tokens in its text, ``bounds[i]:bounds[i + 1]``."""
        result = np.zeros(len(ids))
        tables = self._aligned_tables()
        for batch in _iter_batches(self.prior, ids, bounds):
            scores = np.zeros(len(batch.repeats))
            for events, outcomes, odds, _ in self._softmaxes(batch, tables):
                target_odds = odds.take(np.arange(0, odds.size, WIDTH) + outcomes)
                np.add.at(
                    scores,
                    events,
                    np.log10(target_odds / _row_sums(odds)).astype(float),
                )
            result[batch.positions] = np.repeat(scores, batch.repeats)
        return result

    def zero_counts(self) -> np.ndarray:
        """Return a zeroed accumulator for ``add_counts``."""
        return _aligned_zeros((2, *self.hashed.shape), np.float64)

    def add_counts(
        self, counts: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Add each weight's observed count to ``counts[0]`` and expected count to ``counts[1]``.

        Their difference is the gradient of the log-likelihood.
        """
        tables = self._aligned_tables()
        for batch in _iter_batches(self.prior, ids, bounds):
            for events, outcomes, odds, feature_rows in self._softmaxes(batch, tables):
                event_counts = batch.repeats.take(events).astype(float)
                odds /= _row_sums(odds)[:, None]
                # View the values as complex numbers to add two columns per operation.
                pairs = odds.view(np.complex64).T.astype(np.complex128, order="C")
                pairs *= event_counts.astype(np.complex128)
                for observed, expected, rows in zip(*counts, feature_rows):
                    np.add.at(observed.ravel(), rows * WIDTH + outcomes, event_counts)
                    for column, increments in zip(
                        expected.view(np.complex128).T, pairs
                    ):
                        np.add.at(column, rows, increments)

    def _aligned_tables(self) -> np.ndarray | None:
        """Return a cache-aligned copy of the weights, or None if all are zero (a no-op)."""
        if not self.hashed.any():
            return None
        tables = _aligned_zeros(self.hashed.shape, np.float32)
        tables[:] = self.hashed
        return tables

    def _softmaxes(
        self, batch: _Batch, tables: np.ndarray | None
    ) -> Iterator[_Softmaxes]:
        """Yield the softmaxes along the path to each event's token, one level at a time."""
        hash_bits = self.hashed.shape[1].bit_length() - 1
        events = np.arange(len(batch.entries))
        entries = batch.entries
        contexts = batch.contexts
        for level in batch.levels:
            choices = level.choices.take(entries)
            if choices.min() < 0:
                if not len(active := np.flatnonzero(choices >= 0)):
                    return
                events = events[active]
                entries = entries[active]
                choices = choices[active]
                contexts = contexts.take(active, axis=1)
            classes = choices // WIDTH
            hashes = contexts * level.keys.take(classes)
            hashes >>= 64 - hash_bits
            rows = hashes.view(np.int64)
            priors = level.shares.take(classes, axis=0)
            odds = (
                priors
                if tables is None
                else _unnormalised_probabilities(priors, tables, rows)
            )
            yield _Softmaxes(events, choices - classes * WIDTH, odds, rows)


def compute_weight_updates(
    counts: np.ndarray, rate: float, damping: float
) -> np.ndarray:
    """Compute one gradient ascent step, dividing by a per-weight curvature estimate.

    ``damping`` is the event count at which a weight receives half of its undamped update.
    """
    observed, expected = counts
    return (
        rate * (observed - expected) / ((observed + expected) / 2 + damping)
    ).astype(np.float32)


def _iter_batches(
    tree: ClassTree, ids: np.ndarray, bounds: np.ndarray
) -> Iterator[_Batch]:
    """Yield batches of events covering all positions, ordered by token id."""
    order = _argsort_by_token(ids)
    lengths = np.diff(bounds)
    sorted_ids = ids.take(order)
    first_idx, last_idx = run_bounds(sorted_ids)
    unique_ids = sorted_ids[first_idx].astype(np.int64)
    sizes = last_idx - first_idx + 1
    del sorted_ids
    levels = list(tree.levels(unique_ids))
    entries = np.repeat(np.arange(len(unique_ids), dtype=np.int32), sizes)

    # Interleave each position's group and context length so that one memory access loads both.
    groups, context_lens = np.full(
        (len(ids), 2), _REACH, np.min_scalar_type(len(tree.group_starts))
    ).T
    token_groups = np.searchsorted(tree.group_starts, unique_ids, "right").astype(
        groups.dtype
    )
    groups[order] = np.repeat(token_groups, sizes)
    for offset in range(_REACH):
        context_lens[bounds[:-1][lengths > offset] + offset] = offset

    for start in range(0, len(ids), _POSITIONS_PER_BATCH):
        batch_slice = slice(start, start + _POSITIONS_PER_BATCH)
        positions = order[batch_slice]
        context_len = context_lens[positions]
        prev_tokens = _preceding_symbols(ids, positions, context_len, _REACH)
        first_idx, last_idx = run_bounds(entries[batch_slice], *prev_tokens.values())
        prev_tokens = {lag: column[first_idx] for lag, column in prev_tokens.items()}
        prev_groups = _preceding_symbols(
            groups, positions[first_idx], context_len[first_idx], _GROUP_REACH
        )
        contexts = np.array(
            _hash_contexts(prev_tokens, TOKEN_FEATURES)
            + _hash_contexts(prev_groups, GROUP_FEATURES)
        )
        batch_entries = entries[batch_slice][first_idx].astype(np.intp)
        yield _Batch(
            positions, last_idx - first_idx + 1, contexts, batch_entries, levels
        )


def _argsort_by_token(ids: np.ndarray) -> np.ndarray:
    """Return positions sorted by token id, then context hash, to group identical events."""
    id_bits = int(ids.max(initial=1)).bit_length()
    position_bits = len(ids).bit_length()
    keys = np.arange(len(ids), dtype=np.uint64)
    for start in range(0, len(ids), _POSITIONS_PER_BATCH):
        end = min(start + _POSITIONS_PER_BATCH, len(ids))
        window = ids.take(np.arange(start - _REACH, end), mode="clip").astype(np.uint64)
        prev_tokens = [window[_REACH - lag : -lag] for lag in range(1, _REACH + 1)]
        context_hash = (
            _hash(prev_tokens[:1]) ^ _hash(prev_tokens[1:]) >> _PREVIOUS_TOKEN_BITS
        )
        event_key = window[_REACH:] << 64 - id_bits | context_hash >> id_bits
        keys[start:end] |= event_key >> position_bits << position_bits
    # Sorting keys with the position packed into the low bits is several times faster than argsort.
    keys.sort()
    keys &= (1 << position_bits) - 1
    return keys.view(np.int64)


def _unnormalised_probabilities(
    priors: np.ndarray, tables: np.ndarray, feature_rows: np.ndarray
) -> np.ndarray:
    # Row indices are always in range, and "wrap" mode has the cheapest bounds check.
    odds = tables[0].take(feature_rows[0], axis=0, mode="wrap")
    for table, rows in zip(tables[1:], feature_rows[1:]):
        odds += table.take(rows, axis=0, mode="wrap")
    np.exp(odds, out=odds)
    odds *= priors
    return odds


def _preceding_symbols(
    symbols: np.ndarray, positions: np.ndarray, context_len: np.ndarray, max_lag: int
) -> dict[int, np.ndarray]:
    """Map each lag to the symbols preceding ``positions``, padding lags beyond ``context_len``."""
    by_lag = {}
    for lag in range(1, max_lag + 1):
        by_lag[lag] = symbols[np.maximum(positions - lag, 0)].astype(np.int64)
        by_lag[lag][context_len < lag] = _BEFORE_TEXT
    return by_lag


def _hash_contexts(
    before: dict[int, np.ndarray], features: tuple[tuple[int, ...], ...]
) -> list[np.ndarray]:
    return [_hash([before[lag] for lag in feature]) for feature in features]


def _hash(columns: list[np.ndarray]) -> np.ndarray:
    hashes = _FIBONACCI_MULTIPLIER
    for column in columns:
        hashes = (hashes ^ column.view(np.uint64)) * _FIBONACCI_MULTIPLIER
        hashes = (hashes ^ hashes >> 32) * _FIBONACCI_MULTIPLIER
    return hashes


def _aligned_zeros(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate a cache-aligned zero array so that randomly accessed rows never span cache lines."""
    n_bytes = np.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones(WIDTH, np.float32)
