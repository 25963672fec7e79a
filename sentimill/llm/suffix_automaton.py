"""A word-level suffix automaton for finding substrings that occur in a set of reference texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sentimill.llm.words import Words

# Symbol 0 separates reference texts. A word's symbol is its vocabulary index plus 1.
_BOUNDARY = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton with a flattened transition table.

    ``moves`` maps ``state * (len(vocabulary) + 1) + symbol`` to the next state.
    """

    vocabulary: pa.Array
    moves: dict[int, int]
    links: list[int]
    lengths: list[int]

    @staticmethod
    def serialise(texts: pa.Array) -> bytes:
        """Build the automaton of all word sequences in ``texts`` and serialise it compactly."""
        words = Words(texts)
        encoded = words.as_array().dictionary_encode()
        symbols = np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], _BOUNDARY)
        transitions, links, lengths = _construct(symbols.tolist())
        fields = {
            "n_moves": map(len, transitions),
            "symbols": chain.from_iterable(transitions),
            "targets": chain.from_iterable(map(dict.values, transitions)),
            "links": links,
            "lengths": lengths,
        }
        arrays = {
            name: np.fromiter(values, np.int32) for name, values in fields.items()
        }
        # These two arrays are mostly increasing, so they compress well after delta encoding.
        for name in ("targets", "lengths"):
            arrays[name] = np.diff(arrays[name], prepend=np.int32(0))
        return _pack({"vocabulary": encoded.dictionary, **arrays})

    @classmethod
    def load(cls, serialised: bytes | pa.Buffer) -> SuffixAutomaton:
        """Deserialise an automaton produced by ``serialise``."""
        table = pa.ipc.open_stream(serialised).read_all()
        vocabulary = table["vocabulary"][0].values
        n_transitions, symbols, targets, links, lengths = (
            table[name][0].values.to_numpy()
            for name in ("n_moves", "symbols", "targets", "links", "lengths")
        )
        keys = (
            np.repeat(np.arange(len(links)), n_transitions) * (len(vocabulary) + 1)
            + symbols
        )
        transitions = dict(zip(keys.tolist(), targets.cumsum().tolist()))
        return cls(vocabulary, transitions, links.tolist(), lengths.cumsum().tolist())

    def matching_statistics(self, words: Words) -> np.ndarray:
        """Return the length of the longest reference match ending at each word."""
        indices = (
            pc.index_in(words.as_array(), self.vocabulary).fill_null(-1).to_numpy()
        )
        # Reset the current match at unknown words and at the start of each text.
        symbols = np.insert(indices + 1, words.bounds[:-1], _BOUNDARY)
        get_transition = self.moves.get
        links = self.links
        lengths = self.lengths
        alphabet_size = len(self.vocabulary) + 1

        match_lengths, state, length = [], 0, 0
        for symbol in symbols.tolist():
            if symbol == _BOUNDARY:
                state = length = 0
            else:
                while (
                    target := get_transition(state * alphabet_size + symbol)
                ) is None:
                    state = links[state]
                    length = lengths[state]
                state, length = target, length + 1
            match_lengths.append(length)
        boundary_idx = words.bounds[:-1] + np.arange(len(words.counts))
        return np.delete(np.array(match_lengths, np.int64), boundary_idx)


def _construct(symbols: list[int]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Build each state's transitions, suffix link and length online (Blumer et al., 1985)."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = links[state]
        if state < 0:
            continue

        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = links[state]
    return transitions, links, lengths


def _pack(arrays: dict[str, np.ndarray | pa.Array]) -> bytes:
    table = pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
