"""A word-level suffix automaton that tracks which word sequences occur more than once."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

from poolflow.llm.words import Words

ROOT_STATE = 0
SEPARATOR = -1


def _build_states(
    symbols: Iterable[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Return each state's transitions, suffix link and length, and the state after each symbol.

    Uses the online construction algorithm of Blumer et al. (1985).
    """
    transitions = [{}]
    links = [-1]
    lengths = [0]
    end_states = []
    last = ROOT_STATE
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        links.append(ROOT_STATE)
        lengths.append(lengths[state] + 1)
        end_states.append(last)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last)) == last
        ):
            state = links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
    return transitions, links, lengths, end_states


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton in flat arrays. State s has transitions `first[s]` to `first[s + 1]`.

    Each word needs at most two states and three transitions, which take under 64 bytes.
    """

    alphabet: np.ndarray
    first: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    is_repeated: np.ndarray

    @classmethod
    def build(cls, passages: Words, occurrence_counts: np.ndarray) -> "SuffixAutomaton":
        """Build the automaton from passages and the number of times each one occurs."""
        alphabet = np.sort(passages.vocabulary_hashes)
        sequence = np.insert(
            passages.places_in(alphabet), passages.offsets[1:], SEPARATOR
        )
        transitions, links, lengths, end_states = _build_states(sequence.tolist())

        degrees = np.fromiter(map(len, transitions), np.int32, len(transitions))
        symbols = np.fromiter(chain.from_iterable(transitions), np.int32)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        states = np.repeat(np.arange(len(transitions)), degrees)
        order = np.argsort(states * (len(alphabet) + 1) + symbols, kind="stable")
        links = np.array(links, np.int32)
        lengths = np.array(lengths, np.int32)

        # Suffix link targets have multiple end positions. All other states have exactly one.
        is_repeated = np.zeros(len(transitions), bool)
        is_repeated[end_states] = np.repeat(occurrence_counts > 1, passages.counts + 1)
        is_repeated[links[1:]] = True
        offsets = np.concatenate([[0], np.cumsum(degrees)]).astype(np.int32)
        return cls(
            alphabet,
            offsets,
            symbols[order],
            targets[order],
            links,
            lengths,
            is_repeated,
        )

    def matching_statistics(self, text: Iterable[int]) -> Iterator[int]:
        """Yield the length of the longest repeat ending at each symbol of `text`."""
        offsets = self.first.data
        symbols = self.symbols.data
        targets = self.targets.data
        links = self.links.data
        lengths = self.lengths.data
        is_repeated = self.is_repeated.data
        state = match_length = 0
        for symbol in text:
            # Most states have a single transition, so check the first before binary searching.
            edge, stop = offsets[state], offsets[state + 1]
            while edge == stop or symbols[edge] != symbol:
                edge = bisect_left(symbols, symbol, edge, stop)
                if edge == stop or symbols[edge] != symbol:
                    # The root has a transition for every alphabet symbol, so the loop terminates.
                    state = links[state]
                    match_length = lengths[state]
                    edge = offsets[state]
                    stop = offsets[state + 1]
            state = targets[edge]
            match_length += 1
            yield match_length if is_repeated[state] else lengths[links[state]]

    def repeats(self, words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Return start and stop indices in `words.ids` of maximal repeats of `least`+ words."""
        symbols = words.places_in(self.alphabet)
        match_lengths = np.zeros(len(symbols) + 1, np.int32)
        # An unknown word ends any match, so runs of known words shorter than `least` are skipped.
        starts, stops = words.runs(symbols >= 0)
        for run in np.flatnonzero(stops - starts >= least):
            span = slice(starts[run], stops[run])
            match_lengths[span] = np.fromiter(
                self.matching_statistics(symbols[span].data), np.int32
            )
        ends = np.flatnonzero(
            (match_lengths[:-1] >= least) & (match_lengths[1:] <= match_lengths[:-1])
        )
        return ends + 1 - match_lengths[ends], ends + 1
