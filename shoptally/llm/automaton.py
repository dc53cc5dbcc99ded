"""Word-level suffix automaton (Blumer et al., Theoretical Computer Science, 1985)."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RepeatAutomaton:
    """Automaton accepting the word sequences that occur at least twice in a reference shard.

    ``states`` maps each state to its transitions by word, its suffix link, and the length of the
    linked state's longest sequence. State 0 is the initial state.
    """

    states: dict[int, tuple[dict[bytes, int], int, int]]

    def matching_statistics(self, words: Iterable[bytes]) -> np.ndarray:
        """Return the length of the longest accepted sequence ending at each word."""
        states, lengths = self.states, []
        state = length = 0
        for word in words:
            transitions, link, link_length = states[state]
            while state and word not in transitions:
                state, length = link, link_length
                transitions, link, link_length = states[state]
            state = transitions.get(word, 0)
            length = length + 1 if state else 0
            lengths.append(length)
        return np.array(lengths, np.int64)


class SuffixAutomaton:
    """Index of all word sequences in a set of passages, weighted by passage occurrence count."""

    def __init__(self, passage_counts: Counter[bytes]):
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._ends = [0]
        self._last = 0
        # Per passage, the length of the longest previously seen sequence ending at each word.
        self.seen_before: list[np.ndarray] = []
        for separator, (passage, count) in enumerate(passage_counts.items()):
            self.seen_before.append(
                np.array(self._extend(passage.split(), count), np.int64)
            )
            self._extend([separator], 0)

    def _extend(self, words: Iterable[bytes | int], count: int) -> list[int]:
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        end_counts = self._ends
        last, match_lengths = self._last, []
        for word in words:
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            end_counts.append(count)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state >= 0 and lengths[target] == lengths[state] + 1:
                links[last] = target
            elif state >= 0:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                end_counts.append(0)
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
            match_lengths.append(lengths[links[last]])
        self._last = last
        return match_lengths

    def repeats(self) -> RepeatAutomaton:
        """Return a pruned automaton without the states whose sequences occur only once."""
        links = self._links
        lengths = self._lengths
        occurrences = list(self._ends)
        for state in np.argsort(lengths)[:0:-1].tolist():
            occurrences[links[state]] += occurrences[state]
        return RepeatAutomaton(
            {
                state: (
                    {
                        word: target
                        for word, target in transitions.items()
                        if occurrences[target] > 1
                    },
                    links[state],
                    lengths[links[state]],
                )
                for state, transitions in enumerate(self._moves)
                if occurrences[state] > 1 or not state
            }
        )
