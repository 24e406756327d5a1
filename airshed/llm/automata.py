"""Word-level nondeterministic finite automata (NFAs) for matching templates with optional and variable regions.

In a template, `[words]` is optional, `(this|or that)` matches one of its alternatives, and `{name:1-8}` matches any
one to eight words. Regions can be nested. All other words are required; case and punctuation are ignored.
"""

import re
from collections import deque
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from airshed.llm.texts import ALPHANUMERIC_TABLE, HashedWords, tokenize_and_hash

_MARKUP = re.compile(r"\{\w+:(\d+)-(\d+)\}|[\[\]()|]|[^\[\]()|{}]+|[{}]")
_CLOSING_BRACKETS = {"[": "]", "(": ")"}

# Labels for epsilon and wildcard transitions. Every other edge label is a word hash.
_NOTHING, _ANY_WORD = "nothing", "any word"


class Runs(NamedTuple):
    """Partial matches as parallel arrays: start index, next word index, end-of-text index and exact match count."""

    start: np.ndarray
    next: np.ndarray
    limit: np.ndarray
    exact: np.ndarray

    def where(self, selector: np.ndarray) -> "Runs":
        return Runs(*(column[selector] for column in self))

    def merged(self, other: "Runs") -> "Runs":
        """Merge runs and deduplicate by position, preferring the most exact word matches, then the shortest span.

        Runs at the same state and position advance identically, so only one is needed.
        """
        combined = Runs(*map(np.concatenate, zip(self, other)))
        # Adding the limit distinguishes the end of one text from the start of the next.
        position_keys = combined.next + combined.limit
        order = np.lexsort((-combined.start, -combined.exact, position_keys))
        return combined.where(
            order[np.unique(position_keys[order], return_index=True)[1]]
        )


@dataclass(frozen=True)
class Automaton:
    """An NFA in which `edges[state]` lists (label, target state) transitions.

    Edges only lead to higher-numbered states, and the last state is the accepting state.
    """

    edges: list[list[tuple]]

    @classmethod
    def compile(cls, template: str) -> "Automaton":
        automaton = cls([[]])
        tokens = deque(_MARKUP.finditer(template))
        automaton._add_edge(automaton._add_sequence(0, tokens), _NOTHING)
        if tokens or not automaton._opening_words():
            raise ValueError(
                f"A template needs balanced markup and must start with given words: {template!r}"
            )
        return automaton

    def most_exact_words(self) -> int:
        """Return the maximum number of exact word matches, with all optional regions included."""
        max_counts = [0] * len(self.edges)
        for state, edges in enumerate(self.edges):
            for label, target in edges:
                max_counts[target] = max(
                    max_counts[target], max_counts[state] + (not isinstance(label, str))
                )
        return max_counts[-1]

    def matches(self, words: HashedWords) -> Runs:
        """Return one match per distinct end position. All runs in a block advance together, one state at a time."""
        starts = np.flatnonzero(
            np.isin(words.hashes, np.array(self._opening_words(), np.uint64))
        )
        limits = words.bounds[np.searchsorted(words.bounds, starts, side="right")]
        initial_runs = Runs(starts, starts, limits, np.zeros_like(starts))
        pending = {0: initial_runs}
        accepting_state = len(self.edges) - 1
        while pending and (state := min(pending)) < accepting_state:
            runs = pending.pop(state)
            for label, target in self.edges[state]:
                next_runs = _advance(runs, label, words)
                if len(next_runs.start):
                    pending[target] = (
                        next_runs.merged(pending[target])
                        if target in pending
                        else next_runs
                    )
        return pending.get(accepting_state, initial_runs.where(starts[:0]))

    def _opening_words(self) -> list:
        """Return the word hashes that can start a match, or an empty list if a wildcard can or if empty text matches."""
        states, words = [0], []
        for state in states:
            states += [
                target
                for label, target in self.edges[state]
                if label == _NOTHING and target not in states
            ]
            words += [label for label, _ in self.edges[state] if label != _NOTHING]
        return [] if _ANY_WORD in words or len(self.edges) - 1 in states else words

    def _add_edge(self, state: int, label: int | str) -> int:
        self.edges.append([])
        self.edges[state].append((label, len(self.edges) - 1))
        return len(self.edges) - 1

    def _join(self, states: list[int]) -> int:
        join_state = self._add_edge(states[0], _NOTHING)
        for state in states[1:]:
            self.edges[state].append((_NOTHING, join_state))
        return join_state

    def _add_sequence(self, state: int, tokens: deque) -> int:
        """Add states for the tokens up to the end of the current region and return the last state."""
        while tokens and tokens[0].group() not in ("]", ")", "|", "{", "}"):
            token = tokens.popleft()
            if token.group() in _CLOSING_BRACKETS:
                state = self._add_region(state, tokens, token.group())
            elif token.group(1):
                wildcard_states = [state]
                for _ in range(int(token.group(2))):
                    wildcard_states.append(
                        self._add_edge(wildcard_states[-1], _ANY_WORD)
                    )
                state = self._join(wildcard_states[int(token.group(1)) :])
            else:
                for word_hash in tokenize_and_hash(
                    [token.group().encode()], ALPHANUMERIC_TABLE
                ).hashes.tolist():
                    state = self._add_edge(state, word_hash)
        return state

    def _add_region(self, state: int, tokens: deque, opening_bracket: str) -> int:
        end_states = [state] if opening_bracket == "[" else []
        separator = "|"
        while separator == "|":
            end_states.append(self._add_sequence(state, tokens))
            separator = tokens.popleft().group() if tokens else None
        if separator != _CLOSING_BRACKETS[opening_bracket]:
            raise ValueError(
                f"A template lacks a closing {_CLOSING_BRACKETS[opening_bracket]}"
            )
        return self._join(end_states)


def _advance(runs: Runs, label: int | str, words: HashedWords) -> Runs:
    if label == _NOTHING:
        return runs
    runs = runs.where(runs.next < runs.limit)
    if label == _ANY_WORD:
        return runs._replace(next=runs.next + 1)
    runs = runs.where(words.hashes[runs.next] == label)
    return runs._replace(next=runs.next + 1, exact=runs.exact + 1)
