"""Longest common substring of two texts in linear time, using a suffix automaton (Blumer et al., 1985)."""

from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def longest_common_passage(text: Column, source: Column) -> Column:
    """Return the longest common substring, breaking ties like `longest_common_substring`; null if either input is null.

    Many texts share a `source`, so each automaton is built once per batch. Matching is then linear in the text length.
    """

    @F.arrow_udf("string")
    def match_batch(texts: pa.Array, sources: pa.Array) -> pa.Array:
        matches = [None] * len(texts)
        rows = zip(sources.to_pylist(), range(len(texts)), texts.to_pylist())
        for source_text, group in groupby(
            sorted(row for row in rows if None not in row), lambda row: row[0]
        ):
            automaton = SuffixAutomaton(source_text)
            for _, row_index, row_text in group:
                matches[row_index] = automaton.longest_match(row_text)
        return pa.array(matches, pa.string())

    return match_batch(text, source)


class SuffixAutomaton:
    """Automaton that accepts exactly the substrings of `source`. Substrings with the same end positions share a state.

    Each state stores its transitions by character, the length and first end position of its longest substring, and its
    suffix link.
    """

    def __init__(self, source: str) -> None:
        self._source = source
        self._moves = [{}]
        self._lengths = [0]
        self._first_ends = [0]
        self._links = [-1]
        last_state = 0
        for end, char in enumerate(source, start=1):
            last_state = self._extend(last_state, char, end)

    def longest_match(self, text: str) -> str:
        """Return the longest common substring; on ties, the earliest in the shorter string (`text` if same length)."""
        transitions, state, length = self._moves, 0, 0
        text_is_shorter = len(text) <= len(self._source)
        best_length = 0
        best_end = 0
        for pos, char in enumerate(text, start=1):
            while state and char not in transitions[state]:
                state = self._links[state]
                length = self._lengths[state]
            if char in transitions[state]:
                state = transitions[state][char]
                length = length + 1
            end = pos if text_is_shorter else self._first_ends[state]
            if length > best_length or (length == best_length and end < best_end):
                best_length, best_end = length, end
        return (text if text_is_shorter else self._source)[
            best_end - best_length : best_end
        ]

    def _extend(self, state: int, char: str, end: int) -> int:
        transitions, links = self._moves, self._links
        new_state = self._add_state({}, end, end, 0)
        while state >= 0 and char not in transitions[state]:
            transitions[state][char], state = new_state, links[state]
        if state >= 0:
            target = links[new_state] = transitions[state][char]
            if self._lengths[target] > self._lengths[state] + 1:
                # Clone the target: its shorter substrings now also end here, so they need a separate state.
                clone = self._add_state(
                    dict(transitions[target]),
                    self._lengths[state] + 1,
                    self._first_ends[target],
                    links[target],
                )
                links[target] = links[new_state] = clone
                while state >= 0 and transitions[state][char] == target:
                    transitions[state][char], state = clone, links[state]
        return new_state

    def _add_state(
        self, transitions: dict[str, int], length: int, first_end: int, suffix_link: int
    ) -> int:
        self._moves.append(transitions)
        self._lengths.append(length)
        self._first_ends.append(first_end)
        self._links.append(suffix_link)
        return len(self._moves) - 1
