"""A generalised suffix automaton over the words of test items."""

from __future__ import annotations

from array import array
from collections.abc import Iterable

import numpy as np


class SuffixAutomaton:
    """Recognises every run of consecutive words of every item.

    A state stands for runs that end at the same places of the items; ``longest`` is the
    length of its longest run, and ``link`` leads to the state of its longest suffix that
    also occurs elsewhere. Words are given as their 64-bit hashes.

    Most states lead on by one word only. Once built, these are kept in arrays, so an automaton that is
    sent to every task takes some 130 bytes for each word of the items.
    """

    def __init__(self, items: Iterable[tuple[int, np.ndarray]], window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        texts = [(item, words) for item, words in items if len(words)]
        self.vocabulary = np.unique(np.concatenate([w for _, w in texts])) if texts else np.zeros(0, dtype=np.uint64)
        coded = [(item, np.searchsorted(self.vocabulary, words).tolist()) for item, words in texts]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest_item = min((min(len(w), window) for _, w in coded), default=window)
        items: dict[int, set[int]] = {}
        #: Items shorter than a window, by the state of their whole text.
        self.short_items: dict[int, set[int]] = {}
        for item, words in coded:
            state = 0
            for place, word in enumerate(words):
                state = self.next[state][word]
                if place >= window - 1:
                    items.setdefault(self._window_state(state), set()).add(item)
            if len(words) < window:
                self.short_items.setdefault(state, set()).add(item)
        self._compact(items)

    def _compact(self, items: dict[int, set[int]]) -> None:
        #: Each state's only following word and where it leads; -1 if there are none or several.
        self.word, self.to = array("i"), array("i")
        #: Where the words of all other states lead.
        self.forks: dict[int, dict[int, int]] = {}
        for state, following in enumerate(self.next):
            word, to = next(iter(following.items())) if len(following) == 1 else (-1, -1)
            self.word.append(word)
            self.to.append(to)
            if len(following) > 1:
                self.forks[state] = following
        del self.next
        self.link, self.longest = array("i", self.link), array("i", self.longest)
        #: Items with a window that ends in a state: ``item_sets[held[state]]``.
        numbers: dict[frozenset[int], int] = {}
        self.held = array("i", [-1]) * len(self.link)
        for state, found in items.items():
            self.held[state] = numbers.setdefault(frozenset(found), len(numbers))
        self.item_sets = list(numbers)

    def _after(self, state: int, word: int) -> int:
        """The state that ``word`` leads to, or -1."""
        if self.word[state] == word:
            return self.to[state]
        return self.forks[state].get(word, -1) if state in self.forks else -1

    def _extend(self, last: int, word: int) -> int:
        if (to := self.next[last].get(word)) is not None:
            return to if self.longest[to] == self.longest[last] + 1 else self._split(last, to, word)
        new = self._state(self.longest[last] + 1, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state < 0:
            self.link[new] = 0
        else:
            to = self.next[state][word]
            self.link[new] = to if self.longest[to] == self.longest[state] + 1 else self._split(state, to, word)
        return new

    def _state(self, longest: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.longest.append(longest)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, state: int, to: int, word: int) -> int:
        """Give the shorter runs of ``to`` a state of their own."""
        new = self._state(self.longest[state] + 1, dict(self.next[to]))
        self.link[new], self.link[to] = self.link[to], new
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a run that ends in ``state``."""
        while self.longest[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set[int]]:
        """Windows and whole short items in a text: places ``(first, after last)``, merged, and their items."""
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        if not len(self.vocabulary):
            return spans, items
        codes = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[codes] == words, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
        # a match can only lie within a run of words that all occur in some item
        for first, after in edges[edges[:, 1] - edges[:, 0] >= self.shortest_item].tolist():
            state = length = 0
            for place, word in enumerate(codes[first:after].tolist(), first):
                while (after := self._after(state, word)) < 0 and state:
                    state = self.link[state]
                    length = self.longest[state]
                if after >= 0:
                    state, length = after, length + 1
                found = 0
                if length >= self.window:
                    found = self.window
                    items |= self.item_sets[self.held[self._window_state(state)]]
                if self.short_items:
                    suffix = state
                    while suffix > 0:
                        if self.longest[suffix] <= length and suffix in self.short_items:
                            found = max(found, self.longest[suffix])
                            items |= self.short_items[suffix]
                        suffix = self.link[suffix]
                if found:
                    start = place + 1 - found
                    while spans and start <= spans[-1][1]:
                        start = min(start, spans.pop()[0])
                    spans.append((start, place + 1))
        return spans, items
