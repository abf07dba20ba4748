"""A generalised suffix automaton over the words of test items."""

from __future__ import annotations

from collections.abc import Iterable

# Maps every byte that is not part of a word to a space and A-Z to a-z.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words(data: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return data.translate(_FOLD).split()


class SuffixAutomaton:
    """Recognises every run of words that occurs in any item, in one pass over a text.

    While a text streams through, the automaton keeps the longest run ending at the
    current word that some item contains.  A run of at least ``window`` words is a match,
    and so is a whole item of fewer words.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self._ids: dict[bytes, int] = {}
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        items = [(name, [self._ids.setdefault(w, len(self._ids)) for w in found]) for name, found in items if found]
        for _, run in items:
            last = 0
            for word in run:
                last = self._extend(last, word)
        #: Items that contain the run of ``window`` words a state stands for.
        self._owners: dict[int, set[str]] = {}
        #: Whole shorter items that end in a state, by their length.
        self._short: dict[int, dict[int, set[str]]] = {}
        for name, run in items:
            self._mark(name, run)
        # The closest state along the suffix links that holds a whole short item.
        self._short_above = [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            self._short_above[state] = state if state in self._short else self._short_above[self._link[state]]

    def _add(self, length: int, link: int, edges: dict[int, int]) -> int:
        self._next.append(edges)
        self._link.append(link)
        self._length.append(length)
        return len(self._link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the runs of ``target`` that end in ``state`` plus ``word`` a state of their own."""
        copy = self._add(self._length[state] + 1, self._link[target], dict(self._next[target]))
        self._link[target] = copy
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = copy
            state = self._link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        """Append ``word`` after the run of ``last``; an edge left by an earlier item is reused."""
        target = self._next[last].get(word)
        if target is not None:
            return target if self._length[target] == self._length[last] + 1 else self._split(last, word, target)
        new, state = self._add(self._length[last] + 1, 0, {}), last
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new
            state = self._link[state]
        if state >= 0:
            target = self._next[state][word]
            exact = self._length[target] == self._length[state] + 1
            self._link[new] = target if exact else self._split(state, word, target)
        return new

    def _mark(self, name: str, run: list[int]) -> None:
        state, size = 0, min(self.window, len(run))
        for i, word in enumerate(run):
            state = self._next[state][word]
            while self._length[self._link[state]] >= size:
                state = self._link[state]
            if i + 1 < size:
                continue
            if size == self.window:
                self._owners.setdefault(state, set()).add(name)
            else:
                self._short.setdefault(state, {}).setdefault(size, set()).add(name)

    def matches(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Matched stretches of ``text`` as [first word, end) in order, not touching, and the items behind them."""
        edges, links, lengths, above = self._next, self._link, self._length, self._short_above
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = length = 0
        for i, word in enumerate(map(self._ids.get, text)):
            if word is None:
                state = length = 0
                continue
            while state and word not in edges[state]:
                state = links[state]
                length = lengths[state]
            state = edges[state].get(word, 0)
            length = length + 1 if state else 0
            matched = 0
            if length >= self.window:
                matched, owner = length, state
                while lengths[links[owner]] >= self.window:
                    owner = links[owner]
                found |= self._owners[owner]
            short = above[state]
            while short:
                for size, names in self._short[short].items():
                    if size <= length:
                        matched = max(matched, size)
                        found |= names
                short = above[links[short]]
            if matched:
                first = i + 1 - matched
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, i + 1))
        return spans, found
