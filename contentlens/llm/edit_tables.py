"""Cheapest edits that give a conversation proper turns, by the method of the Four Russians.

The roles of a proper conversation read ``(s?(ua)+)?``: nothing, or an optional system message and
then user and assistant in turn.  What the rest of a conversation costs depends on what came
before only through four states, so one vector of four costs describes it.  Less its smallest
entry, such a vector takes few different values.  Tables say, for each of these and every
possible block of messages, which vector lies before the block and how much it adds.
"""

from __future__ import annotations

from itertools import product

import numpy as np

#: Messages in a block.
BLOCK = 4

# States: nothing yet, after a system message, after a user's, after an assistant's.
_NEEDED = "uuau"  # the role that an inserted or changed message takes in each state
_AFTER_NEEDED = (2, 2, 3, 2)
_KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "o": {}}
_LAST = (0, 6, 3, 0)  # from each state to a proper end by insertions
#: A message is known by its role's initial (``o``: any other), in upper case if it is truncated; ``x`` has to go.
_KINDS = "suaoSUAOx"
_TO_KIND = bytes.maketrans(b"0123", b"xxxx")
_TO_NUMBER = bytes.maketrans(_KINDS.encode(), bytes(range(len(_KINDS))))
_TO_INITIAL = bytes.maketrans(b"0123SUAO", b"suaosuao")
_KEEP, _CHANGE, _DELETE, _INSERT, _TRUNCATED = 0, 3, 4, 3, 3


def _choices(kind: str, state: int) -> list[tuple[str, str, int, int]]:
    """How a message can be dealt with in a state: edit, role, cost and next state, edits in alphabetical order."""
    found = [("D", "-", _DELETE, state)]
    if kind != "x":
        extra = _TRUNCATED if kind.isupper() else 0
        kept = _KEPT[kind.lower()].get(state)
        if kept is not None:
            found.append(("K", "-", _KEEP + extra, kept))
        found.append(("R", _NEEDED[state], _CHANGE + extra, _AFTER_NEEDED[state]))
    return found


def _before(kind: str, after: tuple[int, ...]) -> list[int]:
    """Costs from each state before a message, given those after it."""
    costs = [min(cost + after[to] for _, _, cost, to in _choices(kind, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(costs[q], _INSERT + costs[_AFTER_NEEDED[q]]) for q in range(4)]
    return costs


def _steps(kind: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The alphabetically first of the cheapest edits up to and including a message, each with its role; and the next state."""
    costs, edits = _before(kind, after), ""
    while True:
        fitting = {edit: (role, to) for edit, role, cost, to in _choices(kind, state) if cost + after[to] == costs[state]}
        inserted = _AFTER_NEEDED[state]
        if _INSERT + costs[inserted] == costs[state] and "D" not in fitting:
            edits, state = edits + "I" + _NEEDED[state], inserted
            continue
        edit = min(fitting)
        return edits + edit + fitting[edit][0], fitting[edit][1]


class EditTables:
    """All vectors that occur, and the tables for single messages and for blocks."""

    def __init__(self) -> None:
        self.vectors, self._step, self._added = [_LAST], [], []
        for vector in self.vectors:  # grows while new ones turn up
            self._step.append([])
            self._added.append([])
            for kind in _KINDS:
                costs = _before(kind, vector)
                least = min(costs)
                normal = tuple(c - least for c in costs)
                if normal not in self.vectors:
                    self.vectors.append(normal)
                self._step[-1].append(self.vectors.index(normal))
                self._added[-1].append(least)
        self._edits = [[[_steps(kind, v, q) for q in range(4)] for kind in _KINDS] for v in self.vectors]
        step, added = np.array(self._step), np.array(self._added)
        blocks = np.array(list(product(range(len(_KINDS)), repeat=BLOCK))).T
        at = np.repeat(np.arange(len(self.vectors))[:, None], blocks.shape[1], axis=1)
        total = np.zeros_like(at)
        for kinds in blocks[::-1]:
            total += added[at, kinds]
            at = step[at, kinds]
        self._block_step, self._block_added = at.tolist(), total.tolist()

    def repair(self, messages: bytes) -> tuple[int, list[str]]:
        """The cost, and for each message its edits (letter and role), insertions before it or after the last included."""
        kinds = messages.translate(_TO_KIND).translate(_TO_NUMBER)
        if not kinds:
            return 0, []
        single, size = len(kinds) % BLOCK, len(_KINDS)
        vector, cost, ends = 0, 0, []
        for start in range(len(kinds) - BLOCK, single - 1, -BLOCK):
            ends.append(vector)  # the vector after each block
            code = 0
            for kind in kinds[start : start + BLOCK]:
                code = code * size + kind
            cost += self._block_added[vector][code]
            vector = self._block_step[vector][code]
        ends.append(vector)
        for kind in reversed(kinds[:single]):
            cost += self._added[vector][kind]
            vector = self._step[vector][kind]
        cost += self.vectors[vector][0]

        state, edits, start = 0, [], 0
        for end in range(single, len(kinds) + 1, BLOCK):
            # Open the block from its end, then choose from its front, so that ties go to the first letter.
            after = [ends.pop()]
            for kind in reversed(kinds[start + 1 : end]):
                after.append(self._step[after[-1]][kind])
            for kind in kinds[start:end]:
                made, state = self._edits[after.pop()][kind][state]
                edits.append(made)
            start = end
        while _LAST[state]:
            edits[-1] += "I" + _NEEDED[state]
            state = _AFTER_NEEDED[state]
        return cost, edits


def illegal_neighbours(messages: bytes) -> int:
    """How many messages follow one that they must not follow."""
    initials = messages.translate(_TO_INITIAL).decode()
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
