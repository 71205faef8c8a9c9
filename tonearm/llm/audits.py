"""The cheapest edits that turn a conversation's roles into a well-formed order.

Turns are read in order, and a small automaton says which role may come next. For each of its
states only the cheapest edits so far are kept. Edit histories share their beginnings: each is
a node linked to the edit before it, with links to its ancestors 1, 2, 4, ... edits back and a rolling hash
of all edits up to it. So two equally cheap histories are compared in logarithmic time, by
searching where their common beginning ends.
"""

from __future__ import annotations

KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 1, 2, 5, 5
#: States of the order ``(s?(ua)+)?``: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that a new or renamed turn takes in each state.
NEXT_ROLE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
#: Whatever turns follow, any state can go on as well as any other for this much more: by two inserted turns at most.
MOST_BEHIND = 2 * INSERT_COST
HASH_BASE, HASH_SIZE = 1_000_003, (1 << 61) - 1


class Edit:
    """The last of a history of edits."""

    __slots__ = ("back", "depth", "digest", "letter")

    def __init__(self, before: Edit | None = None, letter: str = "") -> None:
        self.letter, self.back, self.depth, self.digest = letter, [], 0, 0
        if before is not None:
            self.depth = before.depth + 1
            self.digest = (before.digest * HASH_BASE + ord(letter)) % HASH_SIZE
            while before is not None:  # 1, 2, 4, ... edits back
                k = len(self.back)
                self.back.append(before)
                before = before.back[k] if k < len(before.back) else None

    def at_depth(self, depth: int) -> Edit:
        """The history's first ``depth`` edits."""
        node = self
        while node.depth > depth:
            node = node.back[(node.depth - depth).bit_length() - 1]
        return node

    def letters(self) -> str:
        """All edits of the history in order."""
        found, node = [], self
        while node.depth:
            found.append(node.letter)
            node = node.back[0]
        return "".join(reversed(found))


def sorts_before(one: Edit, other: Edit) -> bool:
    """Whether the first history's letters sort before the second's."""
    depth = min(one.depth, other.depth)
    a, b = one.at_depth(depth), other.at_depth(depth)
    if a.digest == b.digest:
        return one.depth < other.depth if a is b else one.letters() < other.letters()
    for k in reversed(range(len(a.back))):
        if k < len(a.back) and a.back[k].digest != b.back[k].digest:
            a, b = a.back[k], b.back[k]
    if a.back[0] is b.back[0]:
        return a.letter < b.letter
    return one.letters() < other.letters()  # the same hash from two nodes proves nothing


class Audit:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.best: dict[int, tuple[int, Edit]] = {START: (0, Edit())}
        self._insert()

    def _offer(self, best: dict, state: int, cost: int, before: Edit, letter: str) -> None:
        known = best.get(state)
        if known is None or cost < known[0]:
            best[state] = cost, Edit(before, letter)
        elif cost == known[0]:
            edit = Edit(before, letter)
            if sorts_before(edit, known[1]):
                best[state] = cost, edit

    def _insert(self) -> None:
        """Turns may be inserted anywhere; three in a row lead from any state to any that they can reach."""
        for _ in range(3):
            for state, (cost, before) in list(self.best.items()):
                self._offer(self.best, FOLLOWS[state, NEXT_ROLE[state]], cost + INSERT_COST, before, "I")

    def add(self, role: str, must_go: bool, truncated: bool) -> None:
        """The next turn: its role's initial, whether it has to be deleted, whether its text breaks off."""
        after: dict[int, tuple[int, Edit]] = {}
        stays = TRUNCATED_COST if truncated else 0
        for state, (cost, before) in self.best.items():
            self._offer(after, state, cost + DELETE_COST, before, "D")
            if must_go:
                continue
            if (state, role) in FOLLOWS:
                self._offer(after, FOLLOWS[state, role], cost + KEEP_COST + stays, before, "K")
            self._offer(after, FOLLOWS[state, NEXT_ROLE[state]], cost + REROLE_COST + stays, before, "R")
        dearest = min(cost for cost, _ in after.values()) + MOST_BEHIND
        self.best = {state: (cost, edit) for state, (cost, edit) in after.items() if cost <= dearest}
        self._insert()

    def result(self) -> tuple[int, str]:
        """The lowest cost of a well-formed order, and its edits; the first in ASCII order on ties."""
        ends = [self.best[state] for state in (START, ASSISTANT) if state in self.best]
        (cost, edit), *others = ends
        for other_cost, other in others:
            if other_cost < cost or other_cost == cost and sorts_before(other, edit):
                cost, edit = other_cost, other
        return cost, edit.letters()
