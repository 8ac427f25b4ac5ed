"""The cheapest edits that give a conversation its proper order of roles, by table lookup.

A proper conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. What is left to pay at a place of the conversation depends on what came last: one
cost for each such state. Less their minimum, these costs form a small closed set of vectors, so the
effect of every block of four turns on every vector is computed once (the method of the Four
Russians). The lookups run from the last turn to the first. The blocks are then expanded in the
opposite direction, taking the alphabetically first edit that is still cheapest; the costs still to
come are known there, so ties are settled exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: What came last: nothing, a system turn, a user's turn, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a turn of each kind leads to from each state.
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The one kind of turn that can be inserted, or that a role can be changed to, in each state.
DUE = ["u", "u", "a", "u"]
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Costs of ending in each state.
END = (0, 2 * INSERT, INSERT, 0)

#: A turn's code is 4 * fault + kind.
KINDS, FAULTS = "sua?", ("none", "truncated", "blank", "duplicate")
CODES, BLOCK = 16, 4


def edits_of(code: int, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of each edit that a turn allows, in alphabetical order."""
    kind, fault = KINDS[code % 4], FAULTS[code // 4]
    found = [("D", DELETE, state)]
    if fault in ("none", "truncated"):
        extra = TRUNCATED * (fault == "truncated")
        if kind in NEXT[state]:
            found.append(("K", extra, NEXT[state][kind]))
        found.append(("R", REROLE + extra, NEXT[state][DUE[state]]))
    return found


@lru_cache(maxsize=1 << 16)
def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state before a turn, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in edits_of(code, state)) for state in range(4)]
    for _ in range(2):  # two inserted turns lead through every state
        costs = [min(c, INSERT + costs[NEXT[s][DUE[s]]]) for s, c in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=1)
def block_table() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """(vectors, the vector before each one for each code, the same for each block of codes)."""
    vectors, number, one = [END], {END: 0}, []
    for vector in vectors:
        row = []
        for code in range(CODES):
            before = _before(code, vector)
            least = min(before)
            before = tuple(c - least for c in before)
            if before not in number:
                number[before] = len(vectors)
                vectors.append(before)
            row.append(number[before])
        one.append(row)
    single = np.array(one, np.int16)
    blocks = np.arange(len(vectors), dtype=np.int16)[:, None]
    for _ in range(BLOCK):  # a code further to the front each time
        blocks = np.swapaxes(single[blocks], 1, 2).reshape(len(vectors), -1)
    return vectors, single, blocks


def vectors_between(codes: bytes, after: int) -> list[int]:
    """Numbers of the vectors at the block borders of some turns, from before the first to after the last.

    The first block is the one that may be shorter.
    """
    _, single, blocks = block_table()
    first = len(codes) % BLOCK
    digits = np.frombuffer(codes, np.uint8)[first:].reshape(-1, BLOCK).astype(np.int64)
    found = [after]
    for block in (digits @ CODES ** np.arange(BLOCK - 1, -1, -1))[::-1].tolist():
        after = int(blocks[after, block])
        found.append(after)
    for code in codes[:first][::-1]:
        after = int(single[after, code])
    if first:
        found.append(after)
    return found[::-1]


def cheapest_edits(codes: bytes, after: int, state: int, last: bool) -> tuple[list[tuple[str, str, int]], int, int]:
    """((letter, new kind of turn or "", place or -1) of each edit, their cost, the state reached).

    ``after`` is the number of the vector behind these turns, ``state`` what came before them;
    ``last`` tells that no turn follows.
    """
    vectors = block_table()[0]
    borders, edits, total = vectors_between(codes, after), [], 0
    ends = list(range(len(codes) % BLOCK or BLOCK, len(codes) + 1, BLOCK))
    place = 0
    for end, border in zip(ends, borders[1:]):
        costs = [vectors[border]]
        for code in codes[place:end][::-1]:
            costs.append(_before(code, costs[-1]))
        while place < end:
            now = costs.pop()
            while True:
                due = NEXT[state][DUE[state]]
                choices = [(letter, cost, to, place) for letter, cost, to in edits_of(codes[place], state) if cost + costs[-1][to] == now[state]]
                if INSERT + now[due] == now[state]:
                    choices.append(("I", INSERT, due, -1))
                letter, cost, to, at = min(choices)
                edits.append((letter, DUE[state] if letter in "IR" else "", at))
                state, total = to, total + cost
                if at >= 0:
                    break
            place += 1
    while last and END[state]:
        edits.append(("I", DUE[state], -1))
        state, total = NEXT[state][DUE[state]], total + INSERT
    return edits, total, state
