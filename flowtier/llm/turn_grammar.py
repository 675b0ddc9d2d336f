"""Cheapest edits that give conversations a proper order of roles.

A message is one symbol: its role and whether it is sound, cut off or must go.
Pairs of symbols that occur often become rules, rules pair up again, and each
rule is solved once for all conversations: a matrix of the cheapest edits that
lead from one state of the role order to another, with the edits as a rope of
shared parts.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# What was last put out: nothing, a system, a user or an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; CUT_OFF is for leaving a truncated message in
ROLES = "sua"  # initials; other roles count as a fourth one
SOUND, TRUNCATED, REMOVED = range(3)

# Edits sort as their initials do: D(elete), I(nsert) a user or J an assistant
# message, K(eep), R(erole) to user or S to assistant.
INSERTS = {START: {START: "", USER: "I", ASSISTANT: "IJ"}, SYSTEM: {SYSTEM: "", USER: "I", ASSISTANT: "IJ"},
           USER: {USER: "", ASSISTANT: "J"}, ASSISTANT: {ASSISTANT: "", USER: "I"}}
ENDS = {START: "", SYSTEM: "IJ", USER: "J", ASSISTANT: ""}


def symbol(role: int, fault: int) -> str:
    """One letter for a message's role (its place in ROLES, or 3) and fault."""
    return chr(97 + 3 * role + fault)


def _first(a, b):
    """The rope whose edits sort first.  Ropes are strings or pairs of ropes."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple):
            left += (x[1], x[0])
            right.append(y)
        elif isinstance(y, tuple):
            right += (y[1], y[0])
            left.append(x)
        else:
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return a if x < y else b
            left.append(x[n:])
            right.append(y[n:])
            if not x[n:]:
                left.pop()
            if not y[n:]:
                right.pop()
    return a


def _best(options):
    """The cheapest of (cost, rope) options, the first in order among equals; None if there is none."""
    best = None
    for cost, rope in options:
        if best is None or cost < best[0] or cost == best[0] and _first(rope, best[1]) is rope:
            best = cost, rope
    return best


def _joined(a, b):
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= 32 else (a, b)


def flat(rope) -> str:
    parts, left = [], [rope]
    while left:
        x = left.pop()
        if isinstance(x, tuple):
            left += (x[1], x[0])
        else:
            parts.append(x)
    return "".join(parts)


def _message(letter: str) -> list:
    """The matrix of one message: cheapest edits from state i to state j at 4 * i + j."""
    role, fault = divmod(ord(letter) - 97, 3)
    options = [[] for _ in range(16)]
    for i, inserts in INSERTS.items():
        for j, before in inserts.items():
            cost = INSERT * len(before)
            options[4 * i + j].append((cost + DELETE, before + "D"))
            if fault == REMOVED:
                continue
            cost += CUT_OFF * (fault == TRUNCATED)
            to = ASSISTANT if j == USER else USER
            options[4 * i + to].append((cost + REROLE, before + "RS"[to == ASSISTANT]))
            if role + 1 == to or role + 1 == SYSTEM and j == START:
                options[4 * i + role + 1].append((cost, before + "K"))
    return [_best(o) for o in options]


def product(a: list, b: list) -> list:
    """The matrix of two neighbouring runs of messages."""
    return [_best((a[4 * i + k][0] + b[4 * k + j][0], _joined(a[4 * i + k][1], b[4 * k + j][1]))
                  for k in range(4) if a[4 * i + k] and b[4 * k + j]) for i in range(4) for j in range(4)]


def whole(matrix: list) -> tuple[int, str]:
    """Cost and edits of a conversation whose messages have this matrix."""
    cost, edits = _best((matrix[j][0] + INSERT * len(end), (matrix[j][1], end)) for j, end in ENDS.items() if matrix[j])
    return cost, flat(edits)


def _pair_up(text: np.ndarray, symbols: int):
    """One round of pairing over runs that -1 separates.

    Every pair that occurs twice or more, and more often than the pairs it
    overlaps, becomes a new symbol.  Returns the shorter text and the new
    pairs, or None when no pair repeats.
    """
    code = np.where((text[:-1] < 0) | (text[1:] < 0), -1, text[:-1] * symbols + text[1:])
    pairs, at, count = np.unique(code, return_inverse=True, return_counts=True)
    rank = np.empty(len(pairs), np.int64)
    rank[np.lexsort((pairs, count))] = np.arange(len(pairs))
    rank = np.where((count < 2) | (pairs < 0), -1, rank)[at]
    if rank.max(initial=-1) < 0:
        return None
    # Equal neighbours are a run of one symbol: every other pair of it is taken.
    starts = np.flatnonzero(np.diff(rank, prepend=-2))
    ends = np.append(starts[1:], len(rank))
    around = np.concatenate([[-1], rank, [-1]])
    peak = (rank[starts] > around[starts]) & (rank[starts] > around[ends + 1])
    size = ends - starts
    taken = np.flatnonzero(np.repeat(peak, size) & ((np.arange(len(rank)) - np.repeat(starts, size)) % 2 == 0))
    new, number = np.unique(code[taken], return_inverse=True)
    text = text.copy()
    text[taken] = symbols + number
    return np.delete(text, taken + 1), np.stack(np.divmod(new, symbols), 1)


def solve(patterns: list[str]) -> Iterable[list]:
    """The matrix of each pattern, a string of message symbols."""
    if not patterns:
        return
    letters = np.frombuffer("\n".join(patterns).encode(), np.uint8)
    text = np.where(letters == 10, -1, letters.astype(np.int64) - 97)
    rules = [_message(chr(97 + i)) for i in range(12)]
    while len(text) > 1 and (paired := _pair_up(text, len(rules))):
        text, new = paired
        rules += [product(rules[a], rules[b]) for a, b in new.tolist()]
    matrix = None
    for x in [*text.tolist(), -1]:
        if x < 0:
            yield matrix
            matrix = None
        else:
            matrix = product(matrix, rules[x]) if matrix else rules[x]
