"""Cheapest edits that bring a sequence of chat turns into a wanted order of roles.

Turns are single letters that stand for a role and a fault. Every turn has a
transfer matrix in the min-plus sense: for each state before and after it, the
lowest cost of editing the turn and the edits in order. The product of two
matrices describes two turns in a row. Frequent neighbours are replaced by new
symbols (Re-Pair), whose matrix is worked out once, so sequences that share
parts share the work.

The wanted order is nothing, or an optional system turn and then one or more
pairs of a user's and an assistant's turn.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np

ROLES = "sua"  # initials of system, user, assistant; any other role comes after them
FAULTS = ("none", "blank", "duplicate", "truncated")

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3  # on top, for a truncated turn that stays

# States are the role of the turn before: none yet, system, user, assistant. From each, the states a role leads to.
STATES = range(4)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
COMPLETE = (0, 3)

# A pair becomes a symbol if it occurs this often and makes up this part of all symbols.
LEAST_USES, LEAST_PART = 4, 1 / 128

# Distinct sequences whose edits a Python worker remembers.
MAX_CACHED = 200_000

MODULUS, BASE = (1 << 61) - 1, 1_000_003


class Rope:
    """Edits in order, as a tree whose parts are shared; a hash of each part makes long ones quick to compare."""

    __slots__ = ("parts", "size", "power", "hash")

    def __init__(self, parts: tuple, size: int, power: int, digest: int):
        self.parts, self.size, self.power, self.hash = parts, size, power, digest

    @classmethod
    def of(cls, letters: str) -> Rope:
        return reduce(cls.__add__, (cls((c,), 1, BASE, ord(c)) for c in letters), EMPTY)

    def __add__(self, other: Rope) -> Rope:
        if not self.size or not other.size:
            return self if self.size else other
        digest = (self.hash * other.power + other.hash) % MODULUS
        return Rope((self, other), self.size + other.size, self.power * other.power % MODULUS, digest)

    def __lt__(self, other: Rope) -> bool:
        """Compare as text, skipping the parts that are equal."""
        mine, others = [self] * (self.size > 0), [other] * (other.size > 0)
        while mine and others:
            a, b = mine.pop(), others.pop()
            if a.size == b.size and a.hash == b.hash:
                continue
            if a.size == b.size == 1:
                return a.parts < b.parts
            for side, part, split in ((mine, a, a.size >= b.size), (others, b, b.size >= a.size)):
                side.extend(reversed(part.parts) if split and part.size > 1 else (part,))
        return bool(others)

    def __str__(self) -> str:
        out, rest = [], [self]
        while rest:
            part = rest.pop()
            if part.size == 1:
                out.append(part.parts[0])
            else:
                rest.extend(reversed(part.parts))
        return "".join(out)


EMPTY = Rope((), 0, 1, 0)

# Per state before and state after: the cost and the edits, or None if it can't be reached.
Matrix = list[list[tuple[int, Rope] | None]]


def best(options: list[tuple[int, Rope]]) -> tuple[int, Rope] | None:
    """The lowest cost, ties to the edits that come first as text."""
    return min(options, default=None)


def product(one: Matrix, other: Matrix) -> Matrix:
    """Edits of two stretches in a row.

    Of equally dear edits of one stretch none is the beginning of another, so
    the first as text stays the first whatever follows it.
    """
    return [
        [best([(a[0] + b[0], a[1] + b[1]) for a, b in zip(row, column) if a and b]) for column in zip(*other)] for row in one
    ]


def matrix(edges: list[tuple[int, int, int, str]]) -> Matrix:
    return [[best([(cost, Rope.of(e)) for a, b, cost, e in edges if (a, b) == (p, q)]) for q in STATES] for p in STATES]


def insertions() -> Matrix:
    """Turns put in between two others: none, one, or a pair."""
    edges = [(p, p, 0, "") for p in STATES]
    for role_order in ("u", "a", "ua", "au"):
        for p in STATES:
            end = reduce(lambda state, role: NEXT.get((state, role)), role_order, p)
            if end is not None and end != p:
                edges.append((p, end, COSTS[INSERT] * len(role_order), INSERT * len(role_order)))
    return matrix(edges)


def turn_symbol(role: int, fault: int) -> str:
    """The letter of a turn, by its place in ``ROLES`` (3 for others) and in ``FAULTS``."""
    return chr(ord("a") + 4 * role + fault)


def turn_matrix(role: int, fault: int) -> Matrix:
    """Insert turns before it, then keep it, change its role or delete it."""
    edges = [(p, p, COSTS[DELETE], DELETE) for p in STATES]
    if FAULTS[fault] not in ("blank", "duplicate"):
        extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
        for (p, to), q in NEXT.items():
            if to == ROLES[role : role + 1]:
                edges.append((p, q, COSTS[KEEP] + extra, KEEP))
            elif to != "s":
                edges.append((p, q, COSTS[REROLE] + extra, REROLE))
    return product(insertions(), matrix(edges))


def replace_pair(symbols: np.ndarray, pair: tuple[int, int], new: int) -> np.ndarray:
    """Replace a pair of neighbours from the left; in a run of equal symbols every second place starts one."""
    at = np.flatnonzero((symbols[:-1] == pair[0]) & (symbols[1:] == pair[1]))
    if pair[0] == pair[1] and len(at):
        run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
        at = at[(at - run_start) % 2 == 0]
    symbols = symbols.copy()
    symbols[at] = new
    return np.delete(symbols, at + 1)


class Repairer:
    """Finds the cheapest edits of many sequences, with rules that grow from batch to batch."""

    def __init__(self):
        self.matrices = [turn_matrix(role, fault) for role in range(4) for fault in range(4)]
        self.rules: dict[tuple[int, int], int] = {}
        self.end = insertions()
        self.known: dict[str, tuple[int, str]] = {}

    def compress(self, symbols: np.ndarray) -> np.ndarray:
        """Apply the rules, and make new ones while some pair is frequent; -1 separates sequences."""
        for pair, new in self.rules.items():
            symbols = replace_pair(symbols, pair, new)
        while len(symbols) > 1:
            width = len(self.matrices)
            pairs = (symbols[:-1] * width + symbols[1:])[(symbols[:-1] >= 0) & (symbols[1:] >= 0)]
            found, counts = np.unique(pairs, return_counts=True)
            if not len(found) or counts.max() < max(LEAST_USES, LEAST_PART * len(symbols)):
                break
            pair = tuple(map(int, divmod(found[counts.argmax()], width)))
            self.rules[pair] = width
            self.matrices.append(product(*(self.matrices[p] for p in pair)))
            symbols = replace_pair(symbols, pair, width)
        return symbols

    def finish(self, symbols: list[int]) -> tuple[int, str]:
        """Cost and edits of a compressed sequence, multiplied in a balanced order."""
        rest = [*(self.matrices[s] for s in symbols), self.end]
        while len(rest) > 1:
            rest = [product(*rest[i : i + 2]) if i + 1 < len(rest) else rest[i] for i in range(0, len(rest), 2)]
        cost, edits = best([rest[0][0][q] for q in COMPLETE if rest[0][0][q]])
        return cost, str(edits)

    def repair(self, sequences: list[str]) -> list[tuple[int, str]]:
        """Cost and edits of every sequence of turn letters."""
        new = [s for s in dict.fromkeys(sequences) if s not in self.known]
        if len(self.known) + len(new) > MAX_CACHED:
            self.known.clear()
            new = list(dict.fromkeys(sequences))
        if new:
            # The separator is the letter before "a".
            symbols = self.compress(np.frombuffer("`".join(new).encode(), np.uint8).astype(np.int64) - ord("a"))
            for sequence, own in zip(new, np.split(symbols, np.flatnonzero(symbols < 0))):
                self.known[sequence] = self.finish(own[own >= 0].tolist())
        return [self.known[s] for s in sequences]


@lru_cache(1)
def task_repairer() -> Repairer:
    """The rules and sequences of this Python worker, kept from one task to the next."""
    return Repairer()
