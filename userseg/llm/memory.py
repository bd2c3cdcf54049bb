"""What a Python worker remembers: bounded results from slice to slice, and one operator's objects from task to task.

Spark reuses its Python workers for later jobs. What one operator has gathered
is freed when another one starts, or the worker would grow with every operator.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Sequence


class Memory:
    """Results by key. When ``size`` keys are full, those not used since the last time it was full are forgotten.

    ``make`` works out the results of several new keys at once; none may be None.
    """

    def __init__(self, make: Callable[[Sequence[str]], Iterable], size: int):
        self.make, self.size = make, size
        self.recent: dict = {}
        self.older: dict = {}

    def learn(self, keys: set) -> None:
        """Take in keys that are not among the recent ones."""
        if len(self.recent) + len(keys) > self.size:
            self.older, self.recent = self.recent, {}
        known = self.older
        self.recent.update((k, known[k]) for k in keys if k in known)
        new = [k for k in keys if k not in known]
        self.recent.update(zip(new, self.make(new)))

    def all(self, keys: Sequence[str]) -> list:
        """The result of every key, in order."""
        found = list(map(self.recent.get, keys))
        if None in found:
            self.learn({k for k, r in zip(keys, found) if r is None})
            found = [self.recent.get(k) if r is None else r for k, r in zip(keys, found)]
        return found


_kept: dict[tuple[str, str], object] = {}


def keep(owner: str, name: str, make: Callable[[], object]):
    """The object ``name`` of an operator, made once per worker."""
    free_others(owner)
    if (owner, name) not in _kept:
        _kept[owner, name] = make()
    return _kept[owner, name]


def free_others(owner: str) -> None:
    """Forget what other operators have kept in this worker."""
    others = [k for k in _kept if k[0] != owner]
    for key in others:
        del _kept[key]
    if others:
        gc.collect()  # a memory and the encoder it belongs to refer to each other
