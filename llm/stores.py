"""What a Python worker keeps from one task to the next.

Tokens of words are worth keeping: words come back, and encoding them is most
of the work.  A store holds a bounded number of short words, so its memory is
bounded in bytes; long runs of text without white space are never kept."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

ENTRIES = 1 << 18
LONGEST = 64


class Store(dict):
    """Values by word, made by ``make`` when they are missing.

    Holds two generations of at most ``entries`` words each.  When the newer
    one is full it becomes the older one, and what was not used since the last
    change is forgotten; frequent words therefore stay."""

    def __init__(self, entries: int = ENTRIES):
        super().__init__()
        self.entries, self.older = entries, {}

    def make(self, word):
        raise NotImplementedError

    def keep(self, items: dict) -> None:
        if len(self) + len(items) > self.entries:
            self.older.clear()  # first, so that three generations are never held at once
            self.older.update(self)
            self.clear()
        self.update(items)

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        if len(word) <= LONGEST:
            self.keep({word: value})
        return value


def kept(name: str, make: Callable):
    """The object called ``name`` in this Python process, made on first use.

    Functions travel to the workers by value, so their module's variables
    start anew with every task; this one lives as long as the worker."""
    state = vars(sys.modules.setdefault("tickwise_worker_state", types.ModuleType("tickwise_worker_state")))
    if name not in state:
        state[name] = make()
    return state[name]
