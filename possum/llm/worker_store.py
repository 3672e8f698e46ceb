"""What Spark's Python workers keep from task to task."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from types import ModuleType

KEPT_WORDS = 400_000


def kept_in_worker(name: str, make: Callable):
    """``make()``, or what an earlier task of this process made under ``name``."""
    store = sys.modules.setdefault("_possum_kept", ModuleType("_possum_kept")).__dict__
    if name not in store:
        store[name] = make()
    return store[name]


class WordStore(dict):
    """Values by word, of which at least the last KEPT_WORDS used ones are kept."""

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def missing(self, words: Iterable[str]) -> set[str]:
        """Those of ``words`` that have no value yet. The others can be read until the next call."""
        if len(self) > KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        words = set(words).difference(self)
        again = words.intersection(self.older)
        self.update((word, self.older[word]) for word in again)
        return words - again
