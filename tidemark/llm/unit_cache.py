"""A bounded memory of how recurring units of text are encoded."""

from __future__ import annotations

import weakref
from collections.abc import Callable

LIMIT = 80_000
LONGEST = 100
_MISSING = object()
_alive: weakref.WeakSet = weakref.WeakSet()


class UnitCache(dict):
    """Maps a unit of text to its encoding, computing it at first use.

    Units are kept in two generations.  Once half of ``limit`` units are new, the older generation goes, except for
    what was used since: frequent units stay, and memory is bounded however many different units the corpus has.
    Units longer than ``LONGEST`` are not remembered.
    """

    def __init__(self, encode: Callable, limit: int = LIMIT):
        super().__init__()
        self._encode, self._limit, self._older = encode, limit // 2, {}
        _alive.add(self)

    __hash__ = object.__hash__

    def __missing__(self, unit):
        value = self._older.get(unit, _MISSING)
        if value is _MISSING:
            value = self._encode(unit)
            if len(unit) > LONGEST:
                return value
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[unit] = value
        return value

    def recall(self, units: list) -> list:
        """The encodings of the units that are remembered, and None for the others."""
        return [self[unit] if unit in self or unit in self._older else None for unit in units]

    def forget(self) -> None:
        self.clear()
        self._older = {}


def forget_units() -> None:
    """Free what the encoders of earlier stages remember in this worker process."""
    for cache in list(_alive):
        if cache:
            cache.forget()
