"""Simple-8b coding: unsigned integers packed into 64-bit words.

The top 4 bits of a word select how many values it holds and with how many bits each; the rest holds the
values, the first one lowest.  A value of more than 60 bits is written as an escape word followed by the
value itself.  Packing restarts at given cuts, so any part between two cuts can be decoded on its own.
"""

from __future__ import annotations

import numpy as np

#: Selector: (values in the word, bits of each).
LAYOUTS = {2: (60, 1), 3: (30, 2), 4: (20, 3), 5: (15, 4), 6: (12, 5), 7: (10, 6), 8: (8, 7), 9: (7, 8),
           10: (6, 10), 11: (5, 12), 12: (4, 15), 13: (3, 20), 14: (2, 30), 15: (1, 60)}
ESCAPE = 1
_COUNT = np.zeros(16, dtype=np.int64)
for _selector, (_n, _) in LAYOUTS.items():
    _COUNT[_selector] = _n


def _selectors(values: np.ndarray) -> np.ndarray:
    """For a word that starts at each position, the selector that holds the most values."""
    bits = np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8) if len(values) else np.empty(0, np.uint8)
    chosen = np.full(len(values), ESCAPE, dtype=np.uint8)
    widest, covered = bits.copy(), 1  # most bits of any of the ``covered`` values from each position on
    for selector, (n, width) in sorted(LAYOUTS.items(), reverse=True):
        while covered < n:
            step = min(covered, n - covered)
            ahead = np.zeros_like(widest)  # beyond the end: nothing, which any width can hold
            ahead[:max(0, len(widest) - step)] = widest[step:]
            widest, covered = np.maximum(widest, ahead), covered + step
        chosen[widest <= width] = selector
    exact = values >= np.uint64(2**60)
    chosen[exact] = ESCAPE
    return chosen


def encode(values: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``values``; ``cuts`` are the starts of the separate parts and the end of the last.

    Returns the words, and for each cut its place among them.
    """
    values = values.astype(np.uint64)
    selectors = _selectors(values)
    jump = np.where(selectors == ESCAPE, 1, _COUNT[selectors]).astype(np.uint8).tobytes()
    starts, firsts = [], [0]
    for at, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        while at < end:
            starts.append(at)
            at += jump[at]
        firsts.append(len(starts))
    starts = np.array(starts, dtype=np.int64)
    end = np.repeat(cuts[1:], np.diff(firsts))
    used = selectors[starts]
    place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(used == ESCAPE)])[:-1]
    words = np.zeros(len(starts) + int((used == ESCAPE).sum()), dtype=np.uint64)
    for selector, (n, width) in LAYOUTS.items():
        mine = np.flatnonzero(used == selector)
        word = np.full(len(mine), selector << 60, dtype=np.uint64)
        for j in range(n):
            at = starts[mine] + j
            inside = at < end[mine]
            word[inside] |= values[at[inside]] << np.uint64(j * width)
        words[place[mine]] = word
    escaped = np.flatnonzero(used == ESCAPE)
    words[place[escaped]] = np.uint64(ESCAPE << 60)
    words[place[escaped] + 1] = values[starts[escaped]]
    return words, np.append(place, len(words))[np.array(firsts)]


def decode(words: np.ndarray, cuts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of the parts that start at ``cuts`` among the words (with the end), ``sizes`` values each."""
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    if (selectors == 0).any() or (selectors == ESCAPE).any():
        is_value = np.zeros(len(words), dtype=bool)  # a word after an escape is a value, whatever its top bits
        for at in np.flatnonzero(selectors == ESCAPE).tolist():
            if not is_value[at]:
                is_value[at + 1] = True
        heads = np.flatnonzero(~is_value)
    else:
        heads = np.arange(len(words))
    used = selectors[heads]
    part = np.searchsorted(cuts, heads, side="right") - 1
    counts = np.where(used == ESCAPE, 1, _COUNT[used])
    before = np.concatenate([[0], np.cumsum(counts)])
    first_head = np.searchsorted(heads, cuts[:-1])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    target = before[:-1] - before[first_head][part] + starts[part]
    out = np.zeros(int(starts[-1]), dtype=np.uint64)
    for selector, (n, width) in LAYOUTS.items():
        mine = np.flatnonzero(used == selector)
        mask = np.uint64((1 << width) - 1)
        for j in range(n if len(mine) else 0):
            at = target[mine] + j
            inside = at < starts[part[mine] + 1]
            out[at[inside]] = (words[heads[mine[inside]]] >> np.uint64(j * width)) & mask
    escaped = np.flatnonzero(used == ESCAPE)
    out[target[escaped]] = words[heads[escaped] + 1]
    return out
