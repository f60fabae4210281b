"""Simple-8b coding of integer ids, word-aligned and in blocks.

A 64-bit word holds a 4-bit selector in its low bits and a payload of 60 bits
that packs as many equally wide ids as fit.  An id of more than 60 bits is
escaped: selector 15, then the id verbatim in the next word.  Every block of
``BLOCK`` ids begins with a new word, and the block offsets allow all blocks to
be packed and unpacked at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# Selector -> ids in a word; each takes 60 // count bits.
COUNTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = 15


def _widest(bits: np.ndarray) -> list[np.ndarray]:
    """For each count n: the widest of the n ids that begin at each place."""
    runs = {1: bits}
    for n in COUNTS[1:]:
        have = max(m for m in runs if m < n)
        if 2 * have < n:
            have = n // 2
        a = runs[have]
        shifted = np.zeros_like(a)
        shifted[:, : a.shape[1] - (n - have)] = a[:, n - have:]
        runs[n] = np.maximum(a, shifted)
    return [runs[n] for n in COUNTS]


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, offsets): ``ids`` (unsigned 64-bit) packed, and where each block's words begin."""
    n_blocks = -(-len(ids) // BLOCK)
    if not n_blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    values = np.zeros((n_blocks, BLOCK + COUNTS[-1]), np.uint64)
    whole, rest = divmod(len(ids), BLOCK)
    values[:whole, :BLOCK] = ids[: whole * BLOCK].reshape(whole, BLOCK)
    if rest:
        values[whole, :rest] = ids[whole * BLOCK:]
    top = (values >> np.uint64(32)).astype(np.uint32)
    low = values.astype(np.uint32)
    # frexp's exponent of a 32-bit integer is its bit length.
    bits = np.where(top > 0, 32 + np.frexp(top.astype(np.float64))[1], np.frexp(low.astype(np.float64))[1]).astype(np.uint8)
    choice = np.full(values.shape, ESCAPE, np.uint8)
    for selector, (n, widest) in enumerate(zip(COUNTS, _widest(bits))):
        choice[widest <= 60 // n] = selector
    step = np.ones(16, np.int64)
    step[: len(COUNTS)] = COUNTS
    last = np.full(n_blocks, BLOCK)
    last[-1] = rest or BLOCK
    # All blocks take their next word together; places past a block's end are dropped afterwards.
    rows, at, walked = np.arange(n_blocks), np.zeros(n_blocks, np.int64), []
    while (at < last).any():
        walked.append(at)
        at = np.minimum(at + step[choice[rows, at]], last)
    places = np.stack(walked, 1)
    blocks, order = np.nonzero(places < last[:, None])
    places = places[blocks, order]
    selectors, flat = choice[blocks, places], values.ravel()
    places = places + blocks * values.shape[1]
    escaped = selectors == ESCAPE
    target = np.arange(len(selectors)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(selectors) + int(escaped.sum()), np.uint64)
    words[target] = selectors
    words[target[escaped] + 1] = flat[places[escaped]]
    for selector in np.unique(selectors[~escaped]):
        mine, n = selectors == selector, COUNTS[selector]
        packed = np.zeros(int(mine.sum()), np.uint64)
        for k in range(n):
            packed |= flat[places[mine] + k] << np.uint64(4 + k * (60 // n))
        words[target[mine]] |= packed
    return words, target[np.searchsorted(blocks, np.arange(n_blocks))].astype(np.int32)


def unpack(words: np.ndarray, offsets: np.ndarray, n_ids: int) -> np.ndarray:
    """The ``n_ids`` ids that ``pack`` wrote."""
    if not n_ids:
        return np.zeros(0, np.uint64)
    selectors = (words & np.uint64(15)).astype(np.int64)
    marked = selectors == ESCAPE
    verbatim = np.zeros(len(words), bool)
    if marked.any():
        # In a run of words marked as escapes every second one is an escaped id; a run ends with its block.
        begins = marked.copy()
        begins[1:] &= ~marked[:-1]
        begins[offsets] |= marked[offsets]
        places = np.arange(len(words))
        since = places - np.maximum.accumulate(np.where(begins, places, 0))
        verbatim[1:] = (marked & (since % 2 == 0))[:-1]
    step = np.ones(16, np.int64)
    step[: len(COUNTS)] = COUNTS
    sizes = np.where(verbatim, 0, step[selectors])
    before = np.cumsum(sizes) - sizes
    block = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    width = BLOCK + COUNTS[-1]
    places = before - before[offsets][block] + block * width
    out = np.zeros((len(offsets), width), np.uint64)
    flat = out.ravel()
    escapes = np.flatnonzero(verbatim)
    flat[places[escapes - 1]] = words[escapes]
    for selector, n in enumerate(COUNTS):
        mine = np.flatnonzero((selectors == selector) & ~verbatim)
        mask = np.uint64((1 << (60 // n)) - 1)
        for k in range(n if len(mine) else 0):
            flat[places[mine] + k] = (words[mine] >> np.uint64(4 + k * (60 // n))) & mask
    return out[:, :BLOCK].ravel()[:n_ids]
