"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

The text jobs look at every word of every document.  Making a Python string
of each would cost most of their time, so a batch is split and hashed with a
few array passes.  A word's hash is a polynomial over random 64-bit byte codes
with A-Z coded as a-z, finished by a mixer.  Such polynomials collide for certain
patterns of a thousand letters and more, so long spans are hashed by BLAKE2.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in groups of about this many bytes, which bounds the arrays made for them.
GROUP_BYTES = 1_000_000
# Spans of this many bytes get a cryptographic hash.
LONG_SPAN = 512

# Bytes that belong to words: everything but white space; or ASCII letters, digits and all non-ASCII characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[0x80:] = True
for _first, _last in ("09", "az", "AZ"):
    LETTERS_DIGITS[ord(_first): ord(_last) + 1] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_EXACT_CODES = np.random.default_rng(20240304).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _EXACT_CODES.copy()
_FOLDED_CODES[ord("A"): ord("Z") + 1] = _FOLDED_CODES[ord("a"): ord("z") + 1]


class Words(NamedTuple):
    """Words of a group of texts, in order: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    texts: slice


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _EXACT_CODES) -> np.ndarray:
    """Hash of ``data[starts[i]: ends[i]]`` for every i; ``codes`` gives each byte's 64-bit code."""
    hashes = _polynomials(data, starts, ends, codes)
    folded = codes[ord("A")] == codes[ord("a")]
    for i in np.flatnonzero(ends - starts >= LONG_SPAN).tolist():
        span = data[starts[i]: ends[i]].tobytes()
        digest = blake2b(span.lower() if folded else span, digest_size=8, key=codes[:4].tobytes()).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def _polynomials(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        size = 1 << max(20, int(len(data) + 1).bit_length())
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * _powers(_BASE, size)[: len(data)], out=total[1:])
        return mix((total[ends] - total[starts]) * _powers(_INVERSE, size)[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of ``texts`` and each text's offset in them; a null is an empty text."""
    # Arrow keeps the memory of earlier batches otherwise, beside what NumPy needs for this one.
    pa.default_memory_pool().release_unused()
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def groups(offsets: np.ndarray, size: int = GROUP_BYTES) -> Iterator[slice]:
    """Consecutive texts of about ``size`` bytes together, one at least."""
    at, last = 0, len(offsets) - 1
    while at < last:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield slice(at, min(end, last))
        at = min(end, last)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """Split every text into maximal runs of ``word_bytes``; one ``Words`` per group of texts."""
    all_bytes, offsets = text_bytes(texts)
    for part in groups(offsets):
        begin = offsets[part.start]
        data = all_bytes[begin: offsets[part.stop]]
        bounds = offsets[part.start: part.stop + 1] - begin
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = word_bytes[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        cut = bounds[:-1]
        starts = inside & ~before
        starts[cut] = inside[cut]
        ends = before & ~inside
        ends[cut] |= before[cut]
        starts, ends = np.flatnonzero(starts[:-1] if len(data) else starts[:0]), np.flatnonzero(ends)
        yield Words(hash_spans(data, starts, ends, _FOLDED_CODES), np.searchsorted(starts, bounds), starts, ends, data, part)


def word_hash(word: str) -> int:
    """The hash that ``split_words`` gives to ``word``."""
    return int(next(split_words(pa.array([word]), np.ones(256, bool))).hashes[0])
