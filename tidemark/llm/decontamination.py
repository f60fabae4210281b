"""Benchmark passages inside documents, whole or slightly edited.

By the q-gram lemma, a passage of n characters with at most k edits still
shares n - q + 1 - k * q of its q-grams with the original, and edits shift them
by at most k places.  So shared 8-byte grams are counted in overlapping bands of
diagonals (place in the document minus place in the passage), and only regions
that reach that bound are aligned.

Texts are compared as bytes with A-Z lower-cased and white space read as
spaces.  Passages longer than ``WINDOW`` are searched as overlapping windows.
Short windows besides lie so close that every excerpt of ``EXCERPT`` bytes holds
a whole one, so a leak of part of an item is found too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.store import corpus_table
from tidemark.llm.words import NOT_SPACE, groups, text_bytes

Q = 8
WINDOW = 200
EXCERPT = 100
SHORT_WINDOW = 76
# Edits allowed in a passage, as a share of its length.
EDIT_SHARE = 0.08
# Benchmark text searched for in one pass over the documents; a larger benchmark takes several.
BLOCK_BYTES = 8_000_000

_SIEVE_BITS = 22
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[~NOT_SPACE] = 0x20
_FOLD[ord("A"): ord("Z") + 1] += 32
LEAKS = "doc_id long, item_id long, start long, n_characters long, edits int"


class Passages(NamedTuple):
    """Windows of benchmark items, and their grams in sorted order with the window and place of each."""

    items: list[int]
    texts: list[np.ndarray]
    grams: np.ndarray
    window: np.ndarray
    place: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """The 8 bytes that begin at each place, as one integer."""
    out = np.empty(max(len(data) - Q + 1, 0), np.uint64)
    for shift in range(min(Q, len(out))):
        part = out[shift::Q]
        part[:] = np.frombuffer(data[shift: shift + Q * len(part)].tobytes(), "<u8")
    return out


def _sieve(grams: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SIEVE_BITS)).astype(np.int64)


def _budget(n: int) -> tuple[int, int]:
    """(edits allowed, grams still shared) for a passage of ``n`` bytes."""
    edits = int(EDIT_SHARE * n)
    return edits, max(n - Q + 1 - edits * Q, 1)


def _passages(rows: list) -> Passages:
    items, texts = [], []
    for item, text in rows:
        data = _FOLD[np.frombuffer(text.strip().encode(), np.uint8)]
        windows = [(WINDOW, WINDOW // 2)] + [(SHORT_WINDOW, EXCERPT - SHORT_WINDOW + 1)] * (len(data) > EXCERPT)
        for size, stride in windows:
            last = max(len(data) - size, 0)
            for start in sorted({*range(0, last, stride), last}):
                items.append(item)
                texts.append(data[start: start + size])
    grams = [_grams(t) for t in texts]
    sizes = np.array([len(g) for g in grams], np.int64)
    window = np.repeat(np.arange(len(grams)), sizes)
    place = np.concatenate([np.arange(n) for n in sizes] or [np.zeros(0, np.int64)])
    flat = np.concatenate(grams or [np.zeros(0, np.uint64)])
    order = np.argsort(flat, kind="stable")
    return Passages(items, texts, flat[order], window[order], place[order])


def align(passage: np.ndarray, region: np.ndarray, edits: int) -> tuple[int, int] | None:
    """(edits, end in region) of the best place for ``passage`` in ``region``, if it needs at most ``edits``.

    ``region`` spans the band: row i of the alignment sees only the places that
    start within the region's surplus over the passage.
    """
    band = len(region) - len(passage) + edits + 1
    if band <= 0:
        return None
    padded = np.concatenate([region, np.zeros(len(passage) + band, np.uint8)])
    costs, steps = np.zeros(band + 1, np.int64), np.arange(band + 1)
    costs[-1] = len(passage)
    for i, letter in enumerate(passage):
        costs[:-1] = np.minimum(costs[:-1] + (padded[i: i + band] != letter), costs[1:] + 1)
        costs[:-1] = np.minimum.accumulate(costs[:-1] - steps[:-1]) + steps[:-1]
        if costs.min() > edits:
            return None
    best = int(costs[:-1].argmin())
    return (int(costs[best]), min(best + len(passage), len(region))) if costs[best] <= edits else None


def _dense(at: np.ndarray, reach: int, least: int) -> np.ndarray:
    """Which of the sorted places have ``least`` of them within ``reach``, themselves included."""
    first = np.flatnonzero(np.searchsorted(at, at + reach, "right") - np.arange(len(at)) >= least)
    marks = np.zeros(len(at) + 1, np.int64)
    np.add.at(marks, first, 1)
    np.add.at(marks, np.searchsorted(at, at[first] + reach, "right"), -1)
    return np.cumsum(marks[:-1]) > 0


def _search(data: np.ndarray, bounds: np.ndarray, known: Passages, sieve: np.ndarray) -> Iterator[tuple]:
    """(text, item, start, end, edits) of each passage found in the texts that ``bounds`` delimits."""
    limits = np.array([_budget(len(t)) for t in known.texts])
    grams = _grams(data)
    at = np.flatnonzero(sieve[_sieve(grams)])
    at = at[_dense(at, WINDOW + int(limits[:, 0].max()), int(limits[:, 1].min()))]
    low, high = (np.searchsorted(known.grams, grams[at], side) for side in ("left", "right"))
    repeats = high - low
    at, entry = np.repeat(at, repeats), np.repeat(low - np.cumsum(repeats) + repeats, repeats) + np.arange(int(repeats.sum()))
    window = known.window[entry]
    text = np.searchsorted(bounds, at, "right") - 1
    width = limits[window, 0] + 1
    # Diagonals are shifted to be positive; each gram counts in the two bands that overlap there.
    band = (at - known.place[entry] + WINDOW) // width
    # Text, window and band of each region as one number.
    bands = len(data) + 2 * WINDOW + 2
    region_of = (text * len(known.texts) + window) * bands + band + 1
    keys, counts = np.unique(np.concatenate([region_of, region_of - 1]), return_counts=True)
    window = keys // bands % len(known.texts)
    reached = np.flatnonzero(counts >= limits[window, 1])
    best = {}
    sizes = np.array([len(t) for t in known.texts])
    # Long windows go first, and a short one counts only where none of them is found.
    reached = reached[np.argsort(-sizes[window[reached]], kind="stable")]
    for key, w in zip(keys[reached].tolist(), window[reached].tolist()):
        one, b, edits = key // bands // len(known.texts), key % bands - 1, int(limits[w, 0])
        passage = known.texts[w]
        held = best.get((one, known.items[w]))
        if held and (held[0] == 0 or held[2] - held[1] > len(passage) + edits):
            continue
        start = max(b * (edits + 1) - WINDOW - edits, int(bounds[one]))
        region = data[start: min((b + 2) * (edits + 1) - WINDOW + len(passage) + edits, int(bounds[one + 1]))]
        exact = region.tobytes().find(passage.tobytes())
        placed = (0, exact + len(passage)) if exact >= 0 else align(passage, region, edits)
        if placed:
            end = start + placed[1]
            best[one, known.items[w]] = min(best.get((one, known.items[w]), (edits + 1,)), (
                placed[0], max(end - len(passage), int(bounds[one])), end))
    for (one, item), (edits, start, end) in best.items():
        yield one, item, start, end, edits


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, start, n_characters, edits): the best place of every benchmark item that a document holds.

    Places count characters from 0.  Null texts hold nothing, and items
    shorter than 8 bytes have no gram to find.
    """
    items = benchmark.where(F.octet_length(F.trim(item_text_col)) >= Q).select(
        F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("passage")).distinct()
    size = items.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "passage"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast(_passages([(r.item, r.passage) for r in rows]))

        def leaks(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known = sent.value
            sieve = np.zeros(1 << _SIEVE_BITS, bool)
            sieve[_sieve(known.grams)] = True
            for batch in batches:
                all_bytes, offsets = text_bytes(batch.column(1))
                for part in groups(offsets) if known.texts else ():
                    data = _FOLD[all_bytes[offsets[part.start]: offsets[part.stop]]]
                    bounds = offsets[part.start: part.stop + 1] - offsets[part.start]
                    out = []
                    for one, item, start, end, edits in _search(data, bounds, known, sieve):
                        whole = (data[bounds[one]: end] & 0xC0) != 0x80
                        before = int(whole[: start - bounds[one]].sum())
                        out.append((batch.column(0)[part.start + one].as_py(), item, before, int(whole.sum()) - before, edits))
                    if out:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.int32()])],
                                              ["doc_id", "item_id", "start", "n_characters", "edits"])

        one = texts.mapInArrow(leaks, LEAKS)
        found = one if found is None else found.union(one)
    return found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of ``benchmark`` that a document of ``documents`` holds, whole or slightly edited."""
    return find_leaks(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
