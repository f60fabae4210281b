"""Token ids of many texts, encoding each distinct piece of text once.

Prose repeats its words, so a batch is cut into pieces at places where the
tokenizers' split patterns always cut too: before a space that a word or mark
follows, and between an ASCII letter or digit and ASCII punctuation.  The
library encodes only pieces not seen before; their ids are then gathered for
the whole batch.  The ids equal those of encoding each text whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from tidemark.llm.words import groups, hash_spans, text_bytes

# Distinct pieces, and ids of them all, remembered by a worker; beyond either the memory starts afresh.
REMEMBERED_PIECES = 1_000_000
REMEMBERED_IDS = 8_000_000
GROUP_BYTES = 1_000_000

_ALNUM = np.zeros(256, bool)
for _first, _last in ("09", "az", "AZ"):
    _ALNUM[ord(_first): ord(_last) + 1] = True
# An apostrophe may belong to a contraction, so it stays with its neighbours.
_MARK = np.zeros(256, bool)
_MARK[0x21:0x7F] = True
_MARK &= ~_ALNUM
_MARK[ord("'")] = False
# Bytes that begin a visible character: printable ASCII, and Latin letters with accents.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3] = True


def tokenizer_file(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` of the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def gather(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``values[begin[i]: begin[i] + size[i]]`` for every i, one after the other."""
    ends = np.cumsum(size)
    shift = np.repeat(begin - (ends - size), size)
    return values[np.arange(len(shift)) + shift]


class TextCoder:
    """Encodes Arrow arrays of texts with one tokenizer file; special tokens' strings are ordinary text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begin, self.size, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.fromiter(map(len, coded), np.int64, len(coded))
        ids = np.fromiter((i for ids in coded for i in ids), np.uint32, int(size.sum()))
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.slots = np.insert(self.slots, at, (order + len(self.size)).astype(np.int32))
        self.begin = np.concatenate([self.begin, (len(self.ids) + np.cumsum(size) - size).astype(np.int32)])
        self.size = np.concatenate([self.size, size.astype(np.int32)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For each group of texts: which they are, all their ids, and the number of ids of each."""
        all_bytes, offsets = text_bytes(texts)
        for part in groups(offsets, GROUP_BYTES):
            data = all_bytes[offsets[part.start]: offsets[part.stop]]
            bounds = offsets[part.start: part.stop + 1] - offsets[part.start]
            cut = np.zeros(len(data) + 1, bool)
            alnum, mark = _ALNUM[data], _MARK[data]
            cut[1:-1] = (alnum[:-1] & mark[1:]) | (mark[:-1] & alnum[1:])
            cut[:-2] |= (data[:-1] == 0x20) & _VISIBLE[data[1:]]
            cut[bounds] = True
            starts = np.flatnonzero(cut)
            starts, ends = starts[:-1], starts[1:]
            codes, keys = pd.factorize(hash_spans(data, starts, ends))
            if len(self.keys) + len(keys) > REMEMBERED_PIECES or len(self.ids) > REMEMBERED_IDS:
                self._forget()
            at = np.searchsorted(self.keys, keys)
            new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys) if len(self.keys) else np.arange(len(keys))
            if len(new):
                first = np.empty(len(keys), np.int64)
                first[codes[::-1]] = np.arange(len(codes))[::-1]
                raw = data.tobytes()
                spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
                self._learn(keys[new], [raw[s:e].decode() for s, e in spans])
            slots = self.slots[np.searchsorted(self.keys, keys)][codes] if len(keys) else codes
            size = self.size[slots]
            total = np.concatenate([[0], np.cumsum(size)])
            yield part, gather(self.ids, self.begin[slots], size), np.diff(total[np.searchsorted(starts, bounds)])


@lru_cache(maxsize=2)
def text_coder(path: str) -> TextCoder:
    return TextCoder(path)
