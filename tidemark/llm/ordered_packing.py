"""Packing that keeps documents in order, with cuts chosen by dynamic programming.

Consecutive documents form one stream of tokens, cut into sequences.  A cut may
fall after a document, after a sentence or, at a higher price, inside one.  One
pass over the possible cuts finds those of least padding and penalties together:
the best way to end a sequence at a place builds on the best ways to end one
before it, and a monotone queue holds the earlier places worth starting from.
Sequences whose length is a power of two need no padding, which adds a few exact
starts to each place.

A stretch is a few hundred sequences of documents that a task reads one after the
other, so no text is shuffled.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.store import corpus_table
from tidemark.llm.tokens import text_coder, tokenizer_file

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
# What a cut costs, in tokens of padding: after a document, between two sentences of one, and inside a sentence.
DOCUMENT_CUT, SENTENCE_CUT, INNER_CUT = 8.0, 10.0, 24.0
# Inside a sentence a cut may fall at every multiple of this many tokens.
INNER_STEP = 32
# Shorter sequences than this are not sought for their length being a power of two.
SHORTEST = 64


@lru_cache(maxsize=2)
def _sentence_marks(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Which ids end with a full stop, question mark, exclamation mark or line end, and which begin with a blank."""
    tokenizer = text_coder(path).tokenizer
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    ends = np.array([t.rstrip("\"')]»”’").endswith((".", "!", "?", "…", "。", "！", "？", "\n")) for t in texts])
    return ends, np.array([t[:1].isspace() or t.endswith("\n") for t in texts])


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a stream of tokens may be cut, in order, with the cost of each."""
    cost = np.zeros(len(ids) + 1)
    cost[INNER_STEP::INNER_STEP] = INNER_CUT
    cost[1:-1][ends[ids[:-1]] & blank[ids[1:]]] = SENTENCE_CUT
    cost[doc_ends] = DOCUMENT_CUT
    places = np.flatnonzero(cost)
    return places, cost[places]


def _exact_starts(places: np.ndarray, capacity: int, shortest: int) -> tuple[list[int], list[int]]:
    """Pairs (end, start) of places a power of two apart, by number from 1 on, 0 being the stream's begin; ends ascend."""
    number = np.full(places[-1] + 1, -1)
    number[np.append(0, places)] = np.arange(len(places) + 1)
    pairs = []
    for power in range(shortest.bit_length() - 1, capacity.bit_length()):
        far = np.searchsorted(places, 1 << power)
        start = number[places[far:] - (1 << power)]
        pairs.append(np.stack([np.arange(far, len(places)) + 1, start])[:, start >= 0])
    pairs = np.concatenate(pairs, axis=1)
    return pairs[:, np.argsort(pairs[0], kind="stable")].tolist()


def best_cuts(places: np.ndarray, penalty: np.ndarray, capacity: int = SEQUENCE_TOKENS, shortest: int = SHORTEST) -> np.ndarray:
    """The places where sequences end, of least padding and penalties together; the last place is always one.

    ``places`` are ascending, above 0 and at most ``capacity``, a power of two, apart.
    Only lengths from ``shortest`` on count as free of padding.
    """
    ends, exact = _exact_starts(places, capacity, shortest)
    ends.append(0)
    pair, at = 0, np.append(0, places)
    at, cost, source = at.tolist(), [0.0] * len(at), [0] * len(at)
    # Starts from which a padded sequence may come, by cost plus place: ascending, the best first.
    starts = deque([(0.0, 0)])
    for end, fine in enumerate(penalty.tolist(), 1):
        place = at[end]
        while at[starts[0][1]] < place - capacity:
            starts.popleft()
        best, origin = starts[0]
        best += capacity - place
        while ends[pair] == end:
            start = exact[pair]
            pair += 1
            if cost[start] < best:
                best, origin = cost[start], start
        cost[end], source[end] = best + fine, origin
        worth = best + fine + place
        while starts and starts[-1][0] >= worth:
            starts.pop()
        starts.append((worth, end))
    chosen, end = [], len(at) - 1
    while end:
        chosen.append(at[end])
        end = source[end]
    return np.array(chosen[::-1], np.int64)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    coder, (ends, blank), sequences = text_coder(tokenizer), _sentence_marks(tokenizer), 0
    for batch in batches:
        task = (batch.column("task")[0].as_py() << 40) if batch.num_rows else 0
        for part, ids, sizes in coder.encode(batch.column("text")):
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            doc_ends = np.cumsum(sizes + 1)
            cuts = best_cuts(*possible_cuts(ids, doc_ends, ends, blank), capacity)
            piece_ends = np.union1d(doc_ends, cuts)
            starts = np.append(0, piece_ends[:-1])
            doc, sequence = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(cuts, starts, "right")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), piece_ends.tolist())]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id")[part].take(pa.array(doc)), "start": pa.array(starts - np.append(0, doc_ends)[doc]),
                "length": pa.array(piece_ends - starts), "ids_crc32": pa.array(sums, pa.int64()),
                "doc_tokens": pa.array((sizes + 1)[doc], pa.int64()), "sequence_id": pa.array(sequence + task + sequences),
                "offset": pa.array(starts - np.append(0, cuts)[sequence])})
            sequences += len(cuts)


def pack_in_order(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset) of every piece of every document.

    Documents keep the order in which the table is read.  ``start`` counts the
    document's tokens before the piece, ``offset`` those of the sequence;
    ``doc_tokens`` includes the end id.  A null text is an empty one, of the end
    id alone; rows that repeat an id or have none are packed like any other.
    """
    texts = docs.select(F.spark_partition_id().cast("long").alias("task"), F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(partial(_pack, tokenizer=tokenizer, capacity=capacity, end_id=end_id),
                            "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def sequences_in_order(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Cut all of ``documents``, in order, into sequences of at most 1024 tokens with little padding."""
    return pack_in_order(corpus_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer, "byte_bpe_50k.json"))
