"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Every anchor searches all rows for windows of scores: first for its best rows of
the same label, then, for each of these positives, for the best rows of another
label within a range below the positive's score.  A search is a threshold join.
Anchors and rows are dealt into blocks; where two blocks meet, the rows go into an
inverted index that leaves out the trailing dimensions in which no product can
reach the lowest threshold.  Scores are summed over the indexed dimensions, pairs that
the norms of the remaining ones cannot lift to the threshold are dropped, and the
rest are summed to the end.  Thresholds start high and go down, round by round, only for
the windows that are not full yet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.store import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative's score lies between these percentages of its positive's.
FLOOR_PERCENT, CEILING_PERCENT = 50, 95
# Bytes of vectors in one block of anchors or of rows; two blocks meet in a worker's memory.
BLOCK_BYTES = 16_000_000
# Small tables are dealt to about this many tasks.
LEAST_TASKS = 16
# Rows and anchors scored at once inside a block, and dimensions summed between two prunings.
TILE = 1024
STEP = 16
# Rows expected above the first threshold, and how many times more in each further round.
FIRST_EXPECTED, WIDER = 64, 16
# Anchors whose vectors show how scores spread; they only steer the thresholds.
SAMPLE = 256
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def _whole_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector as whole numbers; null for those that take no part."""
    for batch in batches:
        out = []
        for vector in batch.column("vector"):
            values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) if vector.is_valid and len(vector) else None
            whole = None if values is None or vector.values.null_count else np.floor(SCALE * values)
            fits = whole is not None and np.isfinite(whole).all() and float(whole @ whole) < 2.0**62
            out.append(whole.astype("<i4").tobytes() if fits else None)
        yield pa.record_batch({"id": batch.column("id"), "label": batch.column("label"), "vector": pa.array(out, pa.binary())})


def _matrix(vectors: pa.ChunkedArray, width: int, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), "<i4").reshape(len(vectors), width).astype(kind)


def _norms_after(x: np.ndarray) -> np.ndarray:
    """For each row, the norms of its dimensions from 0 on, from ``STEP`` on, and so forth, and 0 at last."""
    squares = np.add.reduceat(np.square(x, dtype=np.float64), range(0, x.shape[1], STEP), axis=1)
    return np.sqrt(np.append(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(x), 1)), axis=1))


def _reaching(x: np.ndarray, y: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (i, j, score) with ``x[i] @ y[j] >= least[i]``, and perhaps a few within rounding below it."""
    norms_x, norms_y = _norms_after(x), _norms_after(y)
    slack = 1e-9 * norms_x[:, 0].max(initial=0) * norms_y[:, 0].max(initial=0) + 1e-6
    # Where a row's remaining norm cannot bring any anchor to its threshold, the row needs no index entries.
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(norms_x[:, 0] > 0, (least - slack) / norms_x[:, 0], np.where(least > 0, np.inf, -np.inf)).min(initial=np.inf)
    indexed = (norms_y[:, :-1] >= needed).sum(axis=1)
    order = np.argsort(-indexed, kind="stable")
    score = np.zeros((len(x), len(y)), x.dtype)
    for step in range(norms_y.shape[1] - 1):
        rows = order[: np.count_nonzero(indexed > step)]
        if not len(rows):
            break
        part = slice(step * STEP, (step + 1) * STEP)
        score[:, : len(rows)] += x[:, part] @ y[rows, part].T
    rest = norms_x[:, indexed[order]] * norms_y[order, indexed[order]]
    i, j = np.nonzero(score + rest >= least[:, None] - slack)
    score = score[i, j]
    for step in range(int(indexed.min(initial=0)), norms_y.shape[1] - 1):
        row = order[j]
        alive = score + norms_x[i, np.maximum(step, indexed[row])] * norms_y[row, np.maximum(step, indexed[row])] >= least[i] - slack
        i, j, score = i[alive], j[alive], score[alive]
        due = np.flatnonzero(indexed[order[j]] <= step)
        part = slice(step * STEP, (step + 1) * STEP)
        score[due] += np.einsum("ij,ij->i", x[i[due], part], y[order[j[due]], part])
    hit = score >= least[i] - slack
    return i[hit], order[j[hit]], score[hit]


def _first(window: np.ndarray, score: np.ndarray, row: np.ndarray, count: int) -> np.ndarray:
    """Places of each window's first ``count`` entries by falling score, then by row."""
    order = np.lexsort((row, -score, window))
    same = window[order]
    begin = np.searchsorted(same, same)
    return order[np.arange(len(order)) - begin < count]


def _search(key: tuple[pa.Scalar, ...], windows: pa.Table, rows: pa.Table, same_label: bool, count: int) -> pa.Table:
    """The first ``count`` rows of one block for every window of one block of anchors."""
    width, found = key[0].as_py(), [[np.zeros(0, np.int64)] * 3]
    windows = windows.sort_by("id")
    anchor, low, high, slots = (windows[c].to_numpy() for c in ("id", "threshold", "high", "slot"))
    if len(anchor) and rows.num_rows:
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        last = np.append(first[1:], len(anchor))
        own, least = windows.take(pa.array(first)), np.minimum.reduceat(low, first).astype(np.float64)
        longest = max(float(np.square(_matrix(t["vector"], width, np.float64)).sum(axis=1).max()) for t in (own, rows))
        # Doubles are exact up to 2**53; longer vectors are multiplied as whole numbers.
        kind = np.float64 if longest < 2.0**52 else np.int64
        x, y = _matrix(own["vector"], width, kind), _matrix(rows["vector"], width, kind)
        ids, labels, own_labels = rows["id"].to_numpy(), rows["label"].to_numpy(), own["label"].to_numpy()
        for a in range(0, len(x), TILE):
            best = found[0]
            for b in range(0, len(y), TILE):
                i, j, score = _reaching(x[a: a + TILE], y[b: b + TILE], least[a: a + TILE])
                i, j, score = i + a, j + b, score.astype(np.int64)
                kept = (ids[j] != anchor[first[i]]) & ((labels[j] == own_labels[i]) == same_label)
                i, j, score = i[kept], j[kept], score[kept]
                for nth in range(int((last - first).max())):
                    window = first[i] + nth
                    kept = np.flatnonzero(window < last[i])
                    kept = kept[(score[kept] >= low[window[kept]]) & (score[kept] <= high[window[kept]])]
                    best = [np.concatenate(pair) for pair in zip(best, (window[kept], ids[j[kept]], score[kept]))]
                top = _first(best[0], best[2], best[1], count)
                best = [part[top] for part in best]
            found.append(best)
    window, row, score = (np.concatenate(part) for part in zip(*found))
    return pa.table({"id": anchor[window], "slot": slots[window], "row": row, "score": score})


def _spread(batches: Iterator[pa.RecordBatch], sample: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Mean and deviation of every anchor's scores with the sampled vectors of its length."""
    for batch in batches:
        stats = np.zeros((batch.num_rows, 2))
        for n, vector in enumerate(batch.column("vector").to_pylist()):
            others = sample.get(len(vector) // 4)
            if others is not None and len(others) > 1:
                scores = others @ np.frombuffer(vector, "<i4").astype(np.float64)
                stats[n] = scores.mean(), scores.std()
        yield pa.record_batch([*batch.columns, pa.array(stats[:, 0]), pa.array(stats[:, 1])], [*batch.schema.names, "mean", "deviation"])


def _threshold(expected: int, n_rows: int) -> Column:
    """A score above which about ``expected`` rows lie below ``high``, were scores normally spread; never under ``low``."""
    tail = n_rows / (2.5 * expected)
    if tail <= 1:
        return F.col("low")
    top = math.sqrt(2 * math.log(tail))
    at = F.least((F.col("high") - F.col("mean")) / F.col("deviation"), F.lit(top))
    density = n_rows * F.exp(-at * at / 2) / math.sqrt(2 * math.pi)
    guess = F.col("mean") + F.col("deviation") * (at - F.least(F.lit(1.0), expected / density))
    return F.when(F.col("deviation") > 0, F.greatest(F.col("low"), F.floor(guess))).otherwise(F.col("low"))


def fill_windows(windows: DataFrame, rows: DataFrame, n_rows: int, same_label: bool, count: int) -> DataFrame:
    """(id, slot, row, score, rank): the best ``count`` of ``rows`` in every window, fewer where it holds fewer.

    ``windows`` has an anchor's id, label, vector and spread, a ``slot`` that tells
    its windows apart, and the lowest and highest score wanted.
    """
    open_windows, expected, filled = stored(windows, "windows"), FIRST_EXPECTED, []
    row_bytes = rows.agg(F.sum(F.octet_length("vector").cast("long"))).first()[0] or 0
    row_blocks = row_bytes // BLOCK_BYTES + 1
    while True:
        anchor_bytes = open_windows.agg(F.sum(F.octet_length("vector").cast("long"))).first()[0]
        if anchor_bytes is None:
            break
        anchor_blocks = anchor_bytes // BLOCK_BYTES + 1
        parts = max(row_blocks, min(n_rows // TILE + 1, LEAST_TASKS // anchor_blocks))
        width = (F.octet_length("vector") / 4).cast("int").alias("width")
        tried = open_windows.withColumn("threshold", _threshold(expected, n_rows).cast("long"))
        deal = F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)) * parts
        left = tried.select(width, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"), "*").select(
            "width", (deal + F.col("_part")).alias("block"), "id", "label", "vector", "slot", "threshold", "high")
        right = rows.select(width, F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("_group"), "*").select(
            "width", (F.col("_group") * parts + F.pmod(F.xxhash64("id"), F.lit(parts))).alias("block"), "id", "label", "vector")
        met = left.groupBy("width", "block").cogroup(right.groupBy("width", "block")).applyInArrow(
            lambda key, a, b: _search(key, a, b, same_label, count), "id long, slot long, row long, score long")
        order = Window.partitionBy("id", "slot").orderBy(F.desc("score"), "row")
        best = stored(met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count), "filled")
        full = best.where(F.col("rank") == count).select(F.col("id").alias("_id"), F.col("slot").alias("_slot"))
        tried = tried.join(full, (F.col("id") == F.col("_id")) & (F.col("slot") == F.col("_slot")), "left")
        done = F.col("_id").isNotNull() | (F.col("threshold") <= F.col("low"))
        ended = tried.where(done).select(F.col("id").alias("_id"), F.col("slot").alias("_slot"))
        filled.append(best.join(ended, (F.col("id") == F.col("_id")) & (F.col("slot") == F.col("_slot")), "left_semi"))
        open_windows, expected = stored(tried.where(~done).select(*windows.columns), "windows"), expected * WIDER
    if not filled:
        return rows.sparkSession.createDataFrame([], "id long, slot long, row long, score long, rank int")
    out = filled[0]
    for more in filled[1:]:
        out = out.union(more)
    return stored(out, "filled-windows")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        floor_percent: int = FLOOR_PERCENT, ceiling_percent: int = CEILING_PERCENT, id_col: str = "vec_id",
                        label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds.

    Components are scaled by 256 and rounded down; a score is the inner product
    of these whole numbers.  An anchor's positives are its best ``positives`` other
    rows of the same label, its negatives the best ``negatives`` rows of other labels
    whose score lies within the percentages of the positive's.  Ties go to the
    smaller id.  Rows without id, label or vector take no part, nor do empty vectors, those with a
    null or non-finite component and those so long that scores pass 64 bits (2**31 when
    scaled).  Vectors of different length never meet.  Of rows that repeat an id,
    the one with the smallest label and vector counts.
    """
    given = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull())
    whole = given.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         F.col(vector_col).cast("array<double>").alias("vector")).mapInArrow(
        _whole_vectors, "id long, label long, vector binary").where("vector is not null")
    rows = stored(whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector"),
                  "whole-vectors")
    anchors = rows.join(vectors.where(is_anchor).select(F.col(id_col).cast("long").alias("_id")).distinct(),
                        F.col("id") == F.col("_id"), "left_semi")
    sample: dict[int, list] = {}
    for row in anchors.orderBy(F.xxhash64("id")).limit(SAMPLE).collect():
        sample.setdefault(len(row.vector) // 4, []).append(np.frombuffer(row.vector, "<i4").astype(np.float64))
    anchors = stored(anchors.mapInArrow(partial(_spread, sample={k: np.array(v) for k, v in sample.items()}),
                                        "id long, label long, vector binary, mean double, deviation double"), "anchors")
    n_rows = rows.count()

    every_score = anchors.select("*", F.lit(0).cast("long").alias("slot"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    best = fill_windows(every_score, rows, n_rows, True, positives).select(
        F.col("id").alias("_anchor"), F.col("rank").cast("long").alias("slot"), F.col("row").alias("positive_id"),
        F.col("score").alias("positive_score"))
    exact = F.col("positive_score").cast("decimal(20,0)")
    # The smallest and largest whole scores within the percentages; below a score of 0 there are none.
    low = F.ceil(exact * floor_percent / 100).cast("long")
    high = F.floor(exact * ceiling_percent / 100).cast("long")
    below = anchors.join(best.where("positive_score >= 0"), F.col("id") == F.col("_anchor")).select(
        *anchors.columns, "slot", low.alias("low"), high.alias("high")).where("low <= high")
    found = fill_windows(below, rows, n_rows, False, negatives)
    return found.withColumnRenamed("slot", "_slot").join(
        best, (F.col("id") == F.col("_anchor")) & (F.col("_slot") == F.col("slot"))).select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("row").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
