"""Phrases whose words belong together, by n-gram counts from an FM-index per shard.

A shard is a few million words of one task's texts, one index per language.
Sorting its positions by their next few words gives the Burrows-Wheeler
transform, in which the occurrences of a phrase are one interval of rows.
Extending every interval by each word before it enumerates all phrases of one
word more with their counts, so nothing is looked up phrase by phrase.  A shard's
counts leave it in hash buckets, in which they are summed across shards; everything
after that happens on frequent phrases only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.store import corpus_table, stored
from tidemark.llm.words import groups, hash_spans, mix, text_bytes
from tidemark.operators.joins import keyed_join

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase is left out when a longer one holds at least this percentage of its occurrences.
ABSORBED_PERCENT = 50
TOP = 2000
UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
# Words per index; they bound a worker's memory.
SHARD_WORDS = 1_000_000
# Text per bucket of phrases; a bucket's counts are added up in one worker's memory.
BUCKET_BYTES = 2_000_000
# Frequent phrases that may be sent to every executor; more are joined by a shuffle.
BROADCAST_PHRASES = 500_000

_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[ord(c) for c in ".,;:!?"] + [*range(0x0A, 0x0E)]] = True
_WORD_BYTES = ~_SEPARATORS
_WORD_BYTES[[0x20, 0x09]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


def _split(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words in ``data``, the text of each, and whether a piece begins at it; ``bounds`` are the texts' offsets."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _WORD_BYTES[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    # Texts lie without a gap, so a word that runs over a text's end is cut there.
    within = inside[1:-1]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    cuts = np.unique(cuts[within[cuts] & within[cuts - 1]])
    edges = np.sort(np.concatenate([edges, cuts, cuts]))
    starts, ends = edges[::2], edges[1::2]
    text = np.searchsorted(bounds, starts, "right") - 1
    marks = np.cumsum(_SEPARATORS[data])[starts] if len(starts) else starts
    begins = np.ones(len(starts), bool)
    begins[1:] = (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])
    offsets = np.append(0, np.cumsum(ends - starts))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[within]]))
    return words, text, begins


def phrase_intervals(words: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2 ... ``depth`` words: where each distinct phrase stands first in row order, and its count.

    ``words`` holds word numbers from 1 on, and 0 at the end of every piece, at
    the last place too; no phrase crosses a 0.
    """
    bits = int(words.max(initial=0)).bit_length()
    following = [np.roll(words, -d) for d in range(depth)]
    if bits * depth < 64:
        key = following[0].astype(np.uint64)
        for more in following[1:]:
            key = key << np.uint64(bits) | more.astype(np.uint64)
        rows = np.argsort(key)
    else:
        rows = np.lexsort(following[::-1])
    del following
    first, before = words[rows], words[rows - 1]
    # Row i of the sorted order continues, without its first word, at row after[i].
    _, after = _sorted(before)
    starts = np.append(True, first[1:] != first[:-1])
    whole = first > 0
    for size in range(1, depth + 1):
        begin = np.flatnonzero(starts)
        counts = np.diff(np.append(begin, len(rows)))
        kept = whole[begin]
        yield rows[begin[kept]], counts[kept]
        if size < depth:
            # A word before a phrase's interval gives the interval of the longer phrase.
            interval = np.cumsum(starts)[after]
            starts = np.append(True, (first[1:] != first[:-1]) | (interval[1:] != interval[:-1]))
            whole = (first > 0) & whole[after]


def _sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values``, under 2**31, in order, and where each stood; equal ones keep their order."""
    both = np.sort(values << 32 | np.arange(len(values)))
    return both >> 32, both & 0xFFFFFFFF


def _text(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def _shard_counts(language: str, parts: list[tuple[pa.Array, np.ndarray]], depth: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Counts of one language's phrases in one shard, a row for each bucket; the phrase of no words counts all words."""
    coded = pa.chunked_array([w for w, _ in parts], pa.large_string()).combine_chunks().dictionary_encode()
    numbers = coded.indices.to_numpy() + 1
    begins = np.flatnonzero(np.concatenate([b for _, b in parts]))
    words = np.append(np.insert(numbers, begins, 0)[1:], 0).astype(np.int64)
    data, offsets = text_bytes(coded.dictionary)
    hashes = hash_spans(data, offsets[:-1], offsets[1:])
    lines = pc.binary_join_element_wise(coded.dictionary, _text("\n"), _text(""))
    yield pa.record_batch({"lang": pa.array([language]), "bucket": pa.array([0], pa.int32()), "phrases": pa.array([b"\n"]),
                           "counts": pa.array([np.uint32(len(numbers)).tobytes()])})
    for size, (at, counts) in enumerate(phrase_intervals(words, depth), 1):
        key = np.zeros(len(at), np.uint64)
        for place in range(size):
            key = mix(key + hashes[words[at + place] - 1])
        bucket, order = _sorted((key % np.uint64(buckets)).astype(np.int64))
        terms = [(coded.dictionary if place < size - 1 else lines).take(pa.array(words[at[order] + place] - 1))
                 for place in range(size)]
        data, offsets = text_bytes(pc.binary_join_element_wise(*terms, _text(" ")) if size > 1 else terms[0])
        bounds = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(order))
        yield pa.record_batch({
            "lang": pa.array([language] * (len(bounds) - 1), pa.string()), "bucket": pa.array(bucket[bounds[:-1]].astype(np.int32)),
            "phrases": _slices(data, offsets[bounds]), "counts": _slices(counts[order].astype("<u4").view(np.uint8), 4 * bounds)})


def _slices(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    bounds = pa.py_buffer(bounds.astype(np.int64))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) // 8 - 1, [None, bounds, pa.py_buffer(data)]).cast(pa.binary())


def _count(batches: Iterator[pa.RecordBatch], depth: int, buckets: int) -> Iterator[pa.RecordBatch]:
    shard: dict[str, list] = {}
    held = 0
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        codes, names = languages.indices.to_numpy(), languages.dictionary.to_pylist()
        data, offsets = text_bytes(batch.column("text"))
        for part in groups(offsets):
            begin = offsets[part.start]
            words, text, begins = _split(data[begin: offsets[part.stop]], offsets[part.start: part.stop + 1] - begin)
            of = codes[part][text]
            for code in np.unique(of):
                own = of == code
                shard.setdefault(names[code], []).append((words.filter(pa.array(own)), begins[own]))
            held += len(words)
            if held >= SHARD_WORDS:
                for name, parts in shard.items():
                    yield from _shard_counts(name, parts, depth, buckets)
                shard, held = {}, 0
    for name, parts in shard.items():
        yield from _shard_counts(name, parts, depth, buckets)


def _add_up(key: tuple[pa.Scalar, ...], rows: pa.Table, min_count: int) -> pa.Table:
    """Sum one bucket's counts over all shards."""
    data = np.frombuffer(b"".join(rows.column("phrases").to_pylist()), np.uint8)
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), "<u4")
    ends = np.append(0, np.flatnonzero(data == 0x0A) + 1)
    lines = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(ends), pa.py_buffer(data))
    total = pa.table({"phrase": lines, "count": counts.astype(np.int64)}).group_by("phrase").aggregate([("count", "sum")])
    total = total.filter((pc.field("count_sum") >= min_count) | (pc.field("phrase") == "\n"))
    phrase = pc.utf8_slice_codeunits(total["phrase"], 0, -1).cast(pa.string())
    return pa.table({"lang": pa.array([key[0].as_py()] * len(total), pa.string()), "phrase": phrase, "count": total["count_sum"]})


def count_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, words, count) of every phrase of up to ``max_words`` words that stands ``min_count`` times or more.

    The phrase of 0 words counts all words of a language, however few.  Words are
    lower-cased (A-Z) runs without blanks; phrases do not cross punctuation or
    line ends.  A null text has no words; a null language is ``und``.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"),
                        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    counts = texts.mapInArrow(partial(_count, depth=max_words, buckets=size // BUCKET_BYTES + 1),
                              "lang string, bucket int, phrases binary, counts binary")
    total = counts.groupBy("lang", "bucket").applyInArrow(
        lambda key, rows: _add_up(key, rows, min_count), "lang string, phrase string, count long")
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return total.select("lang", "phrase", words.alias("words"), "count")


def _sub_phrase(first, size):
    return F.array_join(F.slice("parts", first, size), " ")


def collocations(docs: DataFrame, top: int = TOP, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 absorbed_percent: int = ABSORBED_PERCENT, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to ``max_words`` words.

    A phrase that stands ``a`` times is cut in two at its weakest place; its
    score is a² / (l r) in millionths, rounded down, where ``l`` and ``r`` are the
    counts of the two parts and ``n`` that of all words.  Phrases that mostly
    stand inside one longer phrase are left out.  Ties go to the larger ``a``, then
    to the phrase that comes first in byte order.  Without text the result is empty.
    """
    counts = stored(count_phrases(docs, max_words, min_count, text_col, lang_col), "phrase-counts")
    totals = counts.where("words = 0").select(F.col("lang").alias("_lang"), F.col("count").alias("n"))
    parts = counts.where("words > 0").withColumn("key", F.concat_ws("\n", "lang", "phrase"))
    phrases = parts.where("words > 1").withColumn("parts", F.split("phrase", " "))

    sizes = parts.where(F.col("words") < max_words).select("key", "count")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("count").alias("a"), "k", F.concat_ws("\n", "lang", _sub_phrase(1, F.col("k"))).alias("left"),
        F.concat_ws("\n", "lang", _sub_phrase(F.col("k") + 1, F.col("words") - F.col("k"))).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = keyed_join(cuts, sizes.toDF(f"_{side}", name), side, f"_{side}", how="inner", materialize=False,
                          max_broadcast_rows=BROADCAST_PHRASES).drop(f"_{side}", side)
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cuts = cuts.withColumn("_product", exact["l"] * exact["r"]).withColumn(
        "_square", exact["a"] * exact["a"] * F.lit(SCORE_SCALE).cast("decimal(7,0)"))
    cuts = cuts.withColumn("score", F.expr("_square div _product"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1))).withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inside = inside.groupBy(F.col("lang").alias("_lang"), _sub_phrase(F.col("first"), F.col("size")).alias("_phrase")).agg(
        F.max("count").alias("longest"))
    free = scored.join(inside, (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_phrase")), "left").where(
        F.coalesce(100 * F.col("longest") < absorbed_percent * F.col("a"), F.lit(True))).drop("_lang", "_phrase")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, F.col("lang") == F.col("_lang")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language in ``documents``."""
    return collocations(corpus_table(spark, tables_dir, "documents"))
