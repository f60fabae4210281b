"""Near-duplicate documents by min-max hashing.

A document's set holds its distinct five-word shingles.  Every permutation
gives two signature values, the smallest and the largest hash of the set, so
half as many hashes are evaluated as with one minimum each, and minima and
maxima err in different directions.  Four values make a band; documents that
share a band and agree in enough of all values are candidates, and a link needs
``100 * |A & B| >= 75 * |A | B|`` on the full sets.

Groups of copies never turn into all their pairs.  Documents with equal sets
become one class first.  Each band's documents are compared with the smallest
id among them; only those that this leaves outside its component are then
compared with the rest of the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.store import corpus_table, stored
from tidemark.llm.words import NOT_SPACE, mix, split_words
from tidemark.operators.joins import checked_broadcast

SHINGLE_WORDS = 5
# A pair at exactly the threshold shares none of the 32 bands with probability (1 - 0.75 ** 4) ** 32 = 5e-6.
PERMUTATIONS = 64
BAND_VALUES = 4
# Of 128 values such a pair shares 96 on average, and fewer than 68 with probability 1e-8.
SHARED_VALUES = 68
# Documents that no centre explains get one bit of each of 2048 further values.  Two bits are equal with probability
# (1 + J) / 2, so a pair at the threshold differs in 256 of them on average, and in more than 324 with probability 5e-6.
DETAIL_PERMUTATIONS = 1024
DIFFERING_BITS = 324
# Members compared with one copy of their centre's text; a larger group is dealt out to several tasks.
MEMBERS_PER_TASK = 200

_STEP = 0xC2B2AE3D27D4EB4F
_KEYS = np.random.default_rng(5).integers(1, 2**63, (2, PERMUTATIONS), dtype=np.uint64) | np.uint64(1)

_DETAIL_KEYS = np.random.default_rng(6).integers(1, 2**63, (2, DETAIL_PERMUTATIONS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than five words make one shingle, no words an empty set."""
    for words in split_words(texts, NOT_SPACE):
        h = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
        with np.errstate(over="ignore"):
            whole = h[: len(words.hashes)].copy()
            for k in range(1, SHINGLE_WORDS):
                whole += h[k: k + len(whole)] * np.uint64(pow(_STEP, k, 2**64))
            whole = mix(whole)
            for first, last in zip(words.first[:-1], words.first[1:]):
                if last - first >= SHINGLE_WORDS:
                    yield np.unique(whole[first: last - SHINGLE_WORDS + 1])
                elif last > first:
                    short = np.uint64(last - first)
                    for x in words.hashes[first:last]:
                        short = short * np.uint64(_STEP) + x
                    yield mix(np.array([short]))
                else:
                    yield whole[:0]


def _rows(values: np.ndarray) -> pa.Array:
    """Each row's bytes as a list of 64-bit integers."""
    values = values.view(np.int64)
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.int64()))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A slice's sets are held together, so slices are short.
    for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
        sets = list(shingle_sets(batch.column(1)))
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        digests = np.zeros((2, len(sets)), np.uint64)
        bands = np.zeros((len(sets), 2 * PERMUTATIONS // BAND_VALUES), np.uint64)
        sketches = np.zeros((len(sets), 2 * PERMUTATIONS), np.uint8)
        for at in np.split(full, np.flatnonzero(np.diff(np.cumsum(sizes[full]) >> 18)) + 1) if len(full) else []:
            x = np.concatenate([sets[i] for i in at])
            cuts = np.concatenate([[0], np.cumsum(sizes[at])[:-1]])
            with np.errstate(over="ignore"):
                digests[0, at] = np.add.reduceat(x, cuts)
                digests[1, at] = np.add.reduceat(mix(x ^ np.uint64(_STEP)), cuts)
                values = np.empty((2 * PERMUTATIONS, len(at)), np.uint64)
                for p in range(PERMUTATIONS):
                    hashed = (x ^ _KEYS[0, p]) * _KEYS[1, p]
                    values[p] = np.minimum.reduceat(hashed, cuts)
                    values[PERMUTATIONS + p] = np.maximum.reduceat(hashed, cuts)
                sketches[at] = (mix(values) >> np.uint64(58)).astype(np.uint8).T
                for b in range(bands.shape[1]):
                    band = values[BAND_VALUES * b]
                    for v in values[BAND_VALUES * b + 1: BAND_VALUES * (b + 1)]:
                        band = mix(band) + v
                    bands[at, b] = mix(band)
        yield pa.record_batch({
            "id": batch.column(0), "n_shingles": pa.array(sizes),
            "digest_a": pa.array(digests[0].view(np.int64)), "digest_b": pa.array(digests[1].view(np.int64)),
            "bands": _rows(bands), "sketch": _rows(sketches)})


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, digest_a, digest_b, bands, sketch) of each document; equal digests mean equal sets.

    ``sketch`` holds six bits of every signature value, one to a byte.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _signatures, "id long, n_shingles long, digest_a long, digest_b long, bands array<long>, sketch array<long>")


def _details(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = np.zeros((batch.num_rows, 2 * DETAIL_PERMUTATIONS), bool)
        for row, shingles in zip(bits, shingle_sets(batch.column(1))):
            low = np.full(DETAIL_PERMUTATIONS, 2**64 - 1, np.uint64)
            high = np.zeros(DETAIL_PERMUTATIONS, np.uint64)
            for at in range(0, len(shingles), 256):
                hashed = (shingles[at: at + 256, None] ^ _DETAIL_KEYS[0]) * _DETAIL_KEYS[1]
                np.minimum(low, hashed.min(0), out=low)
                np.maximum(high, hashed.max(0), out=high)
            row[:] = mix(np.concatenate([low, high])) & np.uint64(1)
        yield pa.record_batch({"id": batch.column(0), "detail": _rows(np.packbits(bits, axis=1))})


def _alike(a: str, b: str) -> Column:
    """Whether two sketches agree in ``SHARED_VALUES`` bytes or more."""
    low, high = 0x3F3F3F3F3F3F3F3F, 0x4040404040404040
    differing = F.lit(0)
    for k in range(2 * PERMUTATIONS // 8):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        # Adding 63 carries into bit 6 of every byte that is not zero.
        differing = differing + F.bit_count((x + F.lit(low)).bitwiseAND(F.lit(high)))
    return differing <= 2 * PERMUTATIONS - SHARED_VALUES


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by group, each group's centre first; keep the members that reach the threshold with it."""
    centre = np.zeros(0, np.uint64)
    for batch in batches:
        a, b = [], []
        rows = zip(batch.column("centre").to_pylist(), batch.column("id").to_pylist(),
                   batch.column("member").to_pylist(), shingle_sets(batch.column("text")))
        for group, one, member, shingles in rows:
            if not member:
                centre = shingles
                continue
            both = len(np.intersect1d(centre, shingles, assume_unique=True))
            if both and 100 * both >= 75 * (len(centre) + len(shingles) - both):
                a.append(group)
                b.append(one)
        yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def confirmed(docs: DataFrame, pairs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold; ``pairs`` is a stored table of distinct pairs.

    Each member's text moves to its centre ``a`` once; a centre with many
    members is repeated for every ``MEMBERS_PER_TASK`` of them.
    """
    centres = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_TASK).cast("int").alias("parts"))
    members = pairs.join(centres, "a").select(
        F.col("b").alias("id"), F.col("a").alias("centre"), F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"),
        F.lit(1).alias("member"))
    centres = centres.select(
        F.col("a").alias("id"), F.col("a").alias("centre"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.lit(0).alias("member"))
    wanted = checked_broadcast(stored(members.union(centres), "wanted"), materialize=False)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return (texts.join(wanted, "id").repartition("centre", "part").sortWithinPartitions("centre", "part", "member")
            .mapInArrow(_compare, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept), one row per document.

    Linked documents share the smallest id of their component, which alone is
    kept.  Documents without words have an empty set and link with nothing,
    as do rows whose id is null.  Rows that repeat an id share its decision.
    """
    signed = stored(signatures(docs, id_col, text_col), "signatures")
    classes = stored(
        signed.where("n_shingles > 0 and id is not null").groupBy("digest_a", "digest_b", "n_shingles")
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "shingle-classes")
    banded = classes.select("id", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(banded.join(buckets, ["band", "value"]), "shared-bands")
    # The text that others were copied from is like more of them than any copy is, so it shares more bands.
    known = shared.groupBy("id").agg(F.sum("n").alias("met"))
    centres = shared.join(known, "id").groupBy("band", "value").agg(F.max(F.struct("met", "id")).getField("id").alias("centre"))
    shared = stored(shared.drop("n").join(centres, ["band", "value"]), "shared-bands")
    sketches = classes.select("id", "sketch")
    stars = shared.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    stars = stars.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
    stars = stored(stars.where(_alike("sketch_a", "sketch_b")).select("a", "b"), "pairs")
    links = stored(confirmed(docs, stars, id_col, text_col), "near-links")

    grouped = stored(components(links), "near-components")
    own = shared.join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id"))
    anchors = grouped.select(F.col("id").alias("centre"), F.col("component").alias("anchor"))
    own = own.join(anchors, "centre", "left").withColumn("anchor", F.coalesce("anchor", "centre"))
    own = stored(own, "bands-by-component")
    unexplained = own.where("component <> anchor").select("band", "value").distinct()
    own = stored(own.join(unexplained, ["band", "value"]), "unexplained-bands")
    members = checked_broadcast(stored(own.select("id").distinct(), "unexplained"), materialize=False)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    details = stored(texts.join(members, "id").mapInArrow(_details, "id long, detail array<long>"), "details")
    own = own.join(details, "id").join(classes.select("id", "bands"), "id")
    outside = own.where("component <> anchor").select(
        "band", "value", F.col("id").alias("x"), F.col("component").alias("of_x"), F.col("detail").alias("detail_x"),
        F.col("bands").alias("bands_x"))
    rest = own.where("id <> centre").select(
        "band", "value", F.col("id").alias("y"), F.col("component").alias("of_y"), F.col("detail").alias("detail_y"),
        F.col("bands").alias("bands_y"))
    differing = F.lit(0)
    for k in range(2 * DETAIL_PERMUTATIONS // 64):
        differing = differing + F.bit_count(F.col("detail_x")[k].bitwiseXOR(F.col("detail_y")[k]))
    met = (outside["band"] == rest["band"]) & (outside["value"] == rest["value"]) & (F.col("of_x") != F.col("of_y"))
    # Of two documents in different components one lies outside in every band they share, so the first such band will do.
    first = F.array_position(F.zip_with("bands_x", "bands_y", lambda x, y: x == y), F.lit(True)) - 1 == outside["band"]
    others = outside.join(rest, met & (differing <= DIFFERING_BITS) & first).select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    tried = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    others = stored(others.join(tried, ["a", "b"], "left_anti"), "pairs")
    links = links.union(stored(confirmed(docs, others, id_col, text_col), "near-links"))

    keys = ["digest_a", "digest_b", "n_shingles"]
    merged = classes.join(components(links), "id", "left").select(*keys, F.coalesce("component", "id").alias("component_id"))
    rows = signed.select("id", *keys).join(merged, keys, "left")
    return rows.select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document of ``documents`` and whether it is the one kept."""
    return near_duplicates(corpus_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
