"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with cosine c are sqrt(2 - 2c) apart.  After a random rotation
every vector is split into low-dimensional blocks; of two vectors within that
distance, at least one block lies within its proportional share of the squared
distance.  The join uses this twice: on tiles of neighbouring vectors, whose
bounding ranges must come that near in some block, and on the vectors of tiles
that do.  The union of the blocks' candidates is verified in double precision.

Equal vectors become one row first, and a tile pair reports link counts and a
spanning forest of its links, never all pairs of a dense group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tidemark.llm.components import components
from tidemark.llm.store import corpus_table, stored
from tidemark.llm.words import mix

MIN_COSINE = 0.9
BLOCK_DIMENSIONS = 16
TILE_VECTORS = 2048
# Squared distance added to every budget against rounding in the single-precision filter.
SLACK = 1e-4
_TILE = "tile long, width int, ids array<long>, copies array<long>, vectors binary, low array<double>, high array<double>"


@lru_cache(maxsize=16)
def _rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def _unit(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and which rows of ``x`` have one."""
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        x = x.astype(np.float64)
        norm = np.linalg.norm(x, axis=1)
        return x / norm[:, None] + 0.0, np.isfinite(norm) & (norm > 0)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's bytes with a digest of its unit vector and a cell of space; null for those that link with nothing."""
    for batch in batches:
        column = batch.column(1)
        sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        values, first = pc.fill_null(column.flatten(), np.nan).to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
        keys, cells, data = ([None] * len(sizes) for _ in range(3))
        for size in np.unique(sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(sizes == size)
            x = values[first[rows][:, None] + np.arange(size)]
            units, good = _unit(x)
            rows, x, units = rows[good], x[good], units[good]
            signs = (units @ _rotation(size))[:, np.arange(32) % min(size, 32)] > 0
            cell = signs @ (1 << np.arange(32)[::-1]) | size << 32
            for row, one, unit, at in zip(rows.tolist(), x, units, cell.tolist()):
                keys[row], cells[row], data[row] = blake2b(unit.tobytes(), digest_size=16).digest(), at, one.tobytes()
        yield pa.record_batch({"vec_id": batch.column(0), "key": pa.array(keys, pa.binary()), "cell": pa.array(cells, pa.int64()),
                               "vector": pa.array(data, pa.binary())})


def _turned(data: pa.Buffer | bytes, count: int, kind: str) -> np.ndarray:
    """Rotated unit vectors of ``count`` vectors stored one after the other."""
    units, _ = _unit(np.frombuffer(data, kind).reshape(count, -1))
    return units @ _rotation(units.shape[1])


def _tiles(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    """Consecutive vectors of one dimension as tiles, with the range of each rotated coordinate."""
    number = 0
    for batch in batches:
        size = pc.binary_length(batch.column("vector")).to_numpy()
        cuts = np.flatnonzero(np.diff(size)) + 1
        for part in np.split(np.arange(len(size)), cuts):
            for at in np.split(part, range(TILE_VECTORS, len(part), TILE_VECTORS)) if len(part) else []:
                rows = batch.slice(int(at[0]), len(at))
                data = b"".join(rows.column("vector").to_pylist())
                turned = _turned(data, len(at), kind)
                # Numbers in no order, so that of each two stored parts either one's tiles come first in half of the pairs.
                tile = mix(np.array([(rows.column("task")[0].as_py() << 32) + number], np.uint64)).view(np.int64)
                yield pa.record_batch({
                    "tile": pa.array(tile), "width": pa.array([turned.shape[1]], pa.int32()),
                    "ids": pa.array([rows.column("id")], pa.list_(pa.int64())),
                    "copies": pa.array([rows.column("n")], pa.list_(pa.int64())), "vectors": pa.array([data], pa.binary()),
                    "low": pa.array([turned.min(0)]), "high": pa.array([turned.max(0)])})
                number += 1


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Each node's smallest node reachable by the links (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _candidates(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of which some block lies within its share of the squared distance."""
    blocks = []
    for at in range(0, x.shape[1], BLOCK_DIMENSIONS):
        p, q = (v[:, at: at + BLOCK_DIMENSIONS].astype(np.float32) for v in (x, y))
        share = (2 - 2 * MIN_COSINE) * p.shape[1] / x.shape[1] + SLACK
        # One product gives minus half the squared distance.
        p, q = (np.column_stack([p, (p**2).sum(1) / -2, np.ones(len(p), np.float32)]),
                np.column_stack([q, np.ones(len(q), np.float32), (q**2).sum(1) / -2]))
        blocks.append((p, np.ascontiguousarray(q.T), np.float32(share / -2)))
    found = []
    # A few rows at a time, so that the products stay in the processor's cache.
    for k in range(0, len(x), 256):
        i, j = np.nonzero(np.logical_or.reduce([p[k: k + 256] @ q >= least for p, q, least in blocks]))
        found.append((i + k, j))
    return tuple(np.concatenate(side) for side in zip(*found))


def _compare(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    """(id, links, root) of each vector that a tile pair links."""
    for batch in batches:
        for row in range(batch.num_rows):
            one, other = ((np.asarray(batch.column(f"ids{s}")[row].values), np.asarray(batch.column(f"copies{s}")[row].values),
                           batch.column(f"vectors{s}")[row].as_buffer()) for s in ("_a", "_b"))
            x, y = (_turned(side[2], len(side[0]), kind) for side in (one, other))
            i, j = _candidates(x, y)
            if batch.column("tile_a")[row].as_py() == batch.column("tile_b")[row].as_py():
                i, j = i[i < j], j[i < j]
            cosine = np.concatenate([np.einsum("ij,ij->i", x[i[k: k + 100_000]], y[j[k: k + 100_000]])
                                     for k in range(0, len(i), 100_000)] or [np.zeros(0)])
            i, j = i[cosine >= MIN_COSINE], j[cosine >= MIN_COSINE]
            ids = np.concatenate([one[0], other[0]])
            links = np.concatenate([np.bincount(i, other[1][j], len(x)), np.bincount(j, one[1][i], len(y))]).astype(np.int64)
            root = ids[_forest(i, j + len(x), len(ids))]
            found = links > 0
            yield pa.record_batch({"id": pa.array(ids[found]), "links": pa.array(links[found]), "root": pa.array(root[found])})


def near_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per vector.

    ``n_links`` counts the other vectors with cosine 0.9 or more; linked vectors
    share the smallest id of their component, which alone is kept.  Vectors
    that are null, empty or zero, or hold a null or non-finite component, link
    with nothing, as do those of different length and rows without an id.
    """
    single = isinstance(vectors.schema[vector_col].dataType.elementType, FloatType)
    kind = "<f4" if single else "<f8"
    keyed = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(
        "array<float>" if single else "array<double>")).mapInArrow(_keys, "vec_id long, key binary, cell long, vector binary")
    units = stored(keyed.select("vec_id", "key"), "vector-keys")
    classes = keyed.where("vec_id is not null and key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"), F.min("cell").alias("cell"), F.min("vector").alias("vector"))
    tiles = stored(classes.repartitionByRange("cell", "id").sortWithinPartitions("cell", "id").select(
        F.spark_partition_id().cast("long").alias("task"), "id", "n", "vector").mapInArrow(partial(_tiles, kind=kind), _TILE), "vector-tiles")
    # Boxes must come within some block's share of the squared distance.
    a, b = (tiles.toDF(*[f"{c}_{side}" for c in tiles.columns]) for side in "ab")
    apart = F.transform(F.sequence(F.lit(0), F.col("width_a") - 1), lambda k: F.greatest(
        F.lit(0.0), F.get("low_a", k) - F.get("high_b", k), F.get("low_b", k) - F.get("high_a", k)))
    share = (2 - 2 * MIN_COSINE) * BLOCK_DIMENSIONS / F.col("width_a") + SLACK
    within = F.exists(F.sequence(F.lit(0), F.col("width_a") - 1, F.lit(BLOCK_DIMENSIONS)), lambda k: F.aggregate(
        F.slice(apart, k + 1, BLOCK_DIMENSIONS), F.lit(0.0), lambda total, x: total + x * x) <= share)
    # Each task reads two stored parts of the tiles; a join by key would first write every tile once for each of its pairs.
    pairs = a.hint("shuffle_replicate_nl").join(b, F.expr("width_a = width_b and tile_a <= tile_b") & within)
    found = stored(pairs.select("tile_a", "tile_b", *[f"{c}_{side}" for side in "ab" for c in ("ids", "copies", "vectors")]).mapInArrow(
        partial(_compare, kind=kind), "id long, links long, root long"), "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    merged = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = units.where("vec_id is not null and key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")).join(links, "id", "left").join(merged, "id", "left").select(
        "key", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    rows = units.withColumn("key", F.when(F.col("vec_id").isNotNull(), F.col("key"))).join(classes, "key", "left")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                       F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every vector of ``embeddings``, whatever its label."""
    return near_embeddings(corpus_table(spark, tables_dir, "embeddings"))
