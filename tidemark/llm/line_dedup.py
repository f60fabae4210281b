"""Removal of lines that many documents repeat, with an index that documents can join and leave.

A line's key is the line stripped of ASCII white space, with A-Z lower-cased.
A key of at least 20 characters that at least three documents hold loses its
lines everywhere but in the document with the largest id.

``LineIndex`` keeps three tables in the shared work folder: references (which
document holds which key), exact reference counts, and one cuckoo filter per
shard of keys, holding the repeated ones.  Documents are first checked against
the filters; only the few lines that pass go to the exact counts.  Insertions
and deletions change the counts and then only the filter entries of keys that
became repeated or ceased to be, so a deletion restores what an insertion did.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tidemark.llm.cuckoo import CuckooFilter
from tidemark.llm.store import corpus_table, stored
from tidemark.llm.words import NOT_SPACE, groups, hash_spans, text_bytes
from tidemark.operators.joins import checked_broadcast

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
# Repeated keys in one shard's filter (about 2.5 MB).
SHARD_KEYS = 1_000_000
# Filters are sent to every executor up to this size in all; beyond it the exact join alone finds the lines.
FILTER_BYTES = 64 * 1024 * 1024

_CODES = np.random.default_rng(88).integers(1, 2**63, (2, 256), dtype=np.uint64)
_CODES[:, ord("A"): ord("Z") + 1] = _CODES[:, ord("a"): ord("z") + 1]
_REFERENCE = "key_a long, key_b long, doc_id long"
_FILTER = "shard long, n_shards long, filter binary"


def _lines(texts: pa.Array) -> Iterator[tuple]:
    """For each group of texts: bytes, line starts and ends, each text's first line, keys, and which are long enough."""
    all_bytes, offsets = text_bytes(texts)
    for part in groups(offsets):
        data = all_bytes[offsets[part.start]: offsets[part.stop]]
        bounds = offsets[part.start: part.stop + 1] - offsets[part.start]
        breaks = np.flatnonzero(data == 0x0A)
        # A text's last line ends at the text's end, after the breaks before it.
        first = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
        ends = np.insert(breaks, np.searchsorted(breaks, bounds[1:]), bounds[1:])
        starts = np.empty_like(ends)
        starts[1:] = ends[:-1] + 1
        starts[first[:-1]] = bounds[:-1]
        solid = np.flatnonzero(NOT_SPACE[data])
        begin = np.minimum(np.append(solid, len(data))[np.searchsorted(solid, starts)], ends)
        stop = np.maximum(np.append(-1, solid)[np.searchsorted(solid, ends)] + 1, begin)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        keys = np.stack([hash_spans(data, begin, stop, codes) for codes in _CODES])
        yield part, data, starts, ends, first, keys, characters[stop] - characters[begin] >= MIN_CHARACTERS


def _references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, _, _, _, first, keys, long in _lines(batch.column(1)):
            document = np.repeat(np.arange(len(first) - 1), np.diff(first))[long]
            keys = keys[:, long]
            with np.errstate(over="ignore"):
                _, once = np.unique(keys[0] + keys[1] * (2 * document.astype(np.uint64) + np.uint64(1)), return_index=True)
            yield pa.record_batch({"key_a": pa.array(keys[0, once].view(np.int64)), "key_b": pa.array(keys[1, once].view(np.int64)),
                                   "doc_id": batch.column(0)[part].take(pa.array(document[once]))})


def line_references(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key_a, key_b, doc_id): every long enough line key that a document holds, once per document."""
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(_references, _REFERENCE)


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("key_a", "key_b").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _new_filter(key: tuple, keys: pa.Table) -> pa.Table:
    shard, n_shards = (x.as_py() for x in key)
    values = np.asarray(keys.column("key_a")).view(np.uint64)
    size = len(values)
    while not (made := CuckooFilter.sized(size)).add(values):
        size *= 2
    return pa.table({"shard": [shard], "n_shards": [n_shards], "filter": [made.dumps()]})


def _changed_filter(key: tuple, old: pa.Table, changes: pa.Table) -> pa.Table:
    """Apply additions and removals to a shard's filter; an empty one marks a shard that must be built anew."""
    if not old.num_rows:
        return pa.table({"shard": [key[0].as_py()], "n_shards": [key[1].as_py()], "filter": [b""]})
    held = CuckooFilter.loads(old.column("filter")[0].as_py())
    values, added = np.asarray(changes.column("key_a")).view(np.uint64), np.asarray(changes.column("added")).astype(bool)
    held.remove(values[~added])
    fits = held.add(values[added])
    return old.set_column(2, "filter", pa.array([held.dumps() if fits else b""], pa.binary()))


@dataclass(frozen=True)
class LineIndex:
    """Line references, their exact counts and the repeated keys' filters; every change gives a new index."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
        references = stored(line_references(docs, id_col, text_col), "line-references")
        counts = stored(_counted(references), "line-counts")
        n_shards = counts.where(f"n_docs >= {MIN_DOCUMENTS}").count() // SHARD_KEYS + 1
        return cls(references, counts, cls._build(counts, n_shards))

    @staticmethod
    def _build(counts: DataFrame, n_shards: int) -> DataFrame:
        keys = counts.where(f"n_docs >= {MIN_DOCUMENTS}").select(
            F.pmod("key_b", F.lit(n_shards)).alias("shard"), F.lit(n_shards).cast("long").alias("n_shards"), "key_a")
        return stored(keys.groupBy("shard", "n_shards").applyInArrow(_new_filter, _FILTER), "line-filters")

    def repeated(self) -> DataFrame:
        return self.counts.where(f"n_docs >= {MIN_DOCUMENTS}")

    def inserted(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
        """The index with further documents, whose ids it must not hold yet."""
        new = stored(line_references(docs, id_col, text_col), "line-references")
        counts = self.counts.union(_counted(new)).groupBy("key_a", "key_b").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        return self._changed(self.references.union(new), stored(counts, "line-counts"))

    def deleted(self, ids: DataFrame) -> LineIndex:
        """The index without the documents named in ``ids`` (one column doc_id)."""
        touched = self.references.join(ids, "doc_id", "left_semi").select("key_a", "key_b").distinct()
        left = stored(self.references.join(ids, "doc_id", "left_anti").select("key_a", "key_b", "doc_id"), "line-references")
        recounted = _counted(left.join(touched, ["key_a", "key_b"], "left_semi"))
        counts = self.counts.join(touched, ["key_a", "key_b"], "left_anti").union(recounted)
        return self._changed(left, stored(counts, "line-counts"))

    def _changed(self, references: DataFrame, counts: DataFrame) -> LineIndex:
        now, before = (x.where(f"n_docs >= {MIN_DOCUMENTS}").select("key_a", "key_b") for x in (counts, self.counts))
        head = self.filters.select("n_shards").first()
        n_shards = head[0] if head else 1
        changes = now.exceptAll(before).withColumn("added", F.lit(1)).union(before.exceptAll(now).withColumn("added", F.lit(0)))
        changes = changes.select(F.pmod("key_b", F.lit(n_shards)).alias("shard"), F.lit(n_shards).cast("long").alias("n_shards"),
                                 "key_a", "added")
        filters = stored(self.filters.groupBy("shard", "n_shards").cogroup(changes.groupBy("shard", "n_shards")).applyInArrow(
            _changed_filter, _FILTER), "line-filters")
        if filters.where("length(filter) = 0").head(1):
            filters = self._build(counts, counts.where(f"n_docs >= {MIN_DOCUMENTS}").count() // SHARD_KEYS + 1)
        return LineIndex(references, counts, filters)

    def maybe_repeated(self, references: DataFrame) -> DataFrame:
        """The references whose key passes its shard's filter: all repeated ones and very few others."""
        size = self.filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0
        if size > FILTER_BYTES:
            return references
        shards = {r.shard: (r.n_shards, bytes(r["filter"])) for r in self.filters.collect()}
        sent = references.sparkSession.sparkContext.broadcast(shards)

        def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = {shard: CuckooFilter.loads(data) for shard, (_, data) in sent.value.items()}
            n_shards = next((n for n, _ in sent.value.values()), 1)
            for batch in batches:
                keys, shard = np.asarray(batch.column(0)).view(np.uint64), np.asarray(batch.column(1)) % n_shards
                hit = np.zeros(len(keys), bool)
                for one, members in held.items():
                    mine = shard == one
                    hit[mine] = members.lookup(keys[mine])
                yield batch.filter(pa.array(hit))

        return references.mapInArrow(passing, _REFERENCE)


@F.arrow_udf(StructType().add("n_lines", LongType()).add("n_dropped", LongType()).add("text", StringType()))
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    n_lines, n_dropped, kept = [], [], []
    at = dropped.offsets.to_numpy() if len(dropped) else np.zeros(1, int)
    wanted = dropped.values.to_numpy(zero_copy_only=False)
    for part, data, starts, ends, first, keys, long in _lines(texts):
        raw = data.tobytes()
        for i in range(part.start, part.stop):
            a, b = first[i - part.start], first[i - part.start + 1]
            n_lines.append(b - a)
            if at[i] == at[i + 1]:
                n_dropped.append(0)
                kept.append(raw[starts[a]: ends[b - 1]])
                continue
            gone = np.isin(keys[0, a:b].view(np.int64), wanted[at[i]: at[i + 1]]) & long[a:b]
            n_dropped.append(gone.sum())
            kept.append(b"\n".join(raw[starts[j]: ends[j]] for j in np.flatnonzero(~gone) + a))
    return pa.StructArray.from_arrays([pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                                       pa.array(kept, pa.binary()).cast(pa.string())], ["n_lines", "n_dropped", "text"])


def without_repeated_lines(docs: DataFrame, index: LineIndex, into: str = "lines", id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``into``: n_lines before, n_dropped, and the text that is left.

    The documents must be in ``index``.  A null or empty text is one empty
    line.  A null id never counts as the largest, unless no holder has an id;
    rows that repeat an id count as several documents that keep or lose a line
    together.
    """
    found = index.maybe_repeated(index.references).join(checked_broadcast(index.repeated(), materialize=False), ["key_a", "key_b"])
    dropped = stored(found.where("not (doc_id <=> last_doc)").groupBy(F.col("doc_id").alias("_of_doc")).agg(
        F.collect_set("key_a").alias("_dropped")), "dropped-lines")
    joined = docs.join(checked_broadcast(dropped, materialize=False), F.col(id_col).cast("long").eqNullSafe(F.col("_of_doc")), "left")
    lines = _without_lines(F.coalesce(F.col(text_col), F.lit("")), F.coalesce("_dropped", F.array().cast("array<long>")))
    return joined.withColumn(into, lines).drop("_of_doc", "_dropped")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its lines, those dropped as repeated, and the SHA-256 of the text left."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs, LineIndex.of(docs)).select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("lines.text").cast("binary"), 256).alias("kept_sha256"))
