"""Token-id files: a corpus encoded once, stored packed, and read back block by block.

A file row holds the ids of consecutive documents: their document ids and
lengths, the Simple-8b words (little-endian) and the offset of every block of
1024 ids in them.  Rows lie in Parquet files, so Spark's commit protocol covers
lost executors and any store that Spark writes can hold them.  Shards follow
ascending document id; ``first`` counts the ids before a row in its shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.simple8b import pack, unpack
from tidemark.llm.store import corpus_table
from tidemark.llm.tokens import text_coder, tokenizer_file
from tidemark.workspace import fresh_dir

END_OF_DOCUMENT = 1
FILE_SCHEMA = ("shard int, first long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
               "block_offsets array<int>, words binary")


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    coder, first = text_coder(tokenizer), 0
    for batch in batches:
        shards = batch.column("shard")
        for part, ids, sizes in coder.encode(batch.column("text")):
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype(np.uint64)
            words, offsets = pack(ids)
            yield pa.record_batch({
                "shard": shards[part.start: part.start + 1], "first": pa.array([first]), "n_ids": pa.array([len(ids)]),
                "doc_ids": pa.array([batch.column("id")[part]], pa.list_(pa.int64())),
                "doc_lengths": pa.array([sizes + 1], pa.list_(pa.int64())),
                "block_offsets": pa.array([offsets], pa.list_(pa.int32())),
                "words": pa.array([words.astype("<u8").tobytes()], pa.binary())})
            first += len(ids)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_OF_DOCUMENT,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to it, and write all ids in ascending id order to the new folder ``path``.

    A null text is an empty one.  Null ids come first; rows that repeat an id
    follow each other in text order.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text").select(
        F.spark_partition_id().alias("shard"), "id", "text")
    ordered.mapInArrow(partial(_encode, tokenizer=tokenizer, end_id=end_id), FILE_SCHEMA).write.parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            words = np.frombuffer(batch.column("words")[row].as_buffer(), "<u8")
            offsets = batch.column("block_offsets")[row].values.to_numpy()
            ids = unpack(words, offsets, batch.column("n_ids")[row].as_py()).astype("<u4")
            sizes = batch.column("doc_lengths")[row].values.to_numpy()
            ends = np.cumsum(sizes)
            yield pa.record_batch({
                "doc_id": batch.column("doc_ids")[row].values,
                "start": pa.array(ends - sizes + batch.column("first")[row].as_py()), "n_tokens": pa.array(sizes),
                "ids": pa.LargeListArray.from_arrays(pa.array(np.append(0, ends)), pa.array(ids)).cast(pa.list_(pa.uint32()))})


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _decode(batches):
        ids = batch.column("ids")
        values, at = ids.values.to_numpy(), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "start": batch.column("start"),
                               "n_tokens": batch.column("n_tokens"), "ids_crc32": pa.array(sums, pa.int64())})


def _placed_rows(spark: SparkSession, path: str) -> DataFrame:
    """File rows with ``first`` counted over all shards; the shards' totals are one small row each."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = rows.groupBy(F.col("shard").alias("of")).agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("of", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(totals), F.col("shard") == F.col("of")).withColumn("first", F.col("first") + F.col("before"))


def _signed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _decode(batches):
        yield batch.set_column(3, "ids", batch.column("ids").cast(pa.list_(pa.int64())))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in token files; ``start`` counts all ids before it."""
    return _placed_rows(spark, path).mapInArrow(_signed_ids, "doc_id long, start long, n_tokens long, ids array<long>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): each document's place and the CRC-32 of its ids as stored."""
    return _placed_rows(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of ``documents`` to token files and report every document as read back from them."""
    path = fresh_dir(spark, "token-files")
    write_token_files(corpus_table(spark, tables_dir, "documents"), path, tokenizer_file(tokenizer, "word_bpe_49k.json"))
    return token_checksums(spark, path)
