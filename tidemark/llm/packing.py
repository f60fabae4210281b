"""Best-fit packing of documents into fixed-length training sequences.

Packing runs in bulk-synchronous rounds over two distributed tables: documents
not yet placed, and gaps (the room left in open sequences).  A round sorts both
by size, largest first, and every document takes the smallest gap that still
holds it and that no larger document took: the nearest gap before it in sort
order.  Each task sweeps its own range with a stack.  What its range leaves
over meets the leftovers of the ranges before it by rank, from one pair of
counts per task.  Gaps shrink, and the next round begins.  When gaps place hardly
any more documents, the largest ones open new sequences.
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

from tidemark.llm.store import corpus_table, stored
from tidemark.llm.tokens import text_coder, tokenizer_file

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
# New sequences are opened in a round that places fewer than this share of the waiting documents.
FEW_PLACED = 0.02

GAP, ITEM, MATCH = 0, 1, 2


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    coder, count = text_coder(tokenizer), 0
    end = np.array([end_id], "<u4")
    for batch in batches:
        task = (batch.column("task")[0].as_py() << 40) if batch.num_rows else 0
        for part, ids, sizes in coder.encode(batch.column("text")):
            ids, at, pieces, sums = ids.astype("<u4"), np.cumsum(sizes) - sizes, [], []
            for begin, size in zip(at.tolist(), sizes.tolist()):
                own = np.concatenate([ids[begin: begin + size], end])
                cuts = range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)
                pieces.append(task + count)
                count += len(cuts)
                sums.append([zlib.crc32(own[max(0, cut - capacity): cut]) for cut in cuts])
            yield pa.record_batch({"doc_id": batch.column("doc_id")[part], "n_tokens": pa.array(sizes + 1),
                                   "piece_id": pa.array(pieces, pa.int64()), "crcs": pa.array(sums, pa.list_(pa.int64()))})


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, piece_id, crcs): each document's length with its end id, and its pieces' CRC-32s.

    Documents over ``capacity`` are cut so that only the first piece is
    shorter.  Pieces are numbered from ``piece_id``, unique in the corpus.
    """
    texts = docs.select(F.spark_partition_id().cast("long").alias("task"), F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(partial(_pieces, tokenizer=tokenizer, capacity=capacity, end_id=end_id),
                            "doc_id long, n_tokens long, piece_id long, crcs array<long>")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match one range, sorted by size from the largest with gaps before documents of equal size."""
    gaps, waiting, task = [], 0, 0
    schema = pa.schema([("task", pa.int32()), ("kind", pa.int32()), ("id", pa.int64()), ("size", pa.int64()),
                        ("sequence", pa.int64()), ("room", pa.int64()), ("nth", pa.int64())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), schema)] if found else
                               [pa.array([], f.type) for f in schema], schema=schema)

    for batch in batches:
        found = []
        for task, kind, one, size in zip(*(c.to_pylist() for c in batch.columns)):
            if kind == GAP:
                gaps.append((one, size))
            elif gaps:
                sequence, room = gaps.pop()
                found.append((task, MATCH, one, size, sequence, room, None))
            else:
                found.append((task, ITEM, one, size, None, None, waiting))
                waiting += 1
        yield rows(found)
    yield rows([(task, GAP, None, None, sequence, room, n) for n, (sequence, room) in enumerate(gaps)])


def pack_items(items: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(item, sequence_id, offset) of each row of ``items``: distinct long ``item`` and ``size`` from 1 to ``capacity``.

    A sequence's id is the item that opened it; its items follow each other
    without gaps from offset 0.
    """
    spark = items.sparkSession
    state = items.select(F.col("item"), F.col("size").cast("long"), F.lit(None).cast("long").alias("sequence"),
                         F.lit(None).cast("long").alias("room"))
    placed = []
    while True:
        rows = state.where("sequence is null or room > 0").select(
            F.when(F.col("sequence").isNull(), ITEM).otherwise(GAP).alias("kind"),
            F.when(F.col("sequence").isNull(), F.col("item")).otherwise(F.col("sequence")).alias("id"),
            F.when(F.col("sequence").isNull(), F.col("size")).otherwise(F.col("room")).alias("size"))
        order = [F.desc("size"), "kind", "id"]
        swept = stored(
            rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .select(F.spark_partition_id().alias("task"), "kind", "id", "size")
            .mapInArrow(_sweep, "task int, kind int, id long, size long, sequence long, room long, nth long"), "swept")
        counts = swept.groupBy("task").agg(
            F.count_if(F.col("kind") == ITEM), F.count_if(F.col("kind") == GAP), F.count_if(F.col("kind") == MATCH),
            F.sum(F.when(F.col("kind") == ITEM, F.col("size"))),
            F.count_if((F.col("kind") == ITEM) & (F.col("size") > capacity // 2))).orderBy("task").collect()
        # Gaps left by earlier ranges form one stack.  A range's waiting items take from its top, then its own gaps go on it.
        height = unmatched = matched = 0
        ranges = []
        for task, waiting, gaps, matches, _, _ in counts:
            take = min(height, waiting)
            ranges.append((task, height, unmatched, height - take))
            height, unmatched, matched = height - take + gaps, unmatched + waiting - take, matched + take + matches
        if not matched and not unmatched:
            break
        waited = sum(c[1] for c in counts)
        opened = 0
        if matched < FEW_PLACED * (matched + unmatched):
            volume = sum(c[4] or 0 for c in counts) * unmatched / waited
            opened = max(int(volume // capacity) + 1, sum(c[5] for c in counts) if not matched else 0)
        bases = spark.createDataFrame(ranges, "of int, height long, unmatched long, base long")
        levels = swept.where(f"kind <> {MATCH}").join(F.broadcast(bases), F.col("task") == F.col("of"))
        level = F.when(F.col("kind") == GAP, F.col("base") + F.col("nth")).otherwise(F.col("height") - 1 - F.col("nth"))
        # A negative level says how many larger items found no gap either.
        rank = F.col("unmatched") - F.col("level") - 1
        meet = Window.partitionBy("level", F.when(F.col("level") < 0, rank)).orderBy("task", F.desc("kind"))
        levels = levels.withColumn("level", level)
        met = levels.select(
            "kind", F.col("id").alias("item"), "size", "sequence", "room", "level", rank.alias("rank"),
            F.lag("kind").over(meet).alias("kind_before"), F.lag("sequence").over(meet).alias("sequence_before"),
            F.lag("room").over(meet).alias("room_before"), F.lead("kind").over(meet).alias("kind_after"))
        met = met.where(f"not (kind = {GAP} and kind_after <=> {ITEM})")
        taken = F.expr(f"kind = {ITEM} and level >= 0 and kind_before <=> {GAP}")
        opens = F.expr(f"kind = {ITEM} and level < 0 and rank < {opened}")
        met = met.select(
            "item", "size",
            F.when(taken, F.col("sequence_before")).when(opens, F.col("item")).otherwise(F.col("sequence")).alias("sequence"),
            F.when(taken, F.col("room_before")).when(opens, F.lit(capacity)).otherwise(F.col("room")).alias("room"))
        found = swept.where(f"kind = {MATCH}").select(F.col("id").alias("item"), "size", "sequence", "room").union(met)
        placed_here = F.col("item").isNotNull() & F.col("sequence").isNotNull()
        state = stored(found.select(
            "item", "size", "sequence", F.when(placed_here, F.col("room") - F.col("size")).otherwise(F.col("room")).alias("room"),
            F.when(placed_here, capacity - F.col("room")).alias("offset")), "packing-round")
        placed.append(state.where("item is not null and sequence is not null").select(
            "item", F.col("sequence").alias("sequence_id"), "offset"))
        if not unmatched - min(opened, unmatched):
            break
    if not placed:
        return items.select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    out = placed[0]
    for more in placed[1:]:
        out = out.union(more)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every piece of every document.

    A null text is an empty one, of the end id alone.  Every row is packed,
    rows that repeat an id or have none included.
    """
    pieces = stored(document_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    first = F.pmod(F.col("n_tokens") - 1, F.lit(capacity)) + 1
    placed = pack_items(pieces.select(F.col("piece_id").alias("item"), first.alias("size")), capacity)
    rows = pieces.withColumn("first", first).join(placed.withColumnRenamed("item", "piece_id"), "piece_id").select(
        "doc_id", "n_tokens", "piece_id", "first", "sequence_id", "offset", F.posexplode("crcs").alias("piece", "ids_crc32"))
    whole = F.col("piece") > 0
    return rows.select(
        "doc_id", "piece", F.when(whole, F.col("first") + (F.col("piece") - 1) * capacity).otherwise(0).cast("long").alias("start"),
        F.when(whole, capacity).otherwise(F.col("first")).cast("long").alias("length"), "ids_crc32",
        F.when(whole, F.col("piece_id") + F.col("piece")).otherwise(F.col("sequence_id")).alias("sequence_id"),
        F.when(whole, 0).otherwise(F.col("offset")).cast("long").alias("offset"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all of ``documents`` into as few 1024-token sequences as best fit finds."""
    return pack_documents(corpus_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer, "byte_bpe_50k.json"))
