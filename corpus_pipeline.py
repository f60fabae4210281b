"""Prepare a document corpus for training: five stages from raw documents to packed sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that its
predecessor kept.  ``run`` writes every stage's result to the shared work folder
and reads it back, so a lost executor or a failed stage repeats little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.line_dedup import LineIndex, without_repeated_lines
from tidemark.llm.near_dedup import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.store import corpus_table, stored
from tidemark.llm.tokens import tokenizer_file
from tidemark.llm.toxicity import ToxicityModel, held_out
from tidemark.operators.joins import checked_broadcast


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is not among ``ids``; a null doc_id stays."""
    gone = checked_broadcast(stored(ids.select(F.col("doc_id").alias("_gone")).distinct(), "removed"), materialize=False)
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores under one half; it never learns from held-out labels."""
    labels = corpus_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out())
    model = ToxicityModel.fit(docs.where(~held_out()), labels)
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, without the lines that at least three documents hold (the one with the largest id keeps them)."""
    cleaned = without_repeated_lines(docs, LineIndex.of(docs), into="_lines")
    changed = {"text": F.when(F.col("text").isNotNull(), F.col("_lines.text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("text").isNotNull(), F.length("_lines.text")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumns(changed).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")).withColumnRenamed("id", "doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return _without(docs, find_leaks(docs, corpus_table(spark, tables_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every remaining document in 1024-token sequences, one row for each piece."""
    return pack_documents(docs, tokenizer_file(None, "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is the last one's."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
