"""Licence statements in documents, by ordered signature rules.

A rule's pattern runs only on documents that hold the rule's keyword.  A
detection whose words lie within those of a detection of higher priority, or of
the same priority and longer, is suppressed.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from tidemark.llm.license_rules import PHRASES, RULES
from tidemark.llm.store import corpus_table
from tidemark.llm.words import LETTERS_DIGITS, split_words, word_hash

DETECTION = (StructType().add("label", StringType()).add("first_word", LongType()).add("n_words", LongType())
             .add("priority", LongType()).add("confidence", DoubleType()))
SCAN = (StructType().add("n_words", LongType()).add("phrase_places", ArrayType(LongType()))
        .add("phrase_labels", ArrayType(StringType())).add("detections", ArrayType(DETECTION)))


@lru_cache(maxsize=1)
def _gates() -> tuple[np.ndarray, dict[str, list]]:
    """Hashes of all keywords, and each keyword's rules; a phrase's last word is its keyword."""
    rules = defaultdict(list)
    for rule in RULES:
        for keyword in rule.keywords:
            rules[keyword].append(rule)
    words = {*rules, *(phrase.split()[-1] for phrase in PHRASES)}
    return np.sort(np.array([word_hash(w) for w in words], np.uint64)), rules


def _detect(words: list[str]) -> list[dict]:
    text, (_, gated) = f" {' '.join(words)} ", _gates()
    found = []
    for keyword in gated.keys() & set(words):
        for rule in gated[keyword]:
            for m in rule.pattern.finditer(text):
                first = text.count(" ", 0, m.start()) - 1
                found.append((-rule.priority, -(m[0].count(" ") + 1), first, rule.label, rule.confidence))
    kept = []
    for priority, size, first, label, confidence in sorted(set(found)):
        if not any(a <= first and first - size <= b for a, b in ((d["first_word"], d["first_word"] + d["n_words"]) for d in kept)):
            kept.append({"label": label, "first_word": first, "n_words": -size, "priority": -priority, "confidence": confidence})
    return sorted(kept, key=lambda d: (d["first_word"], d["label"]))


def _phrases(words: list[str]) -> list[tuple[int, str]]:
    places = []
    for phrase, label in PHRASES.items():
        want = phrase.split()
        at = -1
        while want[0] in words[at + 1:]:
            at = words.index(want[0], at + 1)
            if words[at: at + len(want)] == want:
                places.append((at, label))
    return sorted(places)


def _scan(texts: pa.Array) -> pa.Array:
    out = []
    keywords, _ = _gates()
    for words in split_words(texts, LETTERS_DIGITS):
        near = np.minimum(np.searchsorted(keywords, words.hashes), len(keywords) - 1)
        gated = np.zeros(len(words.first) - 1, bool)
        gated[np.searchsorted(words.first, np.flatnonzero(keywords[near] == words.hashes), "right") - 1] = True
        raw = words.data.tobytes().lower() if gated.any() else b""
        for hit, a, b in zip(gated.tolist(), words.first[:-1].tolist(), words.first[1:].tolist()):
            row = {"n_words": b - a, "phrase_places": [], "phrase_labels": [], "detections": []}
            if hit:
                own = [raw[s:e].decode() for s, e in zip(words.starts[a:b].tolist(), words.ends[a:b].tolist())]
                places = _phrases(own)
                row |= {"phrase_places": [at for at, _ in places], "phrase_labels": [label for _, label in places],
                        "detections": _detect(own)}
            out.append(row)
    return pa.array(out, pa.struct([
        ("n_words", pa.int64()), ("phrase_places", pa.list_(pa.int64())), ("phrase_labels", pa.list_(pa.string())),
        ("detections", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                                           ("priority", pa.int64()), ("confidence", pa.float64())])))]))


def scan_licenses(text: Column) -> Column:
    """Struct of the text's number of words, the places and labels of the fixed phrases, and all detections.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased, numbered from 0.  A null text is an empty one, without any.
    """
    return F.arrow_udf(_scan, SCAN)(F.coalesce(text.cast("string"), F.lit("")))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document of ``documents``, with a score that some statement is right."""
    scanned = corpus_table(spark, tables_dir, "documents").select("doc_id", scan_licenses(F.col("text")).alias("scan"))
    places, base = F.col("scan.phrase_places"), F.col("scan.phrase_labels")
    labels = F.array_union(base, F.col("scan.detections.label"))
    doubt = F.aggregate("scan.detections", F.lit(1.0), lambda left, d: left * (1 - d["confidence"]))
    return scanned.select(
        "doc_id", "scan.n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"), (1 - doubt).alias("score"), "scan.detections")
