"""Toxicity scores from weak supervision.

Many weak voters look at a document: short lexicons written here, lexicons of
words that labelled toxic documents share, and patterns (beginnings of words)
that catch their inflected forms.  A generative label model estimates, from how
often voters agree over all documents, how accurate each one is and which of
them are correlated.  Its posterior labels train a linear classifier over the
lexicon words and patterns that a document holds, and that classifier scores
every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.llm.store import corpus_table
from tidemark.llm.words import LETTERS_DIGITS, Words, hash_spans, split_words, word_hash

# Labelled documents that lexicons and the classifier are fitted on, at most.
SAMPLE_DOCUMENTS = 10_000
# Words and word beginnings are counted in so many buckets.
BUCKETS = 1 << 22
# Evidence (in nats) that a word marks toxic documents before it enters a lexicon.
LEXICON_EVIDENCE = 8.0
# At least this share of the labelled documents that hold a lexicon word are toxic.
LEXICON_SHARE = 0.8
LEXICON_VOTERS, PATTERN_VOTERS = 12, 6
PATTERN_BYTES = (4, 5)
# Voters whose agreement exceeds what the label explains by this share of the possible are correlated.
CORRELATED = 0.1

WRITTEN_LEXICONS = {
    "insults": "idiot idiots moron morons stupid imbecile cretin loser losers clown dumm dummkopf trottel depp imbécile "
               "crétin idiote abruti idiota imbécil estúpido estúpida tonto",
    "contempt": "trash scum garbage vermin worthless pathetic disgusting abschaum wertlos widerlich erbärmlich ordure "
                "vermine minable dégoûtant basura escoria inútil asqueroso patético",
    "hostility": "kill hate hurt shut hasse verrecke crève déteste muérete odio",
}


class Lexicon(NamedTuple):
    """``slot``: each bucket's feature number or -1; ``voter``: each feature's voters as a 0/1 matrix."""

    slot: np.ndarray
    voter: np.ndarray


def _buckets(words: Words) -> np.ndarray:
    """One row for each kind of feature: the word, then its first 4 and 5 bytes."""
    rows = [words.hashes]
    for n in PATTERN_BYTES:
        lower = words.data + 32 * ((words.data >= 65) & (words.data <= 90)).astype(np.uint8)
        rows.append(hash_spans(lower, words.starts, np.minimum(words.ends, words.starts + n)) + np.uint64(n))
    return (np.stack(rows) % np.uint64(BUCKETS)).astype(np.int64)


def _features(texts: pa.Array, slot: np.ndarray | None = None) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Distinct (text, feature) pairs of each group of texts; with ``slot`` only lexicon features, by number."""
    for words in split_words(texts, LETTERS_DIGITS):
        found, text = _buckets(words), np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        text = np.broadcast_to(text, found.shape)
        if slot is not None:
            found = slot[found]
            text, found = text[found >= 0], found[found >= 0]
        pairs = np.unique(text.ravel() * BUCKETS + found.ravel())
        yield words.texts, pairs // BUCKETS, pairs % BUCKETS


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, text, feature in _features(batch.column(0)):
            sizes = np.bincount(text, minlength=part.stop - part.start)
            yield pa.record_batch({"toxic": batch.column(1)[part], "features": pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(feature, pa.int32()))})


def _learn_lexicon(toxic: np.ndarray, doc: np.ndarray, feature: np.ndarray) -> Lexicon:
    base = np.clip(toxic.mean() if len(toxic) else 0.5, 1e-3, 1 - 1e-3)
    present, place = np.unique(feature, return_inverse=True)
    marked = np.bincount(place[toxic[doc] > 0], minlength=len(present))
    total = np.bincount(place, minlength=len(present))
    share = np.clip(marked / total, 1e-12, 1 - 1e-12)
    evidence = marked * np.log(share / base) + (total - marked) * np.log((1 - share) / (1 - base))
    learned = present[(evidence > LEXICON_EVIDENCE) & (share > LEXICON_SHARE)]
    # A pattern and a word of it can share a bucket number only by accident, so the number tells neither; deal both out.
    written = {name: np.array([word_hash(w) % BUCKETS for w in words.split()]) for name, words in WRITTEN_LEXICONS.items()}
    features = np.unique(np.concatenate([learned, *written.values()]))
    slot = np.full(BUCKETS, -1, np.int32)
    slot[features] = np.arange(len(features))
    voter = np.zeros((len(features), LEXICON_VOTERS + PATTERN_VOTERS + len(written)), np.int8)
    voter[slot[learned], learned % (LEXICON_VOTERS + PATTERN_VOTERS)] = 1
    for k, members in enumerate(written.values()):
        voter[slot[members], LEXICON_VOTERS + PATTERN_VOTERS + k] = 1
    return Lexicon(slot, voter)


def _votes(n: int, text: np.ndarray, feature: np.ndarray, voter: np.ndarray) -> np.ndarray:
    votes = np.zeros((n, voter.shape[1]), np.int64)
    np.add.at(votes, text, voter[feature])
    return np.minimum(votes, 1)


class LabelModel(NamedTuple):
    """Log-odds that a vote adds (``vote``) or its absence does (``silence``), and the prior's."""

    vote: np.ndarray
    silence: np.ndarray
    prior: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.prior + votes @ self.vote + (1 - votes) @ self.silence)))


def fit_label_model(agreements: np.ndarray, n: int, prior: float) -> LabelModel:
    """Accuracies from agreement alone: ``agreements[i, j]`` counts documents for which both i and j vote.

    If voters err independently given the label, their covariance is the outer
    product of one vector.  That vector is fitted over all pairs but those
    whose covariance it leaves unexplained; these are correlated, and share
    their evidence instead of adding it up.
    """
    rate = np.diag(agreements) / max(n, 1)
    covariance = agreements / max(n, 1) - np.outer(rate, rate)
    possible = np.sqrt(np.outer(rate * (1 - rate), rate * (1 - rate))) + 1e-9
    use = ~np.eye(len(rate), dtype=bool)
    strength = np.sqrt(np.maximum((covariance * use).sum(1), 0) / max(len(rate) - 1, 1)) + 1e-9
    for _ in range(3):
        for _ in range(50):
            strength = 0.5 * strength + 0.5 * np.maximum(
                (use * covariance) @ strength / ((use @ strength**2) + 1e-12), 0)
        unexplained = (covariance - np.outer(strength, strength)) / possible
        np.fill_diagonal(unexplained, 0)
        use = (unexplained < CORRELATED) & ~np.eye(len(rate), dtype=bool)
    gain = strength / np.sqrt(prior * (1 - prior))
    low = np.clip(rate - prior * gain, 1e-4, 0.5)
    high = np.clip(rate + (1 - prior) * gain, low, 1 - 1e-3)
    alone = 1 / (1 + np.where(unexplained >= CORRELATED, unexplained, 0).sum(1))
    return LabelModel(alone * np.log(high / low), alone * np.log((1 - high) / (1 - low)), float(np.log(prior / (1 - prior))))


def _fit_classifier(labels: np.ndarray, doc: np.ndarray, feature: np.ndarray, n_features: int) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, both classes weighted alike, by accelerated gradient steps.

    Without labels every feature, then one of a written lexicon, speaks for toxicity alike.
    """
    if not len(labels):
        return np.full(n_features, 2.0), -1.0
    positive = np.clip(labels.sum(), 1e-6, None)
    weight = np.where(labels > 0.5, len(labels) / positive, len(labels) / max(len(labels) - positive, 1e-6)) / 2
    w, bias, dw, db = np.zeros(n_features), -1.0, np.zeros(n_features), 0.0
    for _ in range(400):
        margin = np.bincount(doc, w[feature], len(labels)) + bias
        slope = weight * (1 / (1 + np.exp(-margin)) - labels)
        dw = 0.9 * dw - 0.1 * (np.bincount(feature, slope[doc], n_features) / positive + 1e-3 * w)
        db = 0.9 * db - 0.1 * slope.mean()
        w, bias = w + dw, bias + db
    return w, bias


class ToxicityModel:
    """A fitted classifier; ``score`` gives a column of scores from 0 to 1 for any column of texts."""

    def __init__(self, slot: np.ndarray, weights: np.ndarray, bias: float):
        self.buckets = np.flatnonzero(slot >= 0)
        self.weights, self.bias = weights[slot[self.buckets]], bias

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            label_col: str = "toxic") -> ToxicityModel:
        """Learn from the labelled ``docs`` among ``labels`` (at most ``SAMPLE_DOCUMENTS``) and the votes on all ``docs``.

        Rows with a null id or label are not learned from.  Without any
        labelled document only the written lexicons vote.
        """
        chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
                  .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic"))
                  .orderBy(F.xxhash64("_id"), "_toxic").limit(SAMPLE_DOCUMENTS))
        sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).join(
            F.broadcast(chosen), "_id").select("_text", "_toxic").mapInArrow(_sampled, "toxic int, features array<int>").toArrow()
        toxic = sample.column("toxic").to_numpy()
        lists = sample.column("features").combine_chunks()
        if isinstance(lists, pa.ChunkedArray):
            lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], pa.list_(pa.int32()))
        doc = np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        feature = lists.flatten().to_numpy()
        lexicon = _learn_lexicon(toxic, doc, feature)

        sent = docs.sparkSession.sparkContext.broadcast(lexicon)

        def agreements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slot, voter = sent.value
            together, n = np.zeros((voter.shape[1],) * 2, np.int64), 0
            for batch in batches:
                for part, text, found in _features(batch.column(0), slot):
                    votes = _votes(part.stop - part.start, text, found, voter)
                    together += votes.T @ votes
                    n += len(votes)
            at = np.arange(together.size + 1)
            yield pa.record_batch({"at": pa.array(at, pa.int32()), "n": pa.array(np.append(together.ravel(), n))})

        sums = docs.select(F.col(text_col).cast("string")).mapInArrow(agreements, "at int, n long").groupBy("at").agg(
            F.sum("n").alias("n")).orderBy("at").collect()
        width = lexicon.voter.shape[1]
        counts = np.array([r.n for r in sums] or [0] * (width**2 + 1))
        prior = float(np.clip(toxic.mean() if len(toxic) else 0.05, 0.01, 0.5))
        model = fit_label_model(counts[:-1].reshape(width, width), int(counts[-1]), prior)

        known = lexicon.slot[feature] >= 0
        doc, feature = doc[known], lexicon.slot[feature[known]]
        posterior = model.posterior(_votes(len(toxic), doc, feature, lexicon.voter))
        return cls(lexicon.slot, *_fit_classifier(posterior, doc, feature, len(lexicon.voter)))

    def score(self, text: Column) -> Column:
        buckets, weights, bias = self.buckets, self.weights, self.bias

        def scored(texts: pa.Array) -> pa.Array:
            slot = np.full(BUCKETS, -1, np.int32)
            slot[buckets] = np.arange(len(buckets))
            margin = np.full(len(texts), bias)
            for part, doc, feature in _features(texts, slot):
                margin[part] += np.bincount(doc, weights[feature], part.stop - part.start)
            return pa.array(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

        return F.arrow_udf(scored, DoubleType())(F.coalesce(text.cast("string"), F.lit("")))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by the CRC-32 of their id's text; their labels are only for measuring."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document of ``documents``, learned without the held-out fifth."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = ToxicityModel.fit(docs.where(~held_out()), labels.where(~held_out()))
    scores = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
