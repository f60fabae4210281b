"""Phrase mining, ordered packing and hard negatives against plain Python versions, odd rows included."""

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import hard_negatives, ordered_packing, phrases

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# ------------------------------------------------------------------ phrases


def plain_collocations(rows, top, max_words, min_count):
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(own[i: i + size]) for i in range(len(own) - size + 1))
    out = []
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= min_count}
        absorbed = {p[i:j] for p, a in frequent.items() for i, j in itertools.combinations(range(len(p) + 1), 2)
                    if 1 < j - i < len(p) and 100 * a >= 50 * of[p[i:j]]}
        best = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, k = min((1_000_000 * a * a // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out += [(lang, n, p.decode(), -a, left, right, words[lang], -score)
                for n, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def phrase_rows():
    """Made-up texts of few words, so that phrases repeat, with odd rows among them."""
    r = random.Random(5)
    marks = [" ", "  ", "\t", " ", " ", ", ", ".\n", "! ", "\x0b"]
    words = ["Red", "red", "blue", "größe", "a", "b", "c", "日本", "x-y", "it's", "\x00", " "]
    texts = ["".join(r.choice(words) + r.choice(marks) for _ in range(r.randrange(200))) for _ in range(60)]
    rows = [(r.choice(["en", "de", None, "e\nn", "und"]), t) for t in texts]
    return rows + rows[:3] + [("en", None), ("en", ""), (None, " \t "), ("fr", "..."), ("de", "w" * 70_000), ("en", "red blue " * 9_000)]


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_collocations_equal_a_plain_count(spark, monkeypatch, max_words):
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 50_000)
    rows = phrase_rows()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, count int, phrase string")
    got = phrases.collocations(docs.repartition(5), top=40, max_words=max_words, min_count=4)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 40, max_words, 4)


def test_shuffled_phrase_joins_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BROADCAST_PHRASES", 0)
    rows = phrase_rows()
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(docs, min_count=4).collect())) == plain_collocations(rows, 2000, 3, 4)


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_intervals_count_phrases_of_many_distinct_words():
    """So many words that three of them do not fit one sort key."""
    r = np.random.default_rng(3)
    words = np.append(r.integers(0, 6, 4000) * 400_000, 0)
    words[7] = 2**22
    for size, (at, counts) in enumerate(phrases.phrase_intervals(words, 3), 1):
        want = collections.Counter(tuple(words[i: i + size].tolist()) for i in range(len(words) - size + 1))
        got = {tuple(words[i: i + size].tolist()): n for i, n in zip(at.tolist(), counts.tolist())}
        assert got == {p: n for p, n in want.items() if 0 not in p}


# ---------------------------------------------------------- ordered packing


def padding(length, capacity):
    return 0 if length & (length - 1) == 0 else capacity - length


def test_cuts_have_the_least_cost():
    r = random.Random(2)
    for _ in range(200):
        places = np.cumsum([r.randrange(1, 9) for _ in range(r.randrange(1, 30))])
        price = np.array([r.choice([0.0, 1.0, 3.0]) for _ in places])
        best = {0: 0.0}
        for place, fine in zip(places.tolist(), price.tolist()):
            best[place] = fine + min(c + padding(place - p, 16) for p, c in best.items() if place - p <= 16)
        cuts = ordered_packing.best_cuts(places, price, 16, 1)
        spent = sum(padding(n, 16) for n in np.diff(cuts, prepend=0).tolist()) + price[np.isin(places, cuts)].sum()
        assert cuts[-1] == places[-1] and np.diff(cuts, prepend=0).max() <= 16 and spent == best[int(places[-1])]


def test_ordered_packing_places_every_token_once(spark):
    r = random.Random(1)
    # Made-up sentences.
    def prose(n):
        return " ".join(r.choice(["so", "they", "went", "home.", "Why?", "yes,", "grand", "\n"]) for _ in range(n))
    texts = [None, "", " ", "Word", *(prose(r.randrange(900)) for _ in range(150)), prose(60_000), "a" * 30_000, "日本語。" * 3000]
    rows = list(enumerate(texts)) + [(None, "text without an id")]
    docs = spark.createDataFrame([(*row, 5) for row in rows], "doc_id long, text string, task int").coalesce(3)
    pieces = ordered_packing.pack_in_order(docs, TOKENIZER).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in rows}
    named = pieces[pieces.doc_id.notna()].sort_values(["doc_id", "start"])
    assert (len(pieces) - len(named), set(named.doc_id)) == (1, set(range(len(texts))))
    for doc, own in named.groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids[doc])
        assert set(own.doc_tokens) == {len(ids[doc])}
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[doc][a: a + n]) for a, n in zip(own.start, own.length)]
    sequences = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all(s.offset.tolist() == [0, *s.length.cumsum()[:-1]] for _, s in sequences)
    lengths = sequences.length.sum()
    assert lengths.max() <= 1024 and sum(padding(n, 1024) for n in lengths) < 0.02 * lengths.sum()


def test_packing_no_documents_in_order(spark):
    assert ordered_packing.pack_in_order(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).collect() == []


# ----------------------------------------------------------- hard negatives


def plain_negatives(rows, anchors, positives=5, negatives=3):
    kept = {}
    for i, vector, label in rows:
        if None in (i, vector, label) or not vector or None in vector or not np.isfinite(vector).all():
            continue
        whole = [int(x) for x in np.floor(256 * np.array(vector, float))]
        entry = (label, np.array(whole, "<i4").tobytes(), whole)
        kept[i] = min(kept.get(i, entry), entry)
    out = []
    for a in sorted(set(anchors) & set(kept)):
        label, _, x = kept[a]
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, _, y) in kept.items() if i != a and len(x) == len(y))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [(i, -n) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, positive, rank, i, -p, n) for rank, (i, n) in enumerate(fitting[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 90_000.0])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "TILE", 64)
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 20_000)
    r = np.random.default_rng(8)
    centres = r.normal(size=(6, 40))
    vectors = (centres[r.integers(0, 6, 500)] + r.normal(size=(500, 40)) * r.choice([0, 0.3, 2], (500, 1))) * scale
    rows = [(i, v.tolist(), int(r.choice([1, 1, 1, 2, 3]))) for i, v in enumerate(vectors)]
    short = [(900 + i, r.normal(size=3).tolist(), i % 2) for i in range(12)]
    odd = [(600, None, 1), (601, [None] * 40, 1), (602, [float("nan")] * 40, 2), (603, [0.0] * 40, 1), (604, [1.0] * 40, None),
           (605, [], 1), (None, [1.0] * 40, 1), rows[0], (10, rows[20][1], 1), (606, [float("inf")] * 40, 3)]
    rows += short + odd
    docs = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, label int, id int")
    got = hard_negatives.mine_hard_negatives(docs, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, [i for i, *_ in rows if i is not None and i % 10 == 0])


def test_no_anchors_have_no_negatives(spark):
    docs = spark.createDataFrame([(1, [1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(docs, F.lit(False)).collect() == []
    assert hard_negatives.mine_hard_negatives(docs.limit(0), F.lit(True)).collect() == []
