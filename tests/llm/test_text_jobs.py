"""Corpus jobs against plain Python versions, on small built texts with odd ones among them."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tidemark.llm import (decontamination, embedding_dedup, license_scan, line_dedup, near_dedup, packing,
                          personal_data, simple8b, token_files, tokens, toxicity)
from tidemark.llm.cuckoo import CuckooFilter
from tidemark.llm.license_rules import PHRASES, RULES
from tidemark.workspace import fresh_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed, n):
    """Made-up words."""
    r = random.Random(seed)
    return [r.choice("bdfgklmnprst") + r.choice("aeiou") + r.choice("lmnrst") + r.choice("aeiou") + str(r.randrange(40)) for _ in range(n)]


# A null text, an empty one, white space, one word, a null id and a very long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "Word"), (None, "text without an id"), (6, " ".join(prose(0, 30_000)))]


def documents(spark, rows):
    """Documents with extra columns whose names the jobs use inside."""
    return spark.createDataFrame([(*row, "x", 7, None) for row in rows], "doc_id long, text string, id string, n int, key string")


def test_licence_phrases_and_suppressed_detections(spark):
    texts = ["", None, "The GNU General Public License, version 2; and again gnu general-public LICENSE.", "CC BY-SA 4.0 cc by",
             "under the MIT licence", "licensed under the Apache License, Version 2.0", "mit der license"]
    rows = documents(spark, list(enumerate(texts)) + [(50, "é cc by " * 3000)])
    found = {r.doc_id: r.s for r in rows.select("doc_id", license_scan.scan_licenses(rows.text).alias("s")).collect()}
    for r in rows.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(r.text))
        want = sorted((i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i: i + len(p.split())] == p.split())
        got = found[r.doc_id]
        assert (got.n_words, list(zip(got.phrase_places, got.phrase_labels))) == (len(words), want)
    # The grant holds the bare names inside it, so only the grant is reported.
    assert [(d.label, d.priority) for d in found[5].detections] == [("apache-2.0", 3)]
    assert {d.label for d in found[2].detections} == {"gpl-2.0", "gpl"}
    assert not found[6].detections


def _example(pattern, r):
    """A text that the parsed pattern matches."""
    out = ""
    for op, value in pattern:
        match str(op):
            case "LITERAL":
                out += chr(value)
            case "IN":
                out += r.choice([chr(c) for kind, v in value for c in ([v] if str(kind) == "LITERAL" else range(v[0], v[1] + 1))])
            case "MAX_REPEAT":
                out += "".join(_example(value[2], r) for _ in range(r.randint(*value[:2])))
            case "SUBPATTERN":
                out += _example(value[3], r)
            case "BRANCH":
                out += _example(r.choice(value[1]), r)
    return out


def test_every_form_of_a_licence_name_opens_its_rule():
    r = random.Random(8)
    for rule in RULES:
        parsed = re._parser.parse(rule.pattern.pattern)
        for text in {_example(parsed, r) for _ in range(100)}:
            assert set(rule.keywords) & set(text.split()), (rule.label, text)
    for text, label in {"GPLv3": "gpl-3.0", "GPLv2 or later": "gpl-2.0", "LGPLv3": "lgpl-3.0", "AGPLv3": "agpl-3.0", "Expat license": "mit",
                        "FreeBSD license": "bsd-2-clause", "PSF license": "python-2.0"}.items():
        scanned = license_scan._scan(pa.array([f"Released under the {text}."])).to_pylist()
        assert [d["label"] for d in scanned[0]["detections"]] == [label]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_those_of_whole_texts(name):
    r = random.Random(1)
    texts = [None, "", "  ", "don't. 'tis a.'s", "a  b c   d", "é à l’été İ", "<|endoftext|> x"]
    texts += ["".join(r.choice("ab1.,' \n\té»́A😀") for _ in range(r.randrange(40))) for _ in range(1500)]
    coder = tokens.TextCoder(f"{TOKENIZERS}/{name}")
    got = [part.tolist() for _, ids, sizes in coder.encode(pa.array(texts, pa.string())) for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert got == [e.ids for e in coder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_simple8b_round_trip():
    r = np.random.default_rng(1)
    for n in (0, 1, 3, 1023, 1024, 1025, 5000):
        ids = r.integers(0, 2**63, n, dtype=np.uint64) >> r.integers(0, 63, n).astype(np.uint64)
        # Ids of all ones look like escape marks.
        ids[r.integers(0, max(n, 1), n // 4)] = 2**64 - 1
        words, offsets = simple8b.pack(ids)
        assert (simple8b.unpack(words, offsets, n) == ids).all()


def _ids(name, text, end):
    coder = tokens.text_coder(f"{TOKENIZERS}/{name}")
    return coder.tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_token_files_return_every_id_in_order(spark):
    rows = ODD + [(9, "a b"), (9, "a b")]
    path = fresh_dir(spark, "test-token-files")
    token_files.write_token_files(documents(spark, rows), path, f"{TOKENIZERS}/word_bpe_49k.json")
    at = 0
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    for r, (doc_id, text) in zip(got, sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0)), strict=True):
        ids = _ids("word_bpe_49k.json", text, 1)
        assert (r.doc_id, r.start, r.n_tokens, list(r.ids)) == (doc_id, at, len(ids), ids)
        at += len(ids)


def test_packing_places_every_piece_once(spark):
    r = random.Random(2)
    rows = ODD + [(n, " ".join(prose(n, r.choice([5, 60, 200, 200, 500])))) for n in range(10, 200)]
    got = packing.pack_documents(documents(spark, rows), f"{TOKENIZERS}/byte_bpe_50k.json").collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in got:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    found = dict(by_doc)
    for doc_id, text in rows:
        ids, at = np.array(_ids("byte_bpe_50k.json", text, 2), "<u4"), 0
        for n, p in enumerate(sorted(by_doc.pop(doc_id), key=lambda p: p.piece)):
            assert (p.piece, p.start, p.ids_crc32) == (n, at, zlib.crc32(ids[at: at + p.length]))
            assert p.length == 1024 or n == 0
            at += p.length
        assert at == len(ids)
    assert not by_doc
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    sizes = sorted(((sum(p.length for p in pieces) - 1) % 1024 + 1 for pieces in found.values()), reverse=True)
    room = []
    for size in sizes:
        fits = [(free, n) for n, free in enumerate(room) if free >= size]
        if fits:
            room[min(fits)[1]] -= size
        else:
            room.append(1024 - size)
    whole = sum(p.piece > 0 for p in got)
    assert len(by_sequence) <= 1.02 * (len(room) + whole) + 1


def test_equal_sizes_are_packed_as_tightly_as_others(spark):
    items = spark.range(1000).selectExpr("id as item", "340 as size")
    assert packing.pack_items(items).select("sequence_id").distinct().count() <= 336


def test_edited_benchmark_passages_are_found_and_others_left(spark):
    items = [(n, " ".join(prose(1000 + n, 30))) for n in range(20)] + [(90, None), (91, "short")]
    r, rows = random.Random(3), list(ODD)
    for n in range(60):
        text = list(items[n % 20][1])
        for _ in range(len(text) * (n % 3) // 50):
            text[r.randrange(len(text))] = r.choice("xyz ")
        rows.append((100 + n, " ".join(prose(n, 100)) + " " + "".join(text).upper() + " " + " ".join(prose(n + 500, 50))))
        rows.append((200 + n, " ".join(prose(n + 700, 200))))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_leaks(documents(spark, rows), bench).collect()
    assert {(x.doc_id, x.item_id) for x in got} == {(100 + n, n % 20) for n in range(60)}
    assert decontamination.find_leaks(documents(spark, rows), bench.where("item_id < 0")).count() == 0


def test_excerpts_of_benchmark_items_are_found_at_every_place(spark):
    item = " ".join(prose(1, 100))[:394]
    rows = [(n, f"{' '.join(prose(n + 10, 40))} {item[n: n + decontamination.EXCERPT]} {' '.join(prose(n + 900, 40))}")
            for n in range(len(item) - decontamination.EXCERPT + 1)]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {x.doc_id for x in decontamination.find_leaks(documents(spark, rows), bench).collect()} == {n for n, _ in rows}


def test_toxicity_is_learned_from_few_labels(spark):
    # Invented insults: the classifier must learn them, since no lexicon holds them.
    rows, labels = list(ODD), []
    for n in range(100, 700):
        toxic = n % 5 == 0
        words = prose(n, 60)
        if toxic:
            words[n % 50: n % 50] = ["grobnik", "zurmel" + "aeiou"[n % 5]]
        rows.append((n, " ".join(words)))
        labels.append((n, int(toxic)) if n % 50 else (n, None))
    docs = documents(spark, rows)
    known = spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id < 500")
    model = toxicity.ToxicityModel.fit(docs.where("doc_id < 500"), known)
    scores = {r[0]: r[1] for r in docs.select("doc_id", model.score(docs.text)).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1] < 0.5 and scores[2] < 0.5
    assert np.mean([(scores[n] >= 0.5) == (n % 5 == 0) for n in range(500, 700)]) > 0.95


def test_label_model_ranks_voters_by_accuracy():
    r = np.random.default_rng(4)
    truth = r.random(50_000) < 0.2
    votes = np.stack([r.random(50_000) < np.where(truth, high, 0.05) for high in (0.9, 0.7, 0.5, 0.3)], 1).astype(int)
    model = toxicity.fit_label_model(votes.T @ votes, len(votes), 0.2)
    assert (np.diff(model.vote - model.silence) < 0).all()
    assert np.mean((model.posterior(votes) > 0.5) == truth) > 0.95


def _kept_lines(rows):
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    holders = collections.defaultdict(list)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc_id)
    last = {k: max((d for d in ids if d is not None), default=None) for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    return sorted((str(d), [x for x in (t or "").split("\n") if last.get(key(x), d) == d]) for d, t in rows)


def test_repeated_lines_go_and_come_back(spark):
    line = "This Line is in many documents é"
    rows = ODD + [(n, f"{' '.join(prose(n, 9))}\n  {line.upper() if n % 2 else line}\t\nshort\n\n{line}") for n in range(20, 40)]
    docs = documents(spark, rows)

    def left(index, some):
        got = line_dedup.without_repeated_lines(some, index).select("doc_id", "lines.text", "n").collect()
        return sorted((str(r.doc_id), r.text.split("\n")) for r in got)

    whole = line_dedup.LineIndex.of(docs)
    # É is not lower-cased, so upper-case copies of the line have another key.
    assert left(whole, docs) == _kept_lines(rows)
    some, others = docs.where("doc_id < 30 or doc_id is null"), docs.where("doc_id >= 30")
    first = line_dedup.LineIndex.of(some)
    grown = first.inserted(others)
    assert left(grown, docs) == left(whole, docs)
    assert left(grown.deleted(others.select("doc_id")), some) == left(first, some)


def test_cuckoo_filter_never_misses_and_forgets():
    keys = np.random.default_rng(0).integers(0, 2**63, 8000, dtype=np.uint64) * np.uint64(2)
    held = CuckooFilter.sized(4000)
    assert held.add(keys[:4000]) and held.lookup(keys[:4000]).all() and held.lookup(keys[4000:]).mean() < 0.01
    held.remove(keys[:2000])
    assert held.lookup(keys[2000:4000]).all() and held.lookup(keys[:2000]).mean() < 0.01


def test_personal_data_spans(spark):
    # All of these people, numbers and credentials are made up.
    texts = ["write to jo.do@mail.example.com, or jo@host", "call +49 30 123 4567 now", "1.2.3.4 and 999.1.1.1 and 1.2.3.4.5",
             "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "login: password=abcdef0123456789 here", "😀 a@b.c"]
    got = {r.id: r for r in personal_data.find_personal_data(documents(spark, list(enumerate(texts, 10)) + ODD)).collect()}
    assert len(got) == len(texts) + len(ODD)
    spans = {k: [(s.kind, s.start, s.end) for s in r.base] for k, r in got.items()}
    assert [spans[k] for k in range(10, 16)] == [
        [("email", 9, 31)], [("phone", 5, 20)], [("ip", 0, 7), ("ip", 26, 33)], [("card", 5, 24)], [], [("email", 2, 7)]]
    assert [(s.kind, s.start) for s in got[14].added] == [("secret", 7)]


def test_phone_numbers_with_spaces_only_are_proposed(spark):
    # A made-up number.
    rows = documents(spark, [(1, "call 555 123 4567 now")])
    assert [(s.kind, s.start, s.end) for s in rows.select(personal_data.proposed_spans(rows.text)[1].alias("s")).first().s] == [
        ("local-phone", 5, 17)]


def _components(n, linked):
    label = list(range(n))
    for a, b in linked:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    return label


def test_near_duplicates_equal_brute_force(spark):
    r, rows = random.Random(5), list(ODD)
    for base in range(12):
        text = prose(base, 80)
        for copy in range(12):
            words = list(text)
            for _ in range(copy % 5):
                words[r.randrange(80)] = "changed"
            rows.append((100 + 12 * base + copy, "\t".join(words).upper() if copy % 2 else " ".join(words)))
    sets = []
    for _, text in rows:
        w = SPACE.findall(lower(text))
        sets.append({tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    linked = [(a, b) for a in range(len(rows)) for b in range(a)
              if sets[a] and rows[a][0] and rows[b][0] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    order = _components(len(rows), linked)
    got = {x.id: (x.n_shingles, x.component_id, x.kept) for x in near_dedup.near_duplicates(documents(spark, rows)).collect()}
    for k, (doc_id, _) in enumerate(rows):
        component = min((rows[i][0] for i in range(len(rows)) if order[i] == order[k] and rows[i][0]), default=None)
        assert got[doc_id] == (len(sets[k]), component, component == doc_id)


def test_near_embeddings_equal_brute_force(spark):
    r = np.random.default_rng(6)
    centres = r.normal(size=(40, 24))
    vectors = [(n, (centres[n % 40] + r.normal(size=24) * 0.25).tolist()) for n in range(200)]
    vectors += [(200 + n, vectors[0][1]) for n in range(5)]
    odd = [(300, None), (301, []), (302, [0.0] * 24), (303, [None] * 24), (304, [float("nan")] * 24), (305, [1.0, 2.0]), (None, vectors[0][1])]
    x = np.array([v for _, v in vectors])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    label = _components(len(x), np.argwhere(near).tolist())
    want = {n: (int(near[n].sum()), label[n]) for n in range(len(x))} | {n: (0, n) for n, _ in odd}
    df = spark.createDataFrame([(*v, "x", 1) for v in vectors + odd], "vec_id long, embedding array<double>, id string, n int")
    assert {g.vec_id: (g.n_links, g.component_id) for g in embedding_dedup.near_embeddings(df).collect()} == want


def test_comparing_embeddings_writes_no_vector_once_for_each_pair(spark, monkeypatch):
    plans, stored = {}, embedding_dedup.stored
    monkeypatch.setattr(embedding_dedup, "stored", lambda df, job: plans.update(
        {job: df._jdf.queryExecution().executedPlan().toString()}) or stored(df, job))
    x = np.random.default_rng(8).normal(size=(300, 16)).tolist()
    assert embedding_dedup.near_embeddings(spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<float>")).count() == 300
    assert "Exchange" not in plans["vector-links"]


def test_pipeline_keeps_clean_documents(spark):
    folder = fresh_dir(spark, "test-corpus")
    line = "A footer that every page of the site repeats"
    clean = [(n, " ".join(prose(n, 120)) + "\n" + line) for n in range(100, 180)]
    passage = " ".join(prose(5000, 40))
    rows = clean + [(500, clean[0][1] + " one"), (501, clean[3][1]), (502, " ".join(prose(77, 60)) + " " + passage),
                    (503, "you stupid worthless idiot " * 3 + " ".join(prose(78, 50)))] + ODD[:5]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(503, 1), (100, 0), (101, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = corpus_pipeline.stored(after, "test-stage")
    got = {r.doc_id: r.text for r in docs.collect()}
    assert set(got) == {n for n, _ in clean + ODD[:5]}
    assert sum(line in (t or "") for t in got.values()) <= 1
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == len(got)
