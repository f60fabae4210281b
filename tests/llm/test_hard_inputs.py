"""Inputs that once crashed a corpus job or gave it wrong results."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemark.llm import line_dedup, personal_data, tokens, toxicity
from tidemark.llm.words import hash_spans

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def colliding_texts():
    """Two different texts of 1,024 letters that equal every polynomial over their bytes, modulo 2**64."""
    bits = [0]
    while len(bits) < 1024:
        bits += [1 - b for b in bits]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_long_patterned_spans_have_different_hashes():
    one, other = colliding_texts()
    data = np.frombuffer((one + other).encode(), np.uint8)
    a, b = hash_spans(data, np.array([0, 1024]), np.array([1024, 2048]))
    assert a != b
    (_, *_, keys, _), = line_dedup._lines(pa.array([f"{one}\n{other}\n{one.upper()}"]))
    assert (keys[:, 0] != keys[:, 1]).all() and (keys[:, 0] == keys[:, 2]).all() and keys[0, 0] != keys[1, 0]


def test_long_pieces_get_their_own_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 5_000)
    texts = [*colliding_texts(), *("日本語" * n for n in range(300, 340))]
    tokenizer, coder = Tokenizer.from_file(BYTE_BPE), tokens.TextCoder(BYTE_BPE)
    for text in texts:
        (_, ids, _), = coder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(coder.ids) < 5_000 + 2_000


def test_an_address_of_thousands_of_parts_is_found_whole(spark):
    texts = ["write a@b" + ".c" * 50_000, "me [at] host" + " dot".replace(" ", ".") * 50_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    base, loose = personal_data.proposed_spans(rows.text)
    found = {r.id: (r.base, r.loose) for r in rows.select("id", base.alias("base"), loose.alias("loose")).collect()}
    assert [(s.kind, s.start, s.end) for s in found[0][0]] == [("email", 6, len(texts[0]))]
    assert [(s.kind, s.start, s.end) for s in found[1][1]] == [("hidden-email", 0, len(texts[1]))]


def test_without_labels_the_written_lexicons_vote(spark):
    docs = spark.createDataFrame([(1, "You stupid idiot"), (2, "Die Sonne scheint"), (3, None)], "doc_id long, text string")
    model = toxicity.ToxicityModel.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.score(docs.text).alias("score")).collect()}
    assert scores[1] > 0.5 > scores[2] and scores[3] < 0.5
