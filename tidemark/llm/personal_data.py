"""Personal data in texts, found by patterns, gazetteers and context and weighed by their agreement.

Everything runs as Spark SQL expressions.  Patterns propose spans.  Four kinds
(e-mail and IP addresses, payment cards, international phone numbers) have
exact rules and always stay.  For the looser kinds three labelers vote on each
span: its form, a gazetteer, and the words before it.  Expectation-maximisation
over the counts of vote patterns, of which there are at most eight a kind,
estimates how reliable each labeler is; the posterior labels train a logistic
span classifier, which decides on the looser spans.
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.store import corpus_table, stored


class Kind(NamedTuple):
    """``pattern`` proposes spans in texts that hold one of ``marks``, if any are given; ``form``, ``gazetteer`` and ``cue`` are
    patterns by which a span, or the text before it, gets a vote."""

    name: str
    pattern: str
    marks: tuple[str, ...]
    form: str
    gazetteer: str
    cue: str


# Groups repeat without a way back (++), which would cost the regular expressions a stack frame for each repetition.
# A match begins where a run of its characters begins, or where the last match ended; so each run is read once.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++", ("@",),
         r"\.[A-Za-z]{2,}$", r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu)$", r"(?i)mail|contact|kontakt|correo|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", (".",),
         r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$", r"^(?!0\.|127\.|255\.)", r"(?i)\bip\b|address|server|host|from"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", (),
         r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$", r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)", r"(?i)card|karte|carte|tarjeta|visa|master|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", ("+",),
         r"^\+[0-9]{1,3}[ (.-]", r"^\+(?:1|7|20|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])", r"(?i)phone|call|tel|fon|mobil|fax"),
)
LOOSE_KINDS = (
    Kind("secret", r"(?i)\b(?:password|passwd|token|secret|api[_-]?key|access[_-]?key) ?[=:] ?[\"']?[A-Za-z0-9_+/-]{8,}|\bAKIA[0-9A-Z]{16}\b",
         ("=", ":", "AKIA"), r"(?=.*[0-9])(?=.*[A-Za-z]).{16,}$", r"(?i)akia|[0-9a-f]{16,}$", r"(?i)key|login|credential|config|user"),
    Kind("local-phone", r"(?<![0-9+(.-])(?<!\+[0-9]{1,3} ?)\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", (),
         r"^(?:\([0-9]{3}\) |[0-9]{3}([.-])[0-9]{3}\1)", r"^\(?[2-9][0-9]{2}", r"(?i)phone|call|tel|fon|mobil|fax"),
    Kind("hidden-email", r"(?i)(?<![a-z0-9._-])[a-z0-9._-]+ ?[\[(]at[\])] ?[a-z0-9-]+(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]+)++", ("at)", "at]", "AT)", "AT]"),
         r"(?i)[a-z]{2,}$", r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu)$", r"(?i)mail|contact|kontakt|correo|write"),
)
LABELERS = ("form", "gazetteer", "context")
CONTEXT_CHARACTERS = 40
_SPANS = "array<struct<start: int, end: int, hit: string>>"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.call_function("luhn_check", _digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(9, 15)
    return F.lit(True)


def _found(text: Column, kind: Kind) -> Column:
    """The kind's matches with their places in characters: the gaps between matches tell where each begins."""
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), hits.alias("hit"))
    none = F.array().cast(_SPANS)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        here = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.when(pair["hit"].isNull(), state["spans"]).otherwise(
            F.concat(state["spans"], F.array(here))).cast(_SPANS).alias("spans"))

    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    spans = F.filter(spans, lambda s: _valid(kind.name, s["hit"]))
    if not kind.marks:
        return spans
    marked = F.lit(False)
    for mark in kind.marks:
        marked = marked | F.contains(text, F.lit(mark))
    return F.when(marked, spans).otherwise(none)


def _voted(text: Column, spans: Column, kind: Kind) -> Column:
    def vote(s: Column) -> Column:
        size = F.least(s["start"], F.lit(CONTEXT_CHARACTERS))
        before = F.substring(text, s["start"] - size + 1, size)
        votes = s["hit"].rlike(kind.form), s["hit"].rlike(kind.gazetteer), before.rlike(kind.cue)
        return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        *[v.cast("int").alias(name) for name, v in zip(LABELERS, votes)])

    return F.transform(spans, vote)


def proposed_spans(text: Column) -> tuple[Column, Column]:
    """(spans with exact rules, loose spans), each an array of kind, start, end and the labelers' votes.

    Places count characters from 0, the end is exclusive; spans follow the order of the kinds, then their start.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return tuple(F.flatten(F.array(*[_voted(text, _found(text, kind), kind) for kind in kinds]))
                 for kinds in (BASE_KINDS, LOOSE_KINDS))


def _reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Posterior that a span with these votes is personal data, by expectation-maximisation for one kind.

    Each rate starts from, and is drawn towards, a labeler that is right four times in five.
    """
    prior, true, false = 0.5, [0.8] * len(LABELERS), [0.2] * len(LABELERS)
    posterior = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = prior, 1 - prior
            for v, t, f in zip(votes, true, false):
                yes, no = yes * (t if v else 1 - t), no * (f if v else 1 - f)
            posterior[votes] = yes / (yes + no)
        yes = sum(n * posterior[v] for v, n in counts.items())
        no = sum(counts.values()) - yes
        prior = (yes + 5) / (yes + no + 10)
        for k in range(len(LABELERS)):
            true[k] = (sum(n * posterior[v] for v, n in counts.items() if v[k]) + 8) / (yes + 10)
            false[k] = (sum(n * (1 - posterior[v]) for v, n in counts.items() if v[k]) + 2) / (no + 10)
    return posterior


def fit_span_classifier(counts: dict[str, dict[tuple[int, ...], int]]) -> dict[str, list[float]]:
    """Per kind a bias and a weight for each labeler, fitted to the posterior labels of its vote patterns."""
    weights = {}
    for kind, patterns in counts.items():
        labels, total = _reliabilities(patterns), sum(patterns.values())
        w = [0.0] * (len(LABELERS) + 1)
        for _ in range(500):
            slope = [0.001 * x for x in w]
            for votes, n in patterns.items():
                x = (1, *votes)
                error = 1 / (1 + math.exp(-sum(a * b for a, b in zip(w, x)))) - labels[votes]
                slope = [s + error * n / total * b for s, b in zip(slope, x)]
            w = [a - s for a, s in zip(w, slope)]
        weights[kind] = w
    return weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, added): the spans with exact rules and those that the classifier adds, for every row.

    A null text is an empty one.  Rows that repeat an id are answered each.
    """
    base, loose = proposed_spans(F.col(text_col))
    spans = stored(docs.select(F.col(id_col).alias("id"), base.alias("base"), loose.alias("loose")), "personal-data")
    patterns = spans.select(F.explode("loose").alias("s")).groupBy("s.kind", *[f"s.{name}" for name in LABELERS]).count()
    counts = defaultdict(dict)
    for kind, *votes, n in patterns.collect():
        counts[kind][tuple(votes)] = n
    weights = fit_span_classifier(counts)

    def personal(s: Column) -> Column:
        decided = F.lit(False)
        for kind, (bias, *each) in weights.items():
            margin = F.lit(bias)
            for name, w in zip(LABELERS, each):
                margin = margin + w * s[name]
            decided = F.when(s["kind"] == kind, margin >= 0).otherwise(decided)
        return decided

    return spans.select("id", "base", F.filter("loose", personal).alias("added"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document of ``documents``: counts by kind and all spans as text."""
    found = find_personal_data(corpus_table(spark, tables_dir, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *[number(kind.name) for kind in BASE_KINDS],
                        F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        written(F.concat("base", "added")).alias("spans"))
