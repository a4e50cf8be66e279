"""Personal data in text by weak supervision: labelers vote, EM weighs them.

Candidates are spans shaped like an e-mail address, network address, card or
phone number, bare groups of digits, names of people and postal addresses. Spans
of the first four kinds that pass their kind's checks are taken as they are. On
all others three labelers vote, each from something else: the span's own form, a
gazetteer of words right before it, and what else stands around. EM estimates
how reliable each labeler is from how they agree over all documents, and a
logistic classifier of votes and kind, trained on its answers, decides. Only the
counts of the possible vote patterns, a few hundred rows, leave the tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Given names that are common where the languages of the corpus are spoken.
GIVEN_NAMES = [
    "Ahmed", "Alice", "Andrea", "Andreas", "Anna", "Anne", "Antonio", "Ayşe", "Barbara", "Carlos", "Carmen",
    "Catherine", "Charles", "Christian", "Claire", "Daniel", "David", "Elena", "Elizabeth", "Emily", "Emma", "Fatima",
    "François", "Frank", "Hans", "Helen", "Isabel", "Jack", "James", "Javier", "Jean", "Jennifer", "Johannes", "John",
    "José", "Juan", "Julia", "Karen", "Karl", "Katarzyna", "Laura", "Linda", "Lucía", "Luis", "Manuel", "Marco",
    "Maria", "María", "Marie", "Martin", "Mary", "Mehmet", "Michael", "Miguel", "Mohammed", "Nicolas", "Olga", "Oliver",
    "Patricia", "Paul", "Peter", "Philippe", "Pierre", "Piotr", "Richard", "Robert", "Sarah", "Sabine", "Sofia",
    "Sophie", "Stefan", "Susan", "Thomas", "Ursula", "Walter", "William", "Wolfgang"]
STREETS = {"after": ["Avenue", "Drive", "Lane", "Road", "Square", "Street"],
           "joined": ["allee", "gasse", "platz", "strasse", "straße", "weg"],
           "before": ["Calle", "Plaza", "Rue", "Via", "calle", "rue", "via"]}


def _any(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


# Matches are those of the plain greedy patterns. Possessive quantifiers and the
# look-behind keep very long runs of matching characters in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9.+(-])(?<!\+[0-9]{1,3}[\x20-])\(?[0-9]{2,4}\)?[\x20/-][0-9]{3,4}[\x20-][0-9]{3,4}(?![0-9.-])",
    "person": rf"(?=[A-Z])(?<!\p{{L}}){_any(GIVEN_NAMES)}(?:\x20\p{{Lu}}\p{{Ll}}++){{1,2}}",
    "address": rf"(?<![0-9])[0-9]{{1,5}}\x20(?:\p{{Lu}}\p{{Ll}}++\x20){{1,3}}{_any(STREETS['after'])}(?!\p{{L}})"
               rf"|(?<!\p{{L}})\p{{Lu}}\p{{Ll}}{{2,30}}{_any(STREETS['joined'])}\x20[0-9]{{1,4}}(?![0-9])"
               rf"|(?<!\p{{L}}){_any(STREETS['before'])}\x20\p{{Lu}}\p{{L}}++,?\x20[0-9]{{1,4}}(?![0-9])",
}
BASE_KINDS = ["email", "ip", "card", "phone"]
# What a text must hold for a kind to be looked for at all. Word lists are only tried where a cheap form fits.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]",
         "number": r"[0-9]{3,4}[\x20-][0-9]{3,4}", "person": rf"[A-Z]\p{{Ll}}++\x20\p{{Lu}}(?<={_any(GIVEN_NAMES)}\x20\p{{Lu}})",
         "address": rf"\x20(?:(?=[A-Z]){_any(STREETS['after'])}|[0-9](?<={_any(STREETS['joined'])}\x20[0-9])"
                    rf"|\p{{Lu}}(?<={_any(STREETS['before'])}\x20\p{{Lu}}))"}
# Words that announce personal data, in the languages of the corpus.
GAZETTEER = ["address", "adresse", "anschrift", "appelez", "call", "card", "cell", "contact", "contacto", "dirección",
             "e-mail", "email", "fax", "handy", "karte", "kontakt", "kreditkarte", "llame", "mail", "mobile", "móvil",
             "name", "nombre", "nom", "phone", "portable", "rufnummer", "tarjeta", "tel", "telefon", "telephone",
             "teléfono", "text", "téléphone", "whatsapp"]
# Words before figures or names that are no personal data.
PLAIN_WORDS = ["article", "chapter", "figure", "isbn", "issn", "kapitel", "licence", "license", "page", "saint",
               "section", "seite", "serial", "table", "version"]
TITLES = ["dr", "frau", "herr", "madame", "miss", "monsieur", "mr", "mrs", "ms", "prof", "señor", "señora"]
LABELERS = ["form", "gazetteer", "context"]
REACH = 40


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = lambda x: F.ltrim(x, F.lit("0"))
        return F.forall(F.split(match, r"\."), lambda x: (F.length(part(x)) <= 3) & (
            F.coalesce(F.try_to_number(F.nullif(part(x), F.lit("")), F.lit("999")), F.lit(0)) <= 255))
    if kind == "card":
        digit = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = lambda i: F.when(i % 2 == 1, digit(i)).when(digit(i) > 4, 2 * digit(i) - 9).otherwise(2 * digit(i))
        return F.length(digits).between(16, 19) & F.when(F.length(digits).between(16, 19), F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + doubled(i)) % 10 == 0)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(kind == "email")


def _matches(text: Column, kind: str) -> Column:
    """Matches of one kind with their places: the text between them gives the offsets."""
    pattern = PATTERNS[kind]
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"),
                     F.transform(F.split(text, pattern, -1), F.length).alias("gaps"))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>")

    def place(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), empty.alias("out"))
        step = lambda s, i: F.transform(F.array(s["at"] + F.get(parts.gaps, i)), lambda a: F.struct(
            (a + F.length(F.get(parts.m, i))).alias("at"),
            F.concat(s.out, F.array(F.struct(F.lit(kind).alias("kind"), a.alias("start"),
                                             (a + F.length(F.get(parts.m, i))).alias("end"),
                                             F.get(parts.m, i).alias("match")))).alias("out")))[0]
        return F.aggregate(F.sequence(F.lit(0), F.size(parts.m) - 1), start, step, lambda s: s.out)

    placed = F.transform(F.array(found), lambda parts: F.when(F.size(parts.m) == 0, empty).otherwise(place(parts)))[0]
    return F.when(text.rlike(HINTS[kind]), placed).otherwise(empty)


def _votes(text: Column, span: Column) -> dict[str, Column]:
    """Each labeler's vote on a span: 1 for personal data, -1 against, 0 for no opinion.

    No labeler sees what another one judges: the span, the word before it, the
    rest of its surroundings.
    """
    before = F.lower(F.substring(text, F.greatest(F.lit(1), span.start - REACH + 1),
                                 F.least(F.lit(REACH), span.start)))
    after = F.substring(text, span.end + 1, F.lit(REACH))
    last_word = lambda words: before.rlike(rf"(?<!\p{{L}}){_any(words)}(?!\p{{L}})[^\p{{L}}]*$")
    contact = r"@[A-Za-z0-9]|\+[0-9]{1,3}[\x20(0-9]"
    figures = r"(?:[0-9][^0-9\p{L}]+){3}[0-9]"
    return {
        "form": F.when(span.kind == "address", 1).when(span.kind == "person", 0).when(
            span.kind != "number", -1).when(span.end - span.start >= 12, 1).otherwise(0),
        "gazetteer": F.when(last_word(GAZETTEER), 1).when(last_word(PLAIN_WORDS), -1).otherwise(0),
        "context": F.when(before.rlike(contact) | after.rlike(contact) | before.rlike(rf"(?<!\p{{L}}){_any(TITLES)}\.?\x20$"),
                          1).when(before.rlike(figures) | after.rlike(figures), -1).otherwise(0),
    }


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``_spans``: all candidates of each text, with ``valid`` and their votes."""
    text = F.coalesce("text", F.lit(""))

    def checked(kind: str) -> Column:
        return F.transform(_matches(text, kind), lambda s: F.struct(
            s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"),
            F.coalesce(_valid(kind, s.match), F.lit(False)).alias("valid")))

    found = F.concat(*map(checked, PATTERNS))
    # Failed checks of the digit patterns are mostly years, counts and the like: only spans of some length stay.
    kept = F.filter("_found", lambda s: s.valid | ((s.kind != "card") & (s.end - s.start >= 9)) | (
        (s.kind == "card") & (s.end - s.start >= 16)))
    return docs.withColumn("_found", found).withColumn("_spans", F.transform(kept, lambda s: F.struct(
        s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.valid.alias("valid"),
        *[F.when(s.valid, 0).otherwise(vote).alias(name) for name, vote in _votes(text, s).items()]))).drop("_found")


@dataclass
class SpanClassifier:
    """Logistic weights of each labeler's vote, a bias per kind, and how often each labeler is right."""

    biases: dict[str, float]
    weights: dict[str, float]
    reliabilities: dict[str, float]

    def score(self, span: Column) -> Column:
        bias = F.coalesce(*[F.when(span.kind == k, F.lit(b)) for k, b in self.biases.items()])
        return 1 / (1 + F.exp(-reduce(Column.__add__, [span[k] * w for k, w in self.weights.items()], bias)))


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-x))


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], share: float = 0.3, rounds: int = 50) -> list[float]:
    """How often each labeler is right where it votes, by expectation-maximisation.

    ``patterns`` holds votes and their counts; ``share`` is the expected part of
    personal data among open candidates. A labeler starts at 0.8, which also
    counts as ten earlier votes, and never falls below 0.5: then it says nothing.
    """
    right = [0.8] * len(LABELERS)
    for _ in range(rounds):
        personal = [_sigmoid(_evidence(votes, right, share)) for votes, _ in patterns]
        for j in range(len(LABELERS)):
            cast = [(n, p if votes[j] > 0 else 1 - p) for (votes, n), p in zip(patterns, personal) if votes[j]]
            agreed = (8 + sum(n * p for n, p in cast)) / (10 + sum(n for n, _ in cast))
            right[j] = min(0.99, max(0.5, agreed))
    return right


def _evidence(votes: tuple[int, ...], right: list[float], share: float) -> float:
    """Log-odds that a span with these votes is personal data."""
    return math.log(share / (1 - share)) + sum(v * math.log(r / (1 - r)) for v, r in zip(votes, right))


def fit(docs: DataFrame, share: float = 0.3, steps: int = 400) -> SpanClassifier:
    """Estimate the labelers' reliabilities over all of ``docs`` and train the classifier.

    Each vote pattern counts by the root of its frequency, so that rare ones are
    learned too. Without open candidates, the classifier adds nothing.
    """
    votes = (with_candidates(docs.select("text")).select(F.inline("_spans")).where(~F.col("valid"))
             .groupBy("kind", *LABELERS).count().collect())  # at most 3 votes to the power of the labelers, per kind
    patterns = [(tuple(r[k] for k in LABELERS), r["count"]) for r in votes]
    right = reliabilities(patterns, share)
    biases, weights = dict.fromkeys(PATTERNS, -10.0), [0.0] * len(LABELERS)
    biases |= dict.fromkeys((r.kind for r in votes), 0.0)
    total = sum(math.sqrt(n) for _, n in patterns)
    for _ in range(steps):
        errors = [math.sqrt(n) / total * (_sigmoid(_evidence(v, right, share)) - _sigmoid(
            biases[r.kind] + sum(w * x for w, x in zip(weights, v)))) for r, (v, n) in zip(votes, patterns)]
        for r, error in zip(votes, errors):
            biases[r.kind] += 4 * error
        weights = [w + 4 * sum(e * v[j] for e, (v, _) in zip(errors, patterns)) for j, w in enumerate(weights)]
    return SpanClassifier(biases, dict(zip(LABELERS, weights)), dict(zip(LABELERS, right)))


def with_personal_data(docs: DataFrame, model: SpanClassifier, threshold: float = 0.8) -> DataFrame:
    """Add ``spans`` to ``docs``: the personal data of each whole ``text``.

    Spans are structs of kind, start and end (exclusive) in code points, by kind
    as listed in PATTERNS, then start. Spans that pass their kind's checks are
    always there; matches that fail them are ``likely_`` and their kind. These,
    bare numbers, people and addresses need a score of ``threshold``. A null text
    has no spans. Each row is judged alone, so repeated rows get equal spans. A
    column named ``spans`` is replaced; all others stay.
    """
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("_row")
    kind = lambda s: F.when(s.valid | ~s.kind.isin(BASE_KINDS), s.kind).otherwise(F.concat(F.lit("likely_"), s.kind))
    found = F.transform(F.filter("_spans", lambda s: s.valid | (model.score(s) >= threshold)), lambda s: F.struct(
        kind(s).alias("kind"), s.start.alias("start"), s.end.alias("end")))
    return with_candidates(docs.select(row, "text")).select(
        *[F.col("_row")[c].alias(c) for c in docs.columns if c.lower() != "spans"], found.alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans by that of the first."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"),
                                                                 s.kind.alias("kind"))))
    piece = "struct<text:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{piece}>").alias("out"))
    step = lambda s, x: F.struct(
        F.greatest(s["at"], x.end).alias("at"),
        F.when(x.start < s["at"], s.out).otherwise(F.concat(s.out, F.array(F.struct(F.concat(
            F.substring(text, s["at"] + 1, x.start - s["at"]), F.lit("["), F.upper(F.replace(x.kind, F.lit("likely_"), F.lit(""))), F.lit("]")
        ).alias("text"))))).alias("out"))
    finish = lambda s: F.concat(F.array_join(F.transform(s.out, lambda p: p.text), ""),
                                F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, start, step, finish))


def mask_personal_data(docs: DataFrame, model: SpanClassifier | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; other columns as they were."""
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("_row")
    found = with_personal_data(docs.select(row, "text"), model or fit(docs))
    return found.select(*[(masked(F.col("text"), F.col("spans")) if c == "text" else F.col("_row")[c]).alias(c)
                          for c in docs.columns])
