"""Personal data in texts: strict patterns, and more spans by weak supervision.

Emails, IP addresses, card and phone numbers that pass strict checks are
always reported. Looser candidates, secrets and other long numbers, are voted
on by four labelers: the span's own form, a gazetteer of known beginnings, the
words before it, and a check: long numbers have a wrong check digit, or a
secret's characters don't look random. Nobody marks any data:
expectation-maximisation estimates how far each labeler can be trusted from how
they agree over the whole corpus, and a logistic span classifier is trained on
the resulting probabilities. How often the check errs is known beforehand, which
also tells the models which of two groups of spans is the true one.
Candidates with equal votes and features are alike to both models, so each is
fitted on a small table of counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.tables import stored, text_slices

#: In the order that spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "secret", "number")
STRICT = KINDS[:4]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+")
_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
_NOT_DIGIT = re.compile(r"[^0-9]")

#: Beginnings of issued credentials, and of card numbers by issuer.
SECRET_STARTS = ("AKIA", "ASIA", "AIza", "eyJ", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "sk_live_", "pk_live_", "xoxb-", "xoxp-")
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
#: Words before a span that speak for and against it.
SECRET_WORDS = re.compile(r"\b(?:token|secret|api|key|password|passwd|pwd|auth|bearer|credential)", re.IGNORECASE)
NUMBER_WORDS = re.compile(r"\b(?:card|visa|account|konto|cuenta|compte|iban|phone|tel|mobile|fax|call|passport|ssn|id)\b", re.IGNORECASE)
OTHER_WORDS = re.compile(r"\b(?:isbn|issn|doi|version|figure|page|total|price|sha256|commit|checksum|http|https|www)\b", re.IGNORECASE)
CONTEXT_CHARS = 30

_LABELERS, _FEATURES = 4, 5
#: What a check tells, as logarithms of odds: one true span in 50 fails it, and one false span in seven passes.
FAILED_CHECK, PASSED_CHECK = -4.0, 2.0
#: No vote is held rarer than this for true or false spans, so that no single labeler decides alone.
RAREST_VOTE = 0.03
_SPAN = "array<struct<start int, kind int, end int, pattern int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their @; a local part starts at its run's start or where the last address ended."""
    at, done = text.find("@"), 0
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            start = at
            while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
                start -= 1
            if start < at:
                done = domain.end()
                yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit checks the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the spans that pass all checks, in order."""
    found = [(s, 0, e) for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _looks_random(span: str) -> bool:
    """Whether letters and digits take turns as often as in issued keys, unlike in names, paths and dates."""
    digits = [c.isdigit() for c in span]
    return 8 * sum(a != b for a, b in zip(digits, digits[1:])) >= len(span)


def _pattern(kind: int, votes: list[int], features: list[bool]) -> int:
    """Kind, votes (-1, 0, 1) and features as one number."""
    code = kind
    for vote in votes:
        code = code * 3 + vote + 1
    for feature in features:
        code = code * 2 + feature
    return code


def _unpacked(code: int) -> tuple[int, list[int], list[int]]:
    features, votes = [], []
    for _ in range(_FEATURES):
        code, bit = divmod(code, 2)
        features.insert(0, bit)
    for _ in range(_LABELERS):
        code, vote = divmod(code, 3)
        votes.insert(0, vote - 1)
    return code, votes, features


def candidate_spans(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, pattern) of looser spans that touch no strict one and no earlier candidate."""
    taken, out = bytearray(len(text)), []
    for start, _, end in strict:
        taken[start:end] = b"\1" * (end - start)
    for kind, pattern in ((4, _SECRET), (5, _NUMBER)):
        for m in pattern.finditer(text):
            start, end, span = m.start(), m.end(), m[0]
            digits = len(_NOT_DIGIT.sub("", span))
            if (kind == 4 and not 0 < digits < len(span)) or taken.find(1, start, end) >= 0:
                continue
            before = text[max(0, start - CONTEXT_CHARS) : start]
            against = -1 if OTHER_WORDS.search(before) else 0
            if kind == 4:
                mixed = digits >= 4 and len(set(span)) >= 10
                votes = [1 if mixed else -1, 1 if span.startswith(SECRET_STARTS) else 0, 1 if SECRET_WORDS.search(before) else against, 1 if _looks_random(span) else -1]
                marks = [len(span) >= 32, span.isalnum(), span.islower() or span.isupper(), before[-1:] in "\"'=:", digits * 4 >= len(span)]
            else:
                # A card number with a right check digit is a strict span, so those left here have none; phones written with 00 need none.
                votes = [1 if 9 <= digits <= 15 else -1, 1 if span.startswith(CARD_STARTS) and digits >= 13 else 0, 1 if NUMBER_WORDS.search(before) else against]
                votes.append(-1 if digits >= 12 and not span.startswith("00") else 0)
                marks = [digits >= 12, span.isdigit(), digits == 16, before[-1:] in "+(", len(set(span)) >= 5]
            taken[start:end] = b"\1" * (end - start)
            out.append((start, kind, end, _pattern(kind, votes, marks)))
    return out


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("start", "kind", "end", "pattern")
    for batch in text_slices(batches):
        strict, loose = [], []
        for text in batch.column("text").to_pylist():
            own = strict_spans(text or "")
            strict.append([dict(zip(names, (*s, -1))) for s in own])
            loose.append([dict(zip(names, s)) for s in candidate_spans(text or "", own)])
        kind = pa.list_(pa.struct([(n, pa.int32()) for n in names]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(strict, kind), pa.array(loose, kind)], ["doc_id", "strict", "loose"])


def labeler_posteriors(votes: np.ndarray, counts: np.ndarray, known: np.ndarray | float = 0.0, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    Each labeler has its own chance of each vote (-1, 0, 1) for true and for
    false spans. The start trusts all of them a little: the sum of the votes.
    ``known`` adds evidence that isn't estimated, as logarithms of odds.
    """
    truth = 1.0 / (1.0 + np.exp(-votes.sum(axis=1) - known))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - truth), counts * truth])
        prior = (weight.sum(axis=1) + 1.0) / (counts.sum() + 2.0)
        chance = np.log(prior)[:, None] + np.zeros(len(votes))
        for labeler in votes.T:
            table = np.stack([[w[labeler == v].sum() for v in (-1, 0, 1)] for w in weight]) + [[2.0, 1.0, 1.0], [1.0, 1.0, 2.0]]
            chance += np.log(table / table.sum(axis=1, keepdims=True) * (1 - 3 * RAREST_VOTE) + RAREST_VOTE)[:, labeler + 1]
        truth = 1.0 / (1.0 + np.exp(chance[0] - chance[1] - known))
    return truth


def train_span_classifier(features: np.ndarray, truth: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Probabilities of a logistic model that is fitted to the labelers' probabilities."""
    x = np.column_stack([np.ones(len(features)), features]).astype(float)
    share, weights = counts / counts.sum(), np.zeros(x.shape[1])
    step = 4.0 / (x**2).sum(axis=1).max()  # longer steps may never settle
    for _ in range(rounds):
        guess = 1.0 / (1.0 + np.exp(-x @ weights))
        weights -= step * (x.T @ (share * (guess - truth)) + 1e-4 * weights)
    return 1.0 / (1.0 + np.exp(-x @ weights))


def accepted_patterns(counts: dict[int, int]) -> list[int]:
    """The candidate patterns that the span classifier takes for personal data; each has a vote for it."""
    accepted = []
    for kind in range(len(STRICT), len(KINDS)):
        codes = sorted(c for c in counts if _unpacked(c)[0] == kind)
        if codes:
            votes, features = (np.array([_unpacked(c)[k] for c in codes]) for k in (1, 2))
            n = np.array([counts[c] for c in codes], float)
            check = votes[:, -1]
            truth = labeler_posteriors(votes[:, :-1], n, np.where(check < 0, FAILED_CHECK, PASSED_CHECK * check))
            guess = train_span_classifier(np.column_stack([votes, features]), truth, n)
            accepted += [c for c, p, v in zip(codes, guess, votes) if p >= 0.5 and v.max() > 0]
    return accepted


def _how_many(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and null
    texts count as empty. Returns one row per input row: ``n_email``,
    ``n_ip``, ``n_card`` and ``n_phone`` count the strict spans;
    ``base_sha256`` is the hash of these, written ``kind:start:end`` and
    joined by commas; ``spans`` lists all spans likewise, those found by weak
    supervision (``secret``, ``number``) included. Places are code points, the
    end exclusive.
    """
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(chosen.mapInArrow(_found, f"doc_id long, strict {_SPAN}, loose {_SPAN}"), "personal-data-spans")
    patterns = found.select(F.explode("loose.pattern").alias("pattern")).groupBy("pattern").count()
    accepted = accepted_patterns({r["pattern"]: r["count"] for r in patterns.collect()})
    added = F.filter("loose", lambda s: s["pattern"].isin(accepted)) if accepted else F.slice("loose", 1, 0)
    counts = [_how_many("strict", kind).alias(f"n_{name}") for kind, name in enumerate(STRICT)]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("strict")), 256).alias("base_sha256"), _written(F.array_sort(F.concat("strict", added))).alias("spans"))
