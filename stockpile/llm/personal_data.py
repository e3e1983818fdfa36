"""Personal data in texts: fixed patterns plus spans learned by weak supervision.

Spans that match a fixed pattern of one of four kinds (``email``, ``ip``,
``card``, ``phone``) are always reported. Looser candidates, such as
``ann (at) example (dot) org`` or a phone number without its country code, are
voted on by labelers: the shape of the span, its checksum or ranges, lists of
known endings and prefixes, and the words before it. Expectation-maximisation
finds how reliable each labeler is from how the votes agree over all documents,
and a classifier trained on its verdicts decides which candidates are added.

Null and empty texts hold nothing. Repeated rows are reported alike. Positions
are code points, the end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.llm.text import map_batches

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_DIGITS = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser forms, by kind.
_AT, _DOT = r"\s?[(\[]\s?at\s?[)\]]\s?", r"(?:\.|\s?[(\[]\s?dot\s?[)\]]\s?)"
_LOOSE = {
    0: re.compile(rf"(?<![\w.%+-])[\w.%+-]{{1,64}}{_AT}[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}})+"),
    2: re.compile(r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"),
    3: re.compile(r"(?<![\w.+-])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)\s?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])"),
}

# Gazetteers: common endings of domains, and first digits of payment cards.
ENDINGS = frozenset("com org net edu gov info io co uk de fr es it nl eu ch at be us ca au jp br in".split())
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
# Words that speak for or against a kind when they stand shortly before a span.
CUES = {
    0: re.compile(r"mail|contact|write|kontakt|correo|courriel", re.I),
    1: re.compile(r"\bip\b|host|server|address|client", re.I),
    2: re.compile(r"card|visa|master|credit|karte|carte|tarjeta", re.I),
    3: re.compile(r"phone|\btel|call|mobile|fax|telefon|llame", re.I),
}
AGAINST = re.compile(r"isbn|order|version|invoice|\bid\b|\bref|serial|part no", re.I)
CONTEXT = 40


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def _emails(text: str) -> list[tuple[int, int]]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, done))
        at = text.find("@", max(at + 1, done))
    return found


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the fixed patterns, by kind and then start."""
    found = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def loose_spans(text: str, fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates of the looser forms that don't touch a fixed span."""
    found, taken = [], sorted((a, b) for _, a, b in fixed)
    starts = [a for a, _ in taken]
    for kind, pattern in _LOOSE.items():
        if kind == 0 and "at)" not in text and "at]" not in text and "at )" not in text and "at ]" not in text:
            continue
        for m in pattern.finditer(text):
            i = int(np.searchsorted(starts, m.end()))
            if i == 0 or taken[i - 1][1] <= m.start():
                found.append((kind, *m.span()))
    return found


def votes(text: str, kind: int, start: int, end: int, is_fixed: bool) -> tuple[int, ...]:
    """What each labeler says of a span: 1 for, -1 against, 0 nothing."""
    span, before = text[start:end], text[max(0, start - CONTEXT) : start]
    digits = _digits(span)
    if kind == 0:
        ending = re.split(r"[^A-Za-z0-9]+", span.rstrip(")]"))[-1].lower()
        valid, known = (1 if "." in span or "dot" in span else -1), (1 if ending in ENDINGS else -1)
    elif kind == 1:
        valid, known = 1, (-1 if span.startswith(("0.", "127.")) else 0)
    elif kind == 2:
        valid, known = (1 if _luhn(digits) else -1), (1 if digits.startswith(ISSUERS) else -1)
    else:
        valid, known = (1 if 8 <= len(digits) <= 15 or len(digits) == 10 else -1), (-1 if digits[-10:-9] in "01" else 0)
    context = 1 if CUES[kind].search(before) else -1 if AGAINST.search(before) else 0
    around = text[start - 1 : start] + text[end : end + 1]
    return (1 if is_fixed else 0, valid, known, context, -1 if re.search(r"[\w=/]", around) else 1)


LABELERS = 5


def _pattern(kind: int, vote: tuple[int, ...]) -> int:
    """Kind and votes as one number, so that equal cases can be counted."""
    for v in vote:
        kind = 3 * kind + v + 1
    return kind


def _unpacked(pattern: int) -> tuple[int, list[int]]:
    vote = []
    for _ in range(LABELERS):
        pattern, v = divmod(pattern, 3)
        vote.append(v - 1)
    return pattern, vote[::-1]


@dataclass(frozen=True)
class SpanClassifier:
    """The kinds and votes for which a candidate counts as personal data."""

    accepted: frozenset[int]

    def added(self, text: str, fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        return [s for s in loose_spans(text, fixed) if _pattern(s[0], votes(text, *s, False)) in self.accepted]


def estimate_truth(cases: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each case of ``votes`` is true, by expectation-maximisation.

    ``cases`` holds -1, 0 or 1 per labeler. A labeler has its own chance of each
    answer for true and for false spans; both start from the majority.
    """
    truth = np.clip(0.5 + 0.2 * cases.sum(1), 0.05, 0.95)
    for _ in range(rounds):
        share = float(np.clip(np.average(truth, weights=counts), 0.01, 0.99))
        odds = np.full(len(cases), np.log(share / (1 - share)))
        for column in cases.T:
            for answer in (-1, 0, 1):
                gave = column == answer
                yes = ((truth * counts)[gave].sum() + 1) / ((truth * counts).sum() + 3)
                no = (((1 - truth) * counts)[gave].sum() + 1) / (((1 - truth) * counts).sum() + 3)
                odds[gave] += np.log(yes / no)
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def train_classifier(counted: dict[int, int], steps: int = 400) -> SpanClassifier:
    """A logistic classifier over kind and votes, trained on the estimated truth of the counted cases."""
    if not counted:
        return SpanClassifier(frozenset())
    patterns, counts = list(counted), np.array(list(counted.values()), float)
    kinds, cases = (np.array(x) for x in zip(*map(_unpacked, patterns)))
    truth = estimate_truth(cases, counts)
    x = np.hstack([np.eye(len(KINDS))[kinds], cases == 1, cases == -1]).astype(float)
    importance, weights = np.log1p(counts), np.zeros(x.shape[1])
    for _ in range(steps):
        error = truth - 1 / (1 + np.exp(-x @ weights))
        weights += 0.5 * (x.T @ (importance * error) / importance.sum() - 1e-3 * weights)
    return SpanClassifier(frozenset(p for p, score in zip(patterns, x @ weights) if score > 0))


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Count how the labelers vote on every candidate of every document, and learn from the counts."""

    def cases(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for text in filter(None, batch.column("text").to_pylist()):
            fixed = fixed_spans(text)
            found += [_pattern(s[0], votes(text, *s, True)) for s in fixed]
            found += [_pattern(s[0], votes(text, *s, False)) for s in loose_spans(text, fixed)]
        patterns, counts = np.unique(np.array(found, np.int64), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(patterns), pa.array(counts)], ["pattern", "n"])

    counted = map_batches(documents.select("text"), cases, "pattern long, n long").groupBy("pattern").agg(F.sum("n"))
    return train_classifier(dict(sorted(map(tuple, counted.collect()))))  # at most 4 * 3**5 cases


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``doc_id``, counts and digest of the fixed spans, and all ``spans`` as ``kind:start:end``."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, digests, spans = np.zeros((batch.num_rows, len(KINDS)), np.int64), [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            fixed = fixed_spans(text or "")
            for kind, _, _ in fixed:
                counts[row, kind] += 1
            digests.append(hashlib.sha256(_listed(fixed).encode()).hexdigest())
            spans.append(_listed(fixed + classifier.added(text or "", fixed)))
        columns = [batch.column("doc_id"), *map(pa.array, counts.T), pa.array(digests), pa.array(spans)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_batches(documents.select("doc_id", "text"), find, f"doc_id {id_type}, {counts}, base_sha256 string, spans string")


def redact(text: str | None, classifier: SpanClassifier) -> str | None:
    """``text`` with every span of personal data replaced by its kind in brackets; overlapping spans become one."""
    if not text:
        return text
    fixed = fixed_spans(text)
    parts, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in fixed + classifier.added(text, fixed)):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced; all other columns stay."""
    place = documents.columns.index("text")

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([redact(text, classifier) for text in batch.column(place).to_pylist()], pa.string())
        return batch.set_column(place, "text", texts)

    return map_batches(documents, clean, documents.schema)
