"""Personal data in texts, by fixed patterns and a semi-Markov conditional random field.

Patterns with a firm definition (addresses, card and phone numbers) come first and always
count. A semi-Markov model then judges whole candidate spans: it scores a span by features
of all its characters and its surroundings, and dynamic programming picks the boundaries
and kinds of the best set of spans that do not overlap. It learns from the corpus itself:
spans that the patterns confirm are its examples, so it also finds such data in notations
that no pattern covers.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A run that holds a digit or an @. It is only tried where a run starts, and never twice.
_TOKEN = re.compile(r"(?<![^\s\"'<>,;])[^\s\"'<>,;0-9@]*+[0-9@][^\s\"'<>,;]*+")
_SECRET = re.compile(r"[0-9a-fA-F]{32,}|[A-Z]{4}[A-Z0-9]{16}")
_MOST_TOKENS = 5


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of what the fixed patterns find, each kind from left to right."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (match := _DOMAIN.match(text, at)):
            end = match.end()
            spans.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            spans.append((*match.span(), "card"))
    for match in _PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            spans.append((*match.span(), "phone"))
    return spans


def features(text: str, start: int, end: int) -> np.ndarray:
    """Features of a whole candidate span."""
    span = text[start:end]
    digits, letters = sum("0" <= c <= "9" for c in span), sum(c.isalpha() for c in span)
    size, parts = len(span), re.split(r"[^0-9A-Za-z]+", span)
    before = text[max(0, start - 3) : start]
    return np.array(
        [
            1.0, "@" in span, "@" in span and "." in span.rpartition("@")[2], span.startswith("+"),
            10 <= digits <= 15, 14 <= digits <= 19, digits >= 14 and _luhn(_digits(span)[-19:]),
            span.count(".") == 3 and letters == 0, all(len(p) <= 3 for p in parts), len(parts) == 4, len(parts) > 1,
            letters == 0, digits == size, letters > 0 and digits > 0 and len(parts) == 1, size >= 20, size >= 32,
            " " in span, "(" in span, "=" in before or ":" in before, span[-1].isalnum(), span[0].isalnum(),
        ],
        float,
    )


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of up to five neighbouring tokens with a digit or an @, without outer punctuation."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    found = []
    for i, (start, _) in enumerate(tokens):
        for j in range(i, min(i + _MOST_TOKENS, len(tokens))):
            if j > i and text[tokens[j - 1][1] : tokens[j][0]] != " ":
                break
            left, right = start, tokens[j][1]
            while left < right and not (text[left].isalnum() or text[left] == "+"):
                left += 1
            while right > left and not text[right - 1].isalnum():
                right -= 1
            if left < right:
                found.append((left, right))
    return sorted(set(found), key=lambda span: (span[1], span[0]))


def best_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, str]]:
    """The set of spans without overlap that scores highest; outside a span the score is 0."""
    spans = candidates(text)
    ends = [end for _, end in spans]
    best, choice = [0.0], []
    for i, (start, end) in enumerate(spans):
        before = int(np.searchsorted(ends[:i], start, side="right"))
        scores = weights @ features(text, start, end)
        kind = int(np.argmax(scores))
        take = best[before] + scores[kind]
        choice.append((before, kind) if take > best[-1] else None)
        best.append(max(best[-1], take))
    chosen, i = [], len(spans)
    while i:
        if choice[i - 1]:
            before, kind = choice[i - 1]
            chosen.append((*spans[i - 1], KINDS[kind]))
            i = before
        else:
            i -= 1
    return chosen[::-1]


def fit_weights(texts: list[str], steps: int = 60) -> np.ndarray:
    """Maximum likelihood weights of the semi-Markov model, one row for each kind.

    The examples are what the patterns find, and long keys. The gradient is the difference
    between the features of the examples and those expected under the model, which a
    forward and a backward pass over the candidates of each text add up exactly.
    """
    data = []
    for text in texts:
        spans = candidates(text)
        if not spans:
            continue
        known = {(start, end): kind for start, end, kind in pattern_spans(text)}
        for match in _SECRET.finditer(text):
            known.setdefault(match.span(), "secret")
        x = np.array([features(text, *span) for span in spans])
        gold = np.zeros((len(KINDS), len(spans)))
        for i, span in enumerate(spans):
            if span in known:
                gold[KINDS.index(known[span]), i] = 1
        ends = np.array([end for _, end in spans])
        before = np.searchsorted(ends, [start for start, _ in spans], side="right")
        data.append((x, gold, np.minimum(before, np.arange(len(spans)))))
    if not data:
        return np.zeros((len(KINDS), len(features("0", 0, 1))))
    weights = np.zeros((len(KINDS), data[0][0].shape[1]))
    squares = np.full(weights.shape, 1e-6)
    for _ in range(steps):
        slope = -0.01 * weights
        for x, gold, before in data:
            scores = weights @ x.T
            total = np.logaddexp.reduce(scores, axis=0)
            size = len(before)
            forward = [0.0]
            for i in range(size):
                forward.append(np.logaddexp(forward[-1], forward[before[i]] + total[i]))
            backward = [-math.inf] * size + [0.0]
            for i in range(size - 1, -1, -1):
                backward[i] = np.logaddexp(backward[i], backward[i + 1])
                backward[before[i]] = np.logaddexp(backward[before[i]], backward[i + 1] + total[i])
            ahead = np.array(forward)[before] + np.array(backward[1:]) - forward[-1]
            slope = slope + (gold - np.exp(np.minimum(scores + ahead, 0))) @ x
        squares += slope**2
        weights = weights + 0.5 * slope / np.sqrt(squares)
    return weights


def find_spans(text: str | None, weights: np.ndarray) -> tuple[list, list]:
    """The pattern spans of a text, and all spans: the model adds those that overlap none."""
    if not text:
        return [], []
    order = lambda span: (span[0], KINDS.index(span[2]), span[1])
    base = sorted(pattern_spans(text), key=order)
    taken = sorted((start, end) for start, end, _ in base)
    added, i = [], 0
    for start, end, kind in best_spans(text, weights):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i == len(taken) or taken[i][0] >= end:
            added.append((start, end, kind))
    return base, sorted(base + added, key=order)


def personal_data(documents: DataFrame, most_training_texts: int = 500, training_window: int = 4_000) -> DataFrame:
    """The personal data in every document.

    Takes ``doc_id`` and ``text``. Returns ``doc_id``, the number of spans that the patterns
    find of each kind (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), the SHA-256 of their
    list, and ``spans``: all spans as ``kind:start:end``, in code points, joined by commas.
    NULL counts as empty. The model is fitted on up to ``most_training_texts`` documents
    that hold a digit or an @, picked by hash; of longer texts it reads ``training_window``
    characters, from a place that is also picked by hash.
    """
    sample = documents.where("text RLIKE '[0-9@]'").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_training_texts)
    places = F.greatest(F.char_length("text") - training_window + 1, F.lit(1))
    window = F.substring("text", F.pmod(F.hash("text"), places) + 1, F.lit(training_window))
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left_semi").select(window.alias("text"))
    weights = fit_weights(sorted(row["text"] for row in rows.collect() if row["text"]))
    listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_spans(text, weights) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"]}
                | {f"n_{kind}": [sum(span[2] == kind for span in base) for base, _ in found] for kind in KINDS[:4]}
                | {
                    "base_sha256": [hashlib.sha256(listed(base).encode()).hexdigest() for base, _ in found],
                    "spans": [listed(spans) for _, spans in found],
                }
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS[:4])
    return documents.select("doc_id", "text").mapInPandas(describe, f"doc_id {kind}, {counts}, base_sha256 string, spans string")
