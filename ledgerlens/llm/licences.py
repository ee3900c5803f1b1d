"""Licences named in texts: notice phrases and identifier tags with licence expressions.

One automaton finds the words of all notice phrases and identifier tags in a single pass.
The expression after a tag, such as ``MIT OR (Apache-2.0 AND GPL-2.0-only WITH
Classpath-exception-2.0)``, is read by a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases whose places are counted, and the labels they stand for.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further phrases of common licence notices; they add labels only.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons": "cc",
    "isc license": "isc",
    "eclipse public license": "epl",
    "released into the public domain": "public-domain",
}
_TAG = "spdx license identifier"
_TAG_TEXT = re.compile(r"spdx-license-identifier:[ \t]*([^\n\r*<]+)")
_PARTS = re.compile(r"[()]|[a-z0-9.+-]+")
_RANK = {"or": 1, "and": 2, "with": 3}
_FAMILY = re.compile(r"[0-9]*([a-z]+)")
# Expressions with more choices are not multiplied out.
_MOST_CHOICES = 256

_NOT_WORD = {i: " " for i in range(128) if not chr(i).isalnum()} | {i: chr(i + 32) for i in range(65, 91)}


def parse_expression(text: str) -> list[str] | None:
    """The operands and operators of a licence expression in postfix order.

    ``with`` binds tighter than ``and``, and that tighter than ``or``. Reading stops before
    the first part that cannot continue the expression; None if no licence comes first or
    a bracket stays open.
    """
    output, waiting, operand_next, depth = [], [], True, 0
    for part in _PARTS.findall(text.lower()):
        if operand_next and part == "(":
            waiting.append(part)
            depth += 1
        elif operand_next and part not in _RANK and part != ")":
            output.append(part)
            operand_next = False
        elif not operand_next and part in _RANK:
            while waiting and _RANK.get(waiting[-1], 0) >= _RANK[part]:
                output.append(waiting.pop())
            waiting.append(part)
            operand_next = True
        elif not operand_next and part == ")" and depth:
            while waiting[-1] != "(":
                output.append(waiting.pop())
            waiting.pop()
            depth -= 1
        else:
            break
    if operand_next or depth:
        return None
    return output + waiting[::-1]


def evaluate(postfix: list[str]) -> list[frozenset[str]]:
    """The choices an expression offers; each is the set of licences that hold together."""
    stack: list[list[frozenset[str]]] = []
    for part in postfix:
        if part not in _RANK:
            stack.append([frozenset([part])])
            continue
        right, left = stack.pop(), stack.pop()
        if part == "or":
            stack.append(list(dict.fromkeys(left + right)))
        elif part == "and":
            stack.append(list(dict.fromkeys(a | b for a in left for b in right)))
        else:
            stack.append([frozenset(f"{licence} with {next(iter(right[0]))}" for licence in choice) for choice in left])
    return stack[0]


def named_licences(postfix: list[str]) -> list[str]:
    """The licences of an expression, without the exceptions that follow ``with``."""
    return [part for part, after in zip(postfix, [*postfix[1:], ""]) if part not in _RANK and after != "with"]


def written_choices(postfix: list[str]) -> str:
    """The expression as its choices: ``or`` between them, ``and`` inside each.

    Brackets joined by ``and`` multiply their choices. An expression with very many is
    written with its brackets instead, which says the same.
    """
    counts: list[int] = []
    for part in postfix:
        if part not in _RANK:
            counts.append(1)
            continue
        right, left = counts.pop(), counts.pop()
        counts.append({"or": left + right, "and": left * right, "with": left}[part])
        if counts[-1] > _MOST_CHOICES:
            break
    else:
        return " or ".join(dict.fromkeys(" and ".join(sorted(choice)) for choice in evaluate(postfix)))
    stack: list[tuple[str, int]] = []
    for part in postfix:
        if part not in _RANK:
            stack.append((part, 4))
            continue
        right, left = stack.pop(), stack.pop()
        sides = [text if rank >= _RANK[part] else f"({text})" for text, rank in (left, right)]
        stack.append((f" {part} ".join(sides), _RANK[part]))
    return stack[0][0]


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICE_PHRASES, _TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score, choices`` of a text."""
    words = (text or "").translate(_NOT_WORD).split(" ")
    words = [word for word in words if word]
    line = f" {' '.join(words)} "
    starts, base, labels, tagged, choices = [], set(), set(), False, {}
    for last, phrase in automaton.iter(line):
        if phrase in BASE_PHRASES:
            starts.append(last - len(phrase) - 1)
            base.add(BASE_PHRASES[phrase])
        elif phrase == _TAG:
            tagged = True
        else:
            labels.add(NOTICE_PHRASES[phrase])
    if tagged:
        for match in _TAG_TEXT.finditer(text.lower()):
            if expression := parse_expression(match[1]):
                choices[written_choices(expression)] = None
                labels |= {family[1] for part in named_licences(expression) if (family := _FAMILY.match(part))}
    labels |= base
    place = lambda start: line.count(" ", 0, start)
    first, last = (place(starts[0]), place(starts[-1])) if starts else (None, None)
    score = 1 - 0.5 ** (len(starts) + len(labels) + tagged)
    return len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score, "; ".join(choices)


def licence_scan(documents: DataFrame) -> DataFrame:
    """The licences that every document names.

    Takes ``doc_id`` and ``text``. Words are runs of letters, digits and non-ASCII
    characters, A-Z in lower case. Returns ``doc_id``, ``n_words``, ``n_base`` (places of
    the base phrases), ``first_word`` and ``last_word`` (the first and last of these places,
    counted in words from 0, else NULL), ``base_labels``, ``labels`` (with those of further
    notices and of licence expressions), ``score``, which grows with the evidence from 0
    towards 1, and ``choices``: what each distinct licence expression offers, such as
    ``mit or apache-2.0 and isc``, with ``; `` between expressions. NULL counts as empty.
    """
    columns = {
        "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
        "base_labels": "string", "labels": "string", "score": "double", "choices": "string",
    }

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = _automaton()
        for batch in batches:
            found = pd.DataFrame([scan(text, automaton) for text in batch["text"]], columns=list(columns), dtype=object)
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", *(f"{name} {kind}" for name, kind in columns.items())])
    return documents.select("doc_id", "text").mapInPandas(describe, schema)
