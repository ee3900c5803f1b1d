"""Repeated lines on small rows that each test builds; all texts are made up."""

from __future__ import annotations

import random

import pytest

from ledgerlens.llm import lines
from ledgerlens.llm.decontamination import edit_distance

SCHEMA = "doc_id long, text string, dropped string, set_id string"


def documents(spark, texts, ids=None):
    """Rows with the given texts; the last two columns clash with names the operator uses."""
    return spark.createDataFrame([(ids[i] if ids else i, text, "d", "s") for i, text in enumerate(texts)], SCHEMA)


def word(rng):
    return "".join(rng.choices("abcdefghij", k=rng.randint(3, 8)))


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 10, 16, 17, 18, 20, 40, 41, 42, 60, 200])
def test_lines_with_one_change_always_meet(size):
    rng = random.Random(size)
    for _ in range(100):
        line = [word(rng).encode() for _ in range(size)]
        at = rng.randrange(size)
        letter = rng.randrange(len(line[at]))
        respelt = [*line[:at], line[at][:letter] + b"z" + line[at][letter + 1 :], *line[at + 1 :]]
        for other in [respelt, *([[*line[:at], b"added", *line[at:]]] if size >= 4 else [])]:
            keys, owner = lines.piece_keys([line, other])
            assert set(keys[owner == 0]) & set(keys[owner == 1])


def test_groups_match_all_pairs(spark):
    """Lines that share a piece, crowds of unlike ones included, group as all pairs say."""
    rng = random.Random(3)
    texts = []
    for size in (1, 2, 4, 6, 10, 18, 30, 60):
        base = [word(rng) for _ in range(size)]
        texts.append(" ".join(base))
        for _ in range(12):
            copy = list(base)
            copy[rng.randrange(size)] = word(rng) * rng.choice([1, 1, 4])
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    keys, owner = lines.piece_keys([text.encode().split() for text in texts])
    pieces = [set(keys[owner == i]) for i in range(len(texts))]
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if a == b or pieces[i] & pieces[j] and 100 * edit_distance(a, b) <= 20 * max(len(a), len(b)):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {row.doc_id: row.n_dropped for row in lines.without_repeated_lines(documents(spark, texts)).collect()}
    assert got == {i: int(g != i) for i, g in enumerate(group)}
    assert 8 < len(set(group)) < len(texts) - 20


def test_similarity_is_that_of_whole_lines():
    rng = random.Random(4)
    for _ in range(2_000):
        a, b = ("".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(2))
        assert lines.similar(a, b, 80) == (100 * edit_distance(a, b) <= 20 * max(len(a), len(b)))


def test_odd_rows(spark):
    line = "one line that several rows have in common"
    texts = [line, line, None, "", f"x\n{line}s\n\n{line}", "漢字" * 3_000, "漢字" * 2_999 + "漢", f"{line}\nlast"]
    got = lines.without_repeated_lines(documents(spark, texts, [5, 5, 6, 7, 8, 9, 10, None])).collect()
    rows = {row.doc_id: row for row in got}
    assert len(got) == 8 and [row.text for row in got if row.doc_id == 5] == ["", ""]
    assert rows[None].text == f"{line}\nlast" and rows[8].text == "x\n" and rows[8].n_dropped == 2
    assert (rows[6].text, rows[7].text, rows[6].n_lines) == (None, "", 0)
    assert rows[9].n_dropped == 0 and rows[10].n_dropped == 1


def test_many_lines_in_one_text(spark):
    rng = random.Random(5)
    text = "\n".join(" ".join(word(rng) for _ in range(6)) for _ in range(10_000))
    got = {row.doc_id: row for row in lines.without_repeated_lines(documents(spark, [text, text + "\nnew"])).collect()}
    assert got[0].text == text and got[1].text == "new"
