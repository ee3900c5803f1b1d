"""Corpus operators on small rows that each test builds, odd ones included.

All texts are made up for the tests; so are the addresses, numbers and insults in them.
"""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, jaccard, language, licences, lines, mixing, personal_data, quality, sharding, toxicity
from ledgerlens.llm.pivots import pairs_by_changes
from ledgerlens.llm.text import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, words string, component string"
ODD = [None, "", "  \n\t", "word", "a b\n\na b", "é ß 漢字", "x" * 20_000]


def documents(spark, texts, langs=None, sources=None):
    """Rows with the given texts; the last two columns clash with names operators use."""
    rows = [
        (i, text, langs[i] if langs else None, sources[i] if sources else None, "w", "c") for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


@pytest.mark.parametrize("crowd", [1, 32])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(jaccard, "_CROWD", crowd)
    rng = random.Random(1)
    texts = list(ODD)
    for size in (6, 12, 30, 60, 150, 400):
        base = prose(rng, size).split()
        for edits in (0, 0, 1, 1, 2, 3, size // 40, size // 25):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = "changed" + str(rng.random())
            texts.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
    sets = []
    for text in texts:
        found = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = by_id(jaccard.near_duplicates(documents(spark, texts)))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]
    assert len(set(group)) < len(texts) - 12


def test_unrelated_texts_do_not_meet_on_what_they_lack(spark, monkeypatch):
    rng = random.Random(8)
    crowds = []

    def record(crowd, *others):
        crowds.append(crowd.count())
        return pairs_by_changes(crowd, *others)

    monkeypatch.setattr(jaccard, "pairs_by_changes", record)
    monkeypatch.setattr(jaccard, "_CROWD", 1)
    texts = []
    for _ in range(8):
        base = prose(rng, 380).split()
        for k in range(12):
            texts.append(" ".join([*base[: 30 * k], "changed" + str(rng.random()), *base[30 * k + 1 :]]))
    got = by_id(jaccard.near_duplicates(documents(spark, texts)))
    assert [got[i].component_id for i in range(len(texts))] == [i - i % 12 for i in range(len(texts))]
    assert crowds == [0]


def test_only_texts_with_possible_partners_are_signed(spark, monkeypatch):
    signed = []
    sign = jaccard.shared_signatures

    def record(sets, *args):
        signed.append(sets.count())
        return sign(sets, *args)

    monkeypatch.setattr(jaccard, "shared_signatures", record)
    passage = " ".join(f"common{k}" for k in range(15))
    texts = [" ".join(f"w{i}x{k}" for k in range(100)) + " " + passage for i in range(30)]
    texts.append(texts[0].replace("w0x50 ", "other "))
    got = by_id(jaccard.near_duplicates(documents(spark, texts)))
    assert {i: row.component_id for i, row in got.items()} == {i: i % 30 for i in range(31)}
    assert signed == [2]


def test_similar_sets_share_enough_of_their_beginnings():
    rng = np.random.default_rng(5)
    for percent in (50, 80, 95):
        for _ in range(400):
            common = int(rng.integers(1, 300))
            others = int(rng.integers(0, common * (100 - percent) // percent + 1))
            values = np.unique(rng.integers(0, 2**63, common + others, dtype=np.uint64))
            rng.shuffle(values)
            cut = common + int(rng.integers(0, others + 1))
            a, b = np.sort(values[:cut]), np.sort(np.concatenate([values[:common], values[cut:]]))
            shared = len(np.intersect1d(jaccard.beginning(a, percent), jaccard.beginning(b, percent)))
            assert shared >= max(jaccard.shared_at_least(len(a), percent), jaccard.shared_at_least(len(b), percent))


def test_word_hashes_tell_words_apart():
    lengths = [1, 7, 8, 9, 16, 17, 31, 32, 33, 64, 65]
    found = [b"a" * n for n in lengths] + [b"a" * (n - 1) + b"b" for n in lengths] + [b"\x00", b"\x00\x00", "é".encode()]
    apart = word_hashes(b"\t ".join(found) + b"\n").tolist()
    assert len(set(apart)) == len(found)
    assert word_hashes(b"  " + b" ".join(reversed(found)).upper()).tolist() == apart[::-1]
    assert not len(word_hashes(b"")) and not len(word_hashes(b" \n"))


def test_crowd_pairs_match_all_pairs(spark):
    rng = random.Random(6)
    pivot = set(range(60))
    sets = [pivot]
    for i in range(70):
        kin = sets[rng.randrange(len(sets))] if i % 3 else pivot
        lost = rng.sample(sorted(kin), rng.randrange(min(14, len(kin))))
        sets.append((kin - set(lost)) | {rng.randrange(60, 90) if i % 2 else 1000 * i + k for k in range(rng.randrange(9))})
    contents = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "set_id long, hashes array<long>")
    crowds = contents.selectExpr("0L AS pivot", "set_id", "set_id AS component")
    similar = {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if 100 * len(a & b) >= 80 * len(a | b)}
    links, pairs = pairs_by_changes(crowds, contents, 80)
    linked = {row.a for row in links.collect()}
    assert linked == {j for i, j in similar if i == 0}
    rest = {(i, j) for i, j in similar if i and not {i, j} <= linked}
    found = {tuple(row) for row in pairs.collect()}
    assert rest and rest <= found
    assert len(found) < len(sets) * (len(sets) - 1) // 4


def test_surface_counts_match_a_plain_count(spark):
    rng = random.Random(2)
    texts = [*ODD, "a b c d e f a b c d e g", "x y " * 20, prose(rng, 80) + " # $ | " + prose(rng, 5), "one two\none two\n\nthree"]
    got = by_id(quality.quality_rules(documents(spark, texts), documents(spark, texts[7:]).select("doc_id")))
    for i, text in enumerate(texts):
        text = text or ""
        found = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        full = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))
        assert not (row.base_failed and row.kept)


def test_edit_distance_matches_the_table():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
        assert decontamination.edit_distance(a, b) == row[-1]


def test_altered_benchmark_items_are_found(spark):
    rng = random.Random(4)
    item = prose(rng, 30)
    altered = item[:20] + "X" + item[21:60] + item[62:]
    texts = [*ODD, f"start {item} end", f"start {altered} end", item[: len(item) // 2], prose(rng, 200)]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "  ")], "item_id long, text string")
    found = by_id(decontamination.benchmark_passages(documents(spark, texts), benchmark, block_bytes=50))
    assert {i: row.distance for i, row in found.items()} == {7: 0, 8: 3}
    kept = decontamination.without_benchmark(documents(spark, texts), benchmark)
    assert kept.columns == documents(spark, []).columns and kept.count() == len(texts) - 2


def test_shards_are_even_and_slots_gapless(spark, tmp_path):
    rng = random.Random(5)
    docs = documents(spark, [*ODD, *(prose(rng, rng.randint(1, 60)) for _ in range(400))])
    rows = sharding.assign_shards(docs, 5, str(tmp_path / "map")).collect()
    totals = Counter()
    for row in rows:
        totals[row.shard] += row["size"]
    assert max(totals.values()) - min(totals.values()) <= 20_016
    for shard in totals:
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(sum(row.shard == shard for row in rows)))


def test_growing_the_shards_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(1000)}
    before = sharding.rebalance(sizes, 10)
    after = sharding.rebalance(sizes, 11, before)
    moved = [slot for slot in sizes if before[slot] != after[slot]]
    assert len(moved) <= 1000 / 11 * 1.1 and sum(after[slot] != 10 for slot in moved) <= 5


def test_mix_meets_the_targets(spark):
    rng = random.Random(6)
    texts = [*ODD, *(prose(rng, rng.randint(1, 40)) for _ in range(300))]
    sources = [("b", "a", None)[i % 3] for i in range(len(texts))]
    rows = mixing.mix_sources(documents(spark, texts, sources=sources)).collect()
    assert len(rows) == len(texts)
    for source in ("a", "b", None):
        own = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) <= 2
        assert all(row.taken <= 2 * row["size"] for row in own)


def test_budget_is_met_exactly_where_lengths_allow():
    assert sum(n * k for n, k in mixing.fit_budget({7: 3, 5: 2, 3: 4}, 22).items()) == 22
    assert mixing.fit_budget({10: 1}, 9) == {}


def test_toxic_words_are_learnt(spark):
    rng = random.Random(7)
    texts = [prose(rng, 30) + (" villain scoundrel" if i % 5 == 0 else "") for i in range(200)] + ODD
    labels = spark.createDataFrame([(i, 0, int(i % 5 == 0)) for i in range(150)], "doc_id long, poor int, toxic int")
    got = by_id(toxicity.toxicity(documents(spark, texts), labels, ["poor", "toxic"]))
    assert [got[i].rejected for i in range(len(texts))] == [i < 200 and i % 5 == 0 for i in range(len(texts))]


def test_every_telling_word_counts(spark):
    rng = random.Random(10)
    insults = [f"insult{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(80)]
    toxic = lambda i: f" {insults[i // 2 % 80]}" if i % 2 else ""
    texts = [prose(rng, 20) + toxic(i) for i in range(3000)]
    labels = spark.createDataFrame([(i, 0, i % 2) for i in range(3000)], "doc_id long, poor int, toxic int")
    got = by_id(toxicity.toxicity(documents(spark, texts), labels, ["poor", "toxic"], threshold=0.5))
    assert [got[i].rejected for i in range(3000)] == [i % 2 == 1 for i in range(3000)]


def test_held_out_languages_are_recognised(spark):
    rng = random.Random(8)
    write = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    texts = [write(("abcde", "defgh")[i % 2]) for i in range(120)] + ODD
    langs = [("p", "q")[i % 2] for i in range(120)] + [None] * len(ODD)
    got = by_id(language.identify_languages(documents(spark, texts, langs), F.col("doc_id") % 3 == 0))
    assert sum(got[i].lang_pred == langs[i] for i in range(0, 120, 3)) >= 38
    assert [got[120 + i].lang_pred for i in range(3)] == ["und"] * 3
    assert all(0 <= row.score <= 1 for row in got.values())


def test_languages_of_letterless_texts_and_empty_partitions(spark):
    texts = ["abc abd", "½² 12", "xyz xyy", None]
    rows = documents(spark, texts, ["p", "p", "q", "q"]).repartitionByRange(9, "doc_id")
    got = by_id(language.identify_languages(rows, F.lit(False)))
    assert [got[i].lang_pred for i in range(4)] == ["p", "und", "q", "und"]


def test_one_of_similar_lines_stays(spark):
    rng = random.Random(9)
    line = prose(rng, 60)
    texts = [*ODD, f"{line}\nfirst", f"other\n  {line.upper()} ", f"{line}x\nlast"]
    got = by_id(lines.without_repeated_lines(documents(spark, texts)))
    assert got[7].text == f"{line}\nfirst" and got[8].text == "other" and got[9].text == "last"
    assert got[0].text is None and got[4].text == "a b\n"


def test_personal_data_patterns(spark):
    text = "mail a.b@c.example.org, host 10.0.0.256 10.0.0.25, card 4539 1488 0343 6467, call +1 (555) 010-9999."
    got = by_id(personal_data.personal_data(documents(spark, [*ODD, text])))
    row = got[7]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert "email:5:22" in row.spans and got[0].spans == ""


def test_candidate_tokens_are_whole_runs_found_in_linear_time():
    rng = random.Random(11)
    for _ in range(3_000):
        text = "".join(rng.choices("a1@ ,;<漢\n.", k=rng.randint(0, 30)))
        runs = [m.span() for m in re.finditer(r"[^\s\"'<>,;]+", text) if re.search("[0-9@]", m[0])]
        assert [m.span() for m in personal_data._TOKEN.finditer(text)] == runs
    start = time.monotonic()
    assert personal_data.candidates("漢字" * 500_000 + " 1") == [(1_000_001, 1_000_002)]
    assert time.monotonic() - start < 10


@pytest.mark.parametrize(
    "text, choices",
    [
        ("MIT OR Apache-2.0 AND ISC", [{"mit"}, {"apache-2.0", "isc"}]),
        ("(MIT OR ISC) AND GPL-2.0 WITH Classpath-exception-2.0", [{"mit", "gpl-2.0 with classpath-exception-2.0"}, {"isc", "gpl-2.0 with classpath-exception-2.0"}]),
    ],
)
def test_licence_expressions(text, choices):
    assert licences.evaluate(licences.parse_expression(text)) == [frozenset(choice) for choice in choices]


def test_licence_phrases_and_tags(spark):
    texts = [*ODD, "Under the MIT\nLicense, or the Apache License.", "SPDX-License-Identifier: BSD-3-Clause OR MIT", "(MIT OR"]
    got = by_id(licences.licence_scan(documents(spark, texts)))
    assert (got[7].n_words, got[7].n_base, got[7].first_word, got[7].last_word, got[7].labels) == (8, 2, 2, 6, "apache,mit")
    assert (got[8].base_labels, got[8].labels) == ("", "bsd,mit") and got[0].n_words == 0


def test_licence_tags_keep_their_choices(spark):
    tags = ["MIT OR GPL", "MIT AND GPL", "GPL-2.0 WITH Linux-syscall-note", "0BSD", "(MIT OR ISC) AND Zlib"]
    many = " AND ".join(f"(a{i} OR b{i})" for i in range(60))
    got = by_id(licences.licence_scan(documents(spark, [f"SPDX-License-Identifier: {tag}" for tag in [*tags, many]])))
    assert [(got[i].labels, got[i].choices) for i in range(len(tags))] == [
        ("gpl,mit", "mit or gpl"),
        ("gpl,mit", "gpl and mit"),
        ("gpl", "gpl-2.0 with linux-syscall-note"),
        ("bsd", "0bsd"),
        ("isc,mit,zlib", "mit and zlib or isc and zlib"),
    ]
    assert got[len(tags)].choices == many.lower()


def test_empty_tables(spark):
    none, labels = documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    assert jaccard.near_duplicates(none).isEmpty()
    assert quality.quality_rules(none, labels).isEmpty()
    assert toxicity.toxicity(none, labels, ["toxic"]).isEmpty()
    assert mixing.mix_sources(none).isEmpty()
    assert lines.without_repeated_lines(none).isEmpty()
    assert language.identify_languages(none, F.lit(False)).isEmpty()
    assert personal_data.personal_data(none).isEmpty()


def test_near_duplicates_take_few_texts_at_a_time(spark, monkeypatch):
    key, rows, write = "spark.sql.execution.arrow.maxRecordsPerBatch", {}, jaccard.materialize
    monkeypatch.setattr(jaccard, "materialize", lambda df, purpose: rows.setdefault(purpose, int(spark.conf.get(key))) and write(df, purpose))
    before = spark.conf.get(key)
    jaccard.near_duplicates(documents(spark, ["a b c", "a b c"]))
    assert max(rows["shingle-sets"], rows["set-contents"]) <= 1000
    assert spark.conf.get(key) == before
