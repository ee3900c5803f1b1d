"""Keep one occurrence of every line, near copies of a line included.

A line is cut into pieces that depend on its tokens alone: the tokens are dealt into groups
by their hash, so that a changed token disturbs two groups at most. Lines meet on the groups
they share, an edit distance decides, and of each connected group the first occurrence stays.
A SimHash of the whole line is not used for this: in a line of ten words, one changed letter
flips more bits than blocks of bits can forgive.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.decontamination import edit_distance
from ledgerlens.llm.signatures import only_shared
from ledgerlens.llm.text import lower_words, mix, utf8
from ledgerlens.sources.tables import materialize

# Lines of fewer words are compared by characters, as are those of languages without spaces.
FEWEST_WORDS = 4
# Up to SHORT tokens, lines meet on all tokens but one; up to MEDIUM on two groups of tokens,
# beyond on one. The token count at a border belongs to both sides, so an added token is no barrier.
SHORT, MEDIUM = 17, 41
GROUPS = 5

_CHUNK_BYTES = 1 << 20  # texts whose lines are hashed together


def _characters(words: list[bytes]) -> np.ndarray:
    codes = np.frombuffer(b" ".join(words).decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    return mix(codes.astype(np.uint64) + np.uint64(1 << 40))


def piece_keys(lines: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The keys on which similar lines meet, and for each the number of its line.

    Each line is given as its words, of which it has at least one.
    """
    by_word = [i for i, words in enumerate(lines) if len(words) >= FEWEST_WORDS]
    by_character = [i for i, words in enumerate(lines) if len(words) < FEWEST_WORDS]
    characters = [_characters(lines[i]) for i in by_character]
    sizes = np.array([len(lines[i]) for i in by_word] + [len(codes) for codes in characters])
    starts = np.cumsum(sizes) - sizes
    words = chain.from_iterable(lines[i] for i in by_word)
    hashed = np.concatenate([np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64), *characters])
    spread = mix(hashed)
    group = (hashed >> np.uint64(40)) % np.uint64(GROUPS)
    sums = np.stack([np.add.reduceat(np.where(group == g, spread, np.uint64(0)), starts) for g in range(GROUPS)])
    total = sums.sum(axis=0, dtype=np.uint64)

    numbers = np.array(by_word + by_character)
    is_short = sizes <= SHORT
    keys = [np.repeat(total[is_short], sizes[is_short]) - spread[np.repeat(is_short, sizes)], total[is_short]]
    owners = [np.repeat(numbers[is_short], sizes[is_short]), numbers[is_short]]
    medium, long = (sizes >= SHORT) & (sizes <= MEDIUM), sizes >= MEDIUM
    chosen = [(medium, pair) for pair in combinations(range(GROUPS), 2)] + [(long, (g,)) for g in range(GROUPS)]
    for salt, (which, groups) in enumerate(chosen, 1):
        value = sums[list(groups)][:, which].sum(axis=0, dtype=np.uint64)
        keys.append(np.where(value, mix(value + np.uint64(salt)), 0))
        owners.append(numbers[which])
    found, owner = np.concatenate(keys), np.concatenate(owners)
    return found[found != 0], owner[found != 0]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line that has a word; the keys stand with the first of equal lines in a batch."""
    for batch in batches:
        seen, rows, fresh, size = set(), [], {}, 0
        for doc_id, text_id, text in zip(*batch.columns):
            data, doc_id, text_id = text.as_py(), doc_id.as_py(), text_id.as_py()
            for line_no, line in enumerate(data.split(b"\n")):
                if words := lower_words(line):
                    set_id = xxhash.xxh3_64_intdigest(b" ".join(words)) - 2**63
                    if set_id not in seen:
                        seen.add(set_id)
                        fresh[len(rows)] = words
                    rows.append((doc_id, text_id, line_no, set_id))
            size += len(data)
            if size > _CHUNK_BYTES:
                yield from _line_rows(rows, fresh, batch.schema.field(0).type)
                rows, fresh, size = [], {}, 0
        yield from _line_rows(rows, fresh, batch.schema.field(0).type)


def _line_rows(rows: list[tuple], fresh: dict[int, list[bytes]], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    if not rows:
        return
    ends, keys = np.zeros(len(rows) + 1, np.int32), np.empty(0, np.int64)
    if fresh:
        found, owner = piece_keys(list(fresh.values()))
        keys = found[np.argsort(owner, kind="stable")].view(np.int64)
        ends[np.array(list(fresh)) + 1] = np.bincount(owner, minlength=len(fresh))
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [id_type, pa.int64(), pa.int32(), pa.int64()])]
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(keys))
    yield pa.RecordBatch.from_arrays([*columns, lists], ["doc_id", "text_id", "line_no", "set_id", "keys"])


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for text, places in zip(*batch.columns):
            lines = text.as_py().split(b"\n")
            wanted = places.as_py()
            parts.append(pa.RecordBatch.from_arrays(
                [
                    pa.array([place["set_id"] for place in wanted], pa.int64()),
                    pa.array([b" ".join(lower_words(lines[place["line_no"]])).decode("utf-8", "replace") for place in wanted], pa.string()),
                ],
                ["set_id", "line"],
            ))
        if parts:
            yield from pa.Table.from_batches(parts).combine_chunks().to_batches()


def _line_texts(sets: DataFrame, placed: DataFrame, documents: DataFrame) -> DataFrame:
    """The normalised text of each of the lines ``sets``, read where it first turned up."""
    places = placed.where(F.size("keys") > 0).join(sets, "set_id", "left_semi").select("set_id", "text_id", "line_no")
    by_text = materialize(
        places.dropDuplicates(["set_id"]).groupBy("text_id").agg(F.collect_list(F.struct("line_no", "set_id")).alias("places")),
        "line-places",
    )
    texts = documents.select(F.xxhash64("text").alias("text_id"), utf8(F.col("text")).alias("text"))
    found = texts.join(by_text, "text_id").select("text", "places").mapInArrow(_wanted_lines, "set_id long, line string")
    return materialize(found.dropDuplicates(["set_id"]), "line-texts")


def similar(a: str, b: str, percent: int) -> bool:
    """Whether the edit distance is at most ``100 - percent`` percent of the longer line."""
    longest = max(len(a), len(b))
    if 100 * abs(len(a) - len(b)) > (100 - percent) * longest:
        return False
    start = len(commonprefix([a, b]))
    a, b = a[start:], b[start:]
    end = len(commonprefix([a[::-1], b[::-1]]))
    return 100 * edit_distance(a[: len(a) - end], b[: len(b) - end]) <= (100 - percent) * longest


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` that are similar."""
    left, right = (texts.select(F.col("set_id").alias(end), F.col("line").alias(f"line_{end}")) for end in "ab")

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(x, y, percent) for x, y in zip(a, b)], dtype=bool)

    return materialize(pairs.join(left, "a").join(right, "b").where(alike("line_a", "line_b")).select("a", "b"), "line-links")


@F.pandas_udf(StringType())
def _without(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def keep(lines: str, places) -> str:
        gone = set(places)
        return "\n".join(line for i, line in enumerate(lines.split("\n")) if i not in gone)

    return pd.Series([t if d is None else keep(t, d) for t, d in zip(text, dropped)], dtype=object)


def without_repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Every document with only the first occurrence of each group of similar lines.

    Takes ``doc_id`` and ``text``. Lines are compared in lower case (A-Z) with single spaces.
    Two are linked if they share a piece and their edit similarity is at least ``percent``
    percent. Lines with one changed, added or missing word always share a piece, and so do
    lines of up to three words with one such character; lines with more changes share one
    the more likely the longer they are. All lines that share a piece are compared with one
    of them, and those unlike it with all others, so that no link is lost and a line with
    very many near copies costs few pairs.

    The first occurrence is that of the smallest doc_id, then the earliest in the text; a
    row without id counts as if its id came first. Returns ``doc_id``, ``n_lines``,
    ``n_dropped`` and the remaining ``text``. Blank lines stay; NULL stays NULL. Rows with
    the same id and text are one document and change alike.
    """
    texts = documents.select("doc_id", F.xxhash64("text"), utf8(F.col("text")).alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    placed = materialize(
        texts.mapInArrow(_lines, f"doc_id {kind}, text_id long, line_no int, set_id long, keys array<long>"), "lines"
    )
    shared = materialize(only_shared(placed.select(F.explode("keys").alias("signature"), "set_id")), "line-keys")
    lines = _line_texts(shared.select("set_id").distinct(), placed, documents)

    hubs = shared.groupBy("signature").agg(F.min("set_id").alias("hub"))
    spokes = materialize(shared.join(hubs, "signature").where("set_id <> hub"), "line-keys")
    links = _links(spokes.select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct(), lines, percent)
    linked = links.select(F.col("a").alias("set_id"), F.col("b").alias("hub"), F.lit(True).alias("linked"))
    spokes = spokes.join(linked, ["set_id", "hub"], "left").select("signature", "set_id", F.coalesce("linked", F.lit(False)).alias("linked"))
    others = spokes.select("signature", F.col("set_id").alias("b"), F.col("linked").alias("b_linked"))
    across = (
        spokes.where("NOT linked").join(others, "signature").where("b_linked OR set_id < b")
        .select(F.least("set_id", "b").alias("a"), F.greatest("set_id", "b").alias("b")).distinct()
    )
    links = links.union(_links(across, lines, percent))

    groups = connected_components(links).withColumnRenamed("node", "set_id")
    place = F.struct("doc_id", "text_id", "line_no")
    grouped = placed.join(groups, "set_id", "left").select(F.coalesce("component", "set_id").alias("component"), place.alias("place"))
    firsts = materialize(
        grouped.groupBy("component").agg(F.min("place").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"), "line-groups"
    )
    dropped = materialize(
        grouped.join(firsts, "component").where(~F.col("place").eqNullSafe(F.col("kept")))
        .groupBy(F.col("place.doc_id").alias("id"), "place.text_id").agg(F.collect_set("place.line_no").alias("dropped")),
        "dropped-lines",
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_id") == F.xxhash64("text"))
    return (
        documents.select("doc_id", "text").join(dropped, same, "left")
        .select(
            "doc_id",
            F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
            _without("text", "dropped").alias("text"),
        )
    )
