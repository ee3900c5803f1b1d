"""Find benchmark items inside documents, misspelt or altered ones included.

An item may differ from its passage by a budget of k edits. Cut into k + 1 pieces, at least
one piece is then unaltered. One automaton finds all pieces of all items in a single pass
over a text; around every hit, a bit-parallel edit distance decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import utf8
from ledgerlens.sources.tables import materialize


def normalise(data: bytes) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(data.decode("utf-8", "replace").lower().split())


def distances(pattern: str, text: str, anchored: bool = False) -> Iterator[int]:
    """For every end in ``text``, the fewest edits between ``pattern`` and what ends there.

    The passage may start anywhere, or at the start of ``text`` if ``anchored``. All rows of
    a column of the distance table are computed at once, as bits of whole numbers.
    """
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        places[char] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    for char in text:
        equal = places.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(rise & last) - bool(fall & last)
        rise, fall = (rise << 1 | anchored) & full, (fall << 1) & full
        keep = equal | down
        up, down = fall | (full & ~(keep | rise)), rise & keep
        yield score


def distance_within(pattern: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn ``pattern`` into a part of ``text``, and where it ends."""
    return min(((score, end) for end, score in enumerate(distances(pattern, text), 1)), default=(len(pattern), 0))


def edit_distance(a: str, b: str) -> int:
    """The fewest insertions, deletions and replacements of characters from ``a`` to ``b``."""
    score = len(a) or len(b)
    for score in distances(a, b, anchored=True) if a else ():
        pass
    return score


class Finder:
    """Finds a block of items in normalised texts."""

    def __init__(self, items: list[tuple], edits_per_char: float):
        self.items = []
        pieces = defaultdict(list)
        for item_id, text in items:
            budget = int(len(text) * edits_per_char)
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((len(self.items), start))
            self.items.append((item_id, text, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict:
        """``{item_id: (distance, end)}`` of the closest passage of every item found."""
        found, tried = {}, {}
        if not self.items:
            return found
        for last, (size, owners) in self.automaton.iter(text):
            for number, offset in owners:
                item_id, item, budget = self.items[number]
                start = max(0, last + 1 - size - offset - budget)
                if tried.get(number) == start or found.get(item_id, (1,))[0] == 0:
                    continue
                tried[number] = start
                distance, end = distance_within(item, text[start : start + len(item) + 2 * budget])
                if distance <= budget:
                    found[item_id] = min(found.get(item_id, (distance, start + end)), (distance, start + end))
        return found


def _search(batches: Iterator[pa.RecordBatch], items: list[tuple], edits_per_char: float) -> Iterator[pa.RecordBatch]:
    finder = Finder(items, edits_per_char)
    for batch in batches:
        rows = [
            (doc_id.as_py(), item_id, distance, end)
            for doc_id, text in zip(batch.column(0), batch.column(1))
            for item_id, (distance, end) in finder.find(normalise(text.as_py())).items()
        ]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(columns[0], batch.schema.field(0).type),
                *(pa.array(column, pa.int64()) for column in columns[1:]),
            ],
            ["doc_id", "item_id", "distance", "passage_end"],
        )


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, edits_per_char: float = 1 / 16, block_bytes: int = 8 << 20
) -> DataFrame:
    """Every benchmark item that a document contains, with up to one edit per 16 characters.

    Takes ``doc_id`` and ``text`` of ``documents``, ``item_id`` (an integer) and ``text`` of
    ``benchmark``. Case and white space are ignored. Returns one row per document and item:
    ``doc_id``, ``item_id``, the ``distance`` of the closest passage and where it ends in
    the normalised text. NULL and blank texts contain nothing, and blank items are found
    nowhere; rows that repeat a document or an item give repeated or equal matches.

    Items are searched in blocks of about ``block_bytes``, each in a pass over all
    documents, so that a large benchmark never has to fit into one task.
    """
    items = benchmark.select("item_id", F.col("text").alias("item")).where(r"item RLIKE '[^ \\t-\\r]' AND item_id IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("item"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    texts = documents.select("doc_id", utf8(F.col("text")).alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, distance long, passage_end long"

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "item").collect()
        held = [(row["item_id"], normalise(row["item"].encode())) for row in rows]
        held = [item for item in held if item[1]]
        return texts.mapInArrow(lambda batches: _search(batches, held, edits_per_char), schema)

    return reduce(DataFrame.unionAll, map(search, range(blocks)))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a benchmark item.

    Rows with the same doc_id go or stay together; rows without one stay. The ids found are
    written first, so that Spark knows how few they are and need not shuffle the texts.
    """
    found = materialize(benchmark_passages(documents, benchmark).select("doc_id").distinct(), "contaminated")
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
