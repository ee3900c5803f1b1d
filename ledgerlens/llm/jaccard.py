"""Near-duplicate texts by the exact Jaccard similarity of their word shingles.

Two sets of n and s shingles with a similarity of at least t differ in at most
``(1 - t) / (1 + t) * (n + s)`` shingles. So they have many of their smallest hashes in common.
A third of each set's hashes tells which sets can have a partner at all; nearly all texts
have none and need no further work.

The sets that are left meet on segments. The shingle universe is hashed into segments,
so many for each band of set sizes that those differences cannot touch all of them: of any
``needed`` segments of a set, at least one is the same in a similar set. Small sets use
half as many segments, each also indexed with one shingle left out, so that a segment
matches despite one difference.

There are more segments than needed, and each set relies on its rarest ones. A set whose
needed segments occur nowhere else has no partner and leaves at once; this removes nearly
all texts that merely share a common passage. What is left is compared exactly.

Segments in which a set has nothing are alike in many unrelated sets. They count as matches,
but a set with enough filled segments meets every partner on one of those, so only two sets
that both lack them meet on an empty one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import ceil, floor, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.pivots import pairs_by_changes
from ledgerlens.llm.signatures import only_shared, signature_rows
from ledgerlens.llm.text import mix, shingle_hashes, utf8
from ledgerlens.sources.tables import materialize, setting

# A signature's low bits hold its size band, in the bands that leave one shingle out its
# segment, and last whether it stands for no shingle at all.
_EMPTY_BITS, _SEGMENT_BITS, _BAND_BITS = 1, 4, 6
_SLICES = 32
# Up to so many sets with one signature are compared with each other, more through a pivot.
_CROWD = 32
# Python tasks get so many texts at a time. A batch is held outside the heap, in Spark and in Python.
_BATCH_ROWS, _TEXTS = "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"
_TAG = (1 << (_EMPTY_BITS + _SEGMENT_BITS + _BAND_BITS)) - 1


@dataclass(frozen=True)
class Segmentation:
    """How sets are cut into segments, for a similarity threshold in percent."""

    percent: int = 80
    one_left_out_up_to: int = 47
    largest: int = 2**40

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(100 - self.percent, 100 + self.percent)

    @cached_property
    def upper(self) -> list[int]:
        """The largest set size of each band."""
        sizes = [ceil(1 / self.ratio) - 1]  # two such sets differ in at most one shingle
        while sizes[-1] < self.largest:
            sizes.append(floor(sizes[-1] * 1.5) + 1)
        return sizes

    def differences(self, n: int, band: int) -> int:
        """The most shingles in which a set of n and a similar set of the band differ."""
        partner = min(n * 100 // self.percent, self.upper[band])
        return floor(self.ratio * (n + partner))

    def leaves_one_out(self, band: int) -> bool:
        return self.upper[band] <= self.one_left_out_up_to

    def needed(self, n: int, band: int) -> int:
        """Of this many segments of a set of n, one matches in every similar set."""
        least = self.differences(n, band) + 1
        return ceil(least / 2) if self.leaves_one_out(band) else least

    def segments(self, band: int) -> int:
        """Segments of the band: the needed ones, and spares for empty and common ones."""
        least = self.needed(self.upper[band], band)
        if band == 0:
            return least
        if self.leaves_one_out(band):
            return least + 2
        empty = 0.012 * least
        return least + ceil(empty + 4 * sqrt(empty)) + 3

    def bands(self, n: int) -> list[int]:
        """The bands in which a set of n can have a partner at least as large."""
        own = bisect_left(self.upper, n)
        return list(range(own, bisect_left(self.upper, n * 100 // self.percent) + 1))

    def signatures(self, hashes: np.ndarray) -> np.ndarray:
        """The signatures of all segments of a set, in each of its bands."""
        found = []
        values = mix(hashes)
        for band in self.bands(len(hashes)):
            count = self.segments(band)
            segment = ((values >> np.uint64(20)) % np.uint64(count)).astype(np.int64)
            totals = np.zeros(count, np.uint64)
            np.add.at(totals, segment, hashes)
            places = np.arange(count, dtype=np.uint64)
            tag = np.uint64(band << _SEGMENT_BITS + _EMPTY_BITS)
            if self.leaves_one_out(band):
                totals = np.concatenate([totals, totals[segment] - hashes])
                places = np.concatenate([places, segment.astype(np.uint64)])
                tag = tag | places << np.uint64(_EMPTY_BITS)
            mixed = mix(totals + mix(places * np.uint64(64) + np.uint64(band + 1)))
            found.append((mixed & np.uint64(~_TAG & (2**64 - 1))) | tag | (totals == 0))
        return np.concatenate(found)


def _set_id(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2**63


def _least_common(n: int, percent: int) -> int:
    """The fewest shingles that a set of n has in common with a similar set."""
    return -(-n * percent // 100)


def _watched(n: int, percent: int) -> int:
    """How many hashes a set of n and a similar one, at least as large, share in their beginnings."""
    return 1 + _least_common(n, percent) // 8


def beginning(hashes: np.ndarray, percent: int) -> np.ndarray:
    """So many of a set's smallest hashes that a similar set's beginning has enough of them.

    Up to the k-th hash that two similar sets have in common, each has k common hashes and at
    most those of its own that the similarity allows.
    """
    n = len(hashes)
    return hashes[: n - _least_common(n, percent) + _watched(n, percent)]


def shared_at_least(n: int, percent: int) -> int:
    """How many hashes of its beginning a set of n shares with that of any similar set."""
    return _watched(_least_common(n, percent), percent)


def _describe(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    seen = {None}
    for batch in batches:
        sets = [shingle_hashes(text.as_py(), width) for text in batch.column(1)]
        ids = [_set_id(s) if len(s) else None for s in sets]
        starts = []
        for owner, hashes in zip(ids, sets):
            starts.append(None if owner in seen else beginning(hashes, percent).view(np.int64))
            seen.add(owner)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(ids, pa.int64()),
                pa.array([shared_at_least(len(s), percent) for s in sets], pa.int64()),
                pa.array(starts, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_id", "least_shared", "beginning"],
        )


def shingle_sets(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, set_id, least_shared, beginning)`` of every document.

    Equal shingle sets have equal ids; NULL for none. A set can have a partner only if at least
    ``least_shared`` hashes of its ``beginning`` are in those of other sets. Of equal sets that
    one task reads, only one has its beginning, the others NULL.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", utf8(F.col("text")).alias("text")).mapInArrow(
        lambda batches: _describe(batches, width, percent),
        f"doc_id {kind}, n_shingles long, set_id long, least_shared long, beginning array<long>",
    )


def with_possible_partners(sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """The rows of ``sizes`` whose set can be similar to another one."""
    starts = sets.select(F.explode("beginning").alias("signature"), "set_id")
    shared = only_shared(starts).groupBy("set_id").agg(F.count("*").alias("shared"))
    return sizes.join(shared, "set_id").where("shared >= least_shared").drop("shared")


def _sign(batches: Iterator[pa.RecordBatch], cut: Segmentation) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures, owners, held = [], [], 0
        for owner, hashes in zip(batch.column(0).to_pylist(), batch.column(1)):
            signatures.append(cut.signatures(hashes.values.to_numpy().view(np.uint64)).view(np.int64))
            owners.append(np.full(len(signatures[-1]), owner, np.int64))
            held += len(owners[-1])
            if held > 200_000:
                yield signature_rows(np.concatenate(signatures), np.concatenate(owners))
                signatures, owners, held = [], [], 0
        if held:
            yield signature_rows(np.concatenate(signatures), np.concatenate(owners))


def shared_signatures(contents: DataFrame, cut: Segmentation) -> DataFrame:
    """``(signature, set_id)`` for the signatures that several sets of ``contents`` have."""
    sets = contents.select("set_id", "hashes")
    return only_shared(sets.mapInArrow(lambda batches: _sign(batches, cut), "signature long, set_id long"))


def _prune(rows: DataFrame, sizes: DataFrame, cut: Segmentation, percent: int) -> DataFrame:
    """The signature rows of sets that can still have a partner.

    ``rows`` holds signatures that at least two sets share. A set can have a partner only
    if its other segments are too few to cover the needed ones; ``relied_on`` is how many
    shared ones it takes to cover them. ``filled`` counts the shared segments that match
    no empty one. A set that may not differ in a single shingle has no partner.
    """
    bands = range(len(cut.upper))
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("band") + 1)
    partner = F.least(F.floor(F.col("n_shingles") * 100 / percent), pick(cut.upper))
    least = F.floor((F.col("n_shingles") + partner) * (100 - percent) / (100 + percent)) + 1
    needed = F.when(_leaves_one_out(cut), F.ceil(least / 2)).otherwise(least)
    place = F.shiftright("signature", _EMPTY_BITS).bitwiseAND((1 << _SEGMENT_BITS) - 1)
    segment = F.when(_leaves_one_out(cut), place).otherwise(F.col("signature"))
    frequency = rows.groupBy("signature").agg(F.count("*").alias("frequency")).where("frequency > 1")
    own = Window.partitionBy("set_id", "band")
    return (
        rows.select("signature", "set_id")
        .join(frequency, "signature")
        .withColumn("band", F.shiftright("signature", _SEGMENT_BITS + _EMPTY_BITS).bitwiseAND((1 << _BAND_BITS) - 1).cast("int"))
        .join(sizes, "set_id")
        .where(least > 1)
        .withColumn("hits", F.size(F.collect_set(segment).over(own)))
        .withColumn("filled", F.col("hits") - F.size(F.collect_set(F.when(_is_empty(), segment)).over(own)))
        .withColumn("relied_on", F.col("hits") - pick([cut.segments(b) for b in bands]) + needed)
        .where("relied_on > 0")
    )


def _leaves_one_out(cut: Segmentation) -> Column:
    return F.col("band") <= max(b for b in range(len(cut.upper)) if cut.leaves_one_out(b))


def _is_empty() -> Column:
    return F.col("signature").bitwiseAND((1 << _EMPTY_BITS) - 1) == 1


def _with_probes(rows: DataFrame, sizes: DataFrame, cut: Segmentation, percent: int) -> DataFrame:
    """Mark the rarest signatures that a set has to rely on as ``probe``.

    A set's own shingles, which no other set has, already use up part of the differences
    to any partner, and their segments match nothing; so fewer of the others are needed.
    Empty segments stay only where a set has too few others to rely on.
    """
    own = F.col("n_shingles") - F.col("n_common")
    least = F.floor(F.col("n_common") * (100 - percent) / percent) + 1 - own
    ranked = Window.partitionBy("set_id", "band").orderBy(_is_empty(), "frequency", "signature")
    return (
        _prune(rows, sizes, cut, percent)
        .withColumn("relied_on", F.when(_leaves_one_out(cut), F.col("relied_on")).otherwise(F.least("relied_on", least)))
        .where(~_is_empty() | (F.col("filled") < F.col("relied_on")))
        .withColumn("probe", _leaves_one_out(cut) | (F.row_number().over(ranked) <= F.col("relied_on")))
        .select("signature", "set_id", "n_shingles", "n_common", "probe")
    )


def _similar(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of sets whose Jaccard similarity reaches the threshold."""
    left = contents.select(F.col("set_id").alias("a"), F.col("hashes").alias("hashes_a"))
    right = contents.select(F.col("set_id").alias("b"), F.col("hashes").alias("hashes_b"))
    common = F.size(F.array_intersect("hashes_a", "hashes_b"))
    union = F.size("hashes_a") + F.size("hashes_b") - F.col("common")
    return (
        pairs.join(left, "a").join(right, "b")
        .withColumn("common", common)
        .where(100 * F.col("common") >= percent * union)
        .select("a", "b")
    )


def _contents(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_hashes(text.as_py(), width) for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([_set_id(s) for s in sets], pa.int64()),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
            ],
            ["set_id", "hashes"],
        )


def _common_shingles(contents: DataFrame, percent: int) -> DataFrame:
    """What each set shares with any other: ``n_common`` shingles, and ``slices``, their
    number in each part of the universe.

    Only these can lie in an intersection, so sets with too few of them are left out.
    """
    own = (
        contents.select("set_id", F.explode("hashes").alias("hash"))
        .groupBy("hash").agg(F.count("*").alias("sets"), F.min("set_id").alias("set_id")).where("sets = 1")
        .groupBy("set_id").agg(F.collect_list("hash").alias("own"))
    )
    none = F.array().cast("array<bigint>")
    sliced = lambda common: F.transform(
        F.sequence(F.lit(0), F.lit(_SLICES - 1)), lambda i: F.size(F.filter(common, lambda h: h.bitwiseAND(_SLICES - 1) == i))
    )
    return (
        contents.join(own, "set_id", "left")
        .select("set_id", F.size("hashes").alias("n"), F.array_except("hashes", F.coalesce("own", none)).alias("common"))
        .where(f"100 * size(common) >= {percent} * n")
        .select("set_id", F.size("common").alias("n_common"), sliced(F.col("common")).alias("slices"))
    )


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a shingle similarity of at least ``percent`` percent.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per row of
    ``documents``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id
    reachable by links. A text that is NULL or has no words has 0 shingles and is linked
    with nothing. A row without doc_id never lends its id to a group.

    Equal shingle sets are joined first and count once from then on. Sets that cannot have a
    partner leave before any are compared. Each remaining set is
    compared with the most typical set among those that share its signatures, which joins
    most of a group of near copies to its original. Then sets of different groups that
    share a relied-on signature are compared, if the shingles that they have in common
    with any other set are enough. Where a signature has many sets, they meet on their
    changes against one of them instead, so a large group is not compared in pairs.
    """
    cut = Segmentation(percent)
    with setting(documents.sparkSession, _BATCH_ROWS, _TEXTS):
        sets = materialize(shingle_sets(documents, width, percent), "shingle-sets")
    sizes = materialize(
        sets.where("set_id IS NOT NULL").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("least_shared").alias("least_shared")),
        "set-sizes",
    )
    live = materialize(with_possible_partners(sets, sizes).select("doc_id"), "live-sets")
    with setting(documents.sparkSession, _BATCH_ROWS, _TEXTS):
        contents = materialize(
            documents.select("doc_id", utf8(F.col("text")).alias("text")).join(live, "doc_id", "left_semi").select("text")
            .mapInArrow(lambda batches: _contents(batches, width), "set_id long, hashes array<long>")
            .dropDuplicates(["set_id"]),
            "set-contents",
        )
    rows = materialize(shared_signatures(contents, cut), "signatures")
    rows = materialize(_prune(rows, sizes.select("set_id", "n_shingles"), cut, percent).select("signature", "set_id"), "signatures")

    contents = materialize(contents.join(rows.select("set_id").distinct(), "set_id", "left_semi"), "set-contents")
    common = materialize(_common_shingles(contents, percent), "common-shingles")
    contents = materialize(contents.join(common, "set_id", "left_semi"), "set-contents")
    common = materialize(_common_shingles(contents, percent), "common-shingles")
    described = common.select("set_id", "n_common").join(sizes.select("set_id", "n_shingles"), "set_id")
    rows = materialize(_with_probes(rows.join(common, "set_id", "left_semi"), described, cut, percent), "signatures")

    typical = F.struct((F.col("n_common") - F.col("n_shingles")).alias("common"), "set_id")
    hubs = rows.groupBy("signature").agg(F.max(typical)["set_id"].alias("b"))
    nearest = (
        rows.join(hubs, "signature").where("set_id <> b").groupBy(F.col("set_id").alias("a"), "b").count()
        .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    )
    nearest = materialize(nearest, "pairs")
    links = materialize(_similar(nearest, contents, percent), "links")
    # One pivot for most signatures of a crowd: the set that is nearest to the most others.
    followed = nearest.groupBy("b").agg(F.count("*").alias("followers"))
    pivots = nearest.join(followed, "b").select(F.col("a").alias("set_id"), F.struct("followers", "b").alias("pivot"))

    groups = connected_components(links)
    placed = materialize(
        rows.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").join(pivots, "set_id", "left")
        .select("signature", "set_id", "n_shingles", "n_common", "probe", "pivot", F.coalesce("component", "set_id").alias("component")),
        "signatures",
    )
    mixed = (
        placed.groupBy("signature")
        .agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.max("probe").alias("relied_on"),
            F.count("*").alias("sets"), F.max("pivot")["b"].alias("pivot"),
        )
        .where("low <> high AND relied_on").select("signature", "sets", "pivot")
    )
    placed = materialize(placed.drop("pivot").join(mixed, "signature").join(common.select("set_id", "slices"), "set_id"), "signatures")
    few = placed.where(F.col("sets") <= _CROWD)
    partner = few.select(
        "signature", F.col("component").alias("other"), F.col("set_id").alias("b"),
        F.col("n_shingles").alias("n_b"), F.col("n_common").alias("common_b"), F.col("slices").alias("slices_b"),
    )
    most_common = F.aggregate(F.zip_with("slices", "slices_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    across = (
        few.where("probe").join(partner, "signature").where("component <> other")
        .where("struct(n_shingles - n_common, set_id) > struct(n_b - common_b, b)")
        .where(f"{100 + percent} * least(n_common, common_b, n_shingles, n_b) >= {percent} * (n_shingles + n_b)")
        .where((100 + percent) * most_common >= percent * (F.col("n_shingles") + F.col("n_b")))
        .select(F.least("set_id", "b").alias("a"), F.greatest("set_id", "b").alias("b"))
    )
    crowds = placed.where(F.col("sets") > _CROWD).select("pivot", "set_id", "component").distinct()
    to_pivot, within = pairs_by_changes(crowds, contents, percent)
    across = materialize(across.union(within).distinct(), "pairs")
    links = links.union(to_pivot).union(_similar(across, contents, percent))

    groups = connected_components(links).join(sizes.withColumnRenamed("set_id", "node"), "node")
    first = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = materialize(groups.join(first, "component").select(F.col("node").alias("set_id"), "component_id"), "groups")
    named = materialize(
        sizes.join(linked, "set_id", "left").select("set_id", F.coalesce("component_id", "doc_id").alias("component_id")),
        "groups",
    )
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
