"""Similar pairs in a crowd of sets that are all close to one of them, without all its pairs.

Each set is described by its changes: the elements it lost and gained against the pivot,
which may be any set. With ``weight = 100 * lost + percent * gained`` and
``slack = (100 - percent) * size of the pivot``, two sets x and y with c changes in common are
similar exactly if ``(100 + percent) * c >= weight(x) + weight(y) - slack``, and x is similar to
the pivot exactly if ``weight(x) <= slack``. So two sets that are both similar to the pivot are
linked through it. In any other similar pair one set, x, is not, and then the pair has more than
``weight(y) / (100 + percent)`` changes in common. The sets meet on the rarest changes of y that
such a number cannot do without. Changes that no other set made count as spent, which leaves
many sets with no change to meet on. All sets order their changes alike, from the rarest, so at
the first change that two have in common, enough must follow in both; a pair is dropped at every
other one where too few do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.sources.tables import materialize


def pairs_by_changes(crowds: DataFrame, contents: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links to pivots, and the other pairs that may be similar, both as ``(a, b)``.

    ``crowds`` has distinct rows of ``pivot``, ``set_id`` and ``component``; pairs within one
    component are left out. ``contents`` has each set's distinct ``hashes``.
    """
    pivots = contents.select(F.col("set_id").alias("pivot"), F.col("hashes").alias("of_pivot"))
    lost, gained = F.array_except("of_pivot", "hashes"), F.array_except("hashes", "of_pivot")
    members = materialize(
        crowds.where("set_id <> pivot").join(contents, "set_id").join(pivots, "pivot")
        .select("pivot", "set_id", "component", F.size("of_pivot").alias("n_pivot"), lost.alias("lost"), gained.alias("gained"))
        .select(
            "pivot", "set_id", "component", F.concat("lost", "gained").alias("changes"),
            (100 * F.size("lost") + percent * F.size("gained")).alias("weight"),
            ((100 - percent) * F.col("n_pivot")).alias("slack"),
        ),
        "crowd-members",
    )
    changes = members.select("pivot", "set_id", "component", "weight", "slack", F.explode("changes").alias("change"))
    shared = (
        changes.groupBy("pivot", "change").agg(F.count("*").alias("sets"), F.max(F.col("weight") > F.col("slack")).alias("far"))
        .where("sets > 1 AND far").drop("far")
    )
    own = Window.partitionBy("pivot", "set_id")
    ranked = materialize(
        changes.join(shared, ["pivot", "change"])
        .withColumn("n_changes", F.count("*").over(own))
        .withColumn("place", F.row_number().over(own.orderBy("sets", "change"))),
        "crowd-changes",
    )
    probes = ranked.where(f"place <= n_changes - floor(weight / {100 + percent})").alias("y")
    far = ranked.where("weight > slack").alias("x")
    pairs = (
        probes.join(far, ["pivot", "change"])
        .where("x.component <> y.component")
        .where("y.weight <= y.slack OR struct(y.weight, y.set_id) > struct(x.weight, x.set_id)")
        .where(f"{100 + percent} * (1 + least(x.n_changes - x.place, y.n_changes - y.place)) >= x.weight + y.weight - x.slack")
        .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
        .distinct()
    )
    return members.where("weight <= slack").select(F.col("set_id").alias("a"), F.col("pivot").alias("b")), pairs
