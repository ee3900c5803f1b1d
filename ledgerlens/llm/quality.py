"""Quality rules: surface counts of a text, and its likelihood under trusted text.

Two multinomials over hashed n-grams are counted, one over the trusted documents and one
over the whole corpus. The n-grams are all words and all pairs of neighbouring words, which
tell prose from word lists. A document's score is the sum of the log ratios
of its n-grams per word, so long texts are not favoured, and a fixed threshold decides every
document alike.

The table of n-grams grows with the corpus. Common n-grams, of which there are few at any
size, meet the documents by broadcast. The others are shuffled once, together with their
documents, so that they are counted and weighed in one place. That is done for one part of
them after the other, and the disk holds the shuffle of one part only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.text import let, words
from ledgerlens.sources.tables import materialize, setting

_SYMBOLS = "[#*$%&|<>]"
_NOT_BLANK = r"[^ \t-\r]"
# An n-gram is common if it makes up more than this part of all words; so about a million are at most.
_FREQUENT = 1 / 500_000
# Which n-grams are common is judged by about this many documents. All documents are counted.
_JUDGED = 20_000
# The other n-grams are shuffled in this many parts.
_PARTS = 4
# Spark then removes the shuffle files of each job at its end.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def repeated_words(tokens: Column, width: int = 5) -> Column:
    """Words inside word windows that occur at least twice in the text, the first included."""
    none = F.lit(0).cast("long")

    def windows(hashes):
        starts = F.sequence(F.lit(0), F.size(hashes) - width)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    def repeats(placed):
        same = lambda x, i: F.coalesce(x["window"] == F.get(placed, i)["window"], F.lit(False))
        return F.sort_array(F.transform(F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["start"]))

    def covered(starts):
        new = F.transform(starts, lambda x, i: F.coalesce(F.least(F.get(starts, i + 1) - x, F.lit(width)), F.lit(width)))
        return F.aggregate(new, none, lambda total, x: total + x)

    def count(found):
        placed = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("window"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), none).otherwise(let(let(placed, repeats), covered))

    hashes = F.transform(tokens, lambda word: F.xxhash64(word))
    return F.when(F.size(tokens) <= width, none).otherwise(let(let(hashes, windows), count))


def row_key() -> Column:
    """Stands for a document's id and text, so that texts with the same id are told apart."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def surface_counts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key`` and counts that need no statistics of the corpus."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_BLANK))
    return (
        documents.select("doc_id", "text", words(F.col("text")).alias("tokens"))
        .select(
            "doc_id",
            row_key().alias("row_key"),
            F.size("tokens").cast("long").alias("n_words"),
            F.char_length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("tokens")).alias("n_repeat_words"),
        )
    )


def _ngrams(documents: DataFrame, *kept: str) -> DataFrame:
    """Hashes of all words and all pairs of neighbouring words, each as one ``ngram`` row."""
    found = F.col("words")
    neighbours = F.arrays_zip(found.alias("word"), F.slice(found, 2, F.size(found)).alias("next"))
    # The last word has no next one, and so no pair.
    pair = F.when(F.col("next").isNotNull(), F.xxhash64("word", "next"))
    return (
        documents.select(*kept, words(F.col("text")).alias("words"))
        .select(*kept, F.inline(neighbours).alias("word", "next"))
        # Words are hashed as rows: Spark compiles that, but not a function over an array.
        .select(*kept, F.explode(F.array(F.xxhash64("word"), pair)).alias("ngram"))
        .where("ngram IS NOT NULL")
    )


def _weight(corpus_words: int, trusted_words: int) -> Column:
    """The weight, in millionths, of an n-gram found ``corpus`` and ``trusted`` times.

    The weight is the log ratio of the n-gram's probability in trusted text to that in the
    corpus. Both multinomials are taken at the size of the trusted text and smoothed by one
    count per n-gram, so the ratio is near zero where evidence is thin. An n-gram found once
    tells nothing about other texts and is to be left out.
    """
    expected = F.col("corpus") * (trusted_words / max(corpus_words, 1))
    return F.round(1e6 * F.log((F.col("trusted") + 1) / (expected + 1))).cast("long").alias("weight")


def _weight_sums(documents: DataFrame, n_documents: int, corpus_words: int, trusted_words: int) -> DataFrame:
    """``row_key`` and the summed ``weight`` of its n-grams, in one row or more.

    Takes ``row_key``, ``text`` and ``is_trusted``, which is NULL for other documents.
    """
    weight = _weight(corpus_words, trusted_words)
    summed = lambda rows: rows.groupBy("row_key").agg(F.sum("weight").alias("weight"))

    judged = min(1.0, _JUDGED / max(n_documents, 1))
    often = _ngrams(documents.sample(judged, seed=0)).groupBy("ngram").count().where(F.col("count") > _FREQUENT * judged * corpus_words)
    common = F.broadcast(materialize(often.select("ngram"), "common-ngrams"))
    counts = (
        _ngrams(documents, "is_trusted").join(common, "ngram")
        .groupBy("ngram").agg(F.count("*").alias("corpus"), F.count("is_trusted").alias("trusted"))
    )
    weights = materialize(counts.where("corpus > 1").select("ngram", weight), "ngram-weights")
    sums = materialize(summed(_ngrams(documents, "row_key").join(F.broadcast(weights), "ngram")), "common-sums")

    same = Window.partitionBy("ngram")
    for part in range(_PARTS):
        rare = _ngrams(documents, "row_key", "is_trusted").where(F.pmod("ngram", F.lit(_PARTS)) == part).join(common, "ngram", "left_anti")
        counted = rare.select("row_key", F.count("*").over(same).alias("corpus"), F.count("is_trusted").over(same).alias("trusted"))
        sums = sums.unionByName(materialize(summed(counted.where("corpus > 1").select("row_key", weight)), "rare-sums"))
    return sums


def quality_rules(
    documents: DataFrame, trusted: DataFrame, threshold: float = -0.5, most_trusted: int = 1_000_000
) -> DataFrame:
    """Surface counts, likelihood score and verdict of every document.

    Takes ``doc_id`` and ``text`` of ``documents`` and ``doc_id`` of ``trusted``. Fails the
    base rules: fewer than 10 words, or over 20% of the words in repeated windows. The rest
    is kept if its log likelihood ratio per word reaches ``threshold``. NULL and blank texts
    have zero counts, score 0 and fail. Without trusted documents every score is 0.
    The trusted multinomial takes at most ``most_trusted`` ids, picked by hash; that of the
    corpus takes every document. Repeated rows each count and get the same result; rows that share an id but not the
    text are judged apart.
    """
    documents = documents.select("doc_id", "text")
    trusted = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted)
    trusted = materialize(trusted.withColumn("is_trusted", F.lit(1)), "trusted")
    surface = materialize(surface_counts(documents), "surface-counts")
    total = (
        surface.join(F.broadcast(trusted), "doc_id", "left")
        .agg(F.count("*").alias("rows"), F.sum("n_words").alias("corpus"), F.sum(F.col("n_words") * F.col("is_trusted")).alias("trusted"))
        .first()
    )
    marked = documents.withColumn("row_key", row_key()).join(F.broadcast(trusted), "doc_id", "left")
    with setting(documents.sparkSession, _REMOVE_SHUFFLES, "true"):
        sums = _weight_sums(marked, total["rows"], total["corpus"] or 0, total["trusted"] or 0)
    totals = sums.groupBy("row_key").agg(F.sum("weight").alias("weight"))
    # Equal rows add up to one sum, which their number divides again.
    rows = F.count("*").over(Window.partitionBy("row_key"))
    score = F.coalesce(F.col("weight") / (1e6 * F.col("n_words") * F.col("rows")), F.lit(0.0))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        surface.join(totals, "row_key", "left")
        .withColumn("rows", rows)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
            (~failed & (score >= threshold)).alias("kept"), score.alias("score"),
        )
    )
