"""Benchmark passages in training documents, found even where words were replaced, added or left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.rows import let, row_key, words
from martworks.operators.relational import bounded_broadcast
from martworks.tables import read_table

#: Positions hashed in a window of words. Four words in a row, or with one left out between
#: them, stay whole in every passage of five or more words with at most a fifth changed.
SEEDS = ((0, 1, 2, 3), (0, 2, 3, 4), (0, 1, 3, 4), (0, 1, 2, 4))
#: Where a mask begins and ends each of its words. Two texts that share a seed stand side by side there.
EDGES = [[k + after for k in mask for after in (0, 1)] for mask in SEEDS]
#: Matches are compared from every fifth place of an item only. Each seed has such a place inside or at its ends.
STRIDE = 5
#: Least words of a passage; shorter items must be there as a whole.
PASSAGE = 13
#: Most words judged at once. A longer passage holds one of 13 to 25 words that agrees as well.
LONGEST = 2 * PASSAGE - 1


def _seed_hashes(tokens: Column, at: Column) -> Column:
    """One hash per mask of the words at ``at`` (from 0); a mask past the end has none.

    The masks share one hash, so that four words match whether or not a word stands between them.
    """
    return F.array(*[F.when(at + mask[-1] < F.size(tokens), F.xxhash64(*[F.get(tokens, at + k) for k in mask]))
                     for mask in SEEDS])


def _hashed(rows: DataFrame, tokens: str) -> DataFrame:
    """One row per position and mask, with ``at``, ``mask`` and ``seed``."""
    # A text of fewer words has one position, without seeds. A filter on its size would split every text twice.
    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - len(SEEDS[0]), F.lit(0)))
    return (rows.withColumn("at", F.explode(starts))
            .select("*", F.posexplode(_seed_hashes(F.col(tokens), F.col("at"))).alias("mask", "seed")).filter("seed is not null"))


def _pick(numbers: list[list[int]], row: Column, column: Column) -> Column:
    return F.get(F.array(*[F.lit(n) for r in numbers for n in r]), row * len(numbers[0]) + column)


def shared_places(rows: DataFrame, items: DataFrame, reach: int) -> DataFrame:
    """Places where a document and an item share a seed: doc, doc_id, item, at, item_at and the words around (``part``).

    All seeds that two texts share along the same words lead to one place in five words.
    """
    step = F.pmod(-F.col("at"), F.lit(STRIDE))
    edge = _pick([[edges.index(k) for k in range(STRIDE)] for edges in EDGES], F.col("mask"), step)
    seeds = (_hashed(items, "item_words").select("seed", "item", (F.col("at") + step).alias("item_at"), edge.alias("edge"))
             .distinct())
    at = F.col("at") + _pick(EDGES, F.col("mask"), F.col("edge"))
    return (_hashed(rows, "doc_words").join(bounded_broadcast(seeds), "seed")
            .select("doc", "doc_id", "item", at.alias("at"), "item_at", _around("doc_words", at, reach).alias("part"))
            .groupBy("doc", "doc_id", "item", "at", "item_at").agg(F.first("part").alias("part")))


def _around(tokens: str, at: Column, reach: int) -> Column:
    """The ``reach`` words before ``at``, last one first, and the ``reach`` words from ``at`` on."""
    begin = F.greatest(at - reach, F.lit(0))
    return F.struct(F.reverse(F.slice(tokens, begin + 1, at - begin)).alias("before"),
                    F.slice(tokens, at + 1, F.lit(reach)).alias("after"))


def _changes(item: Column, doc: Column, most: int) -> Column:
    """(words, changes) for the first 0, 1, 2, ... words of ``item``: the fewest words to replace,
    add or leave out to get the beginning of ``doc``; more than ``most`` are left out."""
    def letters(tokens: Column) -> Column:
        return F.array_join(F.transform(tokens, lambda w: F.char(F.array_position(item, w) + 48)), "")

    def fewest(texts: Column, n: Column) -> Column:
        ends = F.sequence(F.greatest(n - most, F.lit(0)), n + most)
        return F.array_min(F.transform(ends, lambda end: F.levenshtein(
            F.substring(texts["item"], F.lit(1), n), F.substring(texts["doc"], F.lit(1), end))))

    sizes = F.sequence(F.lit(0), F.size(item))
    return let(F.struct(letters(item).alias("item"), letters(doc).alias("doc")), lambda texts: F.filter(
        F.transform(sizes, lambda n: F.struct(n.alias("words"), fewest(texts, n).alias("changes"))),
        lambda r: r["changes"] <= most))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, overlap: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage: doc, doc_id, item_id, ``similarity``.

    A passage is 13 or more successive words of the item, or all words of a shorter item.
    The document holds it if the words replaced, added or left out there are at most
    1 - ``overlap`` of the passage's words. ``similarity`` is the share of unchanged words in
    the longest such passage of up to 25 words. ``doc`` is the row key of the document's
    doc_id and text.

    Spaced-seed hashing: fixed masks over the words ignore some positions, so a mask still
    matches when a word there was changed. From places in the matches, item and document are
    compared in both directions by edit distance. No passage is missed with an ``overlap`` of 0.8 or more.

    Letters A-Z compare without case. Items and documents of fewer than four words, null
    ones among them, match nothing. The item hashes are broadcast if their measured size
    allows it; else both sides are shuffled. Repeated rows give repeated pairs only once.
    """
    most = int((1 - overlap) * LONGEST + 1e-9)
    items = benchmark.select("item_id", words().alias("item_words")).distinct().withColumn(
        "item", F.xxhash64("item_id", "item_words"))
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("doc"), words().alias("doc_words"))
    # A few matches take long to compare, so they are dealt to all tasks however small they are.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matches = shared_places(rows, items, LONGEST + most).repartition(parts)
    least = F.least(F.size("item_words"), F.lit(PASSAGE))

    def joined(a: Column, b: Column) -> Column:
        n = a["words"] + b["words"]
        return F.struct(n.alias("words"), ((n - a["changes"] - b["changes"]) / F.greatest(n, F.lit(1))).alias("similarity"))

    def longest(own: Column, part: Column) -> Column:
        sides = F.struct(_changes(own["before"], part["before"], most).alias("before"),
                         _changes(own["after"], part["after"], most).alias("after"))
        return let(sides, lambda s: F.array_max(F.flatten(F.transform(s["before"], lambda a: F.filter(
            F.transform(s["after"], lambda b: joined(a, b)),
            lambda p: p["words"].between(least, LONGEST) & (p["similarity"] >= overlap))))))

    own = _around("item_words", F.col("item_at"), LONGEST)
    return (matches.join(bounded_broadcast(items), "item")
            .select("doc", "doc_id", "item_id", let(
                F.struct(own.alias("own"), "part"), lambda r: longest(r["own"], r["part"])).alias("passage"))
            .groupBy("doc", "doc_id", "item_id").agg(F.max("passage").alias("passage")).filter("passage is not null")
            .select("doc", "doc_id", "item_id", "passage.similarity"))


def run_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and their similarity."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "similarity")
