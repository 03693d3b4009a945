"""Mixing sources to target weights by repeating or dropping whole documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.llm.rows import WORD, let, row_key, stratum
from martworks.operators.relational import bounded_broadcast
from martworks.session import materialize
from martworks.tables import read_table

#: Documents rounded together in one step of the reduction tree.
FAN_IN = 64
#: Documents of each size class (powers of two) that a source keeps back to even out its last words.
KEPT_BACK = 4
#: A document with more than this share of its source's words is settled before all others.
LONG_SHARE = 1 / 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeat: int = 3) -> DataFrame:
    """Words to take from each source, from one row per source (``_stratum``, ``source_size``).

    Sources in code-point order, null last, get the weights in turn and share the
    corpus's words by them. No target exceeds ``max_repeat`` times its source; the
    excess goes to the others by weight. Sources are taken from the lowest ratio of
    limit to weight: the words per unit of weight that remain after each are highest
    where the last limited source has been passed.
    """
    order = Window.orderBy(F.col("_stratum") == "", "_stratum")
    position = (F.row_number().over(order) - 1) % len(weights)
    limited = sizes.withColumns({
        "_weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position + 1).cast("int")),
        "_limit": F.col("source_size").cast("double") * max_repeat})
    rising = Window.orderBy(F.col("_limit") / F.col("_weight"), "_stratum")
    onward = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = rising.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum("_limit").over(before) - F.col("_limit"))
    return (limited.withColumn("_level", left / F.sum("_weight").over(onward))
            .withColumn("target", F.least("_limit", F.col("_weight") * F.max("_level").over(everything)))
            .select("_stratum", "source_size", "target"))


def _round_pair(rest: Column, item: Column, seed: int) -> Column:
    """Move words between two fractional documents until one of them is settled.

    The direction is random, with odds that leave every document's expected share as it
    was. The words taken from the pair stay the same.
    """
    p, w, q, v = rest["share"], rest["size"], item["share"], item["size"]
    inward, outward = F.least((1 - p) * w, q * v), F.least(p * w, (1 - q) * v)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), rest["key"], item["key"]), 11) / F.lit(float(2**53))

    def outcome(settled: Column, taken: int, other: Column, share: Column) -> Column:
        return F.struct(settled["key"].alias("key"), F.lit(taken).alias("extra"),
                        F.struct(other["key"].alias("key"), other["size"].alias("size"),
                                 F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)).alias("share")).alias("rest"))

    goes_in = chance * (inward + outward) < outward
    return (F.when(goes_in & ((1 - p) * w <= q * v), outcome(rest, 1, item, q - (1 - p) * w / v))
            .when(goes_in, outcome(item, 0, rest, p + q * v / w))
            .when(p * w <= (1 - q) * v, outcome(rest, 0, item, q + p * w / v))
            .otherwise(outcome(item, 1, rest, p - (1 - q) * v / w)))


def _round_groups(items: DataFrame, seed: int) -> DataFrame:
    """Round the documents of each (_stratum, _group) until one fractional document is left.

    Long documents come first, so that short ones remain to balance them.
    """
    listed = items.groupBy("_stratum", "_group").agg(
        F.sort_array(F.collect_list(F.struct("size", "key", "share")), asc=False).alias("items"))
    first = F.element_at("items", 1)
    start = F.struct(F.array().cast("array<struct<key:bigint,extra:int>>").alias("done"),
                     F.struct(first["key"].alias("key"), first["size"].alias("size"), first["share"].alias("share"))
                     .alias("rest"))
    folded = F.aggregate(
        F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))), start,
        lambda state, item: let(_round_pair(state["rest"], item, seed), lambda o: F.struct(
            F.concat(state["done"], F.array(F.struct(o["key"], o["extra"]))).alias("done"), o["rest"].alias("rest"))))
    return listed.select("_stratum", "_group", folded.alias("state")).select("_stratum", "_group", "state.*")


def _settle_in_turn(items: DataFrame) -> DataFrame:
    """Round a source's documents to the nearer side, the longest first.

    Each hands the words gained or lost to the next. Returns ``done`` and the words still
    ``owed``, one row per source.
    """
    start = F.struct(F.array().cast("array<struct<key:bigint,extra:int>>").alias("done"), F.lit(0.0).alias("owed"))

    def settle(state: Column, item: Column) -> Column:
        wanted = state["owed"] + item["share"] * item["size"]
        extra = (2 * wanted >= item["size"]).cast("int")
        return F.struct(F.concat(state["done"], F.array(F.struct(item["key"].alias("key"), extra.alias("extra")))).alias("done"),
                        (wanted - extra * item["size"]).alias("owed"))

    listed = items.groupBy("_stratum").agg(
        F.sort_array(F.collect_list(F.struct("size", "key", "share")), asc=False).alias("items"))
    return listed.select("_stratum", F.aggregate("items", start, settle).alias("state")).select("_stratum", "state.*")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeat: int = 3,
                seed: int = 0) -> DataFrame:
    """Add to every row how often the mix takes it (``copies``, 0 to ``max_repeat``).

    Also adds ``size`` (words), ``source_size`` and ``target`` (words of the row's source,
    there and wanted). A source's documents all share the same wanted number of copies,
    target / source_size. Its whole part is certain. The fractions are settled by pivotal
    dependent rounding: documents are paired and one gives words to the other until its
    own fraction is 0 or 1. The survivors of each group of about 64 go on to the next
    level of a reduction tree.

    Chance would let one long document decide a source's words. Documents with more than
    1/32 of them are therefore settled first, each to the side that brings the source nearer
    to its target, and the words gained or lost are spread over the shares of all others. A
    few documents of every size are kept back and settled last in the same way. A source
    with many short documents so meets its target to within about one of them.

    Rows with equal doc_id, source and text get the same number of copies. Documents
    without words (null, empty or blank) get the whole part only, and none if their
    source has no words. A null source is a source of its own. Equal inputs and seeds give equal mixes.
    """
    keyed = docs.drop("size", "source_size", "target", "copies").withColumns({
        "_stratum": stratum(), "_key": row_key("doc_id", "source", "text")})
    rows = materialize(keyed.select("_stratum", F.col("_key").alias("key"),
                                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("words"))
                       .groupBy("_stratum", "key").agg(F.first("words").alias("words"), F.count("*").alias("rows")))
    sources = materialize(rows.groupBy("_stratum").agg(
        F.sum(F.col("words") * F.col("rows")).alias("source_size"), F.count("*").alias("_keys")))
    targets = source_targets(sources.drop("_keys"), weights, max_repeat)
    rates = targets.join(sources.select("_stratum", "_keys"), "_stratum").withColumn(
        "_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    planned = rows.join(bounded_broadcast(rates), "_stratum").withColumn("_whole", F.floor("_rate").cast("int"))
    groups = F.ceil(F.col("_keys") / FAN_IN)
    items = planned.filter("words > 0 and _rate > _whole").select(
        "_stratum", F.pmod(F.xxhash64(F.lit(seed), "key"), groups).alias("_group"), "key",
        (F.col("words") * F.col("rows")).cast("double").alias("size"), (F.col("_rate") - F.col("_whole")).alias("share"),
        (F.col("words") * F.col("rows") > F.col("source_size") * LONG_SHARE).alias("_long"))
    long = materialize(_settle_in_turn(items.filter("_long")))
    others = items.filter("not _long").drop("_long")
    moved = (others.groupBy("_stratum").agg(F.sum("size").alias("_words")).join(long, "_stratum")
             .select("_stratum", (F.col("owed") / F.col("_words")).alias("_moved")))
    items = others.join(bounded_broadcast(moved), "_stratum", "left").withColumn(
        "share", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("share") + F.coalesce("_moved", F.lit(0.0))))).drop("_moved")
    draw = F.xxhash64(F.lit(seed), F.lit("kept back"), "key")
    kept_back = materialize(
        items.groupBy("_stratum", F.floor(F.log2("size")).alias("_class"), F.pmod(draw, F.lit(KEPT_BACK)).alias("_draw"))
        .agg(F.min(F.struct(draw.alias("draw"), "key", "size", "share")).alias("item"))
        .select("_stratum", "item.key", "item.size", "item.share"))
    items = items.join(kept_back, ["_stratum", "key"], "left_anti")
    level = materialize(_round_groups(items, seed))
    settled = level.select(F.explode("done").alias("d")).select("d.*")
    largest = sources.agg(F.max("_keys")).first()[0] or 1
    for _ in range(math.ceil(math.log(max(1, math.ceil(largest / FAN_IN)), FAN_IN) + 1e-9)):
        level = _round_groups(level.select("_stratum", F.floor(F.col("_group") / FAN_IN).alias("_group"), "rest.*"), seed)
        settled = settled.unionByName(level.select(F.explode("done").alias("d")).select("d.*"))
    last = _settle_in_turn(level.select("_stratum", "rest.key", "rest.size", "rest.share").unionByName(kept_back))
    last = last.unionByName(long).select(F.explode("done").alias("d")).select("d.*")
    plan = (planned.join(settled.unionByName(last), "key", "left")
            .select(F.col("key").alias("_key"), F.col("words").alias("size"), "source_size", "target",
                    (F.col("_whole") + F.coalesce("extra", F.lit(0))).alias("copies")))
    return keyed.join(plan, "_key").drop("_key", "_stratum")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the words that a 5:2:1 mix of their sources takes from each."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies", "source")
