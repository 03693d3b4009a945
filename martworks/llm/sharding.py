"""Shards that all hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.ranking import SLICES, with_rank
from martworks.llm.rows import row_key, stratum
from martworks.tables import read_table


def shard_documents(docs: DataFrame, n_shards: int = 8, seed: int = 0,
                    identity: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless position in the shard, from 0) to every row.

    Proportional stratified interleaving: rows are ranked in a seeded random order
    within their source, placed at their fractional rank, and the resulting sequence is
    cut into equal runs. Shards differ by at most one row, and each holds every
    source's share to within about one row. A source's ranks are shifted by a random
    fraction of one rank, so that many small sources do not meet at the same place.

    ``identity`` names the columns that tell rows apart; equal rows are interchangeable.
    A null source is a source of its own. Columns named ``shard`` or ``slot`` are replaced.
    An empty input gives an empty result.
    """
    rows = docs.drop("shard", "slot").withColumns({
        "_stratum": stratum(), "_order": F.xxhash64(F.lit(seed), row_key(*identity))})
    ranked = with_rank(rows, ["_stratum"], F.shiftrightunsigned("_order", 52).cast("int"), [F.col("_order")],
                       "_rank", "_of")
    shift = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_stratum"), 11) / F.lit(float(2**53))
    placed = ranked.withColumn("_place", (F.col("_rank") + shift) / F.col("_of"))
    dealt = with_rank(placed, [], F.least(F.floor(F.col("_place") * SLICES), F.lit(SLICES - 1)).cast("int"),
                      [F.col("_place"), F.col("_stratum")], "_at", "_all")
    return (dealt.withColumn("shard", F.expr(f"cast(_at * {n_shards} div _all as int)"))
            .withColumn("slot", F.expr(f"_at - (shard * _all + {n_shards - 1}) div {n_shards}"))
            .drop("_stratum", "_order", "_rank", "_of", "_place", "_at", "_all"))


def run_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, with sizes and text checksums.

    ``size`` is the text's UTF-8 length plus 1. A null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_documents(docs, identity=("doc_id", "text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
