"""From raw documents to training shards: one stage after the other, each over all that the last one kept.

Each stage takes (spark, docs, data_dir) and returns the documents that stay, with the
same columns. The last one adds the shard and the slot of each. Null and blank texts go in
the first stage. Rows that share doc_id and text count as one document from the second stage
on. Every stage returns an empty result for an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.decontamination import find_benchmark_passages
from martworks.llm.jaccard_join import near_duplicates
from martworks.llm.language import identify_language, learn_languages
from martworks.llm.mixing import mix_sources
from martworks.llm.rows import row_key, whole_row
from martworks.llm.sharding import shard_documents
from martworks.session import materialize
from martworks.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without letters."""
    # Without any labels, all texts together stand for one language, so that none with letters is lost.
    learned = learn_languages(docs) or learn_languages(docs.withColumn("lang", F.lit("any")))
    found = identify_language(docs, learned)
    return found.filter("lang_pred <> 'und'").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of documents that share 80 % of their five-word shingles."""
    classes = near_duplicates(docs, width=5, percent=80)
    first = classes.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("key"))).alias("first"))
    kept = docs.withColumn("_key", row_key("doc_id", "text")).join(
        first.select(F.col("first.key").alias("_key")), "_key", "left_semi")
    return kept.dropDuplicates(["_key"]).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, even with a few words replaced."""
    leaks = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return docs.withColumn("_key", row_key("doc_id", "text")).join(
        leaks.select(F.col("doc").alias("_key")), "_key", "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources share the words 5:2:1; at most three copies of one."""
    used = ["doc_id", "source", "text"]
    mixed = mix_sources(docs.select(*used, whole_row(docs, *used)))
    return mixed.select(*used, "row.*", F.explode(F.expr("array_repeat(0, copies)"))).select(*docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard and slot of each row; every shard holds the whole mixture."""
    return shard_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_by_source),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; what each one keeps is stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
