"""Credentials in documents, told apart from widely copied examples by who holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.rows import row_key
from martworks.llm.spans import SPAN, count_kind, match_spans, span_text
from martworks.session import materialize
from martworks.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "token")


def _pattern_spans(text: Column) -> Column:
    """Spans of assignments to a credential name, access keys and long hexadecimal runs."""
    return F.concat(match_spans(text, ASSIGN, "assign", lambda v: F.length(v) >= 6, value_group=2),
                    match_spans(text, ACCESS, "access"), match_spans(text, HEX, "hex"))


def _token_spans(text: Column, known: Column) -> Column:
    """Long runs that mix digits, small and capital letters and touch no known span."""
    mixed = match_spans(text, TOKEN, "token",
                        lambda v: v.rlike("[0-9]") & v.rlike("[a-z]") & v.rlike("[A-Z]"))
    return F.filter(mixed, lambda t: ~F.exists(known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))


def scan_secrets(docs: DataFrame, owner: str = "source", example_owners: int = 5) -> DataFrame:
    """One row per document: ``spans``, and ``live``, those that look like someone's own.

    Patterns find assignments, access keys and hexadecimal runs; they are always reported.
    Long mixed tokens are candidates only. Every candidate value is hashed, and the hashes
    are counted by distinct owners over the whole corpus. A value that ``example_owners``
    or more owners hold is a copied example. Any other value is live-looking, and a
    live-looking token is reported as well.

    Returns doc_id, ``spans`` and ``live``, both arrays of (start, end, kind, value). A
    null or empty text has no spans. A null owner counts as one owner. Equal rows get
    equal results. Columns other than doc_id, text and the owner are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = (docs.select("doc_id", F.col(owner).alias("owner"), row_key("doc_id", owner, "text").alias("key"),
                         text.alias("text"), _pattern_spans(text).alias("known"))
             .select("doc_id", "owner", "key", "known", _token_spans(F.col("text"), F.col("known")).alias("tokens")))
    found = materialize(found)
    candidates = (found.dropDuplicates(["key"])
                  .select("key", "owner", F.explode(F.concat("known", "tokens")).alias("span"))
                  .withColumn("value", F.xxhash64("span.value")))
    owners = (candidates.groupBy("value", "owner").agg(F.count("*").alias("n"))
              .groupBy("value").agg(F.count("*").alias("owners")))
    live = (candidates.join(owners.filter(F.col("owners") < example_owners), "value")
            .groupBy("key").agg(F.array_sort(F.collect_list("span")).alias("live")))
    live_spans = F.coalesce("live", F.array().cast(SPAN))
    return found.join(live, "key", "left").select(
        "doc_id", F.concat("known", F.filter(live_spans, lambda s: s["kind"] == "token")).alias("spans"),
        live_spans.alias("live"))


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "token")
    return scanned.select(
        "doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(span_text(known, KINDS), 256).alias("base_sha256"), span_text(F.col("spans"), KINDS).alias("spans"),
        span_text(F.col("live"), KINDS).alias("live"))
