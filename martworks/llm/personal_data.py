"""Personal data in documents, with the words that give a person away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.rows import row_key
from martworks.llm.spans import SPAN, count_kind, match_spans, redact, span_text
from martworks.operators.relational import bounded_broadcast
from martworks.session import materialize
from martworks.tables import read_table

# Each pattern starts where a run of its characters starts, and takes repeats without
# going back, so that long runs cost no more than their length.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NAME = r"\p{L}{3,}"
KINDS = ("email", "ip", "card", "phone", "term")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """12 to 19 digits with a right Luhn checksum."""
    digits = _digits(value)
    n = F.length(digits)

    def worth(i: Column) -> Column:
        d = F.substring(digits, n - i, 1).cast("int") * (i % 2 + 1)
        return F.when(d > 9, d - 9).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda s, i: s + worth(i))
    return F.when(n.between(12, 19), total % 10 == 0).otherwise(False)


def _is_address(value: Column) -> Column:
    """Every part is at most 255."""
    def small(part: Column) -> Column:
        part = F.ltrim(part, F.lit("0"))
        return (F.length(part) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255)

    return F.forall(F.split(value, r"\."), small)


def _entity_spans(text: Column) -> Column:
    """Spans of e-mail addresses, IPv4 addresses, card numbers and international phone numbers."""
    none = F.array().cast(SPAN)
    has_digit = text.rlike("[0-9]")
    return F.concat(
        F.when(text.contains("@"), match_spans(text, EMAIL, "email")).otherwise(none),
        F.when(has_digit, match_spans(text, IP, "ip", _is_address)).otherwise(none),
        F.when(has_digit, match_spans(text, CARD, "card", _is_card)).otherwise(none),
        F.when(text.contains("+"), match_spans(
            text, PHONE, "phone", lambda v: F.length(_digits(v)).between(9, 15))).otherwise(none))


def _nearby_terms(text: Column, entities: Column, reach: int) -> Column:
    """For each entity, the whole words within ``reach`` characters that are in no entity."""
    def shift(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda t: F.struct(
            (t["start"] + by).alias("start"), (t["end"] + by).alias("end"), t["kind"].alias("kind"),
            F.lower(t["value"]).alias("value")))

    def near(e: Column) -> Column:
        left = F.greatest(e["start"] - reach, F.lit(0))
        before = match_spans(F.substring(text, left + 1, e["start"] - left), NAME, "term")
        after = match_spans(F.substring(text, e["end"] + 1, F.lit(reach)), NAME, "term")
        whole = F.concat(shift(F.filter(before, lambda t: (t["start"] > 0) | (left == 0)), left),
                         shift(F.filter(after, lambda t: t["end"] < reach), e["end"]))
        free = F.filter(whole, lambda t: ~F.exists(entities, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
        return F.struct(F.xxhash64(e["value"]).alias("entity"), free.alias("terms"),
                        F.xxhash64(F.transform(free, lambda t: t["value"])).alias("context"))

    return F.transform(entities, near)


def _terms(text: Column) -> Column:
    """The distinct words of a text, in lower case."""
    return F.array_distinct(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(NAME), F.lit(0))), F.lower))


def _telling_places(docs: DataFrame, telling: DataFrame) -> DataFrame:
    """The places of ``telling`` words by ``key``, for each document (key, text) that has any."""
    lookup = bounded_broadcast(telling)
    # explode() would add a filter on the size of the list, for which Spark finds all words twice.
    words = (docs.withColumn("words", _terms(F.col("text")))
             .select("key", "text", F.explode_outer("words").alias("term")).join(lookup, "term"))
    if lookup is telling:
        held = (docs.join(words.groupBy("key").agg(F.collect_set("term").alias("terms")), "key")
                .dropDuplicates(["key"]))
    else:
        # Words are looked up where texts are read, so only texts with a telling word are shuffled.
        # Each text is kept once, not with every word; before collect_set Spark would leave this step out.
        held = (words.groupingSets([["key", "text"], ["key", "term"]], "key", "text", "term").agg(F.count("*"))
                .groupBy("key").agg(F.max("text").alias("text"), F.collect_list("term").alias("terms")))
    places = match_spans(F.col("text"), NAME, "term", lambda v: F.array_contains("terms", F.lower(v)))
    return materialize(held.select("key", F.transform(
        places, lambda t: t.withField("value", F.lower(t["value"]))).alias("places")))


def find_personal_data(docs: DataFrame, disclosure: float = 0.9, min_contexts: int = 3, reach: int = 40) -> DataFrame:
    """One row per document: doc_id, text and ``spans`` of personal data in it.

    Patterns find the protected entities: e-mail and IP addresses, card and phone numbers.
    A word can reveal an entity as well, such as the name of its owner. Over the whole
    corpus, the pointwise mutual information of word and entity, divided by the entity's
    own information, says how much of the entity the word discloses: 1 if the word occurs
    in no document without it. Words at or above ``disclosure`` are reported as ``term``
    wherever they stand, also in documents without the entity.

    Copies of one document prove nothing, so a word must accompany the entity in
    ``min_contexts`` different surroundings, which are the words within ``reach`` characters
    of the entity. Every mention counts for the words in its surroundings; for the other
    words of a document its mentions count once.

    A null or empty text has no spans. Equal rows get equal results. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    key = row_key("doc_id", "text")
    found = materialize(
        docs.select(key.alias("key"), text.alias("text"), _entity_spans(text).alias("entities"))
        .filter(F.size("entities") > 0)
        .select("key", "entities", _terms(F.col("text")).alias("words"),
                _nearby_terms(F.col("text"), F.col("entities"), reach).alias("near"))
        .dropDuplicates(["key"]))
    near = found.select("key", F.explode("near").alias("n")).select("key", "n.entity", "n.context", "n.terms")
    everything = float(docs.agg(F.count("*").alias("n")).first()["n"])
    own = F.log(F.lit(everything) / F.col("entity_docs"))
    # A disclosing word occurs in at most this many documents for each that it shares with the entity.
    spare = F.exp((1 - disclosure) * own) * (1 + 1e-9)
    seen = materialize(near.groupBy("entity").agg(
        F.count_distinct("key").alias("entity_docs"), F.count_distinct("context").alias("entity_contexts"))
        .filter((F.col("entity_contexts") >= min_contexts) & (own > 0))
        .select("entity", spare.alias("spare"), (spare * F.col("entity_docs")).alias("most")))
    most = seen.agg(F.max("most").alias("most")).first()["most"] or 0.0
    mentions = near.join(bounded_broadcast(seen), "entity")
    # Common words are ruled out by their document counts before they meet the entities.
    candidates = bounded_broadcast(mentions.select("key").distinct())
    wanted = found.join(candidates, "key", "left_semi").select(F.explode("words").alias("term")).distinct()
    uses = materialize(docs.select(F.explode(_terms(text)).alias("term")).groupBy("term")
                       .agg(F.count("*").alias("term_docs")).filter(F.col("term_docs") <= most)
                       .join(wanted, "term", "left_semi"))
    rare = (found.join(candidates, "key", "left_semi").select("key", F.explode("words").alias("term"))
            .join(uses.filter(F.col("term_docs") >= min_contexts), "term"))
    anywhere = (mentions.groupBy("key", "entity", "spare", "most").agg(F.min("context").alias("context")).join(rare, "key")
                .filter(F.col("term_docs") <= F.col("most")))
    beside = (mentions.select("key", "entity", "spare", "most", "context", F.explode("terms.value").alias("term"))
              .join(uses, "term").filter(F.col("term_docs") <= F.col("most")))
    telling = materialize(
        anywhere.unionByName(beside).groupBy("entity", "term", "spare", "term_docs")
        .agg(F.count_distinct("key").alias("together"), F.count_distinct("context").alias("contexts"))
        .filter((F.col("contexts") >= min_contexts) & (F.col("term_docs") <= F.col("together") * F.col("spare")))
        .select("term").distinct())
    places = _telling_places(docs.select(key.alias("key"), text.alias("text")), telling)
    none = F.array().cast(SPAN)
    marked = (docs.select("doc_id", "text", key.alias("key")).join(found.select("key", "entities"), "key", "left")
              .join(places, "key", "left").withColumn("entities", F.coalesce("entities", none)))
    free = F.filter("places", lambda t: ~F.exists("entities", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    return marked.select("doc_id", "text", F.concat("entities", F.coalesce(free, none)).alias("spans"))


def sanitise(docs: DataFrame, **settings: float) -> DataFrame:
    """doc_id and text, with each span of :func:`find_personal_data` generalised to its kind."""
    found = find_personal_data(docs, **settings)
    return found.select("doc_id", redact(F.col("text"), F.col("spans")).alias("text"))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(span_text(known, KINDS), 256).alias("base_sha256"), span_text(F.col("spans"), KINDS).alias("spans"))
