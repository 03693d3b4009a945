"""Court decisions: saved listing pages, decision detail pages and decoded ruling texts.

* Listing pages are checked for error and captcha pages and their decision
  links are collected.
* Detail pages are parsed into fifteen labelled fields and a PDF link, typed,
  stored per decision month and reduced to one row per decision number.
* Ruling texts (one row per decoded page) are assembled per file, cleaned of
  watermarks and footers, and mined for the defendant's identity and the ruling.

HTML that needs element nesting is parsed in Python with ``mapInPandas``; all
other rules are native Spark expressions.
"""

from __future__ import annotations

import re
import string
from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.functions import blank_to_null, case_number_from_path, parse_local_date, period_from_path, trim_unicode
from martworks.operators.documents import (
    contains_marker, first_link, has_element, labelled_rows, parse_html, release, selector_links,
)
from martworks.operators.incremental import merge_since
from martworks.operators.quality import declared_checks, union_reports
from martworks.operators.relational import after_watermark, first_per_key, high_watermark, select_where, spread
from martworks.session import materialize, new_run_dir, ship_package
from martworks.sources.files import write_by_month
from martworks.sources.parts import merge_parts, read_parts
from martworks.sources.store import completed, write_table
from martworks.tables import read_table

# Markers of pages the site served instead of content, in the order they are reported.
BLOCK_MARKERS = ["error-page-wrapper", "maaf, terjadi kesalahan pada aplikasi", "captcha"]
# A listing save larger than this many bytes is a complete page.
COMPLETE_PAGE_BYTES = 200_000
# Listing URL prefix of the examples.
DEFAULT_LISTING_BASE = "https://decisions.court.example/direktori/index"
# Site host and clerk address printed on every ruling page of the examples.
DEFAULT_SITE = "decisions.court.example"
DEFAULT_MAIL = "kepaniteraan@court.example"
# Watermark printed at the top of each ruling page (letters may be spaced out).
WATERMARK = "Mahkamah Agung Republik Indonesia"
# Value of pdf_link when a decision page offers no PDF.
NO_PDF = "Unavailable"

# Labels of the detail table and the columns they fill.
CASE_LABELS = {
    "Nomor": "nomor_putusan", "Tingkat Proses": "tingkat_proses", "Klasifikasi": "klasifikasi",
    "Kata Kunci": "kata_kunci", "Tahun": "tahun", "Tanggal Register": "tanggal_register",
    "Lembaga Peradilan": "lembaga_peradilan", "Jenis Lembaga Peradilan": "jenis_lembaga_peradilan",
    "Hakim Ketua": "hakim_ketua", "Hakim Anggota": "hakim_anggota", "Panitera": "panitera", "Amar": "amar",
    "Catatan Amar": "catatan_amar", "Tanggal Musyawarah": "tanggal_musyawarah",
    "Tanggal Dibacakan": "tanggal_dibacakan",
}
# Free-text case fields whose blank or dash values become NULL.
CASE_TEXT_FIELDS = ["klasifikasi", "kata_kunci", "hakim_ketua", "hakim_anggota", "panitera", "amar",
                    "catatan_amar"]
# Fields a stored case row must have.
CASE_REQUIRED = ["nomor_putusan", "tahun", "tanggal_musyawarah", "tanggal_dibacakan", "putusan_ym"]
CASE_COLUMNS = ["nomor_putusan", "tingkat_proses", "klasifikasi", "kata_kunci", "tahun", "tanggal_register",
                "lembaga_peradilan", "jenis_lembaga_peradilan", "hakim_ketua", "hakim_anggota", "panitera", "amar",
                "catatan_amar", "tanggal_musyawarah", "tanggal_dibacakan", "pdf_link", "scrape_timestamp",
                "putusan_ym"]
RULING_FIELDS = ["nama_lengkap", "tempat_lahir", "umur_tanggal_lahir", "jenis_kelamin", "kebangsaan", "agama",
                 "pekerjaan", "tempat_tinggal"]


def processed_at() -> Column:
    return F.current_timestamp().alias("processed_at")


# ---------------------------------------------------------------- listing pages

def valid_listing_pages(listing: DataFrame) -> DataFrame:
    """Each save with its UTF-8 size, whether it is a real page, and the first block marker found."""
    reason = contains_marker(F.col("html"), BLOCK_MARKERS)
    return listing.select("page", "saved_at", F.octet_length("html").cast("bigint").alias("bytes"),
                          reason.isNull().alias("valid"), reason.alias("reason"))


def _in_listing(el) -> bool:
    return el.attrs.get("id") == "tabs-1"


def _entry(el) -> bool:
    return el.tag == "div" and "entry-c" in el.classes()


def _strong(el) -> bool:
    return el.tag == "strong"


def _listing_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    chain = (_in_listing, _entry, _strong)
    for pdf in batches:
        pages, positions, links = [], [], []
        for page, html in zip(pdf["page"], pdf["html"]):
            for i, link in enumerate(selector_links(html, chain), start=1):
                pages.append(page)
                positions.append(i)
                links.append(link)
        yield pd.DataFrame({"page": pd.Series(pages, dtype="int64"), "position": pd.Series(positions, dtype="int32"),
                            "link": pd.Series(links, dtype="object")})


def listing_case_links(listing: DataFrame) -> DataFrame:
    """Decision links (``#tabs-1 div.entry-c strong a``) of each page's latest save, if valid."""
    ship_package(listing.sparkSession)
    latest = first_per_key(listing.select("page", "saved_at", "html"), ["page"], [("saved_at", "desc")])
    valid = latest.where(contains_marker(F.col("html"), BLOCK_MARKERS).isNull())
    return valid.select("page", "html").mapInPandas(_listing_links, "page bigint, position int, link string")


def pending_listing_pages(listing: DataFrame, base: str = DEFAULT_LISTING_BASE, n: int = 0) -> DataFrame:
    """Pages (seen ones plus 1..``n``) with no save above the complete-page size."""
    spark = listing.sparkSession
    seen = listing.groupBy("page").agg(F.max(F.octet_length("html")).alias("largest"))
    expected = seen.select("page").unionByName(spark.range(1, n + 1).select(F.col("id").alias("page"))).distinct()
    done = seen.where(F.col("largest") > COMPLETE_PAGE_BYTES).select("page")
    todo = expected.join(done, "page", "left_anti")
    url = F.when(F.col("page") == 1, F.concat(F.lit(base), F.lit(".html"))).otherwise(
        F.concat(F.lit(base), F.lit("/page/"), F.col("page").cast("string"), F.lit(".html")))
    return todo.select(F.col("page").cast("bigint"), url.alias("url"))


# ---------------------------------------------------------------- decision detail pages

_PAIRS = "array<struct<label:string,value:string>>"


#: Pages parsed before their rows are handed on, so that a task's memory does not grow with the input.
PAGES_AT_ONCE = 64


def _case_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs_type = pa.list_(pa.struct([("label", pa.string()), ("value", pa.string())]))
    for whole in batches:
        for start in range(0, whole.num_rows, PAGES_AT_ONCE):
            batch = whole.slice(start, PAGES_AT_ONCE)
            titled, pairs, links = [], [], []
            for html in batch.column("html"):
                root = parse_html(html.as_py())
                t = has_element(root, "span", "title_pihak")
                titled.append(t)
                pairs.append([{"label": a, "value": b} for a, b in labelled_rows(root)] if t else [])
                links.append(first_link(root, "pdf", "download_file") if t else None)
                release(root)
            yield pa.RecordBatch.from_arrays(
                [batch.column("url"), batch.column("fetched_at"), pa.array(titled, pa.bool_()), pa.array(pairs, pairs_type),
                 pa.array(links, pa.string())], ["url", "fetched_at", "titled", "pairs", "pdf_link"])


def parse_case_pages(case_pages: DataFrame) -> DataFrame:
    """Parse every page once: ``titled``, its label/value pairs and its first PDF link."""
    ship_package(case_pages.sparkSession)
    return spread(case_pages.select("url", "fetched_at", "html")).mapInArrow(
        _case_rows, f"url string, fetched_at timestamp_ntz, titled boolean, pairs {_PAIRS}, pdf_link string")


def _label_value(label: str) -> Column:
    hits = F.filter("pairs", lambda p: p["label"] == F.lit(label))
    return F.try_element_at(hits, F.lit(-1))["value"]


def case_detail_fields(parsed: DataFrame, titled_only: bool = True) -> DataFrame:
    """Fifteen typed fields and the PDF link of every titled page (of every page, flagged, if not ``titled_only``)."""
    titled = parsed.where(F.col("titled")) if titled_only else parsed
    raw = titled.select("url", "fetched_at", "pdf_link", "titled",
                        *[_label_value(lbl).alias(col) for lbl, col in CASE_LABELS.items()])
    tahun = F.when(F.col("tahun").rlike(r"^\d+$"), F.col("tahun").try_cast("bigint"))
    typed = raw.withColumns({
        "tahun": tahun,
        **{c: parse_local_date(c) for c in CASE_LABELS.values() if "tanggal" in c},
    })
    return typed.select(
        "url", *[c for c in CASE_COLUMNS if c not in ("pdf_link", "scrape_timestamp", "putusan_ym")],
        F.coalesce("pdf_link", F.lit(NO_PDF)).alias("pdf_link"), F.col("fetched_at").alias("scrape_timestamp"),
        F.date_format("tanggal_dibacakan", "yyyy-MM").alias("putusan_ym"),
        *([] if titled_only else ["titled"]))


def _missing_required() -> Column:
    cond = F.lit(False)
    for c in CASE_REQUIRED:
        cond = cond | F.col(c).isNull()
    return cond


def case_details_by_month(fields: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """Stored case rows: those with every required field, stamped with the load time."""
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    return select_where(fields, ~_missing_required(), [*fields.columns, stamp.alias("ingestion_timestamp")])


CASE_ORDER = [("ingestion_timestamp", "desc"), ("scrape_timestamp", "desc"), ("url", "asc")]


def clean_case_fields(df: DataFrame) -> DataFrame:
    return df.withColumns({c: blank_to_null(c) for c in CASE_TEXT_FIELDS})


def prep_case_details(stored: DataFrame) -> DataFrame:
    """One cleaned row per decision number; the newest ingestion wins."""
    best = first_per_key(stored, ["nomor_putusan"], CASE_ORDER)
    return clean_case_fields(best).select(*CASE_COLUMNS, "ingestion_timestamp", processed_at())


def passed_watermarks(rows: DataFrame, batch_col: str, mark_col: str) -> DataFrame:
    """Rows at or after the watermark their batch would see in an in-order replay.

    The watermark of batch B is the greatest ``mark_col`` of all batches before B
    (what a target loaded batch by batch holds). Batch maxima are one row per
    batch, a small table; a running max over it gives every batch's watermark.
    """
    maxima = rows.groupBy(batch_col).agg(F.max(mark_col).alias("_batch_max"))
    w = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = maxima.select(batch_col, F.max("_batch_max").over(w).alias("_mark"))
    return (rows.join(F.broadcast(marks), batch_col)
            .where(F.col("_mark").isNull() | (F.col(mark_col) >= F.col("_mark"))).drop("_mark"))


def court_monthly_run(stored: DataFrame) -> DataFrame:
    """The prepared case table after merging every decision month in ascending order.

    Month M takes its rows at or after the target's greatest decision date,
    keeps the newest row per number and overwrites by number, so a number seen
    in two months keeps its later month's row. Computed in one pass with
    :func:`passed_watermarks`; :func:`court_monthly_job` runs it month by month.
    """
    # The watermarks and the filter both read the case rows; parse the pages once.
    passed = passed_watermarks(materialize(stored), "putusan_ym", "tanggal_dibacakan")
    passed = passed.withColumn("_month", F.to_date(F.concat("putusan_ym", F.lit("-01"))))
    best = first_per_key(passed, ["nomor_putusan"], [("_month", "desc")] + CASE_ORDER)
    return clean_case_fields(best).select(*CASE_COLUMNS, "ingestion_timestamp", processed_at())


def court_monthly_job(spark: SparkSession, stored: DataFrame, target_dir: str) -> DataFrame:
    """Merge month after month into a persisted target; a stopped run resumes at the next month.

    Each month M: take its rows at or after the target's greatest decision date,
    keep the newest row per number, overwrite by number, and write the target
    to ``target_dir/ym=M``. Months whose folder is complete are skipped on a
    rerun. A month without rows is no input. Returns the final target.
    """
    months = [r[0] for r in stored.select("putusan_ym").distinct().orderBy("putusan_ym").collect()]
    target = None
    for m in months:
        path = f"{target_dir}/ym={m}"
        if not completed(spark, path):
            batch = clean_case_fields(stored.where(F.col("putusan_ym") == m)).select(*CASE_COLUMNS, "url",
                                                                                     "ingestion_timestamp")
            merged = merge_since(target, batch, ["nomor_putusan"], "tanggal_dibacakan", inclusive=True,
                                 order=CASE_ORDER)
            write_table(merged.select(*CASE_COLUMNS, "url", "ingestion_timestamp"), path)
        target = spark.read.parquet(path)
    if target is None:
        return spark.createDataFrame([], stored.select(*CASE_COLUMNS, "ingestion_timestamp").schema).select(
            "*", processed_at())
    return target.select(*CASE_COLUMNS, "ingestion_timestamp", processed_at())


def case_page_refetch_changes(fields: DataFrame) -> DataFrame:
    """Decision pages fetched more than once whose extracted fields differ between fetches.

    ``fields`` is :func:`case_detail_fields` output, one row per titled fetch.
    A field changed when its fetches disagree: two different values, or a
    value on some fetches and NULL on others. This is one aggregate per URL of
    minima, maxima and counts, which Spark combines map-side, so a page fetched
    very often reaches the reducer as a handful of partial rows.
    """
    tracked = [c for c in CASE_COLUMNS if c not in ("scrape_timestamp", "putusan_ym")]
    aggs = [F.count(F.lit(1)).alias("fetches"), F.min("scrape_timestamp").alias("first_fetched_at"),
            F.max("scrape_timestamp").alias("last_fetched_at"),
            F.max_by("nomor_putusan", "scrape_timestamp").alias("nomor_putusan")]
    for c in tracked:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    per_url = fields.groupBy("url").agg(*aggs)
    changed = F.filter(F.array(*[
        F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
               | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("fetches"))), F.lit(c))
        for c in tracked]), lambda x: x.isNotNull())
    out = per_url.where(F.col("fetches") > 1).select(
        "url", "nomor_putusan", F.col("fetches").cast("bigint").alias("fetches"), "first_fetched_at",
        "last_fetched_at", changed.alias("changed_fields"))
    return out.where(F.size("changed_fields") > 0)


def court_checks_report(prep_cases: DataFrame, pdf_details: DataFrame) -> DataFrame:
    """Declared checks of the two prepared court tables, one row per (model, column, check)."""
    return union_reports([
        declared_checks(prep_cases, "prep_case_details",
                        ["nomor_putusan", "tingkat_proses", "tahun", "lembaga_peradilan", "jenis_lembaga_peradilan",
                         "tanggal_musyawarah", "tanggal_dibacakan", "pdf_link", "scrape_timestamp", "putusan_ym",
                         "ingestion_timestamp", "processed_at"], ["nomor_putusan"]),
        declared_checks(pdf_details, "prep_pdf_details",
                        ["nomor_putusan", "putusan_ym", "ingestion_timestamp", "processed_at"], ["nomor_putusan"]),
    ])


def court_decision_monthly_counts(prep: DataFrame) -> DataFrame:
    """Decisions, and those with a PDF, per month, court type and classification."""
    return prep.groupBy("putusan_ym", "jenis_lembaga_peradilan", "klasifikasi").agg(
        F.count(F.lit(1)).alias("decisions"), F.count_if(F.col("pdf_link") != NO_PDF).alias("with_pdf"))


def judge_case_load(prep: DataFrame) -> DataFrame:
    """Decisions per presiding judge and year, with the number of courts they sat in."""
    return (prep.where(F.col("hakim_ketua").isNotNull())
            .groupBy("hakim_ketua", F.year("tanggal_dibacakan").alias("year"))
            .agg(F.count(F.lit(1)).alias("decisions"), F.count_distinct("lembaga_peradilan").alias("courts")))


# ---------------------------------------------------------------- ruling texts

def _spaced(word: str) -> str:
    """Pattern matching ``word`` with any white space (or none) between its letters."""
    letters = [re.escape(ch) for ch in word if not ch.isspace()]
    return r"\s*".join(letters)


def assemble_rulings(rulings: DataFrame) -> DataFrame:
    """One row per ruling file: ``text`` (pages in order, each followed by a newline) and ``failed``.

    A file with any undecoded page is marked failed. Pages of a file are
    gathered in one group; a file is the natural unit of the text.
    """
    per_file = rulings.groupBy("path").agg(
        F.count_if(F.col("text").isNull()).alias("_nulls"),
        F.array_sort(F.collect_list(F.struct("page", "text"))).alias("_pages"))
    text = F.array_join(F.transform("_pages", lambda p: F.concat(p["text"], F.lit("\n"))), "")
    return per_file.select("path", (F.col("_nulls") > 0).alias("failed"),
                           F.when(F.col("_nulls") == 0, text).alias("text"))


def strip_boilerplate(text: Column, site: str = DEFAULT_SITE, mail: str = DEFAULT_MAIL) -> Column:
    """Remove watermark, site host, the disclaimer footer onward, and stray single-letter lines.

    The footer rule is greedy: everything from the first disclaimer to the last
    newline after the last clerk address goes, later pages included.
    """
    out = F.regexp_replace(text, r"(?iuU)" + _spaced(WATERMARK), "")
    out = _drop_footer(F.regexp_replace(out, r"(?iu)" + re.escape(site), ""), mail)
    return F.regexp_replace(out, r"(?U)\n\s*[a-zA-Z]\s*\n", "\n")


def _drop_footer(text: Column, mail: str) -> Column:
    """Cut from the first disclaimer to the last newline, if the clerk's address lies between them."""
    small = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    begin = F.instr(small, "disclaimer")
    address = F.instr(F.substring(small, begin, F.length(small)), mail.lower())
    end = F.length(text) - F.instr(F.reverse(text), "\n") + 1
    whole = (begin > 0) & (address > 0) & text.contains("\n") & (end > begin + address + len(mail) - 2)
    return F.when(whole, F.concat(F.substring(text, F.lit(1), begin - 1),
                                  F.substring(text, end + 1, F.length(text)))).otherwise(text)


def ruling_text(rulings: DataFrame, site: str = DEFAULT_SITE, mail: str = DEFAULT_MAIL) -> DataFrame:
    """Cleaned text of each fully decoded ruling file."""
    files = assemble_rulings(rulings).where(~F.col("failed"))
    return files.select("path", strip_boilerplate(F.col("text"), site, mail).alias("text"))


def _finish(value: Column) -> Column:
    """Strip, then drop a final lone letter that follows white space."""
    return F.regexp_replace(trim_unicode(value), r"(?U)\s+[a-zA-Z]$", "")


def _first_line_after(label_pattern: str) -> str:
    return r"(?iudU)(?:" + label_pattern + r")\s*\w*:\s*(.*)"


# Field patterns: the label, optional word characters, a colon, then the rest of the line.
FIELD_LABELS = {
    "nama_lengkap": r"Nama|Nama lengkap",
    "tempat_lahir": r"Tempat lahir",
    "umur_tanggal_lahir": r"Umur/\s*Tanggal lahir",
    "jenis_kelamin": r"Jenis kelamin",
    "kebangsaan": r"Kebangsaan|Kewarganegaraan",
    "agama": r"Agama",
    "pekerjaan": r"Pekerjaan",
}


def _after(text: Column, heading: str) -> Column:
    """What follows the first match of ``heading``; NULL without one."""
    return F.get(F.split(text, heading, 2), F.lit(1))


def _extract(text: Column, pattern: str) -> Column:
    return _finish(F.get(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), F.lit(0)))


def _address(text: Column) -> Column:
    """The lines between the address label, with one separator before its colon, and the religion label."""
    parts = F.split(_after(text, r"(?iuU)Tempat tinggal[\s\w*|]:"), r"(?iuU)(?:\d+\.\s*)?Agama", 2)
    return F.when(F.size(parts) == 2, _finish(F.get(parts, F.lit(0))))


def verdict(text: Column) -> Column:
    """First two clauses after MENGADILI (colon consumed), else after MENETAPKAN (colon kept)."""
    def clauses(rest: Column) -> Column:
        two = F.concat(F.substring_index(rest, ";", 2), F.lit(";"))
        return F.when(F.size(F.split(rest, ";")) > 2, trim_unicode(F.regexp_replace(two, r"(?U)\s+", " ")))

    return F.coalesce(clauses(_after(text, r"(?iuU)" + _spaced("MENGADILI") + r"\s*:")),
                      clauses(_after(text, r"(?iuU)" + _spaced("MENETAPKAN"))))


def ruling_fields(texts: DataFrame, keep=()) -> DataFrame:
    """Defendant identity fields of each cleaned ruling, with case number and month from the path."""
    t = F.col("text")
    return texts.select(
        "path", case_number_from_path("path").alias("nomor_putusan"), period_from_path("path").alias("putusan_ym"),
        *[_extract(t, _first_line_after(p)).alias(c) for c, p in FIELD_LABELS.items()],
        _address(t).alias("tempat_tinggal"), *keep)


def ruling_verdict(texts: DataFrame) -> DataFrame:
    return texts.select("path", verdict(F.col("text")).alias("keputusan"))


def prep_pdf_details(texts: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """Extracted fields and verdict per ruling file, blank and dash values as NULL.

    Fields and verdict come from the same cleaned text, so both are one
    projection of it rather than a join.
    """
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    fields = ruling_fields(texts.withColumn("keputusan", verdict(F.col("text"))), keep=["keputusan"])
    cleaned = fields.withColumns({c: blank_to_null(c) for c in RULING_FIELDS + ["keputusan"]})
    return cleaned.select("nomor_putusan", "putusan_ym", *RULING_FIELDS, "keputusan",
                          stamp.alias("ingestion_timestamp"), processed_at())


def merge_pdf_details(target: DataFrame | None, source: DataFrame) -> DataFrame:
    """Incremental load: rows with a month strictly after the stored one, merged by number."""
    return merge_since(target, source, ["nomor_putusan"], "putusan_ym", inclusive=False)


def case_ruling_join(prep_cases: DataFrame, pdf_details: DataFrame) -> DataFrame:
    """Each decision's page metadata with the fields of its ruling file(s)."""
    cases = prep_cases.select("nomor_putusan", "tanggal_dibacakan", "klasifikasi", "amar")
    rulings = pdf_details.select("nomor_putusan", "putusan_ym", "nama_lengkap", "keputusan")
    return cases.join(rulings, "nomor_putusan").select(
        "nomor_putusan", "tanggal_dibacakan", "klasifikasi", "amar", "putusan_ym", "nama_lengkap", "keputusan",
        (F.col("putusan_ym") == F.trunc("tanggal_dibacakan", "month")).alias("month_matches"))


def court_rejects(parsed: DataFrame, rulings: DataFrame) -> DataFrame:
    """Everything the court flows could not turn into records, with a reason (duplicates kept).

    Page reasons come from one projection over the parsed pages, so the HTML is
    parsed once: ``no_record`` (no title), ``no_pdf`` and ``missing_required``
    (a page may give both). Ruling files with an undecoded page give
    ``decode_failed`` once per file.
    """
    fields = case_detail_fields(parsed, titled_only=False)
    reasons = F.filter(F.array(
        F.when(~F.col("titled"), F.lit("no_record")),
        F.when(F.col("titled") & (F.col("pdf_link") == NO_PDF), F.lit("no_pdf")),
        F.when(F.col("titled") & _missing_required(), F.lit("missing_required"))), lambda r: r.isNotNull())
    pages = fields.select(F.lit("case_page").alias("source"), F.col("url").alias("item"),
                          F.explode(reasons).alias("reason"))
    failed = (rulings.where(F.col("text").isNull()).select("path").distinct()
              .select(F.lit("ruling").alias("source"), F.col("path").alias("item"),
                      F.lit("decode_failed").alias("reason")))
    return pages.unionByName(failed)


def court_rulings_monthly_run(spark, cases: DataFrame, details: DataFrame, warehouse: str) -> DataFrame:
    """Store ruling details by month and merge those due into the stored table, which is returned.

    A month is merged once it has both cases and rulings, together with the months before
    it that were still waiting. Rulings after the last such month wait for a later run. A
    decision filed under several months keeps the row of the latest one merged.

    All months due are merged in one step that leaves the table as it was if it is stopped
    (:mod:`martworks.sources.parts`). Running stored months again changes nothing, and an
    input without rows is no error. ``cases`` has ``putusan_ym`` as text, ``details`` as a date.
    """
    raw, target = f"{warehouse}/raw_pdf_details", f"{warehouse}/prep_pdf_details"
    write_by_month(details.where("putusan_ym is not null"), raw)
    loaded = spark.read.schema(details.schema).parquet(raw).select(*details.columns)
    stored = read_parts(spark, target)
    merged = None if stored is None else high_watermark(stored, "putusan_ym")
    complete = loaded.select("putusan_ym").distinct().join(
        cases.select(F.to_date(F.concat("putusan_ym", F.lit("-01"))).alias("putusan_ym")), "putusan_ym", "left_semi")
    last = high_watermark(complete, "putusan_ym")
    if last is not None:
        due = after_watermark(loaded, "putusan_ym", merged, inclusive=False).where(F.col("putusan_ym") <= F.lit(last))
        merge_parts(spark, first_per_key(due, ["nomor_putusan"], [("putusan_ym", "desc")]), ["nomor_putusan"], target, "putusan_ym")
        stored = read_parts(spark, target)
    return loaded.limit(0) if stored is None else stored.select(*details.columns)


def court_decision_lag(cases: DataFrame, files: DataFrame) -> DataFrame:
    """Days from register to reading and from reading to publication, per court and month of reading.

    A decision is published on the day of its earliest ruling file; later files are
    corrections. Means and exact medians leave out decisions without the date in question,
    and are NULL if none has it. Lags may be negative.
    """
    published = (files.where(F.col("path").endswith(".pdf"))
                 .groupBy(case_number_from_path("path").alias("nomor_putusan"))
                 .agg(F.to_date(F.min("published_at")).alias("_published")))
    lags = cases.join(published, "nomor_putusan", "left").select(
        "lembaga_peradilan", "putusan_ym", "_published", F.datediff("tanggal_dibacakan", "tanggal_register").alias("_reading"),
        F.datediff("_published", "tanggal_dibacakan").alias("_publication"))
    return lags.groupBy("lembaga_peradilan", "putusan_ym").agg(
        F.count("*").alias("decisions"), F.avg("_reading").alias("avg_days_to_reading"),
        F.median("_reading").alias("median_days_to_reading"), F.count("_published").alias("published"),
        F.avg("_publication").alias("avg_days_to_publication"), F.median("_publication").alias("median_days_to_publication"))


# ---------------------------------------------------------------- jobs over a data folder

def _fields(spark, data_dir):
    return case_detail_fields(parse_case_pages(read_table(spark, data_dir, "case_pages")))


def _stored(spark, data_dir):
    return case_details_by_month(_fields(spark, data_dir))


def _texts(spark, data_dir):
    return ruling_text(read_table(spark, data_dir, "rulings"))


def run_valid_listing_pages(spark, data_dir):
    return valid_listing_pages(read_table(spark, data_dir, "listing_pages"))


def run_listing_case_links(spark, data_dir):
    return listing_case_links(read_table(spark, data_dir, "listing_pages"))


def run_pending_listing_pages(spark, data_dir):
    return pending_listing_pages(read_table(spark, data_dir, "listing_pages"))


def run_case_detail_fields(spark, data_dir):
    return _fields(spark, data_dir)


def run_case_details_by_month(spark, data_dir):
    return _stored(spark, data_dir)


def run_prep_case_details(spark, data_dir):
    return prep_case_details(_stored(spark, data_dir))


def run_court_monthly_run(spark, data_dir):
    return court_monthly_run(_stored(spark, data_dir))


def run_court_decision_monthly_counts(spark, data_dir):
    return court_decision_monthly_counts(prep_case_details(_stored(spark, data_dir)))


def run_judge_case_load(spark, data_dir):
    return judge_case_load(prep_case_details(_stored(spark, data_dir)))


def run_ruling_text(spark, data_dir):
    return _texts(spark, data_dir)


def run_ruling_fields(spark, data_dir):
    return ruling_fields(_texts(spark, data_dir))


def run_ruling_verdict(spark, data_dir):
    return ruling_verdict(_texts(spark, data_dir))


def run_prep_pdf_details(spark, data_dir):
    return prep_pdf_details(_texts(spark, data_dir))


def run_case_ruling_join(spark, data_dir):
    return case_ruling_join(prep_case_details(_stored(spark, data_dir)), prep_pdf_details(_texts(spark, data_dir)))


def run_court_rejects(spark, data_dir):
    return court_rejects(parse_case_pages(read_table(spark, data_dir, "case_pages")),
                         read_table(spark, data_dir, "rulings"))


def run_case_page_refetch_changes(spark, data_dir):
    """Decision pages fetched more than once whose extracted fields changed."""
    return case_page_refetch_changes(_fields(spark, data_dir))


def run_court_checks_report(spark, data_dir):
    """Declared not-null and unique checks of the prepared case and ruling tables.

    Each table is read by several checks, so it is computed once (pages parsed,
    texts cleaned) into the checkpoint folder first.
    """
    return court_checks_report(materialize(prep_case_details(_stored(spark, data_dir))),
                               materialize(prep_pdf_details(_texts(spark, data_dir))))


def run_pdf_detail_duplicates(spark, data_dir):
    """Decision numbers that occur on more than one prepared ruling row (a ruling filed under two months)."""
    from martworks.operators.quality import check_unique

    return check_unique(prep_pdf_details(_texts(spark, data_dir)), "prep_pdf_details", "nomor_putusan")


# ---------------------------------------------------------------- the persisted court flow

def court_flow(spark: SparkSession, case_pages: DataFrame, rulings: DataFrame, warehouse: str,
               load_time=None) -> dict:
    """Run the court flow into ``warehouse`` and return the paths of its tables.

    1. Parse decision pages; store the case rows in parts by decision month and
       rebuild the raw case table from them, partitioned by month of the decision
       date. A page fetched later joins the stored ones of its month, and a fetch
       that lands again replaces itself.
    2. Merge the rows at or after the stored decision-date watermark into the
       prepared case table (newest ingestion per number wins).
    3. Assemble and clean ruling texts, extract their fields and merge the files
       of months after the stored one into the prepared ruling table.
    4. Store everything that gave no record in the reject table, once per page or file.

    Prepared tables are versioned folders (``version=<n>``): a merge reads the
    current version while writing the next, and a failed run leaves the
    current version in place.
    """
    from martworks.plans.layouts import store_model
    from martworks.sources.store import latest_version

    stamp = F.lit(load_time).cast("timestamp") if load_time is not None else F.current_timestamp()
    parsed = materialize(parse_case_pages(case_pages))
    fields = case_detail_fields(parsed)
    stored = case_details_by_month(fields, stamp)
    paths = {name: f"{warehouse}/{name}" for name in
             ("case_details_by_month", "raw_case_details", "prep_case_details", "prep_pdf_details", "rejects")}
    merge_parts(spark, stored, ["url", "scrape_timestamp"], paths["case_details_by_month"], "putusan_ym")
    months = read_parts(spark, paths["case_details_by_month"])
    if months is None:
        months = stored.limit(0)
    store_model(months.select(*stored.columns), "case_details", paths["raw_case_details"], dynamic=False)

    def next_version(root):
        cur = latest_version(spark, root)
        n = 0 if cur is None else int(cur.rsplit("=", 1)[1]) + 1
        return cur, f"{root}/version={n:06d}"

    cur, nxt = next_version(paths["prep_case_details"])
    target = spark.read.parquet(cur).select(*CASE_COLUMNS, "url", "ingestion_timestamp") if cur else None
    fresh = clean_case_fields(months.select(*CASE_COLUMNS, "url", "ingestion_timestamp"))
    merged = merge_since(target, fresh, ["nomor_putusan"], "tanggal_dibacakan", inclusive=True, order=CASE_ORDER)
    store_model(merged.withColumn("processed_at", F.current_timestamp()), "prep_case_details", nxt)

    cur, nxt = next_version(paths["prep_pdf_details"])
    pdf = prep_pdf_details(ruling_text(rulings), stamp)
    target = spark.read.schema(pdf.schema).parquet(cur).select(*pdf.columns) if cur else None
    store_model(merge_pdf_details(target, pdf), "prep_pdf_details", nxt)

    merge_parts(spark, court_rejects(parsed, rulings).withColumn("recorded_at", F.current_timestamp()),
                ["source", "item"], paths["rejects"], "source")
    return paths


def run_court_case_load(spark, data_dir):
    """Store cases, rulings and rejects of all pages and texts; returns the stored prepared cases."""
    from martworks.sources.store import latest_version

    paths = court_flow(spark, read_table(spark, data_dir, "case_pages"), read_table(spark, data_dir, "rulings"),
                       new_run_dir(spark, "court"))
    return spark.read.parquet(latest_version(spark, paths["prep_case_details"]))


def run_court_decision_lag(spark, data_dir):
    """How long courts take to read decisions and to publish them."""
    return court_decision_lag(prep_case_details(_stored(spark, data_dir)), read_table(spark, data_dir, "ruling_files"))


def run_court_rulings_monthly_run(spark, data_dir):
    """Load all ruling months into a new warehouse; returns the merged details."""
    details = prep_pdf_details(_texts(spark, data_dir))
    return court_rulings_monthly_run(spark, _stored(spark, data_dir), details, new_run_dir(spark, "court-rulings"))
