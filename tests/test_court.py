"""Court flow: ruling rules on made-up texts, HTML rules against planted pages."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martworks.plans import court
from martworks.sources.parts import read_parts
from martworks.tables import read_table

@pytest.mark.parametrize("text, want", [  # made-up texts, one rule each
    ("M E N G A D I L I :\n1. satu;\n2. dua;\n3. tiga;", "1. satu; 2. dua;"),
    ("M\u00a0E\u00a0N\u00a0G\u00a0A\u00a0D\u00a0I\u00a0L\u00a0I: a; b; c;", "a; b;"),
    ("Menetapkan: a; b;", ": a; b;"),
    ("MENGADILI: a; MENETAPKAN b; c;", "a; MENETAPKAN b;"),
    ("MENGADILI: only one;", None),
    ("MEMUTUSKAN: a; b;", None),
])
def test_verdict_takes_two_clauses(spark, text, want):
    frame = spark.createDataFrame([("p", text)], "path string, text string")
    assert court.ruling_verdict(frame).first()["keputusan"] == want


@pytest.mark.parametrize("text, want", [  # made-up texts, one rule each
    ("M\u00a0ahkamah Agung Republik Indonesia rest", " rest"),
    ("a\nDisclaimer x\nkepaniteraan@court.example\nend", "a\nend"),
    ("a\nDisclaimer without address\nend", "a\nDisclaimer without address\nend"),
    ("a\n b \nc", "a\nc"),
])
def test_boilerplate_goes(spark, text, want):
    frame = spark.createDataFrame([(text,)], "text string")
    assert frame.select(court.strip_boilerplate(frame["text"]).alias("t")).first()["t"] == want


def test_ruling_examples(spark):
    pages = spark.createDataFrame([  # made up for the test
        ("2025-03/7_Pdt.G_2025_PN Xyz.pdf", 1,
         "M a h k a m a h  A g u n g R e p u b l i k I n d o n e s i a\nDECISIONS.COURT.EXAMPLE\n"
         "Nama lengkap : Contoh Satu A\nTempat tinggal : Jalan Satu\nKota Dua\n7. Agama : X\n z \n"
         "M E N G A D I L I :\n1. aa;\n2. bb;\n3. cc;\nDisclaimer\nHubungi kepaniteraan@court.example x\n"),
        ("2025-03/7_Pdt.G_2025_PN Xyz.pdf", 2, "page two\nDisclaimer kepaniteraan@court.example\n"),
        ("2025-04/8_B_2025.pdf", 1, "MENETAPKAN: aa; bb;\n"),
        ("2025-04/9_B_2025.pdf", 1, None),
    ], "path string, page int, text string")
    texts = court.ruling_text(pages)
    assert texts.count() == 2
    f = court.prep_pdf_details(texts).orderBy("nomor_putusan").collect()
    assert f[0]["nomor_putusan"] == "7/Pdt.G/2025/PN Xyz"
    assert f[0]["putusan_ym"] == dt.date(2025, 3, 1)
    assert f[0]["nama_lengkap"] == "Contoh Satu"
    assert f[0]["tempat_tinggal"] == "Jalan Satu\nKota Dua"
    assert f[0]["keputusan"] == "1. aa; 2. bb;"
    assert f[1]["keputusan"] == ": aa; bb;"
    text = {r["path"]: r["text"] for r in texts.collect()}["2025-03/7_Pdt.G_2025_PN Xyz.pdf"]
    assert "page two" not in text and "Disclaimer" not in text and "\n z \n" not in text


# ---------------------------------------------------------------- planted HTML

DETAIL = """<html><body><h2><span id="title_pihak">Putusan</span></h2><table>
<tr><td class="text-right">Nomor</td><td> 12/Pid.B/2025/PN Abc </td></tr>
<tr><td class="text-right">Klasifikasi</td><td><a href="#">Pidana</a> <a href="#">Umum</a></td></tr>
<tr><td class="text-right">Catatan Amar</td><td>first</td></tr>
<tr><td class="text-right">Catatan Amar</td><td>second</td></tr>
<tr><td class="text-right">Status</td><td>ignored</td></tr>
<tr><td class="text-right">Tahun</td><td>2025</td></tr>
<tr><td class="text-right">Tanggal Register</td><td>30 Februari 2025</td></tr>
<tr><td class="text-right">Tanggal Musyawarah</td><td>5&nbsp;November 2025</td></tr>
<tr><td class="text-right">Tanggal Dibacakan</td><td>06 NOPEMBER 2025</td></tr>
<tr><td class="text-right">Panitera</td></tr>
</table><!-- <a href="/x/pdf/download_file">old</a> -->
<a href="/direktori/download_file/1/zip/9">zip</a><a href="/direktori/DOWNLOAD_FILE/1/PDF/9">pdf</a>
<a href="/download_file/pdf/2">second pdf</a></body></html>"""


def test_case_detail_fields_from_planted_page(spark):
    pages = spark.createDataFrame([  # made up for the test
        ("u1", dt.datetime(2025, 12, 1), DETAIL),
        ("u2", dt.datetime(2025, 12, 1), "<html><div class='error-page-wrapper'>x</div></html>"),
    ], "url string, fetched_at timestamp_ntz, html string")
    parsed = court.parse_case_pages(pages)
    rows = court.case_detail_fields(parsed).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["nomor_putusan"] == "12/Pid.B/2025/PN Abc"
    assert r["klasifikasi"] == "PidanaUmum"
    assert r["catatan_amar"] == "second"
    assert r["tahun"] == 2025
    assert r["tanggal_register"] is None
    assert r["tanggal_musyawarah"] == dt.date(2025, 11, 5)
    assert r["tanggal_dibacakan"] == dt.date(2025, 11, 6)
    assert r["putusan_ym"] == "2025-11"
    assert r["panitera"] is None
    assert r["pdf_link"] == "/direktori/DOWNLOAD_FILE/1/PDF/9"
    rejects = court.court_rejects(parsed, spark.createDataFrame(
        [("a.pdf", 1, None), ("a.pdf", 2, None)], "path string, page int, text string")).collect()
    assert sorted((r["item"], r["reason"]) for r in rejects) == [("a.pdf", "decode_failed"), ("u2", "no_record")]


LISTING = """<html><body><div id="tabs-1"><div class="entry-c"><strong><a href="/a?x=1&amp;y=2">A</a></strong>
<!-- <strong><a href="/commented">C</a></strong> --><script>var s='<strong><a href="/scripted">S</a></strong>';</script>
<a href="/outside-strong">O</a><strong><a href=' /spaced '>B</a></strong></div></div>
<div id="tabs-2"><div class="entry-c"><strong><a href="/other-tab">T</a></strong></div></div></body></html>"""


def test_listing_links_follow_the_selector(spark):
    pages = spark.createDataFrame([  # made up for the test
        (1, dt.datetime(2025, 1, 1), LISTING),
        (2, dt.datetime(2025, 1, 1), LISTING),
        (2, dt.datetime(2025, 1, 2), "<html>CAPTCHA required</html>"),
    ], "page bigint, saved_at timestamp_ntz, html string")
    got = [tuple(r) for r in court.listing_case_links(pages).orderBy("page", "position").collect()]
    assert got == [(1, 1, "/a?x=1&y=2"), (1, 2, " /spaced ")]
    valid = {(r["page"], r["saved_at"].day): (r["valid"], r["reason"]) for r in
             court.valid_listing_pages(pages).collect()}
    assert valid[(2, 2)] == (False, "captcha")
    pending = [tuple(r) for r in court.pending_listing_pages(pages, "https://h/idx", 3).orderBy("page").collect()]
    assert pending == [(1, "https://h/idx.html"), (2, "https://h/idx/page/2.html"), (3, "https://h/idx/page/3.html")]


def test_court_monthly_run_equals_month_by_month_job(spark, sf001, tmp_path):
    stored = court.case_details_by_month(court.case_detail_fields(court.parse_case_pages(
        read_table(spark, sf001, "case_pages"))), ingestion_time=court.F.lit(dt.datetime(2026, 1, 1)))
    stored = stored.cache()
    cols = court.CASE_COLUMNS
    one_pass = sorted(tuple(r) for r in court.court_monthly_run(stored).select(*cols).collect())
    job = sorted(tuple(r) for r in court.court_monthly_job(spark, stored, str(tmp_path / "t")).select(*cols).collect())
    assert one_pass == job


def test_court_flow_is_rerunnable(spark, sf001, tmp_path):
    pages, rulings = read_table(spark, sf001, "case_pages"), read_table(spark, sf001, "rulings")
    wh = str(tmp_path / "wh")
    first = court.court_flow(spark, pages, rulings, wh, dt.datetime(2026, 1, 1))
    from martworks.sources.store import latest_version
    prep1 = spark.read.parquet(latest_version(spark, first["prep_case_details"]))
    court.court_flow(spark, pages, rulings, wh, dt.datetime(2026, 1, 2))
    prep2 = spark.read.parquet(latest_version(spark, first["prep_case_details"]))
    assert prep1.count() == prep2.count() == prep1.select("nomor_putusan").distinct().count()
    assert prep2.count() == court.prep_case_details(court.case_details_by_month(court.case_detail_fields(
        court.parse_case_pages(pages)))).count()
    months = read_parts(spark, first["case_details_by_month"])
    assert months.count() == court.case_details_by_month(court.case_detail_fields(court.parse_case_pages(pages))).count()
    pdf = spark.read.parquet(latest_version(spark, first["prep_pdf_details"]))
    assert pdf.count() == court.ruling_text(rulings).count()
    rejects = read_parts(spark, first["rejects"])
    assert rejects.count() == court.court_rejects(court.parse_case_pages(pages), rulings).count()


def test_pages_of_a_month_may_land_in_parts(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "case_pages").where("hash(url) % 20 = 0").cache()
    rulings = read_table(spark, sf001, "rulings").limit(0)
    for half in (pages.where("hash(url) % 40 = 0"), pages.where("hash(url) % 40 <> 0"), pages.where("hash(url) % 40 = 0")):
        paths = court.court_flow(spark, half, rulings, str(tmp_path / "wh"), dt.datetime(2026, 1, 1))
    want = court.case_details_by_month(court.case_detail_fields(court.parse_case_pages(pages)))
    keys = ["url", "scrape_timestamp"]
    for stored in (read_parts(spark, paths["case_details_by_month"]), spark.read.parquet(paths["raw_case_details"])):
        assert sorted(map(tuple, stored.select(*keys).collect())) == sorted(map(tuple, want.select(*keys).collect()))


def py_refetch_changes(records: list[dict]) -> dict:
    """Brute force: per URL with several fetches, the fields whose fetched values are not all equal."""
    tracked = [c for c in court.CASE_COLUMNS if c not in ("scrape_timestamp", "putusan_ym")]
    by_url: dict = {}
    for r in records:
        by_url.setdefault(r["url"], []).append(r)
    out = {}
    for url, rows in by_url.items():
        if len(rows) < 2:
            continue
        changed = [c for c in tracked if len({repr(r[c]) for r in rows}) > 1]
        if changed:
            out[url] = (len(rows), changed)
    return out


def test_refetch_changes_small_rows(spark, sf001):
    fields = court.case_detail_fields(court.parse_case_pages(read_table(spark, sf001, "case_pages")))
    t = dt.datetime(2025, 2, 1, 8)
    base = {c: None for c in fields.columns}
    rows = []
    for url, n, change in (("u1", 3, {}), ("u2", 2, {"amar": "Tolak"}), ("u3", 1, {"panitera": "X"}),
                           ("u4", 2, {"pdf_link": "Unavailable"}), ("u5", 4, {"tahun": 2024})):
        for i in range(n):  # made up for the test: repeated fetches of one page
            r = dict(base, url=url, nomor_putusan=f"{url}/2025", amar="Kabul", tahun=2025, pdf_link="a.pdf",
                     scrape_timestamp=t + dt.timedelta(hours=i))
            if i == n - 1:
                r.update(change)
            rows.append(r)
    rows.append(dict(rows[-1], scrape_timestamp=t + dt.timedelta(days=9)))  # an exact repeat of the last fetch
    df = spark.createDataFrame(rows, fields.schema)
    got = {r["url"]: (r["fetches"], list(r["changed_fields"])) for r in court.case_page_refetch_changes(df).collect()}
    assert got == py_refetch_changes(rows)
    assert set(got) == {"u2", "u4", "u5"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refetch_changes_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fields = court.case_detail_fields(court.parse_case_pages(read_table(spark, data_dir, "case_pages")))
    records = [r.asDict() for r in fields.collect()]
    got = {r["url"]: (r["fetches"], list(r["changed_fields"])) for r in court.case_page_refetch_changes(fields).collect()}
    assert got == py_refetch_changes(records)


def test_checks_report_counts_planted_faults(spark, sf001):
    cases = court.prep_case_details(court.case_details_by_month(
        court.case_detail_fields(court.parse_case_pages(read_table(spark, sf001, "case_pages")))))
    pdf = court.prep_pdf_details(court.ruling_text(read_table(spark, sf001, "rulings")))
    one = cases.limit(1).collect()[0].asDict()
    # made up for the test: a repeated decision number and a row without a court
    extra = spark.createDataFrame([one, one | {"nomor_putusan": "X/1", "lembaga_peradilan": None}], cases.schema)
    rep = {(r["model"], r["column_name"], r["check_name"]): r["failures"]
           for r in court.court_checks_report(cases.unionByName(extra), pdf).collect()}
    assert rep[("prep_case_details", "nomor_putusan", "unique")] == 1
    assert rep[("prep_case_details", "lembaga_peradilan", "not_null")] == 1
    assert rep[("prep_case_details", "tahun", "not_null")] == 0
    want_dupes = pdf.groupBy("nomor_putusan").count().where("count > 1 AND nomor_putusan IS NOT NULL").count()
    assert rep[("prep_pdf_details", "nomor_putusan", "unique")] == want_dupes
    assert len(rep) == 12 + 1 + 4 + 1


def test_stored_cases_are_one_per_number(spark, sf001):
    stored = court.run_court_case_load(spark, sf001)
    numbers = court.run_prep_case_details(spark, sf001).select("nomor_putusan").distinct()
    assert stored.count() == numbers.count() == stored.join(numbers, "nomor_putusan", "left_semi").count()


def test_parsing_many_pages_takes_no_more_memory_than_a_few():
    page = "<span id='title_pihak'>x</span><table>" + "<tr><td class='text-right'>Amar</td><td>text</td></tr>" * 20 + "</table>"

    def peak(n: int) -> int:
        pages = pa.RecordBatch.from_pydict({"url": ["u"] * n, "fetched_at": [dt.datetime(2026, 1, 1)] * n, "html": [page] * n})
        tracemalloc.start()
        rows = sum(out.num_rows for out in court._case_rows(iter([pages])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == n
        return most

    peak(10)
    assert peak(1000) < 1.5 * peak(100)


def test_rejects_of_many_pages_keep_their_page_and_reason(spark):
    titled = "<span id='title_pihak'>x</span>"
    html = ["<p>gone</p>", titled, titled + "<a href='/download_file/pdf/1'>PDF</a>"]
    pages = spark.range(0, 150, 1, 1).select(
        F.col("id").cast("string").alias("url"), F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz").alias("fetched_at"),
        F.get(F.array(*map(F.lit, html)), F.col("id") % 3).alias("html"))
    rulings = spark.createDataFrame([], "path string, page int, text string")
    got = sorted((int(r["item"]), r["reason"]) for r in court.court_rejects(court.parse_case_pages(pages), rulings).collect())
    reasons = [["no_record"], ["missing_required", "no_pdf"], ["missing_required"]]
    assert got == [(i, reason) for i in range(150) for reason in reasons[i % 3]]
