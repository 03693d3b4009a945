"""Column functions against hand-worked values, odd inputs included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martworks.functions import (
    age_group, blank_to_null, business_date, case_file_name, case_number_from_path, normalize_phone,
    parse_local_date, period_from_path, previous_period, snake_case, snake_case_expr, tenure_status,
)


def _one_col(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_normalize_phone(spark):
    raw = ["0812-345 678", "62 812 345", "+62 (21) 555-01", "(021) 555-01", "021-555", None, "8123", "(0 2 1)-9",
           "+6281"]
    got = _one_col(spark, raw, "p string", normalize_phone("p"))
    assert got == ["+62812345678", "+62812345", "+622155501", "(021)55501", "021555", None, "8123", "(021)9",
                   "+6281"]


def test_normalize_phone_is_idempotent_without_parenthesis(spark):
    raw = ["0812-345 678", "62 812 345", "+62 (21) 555-01", "021-555", "8123", "08"]
    once = _one_col(spark, raw, "p string", normalize_phone("p"))
    twice = _one_col(spark, once, "p string", normalize_phone("p"))
    assert once == twice


def test_blank_to_null(spark):
    raw = ["   ", "—", "-", "\tabc\n", " x ", None, " — "]
    assert _one_col(spark, raw, "s string", blank_to_null("s")) == [None, None, "-", "abc", "x", None, None]


def test_age_group(spark):
    births = [dt.date(2000, 12, 31), dt.date(2001, 1, 1), dt.date(1953, 6, 1), None, dt.date(1953, 1, 1),
              dt.date(1954, 1, 1)]
    got = _one_col(spark, births, "b date", age_group("b", dt.date(2018, 1, 1)))
    assert got == ["18-24", "Under 18", "Above 65", "Above 65", "Above 65", "55-64"]


def test_tenure_status(spark):
    as_of = dt.date(2025, 12, 31)
    joins = [as_of - dt.timedelta(days=d) for d in (29, 30, 89, 90, 364, 365)] + [None]
    got = _one_col(spark, joins, "j date", tenure_status("j", as_of))
    assert got == ["new", "recent", "recent", "active", "active", "loyal", "loyal"]


def test_parse_local_date(spark):
    raw = ["5 Nopember 2025", "—", "Mei 2025", "5 November 2025", "30 Februari 2025", "10 FEBRUARI 2024",
           "1 Januari  2023", None, "5 Nopember 2025 x", " 7 Desember 2020 ", "x Mei 2020"]
    got = _one_col(spark, raw, "s string", parse_local_date("s"))
    assert got == [dt.date(2025, 11, 5), None, None, dt.date(2025, 11, 5), None, dt.date(2024, 2, 10),
                   dt.date(2023, 1, 1), None, None, dt.date(2020, 12, 7), None]


def test_business_date_in_jakarta(spark):
    ts = [dt.datetime(2026, 3, 4, 17, 0), dt.datetime(2026, 3, 4, 16, 59, 59)]
    got = _one_col(spark, ts, "t timestamp_ntz", business_date("t", "Asia/Jakarta"))
    assert got == [dt.date(2026, 3, 5), dt.date(2026, 3, 4)]


def test_previous_period(spark):
    got = _one_col(spark, [dt.date(2025, 4, 10), dt.date(2026, 1, 5)], "d date", previous_period(F.col("d")))
    assert got == [dt.date(2025, 3, 1), dt.date(2025, 12, 1)]


def test_case_file_keys(spark):
    df = spark.createDataFrame([("2025-03/7_Pdt.G_2025_PN Xyz.pdf",)], "path string")
    row = df.select(case_number_from_path("path").alias("n"), period_from_path("path").alias("p")).first()
    assert row["n"] == "7/Pdt.G/2025/PN Xyz"
    assert row["p"] == dt.date(2025, 3, 1)
    back = spark.createDataFrame([(row["n"],)], "n string").select(case_file_name("n")).first()[0]
    assert back == "7_Pdt.G_2025_PN Xyz"


def test_snake_case(spark):
    assert snake_case("lenderCountYear") == "lender_count_year"
    assert snake_case("userID") == "user_i_d"
    got = _one_col(spark, ["lenderCountYear", "userID", "DisburseAmountTotal"], "k string", snake_case_expr("k"))
    assert got == ["lender_count_year", "user_i_d", "disburse_amount_total"]
