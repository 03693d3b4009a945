"""Readers and writers: change windows, optional periods, documents, month datasets, declared tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from martworks.operators.documents import decode_documents
from martworks.plans import court
from martworks.sources.files import (
    TableSpec, append_conformed, column_descriptions, extract_changes, refresh, scan_documents, scan_optional_period, write_by_month,
)


def test_change_window_bounds(spark):
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [("a", start), ("b", end), ("c", start - dt.timedelta(microseconds=1)), ("d", end - dt.timedelta(seconds=1))]
    df = spark.createDataFrame(rows, "k string, updated_at timestamp_ntz")
    got = sorted((r["k"], r["run_date"]) for r in extract_changes(df, ["k"], start, end).collect())
    assert got == [("a", dt.date(2025, 1, 2)), ("d", dt.date(2025, 1, 2))]


def test_optional_period(spark, tmp_path):
    root = str(tmp_path / "cases")
    assert scan_optional_period(spark, root, "2025-01") is None
    spark.createDataFrame([], "a int").write.parquet(f"{root}/2025-02")
    assert scan_optional_period(spark, root, "2025-02") is None
    spark.createDataFrame([(1,)], "a int").write.parquet(f"{root}/2025-03")
    assert scan_optional_period(spark, root, "2025-03").count() == 1


def test_documents_decode_into_rulings(spark, tmp_path):
    folder = tmp_path / "docs" / "2025-03"
    folder.mkdir(parents=True)
    # made-up documents for the test: pages separated by form feeds
    (folder / "7_Pdt.G_2025_PN Xyz.pdf").write_bytes("Nama : Contoh\fMENGADILI: a; b;".encode())
    (folder / "8_B_2025.pdf").write_bytes(b"\xff\xfe broken")
    (folder / "notes.txt").write_bytes(b"ignored")
    docs = scan_documents(spark, str(tmp_path / "docs"), "2025-03")
    assert docs.count() == 2
    pages = decode_documents(docs, lambda b: b.decode("utf-8").split("\f"))
    texts = court.ruling_text(pages)
    fields = court.prep_pdf_details(texts).collect()
    assert len(fields) == 1 and fields[0]["nomor_putusan"] == "7/Pdt.G/2025/PN Xyz"
    assert fields[0]["keputusan"] == "a; b;" and fields[0]["nama_lengkap"] == "Contoh"
    failed = pages.where("text is null").select("path").collect()
    assert len(failed) == 1 and failed[0]["path"].endswith("8_B_2025.pdf")


def test_write_by_month_replaces_only_written_months(spark, tmp_path):
    path = str(tmp_path / "by_month")
    df = spark.createDataFrame([("a", "2025-01"), ("b", "2025-02")], "k string, putusan_ym string")
    write_by_month(df, path)
    write_by_month(spark.createDataFrame([("c", "2025-02")], "k string, putusan_ym string"), path)
    got = sorted((r["k"], r["putusan_ym"]) for r in spark.read.parquet(path).collect())
    assert got == [("a", "2025-01"), ("c", "2025-02")]


def test_declared_table_append_and_refresh(spark, tmp_path):
    spec = TableSpec(f"t_{uuid.uuid4().hex[:8]}", {"k": ("string", True, "key"), "v": ("bigint", False, "value"),
                                                   "d": ("date", True, "day")}, partition_by=["d"], cluster_by=["k"])
    loc = str(tmp_path / "t")
    day = dt.date(2025, 1, 1)
    append_conformed(spark, spark.createDataFrame([("a", 1, day)], "k string, v int, d date"), spec, loc)
    append_conformed(spark, spark.createDataFrame([("b", None, day)], "k string, v int, d date"), spec, loc)
    with pytest.raises(Exception, match="NULL in required column k"):
        append_conformed(spark, spark.createDataFrame([(None, 1, day)], "k string, v int, d date"), spec, loc)
    assert spark.table(spec.name).count() == 2
    view = refresh(spark.table(spec.name).where("v is not null"), f"v_{uuid.uuid4().hex[:6]}")
    assert view.count() == 1
    table = refresh(spark.table(spec.name), f"m_{uuid.uuid4().hex[:6]}", "table", str(tmp_path / "m"))
    assert table.count() == 2


def test_tables_partitioned_by_time_units(spark, tmp_path):
    at = dt.datetime(2025, 3, 4, 5, 6)
    for unit, value in {"hour": dt.datetime(2025, 3, 4, 5), "day": dt.date(2025, 3, 4), "month": dt.date(2025, 3, 1),
                        "year": dt.date(2025, 1, 1)}.items():
        spec = TableSpec(f"t_{uuid.uuid4().hex[:8]}", {"at": ("timestamp_ntz", True, "the row's time"), "k": ("string", True, "key")},
                         partition_by=[f"{unit}(at)"])
        append_conformed(spark, spark.createDataFrame([("a", at)], "k string, at timestamp_ntz"), spec, str(tmp_path / unit))
        assert [tuple(r) for r in spark.table(spec.name).collect()] == [(at, "a", value)]
        assert spark.table(spec.name).schema["at"].metadata["comment"] == "the row's time"


def test_descriptions_survive_rebuilds(spark, tmp_path):
    model, name = spark.createDataFrame([(1, 2)], "a int, b int"), f"m_{uuid.uuid4().hex[:6]}"
    refresh(model, name, "table", str(tmp_path / "m"), {"a": "first", "gone": "x"})
    for want in ({"a": "first"}, {"a": "first"}):
        assert column_descriptions(refresh(model, name, "table", str(tmp_path / "m"))) == want
    assert column_descriptions(refresh(model, name, "table", str(tmp_path / "m"), {"b": "second"})) == {"a": "first", "b": "second"}


def test_whole_table_write_keeps_one_file_per_partition_value(spark, sf001, tmp_path):
    import glob

    from martworks.plans import commerce
    from martworks.plans.layouts import store_model
    from martworks.tables import read_table

    dim = commerce.dim_customers(read_table(spark, sf001, "customers")).repartition(6)
    path = str(tmp_path / "dim_customers")
    store_model(dim, "dim_customers", path)
    days = glob.glob(f"{path}/updated_at_day=*")
    files = glob.glob(f"{path}/updated_at_day=*/*.parquet")
    assert len(files) <= len(days) + 2
    assert spark.read.parquet(path).count() == dim.count()
