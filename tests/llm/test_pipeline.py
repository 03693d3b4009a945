"""The corpus pipeline and each of its stages on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, copies string"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """A folder with documents and a benchmark: clean texts, copies, near copies, a leak, nulls and blanks."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [text(30) for _ in range(3)]
    texts = {i: text(100) for i in range(60)}
    texts |= {60: texts[0], 61: texts[1] + " more", 62: f"{text(40)} {items[0]} {text(40)}", 63: None, 64: "", 65: " 12 "}
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", rng.choice("ab"), None, "kept", None) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_filtering_stages_drop_what_they_name(spark, data):
    docs = spark.read.parquet(f"{data}/documents.parquet")
    for stage, dropped in ((corpus_pipeline.keep_known_languages, {63, 64, 65}),
                           (corpus_pipeline.keep_one_of_near_duplicates, {60, 61}),
                           (corpus_pipeline.drop_benchmark_passages, {62})):
        kept = stage(spark, docs, data)
        assert ids(kept) == sorted(set(range(66)) - dropped) and kept.columns == docs.columns
        assert stage(spark, docs.limit(0), data).count() == 0


def test_the_whole_pipeline(spark, data):
    result = corpus_pipeline.run(spark, data)
    assert result.columns == [*SCHEMA.replace(",", "").split()[::2], "shard", "slot"]
    found = result.collect()
    assert found and {r["doc_id"] for r in found} <= set(range(60)) and {(r["size"], r["copies"]) for r in found} == {("kept", None)}
    per_shard = [sum(r["shard"] == s for r in found) for s in range(8)]
    assert max(per_shard) - min(per_shard) <= 1
