"""Removal of lines that recur in many documents, against a plain version."""

from __future__ import annotations

import random

import numpy as np
import pytest

from martworks.llm import repeated_lines
from martworks.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, key string, n_lines string, row string"


def test_perfect_hash_numbers_all_keys_without_gaps():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 100, 50_000):
        high, low = rng.integers(0, 2**63, (2, n), dtype=np.uint64)
        high[: n // 2] = 5  # keys that differ in their lower half only
        assert sorted(PerfectHash.of(high, low)(high, low)) == list(range(n))


def plain(rows, shortest, fewest):
    lower = {c: c + 32 for c in range(65, 91)}
    key = lambda line: line.strip(" \t\n\v\f\r").translate(lower)
    holders = {}
    for at, (doc_id, text, *_) in enumerate(rows):
        for k in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(k, []).append(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < shortest or len(holders[key(line)]) < fewest
                or max(holders[key(line)]) == (-1 if doc_id is None else doc_id)]
        out.append((doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("common", [3, 4096])
def test_matches_a_plain_version(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_lines, "COMMON_DOCUMENTS", common)
    rng = random.Random(2)
    pool = [f"line number {i} " + "é" * rng.randint(0, 12) for i in range(25)]
    rows = [(i, "\n".join(rng.choice(["", "  ", "\t"]) + rng.choice([str.upper, str, str])(rng.choice(pool)) + rng.choice(["", "\r"])
                          for _ in range(rng.randint(1, 12))), "k", "n", None) for i in range(60)]
    rows += [(60, None, "k", "n", "r"), (61, "", "k", "n", "r"), (None, "\n".join(pool), "k", None, None),
             (59, "\n".join(pool), "k", "n", "r"), rows[5], (70, "\n".join(f"{pool[0]} {i}" for i in range(20_000)), "", "", "")]
    got = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3), shortest=20, fewest=4)
    assert set(got.columns) == {"doc_id", "text", "key", "n_lines", "row", "n_dropped"}
    found = sorted([(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()], key=str)
    assert found == plain(rows, 20, 4) and any(r[3] for r in found)


def test_empty_table(spark):
    assert repeated_lines.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
