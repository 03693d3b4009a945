"""Periodic runs of words against a search over all periods."""

from __future__ import annotations

import random

import pytest

from martworks.llm.periodic_runs import collapse_runs

SCHEMA = "doc_id long, text string, runs string, row string"


def plain_runs(words, periods, shortest):
    found = []
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            smaller = any(words[start: start + length - p] == words[start + p: start + length] for p in range(1, q))
            if length >= max(shortest, periods * q) and not smaller:
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("periods, shortest", [(4, 6), (2, 2), (3, 5)])
def test_matches_a_search_over_all_periods(spark, periods, shortest):
    rng = random.Random(periods)
    texts = []
    for _ in range(300):
        words = []
        while len(words) < rng.randint(1, 60):
            words += [rng.choice("aAbé") for _ in range(rng.randint(1, 6))] * rng.choice([1, 1, 2, 4, 5, 9])
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    rows += [(None, "x x x x x x", None, "r"), (None, "x x x x x x", None, "r"), (300, None, "", ""), (301, "", "", ""),
             (302, " \n", "", ""), (303, "a b c " * 50_000, "", ""), (304, "a b c", "", "")]
    found = collapse_runs(spark.createDataFrame(rows, SCHEMA), periods, shortest).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (r["text"] or "").split()
        want = plain_runs(words, periods, shortest) if r["doc_id"] != 303 else [(0, 150_000, 3)]
        assert [tuple(x) for x in r["runs"]] == want
        gone = {i for start, length, q in want for i in range(start + q, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
