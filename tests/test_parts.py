"""Merges into tables that are kept in parts."""

from __future__ import annotations

import random

from martworks.sources.parts import current_parts, merge_parts, read_parts

SCHEMA = "id long, value long, day string"


def test_merges_match_a_dictionary_and_leave_other_parts(spark, tmp_path):
    rng, root, want = random.Random(5), str(tmp_path), {}
    for turn in range(6):
        batch = {rng.randrange(30): (turn, f"d{rng.randrange(8)}") for _ in range(4 if turn else 25)}
        before = current_parts(spark, root)
        touched = {day for _, day in batch.values()} | {want[k][1] for k in batch if k in want}
        rows = spark.createDataFrame([(k, *v) for k, v in batch.items()], SCHEMA)
        assert merge_parts(spark, rows, ["id"], root, "day") == sorted(touched)
        want |= batch
        after = current_parts(spark, root)
        assert {(r["id"], (r["value"], r["day"])) for r in read_parts(spark, root).select("id", "value", "day").collect()} == set(want.items())
        assert set(after) == {day for _, day in want.values()}
        assert all(after[day] == folder for day, folder in before.items() if day not in touched)


def test_an_empty_batch_changes_nothing(spark, tmp_path):
    root, none = str(tmp_path), spark.createDataFrame([], SCHEMA)
    assert merge_parts(spark, none, ["id"], root, "day") == [] and read_parts(spark, root) is None
    merge_parts(spark, spark.createDataFrame([(1, 1, "a"), (1, 2, "a")], SCHEMA), ["id"], root, "day")
    before = current_parts(spark, root)
    assert merge_parts(spark, none, ["id"], root, "day") == [] and current_parts(spark, root) == before


def test_a_moved_row_empties_its_part(spark, tmp_path):
    root = str(tmp_path)
    for day in "ab":
        merge_parts(spark, spark.createDataFrame([(1, 1, day)], SCHEMA), ["id"], root, "day")
    assert set(current_parts(spark, root)) == {"b"}
