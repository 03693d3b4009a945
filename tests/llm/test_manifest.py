"""The Merkle manifest against a plain recursive tree."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from martworks.llm import manifest

SCHEMA = "doc_id long, text string, lang string, tree string, witness string"


def sha(*digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def plain_tree(nodes):
    """The root of a list of digests, and the siblings (left, right) of each on the way up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf].append(("".join(nodes[run[0]:i]), "".join(nodes[i + 1: run[-1] + 1])))
        nodes, below = [sha(*nodes[r[0]: r[-1] + 1]) for r in runs], [sum((below[i] for i in r), []) for r in runs]
    return nodes[0], paths


@pytest.mark.parametrize("n", [1, 7, 8, 9, 64, 65, 513])
def test_tree_matches_a_plain_one(n):
    digests = [sha(str(i)) for i in range(n)]
    tree = manifest.WitnessTree()
    for d in digests:
        tree.append(d)
    assert (tree.close(), tree.witnesses) == plain_tree(digests)


@pytest.mark.parametrize("height", [1, 4])
def test_manifest_matches_a_plain_one(spark, height):
    rng = random.Random(4)
    rows = [(i, f"text {i}", rng.choice(["en", "en", "en", "de", "é", None]), "x", None) for i in range(150)]
    rows += [(150, None, "one", None, None), (None, "", "de", None, "y"), (7, "text", "de", "z", None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.record_digest("doc_id", "text"))
    found = manifest.merkle_manifest(docs.repartition(5), height=height).collect()
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for doc_id, text, lang, *_ in rows:
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, sha(value(doc_id), value(text))))
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = {t: plain_tree([leaf for *_, leaf in sorted(trees[t])]) for t in order}
    root, above = plain_tree([built[t][0] for t in order])
    want = {(leaf, built[t][0], root, tuple(path + above[order.index(t)]))
            for t in order for (*_, leaf), path in zip(sorted(trees[t]), built[t][1])}
    assert {(r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["witness"]))) for r in found} == want
    assert len(found) == len(rows) and "tree" in found[0]


def test_only_original_records_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, f"Text {i}", "en", "", "") for i in range(20)], SCHEMA)
    found = manifest.merkle_manifest(docs.withColumn("leaf", manifest.record_digest("doc_id", "text")))
    changed = manifest.record_digest("doc_id", F.when(F.col("doc_id") == 3, "text 3").otherwise(F.col("text")))
    wrong = found.filter(manifest.folded_root(changed) != F.col("root")).collect()
    assert [r["doc_id"] for r in wrong] == [3]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en", "", "")] * 10, SCHEMA).withColumn("leaf", manifest.record_digest("text"))
    found = manifest.merkle_manifest(docs)
    assert found.count() == 10 and found.filter(manifest.folded_root("leaf") != F.col("root")).isEmpty()
    assert manifest.merkle_manifest(docs.limit(0)).count() == 0
