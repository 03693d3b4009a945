"""Corpus operators against brute force on small made-up rows, odd ones among them."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martworks.llm import (decontamination, html_text, jaccard_join, language, mixing, personal_data, repeated_text,
                           secrets, sharding, vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, rank int"


def corpus(spark, n=120, seed=1):
    """Made-up documents with copies, near copies, nulls, blanks and a clashing column name."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    texts = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.choice([3, 12, 60, 200]))
        if texts and i % 4 == 0:
            words = (rng.choice(texts) or "x").split(" ")
            if i % 8 == 0:
                words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rows = [(i, t, "en", rng.choice(["a", "a", "a", "b", None]), i) for i, t in enumerate(texts)]
    rows += [(n, None, None, None, None), (n + 1, "", "en", "a", 0), (n + 2, " \t\n", "en", "c", 0)]
    return spark.createDataFrame(rows, SCHEMA), rows


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_hold_equal_counts_and_mixtures(spark):
    docs, rows = corpus(spark)
    got = sharding.shard_documents(docs.unionByName(docs), n_shards=5).toPandas()
    assert len(got) == 2 * len(rows) and "rank" in got
    sizes = got.groupby("shard").size()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    per_source = got[got["source"] == "a"].groupby("shard").size()
    assert per_source.max() - per_source.min() <= 2
    assert sharding.shard_documents(empty(spark)).count() == 0


def test_mix_meets_its_targets(spark):
    docs, rows = corpus(spark, 300)
    got = mixing.mix_sources(docs).toPandas()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert len(got) == len(rows) and got["copies"].between(0, 3).all()
    assert dict(zip(got["doc_id"], got["copies"])) == dict(zip(again["doc_id"], again["copies"]))
    for _, part in got.groupby("source", dropna=False):
        assert abs((part["copies"] * part["size"]).sum() - part["target"].iloc[0]) <= part["size"].max()
    assert mixing.mix_sources(empty(spark)).count() == 0


def test_one_book_does_not_decide_a_source(spark):
    rng = random.Random(3)
    sizes = [20_000, 9_000] + [int(rng.lognormvariate(4, 1)) + 1 for _ in range(600)]
    docs = spark.createDataFrame([(i, " ".join(["w"] * n), "ab"[i % 2]) for i, n in enumerate(sizes)],
                                 "doc_id long, text string, source string")
    for seed in range(3):
        for _, part in mixing.mix_sources(docs, seed=seed).toPandas().groupby("source"):
            assert abs((part["copies"] * part["size"]).sum() - part["target"].iloc[0]) <= part["size"].median()


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("=a", 10), ("=b", 100), ("", 890)], "_stratum string, source_size long")
    got = {r["_stratum"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # By weight a, b and null would get 625, 250 and 125; a stops at 30, then b by 2:1 of 970 at 300.
    assert got == pytest.approx({"=a": 30, "=b": 300, "": 670})


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_documents_match_brute_force(spark, width, percent):
    docs, rows = corpus(spark)
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        k = min(width, len(words))
        sets[doc_id] = {tuple(words[i: i + k]) for i in range(len(words) - k + 1)} if words else set()
    top = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
                low, high = sorted((top[a], top[b]))
                top = {d: low if t == high else t for d, t in top.items()}
    got = jaccard_join.near_duplicates(docs, width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {d: (len(sets[d]), top[d]) for d in sets}


@pytest.mark.parametrize("percent, small, large", [(60, 210, 349), (60, 30, 50), (40, 100, 249), (80, 100, 125)])
def test_similar_sets_of_different_sizes_share_a_key(percent, small, large):
    rng = np.random.default_rng(small)
    for _ in range(50):
        s = np.unique(rng.integers(0, 2**63, large, dtype=np.uint64))
        a, b = (np.concatenate([k for _, k in jaccard_join.band_keys(x, percent)]) for x in (s, np.sort(rng.permutation(s)[:small])))
        assert len(np.intersect1d(a, b))


def test_linked_sets_match_brute_force():
    """Sets of very different sizes, so that sketches of several sizes are used."""
    rng = np.random.default_rng(1)
    for _ in range(10):
        sets = [np.unique(rng.integers(0, 2**63, n, dtype=np.uint64)) for n in (1, 5, 40, 300, 3000)]
        for _ in range(30):
            part = sets[rng.integers(len(sets))]
            part = part[rng.random(len(part)) >= rng.choice([0, 0.05, 0.12, 0.2])]
            sets.append(np.unique(np.append(part, rng.integers(0, 2**63, 1 + len(part) // 20, dtype=np.uint64))))
        want = {(i, j) for i in range(len(sets)) for j in range(i)
                if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
        got = {(max(p), min(p)) for p in jaccard_join.linked_pairs(sets, 80)}
        classes = []
        for pairs in (want, got):
            top = list(range(len(sets)))
            for a, b in pairs:
                a, b = top[a], top[b]
                top = [min(a, b) if t in (a, b) else t for t in top]
            classes.append(top)
        assert want and got <= want and classes[0] == classes[1]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(90, 5)))]
    rows += [(90, rows[3][1]), (91, None), (92, [1.0, None, 0.0, 0.0, 0.0]), (93, [float("nan")] * 5), (94, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_inner_products(vectors, F.col("vec_id") % 10 == 0, k=4).collect()
    data = np.floor(1024 * np.array([r[1] for r in rows[:91]])).astype(int)
    want = set()
    for q in range(0, 91, 10):
        scores = data @ data[q]
        best = sorted((i for i in range(91) if i != q), key=lambda i: (-scores[i], i))[:4]
        want |= {(q, r, i, scores[i]) for r, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def test_large_vectors_are_kept_or_refused(spark):
    def search(size):
        rows = [(0, [1.0, 0.0]), (1, [size, 1.0]), (2, [2.0, 1.0])]
        return vector_search.top_inner_products(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=1).collect()

    assert [tuple(r) for r in search(1e6)] == [(0, 1, 1, 1024 * 1024 * 10**6)]
    with pytest.raises(ValueError, match="64 bits"):
        search(1e300)


def test_benchmark_passages_survive_replaced_words(spark):
    item = [f"w{i}" for i in range(20)]
    changed = [w if i not in (4, 11) else "other" for i, w in enumerate(item)]
    half = item[:10] + [f"x{i}" for i in range(10)]
    texts = [item, ["a", "b", *changed, "c"], half, None]
    docs = spark.createDataFrame([(i, t and " ".join(t).upper()) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "w1 w2")], "item_id long, text string")
    got = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["similarity"]) for r in got} == {(0, 7, 1.0), (1, 7, 0.9)}


def test_seeds_outlast_every_change_of_a_fifth_of_the_words():
    for n in range(5, 21):
        placed = [{at + k for k in mask} for mask in decontamination.SEEDS for at in range(n - mask[-1])]
        for changed in itertools.combinations(range(n), n // 5):
            assert any(p.isdisjoint(changed) for p in placed), (n, changed)


def test_benchmark_passages_survive_added_words_and_partial_quotes(spark):
    item = [f"w{i}" for i in range(40)]
    short = [f"s{i}" for i in range(15)]
    five = [f"f{i}" for i in range(5)]
    around = [f"x{i}" for i in range(30)]
    texts = {
        "replaced": [w if i not in (3, 7, 11) else "other" for i, w in enumerate(short)],
        "added": around + short[:7] + ["more"] + short[7:] + around,
        "left out": around + [w for i, w in enumerate(short) if i not in (3, 7, 11)],
        "quoted": around + item[20:34] + around,
        "short": five[:2] + five[3:],
        "too little": around + item[20:30] + around,
        "too many changes": [w if i % 3 else "other" for i, w in enumerate(item)],
        "out of order": short[8:] + around + short[:8],
    }
    docs = spark.createDataFrame([(name, " ".join(t)) for name, t in texts.items()], "doc_id string, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, " ".join(five))], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert got == {("replaced", 2): 0.8, ("added", 2): pytest.approx(14 / 15), ("left out", 2): 0.8,
                   ("quoted", 1): pytest.approx(14 / 17), ("short", 3): 0.8}


def test_a_copied_passage_is_compared_from_one_place_in_five_words(spark):
    text = " ".join(f"w{i}" for i in range(40))
    words = F.split(F.lit(text), " ")
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.lit(1).alias("doc"), words.alias("doc_words"))
    items = spark.range(1).select(F.col("id").alias("item"), words.alias("item_words"))
    places = decontamination.shared_places(docs, items, 30).select("at", "item_at").collect()
    assert sorted(map(tuple, places)) == [(i, i) for i in range(0, 41, 5)]


def _most_alike(item: list[str], doc: list[str]) -> tuple | None:
    """Longest passage of the item and its similarity, by comparing every passage with every part of the document."""
    best = None
    for first in range(len(item)):
        cost = [0] * (len(doc) + 1)
        for n, word in enumerate(item[first:first + 25], 1):
            new = [n]
            for j, other in enumerate(doc):
                new.append(min(cost[j] + (word != other), cost[j + 1] + 1, new[j] + 1))
            cost = new
            if n >= min(len(item), 13) and (n - min(cost)) / n >= 0.8:
                best = max(best or (0, 0), (n, (n - min(cost)) / n))
    return best


def test_benchmark_passages_equal_those_of_a_full_comparison(spark):
    rng = random.Random(3)
    items = [[f"{k}-{rng.randrange(60)}" for _ in range(size)] for k, size in enumerate((5, 9, 13, 15, 20, 34))]
    docs = []
    for i in range(90):
        part = list(items[i % len(items)])
        for _ in range(rng.randrange(len(part) // 4 + 2)):
            at = rng.randrange(len(part))
            part[at:at + 1] = rng.choice([[], ["new"], [part[at], "new"]])
        docs.append(["x"] * rng.randrange(4) + part + ["y"] * rng.randrange(4))
    got = decontamination.find_benchmark_passages(
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")).collect()
    want = {(i, k): best[1] for i, d in enumerate(docs) for k, t in enumerate(items) if (best := _most_alike(t, d))}
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in got} == pytest.approx(want) and len(want) > 40


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, make("abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_languages(docs.filter("doc_id < 30"))
    got = language.identify_language(docs.filter("doc_id >= 30"), learned)
    assert got.filter("lang = lang_pred and score between 0 and 1").count() == 10
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in language.identify_language(odd, learned).collect()} == {("und", 0.0)}


def test_unlabelled_documents_keep_their_texts_with_letters(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None), (3, "12 !?", None), (4, "других слов", None)],
                                 "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_repeated_text_matches_brute_force(spark):
    texts = ["ab" * 90, "ab" * 30 + "x" * 70, None, "", "q" * 19, "x" * 20, "The quick brown fox jumps over it. " * 5,
             "é" * 40, "yyy The quick brown fox jumps over it. The"]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 39):
            gone |= set(range(p, p + 40)) if data[p: p + 40] in seen else set()
            seen.add(data[p: p + 40])
        want[i] = bytes(b for p, b in enumerate(data) if p not in gone)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeated_text.remove_repeated_text(docs, length=40).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == want


def test_secrets_held_by_many_are_examples(spark):
    # Made-up credentials.
    example, own = "AKIA" + "EXAMPLE0" * 2, "AKIA" + "B7Q2M9X4" * 2
    rows = [(i, f"key {example} here", f"s{i}") for i in range(6)] + [(6, f"é {own}; Password: abcdef", "s1"), (7, None, None)]
    got = {r["doc_id"]: r for r in secrets.scan_secrets(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [len(got[i]["spans"]) for i in range(8)] == [1] * 6 + [2, 0]
    assert [len(got[i]["live"]) for i in range(8)] == [0] * 6 + [2, 0]
    assert (got[6]["spans"][1]["start"], got[6]["spans"][1]["end"]) == (2, 22)


def test_words_that_reveal_an_address_are_found(spark):
    # Made-up people and addresses.
    others = ["today", "later", "maybe"]
    rows = [(i, f"{w} Zyxwvut writes from z.y@mail.example now") for i, w in enumerate(others)]
    rows += [(i, f"today someone writes later maybe now {i}") for i in range(3, 40)] + [(40, None), (41, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: {(s["kind"], s["value"]) for s in r["spans"]} for r in personal_data.find_personal_data(docs).collect()}
    assert ("email", "z.y@mail.example") in found[0] and ("term", "zyxwvut") in found[0]
    assert ("term", "writes") not in found[0] and not any(found[i] for i in range(3, 42))
    assert "<EMAIL>" in {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}[1]


def test_words_that_reveal_an_address_are_found_far_from_it(spark):
    # Made-up people and addresses.
    filler = "today someone writes later maybe now " * 5
    rows = [(i, f"Zyxwvut {filler} {w} z.y@mail.example {filler} zyxwvut") for i, w in enumerate(["today", "later", "maybe"])]
    rows += [(i, f"{filler} {i}") for i in range(3, 60)] + [(60, f"Dear Qponmlk, {filler}")]
    rows += [(i, f"Qponmlk {filler} {w} q.p@mail.example") for i, w in enumerate(["now"] + ["today later"[:n] for n in range(5, 12)], 61)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [(s["start"], s["value"]) for s in r["spans"] if s["kind"] == "term"]
             for r in personal_data.find_personal_data(docs).collect()}
    assert [v for _, v in found[0]] == ["zyxwvut"] * 2 and found[0][0][0] == 0
    assert found[60] == [(5, "qponmlk")] and not any(found[i] for i in range(3, 60))


def test_telling_words_are_found_without_shuffling_all_texts(spark, monkeypatch, capsys):
    # Made-up people and addresses.
    rows = [(i, f"{['today', 'later', 'maybe'][i % 3]} Zyxwvut writes from z.y@mail.example now") for i in range(12)]
    rows += [(i, f"today someone writes later maybe now {i}") for i in range(12, 60)]
    rows += [(60, "Dear Zyxwvut")] * 2 + [(None, "ZYXWVUT, zyxwvut z.y@mail.example"), (61, None), (None, None), (62, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = personal_data.find_personal_data(docs)
    got = sorted(map(str, found.collect()))
    assert len(got) == len(rows) and sum("zyxwvut'" in r for r in got) == 15
    found.select("doc_id", "spans").explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning", capsys.readouterr().out)
    assert shuffled and not any("text" in columns for columns in shuffled)
    monkeypatch.setattr(personal_data, "bounded_broadcast", lambda table: table)
    assert sorted(map(str, personal_data.find_personal_data(docs).collect())) == got


def test_article_text():
    html = ("<html><head><title>t</title></head><body><nav><a href='/'>home</a></nav><div class='sidebar'>side, text, here</div>"
            "<article><h1>Head&nbsp;line</h1><p>One,  two &amp; three<br>four<p>Second, longer paragraph, with commas."
            "<p class='advert'>Buy this, now.</p><div class='comments'><p>A reader, comments, at length, on this.</p></div></article><footer>foot</footer>")
    assert html_text.main_text(html) == "Head line\nOne, two & three four\nSecond, longer paragraph, with commas."
    assert html_text.main_text(None) == html_text.main_text("") == ""


@pytest.mark.parametrize("outer", ["main", "div"])
def test_article_text_in_several_sections(outer):
    long = "A long, telling, detailed paragraph, with many, many commas. " * 9
    html = (f"<body><div><a href='/'>Home</a> <a href='/news'>News</a></div><{outer}><section><div><p>{long}</div></section>"
            f"<section><div><p>{long}</div></section><section><p>Short end.</section></{outer}></body>")
    assert html_text.main_text(html) == "\n".join([long.strip(), long.strip(), "Short end."])


ARTICLE = "<p>A telling paragraph, with commas, and more than a few words in it.</p><p>Another one, which ends the text.</p>"
ARTICLE_TEXT = "A telling paragraph, with commas, and more than a few words in it.\nAnother one, which ends the text."


@pytest.mark.parametrize("page", [
    "<body><div class='content-sidebar-wrap'><article>{}</article><div class='sidebar'>Read this, that, and those.</div></div>",
    "<body><div class='site has-sidebar'><nav><a href='/'>Home</a></nav><article>{}</article></div>",
    "<body><form id='aspnetForm'><div class='menu'>All pages</div><article>{}</article></form>",
    "<body class='search'><div id='page'><header>My site</header><div class='post'>{}</div><div>Copyright 2024</div></div>",
    "<body><div>My site</div><div class='text'>{}</div><footer>Copyright 2024</footer>",
    "<body><div><a href='/'>Home</a> <a href='/b'>Blog</a></div><section><div>{}</div></section><div id='comments'><p>Nice, "
    "very nice, one of the best, and so on, and on, and on, if you ask me, which you did not, I know.</p></div>",
    "<body><aside>{}</aside>",
])
def test_article_in_common_layouts(page):
    assert html_text.main_text(page.format(ARTICLE)) == ARTICLE_TEXT


def test_parts_of_an_article_with_telling_names_stay():
    html = (f"<article><h1>Title</h1>{ARTICLE}<div class='side-by-side'><p>Left, and right.</p></div>"
            "<section id='related-work'><p>Others did this.</p></section><div class='related-links'>More news</div></article>")
    assert html_text.main_text(html) == f"Title\n{ARTICLE_TEXT}\nLeft, and right.\nOthers did this."


def test_heading_beside_the_text_stays():
    assert html_text.main_text(f"<body><div>Site</div><div><h1>Title</h1><div>{ARTICLE}</div></div>") == f"Title\n{ARTICLE_TEXT}"
