"""Filters and deduplication of documents, against brute force on small made-up rows."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from somnus.llm import language, line_dedup, simhash, toxicity, url_filter
from somnus.llm.components import connected_components

SHARED = "  A Line that Many Documents share \t"


def test_repeated_lines_stay_in_the_last_document_only(spark):
    texts = {i: f"own line of document number {i}\n{SHARED if i % 2 else SHARED.strip().upper()}\nshort\nshort" for i in range(1, 9)}
    texts |= {20: None, 21: "", 22: "\n", 23: f"{SHARED}\n{SHARED}", 24: "only two documents hold this", 25: "only two documents hold this"}
    rows = [(i, t, 7) for i, t in texts.items()] + [(1, texts[1], 7), (None, SHARED, 7)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines long")).collect()
    assert len(got) == len(rows)
    clean = lambda x: x.strip(line_dedup.BLANKS).lower()
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[clean(line)].add(i)
    for r in got:
        if r["doc_id"] is None:
            assert (r["text"], r["n_dropped"]) == (SHARED, 0)
            continue
        lines = (texts[r["doc_id"]] or "").split("\n")
        kept = [x for x in lines if len(clean(x)) < 20 or len(holders[clean(x)]) < 3 or max(holders[clean(x)]) == r["doc_id"]]
        assert (r["text"] or "").split("\n") == (kept or [""])
        assert (r["n_lines"], r["n_dropped"]) == (len(lines), len(lines) - len(kept))


def test_line_runs_are_merged_in_levels(spark):
    runs = line_dedup.LineRuns(4)
    for batch in range(7):
        runs.add(spark.createDataFrame([(bytes([line]), 100 - batch) for line in range(batch + 2)], "line binary, document long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    seen = {bytes(r["line"])[0]: r["keeper"] for r in runs.seen().collect()}
    assert seen == {0: 100, 1: 100, **{line: 101 - line for line in range(2, 8)}}


def test_line_runs_count_documents_over_all_batches(spark):
    runs = line_dedup.LineRuns(4)
    for batch in reversed(range(4)):
        runs.add(spark.createDataFrame([(b"all", 10 * batch), (b"all", 10 * batch + 1), (bytes([batch]), 10 * batch)], "line binary, document long"))
    seen = {bytes(r["line"]): (r["documents"], r["keeper"]) for r in runs.seen().collect()}
    assert seen == {b"all": (8, 31), **{bytes([batch]): (1, 10 * batch) for batch in range(4)}}


def test_line_runs_are_merged_without_a_shuffle(spark):
    runs = line_dedup.LineRuns(4)
    for batch in (2, 1):
        runs.add(spark.range(300).select(F.col("id").cast("string").cast("binary").alias("line"), F.lit(batch).alias("document")))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # small runs would be broadcast instead
    plan = runs.seen()._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_lines_of_no_documents(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _print(text: str, n: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in (None, "", " \n", "One", "one TWO", "a b c", "a b c d \x0b e f Été a b c", "w " * 300):
        assert simhash.fingerprint(text, 3) & (1 << 64) - 1 == _print(text, 3)


def test_pairs_are_counted_by_their_distance():
    bits = (np.random.default_rng(3).random((600, 12)) < 0.4).astype(float)
    apart = (bits[:, None] != bits[None]).sum(axis=2)
    assert simhash.pairs_within(bits, 3).tolist() == np.bincount(apart.ravel())[:4].tolist()
    assert simhash.pairs_within(bits[:0], 2).tolist() == [0, 0, 0]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_near_links_connect_all_close_fingerprints(spark, distance):
    draw = np.random.default_rng(distance)
    centres = draw.integers(-(2**63), 2**63 - 1, 40)
    flips = np.int64(1) << draw.integers(0, 63, (40, 12, 2))
    prints = np.unique(np.concatenate([centres, (centres[:, None] ^ flips[..., 0]).ravel(), (centres[:, None] ^ flips[..., 0] ^ flips[..., 1]).ravel()]))
    links = simhash.near_links(spark.createDataFrame([(int(x),) for x in prints], "fingerprint long"), distance).collect()
    assert all(int(np.bitwise_count(np.int64(a) ^ np.int64(b))) <= distance or distance == 0 for a, b in links)
    assert _groups(prints, links) == _groups(prints, [(prints[i], prints[j]) for i, j in zip(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= distance))])


def _groups(nodes, links) -> dict[int, int]:
    least = {int(n): int(n) for n in nodes}

    def root(n: int) -> int:
        while least[n] != n:
            n = least[n]
        return n

    for a, b in links:
        a, b = sorted((root(int(a)), root(int(b))))
        least[b] = a
    return {n: root(n) for n in least}


def test_large_buckets_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 40)
    prints = np.unique([(1 << a) ^ (1 << b) for a in range(20) for b in range(20)])
    links = simhash.near_links(spark.createDataFrame([(int(x),) for x in prints], "fingerprint long"), 2).collect()
    assert len(set(_groups(prints, links).values())) == 1


def test_near_duplicates_share_the_smallest_id(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(9, long), (4, long), (7, long + " more"), (2, "something else entirely here"), (30, None), (31, " "), (None, long), (9, long)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 2).collect()
    prints = {r["doc_id"]: r["fingerprint"] & (1 << 64) - 1 for r in got}
    assert len(got) == len(rows) and prints == {i: _print(t, 3) for i, t in rows}
    component = {r["doc_id"]: r["component_id"] for r in got}
    assert component[9] == component[4] == component[None] == 4 and component[2] == 2 and component[30] == component[31] == 30
    assert (component[7] == 4) == (bin(prints[7] ^ prints[4]).count("1") <= 2)


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(1, i) for i in range(2, 30)] + [(50, 50), (None, 3), (60, 61), (61, 60)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "components-test").collect()
    assert {r["node"]: r["component"] for r in got} == {**{i: 100 for i in range(101, 131)}, **{i: 1 for i in range(2, 30)}, 61: 60}


def test_url_rules_and_aliases(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")]
    canonical = '<link rel="canonical" href="%s">'
    pages = [
        (1, "http://A.Example.NET/en/1?x#y", None, "a.example.net", "/en/1", "example.net/en/", "allow"),
        (2, "http://example.net/de/", "", "example.net", "/de/", "net/", "block"),
        (3, "http://notexample.com/de/", "", "notexample.com", "/de/", None, "allow"),
        (4, None, None, "", "", None, "allow"),
        (5, "no scheme", "<p>", "", "", None, "allow"),
        (6, "http://mirror.org/a", canonical % "http://example.com/de/a", "mirror.org", "/a", None, "block"),
        (7, "http://third.org/b#top", '<META http-equiv="Refresh" content="0; URL=http://mirror.org/a">', "third.org", "/b", None, "block"),
        (8, "http://x.example.net/en/2", canonical % "http://mirror.org/a", "x.example.net", "/en/2", "example.net/en/", "allow"),
        (9, "http://fine.org/c", canonical % "/d", "fine.org", "/c", None, "allow"),
        (9, "http://fine.org/c", canonical % "/d", "fine.org", "/c", None, "allow"),
    ]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    got = url_filter.judge(table, rules, url_filter.page_links(table)).collect()
    assert sorted(map(tuple, got)) == sorted((p[0], *p[3:]) for p in pages)
    assert url_filter.judge(table.where("false"), rules).count() == 0


def test_links_are_resolved_against_their_page(spark):
    page = "http://Site.org/a/b/c.html?x=1#top"
    targets = {
        "next.html": "/a/b/next.html",
        "../a": "/a/a",
        "../../../d/./e?u=../f": "/d/e?u=../f",
        "..": "/a/",
        "?id=7&amp;p=2": "/a/b/c.html?id=7&p=2",
        "?to=http://other.org/": "/a/b/c.html?to=http://other.org/",
        "/x/../y": "/y",
        "//site.org/z": "/z",
        "http://site.org/q?a=1&amp;b=2": "/q?a=1&b=2",
    }
    rows = [(page, f'<link rel="canonical" href="{to}">') for to in [*targets, "#part", "mailto:someone", ""]]
    rows.append(("http://site.org", '<meta http-equiv="refresh" content="0; url=first.html">'))
    got = url_filter.page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r["target"] for r in got) == sorted("http://site.org" + path for path in [*targets.values(), "/first.html"])


def _invented(spark, size: int):
    """Invented sentences in two made-up languages; some hold one of two made-up insults."""
    draw = np.random.default_rng(3)
    words = {"xa": ["oka", "ilo", "maruka", "tivo", "saluna", "keto"], "yb": ["drent", "vulst", "schnarp", "grold", "wempf", "blerk"]}
    rows = []
    for i in range(size):
        lang = ("xa", "yb")[i % 2]
        text = list(draw.choice(words[lang], 30))
        if i % 5 == 0:
            text[int(draw.integers(30))] = ("zlurpface", "qwibhead")[int(draw.integers(2))]
        rows.append((i, " ".join(text), lang, i % 5 == 0))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic boolean")


def test_toxicity_is_learnt_from_half_of_the_toxic_texts(spark):
    rows = _invented(spark, 1200)
    model = toxicity.train(rows.where("doc_id < 800"), rows.where("doc_id < 800 and toxic and doc_id % 2 = 0"), 0.2)
    scored = rows.where("doc_id >= 800").select("toxic", toxicity.scorer(model)("text").alias("score")).collect()
    assert np.mean([(r["score"] >= 0.3) == r["toxic"] for r in scored]) > 0.95
    assert 0 <= model.score(None) < 0.3 and model.score("") == model.score(None)
    nothing = toxicity.train(rows.where("false"), rows.where("false"), 0.2)
    assert nothing.score("any text") == pytest.approx(0.2)


def test_languages_of_held_out_texts(spark):
    rows = _invented(spark, 300)
    identify = language.identifier(language.learn(rows.where("doc_id < 100")))
    got = rows.where("doc_id >= 100").select("lang", identify("text").alias("found")).collect()
    assert all(r["lang"] == r["found"]["lang_pred"] and 0 < r["found"]["score"] <= 1 for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("\u00bd \u00b2 \u2460",)], "text string").select(identify("text").alias("found")).collect()
    assert all(tuple(r["found"]) == ("und", 0.0) for r in odd)
    assert language.learn(rows.where("false")).identify(np.array(language.grams("any text"))) == ("und", 0.0)
