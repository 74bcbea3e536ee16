"""Perfect hashes, and the comparison of sources against brute force on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from somnus.llm import divergence, queries
from somnus.llm.perfect_hash import PerfectHash


@pytest.mark.parametrize("size", [0, 1, 2, 63, 5000])
def test_perfect_hash_gives_each_key_its_own_slot(size):
    keys = [f"key{i}é".encode() for i in range(size)]
    found = PerfectHash(keys)
    assert sorted(found.slots(keys)) == list(range(size))
    assert set(found.slots([f"other{i}".encode() for i in range(3000)])) == {-1}
    assert [found.keys[s].as_py() for s in found.slots(keys)] == keys


def _audit(rows, min_documents, top):
    terms = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        held[lang or ""].update(set(terms(text)))
        counts[lang or "", source or ""].update(terms(text))
    kept = {lang: {t for t, n in c.items() if n >= min_documents} for lang, c in held.items()}
    counts = {g: {t: n for t, n in c.items() if t in kept[g[0]]} for g, c in counts.items()}

    def shares(lang, own):
        size = sum(own.values()) + 5 * len(kept[lang])
        return {t: 1 + 10**9 * (own.get(t, 0) + 5) // size for t in kept[lang]}

    out = []
    for (lang, source), own in counts.items():
        p = shares(lang, own)
        whole = Counter()
        for (other_lang, other), theirs in counts.items():
            if other_lang == lang:
                whole.update(theirs)
        pairs = [(-sum(abs(p[t] - q) for t, q in shares(lang, theirs).items()), other) for (x, other), theirs in counts.items() if x == lang and other != source]
        q = shares(lang, whole)
        over = [(q[t] - p[t], t) for t in own if p[t] > q[t]]
        by = lambda found: sorted(found, key=lambda r: (r[0], r[1].encode()))
        out += [(lang, source, "pair", item, -v, rank) for rank, (v, item) in enumerate(by(pairs), 1)]
        out += [(lang, source, "term", item, -v, rank) for rank, (v, item) in enumerate(by(over)[:top], 1)]
    return sorted(out)


def _rows(size):
    draw = random.Random(9)
    words = [f"{a}{b}" for a in "abcdéfgh" for b in "xyzÄ漢"]
    rows = []
    for i in range(size):
        lang, source = draw.choice(["aa", "aa", "aa", "bb", None]), draw.choice(["s0", "s0", "s1", "s2", "é", None])
        own = words[: 20 + 3 * len(source or "")] if lang else ["rare" + "q" * i]
        rows.append((draw.choice([" ", "1", "\n"]).join(draw.choice(own).upper() if i % 3 else draw.choice(own) for _ in range(draw.randint(0, 12))), lang, source))
    return [*rows, (None, "aa", "silent"), ("", "cc", "only"), ("12 !", None, None), (words[0], "aa", "s1")]


@pytest.mark.parametrize("small", [False, True])
def test_audit_equals_brute_force(spark, monkeypatch, small):
    if small:  # many shards, hashes broadcast in several rounds, counters passed on early
        monkeypatch.setattr(divergence, "SHARD", 7)
        monkeypatch.setattr(divergence, "BROADCAST", 3000)
        monkeypatch.setattr(divergence, "COUNTERS", 10)
    rows = _rows(300)
    table = spark.createDataFrame([(*r, 5) for r in rows], "text string, lang string, source string, count int").repartition(4)
    assert sorted(map(tuple, divergence.audit(table, min_documents=9, top=5).collect())) == _audit(rows, 9, 5)


def test_audit_of_nothing(spark):
    assert divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_query_keeps_terms_of_thirty_documents(spark, tmp_path):
    rows = _rows(900)
    spark.createDataFrame(rows, "text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.source_divergence(spark, str(tmp_path))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _audit(rows, 30, 50)
