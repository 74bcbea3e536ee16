"""Every query of the corpus operators on one folder of small made-up tables, against its definition in plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from somnus.llm import byte_bpe, queries

LINE = "This line stands in many of the documents"
WORDS = {"xa": ["oka", "ilo", "maruka", "tivo", "saluna", "keto"], "yb": ["drent", "vulst", "schnarp", "grold", "wempf", "blerk"]}


def _sha(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def _fold(i: int, folds: int) -> int:
    return zlib.crc32(str(i).encode()) % folds


@pytest.fixture(scope="module")
def texts() -> dict:
    """Invented sentences in two made-up languages; some hold a made-up insult, and some are odd."""
    draw = np.random.default_rng(11)
    found = {}
    for i in range(700):
        words = draw.choice(WORDS[("xa", "yb")[i % 2]], int(draw.integers(20, 60))).tolist()
        if i % 5 == 0:
            words[3] = "zlurpface"
        found[i] = " ".join(words) + (f"\n  {LINE.upper() if i % 3 else LINE}\t\nshort" if i % 7 == 0 else "")
    return found | {800: None, 801: "", 802: " \n", 803: "½ ²", 804: found[1], 805: found[1], 806: "A  b\x0b c 漢字"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    where = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, ("xa", "yb")[i % 2] if i < 700 else None, "web", len(t or ""), "x") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, score string").write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(0, 700)], "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    draw = np.random.default_rng(2)
    vectors = [(i, draw.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    spark.createDataFrame([*vectors, (400, None), (420, [float("nan")] * 8)], "vec_id long, embedding array<float>").write.parquet(f"{where}/embeddings.parquet")
    urls = ["http://A.example.net/en/x?y", "http://example.net/de/", "https://example.com/de/q#z", "http://b.org/fr/", "http://b.org/", None, "example.net", "ftp://notexample.com/de/"]
    spark.createDataFrame([(i, u, "<p>") for i, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{where}/pages.parquet")
    return where


def _by_id(table, texts) -> dict:
    rows = {r["doc_id"]: r for r in table.collect()}
    assert rows.keys() == texts.keys() and table.count() == len(texts)
    return rows


def test_byte_bpe(spark, folder, texts):
    ranks = byte_bpe.token_bytes(byte_bpe.rank_lines(queries.vocabulary("byte_bpe_multi_50k.tiktoken")))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: r for r, t in ranks.items()}, special_tokens={})
    for i, r in _by_id(queries.byte_bpe_round_trip(spark, folder), texts).items():
        ids = library.encode_ordinary(texts[i] or "")
        assert tuple(r)[1:] == (len(ids), _sha(np.array(ids, "<u4").tobytes()), _sha((texts[i] or "").encode()))


def _ids(name: str, text: str | None, end: int) -> list[int]:
    tokenizer = Tokenizer.from_file(queries.vocabulary(name))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_packing(spark, folder, texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for i in list(texts)[::40] + [800, 801, 806]:
        ids, at = _ids("word_bpe_49k.json", texts[i], 2), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : at], "<u4").tobytes())
        assert at == len(ids)
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_token_store(spark, folder, texts):
    rows, before = _by_id(queries.bit_packed_tokens(spark, folder), texts), 0
    for i in sorted(texts):
        assert rows[i]["start"] == before
        before += rows[i]["n_tokens"]
        if i % 40 == 0 or i >= 800:
            ids = _ids("byte_bpe_50k.json", texts[i], 0)
            assert (rows[i]["n_tokens"], rows[i]["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_url_verdicts(spark, folder):
    got = {r["page_id"]: tuple(r)[1:] for r in queries.url_verdicts(spark, folder).select("page_id", "host", "path", "rule", "verdict").collect()}
    for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r["url"] or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [(h + p, v) for h, p, v in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda x: len(x[0]), default=(None, "allow"))
        assert got[r["page_id"]] == (host, path, rule, verdict)


def test_toxicity(spark, folder, texts):
    rows = _by_id(queries.toxicity_scores(spark, folder), texts)
    assert all(r["held_out"] == (_fold(i, 4) == 2) and r["predicted"] == (r["score"] >= 0.3) and 0 <= r["score"] <= 1 for i, r in rows.items())
    held = [i for i in range(700) if rows[i]["held_out"]]
    assert np.mean([rows[i]["predicted"] == (i % 5 == 0) for i in held]) > 0.95


def test_language(spark, folder, texts):
    rows = _by_id(queries.document_languages(spark, folder), texts)
    assert all(r["held_out"] == (_fold(i, 5) == 0) and 0 <= r["score"] <= 1 for i, r in rows.items())
    assert all(rows[i]["lang_pred"] == ("xa", "yb")[i % 2] for i in range(700))
    assert {rows[i]["lang_pred"] for i in (800, 801, 802, 803)} == {"und"} and rows[806]["lang_pred"] != "und"


def test_repeated_lines(spark, folder, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    for i, r in _by_id(queries.repeated_lines_dropped(spark, folder), texts).items():
        lines = (texts[i] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert tuple(r)[1:] == (len(lines), len(lines) - len(kept), _sha("\n".join(kept).encode()))


def test_near_duplicates(spark, folder, texts):
    prints = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[a : a + 3]).encode(), seed=42) for a in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = {i: i for i in prints}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    while any(least[a] != least[b] for a, b in near):
        for a, b in near:
            least[a] = least[b] = min(least[a], least[b])
    for i, r in _by_id(queries.near_duplicate_documents(spark, folder), texts).items():
        assert tuple(r)[1:] == (f"{prints[i]:016x}", least[i])


@pytest.mark.parametrize(("search", "every", "k"), [(queries.top_inner_products, 20, 20), (queries.nearest_vectors, 50, 5)])
def test_searches(spark, folder, search, every, k):
    table = {r["vec_id"]: np.array(r["embedding"], float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 300").collect()}
    got = defaultdict(list)
    for r in search(spark, folder).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert list(got) == list(range(0, 300, every))
    for q, found in got.items():
        if k == 20:
            whole = lambda v: np.floor(64 * v).astype(int)
            scores = {i: int(whole(v) @ whole(table[q])) for i, v in table.items() if i != q}
            assert found == sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]
        else:
            cosine = {i: v @ table[q] / np.linalg.norm(v) / np.linalg.norm(table[q]) for i, v in table.items() if i != q}
            assert len(found) == k and all(s == pytest.approx(cosine[i]) for i, s in found)
            assert len({i for i, _ in found} & set(sorted(cosine, key=cosine.get)[-k:])) >= 4


def test_pipeline_packs_what_its_filters_keep(spark, folder, texts):
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    kept = set(pieces["doc_id"])
    clean = {i for i in range(700) if i % 5}
    assert kept <= set(texts) and len(kept & clean) > 0.9 * len(clean) and len(kept - clean) < 20
    # Of three copies of one line the last keeps it. The other two are empty then, and one of them stays.
    assert not kept & {800, 801, 802, 803} and kept & {1, 804, 805} == {1, 805}
    assert (pieces.groupby("doc_id")["length"].sum() == pieces.groupby("doc_id")["doc_tokens"].first()).all()
    assert Counter(name for name, _ in corpus_pipeline.STAGES) == Counter(["toxicity", "language", "line_dedup", "near_duplicates", "packing"])


def test_pipeline_takes_documents_without_a_length(spark):
    rows = spark.createDataFrame([(i, f"{LINE}\nown {i}") for i in range(4)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, rows, "").collect()}
    assert got == {0: "own 0", 1: "own 1", 2: "own 2", 3: f"{LINE}\nown 3"}
