"""Fill-in-the-middle rearrangement, against its definition in plain Python and an exact round trip."""

from __future__ import annotations

import hashlib
import random
import re

from somnus.llm import infill, queries


def _arranged(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def _rows():
    draw = random.Random(4)
    alphabet = ["a", "Z", "word", " ", "\n", "é", "漢", "\U0001f642", "0", "@", "[", "`", "{", "<", "<P", "S>", "\x00", "\x7f", "\x80"]
    texts = ["".join(draw.choice(alphabet) for _ in range(draw.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "a", "漢", "has <M> in it", "letters" * 20_000, "é" * 9, "x" * 8, "x" * 7 + "é", "word " * 100_000]
    return [*enumerate(texts), (None, "some text without an id"), (5, texts[5])]


def test_arrangement_follows_its_definition(spark):
    rows = _rows()
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, form int").repartition(3)
    got = infill.fill_in_middle(table, seed=1)
    got = got.withColumn("back", infill.restored(got.output, got.form)).collect()
    by_id = dict(rows)
    assert len(got) == len(rows) and {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r)[1:-1] == _arranged(r["doc_id"], by_id[r["doc_id"]])
        assert r["back"] == (by_id[r["doc_id"]] or "")
    assert infill.fill_in_middle(table.where("false"), seed=1).count() == 0


def test_query_gives_digests(spark, tmp_path):
    rows = _rows()[:60]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.fill_in_middle_texts(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(i, *_arranged(i, t)[:-1], sha(_arranged(i, t)[-1]), sha(t)) for i, t in rows]
    assert sorted(map(tuple, got.collect())) == want
