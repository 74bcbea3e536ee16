"""Encoding, packing and storing token ids, against the libraries themselves and exact round trips."""

from __future__ import annotations

import base64
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from somnus.llm import byte_bpe, packing, token_store
from somnus.llm.tokenizers_library import definition
from somnus.session import run_folder

FOLDER = os.environ["TOKENIZER_DIR"]
#: Made-up texts: runs of white space, letters of several scripts, strings of special tokens, no text at all.
TEXTS = [None, "", " ", "a", "a  b", "a   b \n c", "\n\n", "x  y", "it's 'S", "İ ΣΣ ß é", "<|endoftext|> x", "café 漢字 \U0001f642!!", "aa" * 3000, "The same line.\n" * 900, "The same line.\n" * 900, "a\x1c \x1cb"]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe(byte_bpe.rank_lines(f"{FOLDER}/byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(bpe):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})


def test_byte_bpe_equals_the_library(spark, documents, library):
    ranks = byte_bpe.rank_lines(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_byte_bpe_on_random_letters(bpe, library):
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choice("theringTHE \n'sté12!?漢") for _ in range(draw.randint(0, 50)))
        assert bpe.encode(text) == library.encode_ordinary(text)


def test_long_texts_and_rare_words_are_encoded_in_parts(spark, library):
    draw = random.Random(8)
    rare = lambda n: " ".join("".join(draw.choices("abcdefgé", k=9)) for _ in range(n))
    texts = {1: rare(400_000), 2: "short", 3: rare(200_000), 4: None, **{i: rare(50) for i in range(5, 300)}}
    ranks = byte_bpe.rank_lines(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1), ranks), ranks)
    got = {r["doc_id"]: r for r in rows.collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        assert np.array_equal(np.frombuffer(got[i]["ids"], "<u4"), library.encode_ordinary(text or ""))
        assert bytes(got[i]["decoded"]) == (text or "").encode()


def test_best_fill_is_as_near_as_any_choice():
    draw = random.Random(2)
    for _ in range(200):
        counts = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(4)}
        capacity = draw.randint(0, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * i for s in sums for i in range(n + 1)}
        chosen = packing.best_fill(counts, capacity)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= capacity)


@pytest.mark.parametrize("window", [64, 4096])
def test_packing_lays_every_id_once(spark, documents, window):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    tokenizer.encode_special_tokens = True
    rows = packing.pack(documents.coalesce(1), definition(f"{FOLDER}/word_bpe_49k.json"), 2, window=window).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_document[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(TEXTS):
        pieces = sorted(by_document[i], key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r["start"] for r in pieces] == np.cumsum([0, *[r["length"] for r in pieces]])[:-1].tolist()
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in pieces]).tolist()
        assert [r["offset"] for r in pieces] == [0, *ends[:-1]]
        assert ends[-1] <= window and ends[-1] & (ends[-1] - 1) == 0


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 32), st.integers(0, 300), st.randoms(use_true_random=False))
def test_bit_packing_round_trip(width, size, draw):
    ids = np.array([draw.getrandbits(width) for _ in range(size)], np.uint32)
    packed = token_store.pack_ids(ids, width)
    assert len(packed) == -(-size // 64) * width * 8
    start = draw.randint(0, size)
    stop = draw.randint(start, size)
    assert token_store.unpack_ids(packed, width, start, stop).tolist() == ids[start:stop].tolist()


def test_token_store_reads_what_was_written(spark, documents):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    path = run_folder(spark, "token-store-test")
    token_store.write(documents.repartition(3), definition(f"{FOLDER}/byte_bpe_50k.json"), 50_257, 0, path)
    rows = token_store.read(spark, path).orderBy("doc_id").select("*", F.crc32("ids").alias("crc")).collect()
    before = 0
    for r, text in zip(rows, TEXTS, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r["start"], r["n_tokens"]) == (before, len(ids))
        assert r["crc"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        before += len(ids)
    some = token_store.read(spark, path, only=[3, 12]).orderBy("doc_id").collect()
    assert [tuple(r) for r in some] == [tuple(r)[:4] for r in rows if r["doc_id"] in (3, 12)]


def test_empty_tables(spark, documents):
    none, path = documents.where("false"), run_folder(spark, "token-store-test")
    ranks = byte_bpe.rank_lines(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    assert byte_bpe.decode(byte_bpe.encode(none, ranks), ranks).count() == 0
    assert packing.pack(none, definition(f"{FOLDER}/word_bpe_49k.json"), 2).count() == 0
    token_store.write(none, definition(f"{FOLDER}/byte_bpe_50k.json"), 50_257, 0, path)
    assert token_store.read(spark, path).count() == 0


def test_rank_file_is_read_whole(bpe):
    lines = byte_bpe.rank_lines(f"{FOLDER}/byte_bpe_multi_50k.tiktoken").splitlines()
    assert len(bpe.ranks) == len(lines) and bpe.ranks[base64.b64decode(lines[0].split()[0])] == int(lines[0].split()[1])
