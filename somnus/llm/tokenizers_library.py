"""Encoding with a vocabulary file of the ``tokenizers`` library, word by word."""

from __future__ import annotations

import os
import re
from pathlib import Path

from somnus.llm.words import WordTable, worker_memo

#: How byte-level vocabularies write a space.
SPACE_MARK = "\u0120"


def word_table(definition: str) -> WordTable:
    """This worker's table for the tokenizer that the JSON text ``definition`` describes."""
    return worker_memo(_new_table, definition)


def _new_table(definition: str) -> WordTable:
    """Strings of special tokens in a text are ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def library(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    # The model alone encodes a word of ASCII letters, which the splitter leaves whole: most of the
    # time goes into normalising and splitting. A vocabulary where that differs doesn't use it.
    lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("Ab") == "ab"
    tokens = tokenizer.model.tokenize

    def model(word: str) -> list[int]:
        return [t.id for t in tokens((word.lower() if lower else word).replace(" ", "" if lower else SPACE_MARK))]

    probes = ["Probing", " plainwords", " A", "thxqz"]
    plain = re.compile(" ?[A-Za-z]+").fullmatch if list(map(model, probes)) == library(probes) else lambda word: None

    def encode(words: list[str]) -> list[list[int]]:
        rest = iter(library([w for w in words if not plain(w)]))
        return [model(w) if plain(w) else next(rest) for w in words]

    return WordTable(encode)


def definition(path: str) -> str:
    """A vocabulary file's text. It has the size of one vocabulary and travels to the executors with the tasks."""
    return Path(path).read_text(encoding="utf-8")
