"""A store of token ids, bit-packed at the width that the vocabulary needs.

A store is a Parquet table of blocks in ascending document order. A block
holds whole documents: their keys, where each one's ids end, and all ids in
``width`` bits each. Ids are packed in groups of 64, which fill ``width``
64-bit words, so any group is found by its number and groups are packed and
unpacked as columns of an array. ``shard`` and ``first`` place a block: the
ids before it are those of all earlier shards and ``first`` more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somnus.llm.tokenizers_library import word_table
from somnus.llm.words import encode_texts

GROUP = 64
BLOCK_IDS = 1 << 18


def width_of(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each (at most 32), the last group filled up with zeros."""
    groups = np.zeros((-(-len(ids) // GROUP), GROUP), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    groups = np.ascontiguousarray(groups.T)
    words = np.zeros((width, groups.shape[1]), np.uint64)
    for i in range(GROUP):
        word, shift = divmod(i * width, 64)
        words[word] |= groups[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= groups[i] >> np.uint64(64 - shift)
    return words.T.astype("<u8").tobytes()


def unpack_ids(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block. Only their groups are read."""
    low, high = start // GROUP, -(-stop // GROUP)
    words = np.frombuffer(packed, "<u8", (high - low) * width, low * width * 8).reshape(-1, width).T
    words = np.ascontiguousarray(words)
    out = np.empty((GROUP, high - low), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(GROUP):
        word, shift = divmod(i * width, 64)
        ids = words[word] >> np.uint64(shift)
        if shift + width > 64:
            ids = ids | words[word + 1] << np.uint64(64 - shift)
        out[i] = ids & mask
    return np.ascontiguousarray(out.T).reshape(-1)[start - low * GROUP : stop - low * GROUP]


def write(documents: DataFrame, definition: str, vocabulary: int, end_id: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts, end each with ``end_id`` and write them to a new store at ``path``.

    Documents are in ascending order of ``key``, nulls first and equal keys by
    text. A null or empty text is ``end_id`` alone.
    """
    width = width_of(vocabulary)
    source = documents.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    kind = source.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(definition)
        shard, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, starts = encode_texts(batch.column(1), table, space_joins_next=True)
            ids = np.insert(ids, starts[1:], end_id)
            ends = starts[1:] + np.arange(1, len(starts))
            at = 0
            while at < len(ends):
                begin = int(ends[at - 1]) if at else 0
                to = max(at + 1, int(np.searchsorted(ends, begin + BLOCK_IDS, "right")))
                stop = int(ends[to - 1])
                row = [[shard], [first], [stop - begin], [width], [batch.column(0).slice(at, to - at).to_pylist()], [ends[at:to] - begin], [pack_ids(ids[begin:stop], width)]]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(batch.column(0).type), pa.list_(pa.int64()), pa.binary()]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(row, kinds)], names=["shard", "first", "ids", "width", "keys", "ends", "packed"])
                first += stop - begin
                at = to

    blocks = source.mapInArrow(run, f"shard bigint, first bigint, ids bigint, width int, keys array<{kind}>, ends array<bigint>, packed binary")
    blocks.write.parquet(path)


def read(spark: SparkSession, path: str, key: str = "doc_id", only: list | None = None) -> DataFrame:
    """Documents of a store: ``key``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. ``only`` names the
    keys to read: other blocks are skipped and other documents not unpacked.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    # One row a shard, so a row for each task that wrote.
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = blocks.groupBy("shard").agg(F.sum("ids").alias("ids")).select("shard", F.coalesce(before, F.lit(0)).alias("base"))
    placed = blocks.join(shards, "shard").select((F.col("base") + F.col("first")).alias("base"), "width", "keys", "ends", "packed")
    if only is not None:
        placed = placed.where(F.arrays_overlap("keys", F.array(*map(F.lit, only))))
    wanted = None if only is None else set(only)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, width, keys, ends, packed in zip(*(batch.column(i) for i in range(5))):
                stops = ends.values.to_numpy()
                starts = np.concatenate([[0], stops[:-1]])
                keys, bits, data = keys.values, width.as_py(), packed.as_buffer()
                if wanted is None:
                    flat = unpack_ids(data, bits, 0, int(stops[-1])).astype("<u4", copy=False).tobytes()
                    ids = [flat[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())]
                else:
                    at = np.array([i for i, k in enumerate(keys.to_pylist()) if k in wanted], int)
                    keys, starts, stops = keys.take(pa.array(at)), starts[at], stops[at]
                    ids = [unpack_ids(data, bits, a, b).astype("<u4", copy=False).tobytes() for a, b in zip(starts.tolist(), stops.tolist())]
                yield pa.record_batch([keys, pa.array(base.as_py() + starts), pa.array(stops - starts), pa.array(ids, pa.binary())], names=[key, "start", "n_tokens", "ids"])

    return placed.mapInArrow(run, f"`{key}` {kind}, start bigint, n_tokens bigint, ids binary")
