"""A binary store of token ids with Elias-Fano document boundaries.

``write_tokens`` encodes documents and writes blocks in ascending doc_id
order: one Parquet row per block with the concatenated ids and, in place of
64-bit offset tables, the boundaries and document ids as Elias-Fano sequences
(about ``2 + log2(range / count)`` bits an entry).  ``read_tokens`` gives each
document's place and ids back; ``Boundaries.select`` finds one document's
offset without decoding the others.

Defined cases: a null or empty text holds the end id alone; a null doc_id is
kept and sorts first; repeated doc_ids are kept as separate documents; an
empty table gives an empty store.  Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import WordEncoder, tokenizer_path

BLOCK_BYTES = 16 << 20
SELECT_STEP = 256
BLOCK_SCHEMA = (
    "shard int, block int, n_docs long, n_ids long, n_null int, id_bytes int, ids binary, "
    "bounds binary, first_doc long, docs binary"
)


class Boundaries:
    """A non-decreasing sequence of non-negative integers in Elias-Fano form.

    The low bits of each value lie packed side by side; the high bits are
    unary: value i sets bit ``high + i``.  Every 256th set bit's position is
    kept, so ``select`` scans one short stretch.
    """

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.width, self.low, self.high, self.samples = count, width, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> Boundaries:
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        width = max(0, int(values[-1] // np.uint64(n)).bit_length() - 1) if n else 0
        shifts = np.arange(width, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        return cls(n, width, low, np.packbits(bits, bitorder="little"), ones[::SELECT_STEP].astype(np.uint32))

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self.width, len(self.low), len(self.high)], dtype="<u4")
        return b"".join(x.tobytes() for x in (head, self.low, self.high, self.samples.astype("<u4")))

    @classmethod
    def from_bytes(cls, data: bytes) -> Boundaries:
        count, width, n_low, n_high = (int(x) for x in np.frombuffer(data, "<u4", 4))
        return cls(
            count, width,
            np.frombuffer(data, np.uint8, n_low, 16),
            np.frombuffer(data, np.uint8, n_high, 16 + n_low),
            np.frombuffer(data, "<u4", -1, 16 + n_low + n_high),
        )

    def _lows(self, first: int, count: int) -> np.ndarray:
        start, end = first * self.width, (first + count) * self.width
        bits = np.unpackbits(self.low[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :][: end - start]
        weights = np.uint64(1) << np.arange(self.width, dtype=np.uint64)
        return (bits.reshape(count, self.width) * weights).sum(axis=1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """Value i alone."""
        at, left = int(self.samples[i // SELECT_STEP]), i % SELECT_STEP
        byte, skip = at // 8, at % 8
        span = 64
        while True:  # grows only across a gap of unset bits
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + span], bitorder="little")[skip:])
            if len(ones) > left:
                high = at + int(ones[left]) - i
                return (high << self.width) | int(self._lows(i, 1)[0])
            span *= 2

    def values(self) -> np.ndarray:
        if not self.count:
            return np.zeros(0, dtype=np.int64)
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        high = (ones - np.arange(self.count)).astype(np.uint64)
        return ((high << np.uint64(self.width)) | self._lows(0, self.count)).astype(np.int64)


def _block(shard: int, number: int, docs: list, ids: list[bytes], id_bytes: int) -> dict:
    known = np.array([d for d in docs if d is not None], dtype=np.int64)
    ends = np.cumsum([len(x) // id_bytes for x in ids])
    return {
        "shard": shard, "block": number, "n_docs": len(docs), "n_ids": int(ends[-1]),
        "n_null": len(docs) - len(known), "id_bytes": id_bytes, "ids": b"".join(ids),
        "bounds": Boundaries.of(ends).to_bytes(), "first_doc": int(known[0]) if len(known) else None,
        "docs": Boundaries.of(known.astype(np.uint64) - known[:1].astype(np.uint64)).to_bytes(),
    }


def write_tokens(
    docs: DataFrame, path: str, vocabulary: str = "word_bpe_49k.json", end_id: int = 1, folder: str | None = None
) -> None:
    """Encode every whole text, append ``end_id`` and write the store to ``path``."""
    schema = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("n_docs", pa.int64()), ("n_ids", pa.int64()),
        ("n_null", pa.int32()), ("id_bytes", pa.int32()), ("ids", pa.binary()), ("bounds", pa.binary()),
        ("first_doc", pa.int64()), ("docs", pa.binary()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path(vocabulary, folder), False)
        id_bytes = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        end = np.array([end_id], dtype=f"<u{id_bytes}").tobytes()
        shard, number, held, docs, ids = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.frombuffer(encoder.encode(text.as_py() or ""), dtype="<u4")
                docs.append(doc)
                ids.append(found.astype(f"<u{id_bytes}").tobytes() + end)
                held += len(ids[-1])
                if held >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist([_block(shard, number, docs, ids, id_bytes)], schema)
                    number, held, docs, ids = number + 1, 0, [], []
        if docs:
            yield pa.RecordBatch.from_pylist([_block(shard, number, docs, ids, id_bytes)], schema)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


_ENCODERS: dict[tuple[str, bool], WordEncoder] = {}


def worker_encoder(path: str, spaces_kept: bool) -> WordEncoder:
    """This worker process's encoder, kept from task to task with the words it knows."""
    key = (path, spaces_kept)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(*key)
    return _ENCODERS[key]


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, start (ids before it in the store), n_tokens, ids_crc32, ids.

    ``ids`` are little-endian unsigned 32-bit integers, null without ``with_ids``.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    out = pa.schema([
        ("doc_id", pa.int64()), ("shard", pa.int32()), ("block", pa.int32()), ("place", pa.int64()),
        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary()),
    ])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i].as_py() for k in batch.schema.names}
                ends = Boundaries.from_bytes(row["bounds"]).values()
                starts = np.concatenate([[0], ends[:-1]])
                doc_ids = [None] * row["n_null"]
                if row["first_doc"] is not None:
                    doc_ids += (Boundaries.from_bytes(row["docs"]).values() + row["first_doc"]).tolist()
                all_ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                each = [all_ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()), pa.array([row["shard"]] * len(each), pa.int32()),
                        pa.array([row["block"]] * len(each), pa.int32()), pa.array(starts, pa.int64()),
                        pa.array(ends - starts, pa.int64()), pa.array(map(zlib.crc32, each), pa.int64()),
                        pa.array(each if with_ids else [None] * len(each), pa.binary()),
                    ],
                    schema=out,
                )

    entries = blocks.mapInArrow(decode, "doc_id long, shard int, block int, place long, n_tokens long, ids_crc32 long, ids binary")
    # Ids before each shard: one row per written file, so one task sums them.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("shard", "block", F.coalesce(inside, F.lit(0)).alias("block_start")).join(shards, "shard")
    return entries.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("shard_start") + F.col("block_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )
