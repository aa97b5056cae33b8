"""Packing of tokenised documents into fixed-length training sequences.

Only the number of pieces of each length matters for a packing, and there are
at most ``capacity`` lengths.  So the corpus is tokenised once, the lengths
are counted, the layout is planned on those counts (a table whose size does
not depend on the corpus), and each piece finds its place by its length and
its rank among the pieces of that length.

The plan is best-two-fit: fill a sequence greedily with the longest piece that
fits, then replace its shortest piece by two unpacked pieces that fill the
widened gap more tightly, as long as such a pair exists.

Defined cases: a null or empty text is a piece of the end id alone; equal
texts and repeated or null doc_ids are packed as separate documents; an empty
table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.token_store import worker_encoder
from tidemark.llm.words import tokenizer_path


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first one that may be shorter."""
    first = n % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, n, capacity))]


def best_two_fit(counts: np.ndarray, capacity: int) -> Iterator[tuple[list[int], int]]:
    """(lengths in one sequence, number of such sequences) until ``counts[length]`` is used up."""
    left = np.array(counts, dtype=np.int64)
    sizes = np.arange(capacity + 1)

    def longest() -> np.ndarray:
        """For each gap, the longest unpacked length that fits it; 0 if none does."""
        return np.maximum.accumulate(np.where(left > 0, sizes, 0))

    fits = longest()
    while fits[capacity]:
        packed, gap = [], capacity

        def take(length: int) -> None:
            nonlocal fits, gap
            packed.append(length)
            gap -= length
            left[length] -= 1
            if not left[length]:
                fits = longest()

        while fits[gap]:
            take(int(fits[gap]))
        while gap and len(packed) > 1:
            shortest = min(packed)
            room = gap + shortest
            one = np.flatnonzero(left[: room + 1] > 0)
            two = fits[room - one]
            # A length that is there only once can't be its own partner.
            alone = (one == two) & (left[one] < 2)
            two = np.where(alone, fits[np.maximum(two - 1, 0)], two)
            both = np.where(two > 0, one + two, 0)
            if not len(both) or both.max() <= shortest:
                break
            at = int(both.argmax())
            packed.remove(shortest)
            gap = room
            take(int(one[at]))
            take(int(two[at]))
            left[shortest] += 1
            fits = longest()
        need = Counter(packed)
        times = 1 + min(int(left[n]) // k for n, k in need.items())
        for n, k in need.items():
            left[n] -= (times - 1) * k
        fits = longest()
        yield packed, times


def plan(counts: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: runs of ranks, sorted by (length, first rank)."""
    runs, sequence, used = [], 0, np.zeros(capacity + 1, dtype=np.int64)
    for packed, times in best_two_fit(counts, capacity):
        offset = 0
        for n in packed:
            runs.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def tokenised_pieces(docs: DataFrame, capacity: int, vocabulary: str, end_id: int, folder: str | None) -> DataFrame:
    """One row per piece, with its partition and its rank among that partition's pieces of its length."""
    kinds = [
        ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
        ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64()),
    ]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path(vocabulary, folder), True)
        end, part, seen = end_id.to_bytes(4, "little"), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, (start, n) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((doc, piece, start, n, zlib.crc32(ids[4 * start : 4 * (start + n)]), part, seen[n]))
                    seen[n] += 1
            columns = zip(*rows) if rows else [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds)], [n for n, _ in kinds])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def pack(
    docs: DataFrame, capacity: int = 1024, vocabulary: str = "byte_bpe_50k.json", end_id: int = 2, folder: str | None = None
) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` ids.

    One row per piece: doc_id, piece, start (its document's ids before it),
    length, ids_crc32, sequence_id, offset (place in the sequence, without gaps).
    """
    pieces = stored(tokenised_pieces(docs, capacity, vocabulary, end_id, folder), "pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        counts[row.length] = row.n
    layout = plan(counts, capacity)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = by_part.select("part", "length", F.coalesce(before, F.lit(0)).alias("first"))
    ranked = pieces.join(firsts, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("rank")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = int(layout["rank"].max(initial=0)) + int(counts.max()) + 1
        keys = layout["length"] * reach + layout["rank"]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            run = np.searchsorted(keys, batch.column("length").to_numpy() * reach + rank, side="right") - 1
            sequence = layout["sequence"][run] + rank - layout["rank"][run]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(layout["offset"][run])],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
