"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosines.

Normalised vectors are projected on random directions, and each projection is
cut into steps of a fixed width.  A table puts vectors together that agree in
all of its steps; close vectors do so in at least one of the tables with the
wanted recall.  Members of a bucket are compared by their exact cosine, and so
are all members of the components that this yields.  Equal vectors are
compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.links import bucket_links, components, cross_links, member_links
from tidemark.llm.storage import stored

THRESHOLD = 0.9
WIDTH = 2.0
RECALL = 0.98
# Unrelated vectors that a bucket may hold on average.
COMPANY = 16


def agreement(cosine: float, width: float = WIDTH) -> float:
    """Probability that two unit vectors fall into the same step of one projection."""
    t = width / math.sqrt(2 - 2 * cosine)
    return math.erf(t / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def table_shape(vectors: int) -> tuple[int, int]:
    """(projections a table, tables) for so many vectors: more of them need finer buckets."""
    steps = max(4, math.ceil(math.log(max(vectors, 1) / COMPANY + 1) / -math.log(agreement(0.0))))
    return steps, math.ceil(math.log(1 - RECALL) / math.log(1 - agreement(THRESHOLD) ** steps))


def _unit(payloads: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(payloads), np.float32).reshape(len(payloads), -1).astype(np.float64)
    # Scaled first, so that squares of very small or large numbers stay finite.
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _close(payloads: list[bytes]) -> np.ndarray:
    """Pairs with a cosine of the threshold or more, in double precision."""
    x = _unit(payloads)
    return x @ x.T >= THRESHOLD


def _buckets(vectors: DataFrame, steps: int, tables: int) -> DataFrame:
    """(bucket, id), one row per vector and table."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                payloads = some.column("payload").to_pylist()
                ids, sizes = some.column("id").to_numpy(), np.array([len(p) for p in payloads])
                for size in np.unique(sizes):  # vectors of other lengths are compared apart
                    own = np.flatnonzero(sizes == size)
                    x = _unit([payloads[i] for i in own])
                    rng = np.random.default_rng(5)
                    lines = rng.standard_normal((x.shape[1], steps * tables))
                    cut = np.floor((x @ lines + rng.uniform(0, WIDTH, steps * tables)) / WIDTH).astype(np.int64)
                    cut = cut.reshape(len(own), tables, steps).astype(np.uint64)
                    key = np.full((len(own), tables), size, dtype=np.uint64) + np.arange(tables, dtype=np.uint64) * np.uint64(1 << 32)
                    for i in range(steps):
                        key = (key ^ cut[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
                        key ^= key >> np.uint64(29)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.astype(np.int64).ravel()), pa.array(np.repeat(ids[own], tables))], ["bucket", "id"]
                    )

    return vectors.select("id", "payload").mapInArrow(hashed, "bucket long, id long")


def _packed(embeddings: DataFrame) -> DataFrame:
    """vec_id and the vector as bytes; null where the vector can't be compared."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vector in batch.column("embedding"):
                x = None
                if vector.is_valid and not vector.values.null_count:
                    x = vector.values.to_numpy()
                    x = x.tobytes() if len(x) and np.isfinite(x).all() and x.any() else None
                out.append(x)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(out, pa.binary())], ["vec_id", "payload"])

    return embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).mapInArrow(
        pack, "vec_id long, payload binary"
    )


def near_duplicates(embeddings: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    n_links: other vectors with a cosine of 0.9 or more.  component_id: the
    smallest vec_id reachable by links, the vector's own included.  kept:
    whether that is its own.

    Defined cases: vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of different
    lengths; rows with a null vec_id are left out; rows that repeat a vec_id
    count as vectors of their own but give one row; an empty table gives no
    rows.  Other columns are ignored.
    """
    packed = stored(_packed(embeddings.where("vec_id is not null")), "vectors")
    vectors = stored(
        packed.where("payload is not null").groupBy("payload").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")),
        "distinct-vectors",
    )
    buckets = stored(_buckets(vectors, *table_shape(vectors.count())), "buckets")
    payloads = vectors.select("id", "payload")
    candidates = components(bucket_links(buckets, payloads, _close))
    more = cross_links(buckets, payloads, candidates, _close)
    if more is not None:
        candidates = components(candidates.select("id", F.col("component").alias("peer")).union(more))
    members = candidates.join(vectors, "id")
    links = stored(member_links(members, _close), "exact-links")
    classes = components(links.select("id", "peer"))
    per_vector = vectors.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(classes, "id", "left")
    found = packed.join(per_vector, "payload", "left").groupBy("vec_id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.coalesce(F.col("weight") - 1, F.lit(0))).alias("n_links"),
        F.min(F.coalesce("component", "id", "vec_id")).alias("component_id"),
    )
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
