"""Near-duplicate texts: a similarity join on five-word shingles by chosen paths.

Documents are split recursively on sampled shingles that they share: a run
samples one shingle of each document (the least under a hash function), puts
documents with the same one together, and splits groups that are still large
by the next sample.  All members of a group are compared, in pairs of blocks
if it stays large.  A pair at the threshold survives a run of ``DEPTH`` splits
with probability 0.8 ** DEPTH at least, so ``runs_for`` says how many runs
reach the wanted recall.

The comparison inside groups uses the samples themselves and yields candidate
components.  Within these, all pairs are compared by their whole shingle sets,
so links are exact.  Documents with equal shingle sets are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.links import BLOCK, bucket_links, components, cross_links, member_links
from tidemark.llm.storage import stored
from tidemark.llm.words import Remembered

WORDS = 5
THRESHOLD = 0.8
DEPTH = 4
RECALL = 0.999


def runs_for(recall: float, threshold: float = THRESHOLD, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


RUNS = runs_for(RECALL)
_HASHES = Remembered(lambda word: xxhash.xxh64_intdigest(word), 100_000)
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, RUNS * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words; a shorter text is one run."""
    words = text.split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    n = min(WORDS, len(words))
    total = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(words) - n + 1 + i]
        total ^= total >> np.uint64(31)
    return np.unique(total)


def samples(found: np.ndarray) -> np.ndarray:
    """For each split of each run, the high half of the least hash."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(found), 4096):  # bounded memory for very long texts
        part = found[at : at + 4096, None] * _FACTORS
        least = np.minimum(least, part.min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def _alike(payloads: list[bytes]) -> np.ndarray:
    """Pairs whose samples agree so often that their similarity may reach the threshold."""
    x = np.frombuffer(b"".join(payloads), np.uint32).reshape(len(payloads), -1)
    same = np.zeros((len(x), len(x)), dtype=np.uint16)
    for column in x.T:
        same += column[:, None] == column
    slack = 4 * math.sqrt(THRESHOLD * (1 - THRESHOLD) / x.shape[1])
    return same >= (THRESHOLD - slack) * x.shape[1]


def _similar(payloads: list[bytes]) -> np.ndarray:
    """Pairs whose shingle sets have a Jaccard similarity of the threshold or more."""
    sets = [np.frombuffer(p, np.uint64) for p in payloads]
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        shared = np.array([[sizes[0], common], [common, sizes[1]]])
    else:
        values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        column = np.cumsum(times > 1) - 1  # a shingle of one set alone is in no intersection
        keep = times[place] > 1
        owner, place = owner[keep], column[place[keep]]
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for first in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
            a, b = np.searchsorted(place, (first, first + 4096))
            part = np.zeros((len(sets), 4096), dtype=np.float32)
            part[owner[a:b], place[a:b] - first] = 1
            shared += part @ part.T
    union = sizes[:, None] + sizes - shared
    return (shared >= THRESHOLD * union - 1e-6) & (shared > 0)


def _signatures(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the shingle set (null without words) and the samples."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py() or "") for t in batch.column("text")]
            digests = [xxhash.xxh128_digest(s.tobytes()) if len(s) else None for s in sets]
            signs = [samples(s).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(signs, pa.binary())],
                ["doc_id", "digest", "payload"],
            )

    return docs.mapInArrow(sign, "doc_id long, digest binary, payload binary")


def _paths(texts: DataFrame) -> DataFrame:
    """id and, for each run, the hashes p1 to p4 of its first 1 to DEPTH samples."""
    size = 4 * DEPTH
    run = F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1))).alias("run")
    prefix = [
        F.xxhash64("run", F.substring("payload", F.col("run") * size + 1, F.lit(4 * depth))).alias(f"p{depth}")
        for depth in range(1, DEPTH + 1)
    ]
    return texts.select("id", "payload", run).select("id", *prefix)


def _small_groups(texts: DataFrame) -> DataFrame:
    """(bucket, id): every run's groups of two or more, split while they are large and can be."""
    rows, found = stored(_paths(texts), "paths"), []
    for depth in range(1, DEPTH + 1):
        path = f"p{depth}"
        rows = rows.join(rows.groupBy(path).agg(F.count("*").alias("n")).where("n > 1"), path)
        done = rows if depth == DEPTH else rows.where(F.col("n") <= BLOCK // 10)
        found.append(done.select(F.col(path).alias("bucket"), "id"))
        rows = rows.where(F.col("n") > BLOCK // 10).drop("n", path)
    groups = found[0]
    for more in found[1:]:
        groups = groups.union(more)
    return groups


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, copy_of.

    n_links: other documents with a similarity of 0.8 or more, copies
    included.  class_id: the smallest doc_id reachable by links, the
    document's own included.  copy_of: the smallest doc_id with the same
    shingles.

    Defined cases: a text without words (null too) links with nothing; a text
    of fewer than five words links with texts of the same words only; rows
    with a null doc_id are left out; rows that repeat a doc_id count as copies
    of their texts but give one row, with the smallest class; an empty table
    gives no rows.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    signed = stored(_signatures(docs), "signatures")
    texts = stored(
        signed.where("digest is not null").groupBy("digest").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("weight"), F.first("payload").alias("payload")
        ),
        "texts",
    )
    groups = stored(_small_groups(texts), "groups")
    payloads = texts.select("id", "payload")
    candidates = components(bucket_links(groups, payloads, _alike))
    more = cross_links(groups, payloads, candidates, _alike)
    if more is not None:
        candidates = components(candidates.select("id", F.col("component").alias("peer")).union(more))
    members = candidates.join(texts.select("id", "weight"), "id")

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                sets = pa.array([shingles(t.as_py() or "").tobytes() for t in some.column("text")], pa.binary())
                yield pa.RecordBatch.from_arrays([*some.columns[:3], sets], ["id", "component", "weight", "payload"])

    sets = members.join(docs, F.col("id") == F.col("doc_id")).select("id", "component", "weight", "text")
    sets = sets.mapInArrow(with_shingles, "id long, component long, weight long, payload binary")
    links = stored(member_links(stored(sets, "shingles"), _similar), "exact-links")
    classes = components(links.select("id", "peer"))
    per_text = (
        texts.select("digest", "id", "weight")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(classes, "id", "left")
    )
    return signed.select("doc_id", "digest").join(per_text, "digest", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "id", "doc_id")).alias("class_id"),
        F.max(F.coalesce("links", F.lit(0)) + F.coalesce(F.col("weight") - 1, F.lit(0))).alias("n_links"),
        F.min(F.coalesce("id", "doc_id")).alias("copy_of"),
    )
