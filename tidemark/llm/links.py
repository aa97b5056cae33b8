"""Links between similar items: comparison inside groups, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

# Most items compared with each other at once.
BLOCK = 500
# The side of items that are compared with all of their group.
WITHIN = 2


def _local_components(linked: np.ndarray) -> np.ndarray:
    """The first member of each item's component under a symmetric boolean matrix."""
    n = len(linked)
    first = np.full(n, -1)
    for i in range(n):
        if first[i] < 0:
            first[i] = i
            front = np.array([i])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (first < 0))
                first[front] = i
    return first


def compare_groups(rows: DataFrame, similar: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Compare all items of each group, whose size the caller bounds.

    ``rows``: ``key`` (the group), ``side``, ``id``, ``weight`` and ``payload``.
    Items of side 0 are compared with those of side 1, items of side WITHIN with
    all.  ``similar`` gives the boolean matrix of a list of payloads.  Result, for items with a
    link: id, links (the linked items' weights) and peer (an item of its component).
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(group: pa.Table) -> pa.RecordBatch | None:
            linked = similar(group["payload"].to_pylist())
            np.fill_diagonal(linked, False)
            side = group["side"].to_numpy()
            linked &= (side[:, None] != side) | (side == WITHIN)
            some = np.flatnonzero(linked.any(axis=0))
            if not len(some):
                return None
            ids = group["id"].to_numpy()
            links = linked[some] @ group["weight"].to_numpy()
            peers = ids[_local_components(linked)[some]]
            return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links), pa.array(peers)], ["id", "links", "peer"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column("key").to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if held and a < b and held[0].column("key")[0].as_py() != keys[a]:
                    if sum(x.num_rows for x in held) > 1 and (out := found(pa.Table.from_batches(held))):
                        yield out
                    held = []
                if a < b:
                    held.append(batch.slice(a, b - a))
        if sum(x.num_rows for x in held) > 1 and (out := found(pa.Table.from_batches(held))):
            yield out

    rows = rows.select("key", F.col("side").cast("int"), "id", F.col("weight").cast("long"), "payload")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "id long, links long, peer long")


def bucket_links(
    buckets: DataFrame, items: DataFrame, similar: Callable[[list[bytes]], np.ndarray]
) -> DataFrame:
    """Links (id, peer) between similar items of the same bucket.

    ``buckets``: ``bucket``, ``id``; ``items``: ``id``, ``payload``.  A large
    bucket is dealt into blocks, each with the bucket's first item, which ties
    them together.  Payloads travel only to buckets of two or more.
    """
    counts = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    counts = counts.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    block = F.pmod(F.xxhash64("id", "bucket"), F.col("blocks")).cast("int")
    dealt = buckets.join(counts.select("bucket", "blocks"), "bucket").select("bucket", block.alias("block"), "id")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ties = counts.where("blocks > 1").select("bucket", every.alias("block"), F.col("first").alias("id"))
    rows = dealt.union(ties).distinct().select(
        F.xxhash64("bucket", "block").alias("key"), F.lit(WITHIN).alias("side"), "id", F.lit(1).alias("weight")
    )
    return compare_groups(rows.join(items, "id"), similar).where("id != peer").select("id", "peer").distinct()


def cross_links(
    buckets: DataFrame, items: DataFrame, linked: DataFrame, similar: Callable[[list[bytes]], np.ndarray]
) -> DataFrame | None:
    """Links (id, peer) that ``bucket_links`` leaves out between the blocks of large buckets; None without such buckets.

    ``linked``: ``id``, ``component``, as far as known.  Every pair of blocks is
    a group of its own.  Only the members of a bucket's largest component are
    not compared with each other, as they are tied already.
    """
    sizes = stored(buckets.groupBy("bucket").count().where(F.col("count") > BLOCK).select("bucket"), "large-buckets")
    if sizes.isEmpty():
        return None
    large = buckets.join(sizes, "bucket").join(linked, "id", "left")
    large = stored(large.select("bucket", "id", F.coalesce("component", "id").alias("component")), "large-members")
    parts = large.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    parts = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
    rest, main = F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int"), F.ceil(F.col("main.n") / BLOCK).cast("int")
    parts = parts.select("bucket", F.col("main.component").alias("tied"), rest.alias("rest"), main.alias("main")).where("rest > 0")
    # The blocks of the largest component come last and meet only those before them.
    is_tied, place = F.col("component") == F.col("tied"), F.xxhash64("id", "bucket")
    own = F.when(is_tied, F.col("rest") + F.pmod(place, F.col("main"))).otherwise(F.pmod(place, F.col("rest"))).cast("int")
    last = F.when(is_tied, F.col("rest") - 1).otherwise(F.col("rest") + F.col("main") - 1)
    rows = large.join(parts, "bucket").select("bucket", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    rows = rows.select(
        F.xxhash64("bucket", low, high).alias("key"),
        F.when(low == high, WITHIN).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
        "id",
        F.lit(1).alias("weight"),
    )
    return compare_groups(rows.join(items, "id"), similar).where("id != peer").select("id", "peer").distinct()


def member_links(members: DataFrame, similar: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Compare all members of each component: (id, links, peer), for each block in which an item has links.

    ``members``: ``component``, ``id``, ``weight``, ``payload``.  A large
    component is cut into blocks, and each pair of blocks is a group of its own.
    """
    counts = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = members.join(counts, "component").withColumn("own", own).select("*", others)
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return compare_groups(
        rows.select(
            F.xxhash64("component", low, high).alias("key"),
            F.when(low == high, WITHIN).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
            "id",
            "weight",
            "payload",
        ),
        similar,
    )


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for all ids of ``edges`` (id, peer); a component is named by its smallest id.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest node that it knows.
    Each step is a grouped minimum and a join, so a hub's neighbours are never
    gathered in one place.
    """
    a, b = F.greatest("id", "peer"), F.least("id", "peer")
    edges = stored(edges.select(a.alias("a"), b.alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        known = large.join(least, "a")
        small = known.select("a", F.col("m").alias("b")).union(known.where("b != m").select("b", "m")).distinct()
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b")).distinct()
