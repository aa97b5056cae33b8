"""Stretches of a text that repeat themselves, found on its grammar.

The word ids of a text are compressed by Re-Pair: the most frequent pair of
neighbours becomes a new symbol, again and again, until no pair occurs twice.
A repetition lies across the inner boundary of some symbol, so each symbol is
searched once, around that boundary only, however often it occurs; what is
found is carried to all places that the symbol derives.

A run is a stretch of words with smallest period q, at least ``LEAST_WORDS``
and three periods long, that no neighbouring word extends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 24, 3
# Any window of this many words inside a run occurs again one period before or after.
WINDOW = LEAST_WORDS // LEAST_PERIODS

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = "array<struct<start:long,length:long,period:long>>"


def re_pair(symbols: list[int]) -> tuple[list[tuple[int, int]], list[int]]:
    """Rules and rest of a sequence of ids from 0 up: rule r makes symbol ``max id + 1 + r`` of a pair."""
    end, rules, first_new = len(symbols), [], max(symbols, default=-1) + 1
    symbols = [*symbols, -1]  # the place after the last one, which is also the place before the first
    after, before = list(range(1, end + 1)) + [0], [end, *range(end)]
    places: dict[tuple[int, int], list[int]] = {}
    for i in range(end - 1):
        places.setdefault((symbols[i], symbols[i + 1]), []).append(i)
    # Pairs of equal count go by age, which keeps the rules shallow.
    queue = [(-len(found), age, pair) for age, (pair, found) in enumerate(places.items()) if len(found) > 1]
    heapify(queue)
    age = len(places)
    while queue:
        promised, _, pair = heappop(queue)
        left, right = pair
        found, free = [], -1
        for i in places[pair]:  # some are gone or overlap since they were noted
            if symbols[i] == left and symbols[after[i]] == right and i != free:
                found.append(i)
                free = after[i]
        if len(found) < 2:
            places[pair] = found
            continue
        if len(found) < -promised and queue and len(found) < -queue[0][0]:
            places[pair] = found
            heappush(queue, (-len(found), age, pair))
            age += 1
            continue
        del places[pair]
        new = first_new + len(rules)
        rules.append(pair)
        fresh = set()
        for i in found:
            gone = after[i]
            symbols[i], symbols[gone] = new, -2
            after[i] = after[gone]
            before[after[i]] = i
        for i in found:
            for at in (before[i], i):
                made = symbols[at], symbols[after[at]]
                if made[0] >= 0 and made[1] >= 0 and (at == i or made[0] != new):
                    places.setdefault(made, []).append(at)
                    fresh.add(made)
        for made in sorted(fresh):
            if len(places[made]) > 1:
                places[made] = sorted(set(places[made]))
                heappush(queue, (-len(places[made]), age, made))
                age += 1
    rest, at = [], after[end]
    while at != end:
        rest.append(symbols[at])
        at = after[at]
    return rules, rest


def _common(ids: np.ndarray, i: int, j: int, most: int, step: int) -> int:
    """How many words from i and from j on (step 1) or back from them (step -1) are equal, up to ``most``."""
    n, block = 0, 32
    while n < most:
        m = min(block, most - n)
        if step > 0:
            same = ids[i + n : i + n + m] == ids[j + n : j + n + m]
        else:
            same = (ids[i - n - m + 1 : i - n + 1] == ids[j - n - m + 1 : j - n + 1])[::-1]
        if not same.all():
            return n + int(same.argmin())
        n, block = n + m, block * 4
    return most


def _crossing(ids: np.ndarray, windows: np.ndarray, lo: int, cut: int, hi: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of the longest repetitions inside [lo, hi) that have words on both sides of ``cut``.

    ``windows[i]`` is equal for equal windows of ``WINDOW`` words from i on.
    """
    most = (hi - lo) // LEAST_PERIODS
    periods = set()
    # One period apart, at least a window's words before or behind the cut are equal.
    for at in (cut, cut - WINDOW):
        if lo <= at < len(windows):
            near = windows[max(lo, at - most) : min(hi, at + most + 1)] == windows[at]
            periods.update(abs(int(d)) for d in np.flatnonzero(near) + max(lo, at - most) - at)
    found: list[tuple[int, int, int]] = []
    for q in sorted(periods - {0}):
        for i, j in ((cut, cut + q), (cut - q, cut)):
            if i < lo or j > hi or any(q % p == 0 and s <= i and j <= e for s, e, p in found):
                continue  # outside, or a multiple of a period found before
            start = i - _common(ids, i - 1, j - 1, i - lo, -1)
            end = j + _common(ids, i, j, hi - j, 1)
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * q) and (start, end, q) not in found:
                found.append((start, end, q))
    return found


def _runs_of_part(ids: np.ndarray, windows: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of one part of a text."""
    names, small = np.unique(ids, return_inverse=True)
    rules, rest = re_pair(small.tolist())
    base = len(names)
    # What is left becomes the start symbol by pairing neighbours, level by level.
    while len(rest) > 1:
        pairs = list(zip(rest[::2], rest[1::2]))
        odd = rest[2 * len(pairs) :]
        rest = list(range(base + len(rules), base + len(rules) + len(pairs))) + odd
        rules += pairs
    sizes = [1] * base
    for left, right in rules:
        sizes.append(sizes[left] + sizes[right])
    places: dict[int, list[int]] = {rest[0]: [0]}
    found = set()
    for symbol in range(base + len(rules) - 1, base - 1, -1):  # a symbol is made before those that hold it
        at = places.pop(symbol, None)
        if at is None:
            continue
        left, right = rules[symbol - base]
        middle = sizes[left]
        for start, end, q in _crossing(ids, windows, at[0], at[0] + middle, at[0] + sizes[symbol]):
            found.update((start - at[0] + i, end - at[0] + i, q) for i in at)
        if sizes[left] >= LEAST_WORDS:
            places.setdefault(left, []).extend(at)
        if sizes[right] >= LEAST_WORDS:
            places.setdefault(right, []).extend(i + middle for i in at)
    return _longest(found)


def _longest(found: set[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Without those that lie inside another of the same period."""
    kept, reach = [], {}
    for start, end, q in sorted(found, key=lambda r: (r[0], -r[1], r[2])):
        if end > reach.get(q, -1):
            kept.append((start, end, q))
            reach[q] = end
    return kept


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period."""
    if len(words) < LEAST_WORDS:
        return []
    known: dict[str, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    mixed = np.zeros(len(ids) - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        mixed = (mixed + ids[k : k + len(mixed)].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    # Only where all windows occur again can there be a run.
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    again = np.zeros(len(mixed) + 2, np.int8)
    again[order[1:][same] + 1] = again[order[:-1][same] + 1] = 1
    edges = np.flatnonzero(np.diff(again))
    found = []
    for lo, hi in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if hi - lo + WINDOW - 1 >= LEAST_WORDS:
            part = _runs_of_part(ids[lo : hi + WINDOW - 1], mixed[lo:hi])
            found += [(lo + start, end - start, q) for start, end, q in part]
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The text with only the first period of each run left, words joined by one space."""
    if not runs:
        return " ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, q in runs:
        kept[start + q : start + length] = False
    return " ".join(w for w, k in zip(words, kept.tolist()) if k)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``runs`` (start, length, period; in words) and ``collapsed``.

    A null or empty text has no runs and collapses to an empty one.  Rows are
    independent: repeated ids and equal rows all return, an empty table gives
    no rows, and other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column("text"):
                words = _WORD.findall(text.as_py() or "")
                found = find_runs(words)
                runs.append([{"start": s, "length": n, "period": q} for s, n, q in found])
                texts.append(collapse(words, found))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(runs, kind), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"]
            )

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(search, f"doc_id long, runs {RUNS}, collapsed string")


def strongest(runs: Column) -> Column:
    """Of an array of runs the one that repeats most often for its period; ties go to the first, then shortest period."""
    return F.array_sort(runs, _order)[0]


def _order(a: Column, b: Column) -> Column:
    more = b["length"] * a["period"] - a["length"] * b["period"]
    first = F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
    return F.signum(first).cast("int")
