"""Phrases whose words come together far more often than their parts suggest.

Counts of up to three neighbouring words are held in weighted acyclic
automata: states and arcs as in a trie, with equal states shared, and weights
that add up to the number of occurrences of all that a prefix begins.  Each
task builds automata from the sorted windows of its shard, one for each range
of prefixes.  The automata of a range are united by adding their weights, and
the parts of a phrase are looked up by running them through the automaton of
their range.

A prefix is a pair of words, dealt to ranges by hash; a word's own count is
kept beside the automata.  So a very common word does not draw all that
follows it into one range, and a task holds one range at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

# Text for which one range is meant; larger ranges make fewer rows and need more memory.
RANGE_BYTES = 16 << 20
# Words that a task gathers before it builds automata.
SHARD_WORDS = 2_000_000

_BREAK = re.compile(rb"[.,;:!?\x0A-\x0D]")
_NONE, _END = 0, 1  # ids of no word and of the end of a piece
RANGES = "lang string, part int, automaton binary, words array<binary>, counts binary, total long"


class _Ids(dict):
    """word -> 64-bit id, for the words of one shard."""

    def __init__(self):
        super().__init__({b"\n": _END})

    def __missing__(self, word: bytes) -> int:
        self[word] = found = max(xxhash.xxh64_intdigest(word), 2)
        return found


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in small letters A to Z; a line feed ends each piece."""
    marked = _BREAK.sub(b" \n ", (text or "").encode().lower().replace(b"\t", b" "))
    return [w for w in marked.split(b" ") if w] + [b"\n"]


def part_of(first: np.ndarray, second: np.ndarray, parts: int) -> np.ndarray:
    """The range of a prefix; a word alone has 0 as its second."""
    mixed = (first + second * np.uint64(31) + np.uint64(7)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(33)).astype(np.int64) % parts


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where the values of sorted columns change, the first place included."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(changed)


@dataclass
class Automaton:
    """Three levels of arcs; ``*_end`` says where the arcs of the state that an arc leads to end.

    first -> second: arcs of the state behind ``firsts[i]`` are
    ``seconds[first_end[i - 1] : first_end[i]]``.  Each of those leads to the
    shared state ``state[j]``, whose arcs are ``thirds[state_end[s - 1] : state_end[s]]``.
    A third word 0 is the end of the phrase.
    """

    firsts: np.ndarray
    first_end: np.ndarray
    seconds: np.ndarray
    state: np.ndarray
    thirds: np.ndarray
    weights: np.ndarray
    state_end: np.ndarray

    @classmethod
    def of(cls, windows: np.ndarray, counts: np.ndarray) -> Automaton:
        """From different windows (3 rows of ids) in ascending order."""
        pair = _starts(windows[0], windows[1])
        first = _starts(windows[0][pair])
        sizes = np.diff(np.append(pair, len(counts)))
        # Equal states have equal sums over their arcs.
        arcs = (windows[2] ^ (counts.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0x9E3779B97F4A7C15)
        arcs = (arcs ^ (arcs >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        marks = np.add.reduceat(arcs, pair) if len(pair) else arcs
        _, chosen, state = np.unique(marks, return_index=True, return_inverse=True)
        kept = _spread(pair[chosen], sizes[chosen])
        return cls(
            windows[0][pair][first], np.append(first[1:], len(pair)), windows[1][pair], state,
            windows[2][kept], counts[kept], np.cumsum(sizes[chosen]),
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """All windows in ascending order, and their counts."""
        sizes = np.diff(self.state_end, prepend=0)[self.state]
        arcs = _spread((self.state_end - np.diff(self.state_end, prepend=0))[self.state], sizes)
        firsts = np.repeat(self.firsts, np.diff(self.first_end, prepend=0))
        return np.stack([np.repeat(firsts, sizes), np.repeat(self.seconds, sizes), self.thirds[arcs]]), self.weights[arcs]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of words in ascending order, and the sums of what they begin."""
        sums = np.diff(np.append(0, np.cumsum(self.weights))[self.state_end], prepend=0) if len(self.state_end) else self.weights
        return np.stack([np.repeat(self.firsts, np.diff(self.first_end, prepend=0)), self.seconds]), sums[self.state]

    def to_bytes(self) -> bytes:
        parts = [np.asarray(x, np.uint32 if i in (1, 3, 6) else np.uint64) for i, x in enumerate(astuple(self))]
        return np.array([len(p) for p in parts], np.uint64).tobytes() + b"".join(p.tobytes() for p in parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> Automaton:
        parts, at = [], 7 * 8
        for i, n in enumerate(np.frombuffer(data, np.uint64, 7).astype(int).tolist()):
            kind = np.dtype(np.uint32 if i in (1, 3, 6) else np.uint64)
            part = np.frombuffer(data, kind, n, at)
            parts.append(part if i in (0, 2, 4) else part.astype(np.int64))
            at += n * kind.itemsize
        return cls(*parts)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of consecutive stretches."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _summed(windows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different windows in ascending order, the counts of equal ones added."""
    order = np.lexsort(windows[::-1])
    windows = windows[:, order]
    starts = _starts(*windows)
    return windows[:, starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def _sharded(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Automata and word counts of a shard, one row for each language and range."""
    known, texts, size = _Ids(), {}, 0

    def rows() -> Iterator[pa.RecordBatch]:
        words = np.array(list(known), object)
        names = np.fromiter(known.values(), np.uint64, len(words))
        order = np.argsort(names)
        words, names = words[order], names[order]
        for lang, found in texts.items():
            ids = np.concatenate([*found, np.full(2, _END, np.uint64)])
            windows = np.stack([ids[:-2], ids[1:-1], ids[2:]])
            windows[2][(windows[1] == _END) | (windows[2] == _END)] = _NONE
            windows = windows[:, (windows[0] != _END) & (windows[1] != _END)]
            windows, counts = _summed(windows, np.ones(windows.shape[1], np.int64))
            part = part_of(windows[0], windows[1], parts)
            used, times = np.unique(ids[ids != _END], return_counts=True)
            used_part = part_of(used, np.uint64(0), parts)
            by_part, by_used = np.argsort(part, kind="stable"), np.argsort(used_part, kind="stable")
            cuts = [np.searchsorted(p[o], np.arange(parts + 1)) for p, o in ((part, by_part), (used_part, by_used))]
            for i in range(parts):
                mine, own = by_part[cuts[0][i] : cuts[0][i + 1]], by_used[cuts[1][i] : cuts[1][i + 1]]
                if len(mine) or len(own):
                    spelled = words[np.searchsorted(names, used[own])].tolist()
                    yield _row(lang, i, Automaton.of(windows[:, mine], counts[mine]), spelled, times[own])

    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            words = split_words(text.as_py())
            texts.setdefault(lang.as_py(), []).append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
            size += len(words)
            if size >= SHARD_WORDS:
                yield from rows()
                known, texts, size = _Ids(), {}, 0
    if size:
        yield from rows()


def _row(lang: str, part: int, automaton: Automaton, words: list[bytes], counts: np.ndarray, total: int = 0) -> pa.RecordBatch:
    values = [lang], [part], [automaton.to_bytes()], [words], [counts.astype(np.int64).tobytes()], [total]
    kinds = pa.string(), pa.int32(), pa.binary(), pa.list_(pa.binary()), pa.binary(), pa.int64()
    names = ["lang", "part", "automaton", "words", "counts", "total"]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names)


def _united(least: int):
    """Unites the automata of one language and range; keeps what occurs ``least`` times or more."""

    def unite(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, counts, words = [np.zeros((3, 0), np.uint64)], [np.zeros(0, np.int64)], {}
        for batch in batches:
            for data, spelled, times in zip(batch.column("automaton"), batch.column("words"), batch.column("counts")):
                more, weights = Automaton.from_bytes(data.as_py()).windows()
                windows.append(more)
                counts.append(weights)
                # Add up as soon as the new ones are as many as those united before.
                if sum(map(len, counts[1:])) > max(len(counts[0]), SHARD_WORDS):
                    one = _summed(np.concatenate(windows, axis=1), np.concatenate(counts))
                    windows, counts = [one[0]], [one[1]]
                for word, n in zip(spelled.as_py(), np.frombuffer(times.as_py(), np.int64).tolist()):
                    words[word] = words.get(word, 0) + n
        found, sums = _summed(np.concatenate(windows, axis=1), np.concatenate(counts))
        # Rare third words become ends of phrases, so the sums of the pairs stay.
        found[2][sums < least] = _NONE
        found, sums = _summed(found, sums)
        pairs = _starts(found[0], found[1])
        often = np.add.reduceat(sums, pairs) >= least if len(pairs) else np.zeros(0, bool)
        often = np.repeat(often, np.diff(np.append(pairs, len(sums))))
        common = {w: n for w, n in words.items() if n >= least}
        yield _row(
            key[0].as_py(), key[1].as_py(), Automaton.of(found[:, often], sums[often]),
            list(common), np.fromiter(common.values(), np.int64, len(common)), sum(words.values()),
        )

    return unite


def range_count(docs: DataFrame) -> int:
    """Number of ranges for the size of the text."""
    return (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES + 1


def phrase_counts(docs: DataFrame, least: int, parts: int) -> DataFrame:
    """Automata and word counts of all ``docs`` (lang, text), one row for each language and range.

    Phrases and words that occur less than ``least`` times are left out;
    ``total`` is the number of all words of the range.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shards = rows.mapInArrow(lambda batches: _sharded(batches, parts), RANGES)
    return stored(shards.groupBy("lang", "part").applyInArrow(_united(least), RANGES), "phrase-counts")


def _lookups(parts: int):
    """Each phrase of an automaton with the parts to look up: slot 1 to 3 its words, 12 and 23 its pairs."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in zip(batch.column("lang"), batch.column("automaton")):
                automaton = Automaton.from_bytes(data.as_py())
                pairs, twice = automaton.pairs()
                triples, thrice = automaton.windows()
                triples, thrice = triples[:, triples[2] != _NONE], thrice[triples[2] != _NONE]
                none = np.zeros(len(twice), np.uint64), np.zeros(len(thrice), np.uint64)
                pairs = np.stack([*pairs, none[0]])
                for found, times, slots in (
                    (pairs, twice, [(1, pairs[0], none[0]), (2, pairs[1], none[0])]),
                    (triples, thrice, [(i + 1, triples[i], none[1]) for i in range(3)]
                     + [(12, triples[0], triples[1]), (23, triples[1], triples[2])]),
                ):
                    for slot, one, two in slots:
                        columns = [*found, times, np.full(len(times), slot), part_of(one, two, parts), one, two]
                        arrays = [pa.array([lang.as_py()] * len(times), pa.string())]
                        arrays += [pa.array(c.view(np.int64)) for c in columns]
                        yield pa.RecordBatch.from_arrays(arrays, ["lang", "w1", "w2", "w3", "a", "slot", "part", "p1", "p2"])

    return phrases


def _composed(key: tuple[pa.Scalar, ...], wanted: pa.Table, ranges: pa.Table) -> pa.Table:
    """Runs the wanted parts through the automaton of their range: their counts, and the spelling of words."""
    one, two = (wanted.column(c).to_numpy().view(np.uint64) for c in ("p1", "p2"))
    counts, spelled = np.zeros(len(one), np.int64), np.full(len(one), None, object)
    for data, words, times in zip(ranges.column("automaton"), ranges.column("words"), ranges.column("counts")):
        pairs, sums = Automaton.from_bytes(data.as_py()).pairs()
        known = {(a, b): n for a, b, n in zip(*pairs.tolist(), sums.tolist())}
        ids = _Ids()
        for word, n in zip(words.as_py(), np.frombuffer(times.as_py(), np.int64).tolist()):
            known[ids[word], _NONE] = n
        spelling = {i: w.decode() for w, i in ids.items()}
        for i, part in enumerate(zip(one.tolist(), two.tolist())):
            counts[i] = known.get(part, 0)
            spelled[i] = spelling.get(part[0]) if part[1] == _NONE else None
    columns = [wanted.column("lang"), wanted.column("p1"), wanted.column("p2"), pa.array(counts), pa.array(spelled, pa.string())]
    return pa.table(columns, ["lang", "p1", "p2", "f", "word"])


def _score(left: str, right: str) -> Column:
    """floor(1000000 a² / (left right)), exact for counts up to 10¹⁵, with what it was made of."""
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", left, right))
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r)
    return F.struct(score.cast("long").alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase occurs ``a`` times, at least ``least``.  Cut in two, its parts
    occur ``l`` and ``r`` times; the cut with the lowest score a² / (l r), in
    millionths, counts.  A pair is left out if half its occurrences or more
    belong to one longer phrase.  ``n`` is the number of words of the language.

    A null language is ``und``, a null text is empty.  Equal rows count each
    time.  An empty table gives no rows; other columns are ignored.
    """
    parts = range_count(docs)
    ranges = phrase_counts(docs, least, parts)
    columns = "lang string, w1 long, w2 long, w3 long, a long, slot long, part long, p1 long, p2 long"
    lookups = ranges.select("lang", "automaton").mapInArrow(_lookups(parts), columns)
    wanted = lookups.select("lang", F.col("part").cast("int").alias("part"), "p1", "p2").distinct()
    answers = (
        wanted.groupBy("lang", "part").cogroup(ranges.groupBy("lang", "part"))
        .applyInArrow(_composed, "lang string, p1 long, p2 long, f long, word string")
    )

    def at(slot: int, column: str) -> Column:
        return F.max(F.when(F.col("slot") == slot, F.col(column)))

    phrases = lookups.join(answers, ["lang", "p1", "p2"]).groupBy("lang", "w1", "w2", "w3", "a").agg(
        F.concat_ws(" ", *(at(slot, "word") for slot in (1, 2, 3))).alias("phrase"),
        *(at(slot, "f").alias(f"f{slot}") for slot in (1, 2, 3, 12, 23)),
    )
    longer = lookups.where("slot in (12, 23)").groupBy("lang", F.col("p1").alias("w1"), F.col("p2").alias("w2"))
    longer = longer.agg(F.max("a").alias("inside")).withColumn("w3", F.lit(_NONE).cast("long"))
    own = phrases.join(longer, ["lang", "w1", "w2", "w3"], "left").where("inside is null or 100 * inside < 50 * a")
    early, late = _score("f1", "rest"), _score("f12", "f3")
    cut = F.when((F.col("w3") != _NONE) & (late["score"] < early["score"]), late).otherwise(early)
    scored = own.withColumn("rest", F.coalesce("f23", "f2")).select("lang", "phrase", "a", cut.alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = ranges.groupBy("lang").agg(F.sum("total").alias("n"))
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
