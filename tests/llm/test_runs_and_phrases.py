"""Toxicity, periodic runs and collocations on small made-up rows, against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import phrases
from tidemark.llm.periodic_runs import find_runs, periodic_runs, strongest


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch whose words equal those q before, for each q."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            stretch = words[start : i + q]
            smaller = any(q % p == 0 and stretch[p:] == stretch[:-p] for p in range(1, q))
            if i > start and len(stretch) >= max(24, 3 * q) and not smaller:
                found.append((start, len(stretch), q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rnd: random.Random) -> list[str]:
    letters, words = [str(i) for i in range(rnd.choice([1, 2, 3, 50]))], []
    while len(words) < 200:
        block = rnd.choices(letters, k=rnd.randint(1, 25))
        words += block * rnd.choice([1, 1, 3, 5]) + words[: rnd.randint(0, 40)]
    return words[: rnd.randint(0, len(words))]


def test_runs_equal_plain_search(spark):
    rnd = random.Random(2)
    texts = [repetitive(rnd) for _ in range(800)]
    assert sum(len(plain_runs(t)) for t in texts) > 500
    for words in texts:
        assert find_runs(words) == plain_runs(words), words
    # A very long text, a null one, a repeated id and a clashing column.
    long = ["a b c ".split() * 20_000]
    rows = [(i, "\n".join(t), "x") for i, t in enumerate(texts[:100])] + [(7, " \t".join(long[0]), "x"), (None, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs(df).withColumn("best", F.when(F.size("runs") > 0, strongest(F.col("runs")))).collect()
    assert len(found) == len(rows) and periodic_runs(df.limit(0)).collect() == []
    for r in found:
        runs = [tuple(x) for x in r.runs]
        if runs:
            assert tuple(r.best) == min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]))
    assert sorted(r.collapsed for r in found if r.doc_id in (7, None))[0] == ""
    assert any(r.collapsed == "a b c" and r.runs[0].length == 60_000 for r in found)


def plain_collocations(rows: list[tuple[str, str]], least: int, top: int) -> list[tuple]:
    counts, sizes = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * often[q]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(result)


def test_collocations_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE_BYTES", 4000)  # so that there are several ranges and shards
    rnd = random.Random(3)
    words = ["the", "The", "of", "ÄB", "äb", "x", "$", "日本", "a\x0bb", "new", "york", "city", "\x1c", "q.", "z,y", "\x85t"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", "\n"]
    rows = [
        (rnd.choice(["en", "de", None, "und"]), "".join(rnd.choice(words) + rnd.choice(gaps) for _ in range(rnd.randint(0, 60))))
        for _ in range(400)
    ]
    rows += [("en", None), (None, ""), ("fr", "a b"), ("en", "word of it " * 5000)] + [("de", "one more copy")] * 30
    df = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, n string").repartition(5)
    for top in (2000, 7):
        assert sorted(tuple(r) for r in phrases.collocations(df, top=top).collect()) == plain_collocations(rows, 10, top)
    assert phrases.collocations(df.limit(0)).collect() == []


def test_shared_states_give_back_their_windows():
    rng = np.random.default_rng(4)
    windows, counts = phrases._summed(rng.integers(0, 30, (3, 500)).astype(np.uint64), np.ones(500, np.int64))
    automaton = phrases.Automaton.from_bytes(phrases.Automaton.of(windows, counts).to_bytes())
    again, weights = automaton.windows()
    assert (again == windows).all() and (weights == counts).all()
    assert len(automaton.state_end) < len(automaton.state) and automaton.pairs()[1].sum() == counts.sum()
