"""Document quality by Naive Bayes support vectors.

Indicators of n-grams are scaled by the log ratio of their frequencies in good
and bad documents; a linear hinge-loss model is then fitted on them by dual
coordinate descent, and its margins are turned into probabilities by a
logistic curve fitted on documents left out of the fit.

The n-grams run over the forms of words, not their letters: "Word,", "word",
"WORD!!", "12" and whether a word repeats the one before it.  Thus the model
learns how good and bad text is built and holds for words it has never seen.

The fit uses a bounded sample of labelled documents (``sample``), chosen by a
hash of the document id; every document is scored by its whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Remembered

BUCKETS = 1 << 18
ORDERS = 3
_RUNS = [(re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+"), "a"), (re.compile(r"[^\W\d_a]+"), "A"), (re.compile(r"\d+"), "0")]


def word_form(word: str) -> int:
    """A code for the word with each run of small letters, capitals and digits as one sign."""
    for run, sign in _RUNS:
        word = run.sub(sign, word)
    return zlib.crc32(word[:12].encode())


# A small table: it stays in memory as long as the worker does.
_FORMS = Remembered(word_form, limit=100_000)


def indicators(text: str) -> np.ndarray:
    """The distinct hashed n-grams (1 to 3 word forms) of a text."""
    words = text.split()
    if not words:
        return np.zeros(0, dtype=np.int32)
    forms = np.fromiter(map(_FORMS.__getitem__, words), np.uint64, len(words))
    forms[1:] ^= np.fromiter(map(eq, words, words[1:]), np.uint64, len(words) - 1) << np.uint64(32)
    found, gram = [], np.zeros(len(words), dtype=np.uint64)
    for n in range(min(ORDERS, len(words))):
        gram = (gram[: len(words) - n] + forms[n:] + np.uint64(n + 1)) * np.uint64(0x9E3779B97F4A7C15)
        found.append(gram >> np.uint64(46))
    return np.unique(np.concatenate(found)).astype(np.int32)


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, grams: np.ndarray) -> float:
        """Probability of good quality; a text without words has the bias alone."""
        margin = self.weights[grams].sum() / np.sqrt(max(len(grams), 1)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def fit(grams: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 15, seed: int = 7) -> Model:
    """Fit on the indicators and labels of a bounded sample."""
    counts = np.ones((2, BUCKETS))
    for g, y in zip(grams, good):
        counts[int(y), g] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratio[counts.sum(axis=0) <= 2] = 0  # never seen
    order = np.random.default_rng(seed).permutation(len(grams))
    fitted, spared = order[len(order) // 5 :], order[: len(order) // 5]
    values = [np.append(ratio[g] / np.sqrt(max(len(g), 1)), 1.0) for g in grams]
    places = [np.append(g, BUCKETS) for g in grams]
    signs = np.where(good, 1.0, -1.0)
    # Rare labels weigh as much as common ones.
    limit = cost * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    square = np.array([v @ v for v in values])
    weights, alpha = np.zeros(BUCKETS + 1), np.zeros(len(grams))
    rng = np.random.default_rng(seed + 1)
    for _ in range(passes):
        for i in rng.permutation(fitted):
            slack = signs[i] * (weights[places[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slack / square[i], 0.0), limit[i])
            if new != alpha[i]:
                weights[places[i]] += (new - alpha[i]) * signs[i] * values[i]
                alpha[i] = new
    margins = np.array([weights[places[i]] @ values[i] for i in spared])
    slope, shift = _logistic(margins, good[spared])
    return Model((weights[:-1] * ratio).astype(np.float32), float(weights[-1]), slope, shift)


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve of ``good`` over ``margins``, by Newton steps."""
    # Smoothed targets keep the curve finite when the margins part the labels.
    yes = good.sum()
    target = np.where(good, (yes + 1) / (yes + 2), 1 / (len(good) - yes + 2))
    x = np.stack([margins, np.ones_like(margins)])
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (target - p) - 1e-3 * at)
        at = at + step
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def train(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> Model:
    """Fit on at most ``sample`` labelled documents; ``labels`` has doc_id and quality (1 good, 0 bad).

    Null labels are left out.  With fewer than ten labelled documents, or one label
    only, the model knows nothing and scores every text 0.5.
    """
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled"), "quality")
    chosen = known.orderBy(F.xxhash64("labelled"), "labelled").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [indicators(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array([g.tobytes() for g in grams], pa.binary())],
                ["doc_id", "quality", "grams"],
            )

    found = rows.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
    found = found.mapInArrow(extract, "doc_id long, quality int, grams binary").toArrow().sort_by("doc_id")
    good = found["quality"].to_numpy() == 1
    if len(good) < 10 or good.all() or not good.any():
        return Model(np.zeros(BUCKETS, dtype=np.float32), 0.0, 1.0, 0.0)
    return fit([np.frombuffer(g.as_py(), np.int32) for g in found["grams"]], good)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``quality_score`` (0 to 1, higher is better), replacing one of that name.

    A null text scores like an empty one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: one weight per bucket

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sent.value.score(indicators(t or "")))

    return docs.withColumn("quality_score", of(F.col("text")))
