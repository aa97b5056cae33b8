"""Token counts of documents under a unigram piece model, without encoding them.

A word's most likely split into pieces follows from forward scores: the best
score of each prefix is the best over the pieces that end there.  Words with
the same beginning share those scores, so the distinct words of a stretch of
documents are walked as a trie, in sorted order: each word starts from the
scores of the prefix that it has in common with the word before it, and only
the new characters cost work.  The token count at a word's last character is
kept; a document's count is the sum over its words.

Scores are those of the model file.  Of equally likely splits the one with the
fewest tokens counts.  A character without a piece counts as its UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.pieces import PieceModel
from tidemark.llm.words import tokenizer_path

# What an unknown character costs below the least likely piece.
UNKNOWN_PENALTY = 10.0


class TrieCounts:
    """Token counts of the words met lately."""

    def __init__(self, model: PieceModel, limit: int = 800_000):
        self.counts: dict[str, int] = {}
        self.older: dict[str, int] = {}
        self.limit = limit
        self.unknown = min(model.scores.values()) - UNKNOWN_PENALTY
        # Pieces spelled backwards as nested tables: one walk back from a
        # place in a word meets every piece that ends there.
        self.endings: dict = {}
        for piece, score in model.scores.items():
            node = self.endings
            for char in reversed(piece):
                node = node.setdefault(char, {})
            node[""] = score

    def learn(self, words: Iterable[str]) -> None:
        """Make the counts of all ``words`` known."""
        if len(self.counts) >= self.limit:
            self.older, self.counts = self.counts, {}
        missing = set(words) - self.counts.keys()
        for word in missing & self.older.keys():
            self.counts[word] = self.older[word]
        self._walk(sorted(missing - self.older.keys()))

    def _walk(self, words: list[str]) -> None:
        endings, counts = self.endings, self.counts
        path = [(0.0, 0)]  # (score, minus tokens) of each prefix of the word before
        before = ""
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(shared, len(word)):
                node, at, best = endings, end, None
                while at >= 0 and (node := node.get(word[at])) is not None:
                    score = node.get("")
                    if score is not None:
                        total, tokens = path[at]
                        found = (total + score, tokens - 1)
                        if best is None or found > best:
                            best = found
                    at -= 1
                if word[end] not in endings or "" not in endings[word[end]]:
                    total, tokens = path[end]
                    alone = (total + self.unknown, tokens - len(word[end].encode()))
                    best = alone if best is None else max(best, alone)
                path.append(best)
            counts[word] = -path[-1][1]
            before = word


_COUNTERS: dict[str, tuple[PieceModel, TrieCounts]] = {}


def worker_counter(path: str) -> tuple[PieceModel, TrieCounts]:
    """This worker process's model and counts."""
    if path not in _COUNTERS:
        model = PieceModel(path)
        _COUNTERS[path] = model, TrieCounts(model)
    return _COUNTERS[path]


def count_tokens(docs: DataFrame, vocabulary: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_words (runs between spaces), n_tokens.

    Defined cases: a null or empty text has no words and no tokens; rows with
    null or repeated doc_ids are counted like others; an empty table gives no
    rows.  Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counter = worker_counter(tokenizer_path(vocabulary, folder))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                words = [model.words(t.as_py() or "") for t in some.column(1)]
                counter.learn(chain.from_iterable(words))
                tokens = [sum(map(counter.counts.__getitem__, w)) for w in words]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(map(len, words), pa.int64()), pa.array(tokens, pa.int64())],
                    ["doc_id", "n_words", "n_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
