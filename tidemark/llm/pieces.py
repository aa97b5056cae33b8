"""Encoding with a merge-type (BPE) piece model through a table of last tokens.

Merging pieces step by step gives each prefix of a word exactly one encoding,
and an encoding is right if and only if each two neighbouring tokens would
stay apart when merged alone.  So a word is encoded in one pass: an automaton
reports the pieces that end at each place, and the one compatible with the
last token of the prefix before it becomes this prefix's last token.  The ids
are then read off from the word's end backwards.

Words are independent because no piece holds a space after another character;
that is checked when a model is loaded.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.words import Remembered, tokenizer_path

SPACE = "▁"


class PieceModel:
    """The ordinary pieces of a model file with their scores, and its byte pieces."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        special = (self.library.is_control, self.library.is_unknown, self.library.is_unused, self.library.is_byte)
        ids = [i for i in range(self.library.get_piece_size()) if not any(f(i) for f in special)]
        self.ids = {self.library.id_to_piece(i): i for i in ids}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.first_byte = self.library.piece_to_id("<0x00>")
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces reach across words; this model can't be encoded word by word")
        # A line break without a piece ends a word too.
        stop = SPACE if "\n" in "".join(self.ids) else SPACE + "\n"
        self.split = re.compile(f"{SPACE}+[^{stop}]*|[^{stop}]+|\n").findall

    def words(self, text: str) -> list[str]:
        """The text's words, each with the spaces before it; the first gets one more, as the library does."""
        return self.split(SPACE + text.replace(" ", SPACE)) if text else []

    def of_unknown(self, char: str) -> list[int]:
        return [self.first_byte + b for b in char.encode()]


class PrefixTable:
    """Encodes words by the last token of each of their prefixes."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.names = {i: p for p, i in model.ids.items()}
        self.apart: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in model.ids.items():
            if self.merged(piece) == [piece]:  # the others never come out of merging
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best pair, the leftmost first, until none is left."""
        parts, scores = list(text), self.model.scores
        while len(parts) > 1:
            pairs = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == -np.inf:
                break
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, a: int, b: int) -> bool:
        """Whether two tokens side by side stay as they are."""
        if len(self.apart) >= 1_000_000:
            self.apart.clear()
        left, right = self.names[a], self.names[b]
        known = self.apart[a, b] = self.merged(left + right) == [left, right]
        return known

    def encode(self, word: str) -> list[int]:
        """The ids of one word."""
        n = len(word)
        # Token and length at the end of each prefix; a character without a piece has none.
        last: list[tuple[int, int] | None] = [None] * (n + 1)
        apart = self.apart
        for end, found in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                start = end - found[1]
                before = last[start]
                if before is None:
                    # Nothing merges with a character without a piece.
                    fits = start == 0 or word[start - 1] not in self.model.ids
                else:
                    pair = (before[0], found[0])
                    fits = apart[pair] if pair in apart else self.compatible(*pair)
                if fits:
                    last[end] = found
        ids: list[int] = []
        at = n
        while at:
            if last[at] is None:
                ids.extend(reversed(self.model.of_unknown(word[at - 1])))
                at -= 1
            else:
                token, length = last[at]
                ids.append(token)
                at -= length
        ids.reverse()
        return ids


_TABLES: dict[str, tuple[PrefixTable, Remembered]] = {}


def worker_table(path: str) -> tuple[PrefixTable, Remembered]:
    """This worker process's table, with the words it has encoded as little-endian unsigned 32-bit ids."""
    if path not in _TABLES:
        table = PrefixTable(PieceModel(path))
        _TABLES[path] = table, Remembered(lambda word: array("I", table.encode(word)).tobytes())
    return _TABLES[path]


def encode_pieces(
    docs: DataFrame, vocabulary: str = "piece_bpe_32k.model", end_id: int | None = 2, folder: str | None = None
) -> DataFrame:
    """Encode whole texts and decode them again: doc_id, ids, decoded text.

    Defined cases: a null or empty text has the end id alone and decodes to an
    empty text; rows with null or repeated doc_ids are encoded like others; an
    empty table gives no rows.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, words = worker_table(tokenizer_path(vocabulary, folder))
        end = [] if end_id is None else [end_id]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                texts = (t.as_py() or "" for t in some.column(1))
                joined = (b"".join(map(words.__getitem__, table.model.words(t))) for t in texts)
                ids = [np.frombuffer(x, "<u4").tolist() + end for x in joined]
                decoded = [table.model.library.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string"
    )


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Per document: n_tokens, and digests of the decimal ids and of the decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
