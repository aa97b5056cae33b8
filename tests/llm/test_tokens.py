"""Encoding, storing, packing and counting of tokens against the tokenizers themselves."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm.packing import best_two_fit, cut, pack
from tidemark.llm.pieces import PieceModel, encode_pieces, worker_table
from tidemark.llm.token_counts import TrieCounts, count_tokens
from tidemark.llm.token_store import Boundaries, read_tokens, write_tokens
from tidemark.llm.words import Remembered, WordEncoder, tokenizer_path

PARTS = [" ", "  ", "\n", "\t", "a", "The", "the", "ing", "É", "é", "ß", "日本", "😀", "▁", ".", "...", "007", "'s", "<s>", "-", "\x00", " ", "İ", "é"]
TEXTS = [None, "", " ", "one two, three.", "One two\nthree  four's", "wort " * 3000, "x" * 5000, "é日本😀 \n\n ok"]


def texts(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choices(PARTS, k=rnd.randint(0, 15))) for _ in range(n)]


def table(spark, rows=TEXTS):
    # A clashing column and a repeated and a null id are part of the input.
    ids = [*range(10, 10 + len(rows) - 2), 10, None]
    return spark.createDataFrame([(i, t, -1) for i, t in zip(ids, rows)], "doc_id long, text string, start int")


@pytest.mark.parametrize(("name", "spaces"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_word_by_word_equals_whole_text(name, spaces):
    encoder, whole = WordEncoder(tokenizer_path(name), spaces), Tokenizer.from_file(tokenizer_path(name))
    whole.encode_special_tokens = True
    for text in texts(3000, 1) + TEXTS[1:]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_words_are_cut_at_line_ends_and_put_together_from_known_parts():
    encoder, whole = WordEncoder(tokenizer_path("byte_bpe_50k.json"), True), Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    encoder.encode("One two.\nThree two, two$$$")
    assert {"One", " two", "\n", "Three", ".", ",", "$$$"} <= set(encoder.words)
    assert " two.\nThree" not in encoder.words
    rnd = random.Random(6)
    for _ in range(5000):  # gaps of every length, also at both ends
        text = "".join(rnd.choices([" ", "\n", "\t", "\xa0", "\x1c", "\0", "two", "É", "'s", ".", "%$", "7"], k=rnd.randint(0, 9)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_prefix_table_equals_library(spark):
    library = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    model, words = worker_table(tokenizer_path("piece_bpe_32k.model"))
    for text in texts(5000, 2) + TEXTS[1:]:
        ids = np.frombuffer(b"".join(words[w] for w in model.model.words(text)), "<u4").tolist()
        assert ids == library.encode(text), text
    rows = encode_pieces(table(spark)).collect()
    assert sorted(r.decoded for r in rows) == sorted(library.decode(library.encode(t or "")) for t in TEXTS)
    assert all(r.ids[-1] == 2 for r in rows)


def test_trie_counts_equal_brute_force(spark):
    model = PieceModel(tokenizer_path("piece_bpe_32k.model"))
    counter = TrieCounts(model)
    rnd = random.Random(3)
    words = {"▁" + "".join(rnd.choices(["th", "e", "in", "ü", ",", "a", "日"], k=rnd.randint(0, 6))) for _ in range(500)}
    counter.learn(words)
    for word in words:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            starts = (s for s in range(end) if word[s:end] in model.scores)
            best.append(max((best[s][0] + model.scores[word[s:end]], best[s][1] - 1) for s in starts))
        assert counter.counts[word] == -best[-1][1]
    found = {r.doc_id: r.n_tokens for r in count_tokens(table(spark)).where("doc_id > 10").collect()}
    assert found[11] == 0 and found[15] >= 3000


def test_boundaries_round_trip():
    rng = np.random.default_rng(4)
    for values in ([], [0], [5], [0, 0, 0, 9], np.cumsum(rng.integers(0, 5000, 3000)), np.cumsum(rng.integers(0, 2, 999)), [1, 10**12]):
        kept = Boundaries.from_bytes(Boundaries.of(np.array(values, dtype=np.uint64)).to_bytes())
        assert kept.values().tolist() == list(values)
        assert [kept.select(i) for i in range(0, len(values), 7)] == list(values)[::7]


def test_token_store_round_trip(spark, scratch):
    whole = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    write_tokens(table(spark), f"{scratch}/store")
    rows = sorted(read_tokens(spark, f"{scratch}/store").collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id for r in rows] == [None, 10, 10, 11, 12, 13, 14, 15]
    found = sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows)
    assert found == sorted([*whole.encode(t or "", add_special_tokens=False).ids, 1] for t in TEXTS)
    assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in rows)
    write_tokens(table(spark).limit(0), f"{scratch}/empty")
    assert read_tokens(spark, f"{scratch}/empty").collect() == []


def test_packing_is_whole_tight_and_gapless(spark):
    sequences = defaultdict(list)
    for r in pack(table(spark), capacity=64).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert pack(table(spark).limit(0)).collect() == []
    assert cut(130, 64) == [(0, 2), (2, 64), (66, 64)] and cut(64, 64) == [(0, 64)]


def test_best_two_fit_uses_every_piece_once():
    counts = np.random.default_rng(5).integers(0, 40, 101)
    counts[0] = 0
    left, bins = counts.copy(), 0
    for packed, times in best_two_fit(counts, 100):
        assert sum(packed) <= 100
        bins += times
        np.subtract.at(left, packed, times)
    assert not left.any()
    assert bins <= 1.02 * (counts @ np.arange(101)) / 100 + 1
    # 6 + 3 leaves a gap of 1; two pieces of 2 fill it.
    assert sorted(next(best_two_fit(np.array([0, 0, 2, 1, 0, 0, 1, 0, 0, 0, 0]), 10))[0]) == [2, 2, 6]


def test_a_worker_fills_one_word_table_at_a_time():
    lengths, capitals = Remembered(len, limit=2), Remembered(str.upper, limit=2)
    assert [lengths[w] for w in ("a", "bb", "ccc", "a")] == [1, 2, 3, 1]
    assert len(lengths) + len(lengths.older) <= 4
    assert capitals["a"] == "A" and not lengths and not lengths.older
    assert lengths["bb"] == 2
