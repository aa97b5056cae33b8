"""Word-level reuse for tokenizers: each distinct word is encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer


class Remembered(dict):
    """word -> made value, for the words met lately.

    At ``limit`` words the table starts afresh and keeps the last one beside
    it, so common words stay known and memory stays bounded.  A worker fills
    one table at a time: what an earlier job left in another one is forgotten.
    """

    in_use: Remembered | None = None

    def __init__(self, make: Callable, limit: int = 600_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def forget(self) -> None:
        self.clear()
        self.older = {}

    def __missing__(self, word):
        if Remembered.in_use is not self:
            if Remembered.in_use is not None:
                Remembered.in_use.forget()
            Remembered.in_use = self
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        self[word] = value
        return value


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names on this machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()
# Latin letters with marks behind them: every tokenizer splits before the first
# mark, and no normalisation but lower case touches the letters.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-^`{-~]*)")


class WordEncoder:
    """Encodes whole texts exactly as ``Tokenizer.encode`` does, word by word.

    A text is cut only where the tokenizer itself always cuts: at white space
    between words.  ``spaces_kept`` says whether the vocabulary has the
    space in front of a word as part of its token (byte-level vocabularies) or
    drops white space.  Ids come as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, path: str, spaces_kept: bool):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.spaces_kept = spaces_kept
        self.words = Remembered(self._encode_word)

    def _piece(self, text: str) -> list[int]:
        letters = text.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return [t.id for t in self.model.tokenize(letters)]

    def _encode_word(self, word: str) -> bytes:
        if word[:1] == "\n" and word[1:2].isalpha():
            return self.words["\n"] + self.words[word[1:]]
        plain = _PLAIN.fullmatch(word)
        if plain:
            head, marks = plain.groups()
            if marks:
                return self.words[head] + self.words[marks]
            ids = self._piece(head if self.spaces_kept else head.lower())
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        if self.spaces_kept:
            return b"".join(map(self.words.__getitem__, _with_leading_spaces(text)))
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


# Three white space characters in a row, or two at the end, can be one token.
_LONG_GAP = re.compile(r"\s\s(?:\s|\Z)")
# A space starts a new word only between two characters that are not white space.
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")


def _with_leading_spaces(text: str) -> list[str]:
    """The text's words, each but the first with the space or line end before it."""
    if "\0" in text or _LONG_GAP.search(text):
        parts = _BOUNDARY.split(text)
        return [parts[0], *map(" ".__add__, parts[1:])]
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
