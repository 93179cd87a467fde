"""Token ids of single words and pieces from a tokenizer file, each worked out once per task.

A byte-pair tokenizer never merges across the pieces that it first cuts a text
into, so a text's tokens follow from those of its pieces, and most pieces are
frequent.  Pieces go to the tokenizer's model directly, which spares the
costly steps that the library takes for a whole text.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache
from struct import Struct

import numpy as np
from tokenizers import Tokenizer

#: Entries of a cache before it starts anew; bounds the memory of a process, not the result.
CACHE = 800_000


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself where it is visible,
    else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_LETTERS = byte_letters()
#: Writers of so many little-endian 32-bit numbers; quicker than arrays for the few ids of a word.
_PACK = [Struct(f"<{n}I").pack for n in range(32)]


def as_letters(piece: str) -> str:
    return piece.encode("utf-8", "replace").decode("latin-1").translate(_LETTERS)


def special_strings(tokenizer: Tokenizer) -> list[str]:
    return sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)


class WordTokens:
    """Token ids of texts for a tokenizer that lower-cases and drops white space, looked up by word.

    Words beyond the Latin letters, with control characters or with special
    strings go through the whole tokenizer.
    """

    _PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|(?:[^\w\s]|_)+")
    _STOPS = frozenset(".,;:!?")
    _PLAIN = re.compile(r"[!-~À-ÖØ-öø-įĲ-ž]*")

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self._special = special_strings(self.tokenizer)
        self._known: dict[str, bytes] = {}
        names = self.tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(names.values()) + 1, dtype=bool)
        self.ends_sentence[[i for s, i in names.items() if s.removesuffix("</w>")[-1:] in {".", "!", "?"}]] = True

    def _work_out(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = [t.id for t in self.tokenizer.model.tokenize(word.lower())]
        elif word[-1:] in self._STOPS and word[:-1].isalpha() and self._PLAIN.fullmatch(word):
            return self._word(word[:-1]) + self._word(word[-1])
        elif not self._PLAIN.fullmatch(word) or any(s in word for s in self._special):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        else:
            lower = unicodedata.normalize("NFC", word).lower()
            ids = [t.id for p in self._PIECES.findall(lower) for t in self.tokenizer.model.tokenize(as_letters(p))]
        return _PACK[len(ids)](*ids) if len(ids) < len(_PACK) else np.array(ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        ids = self._known.get(word)
        if ids is None:
            ids = self._known[word] = self._work_out(word)
        return ids

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian 32-bit numbers."""
        if len(self._known) > CACHE:
            self._known = {}
        words = text.replace("\n", " ").split(" ")
        found = list(map(self._known.get, words))
        for i, ids in enumerate(found):
            if ids is None:
                found[i] = self._word(words[i])
        return b"".join(found)


@cache
def word_tokens(path: str) -> WordTokens:
    """One for each process, whose later tasks find most words known."""
    return WordTokens(path)
