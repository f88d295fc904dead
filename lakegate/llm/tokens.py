"""Token ids of whole texts by the ``tokenizers`` library, encoded once per distinct word.

A tokenizer that drops white space gives a text the ids of its words in order. Each Python worker
then keeps the ids of the words it has met, so that the library sees a word once and not at every
occurrence. A tokenizer for which this does not hold encodes whole texts instead.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# A lower-cased word of ASCII or Latin-1 letters, then punctuation other than quotes and markers.
PLAIN_WORD = re.compile(r"""([a-zß-öø-ÿ]+)([!"#$%&()*+,\-./:;=>?@\[\\\]^_`{}~]*)""")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordIds(dict):
    """Little-endian 32-bit ids by word (UTF-8 bytes without white space), found when missing."""

    def __init__(self, path: str, most: int = 1_500_000):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        settings["truncation"] = settings["padding"] = None
        self.tokenizer = Tokenizer.from_str(json.dumps(settings))
        self.model, self.most = self.tokenizer.model, most
        self.letters = str.maketrans({chr(c): "".join(byte_letters()[b] for b in chr(c).encode()) for c in range(0x21, 0x100)})
        self.special = any(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        every = "".join(map(chr, [*range(97, 123), *range(0xDF, 0xF7), *range(0xF8, 0x100)]))
        self.by_word = self._ids("a b\n\tc, d") == self._ids("a") + self._ids("b") + self._ids("c,") + self._ids("d")
        self.by_piece = self.by_word and all(self._pieces(w) == self._ids(w) == self._ids(w.upper() if w.isascii() else w) for w in [*every, every[:26], every[26:], "the,", 'a"...'])

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _pieces(self, word: str) -> bytes | None:
        """Ids of a plain word straight from the library's model: its letters, then its punctuation."""
        plain = PLAIN_WORD.fullmatch(word)
        if plain is None:
            return None
        ids = [token.id for piece in plain.groups() if piece for token in self.model.tokenize(piece if piece.isascii() else piece.translate(self.letters))]
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text.lower()) if self.by_piece and text[:1].isalpha() else None
        if plain is None:
            ids = self._ids(text)
        elif plain[1] == text:
            ids = self._pieces(text)
        else:  # "Word," has the ids of "word" and then those of ","
            ids = self[plain[1].encode()] + (self[plain[2].encode()] if plain[2] else b"")
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text (UTF-8), as ``encode(text, add_special_tokens=False)`` gives them."""
        return b"".join(map(self.__getitem__, text.split())) if self.by_word else self._ids(text.decode())


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The worker's own copy, kept from task to task."""
    return WordIds(path)
