"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring symbols that stand side by side inside no token of the vocabulary can never end
up in one token. Every such place is a certain cut: the fragments between the cuts are encoded
independently, and their ids are joined. Fragments repeat far more often than words do, so their
ids are remembered.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakegate.llm.tokens import byte_letters


class ForcedBoundaryBpe(dict):
    """Encoder for a tokenizer file whose words end in a suffix and whose white space is dropped.

    The file's own normalisation (NFC, white space, lower case), split pattern and added tokens
    are followed. As a dict it maps words (UTF-8 bytes without white space) to their 32-bit ids.
    """

    def __init__(self, path: str, most: int = 350_000):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.suffix, self.vocab, self.most = model["end_of_word_suffix"], model["vocab"], most
        if not self.suffix or settings["decoder"] is not None:
            raise ValueError("the tokenizer must mark the ends of words and have no decoder")
        self.ranks = {tuple(pair if isinstance(pair, list) else pair.split(" ")): rank for rank, pair in enumerate(model["merges"])}
        self.pattern = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.markers = regex.compile("|".join(map(regex.escape, self.added)) or r"(?!)")
        self.letters = {byte: letter for byte, letter in byte_letters().items() if ord(letter) != byte}
        self.rules = Tokenizer.from_file(path)
        self.names = {i: token for token, i in [*self.vocab.items(), *self.added.items()]}
        bare = [token.removesuffix(self.suffix) for token in self.vocab]
        self.inside = {pair for token in bare for pair in zip(token, token[1:])}
        self.fragments: dict[str, list[int]] = {}

    def _merge(self, symbols: list[str]) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until no pair can merge."""
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (least := min(ranks)) < never:
            at = ranks.index(least)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((symbols[at - 1], symbols[at]), never)
            if at < len(ranks):
                ranks[at] = rank((symbols[at], symbols[at + 1]), never)
        return [self.vocab[symbol] for symbol in symbols]

    def _fragment(self, fragment: str, last: bool) -> list[int]:
        key = fragment + self.suffix if last else fragment
        ids = self.fragments.get(key)
        if ids is None:
            if len(self.fragments) >= self.most:
                self.fragments.clear()
            ids = self.fragments[key] = self._merge([*fragment[:-1], fragment[-1] + self.suffix * last])
        return ids

    def _split(self, text: str) -> list[str]:
        """Words of a text as byte letters, normalised and split by the tokenizer file's rules."""
        if text and max(text) < "\u0250":
            text = unicodedata.normalize("NFC", text).lower()
            return [word.encode().decode("latin-1").translate(self.letters) for word in self.pattern.findall(text)]
        rules = self.rules  # rarer scripts: characters may be newer than this Python's tables
        return [word for word, _ in rules.pre_tokenizer.pre_tokenize_str(rules.normalizer.normalize_str(text))]

    def _plain(self, text: str) -> list[int]:
        ids = []
        for word in self._split(text):
            cuts = [n for n, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.inside]
            for start, end in zip([0, *cuts], [*cuts, len(word)], strict=True):
                ids += self._fragment(word[start:end], end == len(word))
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text, ids, start = word.decode(), [], 0
        for marker in self.markers.finditer(text):
            ids += [*self._plain(text[start : marker.start()]), self.added[marker[0]]]
            start = marker.end()
        packed = np.array(ids + self._plain(text[start:]), np.int32).tobytes()
        if len(self) >= 2 * self.most:
            self.clear()
        self[word] = packed
        return packed

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a whole text (UTF-8)."""
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' names joined by a space, as the library decodes where no decoder is set."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> ForcedBoundaryBpe:
    """The worker's own copy, kept from task to task."""
    return ForcedBoundaryBpe(path)


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Each document's ids: doc_id, token_ids (array of int). A null text counts as empty.

    Needs doc_id and text; other columns are ignored, and rows are never merged or dropped.
    """

    def encode(batches):
        bpe = encoder(tokenizer)
        for batch in batches:
            ids = [bpe.encode(text or b"") for text in batch["text"].cast(pa.binary()).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], names=["doc_id", "token_ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def round_trip_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text, decode the ids again, and digest both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by a space) and decoded_sha256
    (of the decoded text in UTF-8). Texts are treated as in :func:`encode_texts`; one pass keeps
    the ids out of any exchange.
    """

    def digest(batches):
        bpe = encoder(tokenizer)
        decimal = [str(i) for i in range(max(bpe.names) + 1)]
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                ids = bpe.encode(text or b"")
                written = " ".join(map(decimal.__getitem__, ids.tolist())).encode()
                rows.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            counts, written, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(written, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, schema)
