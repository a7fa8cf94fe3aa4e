"""Byte-pair encoding with a pair occurrence index, and its decoding.

The index maps each mergeable pair of neighbouring symbols to all its positions in a
block of distinct words. Ranks are applied in ascending order; each merge touches only
the listed positions and lists the new pairs it makes. Texts are then put together from
their words' ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into words whose bytes are merged on their own (byte-level vocabularies).
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded chunks that a Python worker remembers before it starts afresh.
MEMORY = 400_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class PairIndexEncoder:
    """A byte-level BPE vocabulary, read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        suffix = model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.first = np.array([self.vocab[c] for c in letters], np.int64)
        self.last = np.array([self.vocab[c + suffix] for c in letters], np.int64)
        self.left = np.array([self.vocab[a] for a, _ in merges], np.int64)
        self.right = np.array([self.vocab[b] for _, b in merges], np.int64)
        self.made = np.array([self.vocab[a + b] for a, b in merges], np.int64)
        keys = self.left << 32 | self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        byte_of = {c: b for b, c in enumerate(letters)}
        texts = {i: t.removesuffix(suffix) if suffix else t for t, i in self.vocab.items()}
        self.bytes_of = [b""] * (max([*self.vocab.values(), *self.special.values()]) + 1)
        for i, t in texts.items():
            self.bytes_of[i] = bytes(byte_of[c] for c in t)
        for t, i in self.special.items():
            self.bytes_of[i] = t.encode()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 where the pair never merges."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.order[at], -1)

    def encode_words(self, words: list[bytes]) -> np.ndarray:
        """The ids of all words (none empty), -1 after each word; words are merged independently."""
        if not words:
            return np.zeros(0, np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1)  # a gap of -1 follows each word
        raw = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        symbols = self.first[raw]
        symbols[ends - 2] = self.last[raw[ends - 2]]
        symbols[ends - 1] = -1
        size = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enlist(at: np.ndarray) -> None:
            rank = self.ranks(symbols[at], symbols[after[at]])
            some = np.flatnonzero(rank >= 0)
            if not len(some):
                return
            rank, at = rank[some], at[some]
            if len(rank) > 1:
                order = np.argsort(rank, kind="stable")
                rank, at = rank[order], at[order]
                cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
                groups = zip(rank[np.concatenate(([0], cuts))].tolist(), np.split(at, cuts) if len(cuts) else [at])
            else:
                groups = [(int(rank[0]), at)]
            for r, where in groups:
                if r in places:
                    places[r].append(where)
                else:
                    places[r] = [where]
                    heapq.heappush(active, r)

        enlist(np.flatnonzero(symbols[:-1] >= 0))
        while active:
            rank = heapq.heappop(active)
            lists = places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            left, right = self.left[rank], self.right[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right or len(lists) > 1:
                at = np.unique(at)
            if left == right and len(at) > 1:  # in a run of one symbol, pairs form from the left
                run = np.concatenate(([True], after[at[:-1]] != at[1:]))
                start = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.made[rank], -2
            following = after[gone]
            after[at] = following
            before[following] = at  # a gap follows every word, so this stays in range
            earlier = before[at]
            earlier = earlier[earlier >= 0]
            enlist(np.concatenate((earlier, at)))
        return symbols[symbols != -2]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(path: str) -> PairIndexEncoder:
    """One encoder per worker and file."""
    return PairIndexEncoder(path)


class TextCodec:
    """Encodes and decodes whole texts; remembers the results of their space-separated chunks.

    A single space between two other characters always starts a word, so the chunks of a
    text can be encoded apart from each other, each with the space before it. A chunk that
    is empty or has white space at an end doesn't stand alone: a text with such a chunk, or
    with a special token or a zero character, is split into words as a whole.
    """

    def __init__(self, path: str):
        self.bpe = encoder(path)
        self.words = regex.compile(BYTE_LEVEL_WORDS)
        self.marked_words = regex.compile(r"\0|" + BYTE_LEVEL_WORDS.replace(r"[^\s", r"[^\0\s"))
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.bpe.special)) + ")") if self.bpe.special else None
        self.decimal = [*map(str, range(len(self.bpe.bytes_of))), "\0"]  # -1 marks a word's end
        self.piece = [*self.bpe.bytes_of, b"\0"]
        self.ids: dict[str, str | None] = {}
        self.decoded: dict[str, bytes] = {}

    def encode(self, text: str) -> list[int]:
        """The ids of one text, split into words as a whole."""
        found: list[int] = []
        for part in self.special.split(text) if self.special else [text]:
            if part in self.bpe.special:
                found.append(self.bpe.special[part])
            else:
                ids = self.bpe.encode_words([w.encode() for w in self.words.findall(part)])
                found += ids[ids >= 0].tolist()
        return found

    def learn(self, chunks: list[str], first: bool = False) -> None:
        """Encode new chunks; those that start a text have no space before them."""
        alone = [c for c in chunks if c and c.strip() == c and "\0" not in c]
        if len(alone) < len(chunks):
            self.ids.update(dict.fromkeys(chunks if not first else [c + " " for c in chunks]))
        if not alone:
            return
        space = "" if first else " "
        flat = self.marked_words.findall(space + ("\0" + space).join(alone))
        distinct = list({*flat} - {"\0"})
        ids = self.bpe.encode_words([w.encode() for w in distinct]).tolist()
        shown = dict(zip(distinct, ",".join(map(self.decimal.__getitem__, ids)).removesuffix(",\0").split(",\0,")))
        spelt = dict(zip(distinct, b"".join(map(self.piece.__getitem__, ids)).split(b"\0")))
        shown["\0"], spelt["\0"] = "\0", b"\0"
        if first:
            alone = [c + " " for c in alone]
        self.ids.update(zip(alone, ",".join(map(shown.__getitem__, flat)).split(",\0,")))
        self.decoded.update(zip(alone, b"".join(map(spelt.__getitem__, flat)).split(b"\0")))

    def digests(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Per text: number of ids, SHA-256 of the ids joined by commas, SHA-256 of the decoded text."""
        if len(self.ids) > MEMORY:
            self.ids.clear()
            self.decoded.clear()
        split = [text.split(" ") for text in texts]
        self.learn([*{chunks[0] for chunks in split if chunks[0] + " " not in self.ids}], first=True)
        for chunks in split:  # chunks hold no space, so this key is the first chunk's own
            chunks[0] += " "
        self.learn([*set().union(*split).difference(self.ids)])
        for text, chunks in zip(texts, split):
            parts = [*map(self.ids.__getitem__, chunks)]
            if None in parts or self.special and self.special.search(text):
                ids = self.encode(text)
                shown, spelt = ",".join(map(self.decimal.__getitem__, ids)), self.bpe.decode(ids)
            else:
                shown, spelt = ",".join(parts), b"".join(map(self.decoded.__getitem__, chunks))
            spelt = spelt.decode("utf-8", "replace").encode()
            yield shown.count(",") + bool(shown), hashlib.sha256(shown.encode()).hexdigest(), hashlib.sha256(spelt).hexdigest()


@lru_cache(maxsize=2)
def codec(path: str) -> TextCodec:
    return TextCodec(path)


def encode_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_tokens, ids_sha256 and decoded_sha256.

    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer, present on every
    executor. Its special tokens are found in texts, none are added. A null text counts
    as empty: no tokens. Every row of the input gives one row, repeated or not.
    """
    tokenizer = os.path.abspath(tokenizer)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        rows = []
        for low in range(0, len(texts), 2000):
            rows += codec(tokenizer).digests(texts[low : low + 2000])
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col), digest(F.col(text_col)).alias("d")).select(id_col, "d.*")
