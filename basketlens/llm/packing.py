"""Sum-of-squares packing of tokenised documents into training sequences of equal length."""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm.bpe import MEMORY, encoder
from basketlens.llm.common import stored

#: Splits lower-cased text into words for vocabularies that mark the ends of words.
MARKED_END_WORDS = r"\0|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\0\s\p{L}\p{N}]+"

#: Texts with other characters may need Unicode normalisation, or hold special tokens.
UNUSUAL = re.compile("[\0-\x08\x0e-\x1fɐ-\U0010ffff]|<\\|")

#: Pieces that one task packs together, on average.
GROUP = 50_000


class WordIds:
    """Ids of whole texts under a lower-casing BPE vocabulary with word ends.

    Words are encoded once with the pair occurrence index and remembered; texts with
    unusual characters go through the tokenizers library as they are.
    """

    def __init__(self, path: str):
        self.bpe, self.library = encoder(path), Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.words = regex.compile(MARKED_END_WORDS)
        self.known: dict[str, bytes] = {}

    def learn(self, chunks: list[str]) -> None:
        if not chunks:
            return
        flat = self.words.findall("\0".join(chunks).lower())
        distinct = list({*flat} - {"\0"})
        ids = self.bpe.encode_words([w.encode() for w in distinct])
        ends = np.flatnonzero(ids < 0)
        packed = ids.astype("<u4").tobytes()
        starts = np.concatenate(([0], ends[:-1] + 1))
        of = {w: packed[4 * a : 4 * b] for w, a, b in zip(distinct, starts.tolist(), ends.tolist())}
        of["\0"] = b""
        parts = [*map(of.__getitem__, flat)]
        sizes = np.cumsum([0, *map(len, parts)])
        gaps = np.array([i for i, w in enumerate(flat) if w == "\0"] + [len(flat)], np.int64)
        cuts = [0, *sizes[gaps].tolist()]
        joined = b"".join(parts)
        self.known.update(zip(chunks, [joined[a:b] for a, b in zip(cuts, cuts[1:])]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > MEMORY:
            self.known.clear()
        plain = [None if UNUSUAL.search(t) else t.split() for t in texts]
        self.learn([*set().union(*(p for p in plain if p)).difference(self.known)])
        return [
            np.array(self.library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() if p is None
            else b"".join(map(self.known.__getitem__, p))
            for t, p in zip(texts, plain)
        ]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str, text_col: str, end_id: int = 0) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``capacity``."""

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def pieces(texts: pd.Series) -> pd.Series:
        texts, step, end = [t or "" for t in texts], 4 * capacity, end_id.to_bytes(4, "little")
        found = []
        for low in range(0, len(texts), 2000):
            for ids in word_ids(tokenizer).encode(texts[low : low + 2000]):
                ids += end
                found.append([
                    {"piece": k, "start": at // 4, "length": len(part := ids[at : at + step]) // 4, "ids_crc32": zlib.crc32(part)}
                    for k, at in enumerate(range(0, len(ids), step))
                ])
        return pd.Series(found)

    return docs.select(F.col(id_col), F.explode(pieces(F.col(text_col))).alias("p")).select(id_col, "p.*")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length, longest first, each in the fullest bin that has room for it."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by fill level
    count = np.zeros(capacity + 1, np.int64)
    bins, offsets, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        levels = np.flatnonzero(count[: capacity - size + 1])
        level = int(levels[-1]) if len(levels) else 0
        if level:
            b = open_bins[level].pop()
            count[level] -= 1
        else:
            b, made = made, made + 1
        bins[i], offsets[i] = b, level
        open_bins[level + size].append(b)
        count[level + size] += 1
    return bins, offsets


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length, by the sum-of-squares rule, longest first.

    Each piece goes where the sum of the squared numbers of open bins per fill level
    becomes smallest; full bins don't count. Ties go to the fullest bin. What this leaves in
    bins that are not full is then packed once more by best fit, if that saves a bin.
    """
    count = np.zeros(capacity + 1, np.int64)  # open bins by fill level
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        room = capacity - size
        level = 0
        if room > 0:
            levels = np.flatnonzero(count[1 : room + 1]) + 1
            if len(levels):
                # moving a bin from level h to h + size changes the sum by 2 * (N(h + size) - N(h)) + 2
                change = 2 * (count[levels + size] - count[levels]) + 2
                if levels[-1] == room:
                    change[-1] = 1 - 2 * count[room]  # it becomes full
                best = len(change) - 1 - int(np.argmin(change[::-1]))
                if change[best] <= 2 * count[size] + 1:
                    level = int(levels[best])
        if level:
            b = open_bins[level].pop()
            count[level] -= 1
        else:
            b, made = made, made + 1
        bins[i], offsets[i] = b, level
        if level + size < capacity:
            open_bins[level + size].append(b)
            count[level + size] += 1
    loose = np.flatnonzero(np.bincount(bins, lengths)[bins] < capacity)
    left = np.unique(bins[loose])
    again, places = best_fit(lengths[loose], capacity)
    if again.max(initial=-1) + 1 < len(left):
        bins[loose], offsets[loose] = left[again], places
    return bins, offsets


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    Only documents longer than a sequence are cut. Pieces are dealt at random into groups
    of about ``GROUP``, which are packed apart from each other, so no task ever holds more
    and the number of groups follows the input. A null or empty text is one piece that
    holds only the closing id. Repeated rows and null ids are packed like any others.
    """
    pieces = token_pieces(docs, tokenizer, capacity, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    pieces = stored(pieces, "token_pieces")
    groups = max(1, round(pieces.count() / GROUP))
    kind = pieces.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = pack_lengths(rows["length"].to_numpy(), capacity)
        first = int(rows["part"].iloc[0]) << 32
        return rows.assign(sequence_id=bins + first, offset=offsets)[[id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    return pieces.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups))).groupBy("part").applyInPandas(pack, schema)
