"""Byte-level BPE by replaying the merges over all words of a batch at once.

Texts are split into pieces, which a worker numbers as it first meets them.  The
new ones of a slice of texts are its words; they stand one after another in one array of
tokens.  An inverted index maps every mergeable token pair to the positions
where it occurs; the merges are then applied in rank order, each to all its
positions, and only the pairs with the two touched neighbours are indexed anew.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from trackmart.llm import pretokens

#: Bytes of encoded pieces, with what Python adds to each, that a worker keeps before it starts anew.
CACHE_BYTES = 40_000_000
#: Characters of text whose new pieces are encoded together.
SLICE_CHARS = 1_000_000
#: Bytes of words whose merges are replayed at once.
REPLAY_BYTES = 250_000
#: Stands between words; no vocabulary of 16-bit ids has it.
GAP = 0xFFFF


class _Numbering(dict):
    """Numbers keys from 0 as they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


class Vocabulary:
    """Ranks of a byte-level vocabulary: token bytes by id, and the merges by pair of ids."""

    def __init__(self, ranks_file: bytes):
        self.rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines()) if token}
        if max(self.rank.values()) >= GAP:
            raise ValueError("ids must fit 16 bits")
        self.bytes = {rank: token for token, rank in self.rank.items()}
        merges = {}
        for token, rank in self.rank.items():
            for i in range(1, len(token)):
                a, b = self.rank.get(token[:i]), self.rank.get(token[i:])
                if a is not None and b is not None:
                    merges[a << 16 | b] = rank
        self.pairs = np.array(sorted(merges) + [1 << 40])
        self.merged = np.array([merges.get(p, -1) for p in self.pairs.tolist()])
        self.first = np.array([self.rank[bytes([b])] for b in range(256)])
        self.number = _Numbering()
        self.packed: list[bytes] = []  # ids of each numbered piece

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of ids, or -1."""
        pair = left << 16 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids as little-endian unsigned 32-bit integers."""
        ends = np.cumsum([len(w) + 1 for w in words])
        token = np.full(ends[-1] + 1, GAP)
        inside = np.ones(len(token), bool)
        inside[0] = inside[ends] = False
        token[inside] = self.first[np.frombuffer(b"".join(words), np.uint8)]
        before, after = np.arange(-1, len(token) - 1), np.arange(1, len(token) + 1)
        pair = np.append(self.rank_of(token[:-1], token[1:]), -1)
        order = np.argsort(pair, kind="stable")
        ranks, starts = np.unique(pair[order], return_index=True)
        index = defaultdict(list, zip(ranks.tolist(), (x.tolist() for x in np.split(order, starts[1:]))))
        index.pop(-1, None)
        queue = sorted(index)
        while queue:
            rank = heappop(queue)
            at = np.array(index.pop(rank))
            at = np.sort(at[pair[at] == rank])  # without those of which a neighbour's merge took a part
            if not len(at):
                continue
            joined = np.append(False, after[at[:-1]] == at[1:])
            if joined.any():  # a run such as "aaaa" merges from its left end, two by two
                k = np.arange(len(at))
                at = at[(k - np.maximum.accumulate(np.where(joined, 0, k))) % 2 == 0]
            gone = after[at]
            right = after[gone]
            token[at], token[gone], pair[gone] = rank, -1, -1
            after[at], before[right] = right, at
            left = before[at]
            touched = np.concatenate((left[np.append(True, left[1:] != at[:-1])], at))
            pair[touched] = new = self.rank_of(token[touched], token[after[touched]])
            for i, r in zip(touched[new >= 0].tolist(), new[new >= 0].tolist()):
                if r not in index:
                    heappush(queue, r)
                index[r].append(i)
        kept = np.flatnonzero(token >= 0)
        out, stops = token[kept].astype("<u4"), np.searchsorted(kept, ends)
        return [out[a + 1:b].tobytes() for a, b in zip(chain([0], stops), stops)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, packed."""
        number, packed = self.number, self.packed
        for a, b in pretokens.slices(texts, SLICE_CHARS):
            pieces = [array("i", map(number.__getitem__, pretokens.split(t))) for t in texts[a:b]]
            new = [w.encode() for w in islice(number, len(packed), None)]
            for i, j in pretokens.slices(new, REPLAY_BYTES):
                packed += self.replay(new[i:j])
            del new
            for p in pieces:
                yield b"".join(map(packed.__getitem__, p))
            if sum(map(len, packed)) + 220 * len(packed) > CACHE_BYTES:
                number.clear()
                packed.clear()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def vocabulary(ranks_file: bytes) -> Vocabulary:
    """Built once for each worker and kept between its tasks."""
    return Vocabulary(ranks_file)


def _shared(docs: DataFrame, ranks_file: str):
    with open(ranks_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``: the whole text's token ids as little-endian unsigned 32-bit integers.

    No special tokens are recognised or added.  A null text is encoded as an
    empty one (no ids).  A column that is already named ``ids`` is replaced.
    """
    ranks = _shared(docs, ranks_file)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        v = vocabulary(ranks.value)
        for texts in batches:
            for a, b in pretokens.slices(texts.array, SLICE_CHARS):  # returned slice by slice, to hold little at once
                yield pd.Series(list(v.encode(texts.iloc[a:b].tolist())), dtype=object)

    return docs.withColumn(ids, encoded(F.coalesce(text, F.lit(""))))


def round_trip(docs: DataFrame, ranks_file: str, text: str = "text", out: str = "coded") -> DataFrame:
    """Add column ``coded``, a struct of ``ids`` as ``encode`` gives them and the bytes ``decoded`` from these.

    One worker does both with one vocabulary, where ``encode`` and ``decode``
    one after the other need a worker each.  Nulls are treated as in ``encode``.
    """
    ranks = _shared(docs, ranks_file)

    @F.pandas_udf("ids binary, decoded binary")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        v = vocabulary(ranks.value)
        for texts in batches:
            for a, b in pretokens.slices(texts.array, SLICE_CHARS):
                ids = list(v.encode(texts.iloc[a:b].tolist()))
                yield pd.DataFrame({"ids": ids, "decoded": list(map(v.decode, ids))}, dtype=object)

    return docs.withColumn(out, coded(F.coalesce(text, F.lit(""))))


def decode(docs: DataFrame, ranks_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add column ``decoded``: the bytes for the packed ids; null stays null."""
    ranks = _shared(docs, ranks_file)

    @F.pandas_udf("binary")
    def plain(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        v = vocabulary(ranks.value)
        for packed in batches:
            yield pd.Series([None if x is None else v.decode(x) for x in packed], dtype=object)

    return docs.withColumn(decoded, plain(ids))
