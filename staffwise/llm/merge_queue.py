"""Byte-pair merges of one piece of text, fast for very long pieces too.

The next merge is always that of the lowest rank, leftmost first. Waiting merges lie
in one bucket for each rank, and bitmaps over the ranks, in two levels, give the lowest
filled bucket by two find-first-set steps. A merge changes only its
neighbours; entries that it outdates stay queued and are skipped when they come up.
So a piece of n bytes takes n log n steps, where a plain scan takes n squared.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.pieces import SPLIT_PATTERN, PieceEncoder
from staffwise.llm.storage import ship_package


#: Ranks under one bit of the upper bitmap; Python's integers hold that many bits in one word each.
SPAN = 512
_SHIFT, _MASK = 9, SPAN - 1
_BIT = [1 << k for k in range(SPAN)]


def merge_bytes(piece: bytes, ranks: dict[bytes, int], longest: int) -> list[int]:
    """The ids of ``piece`` after all merges. ``longest`` is the length of the longest token; ranks lie below 512 ** 2."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    find = ranks.get
    ends = list(range(1, size + 1))  # of the token that starts here
    before = list(range(-1, size))  # where the token before this one starts
    waiting = [find(piece[at:at + 2], -1) for at in range(size - 1)] + [-1]  # rank of the merge with the next token
    live = size - waiting.count(-1)  # merges that wait and aren't outdated
    buckets: dict[int, list[int]] = {}  # positions by rank, each a heap
    lower: dict[int, int] = {}
    upper = 0
    fresh = [(at, rank) for at, rank in enumerate(waiting) if rank >= 0]
    while live:
        for at, rank in fresh:
            if rank in buckets:
                heappush(buckets[rank], at)
            else:
                buckets[rank] = [at]
                high = rank >> _SHIFT
                if high in lower:
                    lower[high] |= _BIT[rank & _MASK]
                else:
                    lower[high] = _BIT[rank & _MASK]
                    upper |= _BIT[high]
        fresh = []
        high = (upper & -upper).bit_length() - 1
        word = lower[high]
        bit = word & -word
        rank = high << _SHIFT | bit.bit_length() - 1
        bucket = buckets[rank]
        at = heappop(bucket)
        if not bucket:
            del buckets[rank]
            if word == bit:
                del lower[high]
                upper ^= _BIT[high]
            else:
                lower[high] = word ^ bit
        if waiting[at] != rank:
            continue  # outdated
        gone = ends[at]
        end = ends[at] = ends[gone]
        live -= 1 + (waiting[gone] >= 0)
        waiting[gone] = waiting[at] = -1
        if end < size:
            before[end] = at
            rank = find(piece[at:ends[end]], -1) if ends[end] - at <= longest else -1
            if rank >= 0:
                waiting[at] = rank
                live += 1
                fresh.append((at, rank))
        at = before[at]
        if at >= 0:
            rank = find(piece[at:end], -1) if end - at <= longest else -1
            live += (rank >= 0) - (waiting[at] >= 0)
            waiting[at] = rank
            if rank >= 0:
                fresh.append((at, rank))
    out, at = [], 0
    while at < size:
        out.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return out


class Vocabulary:
    """A rank file: one line for each token, its bytes in base 64 and its rank."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        if max(self.ranks.values()) >= SPAN**2:
            raise ValueError("more ranks than the queue's bitmaps hold")
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.written = {rank: b"%d," % rank for rank in self.tokens}
        longest = max(map(len, self.ranks))
        ids = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self._encode = PieceEncoder(lambda piece: b"".join([ids[k] for k in merge_bytes(piece.encode(), self.ranks, longest)]),
                                    regex.compile(SPLIT_PATTERN).findall)

    def encode(self, text: str) -> memoryview:
        return memoryview(self._encode(text)).cast("I")

    def decode(self, ids: memoryview) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """One per worker and file."""
    return Vocabulary(path)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode each text of ``docs`` (doc_id, text; null is empty) and decode the ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded bytes), one row for each row of ``docs``.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_vocabulary(vocabulary)
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                ids = words.encode(text or "")
                written = b"".join(map(words.written.__getitem__, ids))[:-1]
                out.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(words.decode(ids)).hexdigest()))
            columns = list(zip(*out)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.string())))],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
