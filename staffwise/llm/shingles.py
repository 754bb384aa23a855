"""Hashed word shingles of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to this many bytes; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20_240_501)
_BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]  # lower-cases ASCII letters
#: Marks the bytes that separate words.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, base, np.uint64)]), dtype=np.uint64)


def word_hashes(data: np.ndarray, ends: np.ndarray, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data`` (the bytes of texts that end at ``ends``), and how many
    words come before each text's end. Words are runs of bytes that ``between`` doesn't mark."""
    inside = ~between[data]
    before = np.concatenate([[False], inside[:-1]])
    cuts = ends[ends < len(data)]
    first = inside & ~before
    first[cuts] = inside[cuts]
    after = np.concatenate([inside[1:], [False]])
    after[cuts[cuts > 0] - 1] = False
    starts, stops = np.flatnonzero(first), np.flatnonzero(inside & ~after) + 1
    powers = _powers(_STEP, len(data))
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * powers[:-1], dtype=np.uint64)])
    words = (total[stops] - total[starts]) * _powers(_STEP_BACK, len(data))[starts]
    return mix(words + (stops - starts).astype(np.uint64)), np.searchsorted(starts, ends)


def chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of the texts (null: none), about ``CHUNK_BYTES`` at a time, with the bounds of each text in them."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        last = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield data[offsets[at]:offsets[last]], offsets[at:last + 1] - offsets[at]
        at = last


def runs_of_words(words: np.ndarray, words_each: int) -> np.ndarray:
    """A hash for each run of ``words_each`` words."""
    runs = np.zeros(max(0, len(words) - words_each + 1), np.uint64)
    for k in range(words_each):
        runs = mix(runs * _STEP + words[k:k + len(runs)])
    return runs


def shingle_sets(texts: pa.Array, words_each: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words_each`` words. A text with fewer
    words has one run, the whole; one without words, or null, has none."""
    for data, ends in chunks(texts):
        words, counts = word_hashes(data, ends)
        runs = runs_of_words(words, words_each)
        for a, b in zip(counts[:-1].tolist(), counts[1:].tolist()):
            if b - a >= words_each:
                yield np.unique(runs[a:b - words_each + 1])
            elif b > a:
                short = np.array([b - a], np.uint64)
                for word in words[a:b]:
                    short = mix(short * _STEP + word)
                yield short
            else:
                yield np.empty(0, np.uint64)
