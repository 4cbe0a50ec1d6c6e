"""Word shingles of many texts at once, as 64-bit hashes computed with whole-array operations."""

from __future__ import annotations

import functools

import numpy as np

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BREAKS = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different inputs give different outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def byte_codes(lower: bool) -> np.ndarray:
    """A random-looking 64-bit code per byte value; A to Z share those of a to z if ``lower``."""
    values = np.arange(256, dtype=np.uint64)
    if lower:
        values[65:91] += np.uint64(32)
    return mixed((values + np.uint64(1)) * BASE)


@functools.lru_cache(2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of BASE and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)]), dtype=np.uint64) for b in (BASE, inverse))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``[start, end)`` of a sequence of codes, the same wherever it stands."""
    up, down = powers(max(PIECE_BYTES, 1 << int(len(codes)).bit_length()))
    total = np.concatenate([[np.uint64(0)], np.cumsum(codes * up[: len(codes)], dtype=np.uint64)])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in UTF-8 bytes, A to Z taken as a to z."""
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(text):
        size = PIECE_BYTES
        while True:
            piece = text[at : at + size]
            gaps = BREAKS[piece]
            if at + size >= len(text) or gaps.any():
                break
            size *= 2
        if at + size < len(text):
            piece = piece[: np.flatnonzero(gaps)[-1] + 1]
            gaps = gaps[: len(piece)]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], gaps, [True]])))
        starts.append(at + edges[::2])
        hashes.append(span_hashes(byte_codes(True)[piece], edges[::2], edges[1::2]))
        at += len(piece)
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(texts: list[bytes | None]):
    """Yield each text's set of five-word shingles as a sorted array without repeats.

    A text of one to four words has its whole sequence as its only shingle; one
    without words, or null, has none.
    """
    texts = [t or b"" for t in texts]
    first_bytes = np.cumsum([0, *(len(t) + 1 for t in texts)])
    starts, words = word_hashes(np.frombuffer(b"\n".join(texts), np.uint8))
    first_words = np.searchsorted(starts, first_bytes)
    factors = powers(PIECE_BYTES)[0][1 : SHINGLE_WORDS + 1]
    runs = max(0, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(runs, np.uint64)
    for k, factor in enumerate(factors):
        shingles += words[k : k + runs] * factor
    shingles = mixed(shingles)
    for first, end in zip(first_words[:-1], first_words[1:]):
        n = end - first
        if n >= SHINGLE_WORDS:
            yield np.unique(shingles[first : end - SHINGLE_WORDS + 1])
        elif n:
            yield mixed((words[first:end] * factors[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))
        else:
            yield np.empty(0, np.uint64)
