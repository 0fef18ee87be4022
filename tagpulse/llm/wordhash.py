"""Hashes of the words of many texts at once.

Texts are taken as UTF-8 bytes in one array. A word's hash is a polynomial in
its bytes, read off two running sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

CHUNK_BYTES = 1 << 19  # texts hashed together, about
_FACTOR = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2 ** 64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _FACTOR, np.uint64)
    down = np.full(size, pow(_FACTOR, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for many, also overlapping, ranges."""
    up, down = _powers(1 << max(20, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed 64-bit code for each byte, to be hashed by ``running_hash``."""
    return _BYTE[data]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, text after text, and the index of each text's first word
    (one entry more than texts). Words are runs without ASCII white space."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    first_bytes = np.cumsum([0] + [len(p) + 1 for p in parts])
    return mixed(running_hash(_BYTE[data], starts, ends)), np.searchsorted(starts, first_bytes)


def windows(words: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """Hash of every run of ``size`` consecutive entries."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, seed, np.uint64)
    for i in range(size):
        total = total * np.uint64(_FACTOR) + words[i : i + n]
    return mixed(total)


def chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about ``CHUNK_BYTES`` characters, as (start, end)."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_BYTES or i - start >= 2_000:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
