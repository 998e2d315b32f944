"""Hashes of all words of a block of texts at once, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 8_000_000


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    z = values + np.uint64((salt * int(BASE)) & 0xFFFFFFFFFFFFFFFF)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def uniform(values: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from evenly spread 64-bit values."""
    return ((values >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


def blocks(texts: pa.StringArray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 in blocks of bounded size, each with its first row; null is empty."""
    first, block, size = 0, [], 0
    for n, text in enumerate(texts):
        block.append((text.as_py() or "").encode())
        size += len(block[-1])
        if size >= most:
            yield first, block
            first, block, size = n + 1, [], 0
    if block:
        yield first, block


def word_hashes(texts: list[bytes], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the position of each text's first word (with the end of the last).

    Words are runs of anything but ASCII white space. ``fold_case`` lowers A-Z.
    """
    joined = b" ".join([*texts, b""])
    data = np.frombuffer(joined.lower() if fold_case else joined, np.uint8)
    if not len(data):
        return np.array([], np.uint64), np.zeros(len(texts) + 1, int)
    space = SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    if len(ends) < len(starts):
        ends = np.append(ends, len(data))
    sizes = ends - starts
    text_starts = np.concatenate(([0], np.cumsum([len(text) + 1 for text in texts])))
    if not len(starts):
        return np.array([], np.uint64), np.zeros(len(texts) + 1, int)
    letters = data[~space].astype(np.uint64) + np.uint64(1)
    firsts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    powers = np.cumprod(np.full(sizes.max(), BASE, np.uint64))
    place = np.arange(len(letters)) - np.repeat(firsts, sizes)
    return mix(np.add.reduceat(letters * powers[place], firsts)), np.searchsorted(starts, text_starts)
