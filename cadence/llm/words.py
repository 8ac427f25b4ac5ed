"""Word hashing over many texts at once, vectorised with numpy.

A text is first reduced to its words joined by single spaces (``spaced``), so equal
word sequences are equal byte strings. ``word_hashes`` gives every word a 64-bit hash
that depends on its bytes alone, the same on every executor and in every run.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value (a bijection on 64 bits)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """One value per byte; the space between words adds nothing."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
    values[32] = 0
    return values


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def spaced(text: bytes | None, table: bytes | None = None) -> bytes:
    """The words of a UTF-8 text joined by one space; ``table`` translates its bytes first.

    Words are separated by the space and the control characters from tab to carriage return.
    """
    if not text:
        return b""
    return b" ".join((text.translate(table) if table else text).split())


def _hash_block(block: bytes) -> np.ndarray:
    data = np.frombuffer(block, np.uint8)
    size = BLOCK
    while size < len(data):
        size *= 2
    up, down = _powers(size)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    starts = np.append(0, ends[:-1] + 1)
    sums = _byte_values()[data]
    sums *= up[: len(data)]
    np.cumsum(sums, out=sums)
    upto = sums[ends - 1]
    upto[1:] -= upto[:-1].copy()
    return mix(upto * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the given ``spaced`` texts in order, and each text's word count."""
    counts = np.fromiter((t.count(b" ") + 1 if t else 0 for t in texts), np.int64, len(texts))
    joined = b" ".join(t for t in texts if t)
    found, at = [], 0
    while at < len(joined):
        end = joined.find(b" ", at + BLOCK - 4096)
        end = len(joined) if end < 0 else end
        found.append(_hash_block(joined[at:end]))
        at = end + 1
    return (np.concatenate(found) if found else np.empty(0, np.uint64)), counts


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by the position of its first word."""
    size = len(hashes) - length + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:size].copy()
    for k in range(1, length):
        total *= _STEP
        total += hashes[k : k + size]
    return mix(total)


def words_left(counts: np.ndarray) -> np.ndarray:
    """For every word, how many words its text has from there on, itself included."""
    ends = np.cumsum(counts)
    return np.repeat(ends, counts) - np.arange(ends[-1] if len(ends) else 0)


def slices(texts: list[bytes], size: int = BLOCK):
    """Yield (first, last) index ranges of texts of about ``size`` bytes together, so work arrays stay small."""
    first = total = 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= size:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(texts):
        yield first, len(texts)
