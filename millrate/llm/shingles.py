"""Word shingles of a text as 64-bit hashes, computed on whole arrays of bytes."""

from __future__ import annotations

import numpy as np

_CHUNK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_POWERS = [np.cumprod(np.full(_CHUNK + 1, b, np.uint64)) for b in (_BASE, np.uint64(pow(int(_BASE), -1, 1 << 64)))]


def mixed(x: np.ndarray) -> np.ndarray:
    """Each number spread over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _chunk_hashes(data: np.ndarray) -> np.ndarray:
    edge = np.diff(np.concatenate([[True], _SPACE[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if len(data) > _CHUNK:  # one very long word
        powers = [np.cumprod(np.full(len(data) + 1, p[0], np.uint64)) for p in _POWERS]
    else:
        powers = _POWERS
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * powers[0][: len(data)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * powers[1][starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each run of characters without ASCII white space, A-Z taken as a-z."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    parts, at = [], 0
    while at < len(data):
        end = min(at + _CHUNK, len(data))
        if end < len(data):
            spaces = np.flatnonzero(_SPACE[data[at:end]])
            if len(spaces):
                end = at + int(spaces[-1]) + 1
            else:
                later = np.flatnonzero(_SPACE[data[end:]])
                end = end + int(later[0]) + 1 if len(later) else len(data)
        parts.append(_chunk_hashes(data[at:end]))
        at = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one shingle, one without words none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    hashes = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        hashes = mixed(hashes * _BASE + words[i : len(words) - width + 1 + i])
    return np.unique(hashes)
