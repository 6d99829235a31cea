"""Words and shingles shared by the text operators.

Words are runs of bytes between ASCII blanks (``\\x20`` and ``\\x09-\\x0D``) of
the UTF-8 text, and are handled as 64-bit hashes in NumPy arrays, so a text
costs a few array operations instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE_BYTES = 1 << 20

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

#: Everything in ASCII but letters and digits separates words; for scorers
#: that should read "word," and "word***" as the same word.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_EXACT = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (made[0], made[1])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_spans(data: np.ndarray, breaks: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) byte of each word."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~breaks[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _pieces(data: np.ndarray, breaks: np.ndarray) -> Iterator[np.ndarray]:
    """Cut a long text between words, so that working arrays stay small."""
    at = 0
    while len(data) - at > PIECE_BYTES:
        cut = at + PIECE_BYTES
        while cut < len(data):
            gap = np.flatnonzero(breaks[data[cut : cut + PIECE_BYTES]])
            if len(gap):
                cut += int(gap[0])
                break
            cut = min(len(data), cut + PIECE_BYTES)
        yield data[at:cut]
        at = cut
    yield data[at:]


def word_hashes(text: bytes, fold_case: bool = True, breaks: np.ndarray = BLANK) -> np.ndarray:
    """One 64-bit hash per word, in order; ``fold_case`` lower-cases A-Z."""
    data = np.frombuffer(text, dtype=np.uint8)
    table = _FOLDED if fold_case else _EXACT
    out = []
    for piece in _pieces(data, breaks):
        starts, ends = word_spans(piece, breaks)
        powers, inverse = _power_tables(len(piece) + 1)
        running = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(table[piece] * powers[: len(piece)], out=running[1:])
        out.append(mix((running[ends] - running[starts]) * inverse[starts]))
    return out[0] if len(out) == 1 else np.concatenate(out)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; a shorter text is one run."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(_BASE) + words[k : k + n]
    return mix(out)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting beats ``np.unique`` on short arrays."""
    ordered = np.sort(hashes)
    if not len(ordered):
        return ordered
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]


def texts(column) -> Iterator[bytes]:
    """UTF-8 bytes of each value of an Arrow string column; NULL reads as empty."""
    for value in column:
        buffer = value.as_buffer() if value.is_valid else None
        yield buffer.to_pybytes() if buffer is not None else b""
