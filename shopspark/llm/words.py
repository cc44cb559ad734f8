"""Words of whole texts, and 64-bit fingerprints of word sequences, computed over whole batches.

A word is a run of bytes other than space and 0x09-0x0D. Fingerprints are content-derived, so every
executor gives equal words and equal word sequences the same number without any exchange.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LARGEST_KEPT = 3 << 20  #: of powers, in each worker
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_powers = {1: np.ones(1, dtype=np.uint64), -1: np.ones(1, dtype=np.uint64)}


def powers(n: int, sign: int = 1) -> np.ndarray:
    """The first n powers, modulo 2**64, of the fingerprint base or (sign -1) of its inverse."""
    if n > len(_powers[sign]):
        factors = np.full(max(n, 1 << 16), pow(_BASE, sign, 2**64), dtype=np.uint64)
        factors[0] = 1
        grown = np.multiply.accumulate(factors)
        if n > LARGEST_KEPT:
            return grown[:n]
        _powers[sign] = grown
    return _powers[sign][:n]


def sequence_codes(codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the slices begin:end of a sequence of numbers, each in constant time."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(len(codes)), out=total[1:])
    return mix((total[end] - total[begin]) * powers(len(codes) + 1, -1)[begin] + (end - begin).astype(np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def encode(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, each followed by one line feed, and where each text starts (one more at the end)."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    starts = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
    return np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8), starts


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which words start and end."""
    gap = SPACE[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if len(data) and not gap[0]:
        edge = np.concatenate([[0], edge])
    return edge[::2], edge[1::2]


def word_codes(texts: Iterable[str | None], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of all texts in order, and the index of each text's first word (one more at the end)."""
    data, starts = encode(texts)
    if fold_case:
        data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    begin, end = word_spans(data)
    bounds = np.searchsorted(begin, starts)
    if not len(begin):
        return np.zeros(0, dtype=np.uint64), bounds
    return sequence_codes(_BYTE_CODES[data], begin, end), bounds


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of the ``width`` words that start at each word; the last width - 1 words start none."""
    begin = np.arange(max(0, len(codes) - width + 1))
    return sequence_codes(codes, begin, begin + width)
