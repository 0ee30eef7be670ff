"""Words of many texts at once, as numpy arrays.

Words are maximal runs of bytes other than space and 0x09-0x0D. Their 64-bit
hashes depend on the word alone, so they can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_GRAM = U64(0xD1342543DE82EF95)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits (splitmix64)."""
    x = (x + _BASE).astype(U64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUE = mix(np.arange(256, dtype=U64))
_POWERS = [np.ones(1, U64), np.ones(1, U64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, kept for the next call."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, U64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs ``data[start:end]``, wherever they stand."""
    if not len(starts):
        return np.zeros(0, U64)
    up, down = _powers(len(data))
    total = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTE_VALUE[data] * up, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


class Words:
    """The words of several texts: ``start`` and ``end`` in ``data``, ``doc`` and ``hash``."""

    def __init__(self, texts: Iterable[str | None], lower: bool = False, breaks: np.ndarray = SPACE) -> None:
        """``breaks`` says for each byte value whether it parts words; it must part them at line breaks."""
        parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        self.data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        if lower:
            self.data = FOLD[self.data]
        sizes = np.array([len(p) + 1 for p in parts], np.int64)
        #: where each text starts in ``data``; a line break follows each text
        self.text_start = np.concatenate(([0], np.cumsum(sizes)))
        space = breaks[self.data]
        edge = np.flatnonzero(np.diff(np.concatenate(([True], space)).astype(np.int8)))
        self.start, self.end = edge[0::2], edge[1::2]
        self.doc = np.searchsorted(self.text_start, self.start, "right") - 1
        self.hash = run_hashes(self.data, self.start, self.end)
        self.n_docs = len(parts)
        self.count = np.bincount(self.doc, minlength=self.n_docs)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word index and hash of each run of ``n`` words within one text."""
        m = len(self.hash) - n + 1
        if m <= 0:
            return np.zeros(0, np.int64), np.zeros(0, U64)
        h = self.hash[:m].copy()
        for k in range(1, n):
            h = h * _GRAM + self.hash[k:m + k]
        first = np.flatnonzero(self.doc[:m] == self.doc[n - 1:])
        return first, mix(h[first])


def slices(frames: Iterable[pd.DataFrame], text: str, most_chars: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Cut frames so that each piece holds about ``most_chars`` characters or one row."""
    for frame in frames:
        if len(frame):
            sizes = frame[text].str.len().fillna(0).to_numpy(np.int64) + 1
            group = np.cumsum(sizes) // most_chars
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(frame)]
            for a, b in zip(cuts, cuts[1:]):
                yield frame.iloc[a:b]
