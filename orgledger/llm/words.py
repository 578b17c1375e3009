"""Words of many texts as NumPy arrays, for tasks that hash or count every word of a corpus.

Texts are joined into one byte array, so a word costs a few vector operations instead of a Python
call.  A word is a run of bytes that a 256-entry table marks; two equal words have equal hashes on
every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Upper-case ASCII to lower case, for bytes.translate.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Marks every byte but ASCII white space.
SPACED = np.array([c not in SPACES for c in range(256)])
#: Marks ASCII letters and digits and every byte of other characters, so punctuation splits words.
LETTERS = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])

_STEP = 0x9E3779B97F4A7C15
_SLICE = 1 << 20
_powers: list[np.ndarray] = []


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The texts of a column in UTF-8."""
    return column.cast(pa.binary()).to_pylist()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's multiplier and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, _SLICE + 4096)
        both = []
        for base in (_STEP, pow(_STEP, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = both
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in ``data``."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = table[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; memory stays bounded however long the text is."""
    out = np.empty(len(starts), dtype=np.uint64)
    cuts = [*np.searchsorted(starts, np.arange(0, max(1, len(data)), _SLICE)), len(starts)]
    for a, b in zip(cuts, cuts[1:]):
        if a == b:
            continue
        lo, hi = starts[a], ends[b - 1]
        up, down = powers(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum((data[lo:hi].astype(np.uint64) + np.uint64(1)) * up[: hi - lo], out=sums[1:])
        out[a:b] = (sums[ends[a:b] - lo] - sums[starts[a:b] - lo]) * down[starts[a:b] - lo]
    return mix(out)


@dataclass
class Block:
    """The words of texts ``first`` to ``last`` (exclusive).

    ``offsets`` gives each text's start in ``data``, ``rows`` each word's text.
    """

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def per_text(self, rows: np.ndarray) -> list[slice]:
        """For each text, the slice of the sorted ``rows`` that belongs to it."""
        cuts = np.searchsorted(rows, np.arange(self.first, self.last + 1))
        return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def blocks(texts: list[bytes | None], table: np.ndarray, size: int = 1 << 20) -> Iterator[Block]:
    """Cut a list of texts into runs of about ``size`` bytes, in lower case, and find their words.

    A longer text is a run of its own; null counts as empty.
    """
    first = 0
    while first < len(texts):
        last, n = first, 0
        while last < len(texts) and (last == first or n + len(texts[last] or b"") < size):
            n += len(texts[last] or b"") + 1
            last += 1
        part = [t or b"" for t in texts[first:last]]
        data = np.frombuffer(b"\n".join([*part, b""]).translate(LOWER), dtype=np.uint8)
        starts, ends = spans(data, table)
        offsets = np.cumsum([0, *(len(t) + 1 for t in part)])
        rows = first - 1 + np.searchsorted(offsets, starts, side="right")
        yield Block(first, last, data, offsets[:-1], starts, ends, rows)
        first = last


def grams(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of one text, and the index of each one's first word."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    m = len(hashes) - n + 1
    out = np.zeros(m, dtype=np.uint64)
    for i in range(n):
        out = out * np.uint64(_STEP) + hashes[i : i + m]
    at = np.flatnonzero(rows[:m] == rows[n - 1 :])
    return mix(out[at]), at
