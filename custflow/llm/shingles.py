"""64-bit hashes of words and of runs of words, for many texts at once with NumPy.

A word is a run of bytes other than ASCII white space. Its hash is a polynomial
of its bytes, taken from running sums over the whole buffer, so no Python code
runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Texts are hashed in buffers of about this many bytes.
_BUFFER = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_AS_IS = np.arange(1, 257, dtype=np.uint64)
_LOWER = np.array([b + 33 if 65 <= b <= 90 else b + 1 for b in range(256)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes the words of texts; with ``lower``, A to Z count as a to z."""

    def __init__(self, lower: bool = False):
        self.values = _LOWER if lower else _AS_IS
        inverse = pow(int(_BASE), -1, 1 << 64)
        self.powers = self._powers(_BASE, 2 * _BUFFER)
        self.inverse = self._powers(np.uint64(inverse), 2 * _BUFFER)

    @staticmethod
    def _powers(base: np.uint64, n: int) -> np.ndarray:
        return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base)]), dtype=np.uint64)

    def _buffer(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and start positions of the words of one buffer."""
        data = np.frombuffer(text, np.uint8)
        space = np.concatenate([[True], _SPACE[data], [True]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        if len(data) > len(self.powers):  # a single word longer than a buffer
            powers, inverse = self._powers(_BASE, len(data)), self._powers(self.inverse[1], len(data))
        else:
            powers, inverse = self.powers, self.inverse
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[data] * powers[:len(data)], dtype=np.uint64)])
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * _STEP), starts

    def _cut(self, text: bytes) -> Iterator[bytes]:
        """A long text in buffers that end where a word ends."""
        at = 0
        while len(text) - at > _BUFFER:
            end = at + _BUFFER
            while end < len(text) and not _SPACE[text[end]]:
                end += 1
            yield text[at:end]
            at = end
        yield text[at:]

    def __call__(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All word hashes in order, and for each text the number of words up to its start (one more entry at the end)."""
        hashes: list[np.ndarray] = [np.empty(0, np.uint64)]
        counts: list[int] = []
        group: list[bytes] = []
        size = 0

        def flush() -> None:
            nonlocal group, size
            found, starts = self._buffer(b" ".join(group))
            hashes.append(found)
            offsets = np.cumsum([0] + [len(t) + 1 for t in group])
            counts.extend(np.diff(np.searchsorted(starts, offsets)).tolist())
            group, size = [], 0

        for text in texts:
            data = text.encode() if text else b""
            if size + len(data) + len(group) > _BUFFER and group:
                flush()
            if len(data) > _BUFFER:
                parts = [self._buffer(part)[0] for part in self._cut(data)]
                hashes.extend(parts)
                counts.append(sum(map(len, parts)))
            else:
                group.append(data)
                size += len(data)
        if group:
            flush()
        return np.concatenate(hashes), np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]).astype(np.int64)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes, built from two overlapping shorter runs each time."""
    runs, size = words, 1
    while size < length:
        shift = min(size, length - size)
        if len(runs) <= shift:
            return np.empty(0, np.uint64)
        runs = mix(runs[:-shift] * _STEP + runs[shift:] + np.uint64(size + shift))
        size += shift
    return runs


def shingle_sets(words: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``length`` words; a shorter text is one run, an empty one none."""
    runs = run_hashes(words, length)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= length:
            yield np.unique(runs[start:end - length + 1])
        else:
            yield run_hashes(words[start:end], max(end - start, 1))
