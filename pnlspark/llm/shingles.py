"""Word shingles of many texts at once, as 64-bit hashes.

Words are runs without ASCII white space, with A-Z lower-cased. All words of a block of
texts are hashed together from one running sum over its bytes, so the cost does not
depend on how many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered evenly, equal for equal input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))


class Powers:
    """Powers of ``BASE`` and of its inverse, modulo 2**64, as far as they were needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            self.up = np.cumprod(np.r_[1, np.full(n - 1, BASE)].astype(np.uint64), dtype=np.uint64)
            self.down = np.cumprod(np.r_[1, np.full(n - 1, pow(BASE, -1, 1 << 64))].astype(np.uint64), dtype=np.uint64)


POWERS = Powers()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:end]`` for every span, equal for equal bytes."""
    POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * POWERS.up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * POWERS.down[starts])


def blocks(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``size`` bytes each, or one longer text."""
    start = held = 0
    for k, text in enumerate(texts):
        if held and held + len(text) > size:
            yield start, k
            start, held = k, 0
        held += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def shingle_lists(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The hashes of every ``words`` words in a row of each text, in order, repeats included.

    A text with fewer words gives one hash of them all; a text without words gives none.
    """
    for low, high in blocks(texts):
        joined = b" ".join(texts[low:high]).lower() + b" "
        data = np.frombuffer(joined, np.uint8)
        edges = np.flatnonzero(np.diff(SPACE[data], prepend=True))
        starts, ends = edges[::2], edges[1::2]
        hashes = span_hashes(data, starts, ends)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[low:high])])
        first = np.searchsorted(starts, begins)
        n = len(hashes) - words + 1
        total = np.full(max(n, 0), words, np.uint64)
        for k in range(words if n > 0 else 0):
            total = mixed(total * np.uint64(BASE) + hashes[k : k + n])
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield total[a : b - words + 1]
            else:
                short = np.full(min(b - a, 1), b - a, np.uint64)
                for k in range(a, b):
                    short = mixed(short * np.uint64(BASE) + hashes[k])
                yield short
