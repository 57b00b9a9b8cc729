"""Word shingles of texts as sorted sets of 64-bit numbers."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

#: Lowers A-Z and leaves all other bytes.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Words remembered per task before the memory is cleared.
REMEMBERED = 150_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordNumbers(dict):
    """Word -> 64-bit number, the same in every task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return found


def shingle_set(text: bytes | None, numbers: WordNumbers, width: int) -> np.ndarray:
    """Distinct runs of ``width`` words, in order of their numbers. A text with
    fewer words is one run; one without words has none. Words stand between
    blanks, with A-Z lowered."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    found = np.fromiter(map(numbers.__getitem__, words), dtype=np.uint64, count=len(words))
    runs = max(1, len(found) - width + 1)
    total = np.full(runs, min(len(found), width), dtype=np.uint64)
    for n in range(min(len(found), width)):
        total = mixed(total + found[n:n + runs])
    return np.unique(total)


def common_share(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sets."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both, len(a) + len(b) - both
