"""64-bit hashes of words and word runs, for many texts at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash

from ringside.llm.word_units import for_worker

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
KNOWN_WORDS = 600_000


class _Words(dict):
    """Hash of each word, computed once; emptied when full to bound memory."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word.encode()) or 1
        return found


def hash_words(texts: list, split: Callable[[str], list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words end."""
    known = for_worker(_Words)
    words = [split(t or "") for t in texts]
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return np.fromiter((known[w] for own in words for w in own), np.uint64, total), ends


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of ``length`` words that starts at each word, over text borders too."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(length - 1, BASE)], dtype=np.uint64)
    n = len(hashes) - length + 1
    if length <= 8:
        found = np.zeros(n, np.uint64)
        for j in range(length):
            found += hashes[j: j + n] * powers[j]
        return mix(found)
    # Sums of hash * base**place; dividing by base**start makes them independent of the place.
    up = np.cumprod(np.r_[np.uint64(1), np.full(len(hashes) - 1, BASE)], dtype=np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(hashes * up, dtype=np.uint64)]
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    down = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, inverse)], dtype=np.uint64)
    return mix((sums[length:] - sums[:-length]) * down)


def shingles(texts: list, split: Callable[[str], list[str]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's word shingles, and where each text's shingles end.

    A text with fewer than ``length`` words has one shingle of all of them; one
    without words has the single shingle 0.
    """
    words, ends = hash_words(texts, split)
    starts = np.r_[0, ends[:-1]]
    sizes = ends - starts
    counts = np.maximum(sizes - length + 1, 1)
    out_ends = np.cumsum(counts)
    out = np.zeros(int(out_ends[-1]) if len(ends) else 0, np.uint64)
    runs = run_hashes(words, length)
    place = np.arange(len(out)) - np.repeat(out_ends - counts, counts) + np.repeat(starts, counts)
    full = np.repeat(sizes >= length, counts)
    out[full] = runs[place[full]]
    for i in np.flatnonzero((sizes < length) & (sizes > 0)):
        own = words[starts[i]: ends[i]]
        out[out_ends[i] - 1] = run_hashes(np.r_[own, np.full(length - len(own), np.uint64(len(own)))], length)[0]
    return out, out_ends
