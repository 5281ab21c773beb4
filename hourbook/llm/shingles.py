"""Word shingle hashing in chunks of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

# This seed makes shingle hashes match Spark's `xxhash64`.
SEED = 42
PART_BYTES = 1 << 20

_SPACE = re.compile(rb"\s")


def shingle_hashes(
    text: bytes, width: int, part_bytes: int = PART_BYTES
) -> Iterator[np.ndarray]:
    """Yield arrays of unsigned XXH64 hashes, one hash per shingle of `width` space-joined words, in text order.

    Words are split on ASCII whitespace. Text with fewer than `width` words has one shingle, or none if it has no words.
    """
    words, start, is_short = [], 0, True
    while start < len(text):
        separator = _SPACE.search(text, start + part_bytes)
        stop = separator.end() if separator else len(text)
        words = words[max(len(words) - width + 1, 0) :] + text[start:stop].split()
        start = stop
        if len(words) >= width:
            is_short = False
            yield _hash_shingles(zip(*(words[offset:] for offset in range(width))))
    if is_short and words:
        yield _hash_shingles([words])


def _hash_shingles(shingles: Iterable[Iterable[bytes]]) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
