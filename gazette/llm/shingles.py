"""Word shingle sets and SuperMinHash signatures of whole texts, in numpy."""

from __future__ import annotations

import numpy as np

SEGMENT = 1 << 18  # bytes hashed at once; longer texts are taken in segments that end between words

_RANDOM = np.random.Generator(np.random.PCG64(20_240_601))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]  # upper case counts as lower case
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTES[_SPACES] = 0


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2 ** 64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_RANKS = _RANDOM.integers(1, 1 << 63, 4096, dtype=np.uint64)  # one constant for each rank
_BASE = 0xD6E8FEB86659FD93
_UP = powers(_BASE, SEGMENT)
_DOWN = powers(pow(_BASE, -1, 1 << 64), SEGMENT)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _long_hash(word: np.ndarray) -> np.uint64:
    """Hash of a word longer than a segment, segment by segment."""
    value = np.uint64(len(word))
    for at in range(0, len(word), SEGMENT):
        part = _BYTES[word[at : at + SEGMENT]]
        value = mix(np.array([value + (part * _UP[: len(part)]).sum(dtype=np.uint64)], dtype=np.uint64))[0]
    return value


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text, in order."""
    data = np.frombuffer(text, dtype=np.uint8)
    found = []
    at = 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        if end < len(data):
            gaps = np.flatnonzero(_SPACES[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:  # one word fills the segment
                while end < len(data) and not _SPACES[data[end]]:
                    end += 1
                found.append(np.array([_long_hash(data[at:end])], dtype=np.uint64))
                at = end
                continue
        part = data[at:end]
        space = _SPACES[part]
        starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
        if len(starts):
            sums = np.add.reduceat(_BYTES[part] * _UP[: len(part)], starts)
            found.append(mix(sums * _DOWN[starts]))
        at = end
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def shingle_set(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
    words = word_hashes(text)
    n = len(words) - width + 1
    if n < 1:
        if not len(words):
            return words
        width, n = len(words), 1
    value = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        value = value * _ODD + words[i : i + n]
    return np.unique(mix(value))


def super_minhash(elements: np.ndarray, slots: int = 128) -> np.ndarray:
    """SuperMinHash signature of a set of 64-bit hashes; ``slots`` is a power of two.

    Every element has each rank 0, 1, 2, ... in one slot of its own permutation
    and a random fraction there; a slot keeps the least rank and fraction over
    all elements. Two sets agree in a slot with the probability of their Jaccard
    similarity, and because one element never has the same rank in two slots,
    the estimate varies less than with independent hashes. Ranks are dealt out
    from 0 upwards, until no slot can be lowered any more.
    """
    signature = np.full(slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    if not len(elements):
        return signature
    last = np.uint64(slots - 1)
    first, step = mix(elements + _ODD), mix(elements ^ _ODD) | np.uint64(1)
    for rank in range(slots):
        r = np.uint64(rank)
        fraction = mix(elements + _RANKS[rank]) >> np.uint64(8)
        slot = ((first + r * step) & last).astype(np.int64)
        np.minimum.at(signature, slot, (r << np.uint64(56)) | fraction)
        if int(signature.max()) >> 56 <= rank:
            break
    return signature


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each run of ``rows`` slots."""
    bands = signature[: len(signature) // rows * rows].reshape(-1, rows)
    key = np.arange(len(bands), dtype=np.uint64) + np.uint64(1)
    for i in range(rows):
        key = mix(key * _ODD + bands[:, i])
    return key
