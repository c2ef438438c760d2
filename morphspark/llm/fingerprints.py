"""Vectorised 64-bit fingerprints of byte substrings and word shingles.

Every fingerprint is a polynomial in one odd constant, taken modulo 2**64 from
prefix sums, so all substrings of one length cost a few array operations. A
finishing mix spreads the values. The same bytes always give the same value,
whatever the partition, process or machine.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


#: Bytes of one text that are fingerprinted at a time where only some places count.
_SLICE = 1 << 20
_known_powers: dict[int, np.ndarray] = {}


def _powers(size: int, base: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo 2**64, remembered for the longest text so far."""
    known = _known_powers.get(base)
    if known is None or len(known) < size:
        known = np.ones(1 << max(16, int(size).bit_length()), dtype=np.uint64)
        done = 1
        while done < len(known):
            known[done:2 * done] = known[:done] * np.uint64(pow(base, done, 1 << 64))
            done *= 2
        _known_powers[base] = known
    return known


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(length + 1, _BASE), _powers(length + 1, pow(_BASE, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _prefix(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    powers, inverse = _tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return sums, inverse


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every substring of ``length`` bytes, by start position."""
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64)
    sums, inverse = _prefix(data)
    return mix((sums[length:] - sums[:-length]) * inverse[:len(data) - length + 1])


def gram_hashes_at(data: np.ndarray, length: int, places: np.ndarray) -> np.ndarray:
    """Fingerprints of the substrings that start at ``places``, with little memory."""
    out = np.zeros(len(places), dtype=np.uint64)
    for start in range(0, len(data), _SLICE):
        here = np.flatnonzero((places >= start) & (places < start + _SLICE))
        if len(here):
            out[here] = gram_hashes(data[start:start + _SLICE + length - 1], length)[places[here] - start]
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of each substring ``data[start:end]``."""
    sums, inverse = _prefix(data)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """Fingerprint of every word, a word being a run without ASCII white space."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_WHITE[data]
    edges = np.diff(inside)
    return span_hashes(data, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct fingerprints of ``width`` neighbouring words.

    A shorter text is one shingle; a text without words has none.
    """
    if len(words) == 0:
        return words
    take = min(width, len(words))
    total = np.zeros(len(words) - take + 1, dtype=np.uint64)
    for k in range(take):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:len(words) - take + 1 + k]
    return np.unique(mix(total + np.uint64(take)))
