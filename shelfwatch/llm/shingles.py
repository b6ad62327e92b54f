"""Words and word shingles of a text as 64-bit hashes, and sketches that keep their order."""

from __future__ import annotations

import numpy as np

from shelfwatch.llm.rolling import RollingHash, mixed

WORDS = 5
CHUNK = 1 << 20
SKETCHES, SAMPLED = 32, 5
_FACTORS = np.random.default_rng(7).integers(1, 2**63, SKETCHES, dtype=np.uint64) | np.uint64(1)
#: Bytes that words are made of: ASCII letters and digits, and all characters beyond ASCII.
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


#: Filled in each Python worker on first use.
_HASHERS: list[RollingHash] = []


def _hasher() -> RollingHash:
    if not _HASHERS:
        _HASHERS.append(RollingHash(CHUNK))
    return _HASHERS[0]


def word_hashes(text: str) -> np.ndarray:
    """Hash of every word, in lower case. A word of over a megabyte counts as several."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    found, start = [np.empty(0, dtype=np.uint64)], 0
    while start < len(data):
        part = data[start : start + CHUNK]
        inside = _IN_WORD[part]
        if start + CHUNK < len(data) and not inside.all():
            part = part[: len(part) - int(np.argmin(inside[::-1]))]
            inside = inside[: len(part)]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
        found.append(_hasher().spans(_hasher().prefix(part), edges[::2], edges[1::2]))
        start += len(part)
    return np.concatenate(found)


def shingles(text: str | None, size: int = WORDS) -> np.ndarray:
    """Hash of every run of ``size`` words in text order, repeats told apart by their number.

    A text of fewer words has one shingle, and one without words has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    plain = np.zeros(count, dtype=np.uint64)
    for i in range(min(size, len(words))):
        plain = mixed(plain + words[i : i + count] + np.uint64(i))
    order = np.argsort(plain, kind="stable")
    ranked = plain[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    number = np.empty(count, dtype=np.uint64)
    number[order] = np.arange(count) - np.repeat(first, np.diff(np.append(first, count)))
    return np.where(number > 0, mixed(plain + number), plain)


def ordered_minima(values: np.ndarray) -> np.ndarray:
    """One key per hash function, made of its ``SAMPLED`` least shingles in text order.

    Texts agree in a key if they share these shingles and have them in the same order.
    Keys of a short text hold all its shingles. So a text with one shingle more also
    gets the keys that leave out one of them.
    """
    if not len(values):
        return np.empty(0, dtype=np.uint64)
    best = np.empty((SKETCHES, 0), dtype=np.int64)
    for start in range(0, len(values), 1 << 15):
        part = values[start : start + (1 << 15)]
        places = np.arange(len(part)) + start
        places = np.broadcast_to(places, (SKETCHES, len(part))) if not start else np.concatenate(
            [best, np.broadcast_to(places, (SKETCHES, len(part)))], axis=1)
        best = places
        if places.shape[1] > SAMPLED:
            ranks = values[places] * _FACTORS[:, None]
            best = np.take_along_axis(places, np.argpartition(ranks, SAMPLED, axis=1)[:, :SAMPLED], axis=1)
    chosen = values[np.sort(best, axis=1)]
    keys = np.arange(SKETCHES, dtype=np.uint64)
    for column in chosen.T:
        keys = mixed(keys + column)
    if len(values) in (SAMPLED, SAMPLED + 1):
        shorter = np.zeros(len(values), dtype=np.uint64)
        for column in np.array([np.delete(values, i) for i in range(len(values))]).T:
            shorter = mixed(shorter + column)
        keys = np.concatenate([keys, shorter])
    return keys
