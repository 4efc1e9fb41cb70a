"""Hashes of the words and shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
# Bytes that are hashed at once; bounds a task's memory, which is about fifty
# times as much.
_BLOCK_BYTES = 1 << 19

_random = np.random.default_rng(20_240_607)
_BYTE = _random.integers(0, 2**64, 256, np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit hash over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(0, n - 1), _BASE)]), dtype=np.uint64)[:n]


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``_BLOCK_BYTES`` that cut no word."""
    start = 0
    while start < len(data):
        end = min(len(data), start + _BLOCK_BYTES)
        while end < len(data):
            white = np.flatnonzero(WHITE[data[end:end + _BLOCK_BYTES]])
            if len(white):
                end += int(white[0])
                break
            end = min(len(data), end + _BLOCK_BYTES)
        yield start, end
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (bytes without white space, A-Z as a-z) and the
    number of words of each text; arguments as from ``columns.utf8``."""
    hashes, texts = [], []
    for start, end in _blocks(data):
        block = data[start:end]
        inside = ~WHITE[block]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[(offsets > start) & (offsets < end)] - start
        first[begins] |= inside[begins]
        letters, at = block[inside], np.flatnonzero(first)
        if not len(at):
            continue
        # Position of each word among the bytes that are left.
        starts = np.cumsum(inside)[at] - 1
        lengths = np.diff(np.append(starts, len(letters)))
        place = np.arange(len(letters)) - np.repeat(starts, lengths)
        hashes.append(mix(np.add.reduceat(_BYTE[letters] * powers(int(lengths.max()))[place], starts)))
        texts.append(np.searchsorted(offsets, at + start, "right") - 1)
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    return np.concatenate(hashes), np.bincount(np.concatenate(texts), minlength=len(offsets) - 1)


def _together(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, last + 1) of neighbouring whole texts of ``_BLOCK_BYTES`` at
    most; a longer text is alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK_BYTES, "right")) - 1)
        yield first, last
        first = last


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The distinct hashes of each text's runs of ``size`` words, sorted.  A
    text with fewer words has one run; without words, none."""
    weight = powers(size + 1)[1:]
    for first, last in _together(offsets):
        start = offsets[first]
        hashes, counts = word_hashes(data[start:offsets[last]], offsets[first:last + 1] - start)
        end = 0
        for count in counts.tolist():
            words, end = hashes[end:end + count], end + count
            length = min(size, count)
            runs = np.full(max(0, count - length + 1) if count else 0, length, np.uint64)
            for i in range(length):
                runs += words[i:i + len(runs)] * weight[i]
            yield np.unique(mix(runs))
