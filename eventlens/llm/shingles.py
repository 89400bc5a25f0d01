"""Hashes of words and word shingles, computed on whole Arrow columns of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 20  # bytes hashed at a time; segments end between words
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
FOLD = np.arange(256, dtype=np.uint64)
FOLD[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (multiply and shift, twice)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


NEAR = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def place_factors(at: np.ndarray) -> np.ndarray:
    """An odd random-looking factor for each byte position within a word."""
    out = NEAR[at & 255]
    far = at > 255
    if far.any():
        out[far] = mix(at[far].astype(np.uint64) + np.uint64(1)) | np.uint64(1)
    return out


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows in them; nulls are empty."""
    column = pa.array(column, pa.large_string()) if not pa.types.is_large_string(column.type) else column
    column = column.fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the offsets of the rows in the words.

    Words are runs without ASCII white space, with A-Z lower-cased.
    """
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = at + SEGMENT
        while end < len(data) and not (gap := SPACE[data[end:end + SEGMENT]]).any():
            end += SEGMENT
        end = min(len(data), end + int(gap.argmax())) if end < len(data) else len(data)
        part = data[at:end]
        solid = ~SPACE[part]
        cut = np.zeros(len(part) + 1, bool)  # rows that begin here end the word before them
        cut[offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end, "right")] - at] = True
        first = solid.copy()
        first[1:] &= ~solid[:-1] | cut[1:-1]
        begin = np.flatnonzero(first)
        if len(begin):
            inside = np.flatnonzero(solid)
            size = np.diff(np.append(np.searchsorted(inside, begin), len(inside)))
            place = np.arange(len(inside)) - np.repeat(np.cumsum(size) - size, size)
            value = (FOLD[part[inside]] + np.uint64(1)) * place_factors(place)
            hashes.append(mix(np.add.reduceat(value, np.cumsum(size) - size) + size.astype(np.uint64)))
            starts.append(begin + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    Texts with fewer words than a shingle have one, their whole word sequence;
    texts without words have none.
    """
    hashes, offsets = word_hashes(*utf8(column))
    n = max(0, len(hashes) - words + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(words):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    joined = mix(joined)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= words:
            own = np.sort(joined[a:b - words + 1])
            fresh = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            out.append(own[fresh])
        elif b > a:
            own = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for h in hashes[a:b]:
                    own = own * np.uint64(0xC2B2AE3D27D4EB4F) + h
            out.append(mix(np.array([own])))
        else:
            out.append(hashes[:0])
    return out
