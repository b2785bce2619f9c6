"""Vectorised words, word hashes and shingles of a column of texts.

The functions work on one Arrow batch inside a Spark task.  They read the
UTF-8 bytes of the whole column at once instead of looping over texts, and
cut the work into blocks at word boundaries, so temporary memory stays
bounded however long a single text is.  Every delimiter is an ASCII byte,
which never occurs inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Kind:
    """Which bytes belong to a word, and the value each adds to the word's hash."""

    inside: np.ndarray
    value: np.ndarray


_rng = np.random.default_rng(20260110)
_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_VALUE = _VALUE.copy()
_LOWER_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_code = np.arange(256)
_not_space = ~((_code == 32) | ((_code >= 9) & (_code <= 13)))
_alphanumeric = (((_code >= 48) & (_code <= 57)) | ((_code >= 65) & (_code <= 90))
                 | ((_code >= 97) & (_code <= 122)) | (_code >= 128))
#: Runs of anything but ASCII white space, as written.
SPACED = Kind(_not_space, _VALUE)
#: The same in lower case (A-Z).
SPACED_LOWER = Kind(_not_space, _LOWER_VALUE)
#: Runs of ASCII letters, digits and non-ASCII characters, in lower case (A-Z).
ALPHANUMERIC = Kind(_alphanumeric, _LOWER_VALUE)
#: Lines that are not empty.
LINES = Kind(_code != 10, _VALUE)

_BASE = 0x9E3779B97F4A7C15
_STEP = _rng.integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)
_powers: list[tuple[np.ndarray, np.ndarray]] = []


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse."""
    if size <= BLOCK_BYTES and _powers:
        return _powers[0]
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(max(size, BLOCK_BYTES) + 1, base, np.uint64)
        factors[0] = 1
        tables.append(np.cumprod(factors, dtype=np.uint64))
    if size <= BLOCK_BYTES:
        _powers.append(tuple(tables))
    return tuple(tables)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a batch: hash, byte positions, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def _blocks(data: np.ndarray, is_delimiter: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``BLOCK_BYTES`` that end behind a delimiter or at the end."""
    at = 0
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data):
            found = np.flatnonzero(is_delimiter[data[end - 4096:end]])
            if len(found):
                end += int(found[-1]) + 1 - 4096
                break
            end += 4096
        yield at, min(end, len(data))
        at = end


def find_words(texts: pa.Array, kind: Kind) -> Words:
    """Words of every text, with a 64-bit hash of each word."""
    data, bounds = utf8(texts)
    edge = np.unique(bounds[:-1])
    hashes, starts, ends = [], [], []
    for lo, hi in _blocks(data, ~kind.inside):
        part = data[lo:hi]
        inside = kind.inside[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cut = edge[np.searchsorted(edge, lo):np.searchsorted(edge, hi)] - lo
        first[cut] = inside[cut]
        cut = cut[cut > 0] - 1
        last[cut] = inside[cut]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = power_tables(hi - lo)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(kind.value[part] * power[:hi - lo], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * inverse[s]))
        starts.append(s + lo)
        ends.append(e + lo)
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    starts = np.concatenate(starts)
    return Words(np.concatenate(hashes), starts, np.concatenate(ends),
                 np.searchsorted(starts, bounds))


def runs(hashes: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring words, or of those that start at ``at``."""
    count = max(0, len(hashes) - length + 1) if at is None else len(at)
    total = np.full(count, length, np.uint64)
    for k in range(length):
        total += (hashes[k:k + count] if at is None else hashes[at + k]) * _STEP[k]
    return mix(total)


def by_bytes(texts: pa.Array, limit: int = 2 << 20) -> Iterator[pa.Array]:
    """Slices of a column that hold about ``limit`` bytes of text each, one row at least."""
    _, bounds = utf8(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def joined(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the words in lower case (A-Z) with a space behind each, and where each word begins."""
    size = words.ends - words.starts + 1
    begin = np.cumsum(size) - size
    place = np.repeat(words.starts - begin, size) + np.arange(size.sum())
    text = _LOWER[data[np.minimum(place, len(data) - 1)]]
    text[begin + size - 1] = ord(" ")
    return text, begin
