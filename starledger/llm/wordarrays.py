"""Words and hashes of many texts at once, as NumPy arrays.

Texts are joined by newlines into one array of UTF-8 bytes, so that finding words, hashing
them and hashing windows of them are a few vector operations instead of a loop over words.
A newline must not be a word byte; words then never run from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about this many bytes; a longer text makes a run of its own.
RUN_BYTES = 2 << 20

#: Bytes of words that end at ASCII white space only (space, tab, line feed, vertical tab, form feed, return).
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words of ASCII digits, ASCII lower-case letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

#: Maps A-Z to a-z and leaves every other byte.
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def texts_in_runs(column: pa.Array) -> Iterator[list[bytes]]:
    """The UTF-8 bytes of a string column, in runs of about ``RUN_BYTES``; null is an empty text."""
    run, size = [], 0
    for text in column.cast(pa.binary()).to_pylist():
        run.append(text or b"")
        size += len(run[-1])
        if size >= RUN_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One byte array of all texts, each followed by a newline, and where each text starts (and the end)."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8), starts


def runs_of(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and (exclusive) ends of the runs of True."""
    edges = np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: A random-looking 64-bit value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span, from one rolling sum over all values.

    ``values`` are themselves hashes: ``BYTE_VALUES`` of bytes, or the hashes of words for
    windows of words. Equal spans have equal hashes wherever they stand.
    """
    if len(_powers[0]) <= len(values):
        size = 2 * len(values) + 1
        for i, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[0][: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def covered(starts: np.ndarray, length: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window that begins at one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + length, 1)
    return np.cumsum(change[:-1]) > 0
