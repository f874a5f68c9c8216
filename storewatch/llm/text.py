"""Words and shingles of Arrow text columns, found with numpy inside a task.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Null texts count as empty. Columns are worked on in
slices of a few megabytes, so memory does not grow with the batch; a text is
never divided, whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 4 << 20

#: Bytes that part words: white space, or all of ASCII but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text starts (one more entry ends the last)."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of `column` of about `limit` bytes, each with one text at least."""
    starts = utf8(column)[1]
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + limit, side="right")) - 1)
        yield column.slice(at, end - at)
        at = end


class Words:
    """The words of some texts, joined by single spaces, by default with A-Z in lower case."""

    def __init__(self, column: pa.Array, parting: np.ndarray = SPACE, lower: bool = True):
        data, starts = utf8(column)
        inside = ~parting[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        filled = starts[1:] > starts[:-1]
        before[starts[:-1][filled]] = False
        after[starts[1:][filled] - 1] = False
        kept = inside | before  # one space after a word, which a text's last word may lack
        place = np.cumsum(kept) - 1
        first, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
        joined = _LOWER[data] if lower else data.copy()
        joined[~inside] = 0x20
        self.bytes = joined[kept].tobytes()
        self.start, self.end = place[first], place[last] + 1
        #: Text i has the words bounds[i] to bounds[i + 1].
        self.bounds = np.searchsorted(first, starts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each run of `size` words, and bounds as for words.

        A text of fewer words, but at least one, has its whole sequence as its only shingle.
        """
        counts = np.diff(self.bounds)
        runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(runs)])
        first = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], runs)
        last = first + np.repeat(np.minimum(counts, size) - 1, runs)
        return self.start[first], self.end[last], bounds


def shingle_hashes(words: Words, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle, repeats included, and the bounds of each text's hashes."""
    start, end, bounds = words.shingles(size)
    return xxh64(words.bytes, start, end, seed), bounds


# The five primes of XXH64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
    0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: bytes, start: np.ndarray, end: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of data[start:end] for many ranges at once.

    Ranges under 32 bytes, nearly all shingles, go through numpy together; the
    xxhash library takes the longer ones.
    """
    length = end - start
    padded = np.frombuffer(data + bytes(8), np.uint8)
    word8 = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    word4 = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    out = length.astype(np.uint64) + np.uint64((seed + int(_P5)) % 2**64)
    at, left = start.copy(), np.where(length < 32, length, 0)
    for _ in range(3):
        i = np.flatnonzero(left >= 8)
        mixed = _rotate(word8[at[i]] * _P2, 31) * _P1
        out[i] = _rotate(out[i] ^ mixed, 27) * _P1 + _P4
        at[i] += 8
        left[i] -= 8
    i = np.flatnonzero(left >= 4)
    out[i] = _rotate(out[i] ^ (word4[at[i]].astype(np.uint64) * _P1), 23) * _P2 + _P3
    at[i] += 4
    left[i] -= 4
    for _ in range(3):
        i = np.flatnonzero(left > 0)
        out[i] = _rotate(out[i] ^ (padded[at[i]].astype(np.uint64) * _P5), 11) * _P1
        at[i] += 1
        left[i] -= 1
    out ^= out >> np.uint64(33)
    out *= _P2
    out ^= out >> np.uint64(29)
    out *= _P3
    out ^= out >> np.uint64(32)
    for i in np.flatnonzero(length >= 32).tolist():
        out[i] = xxhash.xxh64_intdigest(data[start[i]:end[i]], seed)
    return out


def by_slice(column: pa.Array, work: Callable[[pa.Array], pa.Array], kind: pa.DataType,
             limit: int = SLICE_BYTES) -> pa.Array:
    """`work` applied to each slice of `column`, put together again."""
    parts = [work(part) for part in slices(column, limit)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)
