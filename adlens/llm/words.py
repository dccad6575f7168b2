"""Words of whole texts as numpy arrays of 64-bit hashes.

A word is a maximal run of bytes other than space and 0x09-0x0D.  Hashes are computed over the UTF-8
bytes of an Arrow column without creating Python strings, so a block of documents costs a few vector
operations.  Hashes of different words collide with probability near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_IS_SPACE] = 0
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least `count` of them."""
    held = _powers.get(int(base))
    if held is None or len(held) < count:
        held = np.full(1 << max(16, int(count).bit_length()), base, np.uint64)
        held[0] = 1
        _powers[int(base)] = held = np.cumprod(held)
    return held


@dataclass
class Words:
    """Words of a column of texts: one hash per word, and where each text's words begin."""

    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # first byte of each text, and the end
    starts: np.ndarray  # first byte of each word
    hashes: np.ndarray
    bounds: np.ndarray  # text i has words bounds[i] to bounds[i + 1]

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def place(self) -> np.ndarray:
        """Position of each word within its text."""
        return np.arange(len(self.hashes)) - np.repeat(self.bounds[:-1], self.counts)

    def windows(self, length: int, base: int = 0xC2B2AE3D27D4EB4F) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the `length` words from each word on, and whether so many are left in its text."""
        n = len(self.hashes)
        fits = self.place + length <= np.repeat(self.counts, self.counts)
        if n < length:
            return np.zeros(n, np.uint64), np.zeros(n, bool)
        up, down = powers(np.uint64(base), n + 1), powers(np.uint64(pow(base, -1, 1 << 64)), n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * up[:n], out=sums[1:])
        hashes = np.zeros(n, np.uint64)
        hashes[: n - length + 1] = (sums[length:] - sums[: n - length + 1]) * down[: n - length + 1]
        return mix(hashes), fits


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Runs of rows with about SLICE_BYTES of text; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
        yield batch.slice(low, high - low)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; NULL counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.large_string())
    offsets = np.zeros(1, np.int64) if len(array) == 0 else np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    held = array.buffers()[2] if len(array) else None
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def read_words(column: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> Words:
    """Split and hash every text; `fold_case` treats A-Z as a-z."""
    return split_words(*text_bytes(column), fold_case)


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Split and hash texts given as bytes."""
    space = _IS_SPACE[data]
    begins = np.empty(len(data), bool)
    begins[:1] = True
    begins[1:] = space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & ~space)
    hashes = np.zeros(len(starts), np.uint64)
    values = _VALUES[fold_case]
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES)))
        low, high = starts[first], starts[last] if last < len(starts) else len(data)
        terms = values[data[low:high]] * powers(_BASE, high - low)[: high - low]
        within = starts[first:last] - low
        hashes[first:last] = np.add.reduceat(terms, within) * powers(_BASE_INVERSE, high - low)[within]
        first = last
    return Words(data, offsets, starts, mix(hashes), np.searchsorted(starts, offsets))
