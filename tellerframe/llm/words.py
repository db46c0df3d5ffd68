"""Vectorised 64-bit hashes of the words in an Arrow string column."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 18  # bytes hashed at a time, so that memory does not follow the length of a text
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII but letters and digits; bytes of longer characters belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(size, BASE), np.full(size, INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _letters() -> np.ndarray:
    """A random value per byte; A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


LETTERS = _letters()


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each row starts (one more entry: the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray,
                stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hash every word of the rows; ASCII case is ignored.

    Returns the words' hashes in text order, the row of each, and for each
    length in ``stems`` the hashes of the words cut to that many bytes.
    """
    hashes, rows, cut = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [[np.zeros(0, np.uint64)] for _ in stems]
    at, total = 0, len(data)
    while at < total:
        end = min(total, at + SEGMENT)
        while end < total and not separator[data[end - 1]]:  # never cut a word
            more = np.flatnonzero(separator[data[end:end + SEGMENT]])
            end = end + int(more[0]) + 1 if len(more) else min(total, end + SEGMENT)
        piece = data[at:end]
        gap = np.ones(len(piece) + 2, bool)
        gap[1:-1] = separator[piece]
        fresh = np.zeros(len(piece) + 1, bool)
        fresh[bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end, "right")] - at] = True
        first = np.flatnonzero(~gap[1:] & (gap[:-1] | fresh))
        last = np.flatnonzero(~gap[:-1] & (gap[1:] | fresh))
        if len(first):
            up, down = powers(1 << max(19, int(len(piece)).bit_length()))
            summed = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(LETTERS[piece] * up[:len(piece)], out=summed[1:])
            hashes.append(mix((summed[last] - summed[first]) * down[first]))
            rows.append(np.searchsorted(bounds, first + at, "right") - 1)
            for k, length in enumerate(stems):
                cut[k].append(mix((summed[np.minimum(last, first + length)] - summed[first]) * down[first]))
        at = end
    return np.concatenate(hashes), np.concatenate(rows), [np.concatenate(x) for x in cut]


def release_memory() -> None:
    """Give memory that a task has freed back to the system.

    Python workers outlive their tasks, and the allocators of Arrow and of the C library keep
    what was freed; across the stages of a job that adds up. Where the C library can't do it, nothing happens.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], text: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, one row at least; release memory after the last."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = string_buffers(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    release_memory()


def shingles(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``width`` words in a row, and their rows.

    A row with fewer words gives its whole sequence as one run.
    """
    if not len(hashes):
        return hashes, rows
    starts = np.flatnonzero(np.diff(rows, prepend=rows[0] - 1))
    length = np.diff(starts, append=len(rows))
    left = np.repeat(starts + length, length) - np.arange(len(rows))  # words from here to the end of the row
    taken = np.minimum(left, width)
    out = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        ahead = np.concatenate([hashes[k:], np.zeros(min(k, len(hashes)), np.uint64)])[:len(hashes)]
        out = np.where(taken > k, mix(out * BASE + ahead + np.uint64(k + 1)), out)
    whole = (left >= width) | (np.repeat(length, length) == left)
    return out[whole], rows[whole]
