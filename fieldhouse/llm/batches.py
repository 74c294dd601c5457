"""Arrow batches of texts as flat NumPy arrays, shared by the text operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text bytes handled at once; temporary arrays take some 30 times as much.
SLICE_BYTES = 4 << 20


def map_slices(docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType,
               text: str = "text") -> DataFrame:
    """Apply a function to record batches cut to about SLICE_BYTES of text (a
    longer text comes alone), so that memory does not follow the batch size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield function(part)

    return docs.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    sizes = batch.column(text).cast(pa.large_binary())
    lengths = np.array([0 if x is None else x for x in pa.compute.binary_length(sizes).to_pylist()], np.int64)
    ends = np.cumsum(lengths)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """UTF-8 bytes of each text; a null counts as an empty text."""
    return [x or b"" for x in batch.column(name).cast(pa.large_binary()).to_pylist()]


class Words(NamedTuple):
    """Words of a batch: distinct words, the code of each word in reading
    order, and where each text's words start (one more entry than texts)."""

    distinct: list[bytes]
    codes: np.ndarray
    starts: np.ndarray


def index_parts(parts: list[list[bytes]]) -> Words:
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)), out=starts[1:])
    ids: dict[bytes, int] = defaultdict()
    ids.default_factory = ids.__len__
    codes = np.fromiter(map(ids.__getitem__, chain.from_iterable(parts)), np.int64, int(starts[-1]))
    return Words(list(ids), codes, starts)


def split_words(texts: list[bytes], lower: bool = False) -> Words:
    """Runs of anything but space, tab, line feed, vertical tab, form feed and
    carriage return; lower folds A to Z alone."""
    return index_parts([(t.lower() if lower else t).split() for t in texts])


#: Bytes hashed at once; cut at a blank, so that a longer word comes whole.
BLOCK_BYTES = 1 << 20
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15 - 2  # 3 modulo 8: its powers repeat late
_POWERS: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of _BASE and of its inverse modulo 2 ** 64."""
    if not _POWERS or len(_POWERS[0]) < size:
        both = [np.full(max(size, BLOCK_BYTES + 4096), b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
        for powers in both:
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
        _POWERS[:] = both
    return _POWERS[0], _POWERS[1]


def word_hashes(texts: list[bytes], marks: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of lower-cased texts (A to Z alone), and where each
    text's words start. Words are as in split_words. `marks` do not count at either
    end of a word; a word of marks alone has the hash 0.

    A hash is a sum of byte values times powers, taken from running sums.
    """
    joined = b" ".join(texts).lower() + b" "
    hashes, counts, ends = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], np.cumsum([len(t) + 1 for t in texts])
    is_mark = np.isin(np.arange(256), list(marks))
    at = 0
    while at < len(joined):
        stop = at + BLOCK_BYTES
        while stop < len(joined) and not _BLANK[joined[stop - 1]]:
            stop += 1
        data = np.frombuffer(joined, np.uint8, min(stop, len(joined)) - at, at)
        edges = np.flatnonzero(np.diff(_BLANK[data], prepend=True, append=True))
        start, end = edges[::2], edges[1::2]
        counts.append(start + at)
        if marks:
            place, marked = np.arange(len(data)), is_mark[data]
            after = np.minimum.accumulate(np.where(marked, len(data), place)[::-1])[::-1]
            before = np.maximum.accumulate(np.where(marked, -1, place))
            start, end = np.minimum(after[start], end), before[end - 1] + 1
            end = np.maximum(start, end)
        powers, inverse = _powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[start]) * inverse[start]))
        at += len(data)
    places = np.concatenate(counts[1:] or [np.zeros(0, np.int64)])
    return np.concatenate(hashes), np.append(0, np.searchsorted(places, ends)).astype(np.int64)


def text_of_word(words: Words) -> np.ndarray:
    return owners(words.starts)


def owners(starts: np.ndarray) -> np.ndarray:
    """For each item, which of the segments that begin at starts it is in."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate flat[start:start + length] over all segments."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


def offsets(lengths: np.ndarray) -> np.ndarray:
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
