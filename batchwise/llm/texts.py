"""Helpers shared by the text operators: bounded Arrow blocks and words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: UTF-8 bytes of text that a task handles at once; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of at most ``limit`` bytes of text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


class Words(NamedTuple):
    """Words of a block: ``types[codes[i]]`` is word i, of row ``rows[i]``."""

    codes: np.ndarray
    types: pa.Array
    rows: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """The runs of characters other than space and U+0009 to U+000D; none for null."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = pc.list_flatten(parts).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    rows = pc.list_parent_indices(parts).to_numpy(zero_copy_only=False)
    empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if empty >= 0:
        real = codes != empty
        codes, rows = codes[real], rows[real]
    return Words(codes, coded.dictionary, rows)


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the runs ``starts[i] .. starts[i] + lengths[i] - 1``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (the SplitMix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def hash_strings(values: pa.Array) -> np.ndarray:
    """64-bit hashes of strings, the same in every process and for every block."""
    from pandas.util import hash_array

    return hash_array(np.array(values.to_pylist(), object), categorize=False) if len(values) else np.zeros(0, np.uint64)


class RunCache:
    """Token-id runs of words, for tokenizers that treat words independently.

    ``encode`` maps a list of words to their ids as little-endian 32-bit bytes.
    Runs are kept for later blocks; at ``limit`` words the memory starts anew,
    which costs time but changes no result.
    """

    def __init__(self, encode, limit: int = 600_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def runs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words`` in order, and how many each word has."""
        if len(self.known) > self.limit:
            self.known = {}
        found = list(map(self.known.get, words))
        missing = [w for w, run in zip(words, found, strict=True) if run is None]
        if missing:
            self.known.update(zip(missing, self.encode(missing), strict=True))
            found = list(map(self.known.get, words))
        return np.frombuffer(b"".join(found), "<i4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
