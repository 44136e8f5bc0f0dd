"""Tokenize Arrow batches of text into words and compute 64-bit hashes of word sequences."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Processing this much text at a time keeps a task's arrays small enough to fit in the CPU cache.
SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64

# Constants from the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class Words:
    """The flattened words of several texts. Text `i` is `flat[bounds[i]:bounds[i + 1]]`."""

    flat: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. Null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        flat = tokens.flatten()
        is_word = pc.binary_length(flat).to_numpy() > 0
        return cls(flat.filter(is_word), offsets(is_word)[tokens.offsets.to_numpy()])

    def names(self) -> np.ndarray:
        """Return the hash of each word. Hashes are deterministic across tasks."""
        encoded = self.flat.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]

    def names_by_text(self) -> list[np.ndarray]:
        word_hashes = self.names()
        return [word_hashes[start:end] for start, end in pairwise(self.bounds.tolist())]

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the raw bytes of each word range, with the words joined by single spaces."""
        all_words = pa.ListArray.from_arrays([0, len(self.flat)], self.flat)
        joined = memoryview(
            pc.binary_join(all_words, pa.scalar(" ", self.flat.type))[0].as_buffer()
        )
        byte_offsets = offsets(pc.binary_length(self.flat).to_numpy() + 1)
        ranges = map(
            slice,
            byte_offsets[starts].tolist(),
            np.maximum(byte_offsets[ends] - 1, 0).tolist(),
        )
        hashes = map(xxhash.xxh3_64_intdigest, map(joined.__getitem__, ranges))
        return np.fromiter(hashes, np.uint64, len(starts))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices bounded by the byte size of `columns` (`text` by default)."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[name]).fill_null(0) for name in columns or ["text"]
        )
        sizes = sum(length.to_numpy() for length in lengths) + _ROW_OVERHEAD_BYTES
        for start, end in chunk_ranges_by_size(sizes, SLICE_BYTES):
            yield batch[start:end]


def release_unused_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose size, excluding their last item, is below `limit`."""
    starts = run_starts(offsets(sizes)[:-1] // limit)
    return pairwise([*starts.tolist(), len(sizes)])


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    output_offsets = offsets(counts)
    return np.arange(output_offsets[-1]) + np.repeat(
        starts - output_offsets[:-1], counts
    )


def combine_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    mixed = first * _GOLDEN + second
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _FIRST
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _SECOND
    return mixed ^ (mixed >> np.uint64(31))


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of `width` consecutive words."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        hashes = hashes * _GOLDEN + word_hashes[offset : offset + n_shingles]
    return hashes
