"""Order MinHash sketches and exact edit distances for texts represented as word hash arrays."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wardflow.llm.words import expand_ranges, combine_hashes, run_starts, hash_shingles

# Prevents rounding error from rejecting a similarity that is exactly at the threshold.
TOLERANCE = 1e-9
_CELLS_PER_CHUNK = 1 << 18
_INITIAL_BAND_WIDTH = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Two texts are near duplicates if and only if their edit similarity reaches `min_alignment`.
    Edit similarity is one minus the word-level edit distance divided by the longer text's length.

    Each of the `n_hashes` hash functions gives one signature: the `n_samples` occurrence-labelled
    `k`-mers with the lowest hashes, in text order (Marçais, DeBlasio, Pandey and Kingsford,
    "Locality-sensitive hashing for the edit distance", 2019). A signature is kept only if its
    samples span at least `min_span` of the text, so texts that share only a shorter passage do not
    become candidates, no matter how common that passage is.

    With the defaults, the false negative rate for a long copy with 10% of its words randomly
    changed is about 1 in 150. It rises to 1 in 13 at 15%, and to 1 in 3 at 20%. Increasing
    `n_hashes` lowers these rates.
    """

    k: int = 5
    min_alignment: float = 0.8
    n_samples: int = 2
    n_hashes: int = 128
    min_span: float = 0.5

    def __post_init__(self) -> None:
        if min(self.k, self.n_samples - 1, self.n_hashes) < 1:
            raise ValueError(
                "A sketch needs words, hashes, and two samples to keep in order."
            )
        if not (0 < self.min_alignment <= 1 and 0 <= self.min_span < 1):
            raise ValueError("The alignment and the span must be shares of a text.")

    def sketch(self, words: np.ndarray) -> np.ndarray:
        """Return the distinct signature hashes of a text."""
        kmers = labelled_kmers(words, self.k)
        ranks = (kmers >> np.uint64(32)).astype(np.uint32)
        chunk_size = _CELLS_PER_CHUNK // len(kmers) + 1
        samples = [
            _bottom_k_indices(
                self._multipliers[start : start + chunk_size, None] * ranks,
                self.n_samples,
            )
            for start in range(0, self.n_hashes, chunk_size)
        ]
        positions = np.sort(np.concatenate(samples, axis=1), axis=0)
        meets_min_span = positions[-1] - positions[0] + self.k >= self.min_span * len(
            words
        )
        signatures, *remaining_samples = kmers[positions[:, meets_min_span]]
        for sample in remaining_samples:
            signatures = combine_hashes(signatures, sample)
        return np.unique(signatures)

    def aligned(self, left: np.ndarray, right: np.ndarray) -> bool:
        max_edits = int(
            (1 - self.min_alignment + TOLERANCE) * max(len(left), len(right))
        )
        band_width = min(_INITIAL_BAND_WIDTH, max_edits)
        while (
            distance := banded_edit_distance(left, right, band_width)
        ) is None and band_width < max_edits:
            band_width = min(8 * band_width, max_edits)
        return distance is not None

    def fewest_shared(self, n_words, width: int):
        """Return a lower bound on the `width`-word shingles a text shares with any near duplicate.

        Each edit affects at most `width` shingles (Ukkonen, "Approximate string-matching with
        q-grams and maximal matches", 1992). The text length `n_words` may be a scalar, an array or
        a column.
        """
        return n_words * (1 - width * (1 - self.min_alignment + TOLERANCE)) - (
            width - 1
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            combine_hashes(
                np.arange(self.n_hashes, dtype=np.uint64), np.uint64(1)
            ).astype(np.uint32)
            | 1
        )


def labelled_kmers(words: np.ndarray, k: int) -> np.ndarray:
    """Hash each k-mer with its occurrence index. A text shorter than `k` words is a single k-mer."""
    kmer_hashes = hash_shingles(words, min(k, len(words)))
    order = kmer_hashes.argsort(kind="stable")
    starts = run_starts(kmer_hashes[order])
    occurrence = np.zeros(len(kmer_hashes), np.uint64)
    if len(starts) < len(kmer_hashes):
        occurrence[order] = expand_ranges(
            np.zeros_like(starts), np.diff(starts, append=len(kmer_hashes))
        )
    return combine_hashes(kmer_hashes, occurrence)


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `max_edits`.

    Only the diagonals reachable within `max_edits` are computed, as a single bit vector (Hyyrö,
    "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003).
    """
    rows, columns = sorted((left, right), key=len, reverse=True)
    distance = len(rows) - len(columns)
    if distance > max_edits:
        return None
    n_upper_diags = (max_edits - distance) // 2
    width = distance + 2 * n_upper_diags + 1
    band_mask = (1 << width) - 1
    target_bit = 1 << (n_upper_diags + distance)
    vert_neg = (1 << n_upper_diags) - 1
    vert_pos = band_mask ^ vert_neg
    for match_mask in _band_match_masks(rows, columns, n_upper_diags, width):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & target_bit:
            distance += 1
            if distance > max_edits:
                return None
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        diag_shifted = diag_zero >> 1
        vert_pos = (diag_zero & vert_pos) | (band_mask ^ (diag_shifted | horiz_pos))
        vert_neg = diag_shifted & horiz_pos
    return distance


def _band_match_masks(
    rows: np.ndarray, columns: np.ndarray, n_upper_diags: int, width: int
) -> Iterator[int]:
    """For each column, yield a bitmask of the rows in the band that match its word."""
    padded = np.concatenate(
        [np.zeros(n_upper_diags, rows.dtype), rows, np.zeros(width, rows.dtype)]
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)[: len(columns)]
    chunk_size = _CELLS_PER_CHUNK // width + 1
    n_bytes = -(-width // 8)
    for start in range(0, len(columns), chunk_size):
        is_match = (
            windows[start : start + chunk_size]
            == columns[start : start + chunk_size, None]
        )
        packed = np.packbits(is_match, axis=1, bitorder="little").tobytes()
        for offset in range(0, len(packed), n_bytes):
            yield int.from_bytes(packed[offset : offset + n_bytes], "little")


def _bottom_k_indices(ranks: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` smallest values in each row. Modifies `ranks` in place."""
    indices = []
    for _ in range(count):
        indices.append(ranks.argmin(axis=1))
        ranks[np.arange(len(ranks)), indices[-1]] = np.iinfo(ranks.dtype).max
    return np.array(indices)
