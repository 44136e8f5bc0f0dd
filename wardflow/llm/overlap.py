"""Overlap between test items and documents, and the criteria for flagging it as contamination.

Texts are represented as arrays of word hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wardflow.llm.words import hash_shingles


class IndexedDocument:
    """A document whose sorted n-gram hashes are cached for reuse across the items it retrieves."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self._runs: dict[int, np.ndarray] = {}

    def has_runs(self, words: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a boolean mask of the n-grams of `words` that also occur in the document."""
        if ngram_size not in self._runs:
            self._runs[ngram_size] = np.sort(hash_shingles(self.words, ngram_size))
        doc_ngrams = self._runs[ngram_size]
        query_ngrams = hash_shingles(words, ngram_size)
        return doc_ngrams.searchsorted(
            query_ngrams, side="right"
        ) > doc_ngrams.searchsorted(query_ngrams)

    def around(self, starts: Sequence[int], before: int, after: int) -> list[int]:
        """Return the words in the windows around `starts`, in order and with overlaps merged."""
        words, prev_end = [], 0
        for start in sorted(starts):
            words += self.words[max(start - before, prev_end) : start + after].tolist()
            prev_end = start + after
        return words


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds that decide whether a document is contaminated with a test item.

    A passage of `passage_words` words retrieves an item if it reaches `min_score` of the BM25
    weight of the item's question or answer, or of one chunk of a long question or answer.

    Words of a question or answer are then matched in either of two ways. By n-gram: the word is in
    an n-gram of `run_words` words that occurs anywhere in the document. By alignment: at least
    `min_aligned` of that part aligns with text near such a passage, and each edit costs one word.

    The item has leaked if the document matches `min_overlap` of all its words, or
    `min_part_overlap` of its question or answer with at least `telling_words` words matched. An
    item shorter than one n-gram is too common to count, unless it makes up `min_overlap` of the
    document.
    """

    min_score: float = 0.4
    passage_words: int = 128
    run_words: int = 5
    min_aligned: float = 0.6
    min_overlap: float = 0.5
    min_part_overlap: float = 0.7
    telling_words: int = 13

    def __post_init__(self) -> None:
        if min(self.min_score, self.run_words, self.min_aligned, self.min_overlap) <= 0:
            raise ValueError(
                "The score, the length of runs and the overlaps must be positive."
            )
        if self.passage_words < 8:
            raise ValueError("A passage needs at least 8 words.")

    def index_entries(
        self, question: np.ndarray, answer: np.ndarray
    ) -> list[np.ndarray]:
        """Split an item into chunks for indexing, each short enough to fit well within a passage."""
        parts = [question, answer]
        if min(map(len, parts)) < self.telling_words:
            parts = [np.concatenate(parts)]
        max_chunk_words = 3 * self.passage_words // 8
        return [
            chunk
            for part in parts
            for chunk in np.array_split(part, len(part) // max_chunk_words + 1)
        ]

    def overlaps(
        self,
        question: np.ndarray,
        answer: np.ndarray,
        document: IndexedDocument,
        starts: Sequence[int],
    ) -> tuple[float | None, ...] | None:
        """Return the matched fractions of the question and answer, or None if there is no leak.

        `starts` are the offsets of the passages that retrieved the item. An empty part gives None.
        """
        parts = (question, answer)
        item = np.concatenate([question, answer])
        sizes = [*map(len, parts)]
        ngram_size = min(self.run_words, len(item))
        if ngram_size < self.run_words and len(item) < self.min_overlap * len(
            document.words
        ):
            return None

        counts = self._covered(sizes, document.has_runs(item, ngram_size))
        context_words = document.around(
            starts, len(item), len(item) + self.passage_words
        )
        for i, part in enumerate(parts):
            if counts[i] < len(part) and len(part) >= self.run_words:
                n_aligned = len(part) - substring_edit_distance(
                    part.tolist(), context_words
                )
                if n_aligned >= max(self.min_aligned * len(part), self.run_words):
                    counts[i] = max(counts[i], n_aligned)
        # A part shorter than one n-gram must match exactly, and is too common to count on its own.
        for i, part in enumerate(parts if any(counts) else ()):
            if (
                0 < len(part) < self.run_words
                and document.has_runs(part, len(part)).all()
            ):
                counts[i] = len(part)
        if not self._is_leak(sizes, counts):
            return None
        return tuple(
            count / size if size else None for count, size in zip(counts, sizes)
        )

    def are_telling(
        self, n_question: int, n_answer: int, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return a mask of an item's distinctive n-grams, given their frequencies across all items.

        N-grams shared with other items are excluded, most frequent first, as long as the excluded
        n-grams together do not amount to a leak.
        """
        sizes = n_question, n_answer
        for cutoff in np.unique(frequencies[frequencies > 1]):
            covered = zip(sizes, self._covered(sizes, frequencies >= cutoff))
            counts = [
                size if size < self.run_words else count for size, count in covered
            ]
            if not self._is_leak(sizes, counts):
                return frequencies < cutoff
        return np.ones(len(frequencies), bool)

    def _covered(self, sizes: Sequence[int], ngram_mask: np.ndarray) -> list[int]:
        """Count the question and answer words covered by the n-grams selected in `ngram_mask`."""
        covered = np.convolve(
            ngram_mask, np.ones(sum(sizes) - len(ngram_mask) + 1, int)
        )
        return [int(np.count_nonzero(part)) for part in np.split(covered, sizes[:1])]

    def _is_leak(self, sizes: Sequence[int], counts: Sequence[int]) -> bool:
        thresholds = (
            max(self.telling_words, self.min_part_overlap * size) for size in sizes
        )
        is_part_leaked = any(
            count >= threshold for count, threshold in zip(counts, thresholds)
        )
        return is_part_leaked or sum(counts) >= self.min_overlap * sum(sizes)


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    Each column of the dynamic programming matrix is encoded as two bit vectors (Myers, "A fast
    bit-vector algorithm for approximate string matching based on dynamic programming", 1999).
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for word in text:
        matches = word_masks.get(word, 0)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | (full_mask ^ (diag_zero | vert_pos))
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero
    return min_distance
