"""An inverted index that uses block-max WAND to find every entry scoring at least a threshold.

Posting lists are split into blocks aligned on the same entry ranges, and each block stores its
maximum weight (Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011).
A query skips blocks whose upper bound is below the threshold and traverses the rest using WAND
pivots. The threshold is fixed, so the traversal can be vectorized across queries with NumPy.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wardflow.llm.words import expand_ranges, offsets, chunk_ranges_by_size, run_starts

BLOCK_ENTRIES = 8

# Upper bounds and scores are summed in different orders, so a bound may round slightly lower.
_ROUNDING_TOLERANCE = 1e-6
_BOUNDS_PER_CHUNK = 1 << 18
_PRUNED_WEIGHT_FRACTION = 0.45


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and entry, with a range of posting blocks for each term."""

    terms: np.ndarray
    term_blocks: np.ndarray
    block_numbers: np.ndarray
    block_maxima: np.ndarray
    block_postings: np.ndarray
    entries: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray
    ) -> "BlockMaxIndex":
        """Build an index from one or more (term, zero-based entry, positive weight) postings."""
        order = np.lexsort((entries, terms))
        terms = terms[order]
        entries = entries[order]
        weights = weights[order]
        term_starts = run_starts(terms)
        block_starts = np.union1d(term_starts, run_starts(entries // BLOCK_ENTRIES))
        return cls(
            terms=terms[term_starts],
            term_blocks=np.append(
                block_starts.searchsorted(term_starts), len(block_starts)
            ),
            block_numbers=entries[block_starts] // BLOCK_ENTRIES,
            block_maxima=np.maximum.reduceat(weights, block_starts),
            block_postings=np.append(block_starts, len(entries)),
            entries=entries,
            weights=weights,
        )

    def term_numbers(self, words: np.ndarray) -> np.ndarray:
        """Return the term ID of each word, or -1 if the word is not indexed."""
        return _find_sorted_indices(self.terms, words)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (queries, entries, scores) where the shared term weights sum to at least `threshold`.

        The inputs are parallel arrays of query IDs and term IDs. Duplicate pairs count once.
        """
        pairs = np.sort(queries * len(self.terms) + terms)
        queries, terms = np.divmod(pairs[run_starts(pairs)], len(self.terms))
        if not len(queries):
            return
        n_blocks = self.block_numbers.max() + 1
        counts = np.diff(self.term_blocks)[terms]
        query_costs = np.bincount(queries, counts).astype(np.int64) + n_blocks
        for start, end in chunk_ranges_by_size(query_costs, _BOUNDS_PER_CHUNK):
            chunk = slice(*queries.searchsorted([start, end]))
            blocks = expand_ranges(self.term_blocks[terms[chunk]], counts[chunk])
            search_ids = np.repeat((queries[chunk] - start) * n_blocks, counts[chunk])
            search_ids += self.block_numbers[blocks]
            upper_bounds = np.bincount(search_ids, self.block_maxima[blocks])
            candidates = np.flatnonzero(
                (upper_bounds >= threshold - _ROUNDING_TOLERANCE)[search_ids]
            )
            for hit_ids, entries, scores in self._wand(
                search_ids[candidates], blocks[candidates], threshold
            ):
                yield start + hit_ids // n_blocks, entries, scores

    def _wand(
        self, search_ids: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND for each search, a (query, block) pair with one posting cursor per term."""
        cursors = self.block_postings[blocks]
        while len(cursors):
            order = (
                search_ids * BLOCK_ENTRIES + self.entries[cursors] % BLOCK_ENTRIES
            ).argsort()
            search_ids = search_ids[order]
            blocks = blocks[order]
            cursors = cursors[order]
            starts = run_starts(search_ids)
            sizes = np.diff(starts, append=len(search_ids))
            ends = self.block_postings[blocks + 1]

            # The pivot is the first entry where the cumulative block maxima reach the threshold.
            maxima = self.block_maxima[blocks]
            no_pivot = np.iinfo(np.int64).max
            upper_bounds = maxima.cumsum()
            upper_bounds -= np.repeat(upper_bounds[starts] - maxima[starts], sizes)
            pivots = np.where(
                upper_bounds >= threshold - _ROUNDING_TOLERANCE,
                self.entries[cursors],
                no_pivot,
            )
            pivots = np.minimum.reduceat(pivots, starts)
            cursor_pivots = np.repeat(pivots, sizes)

            cursors = np.where(cursor_pivots == no_pivot, ends, cursors)
            while (
                before_pivot := (cursors < ends)
                & (self._entry_at(cursors) < cursor_pivots)
            ).any():
                cursors += before_pivot
            at_pivot = (cursors < ends) & (self._entry_at(cursors) == cursor_pivots)
            scores = np.add.reduceat(
                self.weights.take(cursors, mode="clip") * at_pivot, starts
            )
            is_hit = scores >= threshold
            yield search_ids[starts][is_hit], pivots[is_hit], scores[is_hit]

            cursors += at_pivot
            is_active = cursors < ends
            search_ids = search_ids[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]

    def _entry_at(self, cursors: np.ndarray) -> np.ndarray:
        return self.entries.take(cursors, mode="clip")


class PrunedIndex:
    """An index with the same results as `BlockMaxIndex` that avoids scanning long posting lists.

    Each entry's most frequent (minor) terms, up to a fraction of the threshold, are pruned, as in
    MaxScore (Turtle and Flood, "Query evaluation: strategies and optimizations", 1995). WAND finds
    the entries whose other (major) terms reach the residual threshold. Only those are fully scored.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        threshold: float,
    ) -> None:
        self.terms, term_ids, doc_freqs = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        order = np.lexsort((term_ids, -doc_freqs[term_ids], entries))
        term_ids = term_ids[order]
        entries = entries[order]
        weights = weights[order]
        totals = np.bincount(entries, weights)
        cumulative_weights = weights.cumsum() - (totals.cumsum() - totals)[entries]
        is_minor = cumulative_weights <= _PRUNED_WEIGHT_FRACTION * np.minimum(
            threshold, totals[entries]
        )

        self._threshold = threshold
        self._minor_terms = term_ids[is_minor]
        self._minor_weights = weights[is_minor]
        self._n_minor = np.bincount(entries[is_minor], minlength=len(totals))
        self._first_minor = offsets(self._n_minor)
        self._needed = threshold - np.bincount(entries, weights * is_minor)
        scaled = weights / self._needed[entries]
        self._major = BlockMaxIndex.build(
            term_ids[~is_minor], entries[~is_minor], scaled[~is_minor]
        )
        self._major_numbers = self._major.term_numbers(np.arange(len(self.terms)))

    def term_numbers(self, words: np.ndarray) -> np.ndarray:
        return _find_sorted_indices(self.terms, words)

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Search like `BlockMaxIndex.search`, using the threshold the index was built with."""
        major_ids = self._major_numbers[terms]
        hits = list(
            self._major.search(
                queries[major_ids >= 0],
                major_ids[major_ids >= 0],
                1 - _ROUNDING_TOLERANCE,
            )
        )
        if not hits:
            return
        hit_queries, entries, scaled_scores = map(np.concatenate, zip(*hits))
        postings = expand_ranges(self._first_minor[entries], self._n_minor[entries])
        hit_indices = np.repeat(np.arange(len(hit_queries)), self._n_minor[entries])
        query_keys = np.sort(queries * len(self.terms) + terms)
        minor_keys = (
            hit_queries[hit_indices] * len(self.terms) + self._minor_terms[postings]
        )
        matched_weights = self._minor_weights[postings] * (
            _find_sorted_indices(query_keys, minor_keys) >= 0
        )
        scores = scaled_scores * self._needed[entries] + np.bincount(
            hit_indices, matched_weights, len(hit_queries)
        )
        meets_threshold = scores >= self._threshold
        yield hit_queries[meets_threshold], entries[meets_threshold], scores[
            meets_threshold
        ]


def _find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    indices = sorted_values.searchsorted(values)
    return np.where(sorted_values.take(indices, mode="clip") == values, indices, -1)
