"""Recompression: level-by-level compression of symbol runs and pairs (Jeż, 2016).

At the lowest level, each word is a symbol. Each subsequent level replaces every run of identical
symbols with a new symbol, then partitions the symbols into left and right sets and merges every
adjacent left-right pair. A symbol's ID (`name`) is a hash of its parts, and its side is one bit of
a hash of that ID. All tasks therefore assign the same IDs without a shared dictionary, and two
copies of a passage are parsed identically except near their boundaries.

Each symbol also records its context: the range of words it depends on. The same words always
produce the same symbol, so identical word windows share all symbols whose context fits inside
them, and any deterministic choice among those symbols gives both windows the same anchor.

Consecutive windows with the same anchor form a stretch. A stretch stores its top-level symbols, so
any task can compute its next level without reading the text.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from wardflow.llm.words import expand_ranges, combine_hashes, offsets, run_starts

# A symbol of this many words rarely repeats by chance, so a longer one is no better as an anchor.
DISTINCTIVE_WORDS = 6
_MIN_WORDS = 3

# Sentinel anchor for windows with no symbol of at least `_MIN_WORDS` words (e.g. one repeated word).
NO_SYMBOL = np.iinfo(np.uint64).max

# Anchor bit layout, high to low: words short of `DISTINCTIVE_WORDS`, context length, symbol ID.
_NAME_BITS, _CONTEXT_BITS = 53, 8


class Symbols(NamedTuple):
    """One level's symbols, each with an ID (`name`), word count (`size`) and context [low, high)."""

    name: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_words(cls, word_ids: np.ndarray) -> "Symbols":
        """Build the lowest level, with a sentinel at each end to mark boundary-dependent symbols."""
        positions = np.arange(-1, len(word_ids) + 1, dtype=np.int32)
        return cls(
            np.pad(word_ids, 1), np.ones_like(positions), positions, positions + 1
        )

    def with_runs_named(self) -> "Symbols":
        starts = run_starts(self.name)
        run_lengths = np.diff(starts, append=len(self.name))
        ids = self.name[starts]
        runs = np.flatnonzero(run_lengths > 1)
        ids[runs] = combine_hashes(ids[runs], run_lengths[runs].astype(np.uint64))
        # The context includes both neighbors because they determine where the run starts and ends.
        low, high = self._context(starts - 1, starts + run_lengths)
        return Symbols(ids, self.size[starts] * run_lengths, low, high)

    def with_pairs_named(self, level: int) -> "Symbols":
        is_left = combine_hashes(self.name, np.uint64(level)).view(np.int64) < 0
        is_pair_start = is_left & np.append(~is_left[1:], False)
        starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
        ids = self.name[starts]
        sizes = self.size[starts]
        pairs = np.flatnonzero(is_pair_start[starts])
        ids[pairs] = combine_hashes(ids[pairs], self.name[starts[pairs] + 1])
        sizes[pairs] += self.size[starts[pairs] + 1]
        # A left symbol depends only on its successor, and a right symbol only on its predecessor.
        context_last = starts + is_left[starts]
        return Symbols(ids, sizes, *self._context(context_last - 1, context_last))

    def _context(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol range's combined context. Bounds are non-decreasing within a level."""
        return self.low.take(first, mode="clip"), self.high.take(last, mode="clip")


class Stretches(NamedTuple):
    """Runs of consecutive windows sharing an `anchor`, which depends only on a window's words.

    The anchor is the window's longest symbol so far, with length capped at `DISTINCTIVE_WORDS`.
    Ties go to the smallest context, since that symbol is shared by the most neighboring windows.

    Each stretch is split from a `source`: a text or a lower-level stretch. It begins at word offset
    `start` in its text and owns the next `n_symbols` of `symbols` (none if its anchor is final).
    """

    source: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    n_symbols: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of_texts(
        cls, word_ids: np.ndarray, bounds: np.ndarray, window: int, n_levels: int
    ) -> "Stretches":
        """Compress the first `n_levels` levels of texts given as `word_ids` split at `bounds`."""
        n_windows = np.maximum(np.diff(bounds) - window + 1, 0)
        symbols, anchors = _compress_levels(
            Symbols.of_words(word_ids), range(n_levels), window
        )
        return _split_by_anchor(symbols, anchors, bounds[:-1], n_windows, window)

    def with_level_named(self, level: int, window: int) -> "Stretches":
        """Compress one more level and split the stretches wherever windows get a better anchor."""
        bounds = offsets(self.n_windows + window)
        shift = np.repeat(bounds[:-1], self.n_symbols)
        gaps = offsets(self.n_symbols)
        # Concatenate the stretches, with a sentinel in each gap to mark boundary-dependent symbols.
        concatenated = Symbols(
            np.insert(self.symbols["name"], gaps, 0),
            np.insert(self.symbols["size"].astype(np.int64), gaps, 1),
            np.insert(self.symbols["low"] + shift, gaps, bounds - 1),
            np.insert(self.symbols["high"] + shift, gaps, bounds),
        )
        symbols, anchors = _compress_levels(concatenated, [level], window)
        positions = expand_ranges(bounds[:-1], self.n_windows)
        anchors[positions] = np.minimum(
            anchors[positions], np.repeat(self.anchor, self.n_windows)
        )
        stretches = _split_by_anchor(
            symbols, anchors, bounds[:-1], self.n_windows, window
        )
        return stretches._replace(start=stretches.start + self.start[stretches.source])


def symbol_dtype(window: int) -> np.dtype:
    """Return the dtype of symbols stored in a stretch. Context bounds are relative to its start."""
    offset_dtype = np.min_scalar_type(2 * window).newbyteorder("<")
    return np.dtype(
        [
            ("name", "<u8"),
            ("size", offset_dtype),
            ("low", offset_dtype),
            ("high", offset_dtype),
        ]
    )


def _compress_levels(
    symbols: Symbols, levels: Iterable[int], window: int
) -> tuple[Symbols, np.ndarray]:
    """Compress `levels` and return the last level's symbols and each window's best anchor."""
    n_words = int(symbols.low[-1])
    if n_words < window:
        return symbols, np.empty(0, np.uint64)

    # Row k holds the best anchor candidate for the 2**k windows starting at each position.
    sparse_table = np.full((window.bit_length(), n_words - window + 1), NO_SYMBOL)
    for level in levels:
        symbols = symbols.with_runs_named().with_pairs_named(level)
        fits_window = symbols.high - symbols.low <= window
        fits_window &= (symbols.low >= 0) & (symbols.high <= n_words)
        candidates = np.flatnonzero(fits_window & (symbols.size >= _MIN_WORDS))
        _propose_anchors(
            Symbols(*(field[candidates] for field in symbols)), window, sparse_table
        )

    for k in range(len(sparse_table) - 1, 0, -1):
        half = 1 << (k - 1)
        parent_row = sparse_table[k]
        child_row = sparse_table[k - 1]
        np.minimum(child_row, parent_row, out=child_row)
        np.minimum(child_row[half:], parent_row[:-half], out=child_row[half:])
    return symbols, sparse_table[0]


def _propose_anchors(symbols: Symbols, window: int, sparse_table: np.ndarray) -> None:
    """Record each symbol as an anchor candidate for the windows that contain its context.

    Updates `sparse_table` in place, covering those windows with two overlapping ranges.
    """
    n_windows = sparse_table.shape[1]
    shortfall = np.maximum(DISTINCTIVE_WORDS - symbols.size, 0)
    context_length = np.minimum(symbols.high - symbols.low, (1 << _CONTEXT_BITS) - 1)
    penalty = (shortfall << _CONTEXT_BITS | context_length).astype(np.uint64)
    anchor = penalty << _NAME_BITS | symbols.name >> (64 - _NAME_BITS)

    start = np.maximum(symbols.high - window, 0)
    end = np.minimum(symbols.low + 1, n_windows)
    k = np.log2(end - start).astype(np.int64)
    np.minimum.at(sparse_table.reshape(-1), k * n_windows + start, anchor)
    np.minimum.at(sparse_table.reshape(-1), k * n_windows + end - (1 << k), anchor)


def _split_by_anchor(
    symbols: Symbols,
    anchors: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
    window: int,
) -> Stretches:
    """Split window ranges into stretches that share an anchor, of at most `window` windows each."""
    positions = expand_ranges(starts, n_windows)
    sources = np.repeat(np.arange(len(starts)), n_windows)
    runs = np.union1d(run_starts(anchors[positions]), run_starts(sources))
    offset_in_run = expand_ranges(
        np.zeros_like(runs), np.diff(runs, append=len(positions))
    )
    splits = np.flatnonzero(offset_in_run % window == 0)
    stretch_starts = positions[splits]
    source = sources[splits]
    sizes = np.diff(splits, append=len(positions))

    first = np.searchsorted(symbols.low, stretch_starts)
    end = np.searchsorted(symbols.high, stretch_starts + sizes + window - 1, "right")
    # A next-level symbol depends on at least three symbols of this level, which must fit in a window.
    cumulative_fits = offsets(
        np.pad(symbols.high[2:] - symbols.low[:-2] <= window, (0, 2))
    )
    can_grow = cumulative_fits[np.maximum(end - 2, first)] > cumulative_fits[first]
    has_shortfall = anchors[stretch_starts] >> (_NAME_BITS + _CONTEXT_BITS) > 0
    n_symbols = np.where(can_grow & has_shortfall, end - first, 0)

    indices = expand_ranges(first, n_symbols)
    shift = np.repeat(stretch_starts, n_symbols)
    packed = np.empty(len(indices), symbol_dtype(window))
    packed["name"], packed["size"] = symbols.name[indices], symbols.size[indices]
    packed["low"], packed["high"] = (
        symbols.low[indices] - shift,
        symbols.high[indices] - shift,
    )
    return Stretches(
        source,
        anchors[stretch_starts],
        stretch_starts - starts[source],
        sizes,
        n_symbols,
        packed,
    )
