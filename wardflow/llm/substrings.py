"""Substring deduplication: remove long passages that already appear in an earlier document.

Recompression assigns each window of words an anchor, a high-level symbol shared by all identical
windows. Adjacent windows usually have the same anchor and are merged into one span (see
`Stretches`), so the shuffle carries only about one row per dozen words.

Each round is a Spark job that compresses the runs and pairs of the next level and then compares
anchors across the corpus. An anchor found in only one document cannot indicate a duplicate, so its
span is pruned. Iteration stops once every shared anchor is too long to be a chance match or cannot
grow any further.

Shared anchors are verified at two points. After the first round, a span that exactly matches one in
an earlier document has all its windows marked as duplicates, which handles any number of copies in
one aggregation. After the last round, the remaining windows, such as those at the edges of a
duplicate passage, are compared individually. Word sequences are considered equal if both their
anchors and the 64-bit hashes of their bytes match.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.expressions import null_to_empty
from wardflow.llm.recompression import Stretches, symbol_dtype
from wardflow.llm.words import Words, expand_ranges, offsets, slice_text_batches
from wardflow.operators.joins import lookup_join
from wardflow.workspace import materialize, materialize_measured, release

WINDOW_WORDS = 50
# Run the lowest levels in a single round: their symbols are numerous and too short to be selective.
FIRST_LEVELS = 4

# `variant` distinguishes different texts that share a `doc_id`.
_ROW = ["doc_id", "variant"]
_PLACE = "doc_id long, variant int, anchor long, start int, n_windows int"
_STRETCH = f"{_PLACE}, symbols binary"
_WORD_AND_GAP = re.compile(r"\S+\s*", re.ASCII)


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, *, first_levels: int = FIRST_LEVELS
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_words` and `n_removed` for each row of `docs`.

    Words are split on ASCII whitespace and compared without normalization. A word and its trailing
    whitespace are removed if it is one of `window` consecutive words that also appear in a document
    with a smaller ID. All windows are matched against the original input. Duplicates within a
    document, or among rows with the same ID, are kept.

    Null text is treated as empty. Very long texts are read whole and processed as spans like any
    other. Rows with a null ID are excluded from matching and keep all their words. Duplicate rows
    each produce an output row, other columns are ignored, and empty input gives an empty result.

    The first round compresses `first_levels` levels and each later round compresses one. This
    setting affects only performance.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")
    texts = docs.select(
        "doc_id", F.hash("text").alias("variant"), null_to_empty("text").alias("text")
    )
    duplicate_spans = _find_repeated_spans(
        texts.filter(F.col("doc_id").isNotNull()), window, first_levels
    )
    cut_range = F.array("start", F.col("start") + F.col("n_windows") + (window - 1))
    cuts = duplicate_spans.groupBy(*_ROW).agg(F.collect_set(cut_range).alias("cuts"))
    return texts.join(cuts, _ROW, "left").mapInArrow(
        _apply_cuts, "doc_id long, text string, n_words long, n_removed long"
    )


def _find_repeated_spans(texts: DataFrame, window: int, first_levels: int) -> DataFrame:
    """Return spans that cover exactly the windows that also appear in an earlier document."""
    first_round = partial(_compress_first_levels, window=window, n_levels=first_levels)
    spans = materialize(texts.mapInArrow(first_round, f"{_STRETCH}, digest long"))
    candidates = materialize(_flag_duplicates(_filter_shared_anchors(spans)))
    release(spans)

    first_occurrences = candidates.filter(~F.col("is_copy")).drop("digest", "is_copy")
    unresolved = _prune_by_remaining_levels(first_occurrences, window, first_levels)
    span_struct = F.struct("anchor", "start", "n_windows")
    spans_by_doc = unresolved.groupBy(*_ROW).agg(
        F.collect_set(span_struct).alias("stretches")
    )
    explode_windows = partial(_explode_windows, window=window)
    windows = texts.join(spans_by_doc, _ROW).mapInArrow(
        explode_windows, f"{_PLACE}, digest long"
    )
    windows = materialize(windows)

    flagged = candidates.drop("symbols").unionByName(_flag_duplicates(windows))
    duplicate_spans = materialize(
        flagged.filter("is_copy").select(*_ROW, "start", "n_windows")
    )
    release(candidates, unresolved, windows)
    return duplicate_spans


def _prune_by_remaining_levels(
    spans: DataFrame, window: int, first_level: int
) -> DataFrame:
    """Keep the parts of `spans` that share an anchor with another document at every level.

    The context widens at each level, so all anchors stop growing in fewer than `window` rounds.
    """
    can_grow = F.length("symbols") > 0
    for level in count(first_level):
        shared = _filter_shared_anchors(spans)
        shared, metrics = materialize_measured(shared, growing=F.count_if(can_grow))
        release(spans)
        if not metrics["growing"]:
            return shared
        next_round = partial(_compress_next_level, window=window, level=level)
        compressed = shared.filter(can_grow).mapInArrow(next_round, _STRETCH)
        spans = materialize(compressed.unionByName(shared.filter(~can_grow)))
        release(shared)


def _find_shared_keys(spans: DataFrame, *key: str) -> DataFrame:
    """Return the `key` values found in multiple documents, each with its `earliest` document ID."""
    doc_id_bounds = F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    return (
        spans.groupBy(*key)
        .agg(*doc_id_bounds)
        .filter("earliest < latest")
        .drop("latest")
    )


def _filter_shared_anchors(spans: DataFrame) -> DataFrame:
    return lookup_join(spans, _find_shared_keys(spans, "anchor"), "anchor", "left_semi")


def _flag_duplicates(spans: DataFrame) -> DataFrame:
    join_keys = ["anchor", "digest"]
    joined = lookup_join(spans, _find_shared_keys(spans, *join_keys), join_keys, "left")
    is_copy = F.coalesce(F.col("doc_id") > F.col("earliest"), F.lit(False))
    return joined.withColumn("is_copy", is_copy).drop("earliest")


def _compress_first_levels(
    batches: Iterator[pa.RecordBatch], window: int, n_levels: int
) -> Iterator[pa.RecordBatch]:
    """Convert texts to spans, each with a digest of all its words."""
    for batch in slice_text_batches(batches):
        words = Words.split(batch["text"])
        spans = Stretches.of_texts(words.names(), words.bounds, window, n_levels)
        starts = words.bounds[spans.source] + spans.start
        digests = words.digests(starts, starts + spans.n_windows + window - 1)
        yield _spans_to_record_batch(spans, batch).append_column(
            "digest", pa.array(digests.view(np.int64))
        )


def _compress_next_level(
    batches: Iterator[pa.RecordBatch], window: int, level: int
) -> Iterator[pa.RecordBatch]:
    dtype = symbol_dtype(window)
    for batch in slice_text_batches(batches, "symbols"):
        spans = Stretches(
            source=np.arange(len(batch)),
            anchor=batch["anchor"].to_numpy().view(np.uint64),
            start=batch["start"].to_numpy(),
            n_windows=batch["n_windows"].to_numpy(),
            n_symbols=pc.binary_length(batch["symbols"]).to_numpy() // dtype.itemsize,
            symbols=np.frombuffer(b"".join(batch["symbols"].to_pylist()), dtype),
        )
        yield _spans_to_record_batch(spans.with_level_named(level, window), batch)


def _spans_to_record_batch(spans: Stretches, sources: pa.RecordBatch) -> pa.RecordBatch:
    byte_offsets = offsets(spans.n_symbols * spans.symbols.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(spans.symbols.tobytes())]
    return pa.record_batch(
        {
            **{name: sources[name].take(spans.source) for name in _ROW},
            "anchor": spans.anchor.view(np.int64),
            "start": spans.start.astype(np.int32),
            "n_windows": spans.n_windows.astype(np.int32),
            "symbols": pa.Array.from_buffers(pa.binary(), len(spans.source), buffers),
        }
    )


def _explode_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Explode the `stretches` column into single-window spans, each with its digest."""
    for batch in slice_text_batches(batches):
        words, spans = Words.split(batch["text"]), batch["stretches"]
        anchors, starts, sizes = (
            field.to_numpy() for field in spans.flatten().flatten()
        )
        row_indices = np.repeat(np.arange(len(batch)), spans.value_lengths().to_numpy())
        row_indices, starts = np.repeat(row_indices, sizes), expand_ranges(
            starts, sizes
        )
        positions = words.bounds[row_indices] + starts
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in _ROW},
                "anchor": np.repeat(anchors, sizes),
                "start": starts.astype(np.int32),
                "n_windows": np.ones(len(row_indices), np.int32),
                "digest": words.digests(positions, positions + window).view(np.int64),
            }
        )


def _apply_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts, removed_counts = zip(
            *map(_cut, batch["text"].to_pylist(), batch["cuts"].to_pylist())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, batch["text"].type),
                "n_words": np.diff(Words.split(batch["text"]).bounds),
                "n_removed": pa.array(removed_counts, pa.int64()),
            }
        )


def _cut(text: str, cuts: list[list[int]] | None) -> tuple[str, int]:
    """Remove possibly overlapping word ranges and return the new text and removed word count."""
    if not cuts:
        return text, 0
    words = _WORD_AND_GAP.findall(text)
    retained_words = []
    cursor = 0
    for start, end in sorted(cuts):
        retained_words += words[cursor:start]
        cursor = max(cursor, end)
    retained_words += words[cursor:]
    return "".join(retained_words), len(words) - len(retained_words)
