"""Detect training documents that are contaminated with benchmark test items.

Benchmark questions and answers go into an inverted index with BM25 weights. Each document is split
into overlapping passages that serve as queries, and block-max WAND retrieves all entries scoring
above the threshold. Each candidate item is then verified by its question and answer overlap with
the document, as defined by `overlap.ContaminationCriteria`.

A verbatim quote may be too short or too fragmented for any one passage to reach the threshold.
Passages therefore also retrieve items by distinctive n-grams, so these leaks are never missed.

The corpus is never shuffled: the index is broadcast in size-bounded shards, with one corpus scan
per shard.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.expressions import null_to_empty
from wardflow.llm.overlap import IndexedDocument, ContaminationCriteria
from wardflow.llm.retrieval import PrunedIndex
from wardflow.llm.words import (
    Words,
    expand_ranges,
    offsets,
    hash_shingles,
    slice_text_batches,
)
from wardflow.operators.joins import lookup_join
from wardflow.workspace import materialize, materialize_measured, release

SHARD_WORDS = 1_000_000

# Standard BM25 parameters: term frequency saturation (K1) and length normalization (B).
K1, B = 1.2, 0.75

_TOKENIZED_SCHEMA = """
    item_id long, n_question int, words array<long>, runs array<long>, entries array<array<long>>"""
_METRIC_COLUMNS = ("score", "question_overlap", "answer_overlap")
_LEAKS_SCHEMA = "doc_id long, item_id long, " + ", ".join(
    f"{name} double" for name in _METRIC_COLUMNS
)


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`.

    The answer is the last sentence, or empty if the text has only one sentence.
    """
    text = null_to_empty("text")
    last_break = F.regexp_instr(F.reverse(text), F.lit(r"(?<=\S)\s++[.?!]"))
    answer_len = F.greatest(last_break - 1, F.lit(0))
    question = F.left(text, F.length(text) - answer_len)
    answer = F.right(text, answer_len)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    evidence: ContaminationCriteria = ContaminationCriteria(),
    *,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return each contaminated (`doc_id`, `item_id`) pair with its `score` and both overlaps.

    `items` must have `item_id`, `question` and `answer` columns. Matching ignores case, punctuation
    and whitespace. Null texts are treated as empty, empty items never match, and duplicate items
    count once. Rows that share an id, including null, are reported once with the maximum of each
    metric. Other columns are ignored, texts are never truncated, and empty input yields no rows.

    `score` is the highest fraction of an index entry's BM25 weight matched by a single passage, or
    null if the item was retrieved only by an n-gram. `shard_words` bounds the size of each
    broadcast and does not affect the result.
    """
    spark = docs.sparkSession
    tokenized = items.select(
        F.col("item_id").cast("long"), "question", "answer"
    ).distinct()
    tokenized = tokenized.mapInArrow(
        partial(_tokenize_items, evidence=evidence), _TOKENIZED_SCHEMA
    )
    tokenized, totals = materialize_measured(
        tokenized.filter(F.size("words") > 0).withColumn(
            "item", F.monotonically_increasing_id()
        ),
        n_words=F.coalesce(F.sum(F.size("words")), F.lit(0)),
        n_entries=F.coalesce(F.sum(F.size("entries")), F.lit(0)),
    )
    postings = materialize(
        _build_postings(tokenized, totals["n_words"], totals["n_entries"])
    )
    item_features = materialize(_with_ngram_frequencies(tokenized).drop("entries"))

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    n_shards = max(1, math.ceil(totals["n_words"] / shard_words))
    shard_leaks = []
    for shard_id in range(n_shards):
        in_shard = F.pmod(F.xxhash64("item"), F.lit(n_shards)) == shard_id
        tables = [df.filter(in_shard).toArrow() for df in (item_features, postings)]
        shard = spark.sparkContext.broadcast(tables)
        search = partial(_search_shard, shard=shard, evidence=evidence)
        # Materialize the results so this broadcast can be destroyed before the next one is built.
        shard_leaks.append(materialize(texts.mapInArrow(search, _LEAKS_SCHEMA)))
        shard.destroy()
    release(tokenized, postings, item_features)

    max_metrics = (F.max(name).alias(name) for name in _METRIC_COLUMNS)
    return (
        reduce(DataFrame.union, shard_leaks)
        .groupBy("doc_id", "item_id")
        .agg(*max_metrics)
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    evidence: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving all other rows unchanged.

    Rows with a null `doc_id` are treated as a single document.
    """
    leaks = find_leaks(docs, items, evidence)
    contaminated = materialize(
        leaks.select(F.col("doc_id").alias("leaky_id")).distinct()
    )
    return docs.join(
        contaminated, docs["doc_id"].eqNullSafe(contaminated["leaky_id"]), "left_anti"
    )


def _build_postings(items: DataFrame, n_words: int, n_entries: int) -> DataFrame:
    """Compute the BM25 `weight` per (`item`, `entry`, `term`), normalized to sum to 1 per entry."""
    entries = items.select("item", F.posexplode("entries").alias("entry", "terms"))
    terms = entries.select("item", "entry", F.explode("terms").alias("term"))
    term_freqs = terms.groupBy(terms.columns).agg(F.count("*").alias("frequency"))
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("spread"))

    entry_window = Window.partitionBy("item", "entry")
    tf = F.col("frequency")
    relative_length = F.sum(tf).over(entry_window) * (n_entries / max(n_words, 1))
    idf = F.log1p((n_entries - F.col("spread") + 0.5) / (F.col("spread") + 0.5))
    bm25 = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_length))
    weighted = lookup_join(term_freqs, doc_freqs, "term").withColumn("bm25", bm25)
    weight = F.col("bm25") / F.sum("bm25").over(entry_window)
    return weighted.select(*terms.columns, weight.alias("weight"))


def _with_ngram_frequencies(items: DataFrame) -> DataFrame:
    """Add `spreads`, the frequency across all items of each n-gram in `runs`."""
    ngrams = items.select("item", F.posexplode("runs").alias("place", "run"))
    ngram_counts = lookup_join(ngrams, ngrams.groupBy("run").count(), "run")
    freqs = F.sort_array(F.collect_list(F.struct("place", "count")))["count"]
    return items.join(
        ngram_counts.groupBy("item").agg(freqs.alias("spreads")), "item", "left"
    )


def _split_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric words."""
    return Words.split(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM\pN\s]+", " "))
    )


def _tokenize_items(
    batches: Iterator[pa.RecordBatch], evidence: ContaminationCriteria
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "question", "answer"):
        questions = _split_words(batch["question"]).names_by_text()
        answers = _split_words(batch["answer"]).names_by_text()
        items = [np.concatenate(pair) for pair in zip(questions, answers)]
        entries = map(evidence.index_entries, questions, answers)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "n_question": pa.array(map(len, questions), pa.int32()),
                "words": [item.view(np.int64) for item in items],
                "runs": [
                    hash_shingles(item, evidence.run_words).view(np.int64)
                    for item in items
                ],
                "entries": [
                    [entry.view(np.int64) for entry in item_entries]
                    for item_entries in entries
                ],
            }
        )


def _search_shard(
    batches: Iterator[pa.RecordBatch], shard: Broadcast, evidence: ContaminationCriteria
) -> Iterator[pa.RecordBatch]:
    items, postings = shard.value
    if not len(items):
        return
    searcher = _ShardSearcher(items, postings, evidence)
    for batch in slice_text_batches(batches):
        if leaks := list(searcher.leaks(_split_words(batch["text"]))):
            rows, item_ids, *metrics = zip(*leaks)
            ids = batch["doc_id"].take(list(rows)), pa.array(item_ids, pa.int64())
            metrics = (pa.array(metric, pa.float64()) for metric in metrics)
            yield pa.record_batch(
                [*ids, *metrics], ["doc_id", "item_id", *_METRIC_COLUMNS]
            )


class _ShardSearcher:
    """Searches one shard of benchmark items, indexed by word and by distinctive n-gram."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, evidence: ContaminationCriteria
    ) -> None:
        self._items = items.sort_by("item").combine_chunks()
        self._evidence = evidence
        item, entry, term, weight = (column.to_numpy() for column in postings.columns)
        keys = self._items["item"].to_numpy().searchsorted(item) << 32 | entry
        keys, entry_ids = np.unique(keys, return_inverse=True)
        self._item_of_entry = keys >> 32
        self._by_word = PrunedIndex(
            term.view(np.uint64), entry_ids, weight, evidence.min_score
        )

        ngrams = [self._telling_runs(item) for item in range(len(items))]
        item_idx = np.repeat(np.arange(len(items)), [*map(len, ngrams)])
        self._by_run = None
        if len(item_idx):
            self._by_run = PrunedIndex(
                np.concatenate(ngrams), item_idx, np.ones(len(item_idx)), 1
            )

    def leaks(self, words: Words) -> Iterator[tuple]:
        """Yield (row index, item id, score, question overlap, answer overlap) for each leak."""
        word_hashes = words.names()
        for row, candidates in self._retrieve(word_hashes, words.bounds).items():
            document = IndexedDocument(word_hashes[slice(*words.bounds[row : row + 2])])
            for item, passages in candidates.items():
                starts, scores = zip(*passages)
                if overlaps := self._evidence.overlaps(
                    *self._parts(item), document, starts
                ):
                    score = min(max(scores), 1.0) or None
                    yield row, self._items["item_id"][item].as_py(), score, *overlaps

    def _retrieve(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[int, dict[int, list]]:
        """Return the start offset and score of each matching passage, keyed by row and item.

        The stride is half the passage length, so each word belongs to both its own passage and the
        previous one.
        """
        stride = self._evidence.passage_words // 2
        sizes = np.diff(bounds)
        passage_offsets = offsets(-(-sizes // stride))
        positions = expand_ranges(np.zeros_like(sizes), sizes)
        passage_ids = np.repeat(passage_offsets[:-1], sizes) + positions // stride

        term_ids = self._by_word.term_numbers(word_hashes)
        in_vocab = np.flatnonzero(term_ids >= 0)
        in_overlap = in_vocab[positions[in_vocab] >= stride]
        queries = np.concatenate([passage_ids[in_vocab], passage_ids[in_overlap] - 1])
        results = self._by_word.search(
            queries, term_ids[np.concatenate([in_vocab, in_overlap])]
        )
        hits = [
            (query_ids, self._item_of_entry[entries], scores)
            for query_ids, entries, scores in results
        ]
        if self._by_run:
            lookahead = self._evidence.run_words - 1
            term_ids = self._by_run.term_numbers(
                hash_shingles(word_hashes, lookahead + 1)
            )
            in_vocab = np.flatnonzero(
                (term_ids >= 0) & (positions[lookahead:] >= lookahead)
            )
            results = self._by_run.search(passage_ids[in_vocab], term_ids[in_vocab])
            hits += [
                (query_ids, items, 0 * scores) for query_ids, items, scores in results
            ]

        candidates = defaultdict(lambda: defaultdict(list))
        for query_ids, items, scores in hits:
            rows = passage_offsets.searchsorted(query_ids, side="right") - 1
            starts = (query_ids - passage_offsets[rows]) * stride
            for row, item, *passage in zip(
                rows.tolist(), items.tolist(), starts, scores
            ):
                candidates[row][item].append(passage)
        return candidates

    def _parts(self, item: int) -> list[np.ndarray]:
        return np.split(
            self._hashes("words", item), [self._items["n_question"][item].as_py()]
        )

    def _telling_runs(self, item: int) -> np.ndarray:
        ngrams = self._hashes("runs", item)
        if not len(ngrams):
            return ngrams
        sizes = map(len, self._parts(item))
        freqs = self._hashes("spreads", item)
        return np.unique(ngrams[self._evidence.are_telling(*sizes, freqs)])

    def _hashes(self, column: str, item: int) -> np.ndarray:
        return self._items[column][item].values.to_numpy().view(np.uint64)
