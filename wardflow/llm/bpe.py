"""Byte-pair encoding via a lookup table of distinct words, and decoding via a token lookup table.

A corpus has far fewer distinct words than total words, so each is tokenized only once, however many
tasks contain it. To keep the join small, it operates on blocks of documents, not individual words:

1. Spark splits the texts. Each block hash-partitions its distinct words into 256 buckets and stores
   the bucket and rank of the word at each position, so a word is shuffled only once per block.
2. Each bucket is one partition of the word table. It tokenizes the words it has not cached yet and
   returns the token ids for each block in turn.
3. The results are joined to the blocks, which are not reshuffled, and reassembled by position.

Above two billion words, blocks are salted across several word tables. This limits skew by bounding
how many blocks are sent to a frequent word's bucket. Only packed data is returned from Python.
"""

import json
import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardflow.llm.expressions import WHITE_SPACE_CHARS, let, null_to_empty
from wardflow.llm.words import release_unused_memory, offsets, chunk_ranges_by_size
from wardflow.session import get_shuffle_partitions, temporary_defaults
from wardflow.workspace import materialize, materialize_by_kind, release

DEFAULT_VOCABULARY = "word_bpe_49k.json"
BLOCK_WORDS = 1_000_000
TABLE_BLOCKS = 2048

_BUCKET_BITS = 8
_N_BUCKETS = 1 << _BUCKET_BITS
# Each block has one row for its `documents`, plus one row of `words` per `bucket`.
_BLOCK_SCHEMA = """
    kind string, number long, documents array<struct<doc_id: long, slots: array<int>>>,
    bucket int, words binary"""
_BATCH_BYTES = 2 * 2**20
_MESSAGES_PER_BATCH = 64
# Per-row overhead far exceeds the cost of a lookup, so pack this many ids per row, one join each.
_TOKENS_PER_ROW = 16

# Each token id is packed into one character, which halves the shuffle size versus an integer array.
# Code points start after the space, which delimits words, and skip the surrogate range.
_FIRST_CODE_POINT = 0x21
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class Vocabulary:
    """The JSON `definition` of a BPE tokenizer that uses end-of-word suffixes and drops whitespace."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, by default from the directory set in TOKENIZER_DIR."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        definition = file.read_text(encoding="utf-8")
        config = json.loads(definition)
        if not config["model"].get("end_of_word_suffix") or config.get("decoder"):
            raise ValueError(
                f"{file} must mark the ends of words and have no decoder of its own."
            )
        return cls(definition)

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def ids(self) -> dict[str, int]:
        return self.tokenizer().get_vocab()

    @property
    def highest_id(self) -> int:
        return max(self.ids.values())

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return each token's `id`, `piece` and 4-byte `packed` id, including special tokens."""
        ids = pa.array(self.ids.values(), pa.int32())
        packed = [token_id.to_bytes(4, "little") for token_id in self.ids.values()]
        return spark.createDataFrame(
            pa.table({"id": ids, "piece": [*self.ids], "packed": packed})
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    block_words: int = BLOCK_WORDS,
    table_blocks: int = TABLE_BLOCKS,
) -> DataFrame:
    """Tokenize each row's full `text` into `doc_id` and `ids`, without adding special tokens.

    The output is partitioned by `block`, which `decode` can use to avoid a shuffle.

    Null or blank text yields no token ids. Null and duplicate document ids are allowed, other
    columns are ignored, and empty input returns no rows. A task holds about `block_words` words in
    memory, or one document if that is longer. `table_blocks` is the number of blocks that share a
    word table. Neither setting affects the result.
    """
    spark = docs.sparkSession
    words_df = docs.select(
        F.col("doc_id").cast("long"), _split_words(F.col("text")).alias("words")
    )
    block_rows = words_df.mapInArrow(
        partial(_build_blocks, block_words=block_words), _BLOCK_SCHEMA
    )
    block_id = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("number")
    small_batch_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    with temporary_defaults(spark, small_batch_conf):
        keyed_rows = block_rows.withColumn("block", block_id)
        blocks, bucket_words = materialize_by_kind(
            keyed_rows, "block", ["documents", "words"]
        )
        n_tables = max(math.ceil(blocks.count() / table_blocks), 1)
        bucket_tokens = materialize(
            _tokenize_buckets(bucket_words, n_tables, vocabulary), compression="zstd"
        )
    release(bucket_words)

    tokens_by_bucket = F.sort_array(F.collect_list(F.struct("bucket", "answer")))[
        "answer"
    ]
    block_tokens = bucket_tokens.groupBy("block").agg(tokens_by_bucket.alias("answers"))
    joined = blocks.join(block_tokens.hint("merge"), "block")
    packed_docs = joined.select(
        "block", F.inline(_assemble_documents(F.col("documents"), F.col("answers")))
    )
    ids = _unpack_token_ids(F.col("spelled"), vocabulary.highest_id)
    return packed_docs.select("doc_id", ids.alias("ids"), "block")


def decode(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    pack_ids: bool = False,
    within: str | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `ids` and `decoded` text (its token pieces joined by spaces).

    Special tokens are kept, out-of-vocabulary ids are skipped, and null `ids` are treated as empty.
    With `pack_ids`, in-vocabulary `ids` are returned as little-endian 32-bit integers, the format
    that trainers read.

    The vocabulary is broadcast and decoding runs entirely in the JVM. No shuffle is needed if
    `within` names a column the input is already partitioned by, such as `block` from `encode`.
    """
    positions = range(_TOKENS_PER_ROW)
    group_keys = ["row", *filter(None, [within]), "doc_id"]
    last_index = F.greatest(F.size("ids") - 1, F.lit(0))
    chunk_starts = F.explode(
        F.sequence(F.lit(0), last_index, F.lit(_TOKENS_PER_ROW))
    ).alias("start")
    keyed_rows = encoded_df.withColumn("row", F.monotonically_increasing_id())
    tokens = keyed_rows.select(*group_keys, "ids", chunk_starts).withColumns(
        {f"id_{pos}": F.get("ids", F.col("start") + pos) for pos in positions}
    )
    pieces = materialize(vocabulary.pieces(encoded_df.sparkSession))
    for pos in positions:
        lookup_df = pieces.toDF(*(f"{name}_{pos}" for name in pieces.columns))
        tokens = tokens.join(F.broadcast(lookup_df), f"id_{pos}", "left")

    text = F.concat_ws(" ", *(f"piece_{pos}" for pos in positions))
    if pack_ids:
        # Spark can concatenate an array of strings but not of binaries. Both casts preserve bytes.
        ids = F.concat_ws(
            "", *(F.col(f"packed_{pos}").cast("string") for pos in positions)
        )
        all_ids = F.concat_ws("", "runs.ids").cast("binary")
    else:
        ids = F.when(F.col("start") == 0, F.col("ids"))
        all_ids = F.col("runs")[0]["ids"]
    chunks = tokens.select(
        *group_keys,
        F.struct("start", text.alias("text"), ids.alias("ids")).alias("run"),
    )
    grouped = chunks.groupBy(group_keys).agg(
        F.sort_array(F.collect_list("run")).alias("runs")
    )
    decoded = F.concat_ws(" ", F.array_remove("runs.text", ""))
    return grouped.select("doc_id", all_ids.alias("ids"), decoded.alias("decoded"))


def _split_words(text: Column) -> Column:
    """Split text on whitespace without a regex. May produce empty strings, which yield no ids."""
    text = null_to_empty(text)
    for char in WHITE_SPACE_CHARS.strip(" "):
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.split(text, " ")


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int
) -> Iterator[pa.RecordBatch]:
    for block_number, docs in enumerate(_chunk_documents(batches, block_words)):
        documents, bucket_words = _build_slots_and_buckets(docs)
        yield pa.record_batch(
            {
                "kind": ["documents", *["words"] * _N_BUCKETS],
                "number": [block_number] * (1 + _N_BUCKETS),
                "documents": _build_list_array(
                    [len(documents), *[0] * _N_BUCKETS], documents
                ),
                "bucket": pa.array([None, *range(_N_BUCKETS)], pa.int32()),
                "words": [None, *bucket_words],
            }
        )
    release_unused_memory()


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], block_words: int
) -> Iterator[pa.Table]:
    """Buffer whole documents and yield a table each time they reach `block_words` words."""
    buffer, n_words = [], 0
    for batch in batches:
        word_counts = batch["words"].value_lengths().to_numpy()
        for start, end in chunk_ranges_by_size(word_counts, block_words // 8 + 1):
            buffer.append(batch[start:end])
            n_words += word_counts[start:end].sum()
            if n_words >= block_words:
                yield pa.Table.from_batches(buffer)
                buffer, n_words = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_slots_and_buckets(docs: pa.Table) -> tuple[pa.StructArray, list[bytes]]:
    """Return each document's word slots and each bucket's compressed distinct words.

    A slot stores a word's rank within its bucket in the high bits and the bucket in the low bits.
    Frequent words rank first, so most slots are small integers that compress well.
    """
    words = pc.list_flatten(docs["words"]).dictionary_encode().combine_chunks()
    word_indices = words.indices.to_numpy()
    distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, distinct_words), np.int64, len(distinct_words)
    )
    buckets = hashes % _N_BUCKETS
    order = np.lexsort((-np.bincount(word_indices), buckets))
    bucket_offsets = offsets(np.bincount(buckets, minlength=_N_BUCKETS))
    slots = (
        (order.argsort() - bucket_offsets[buckets]) << _BUCKET_BITS | buckets
    ).astype(np.int32)

    doc_slots = _build_list_array(
        pc.list_value_length(docs["words"]).to_numpy(), pa.array(slots[word_indices])
    )
    fields = {"doc_id": docs["doc_id"].combine_chunks(), "slots": doc_slots}
    payloads = (
        b" ".join(bucket_words)
        for bucket_words in np.split(distinct_words[order], bucket_offsets[1:-1])
    )
    return pa.record_batch(fields).to_struct_array(), [
        *map(zstandard.compress, payloads)
    ]


def _tokenize_buckets(
    bucket_words: DataFrame, n_tables: int, vocabulary: Vocabulary
) -> DataFrame:
    """Tokenize the words of each `block` and `bucket`, returning their packed ids as `answer`."""
    spark = bucket_words.sparkSession
    salt = F.pmod(F.xxhash64("block"), F.lit(n_tables))
    partition_id = (salt * _N_BUCKETS + F.col("bucket")).cast("int")
    tokenize = partial(
        _tokenize_bucket_batches,
        definition=spark.sparkContext.broadcast(vocabulary.definition),
    )
    return (
        bucket_words.select(partition_id.alias("part"), "block", "bucket", "words")
        # Fix the partition count, since AQE cannot estimate the work from the compressed size.
        .repartitionById(get_shuffle_partitions(spark), "part")
        .sortWithinPartitions("part")
        .mapInArrow(tokenize, "block long, bucket int, answer string")
    )


def _tokenize_bucket_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Tokenize bucket rows, holding one word table partition and only a few blocks in memory."""
    # Disable tokenizer threads, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer, word_table, current_partition_id = None, {}, None
    for batch in batches:
        tokenizer = tokenizer or Vocabulary(definition.value).tokenizer()
        for start in range(0, len(batch), _MESSAGES_PER_BATCH):
            chunk = batch.slice(start, _MESSAGES_PER_BATCH)
            results = []
            for partition_id, payload in zip(
                chunk["part"].tolist(), chunk["words"].tolist()
            ):
                if partition_id != current_partition_id:
                    word_table, current_partition_id = {}, partition_id
                words = (
                    zstandard.decompress(payload).decode(errors="replace").split(" ")
                )
                new_words = [word for word in words if word not in word_table]
                encodings = tokenizer.encode_batch_fast(
                    new_words, add_special_tokens=False
                )
                word_table.update(
                    zip(
                        new_words,
                        (_pack_token_ids(encoding.ids) for encoding in encodings),
                    )
                )
                results.append(" ".join(map(word_table.get, words)))
            yield chunk.select(["block", "bucket"]).append_column(
                "answer", pa.array(results)
            )
    del tokenizer, word_table
    release_unused_memory()


def _pack_token_ids(ids: list[int]) -> str:
    return "".join(map(_token_to_char, ids))


def _token_to_char(token: int) -> str:
    code_point = token + _FIRST_CODE_POINT
    return chr(
        code_point if code_point < _SURROGATES.start else code_point + len(_SURROGATES)
    )


def _assemble_documents(documents: Column, bucket_tokens: Column) -> Column:
    """Look up each document's word slots and concatenate the packed token ids as `spelled`."""

    def encode_documents(word_table: Column) -> Column:
        def lookup_slot(slot: Column) -> Column:
            return word_table[slot.bitwiseAND(_N_BUCKETS - 1)][
                F.shiftright(slot, _BUCKET_BITS)
            ]

        def encode_document(document: Column) -> Column:
            packed_ids = F.concat_ws("", F.transform(document["slots"], lookup_slot))
            return F.struct(
                document["doc_id"].alias("doc_id"), packed_ids.alias("spelled")
            )

        return F.transform(documents, encode_document)

    return let(
        F.transform(bucket_tokens, lambda tokens: F.split(tokens, " ")),
        encode_documents,
    )


def _unpack_token_ids(packed_ids: Column, highest_id: int) -> Column:
    def remove_surrogate_offset(raw_id: Column) -> Column:
        is_below_surrogates = raw_id < _SURROGATES.start - _FIRST_CODE_POINT
        return F.when(is_below_surrogates, raw_id).otherwise(raw_id - len(_SURROGATES))

    ids = F.transform(
        F.split(packed_ids, ""), lambda char: F.ascii(char) - _FIRST_CODE_POINT
    )
    if highest_id + _FIRST_CODE_POINT >= _SURROGATES.start:
        ids = F.transform(ids, remove_surrogate_offset)
    return F.when(packed_ids != "", ids).otherwise(F.array())


def _build_list_array(lengths: Iterable[int], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets(lengths).astype(np.int32), values)
