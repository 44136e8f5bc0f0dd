"""Sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

Each shard holds the rows whose key hash starts with its bit prefix. Starting from a single shard,
only shards that exceed the byte limit are split on the next bit. As a corpus grows, rows in all
other shards therefore stay in place, and a key's shard can be looked up without reading any data.

The directory is indexed by hash prefix, and several prefixes may map to the same shard. It has one
level per ten bits, and deeper levels cover only the prefixes that are still oversized. Its size
therefore scales with the number of shards rather than exponentially with the maximum depth.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.workspace import materialize, materialize_measured, release

SHARD_BYTES = 64 << 20

# Assumed per-row size on top of the text, which bounds the number of empty rows in a shard.
ROW_OVERHEAD_BYTES = 32

_HASH_BITS = 60
_LEVEL_BITS = 10
_MAX_BROADCAST_ENTRIES = 1 << 20
_PREFIX = "_directory_prefix"
_DEPTH = "_directory_depth"


@dataclass(frozen=True)
class Directory:
    """Per-level mappings from hash prefix to shard depth. A null depth defers to the next level."""

    key: str
    levels: tuple[DataFrame, ...]
    total_bytes: int

    @classmethod
    def plan(
        cls, docs: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
    ) -> "Directory":
        """Split shards until each fits in `max_bytes`, counting UTF-8 `text` plus row overhead.

        Null text counts as empty. Rows with the same key, including null, are never separated. If
        they exceed the limit by themselves, as one very large text can, they get a dedicated shard.
        """
        if max_bytes < 1:
            raise ValueError("A shard must be allowed at least one byte.")
        row_sizes = docs.select(
            _hash_key(key).alias("hash"), estimate_row_bytes().alias("bytes")
        )
        pending, metrics = materialize_measured(row_sizes, bytes=F.sum("bytes"))
        levels = []
        for parent_bits in range(0, _HASH_BITS, _LEVEL_BITS):
            level, counts = materialize_measured(
                _plan_level(pending, parent_bits, max_bytes),
                all=F.count("*"),
                done=F.count(_DEPTH),
            )
            levels.append(
                F.broadcast(level) if counts["all"] <= _MAX_BROADCAST_ENTRIES else level
            )
            if counts["done"] == counts["all"]:
                break
            oversized = levels[-1].filter(F.col(_DEPTH).isNull())
            matches_prefix = _hash_prefix(
                F.col("hash"), parent_bits + _LEVEL_BITS
            ) == F.col(_PREFIX)
            remaining = materialize(
                pending.join(oversized, matches_prefix, "left_semi")
            )
            release(pending)
            pending = remaining
        release(pending)
        return cls(key, tuple(levels), metrics["bytes"] or 0)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add or replace the `shard` column: `s` followed by the bit prefix of the key's shard.

        The value is null if the key's hash prefix is not in the directory and so has no shard.
        """
        hash_bits = F.lpad(F.bin(_hash_key(self.key)), _HASH_BITS, "0")
        shard_name = F.concat(F.lit("s"), F.substring(hash_bits, 1, F.col(_DEPTH)))
        # Pack the input columns into a struct to avoid name collisions with directory columns.
        assigned = df.withColumn("shard", F.lit(None).cast("string"))
        assigned = assigned.select(self.key, F.struct("*").alias("_directory_row"))
        for level_number, level in enumerate(self.levels, 1):
            matches_prefix = _hash_prefix(
                _hash_key(self.key), level_number * _LEVEL_BITS
            ) == F.col(_PREFIX)
            row = F.col("_directory_row")
            row_with_shard = row.withField(
                "shard", F.coalesce(row["shard"], shard_name)
            )
            assigned = assigned.join(level, matches_prefix, "left")
            assigned = assigned.select(self.key, row_with_shard.alias("_directory_row"))
        return assigned.select("_directory_row.*")


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet file per shard to a new directory and return all rows with their `shard`.

    Each file is sorted by key hash, which gives a reproducible pseudorandom row order. Empty input
    produces no data files.
    """
    directory = Directory.plan(docs, max_bytes, key)
    assigned = directory.assign(docs)
    # Partition by the shard's leading bits. Rehashing would put several shards in some tasks.
    partition_bits = (directory.total_bytes // max_bytes).bit_length() + 1
    partition_id = F.conv(
        F.rpad(F.substr("shard", F.lit(2)), partition_bits, "0"), 2, 10
    ).cast("int")
    repartitioned = assigned.repartitionById(1 << partition_bits, partition_id)
    writer = repartitioned.sortWithinPartitions(
        "shard", _hash_key(key)
    ).write.partitionBy("shard")
    writer.parquet(output_dir, compression="zstd")
    return docs.sparkSession.read.schema(assigned.schema).parquet(output_dir)


def estimate_row_bytes() -> Column:
    """Return the number of bytes a row counts towards the shard size limit."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )


def _plan_level(row_sizes: DataFrame, parent_bits: int, max_bytes: int) -> DataFrame:
    """For each prefix in the next level, find the minimum depth at which its bucket needs no split.

    Sizes are pre-aggregated by prefix, so a task processes at most 1,024 entries per parent.
    """
    level_bits = parent_bits + _LEVEL_BITS
    entries = row_sizes.groupBy(
        _hash_prefix(F.col("hash"), level_bits).alias(_PREFIX)
    ).agg(
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    depths = F.explode(F.sequence(F.lit(parent_bits), F.lit(level_bits)))
    bucket_bits = F.call_function(
        "shiftright", F.col(_PREFIX), level_bits - F.col(_DEPTH)
    )
    bucket_window = Window.partitionBy("parent", _DEPTH, "bucket")
    within_limit = F.sum("bytes").over(bucket_window) <= max_bytes
    has_single_hash = F.min("low").over(bucket_window) == F.max("high").over(
        bucket_window
    )
    return (
        entries.withColumn("parent", F.shiftright(_PREFIX, _LEVEL_BITS))
        .repartition("parent")
        .withColumn(_DEPTH, depths)
        .withColumn("bucket", bucket_bits)
        .withColumn(_DEPTH, F.when(within_limit | has_single_hash, F.col(_DEPTH)))
        .groupBy("parent", _PREFIX)
        .agg(F.min(_DEPTH).alias(_DEPTH))
        .drop("parent")
    )


def _hash_key(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS)


def _hash_prefix(key_hash: Column, n_bits: int) -> Column:
    return F.shiftright(key_hash, _HASH_BITS - n_bits)
