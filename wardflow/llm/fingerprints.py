"""Bottom-k MinHash fingerprints: the k smallest hashes of a document's word shingles.

The k smallest hashes of a union are among the k smallest of its inputs, so sketches merge
losslessly, and the result is a uniform sample of the union (Broder, "On the resemblance and
containment of documents", 1997). All estimates are exact for fewer than k distinct shingles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.expressions import let, split_words

_HEX_DIGITS = 15
_HASH_BITS = 4 * _HEX_DIGITS


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds sketches of the `k` smallest hashes of `width`-word shingles, as sorted long arrays.

    Long texts are processed in chunks of `part_shingles` shingles to bound the size of each sort.
    """

    k: int = 128
    width: int = 5
    part_shingles: int = 4096

    def __post_init__(self) -> None:
        if self.k < 2 or min(self.width, self.part_shingles) < 1:
            raise ValueError(
                "A sketch needs at least two hashes, and shingles and parts one word."
            )

    def of_text(self, text: Column | str) -> Column:
        """Compute the sketch of the full text, ignoring differences in case and whitespace.

        A text shorter than `width` words is one shingle. Null or blank text yields an empty sketch.
        """

        def sketch_words(words: Column) -> Column:
            last_start = F.greatest(F.size(words) - self.width, F.lit(0))

            def hash_shingle(start: Column) -> Column:
                hashed = F.xxhash64(
                    *(F.get(words, start + i) for i in range(self.width))
                )
                return F.shiftrightunsigned(hashed, 64 - _HASH_BITS)

            def sketch_chunk(offset: Column) -> Column:
                starts = F.sequence(
                    offset, F.least(offset + (self.part_shingles - 1), last_start)
                )
                return self._smallest(F.transform(starts, hash_shingle))

            offsets = F.sequence(F.lit(0), last_start, F.lit(self.part_shingles))
            chunks = F.transform(
                F.filter(offsets, lambda offset: offset < F.size(words)), sketch_chunk
            )
            return self._smallest(F.flatten(chunks))

        return let(
            F.transform(split_words(F.lower(text)), lambda word: F.xxhash64(word)),
            sketch_words,
        )

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of the union of their shingles.

        Merging chunks of a text that overlap by `width - 1` words gives exactly that text's sketch.
        """
        return self._smallest(F.concat(*sketches))

    def merge_by(
        self, df: DataFrame, key_col: str, sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge the sketches of each `key_col` group, including null. Other columns are ignored.

        Each task emits only its local bottom-k hashes per key, so hot keys add no extra cost.
        """
        hashes = df.select(
            F.col(key_col).alias("key"), F.explode_outer(sketch_col).alias("hash")
        )
        rank = F.row_number().over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k = (
            hashes.distinct().withColumn("rank", rank).filter(F.col("rank") <= self.k)
        )
        return (
            bottom_k.groupBy("key")
            .agg(F.sort_array(F.collect_list("hash")))
            .toDF(key_col, sketch_col)
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets, or return 1 if both are empty."""

        def estimate_jaccard(sample: Column) -> Column:
            common = F.array_intersect(sample, F.array_intersect(left, right))
            return F.coalesce(F.try_divide(F.size(common), F.size(sample)), F.lit(1.0))

        return let(self.merge(left, right), estimate_jaccard)

    def containment(self, query: Column, target: Column) -> Column:
        """Estimate the fraction of the shingles of `query` that also occur in `target`.

        Returns 1 if `query` is empty, and null if `target` is so much larger that no hash of
        `query` falls within the range of its sketch.
        """
        max_hash = F.coalesce(F.get(target, self.k - 1), F.lit(1 << _HASH_BITS))
        sample = let(
            max_hash, lambda limit: F.filter(query, lambda hashed: hashed <= limit)
        )
        fraction = F.try_divide(
            F.size(F.array_intersect(query, target)), F.size(sample)
        )
        return F.when(F.size(query) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles with the k-minimum values (KMV) estimator."""
        estimate = (
            (self.k - 1) * float(1 << _HASH_BITS) / (F.get(sketch, self.k - 1) + 1)
        )
        return F.coalesce(estimate, F.size(sketch))

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)


def fingerprint(
    docs: DataFrame, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Add or replace the `sketch` column, computed from `text`. Other columns are unchanged."""
    return docs.withColumn("sketch", sketcher.of_text("text"))


def to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch to a hex string that `from_hex` can parse."""
    digits = F.transform(sketch, lambda hashed: F.lpad(F.hex(hashed), _HEX_DIGITS, "0"))
    return F.lower(F.array_join(digits, ""))


def from_hex(text: Column | str) -> Column:
    hashes = F.regexp_extract_all(text, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hashes, lambda digits: F.conv(digits, 16, 10).cast("long"))
