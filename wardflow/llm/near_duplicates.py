"""Near-duplicate clustering with Order MinHash candidates, verified by banded alignment.

Documents that share a signature form a bucket, and any two in a bucket are a candidate pair. A
bucket can hold a third of the corpus, so its pairs are never enumerated, yet none is missed:

1. Exact duplicates are collapsed to one document.
2. A bucket's largest cluster is its *hub*. In an anchor round, each non-hub member is compared with
   one anchor from the hub and one strip (a size-bounded block) of other non-hub members, so its
   text is shuffled once. This resolves most buckets to a single cluster. Rounds repeat while the
   remaining work is too expensive and they still make progress.
3. If it is still too expensive, members that share too few word bigrams with all other clusters to
   align with any are pruned. This empties the large buckets of texts that only share a template.
4. The rest is compared exhaustively, in tiles of bounded size. A tile aligns only texts that share
   a signature, and skips a cluster once a text is linked to it.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.similarity import SimilarityConfig, labelled_kmers
from wardflow.llm.words import Words, offsets, slice_text_batches
from wardflow.operators.components import component_labels
from wardflow.operators.joins import lookup_join, bloom_filter_by_key
from wardflow.session import get_shuffle_partitions, temporary_defaults
from wardflow.workspace import materialize, materialize_measured, release

STRIP_WORDS = 1 << 16

# Added to each document's word count when sizing strips, to bound the number of pairs per tile.
_DOCUMENT_OVERHEAD_WORDS = 512
# All-pairs comparison is affordable once unresolved members average at most this many tiles each.
_MAX_REPLICATION_FACTOR = 3
_VALUES_PER_CHUNK = 4096
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    strip_words: int = STRIP_WORDS
) -> DataFrame:
    """Map each `doc_id` to a `class_id`: the smallest id among its transitive near duplicates.

    Texts are tokenized on ASCII whitespace and compared case-insensitively. Texts with the same
    words always share a cluster, as do all null or blank texts. Texts are sketched and aligned in
    full, whatever their length. Rows with the same id count as one document, represented by the
    text with the lowest hash. Rows with a null id are dropped, other columns are ignored, and an
    empty input gives no rows. `strip_words` bounds per-task memory and never changes the result.
    """
    return _compute_clusters(docs, similarity, strip_words).drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row of each cluster's lowest `doc_id`, plus all rows with a null id."""
    clusters = _compute_clusters(docs, similarity, STRIP_WORDS)
    # Materialize the ids so Spark can tell if they are small enough to avoid shuffling the texts.
    affected_ids = materialize(
        clusters.filter("doc_id <> class_id OR n_rows > 1").select("doc_id")
    )
    repeated_ids = clusters.filter("doc_id = class_id AND n_rows > 1").select("doc_id")
    repeated_ids, metrics = materialize_measured(repeated_ids, ids=F.count("*"))
    release(clusters)

    rows = docs.select(
        "doc_id", _text_hash().alias("variant"), F.struct("*").alias("row")
    )
    unaffected_df = rows.join(affected_ids, "doc_id", "left_anti").select("row.*")
    if not metrics["ids"]:
        return unaffected_df
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("variant"))
    deduplicated_df = (
        rows.join(repeated_ids, "doc_id")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return unaffected_df.union(deduplicated_df.select("row.*"))


def _compute_clusters(
    docs: DataFrame, similarity: SimilarityConfig, strip_words: int
) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"), _text_hash().alias("variant"), "text"
    )
    texts = texts.filter(F.col("doc_id").isNotNull())
    with temporary_defaults(docs.sparkSession, _SMALL_BATCH_CONF):
        sketches = _compute_sketches(texts, similarity)
        first_doc = F.min(F.struct("doc_id", "variant", "n_words", "signatures")).alias(
            "first"
        )
        unique_docs = materialize(
            sketches.groupBy("digest").agg(first_doc).select("digest", "first.*")
        )
        labels = _label_candidates(unique_docs, texts, similarity, strip_words)

    cluster_ids = labels.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    clusters = unique_docs.join(
        lookup_join(labels, cluster_ids, "label"), "doc_id", "left"
    )
    clusters = clusters.select(
        "digest", F.coalesce("class_id", "doc_id").alias("class_id")
    )
    result = materialize(
        lookup_join(sketches, clusters, "digest").select("doc_id", "class_id", "n_rows")
    )
    release(sketches, unique_docs, labels)
    return result


def _text_hash() -> Column:
    return F.xxhash64("text")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches = texts.mapInArrow(
        partial(_sketch_batches, similarity=similarity),
        "doc_id long, variant long, digest binary, n_words long, signatures array<long>",
    )
    representative = F.min(F.struct(sketches.columns[1:])).alias("standing")
    by_id = sketches.groupBy("doc_id").agg(representative, F.count("*").alias("n_rows"))
    return materialize(by_id.select("doc_id", "n_rows", "standing.*"))


def _label_candidates(
    unique_docs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    strip_words: int,
) -> DataFrame:
    """Assign a cluster `label` to each `doc_id` that shares a bucket with another document."""
    doc_buckets = unique_docs.select("doc_id", F.explode("signatures").alias("bucket"))
    shared_buckets = doc_buckets.groupBy("bucket").count().filter("count > 1")
    members = materialize(
        lookup_join(doc_buckets, shared_buckets, "bucket", "left_semi")
    )
    # The fraction of a strip that a text fills. Decimal sums are deterministic across task retries.
    weight = F.least(
        (F.col("n_words") + _DOCUMENT_OVERHEAD_WORDS) / strip_words, F.lit(1)
    )
    initial_cols = {"label": F.col("doc_id"), "weight": weight.cast("decimal(8, 7)")}
    candidates = unique_docs.join(
        members.select("doc_id").distinct(), "doc_id"
    ).withColumns(initial_cols)
    labels = materialize(candidates.select("doc_id", "variant", *initial_cols))
    join_keys = ["doc_id", "variant"]
    texts = bloom_filter_by_key(texts, labels, "doc_id").join(
        labels.select(join_keys), join_keys
    )
    texts = materialize(texts.dropDuplicates(join_keys).drop("variant"))

    unresolved = materialize(_get_unresolved_members(members, labels))
    prev_n_non_hub = math.inf
    for seed in count():
        links = _find_links_in_tiles(
            _assign_anchor_tiles(unresolved, seed), texts, similarity
        )
        labels = _merge_labels(labels, links)
        release(unresolved)
        unresolved = materialize(_get_unresolved_members(members, labels))
        n_non_hub, is_affordable = _estimate_remaining_work(unresolved)
        if is_affordable or n_non_hub > prev_n_non_hub / 2:
            break
        prev_n_non_hub = n_non_hub

    if n_non_hub:
        remaining = _merge_buckets_by_hub(unresolved)
        remaining = (
            remaining
            if is_affordable
            else _filter_by_bigram_overlap(remaining, texts, similarity)
        )
        labels = _merge_labels(
            labels,
            _find_links_in_tiles(_assign_all_pairs_tiles(remaining), texts, similarity),
        )
    release(members, texts, unresolved)
    return labels


def _get_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters, each with its bucket's `lead`.

    The `lead` struct describes the bucket's largest cluster: its `label`, its lowest `doc_id` in
    the bucket as `anchor`, and its negated size as `rank`, so that larger clusters sort first.
    """
    labelled_members = members.join(labels.drop("variant"), "doc_id")
    lead = F.struct(
        (-F.count("*")).alias("rank"), F.min("doc_id").alias("anchor"), "label"
    )
    bucket_leads = (
        labelled_members.groupBy("bucket", "label")
        .agg(lead.alias("lead"))
        .groupBy("bucket")
        .agg(F.min("lead").alias("lead"), F.count("*").alias("n_classes"))
        .filter("n_classes > 1")
    )
    return (
        lookup_join(labelled_members, bucket_leads, "bucket")
        .select("doc_id", "label", "weight", "lead")
        .distinct()
    )


def _merge_buckets_by_hub(unresolved: DataFrame) -> DataFrame:
    """Merge buckets that have the same largest cluster (`hub`), since they overlap heavily."""
    return unresolved.withColumn("hub", F.col("lead.label")).drop("lead").distinct()


def _is_outside_hub() -> Column:
    return F.col("label") != F.col("hub")


def _count_strips(members: DataFrame) -> DataFrame:
    """Count the strips per `hub` for non-hub members (`n_outer`) and hub members (`n_inner`)."""

    def count_strips_where(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0))).cast(
            "long"
        )

    return members.groupBy("hub").agg(
        count_strips_where(_is_outside_hub()).alias("n_outer"),
        count_strips_where(~_is_outside_hub()).alias("n_inner"),
        F.count_if(_is_outside_hub()).alias("n_strays"),
    )


def _estimate_remaining_work(unresolved: DataFrame) -> tuple[int, bool]:
    """Return the non-hub member count and whether `_assign_all_pairs_tiles` has low replication."""
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    replication = F.sum(n_outer * (n_outer + 2.0 * n_inner)) / F.sum(n_outer + n_inner)
    n_non_hub, n_copies = (
        _count_strips(_merge_buckets_by_hub(unresolved))
        .agg(F.sum("n_strays"), replication)
        .first()
    )
    return (n_non_hub, n_copies <= _MAX_REPLICATION_FACTOR) if n_non_hub else (0, True)


def _assign_anchor_tiles(unresolved: DataFrame, seed: int) -> DataFrame:
    """Hash each non-hub member to one `tile`, with the anchor of the largest hub in its buckets."""
    non_hub = unresolved.filter("label <> lead.label").groupBy(
        "doc_id", "label", "weight"
    )
    non_hub = non_hub.agg(F.min("lead").dropFields("rank").alias("lead"))
    anchors = non_hub.groupBy("lead").agg(
        F.ceil(F.sum("weight")).cast("long").alias("n_strips")
    )
    strip = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("n_strips")).alias("strip")
    assignments = lookup_join(non_hub, anchors, "lead").select(
        "doc_id", "label", "lead.anchor", strip
    )
    all_strips = F.explode(F.sequence(F.lit(0), F.col("n_strips") - 1))
    assignments = assignments.union(
        anchors.select("lead.anchor", "lead.label", "lead.anchor", all_strips)
    )
    return assignments.select(
        "doc_id", "label", F.array("anchor", "strip").alias("tile")
    )


def _assign_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Assign a common `tile` to every pair with the same `hub`, unless both are in the hub cluster.

    Members are hashed to strips, with negative ids for the hub cluster. A tile is a pair of strips.
    """
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    doc_hash = F.xxhash64("doc_id")
    strip = F.when(_is_outside_hub(), F.pmod(doc_hash, n_outer)).otherwise(
        -1 - F.pmod(doc_hash, n_inner)
    )
    partner_strips = F.sequence(
        F.when(_is_outside_hub(), -n_inner).otherwise(0), n_outer - 1
    )
    tile = F.array("hub", F.least("strip", "partner"), F.greatest("strip", "partner"))
    return (
        lookup_join(members, _count_strips(members).filter("n_strays > 0"), "hub")
        .select("*", strip.alias("strip"), F.explode(partner_strips).alias("partner"))
        .select("doc_id", "label", tile.alias("tile"))
    )


def _filter_by_bigram_overlap(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough word bigrams with other clusters to have a match in one."""
    labelled_texts = texts.join(members.select("doc_id", "label").distinct(), "doc_id")
    bigrams = materialize(
        labelled_texts.mapInArrow(
            _extract_bigrams, "doc_id long, label long, pair long"
        )
    )
    bigram_flags = bigrams.groupBy("pair").agg(
        (F.min("label") < F.max("label")).alias("is_shared")
    )
    counts = (
        lookup_join(bigrams, bigram_flags.filter("is_shared"), "pair", "left")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_pairs"), F.count("is_shared").alias("n_shared"))
    )
    eligible_docs = counts.filter(
        F.col("n_shared") >= similarity.fewest_shared(F.col("n_pairs") + 1, 2)
    )
    candidates = materialize(members.join(eligible_docs, "doc_id", "left_semi"))
    release(bigrams)
    return candidates


def _find_links_in_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return (
        tiles.join(texts, "doc_id")
        # Fix the partition count, since AQE cannot estimate the cost of aligning near duplicates.
        .repartition(get_shuffle_partitions(texts.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda members: _link_tile(members, similarity), "one long, other long"
        )
    )


def _merge_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Relabel documents so that each connected component of `links` has a single label."""
    components = component_labels(links)
    joined_df = labels.join(components.toDF("label", "merged"), "label", "left")
    result = materialize(
        joined_df.withColumn("label", F.coalesce("merged", "label")).drop("merged")
    )
    release(labels, components)
    return result


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    return Words.split(pc.utf8_lower(texts)).names_by_text()


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = _hash_words(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "variant": batch["variant"],
                "digest": [xxhash.xxh3_128_digest(words.tobytes()) for words in texts],
                "n_words": [*map(len, texts)],
                "signatures": [
                    similarity.sketch(words).view(np.int64) for words in texts
                ],
            }
        )


def _extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        bigrams = [labelled_kmers(words, 2) for words in _hash_words(batch["text"])]
        rows = batch.select(["doc_id", "label"]).take(_parent_indices(bigrams))
        yield rows.append_column(
            "pair", pa.array(np.concatenate(bigrams).view(np.int64))
        )


def _link_tile(members: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Link each label in a tile to the smallest label in its near-duplicate connected component."""
    texts = _hash_words(members["text"].combine_chunks())
    labels = members["label"].to_numpy()
    sizes = np.array([*map(len, texts)])
    is_candidate = (
        _pairwise_intersection_sizes([similarity.sketch(words) for words in texts]) > 0
    )
    shared_words = _pairwise_intersection_sizes(
        [labelled_kmers(words, 1) for words in texts]
    )
    is_candidate &= shared_words >= similarity.fewest_shared(
        np.maximum.outer(sizes, sizes), 1
    )

    components = labels.copy()
    for i, candidate_mask in enumerate(np.triu(is_candidate)):
        for j in np.flatnonzero(candidate_mask & (components != components[i])):
            if components[j] != components[i] and similarity.aligned(
                texts[i], texts[j]
            ):
                low, high = sorted(components[[i, j]])
                components[components == high] = low
    return pa.table(
        {"one": labels[labels != components], "other": components[labels != components]}
    )


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every two different `sets` by incidence matrix products."""
    _, value_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[value_ids] > 1
    n_shared = np.count_nonzero(counts > 1)
    rows = _parent_indices(sets)[is_shared]
    columns = offsets(counts > 1)[value_ids[is_shared]]
    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, n_shared, _VALUES_PER_CHUNK):
        in_chunk = (columns >= start) & (columns < start + _VALUES_PER_CHUNK)
        incidence = np.zeros(
            (len(sets), min(_VALUES_PER_CHUNK, n_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes


def _parent_indices(sets: list[np.ndarray]) -> np.ndarray:
    return np.repeat(np.arange(len(sets)), [*map(len, sets)])
