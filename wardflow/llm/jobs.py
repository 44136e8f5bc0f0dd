"""Job entry points for the text operators. Each takes a SparkSession and an input directory.

Given a `model_file`, a job loads the model from it if present, or else fits one and saves it there.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import (
    bpe,
    chat,
    conversation_repair,
    decontamination,
    filter_audit,
    fingerprints,
    quality_rules,
    sharding,
    substrings,
    tables,
)
from wardflow.llm.language import LanguageModel
from wardflow.llm.model_files import load_or_fit
from wardflow.llm.near_duplicates import cluster_near_duplicates
from wardflow.llm.pii import PiiModel
from wardflow.llm.quality import QualityModel
from wardflow.llm.sampling import held_out
from wardflow.workspace import new_folder_path


def format_chats(
    spark: SparkSession, data_dir: str, *, train_turn_end: bool = False
) -> DataFrame:
    """Format each conversation as segments with a loss mask, and validate its role order."""
    template = chat.Template(train_turn_end=train_turn_end)
    return chat.format_conversations(
        tables.read(spark, data_dir, "conversations"), template
    )


def repair_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's role order at minimum edit cost, and list the edits applied."""
    parts = conversation_repair.repair_conversations(
        tables.read(spark, data_dir, "conversations")
    )
    return parts.select("conv_id", "part", "repaired", "audit", "cost")


def identify_languages(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Train a language classifier on 80% of the documents, and predict the language of all."""
    docs = tables.read(spark, data_dir, "documents")
    train_docs = docs.filter(~held_out()).select("doc_id", "text", "lang")
    model = load_or_fit(
        spark, LanguageModel, model_file, lambda: LanguageModel.fit(train_docs)
    )
    return model.identify(docs).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = tables.read(spark, data_dir, "labels").filter(~held_out())
    return QualityModel.fit(tables.read(spark, data_dir, "documents"), labels)


def score_quality(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Score each document's quality and predict whether to keep it."""
    model = load_or_fit(
        spark, QualityModel, model_file, lambda: fit_quality_model(spark, data_dir)
    )
    scored = model.score(tables.read(spark, data_dir, "documents"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word, symbol and repetition counts per document, and list the rules it fails."""
    evaluated = quality_rules.evaluate_rules(tables.read(spark, data_dir, "documents"))
    base_rules = F.lit([rule.name for rule in quality_rules.BASE_RULES])
    return evaluated.select("doc_id", "verdict.*").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def audit_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per source what each of the five standard filters removes in every filter order."""
    failures = filter_audit.evaluate_standard_filters(
        tables.read(spark, data_dir, "documents")
    )
    label_exprs = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    labels = tables.read(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        *(F.bool_or(expr).alias(name) for name, expr in label_exprs.items())
    )
    return filter_audit.audit_filters(
        failures.join(labels, "doc_id", "left"),
        {letter: F.col(letter) for letter in "ABCDE"},
        "part",
        {name: F.col(name) for name in label_exprs},
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and hash the remaining text."""
    deduplicated = substrings.remove_repeats(tables.read(spark, data_dir, "documents"))
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(single_spaced, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint and use it to estimate the distinct shingle count."""
    sketcher = fingerprints.BottomKSketcher()
    return fingerprints.fingerprint(
        tables.read(spark, data_dir, "documents"), sketcher
    ).select(
        "doc_id",
        fingerprints.to_hex("sketch").alias("fingerprint"),
        sketcher.distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, and flag all but each cluster's representative."""
    clusters = cluster_near_duplicates(tables.read(spark, data_dir, "documents"))
    return clusters.withColumn("is_duplicate", F.col("doc_id") != F.col("class_id"))


def list_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items as question-answer pairs."""
    return decontamination.split_question_answer(
        tables.read(spark, data_dir, "benchmark")
    )


def flag_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the overlap of the best match."""
    docs = tables.read(spark, data_dir, "documents")
    best_match = F.max(F.struct("question_overlap", "answer_overlap", "item_id")).alias(
        "clearest"
    )
    leaks = decontamination.find_leaks(docs, list_benchmark_items(spark, data_dir))
    contaminated = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match
    )
    return docs.join(contaminated, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "clearest.*",
    )


def find_personal_data(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """List each document's PII spans, and count and hash those marked `certain`."""
    detected = _load_or_fit_pii_model(spark, model_file).find(
        tables.read(spark, data_dir, "documents")
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return detected.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Round-trip each document through the BPE tokenizer, and hash its ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer_file)
    encoded = bpe.encode(tables.read(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary, pack_ids=True, within="block").select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    max_bytes: int = sharding.SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-limited shards, and return each document's shard assignment."""
    docs = tables.read(spark, data_dir, "documents")
    written = sharding.write_shards(
        docs, location or new_folder_path(spark, "shards"), max_bytes
    )
    depth = (F.length("shard") - 1).alias("depth")
    return written.select(
        "doc_id", "shard", depth, sharding.estimate_row_bytes().alias("bytes")
    )


def _load_or_fit_pii_model(spark: SparkSession, model_file: str | None) -> PiiModel:
    return load_or_fit(
        spark, PiiModel, model_file, lambda: PiiModel.from_made_up_examples(spark)
    )
