"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a session, the previous stage's output, and the input directory that contains the
labels and benchmark items. All stages except the last preserve their input columns. Every stage
processes the full text without truncation and returns empty output for empty input. Other columns
are never read or modified, regardless of their names, unless the stage documents otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import bpe, jobs, stages
from wardflow.llm.decontamination import drop_contaminated
from wardflow.llm.near_duplicates import drop_near_duplicates
from wardflow.llm.pii import PiiModel
from wardflow.sources.parquet import write_folder
from wardflow.workspace import new_folder_path, release


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labelled documents in `sf_dir`.

    Null text is scored as an empty string, and the threshold is inclusive. Rows are scored on
    text alone, so duplicate rows and null ids get no special handling.
    """
    return jobs.fit_quality_model(spark, sf_dir).keep_acceptable(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null and blank texts form one cluster. Rows that share an id are reduced to one, and all rows
    with a null id are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`.

    Null and empty texts never match. Rows that share an id, including a null id, are kept or
    dropped together.
    """
    return drop_contaminated(docs, jobs.list_benchmark_items(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute `n_chars`.

    No rows are dropped, and null text stays null. Overlapping spans merge into one placeholder.
    """
    redacted = PiiModel.from_made_up_examples(spark).redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each `doc_id` with its token `ids`, their `decoded` text, and `n_tokens`.

    Emits one row per input row, even for null or duplicate ids. Null or blank text has no tokens.
    """
    vocabulary = bpe.Vocabulary.load()
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary, within="block")
    return decoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    location: str | None = None,
    work_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and write the result to a new `location`.

    Each stage's output is materialized as Parquet and deleted once the next one is written. If
    `work_dir` is set, the outputs are kept there as checkpoints, and an interrupted run resumes
    from the latest one.
    """
    *upstream_stages, (_, final_stage) = STAGES
    if work_dir:
        docs = stages.run_stages_with_checkpoints(
            spark, upstream_stages, sf_dir, work_dir
        )
    else:
        docs = stages.run_stages(spark, upstream_stages, sf_dir)
    result = write_folder(
        final_stage(spark, docs, sf_dir), location or new_folder_path(spark, "corpus")
    )
    release(docs)
    return result
