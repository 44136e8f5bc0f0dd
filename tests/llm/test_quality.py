"""Tests for the quality rule ensemble: held-out accuracy, sparsity and Spark/NumPy parity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_prose,
    runs_without_python,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import row_multiset, create_df
from wardflow.llm import jobs, tables, trees
from wardflow.llm.quality import QualityModel, statistics

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed):
    """Generate one repeated word for odd seeds, or all-caps text full of "!!" for even seeds."""
    clean_words = generate_prose(seed, 20 + seed).split()
    return (
        " ".join(clean_words[:1] * 80) if seed % 2 else "!! ".join(clean_words).upper()
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = create_docs_df(
        spark,
        [
            generate_low_quality_text(n) if n % 3 == 0 else generate_prose(n, 20 + n)
            for n in range(150)
        ],
    )
    labels = [
        *((n, int(n % 3 > 0)) for n in range(150)),
        (1, 1),
        (None, 0),
        (5, None),
        (999, 0),
    ]
    docs = with_conflicting_columns(docs.union(docs.filter("doc_id < 9")), "quality")
    return QualityModel.fit(docs, create_df(spark, LABELS_SCHEMA, labels))


def test_held_out_accuracy(spark, medium_tables):
    scored_df = jobs.score_quality(spark, medium_tables)
    held_out_df = scored_df.filter("held_out").join(
        tables.read(spark, medium_tables, "labels"), "doc_id"
    )
    assert (
        np.mean([row.predicted == row.quality for row in held_out_df.collect()]) >= 0.97
    )
    assert runs_without_python(scored_df)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents = [(n, generate_prose(n, 30), None, None, None) for n in range(40)]

    def score_with_labels(labels):
        data_dir = write_corpus(spark, tmp_path, documents=documents, labels=labels)
        return jobs.score_quality(spark, data_dir).collect()

    labels = [(row.doc_id, 0, 0) for row in score_with_labels([]) if row.held_out]
    assert labels and {row.score for row in score_with_labels(labels)} == {0.5}


def test_sparse_model_filters_unseen_low_quality_texts(spark, model):
    docs = create_docs_df(
        spark,
        [
            generate_prose(900, 80),
            generate_low_quality_text(201),
            generate_low_quality_text(202),
            generate_prose(901, 20_000),
        ],
    )
    assert [row.doc_id for row in model.keep_acceptable(docs).collect()] == [0, 3]
    assert 1 <= len(model.rules) <= 12
    assert len(model.describe().splitlines()) == len(model.rules) + 1


def test_duplicate_and_unmatched_labels_do_not_affect_training_sample(spark):
    docs = create_docs_df(
        spark,
        [
            generate_low_quality_text(n) if n % 3 == 0 else generate_prose(n, 20 + n)
            for n in range(60)
        ],
    )
    labels = [(n, int(n % 3 > 0)) for n in range(60)]
    dirty_labels = [*labels, *labels[:20] * 50, *((n, 1) for n in range(1000, 3000))]
    expected_model, actual_model = (
        QualityModel.fit(docs, create_df(spark, LABELS_SCHEMA, rows), max_rows=40)
        for rows in (labels, dirty_labels)
    )
    assert expected_model.rules and expected_model == actual_model


def test_statistics_match_hand_computed_values(spark):
    docs = create_docs_df(spark, ["Ab cd.\nAb cd.\n\n12 #$%&", None])
    stats_df = docs.select(statistics(F.col("text")))
    lexical_diversity = np.log(5) / np.log(7)
    assert [tuple(values) for (values,) in stats_df.collect()] == [
        pytest.approx(
            (
                6,
                22 / 6,
                2,
                lexical_diversity,
                5 / 6,
                2 / 3,
                2 / 3,
                2 / 22,
                2 / 22,
                4 / 22,
                2 / 6,
            )
        ),
        (0,) * 11,
    ]


def test_compiled_rules_match_numpy_on_edge_cases(spark, model):
    docs = with_conflicting_columns(
        create_docs_df(spark, [*EDGE_CASE_TEXTS, "", generate_low_quality_text(4)]),
        "score",
        "predicted",
    )
    for row in (
        model.score(docs).withColumn("values", statistics(F.col("text"))).collect()
    ):
        matched_weights = (
            w
            for rule, w in model.rules
            if all(condition.holds(row["values"]) for condition in rule)
        )
        assert row.score == pytest.approx(
            trees.sigmoid(model.intercept + sum(matched_weights))
        )
        assert row.predicted == (row.score >= 0.3)
    assert model.score(create_docs_df(spark, [])).isEmpty()


def test_trees_learn_feature_interaction_and_compile_to_sql(spark):
    features = np.random.default_rng(0).integers(10, size=(2, 400))
    labels = ((features[0] > 2) & (features[1] <= 6)).astype(float)
    ensemble = trees.fit_boosted_trees(features, labels, n_trees=5, depth=2, rate=0.5)
    log_odds = sum(tree.predict(features) for tree in ensemble)
    assert np.array_equal(log_odds > 0, labels)

    features_df = create_df(
        spark, "features array<int>", [(pair,) for pair in features.T.tolist()]
    )
    log_odds_df = features_df.selectExpr(
        " + ".join(tree.sql("features") for tree in ensemble)
    )
    assert row_multiset(log_odds_df) == row_multiset([(value,) for value in log_odds])
