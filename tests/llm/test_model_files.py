"""Tests that a saved model reproduces the fitted model's results, even on an unlabelled corpus."""

import numpy as np
import pytest

from tests.llm.support import write_corpus
from tests.support import row_multiset
from wardflow.llm import jobs, model_files, tables
from wardflow.llm.pii import PiiModel
from wardflow.llm.quality import QualityModel
from wardflow.llm.trees import fit_boosted_trees


@pytest.mark.parametrize("job", [jobs.identify_languages, jobs.score_quality])
def test_job_reuses_saved_model(spark, small_tables, tmp_path, job):
    model_file = str(tmp_path / "models" / "model.json")
    rows = (
        tables.read(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    unlabelled_dir = write_corpus(
        spark, tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    expected = row_multiset(job(spark, small_tables, model_file=model_file))
    assert row_multiset(job(spark, unlabelled_dir, model_file=model_file)) == expected


def test_model_file_round_trips_and_rejects_overwrite_or_wrong_type(spark, tmp_path):
    features = np.random.default_rng(0).normal(size=(2, 100))
    trees = fit_boosted_trees(
        features, (features.prod(axis=0) > 0) * 1.0, n_trees=3, depth=3, rate=0.5
    )
    model = PiiModel(tuple(trees), 1.1, -0.2, {"card": 0.35})
    path = str(tmp_path / "pii.json")
    model_files.save(spark, model, path)
    assert repr(model_files.load(spark, PiiModel, path)) == repr(model)
    with pytest.raises(FileExistsError):
        model_files.save(spark, model, path)
    with pytest.raises(ValueError, match="holds no QualityModel"):
        model_files.load(spark, QualityModel, path)
