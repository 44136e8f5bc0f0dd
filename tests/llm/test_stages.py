"""Tests that an interrupted run resumes from its last checkpoint unless the inputs have changed."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import write_corpus
from tests.support import row_multiset
from wardflow.llm.stages import run_stages_with_checkpoints


def test_reruns_only_incomplete_or_stale_stages(spark, tmp_path):
    started_stages = []

    def make_filter_stage(name, condition):
        def apply(spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, apply

    def run_pipeline(*stages):
        started_stages.clear()
        output_df = run_stages_with_checkpoints(
            spark, stages, str(tmp_path), str(tmp_path / "work")
        )
        return (
            sorted(
                doc_id
                for (doc_id,) in row_multiset(output_df.select("doc_id")).elements()
            ),
            started_stages,
        )

    def write_documents(count):
        write_corpus(
            spark, tmp_path, documents=[(n, "x", None, None, 1) for n in range(count)]
        )

    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    large_stage = make_filter_stage("large", "doc_id > 0")
    write_documents(6)
    with pytest.raises(Exception, match="stopped for the test"):
        run_pipeline(
            even_stage,
            make_filter_stage("large", F.raise_error("stopped for the test").isNull()),
        )
    assert run_pipeline(even_stage, large_stage) == ([2, 4], ["large"])
    assert run_pipeline(even_stage, large_stage) == ([2, 4], [])
    assert run_pipeline(make_filter_stage("none", "false"), large_stage) == (
        [],
        ["none", "large"],
    )
    write_documents(8)
    assert run_pipeline(even_stage, large_stage) == ([2, 4, 6], ["even", "large"])
