"""Tests for the catalog, delimited text dumps, JDBC and the shared working directory."""

import uuid
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.awkward import LONG_MIN, EDGE_CASE_TEXTS
from tests.support import row_multiset, create_df, create_session_with_conf
from wardflow import workspace
from wardflow.procedures.dump import dump_and_verify, verify_dump
from wardflow.schemas import DEPARTMENTS, DIAGNOSES, NEW_VISITS
from wardflow.sources.database import Database
from wardflow.sources.delimited import read_delimited, write_delimited


class TestCatalog:
    @pytest.fixture
    def database(self, spark, tmp_path):
        database = Database.create(spark, location=str(tmp_path / "clinic's files"))
        database.create_table("bookings", NEW_VISITS.schema)
        return database

    def test_creating_existing_table_preserves_rows_or_raises(self, spark, database):
        database.insert_rows("bookings", spark.range(2), ["patient_id"])
        database.create_table("bookings", NEW_VISITS.schema)
        with pytest.raises(AnalysisException):
            database.create_table("bookings", NEW_VISITS.schema, if_not_exists=False)
        assert database.read("bookings").count() == 2

    def test_insert_accepts_column_subset_in_any_order_and_case(self, spark, database):
        values_df = create_df(spark, "a int, b long", [(30, 7)])
        database.insert_rows("bookings", values_df, ["Visit_Duration", "PATIENT_ID"])
        for invalid_columns in (
            ["visit_duration", "ward"],
            ["patient_id", "Patient_ID"],
            ["patient_id"],
        ):
            with pytest.raises(ValueError):
                database.insert_rows("bookings", values_df, invalid_columns)
        assert row_multiset(database.read("bookings")) == row_multiset([(7, None, 30)])

    def test_table_can_be_overwritten_by_query_on_itself(self, spark, database):
        database.store_table("numbers", spark.range(5))
        database.create_view("seen", f"SELECT * FROM {database.qualified('numbers')}")
        database.store_table("numbers", database.read("numbers").filter("id < 2"))
        assert database.read("seen").count() == 2

    def test_row_counts_exclude_views_and_include_empty_tables(self, spark, database):
        database.store_table("numbers", spark.range(5))
        database.store_table("more", spark.range(5))
        database.create_view("seen", "SELECT 1 AS one")
        spark.range(99).createOrReplaceTempView("numbers")
        assert row_multiset(database.row_counts()) == row_multiset(
            [("bookings", 0), ("more", 5), ("numbers", 5)]
        )
        assert row_multiset(
            Database(spark, database.name).average_row_count()
        ) == row_multiset([(3.3333,)])

    def test_average_row_count_is_null_without_tables(self, spark):
        assert row_multiset(Database.create(spark).average_row_count()) == row_multiset(
            [(None,)]
        )


class TestDelimitedText:
    @settings(max_examples=4, deadline=None, derandomize=True, database=None)
    @given(texts=st.lists(st.text("\\Nebnt0\t\n\r\0\"', ") | st.text(), min_size=50))
    def test_arbitrary_text_round_trips_across_file_splits(self, spark, texts):
        rows = [
            (row_id, value, value)
            for row_id, value in enumerate([*EDGE_CASE_TEXTS, *texts])
        ]
        rows += [(None, None, None), (LONG_MIN, "", "")]
        dump_dir = workspace.new_folder_path(spark, "dump")
        write_delimited(create_df(spark, DIAGNOSES, rows).coalesce(1), dump_dir)
        small_split_session = create_session_with_conf(
            spark, {"spark.sql.files.maxPartitionBytes": "9000"}
        )
        restored_df = read_delimited(small_split_session, dump_dir, DIAGNOSES.schema)
        assert restored_df.rdd.getNumPartitions() > 1
        assert row_multiset(restored_df) == row_multiset(rows)

    # These records are synthetic and intentionally malformed.
    @pytest.mark.parametrize("record", ["x\tname", "1", "1\tname\textra"])
    def test_malformed_record_raises(self, spark, tmp_path, record):
        (tmp_path / "part.csv").write_text(
            f"department_id\tdepartment_name\n{record}\n"
        )
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            read_delimited(spark, str(tmp_path), DEPARTMENTS.schema).collect()

    def test_missing_added_and_changed_rows_are_counted(self, spark, tmp_path):
        original_df = create_df(spark, DEPARTMENTS, [(1, "ab"), (2, ""), (3, None)])
        modified_df = create_df(spark, DEPARTMENTS, [(1, "ab"), (2, None), (4, "new")])
        dump_and_verify(original_df, DEPARTMENTS, str(tmp_path))
        report_df = verify_dump(modified_df, DEPARTMENTS, str(tmp_path))
        assert row_multiset(report_df) == row_multiset([("departments", 3, 1, 1, 2, 3)])


class TestSharedFolder:
    def test_intermediates_are_written_to_checkpoint_dir(self, spark):
        session = Mock(conf={"spark.checkpoint.dir": "hdfs://shared/work/"})
        assert workspace.new_folder_path(session, "x").startswith(
            "hdfs://shared/work/wardflow/x-"
        )
        [file, *_] = workspace.materialize(spark.range(1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file

    def test_cluster_requires_checkpoint_dir(self):
        session = Mock(
            conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
        )
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            workspace.get_shared_root(session)

    def test_context_manager_deletes_only_its_own_intermediates(self, spark):
        def exists(df):
            return Path(df.inputFiles()[0].removeprefix("file://")).exists()

        outer_df = workspace.materialize(spark.range(1))
        with workspace.short_lived_intermediates(spark):
            inner_df = workspace.materialize(outer_df)
            assert exists(inner_df)
        assert exists(outer_df) and not exists(inner_df)

        workspace.release(spark.read.parquet(*outer_df.inputFiles()))
        assert exists(outer_df)
        workspace.release(outer_df)
        assert not exists(outer_df)
