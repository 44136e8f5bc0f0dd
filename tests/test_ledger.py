"""Tests for ledgers and versioned outputs with interrupted writes, concurrent writers and new sessions."""

from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import (
    row_multiset,
    unregister_database,
    create_df,
    get_local_path,
    stopped_at_write,
)
from wardflow.errors import ConcurrentWriteError
from wardflow.schemas import DEPARTMENTS
from wardflow.sources import editions, files
from wardflow.sources.catalog import Buckets, Namespace
from wardflow.sources.database import Database
from wardflow.sources.ledger import Ledger, Section

SCHEMA = DEPARTMENTS.schema
SECTIONS = [Section("wards", SCHEMA, key="department_id"), Section("log", SCHEMA)]


def opened(home, n_buckets=1):
    return Ledger(home, "book", SECTIONS, n_buckets)


def rows(home, *ids):
    return create_df(
        home.spark, DEPARTMENTS, [(department_id, None) for department_id in ids]
    )


def get_visible_ids(home):
    """Return the sorted IDs visible to SQL readers in the `wards` and `log` views."""
    return [
        sorted(row[0] for row in home.read(name).collect()) for name in ("wards", "log")
    ]


@pytest.mark.parametrize("n_buckets", [1, 4])
def test_sections_are_committed_atomically(home, n_buckets):
    initial_files = home.store_table("wards", rows(home, 1)).inputFiles()
    updates = {"wards": rows(home, 2), "log": rows(home, 3, 3)}
    with stopped_at_write(get_local_path(home)):
        opened(home, n_buckets).post(updates)
    assert get_visible_ids(home) == [[1], []]

    opened(home).post(updates)
    unregister_database(home)
    reopened_ledger = opened(Database.create(home.spark, home.name))
    assert get_visible_ids(home) == [[1, 2], [3, 3]] and reopened_ledger.runs() == [2]
    assert reopened_ledger.buckets == (Buckets("key", 4) if n_buckets > 1 else None)
    assert home.read("opening_wards").inputFiles() == initial_files


def test_overwrite_is_not_visible_until_views_are_updated(home):
    home.store_table("wards", rows(home, 1))
    ledger = opened(home)
    ledger.post({"wards": rows(home, 2), "log": rows(home, 2)})
    with patch.object(Namespace, "define_view", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            ledger.post({"log": rows(home, 3)}, replace={"wards": rows(home, 3)})
    assert ledger.runs() == [1, 2] and get_visible_ids(home) == [[1, 2], [2]]
    opened(home).post({"wards": rows(home, 4)})
    assert get_visible_ids(home) == [[3, 4], [2, 3]]


def test_truncated_section_stays_empty_in_new_session(home):
    home.store_table("wards", rows(home, 1))
    opened(home).post(replace={"wards": rows(home), "log": rows(home)})
    unregister_database(home)
    opened(Database.create(home.spark, home.name))
    assert get_visible_ids(home) == [[], []]


def test_stale_writer_raises_concurrent_write_error(home):
    stale_writer = opened(home)
    winning_writer = opened(home)
    winning_writer.post({"wards": rows(home, 1), "log": rows(home)})
    with pytest.raises(ConcurrentWriteError):
        stale_writer.post(replace={"wards": rows(home, 2)})
    assert get_visible_ids(home) == [[1], []]


def test_cleanup_only_deletes_directories_written_by_current_process(home):
    ledger = opened(home)
    with patch.object(files, "note_as_own"):
        ledger.post(replace={"wards": rows(home, 1)})
    for department_id in (2, 3, 4):
        ledger.post(
            {"log": rows(home, department_id)},
            replace={"wards": rows(home, department_id)},
        )
    retained_runs = sorted(
        path.parts[-3] for path in get_local_path(home).rglob("section=wards")
    )
    assert retained_runs == ["run=1", "run=3", "run=4"] and get_visible_ids(home) == [
        [4],
        [2, 3, 4],
    ]
    assert [Path(directory).parts[-3] for directory in ledger.outdated_folders()] == [
        "run=1"
    ]


def test_reads_latest_committed_version_and_expires_old_versions(spark, tmp_path):
    for n_rows in (1, 2, 3):
        editions.write_edition(spark.range(n_rows), str(tmp_path))
    with stopped_at_write(tmp_path):
        editions.write_edition(spark.range(4), str(tmp_path))
    assert row_multiset(
        editions.read_latest_version(spark, str(tmp_path))
    ) == row_multiset(spark.range(3))
    assert sorted(path.name[-1] for path in tmp_path.iterdir()) == ["2", "3", "4"]
    with pytest.raises(FileNotFoundError):
        editions.read_latest_version(spark, str(tmp_path / "other"))


def test_new_session_restores_tables_with_their_bucketing(home):
    buckets = Buckets("department_id", 2)
    home.store_table("wards", rows(home, 1), buckets)
    home.store_table("wards", rows(home, 2, 3))
    unregister_database(home)
    reopened_db = Database.create(home.spark, location=home.location)
    assert row_multiset(reopened_db.read("wards")) == row_multiset(rows(home, 2, 3))
    assert reopened_db.buckets_of("wards") == buckets
