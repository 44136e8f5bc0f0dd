"""Tests for splitting a file backlog into ordered micro-batches and buffering entries by watermark.

All dosage requests (calls) and medication updates (edits) here are synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    append_parquet_file,
    row_multiset,
    unregister_database,
    write_inputs,
)
from wardflow.jobs import streams
from wardflow.schemas import DOSAGE_REQUESTS
from wardflow.streaming.feed import (
    run_available_now,
    process_in_deliveries,
    read_order_key_stream,
)
from wardflow.streaming.sinks import foreach_batch_sink

START = datetime(2024, 5, 1)
WAIT = timedelta(minutes=45)
STOCK = [(1, "Testol", 20), (2, "Mockazine", None), (3, "tonic", 4)]


def collect_micro_batches(spark, base_dir, ids_per_file):
    """Return the request IDs and input files of each micro-batch, sized to about one file."""
    table_path = base_dir / "100% of calls" / "dosage_requests.parquet"
    for ids in ids_per_file:
        append_parquet_file(
            table_path,
            DOSAGE_REQUESTS,
            [(request_id, 1, 1, None) for request_id in ids],
        )
    batch_bytes = max(file.stat().st_size for file in table_path.iterdir())
    batches = []

    def record_batch(batch_df):
        batches.append(
            (
                sorted(row.request_id for row in batch_df.collect()),
                batch_df.inputFiles(),
            )
        )

    def process_backlog(order_keys_df):
        process_in_deliveries(
            order_keys_df,
            spark,
            [DOSAGE_REQUESTS],
            "request_id",
            record_batch,
            batch_bytes,
        )

    stream = read_order_key_stream(
        spark, str(table_path.parent), [DOSAGE_REQUESTS], "request_id"
    )
    run_available_now(
        foreach_batch_sink(stream, str(base_dir), "test", process_backlog)
    )
    return batches


def test_ordered_files_are_read_in_place_with_file_pruning(spark, tmp_path):
    batches = collect_micro_batches(
        spark, tmp_path, [range(start, start + 50) for start in range(250, -1, -50)]
    )
    assert len(batches) == 6 and [
        request_id for ids, _ in batches for request_id in ids
    ] == list(range(300))
    assert all(
        len(input_files) <= 2 and "dosage_requests" in input_files[0]
        for _, input_files in batches
    )


def test_unordered_files_are_sorted_once(spark, tmp_path):
    batches = collect_micro_batches(
        spark, tmp_path, [range(start, 300, 6) for start in range(6)]
    )
    assert len(batches) == 6 and [
        request_id for ids, _ in batches for request_id in ids
    ] == list(range(300))
    assert (
        len({Path(file).parent for _, input_files in batches for file in input_files})
        == 1
    )
    assert "intermediate" in batches[0][1][0]


def test_backlog_is_committed_in_multiple_runs_by_default(spark, small_tables, home):
    streams.stream_dispense(spark, small_tables, database=home.name)
    assert home.stock_ledger().runs() == [1, 2, 3]


@pytest.fixture(scope="module")
def arrivals():
    """Return (arrival_id, kind, entry_id, medication_id, units, event_time) rows in arrival order.

    The edit stream is idle for part of the range.
    """
    rng, rows = random.Random(7), []
    for arrival_id in range(400):
        for kind, probability in (
            ("edit", 0 if 150 < arrival_id < 260 else 0.3),
            ("call", 0.9),
        ):
            if rng.random() < probability:
                entry_id = arrival_id - rng.choice([0, 0, 0, 1, 2, 9, 60])
                event_time = START + timedelta(
                    minutes=15 * (entry_id // 2 + rng.randint(-3, 3))
                )
                units = rng.choice(
                    [*range(-3, 9), 30, 30, None] if arrival_id % 7 else [1]
                )
                medication_id = rng.choice([1, 1, 1, 2, 3, 4, 5 + arrival_id // 9])
                if kind == "call":
                    event_time = rng.choice([event_time] * 9 + [None])
                    medication_id = rng.choice([medication_id] * 19 + [None])
                rows.append(
                    (arrival_id, kind, entry_id, medication_id, units, event_time)
                )
    return rows


def reference_process_arrivals(arrivals):
    """Process arrivals sequentially and return the expected outcomes, closing stock and audit rows."""
    stock = {
        medication_id: [name, dosage, None] for medication_id, name, dosage in STOCK
    }
    seen_keys, max_event_times, pending, outcomes, audit_rows = set(), {}, [], [], []

    def apply_entries(entries, release_id):
        entries.sort(key=lambda e: (e[0] or datetime.min, e[2] == "call", e[1]))
        for _, arrival_id, kind, entry_id, medication_id, units, event_time in entries:
            name, before, version = stock.get(medication_id, [None] * 3)
            if kind == "edit":
                status = "stale" if version is not None and version > entry_id else "ok"
                if status == "ok":
                    stock[medication_id] = [f"Name {entry_id}", units, entry_id]
            elif medication_id not in stock:
                status = "not_found"
            elif before is None or (units is not None and before < units):
                status = "insufficient"
            else:
                status, stock[medication_id][1] = "ok", (
                    None if units is None else before - units
                )
            after = stock.get(medication_id, [None] * 3)[1]
            outcomes.append(
                (
                    kind,
                    entry_id,
                    arrival_id,
                    medication_id,
                    release_id,
                    status,
                    before,
                    after,
                )
            )
            if None not in (before, after) and before != after:
                audit_rows.append(
                    (medication_id, name, before, after, event_time, kind, entry_id)
                )

    for current_arrival_id in sorted({row[0] for row in arrivals}):
        for row in (
            row
            for row in arrivals
            if row[0] == current_arrival_id and row[1:3] not in seen_keys
        ):
            _, kind, _, medication_id, _, event_time = row
            seen_keys.add(row[1:3])
            if event_time:
                max_event_times[kind, medication_id] = max(
                    event_time, max_event_times.get((kind, medication_id), event_time)
                )
            pending.append((max_event_times.get((kind, medication_id)), *row))
        watermark = min(
            max(
                (
                    max_time
                    for key, max_time in max_event_times.items()
                    if key[0] == kind
                ),
                default=datetime.min,
            )
            for kind in ("edit", "call")
        )
        ready = [
            entry for entry in pending if not entry[0] or entry[0] + WAIT <= watermark
        ]
        pending = [entry for entry in pending if entry not in ready]
        apply_entries(ready, current_arrival_id)
    apply_entries(pending, None)
    return (
        outcomes,
        [(medication_id, *row[:2]) for medication_id, row in stock.items()],
        audit_rows,
    )


def test_buffered_entries_persist_across_sessions_and_flush_at_end_of_input(
    spark, home, tmp_path, arrivals
):
    outcomes, closing_stock, audit_rows = reference_process_arrivals(arrivals)
    assert {row[5] for row in outcomes} == {"ok", "stale", "insufficient", "not_found"}
    data_dir = write_inputs(tmp_path / "inputs", medications=STOCK)
    for start, end in ((0, 200), (200, 400)):
        batch = [row for row in arrivals if start <= row[0] < end]
        write_inputs(
            data_dir,
            request_arrivals=[(row[0], *row[2:]) for row in batch if row[1] == "call"],
            update_arrivals=[
                (row[0], *row[2:4], f"Name {row[2]}", *row[4:])
                for row in batch
                if row[1] == "edit"
            ],
        )
        result_df = streams.stream_operate_pharmacy(
            spark, data_dir, wait_minutes=45, database=home.name
        )
        assert row_multiset(result_df) == row_multiset(
            [row for row in outcomes if row[4] is not None and row[4] < end]
        )
        unregister_database(home)

    final_df = streams.stream_operate_pharmacy(
        spark, data_dir, input_ended=True, database=home.name
    )
    assert row_multiset(final_df) == row_multiset(outcomes) and any(
        row[4] is None for row in outcomes
    )
    assert row_multiset(home.read("medications")) == row_multiset(closing_stock)
    assert row_multiset(home.read("medication_changes")) == row_multiset(audit_rows)
