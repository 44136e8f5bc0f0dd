"""Streaming jobs that process all available input and then stop.

Each job streams directly from its input table's files and has its own checkpoint. Rerunning it on
the same location or database processes only newly added files. Jobs that require ordered input
commit a backlog in chunks of about `delivery_bytes` (default: a third of it, capped at 64 GiB).
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans import reports, stock
from wardflow.procedures.database import open_database_with_inputs
from wardflow.procedures.dispensary import WithdrawalProcessor
from wardflow.procedures.formulary import MedicationEditor
from wardflow.procedures.register import PatientLoader
from wardflow.procedures.stockroom import downcast_dosages
from wardflow.procedures.waiting_room import ReorderBuffer
from wardflow.schemas import (
    ARRIVAL_LEDGER_SCHEMA,
    DEPARTMENTS,
    DOSAGE_REQUESTS,
    LEDGER_SCHEMA,
    MEDICATION_UPDATES,
    MEDICATIONS,
    NEW_VISITS,
    PATIENT_INTAKE,
    PATIENTS,
    REQUEST_ARRIVALS,
    ROOMS,
    UPDATE_ARRIVALS,
    VISITS,
)
from wardflow.sources.database import Database
from wardflow.sources.parquet import read_tables
from wardflow.streaming import bookings, totals
from wardflow.streaming.feed import (
    run_available_now,
    process_in_deliveries,
    read_order_key_stream,
    read_table_stream,
)
from wardflow.streaming.sinks import append_new_rows, foreach_batch_sink
from wardflow.workspace import materialize, new_folder_path

# Maps each ordered stream's checkpoint name to its source tables and ordering column.
_ORDERED_STREAMS = {
    "calls": ([DOSAGE_REQUESTS], "request_id"),
    "arriving_calls": ([REQUEST_ARRIVALS], "arrival_id"),
    "edits": ([MEDICATION_UPDATES], "update_id"),
    "arriving_edits_and_calls": ([UPDATE_ARRIVALS, REQUEST_ARRIVALS], "arrival_id"),
    "intake": ([PATIENT_INTAKE], "batch_id"),
}


def stream_dispense(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_bytes: int | None = None,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Apply a stream of withdrawal requests to the running balances and write the ledger."""
    processor = WithdrawalProcessor(
        open_database_with_inputs(spark, data_dir, [MEDICATIONS], database, location)
    )
    _run_stream("calls", processor.database, data_dir, processor.serve, delivery_bytes)
    return processor.served_calls().select(LEDGER_SCHEMA.fieldNames())


def stream_dispense_late(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_bytes: int | None = None,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Deduplicate out-of-order requests and apply them to the current stock in arrival order."""
    db = open_database_with_inputs(spark, data_dir, [MEDICATIONS], database, location)
    processor = WithdrawalProcessor(db)
    _run_stream(
        "arriving_calls", db, data_dir, processor.serve_on_arrival, delivery_bytes
    )
    arrival_ledger_df = processor.served_calls().dropna(subset="arrival_id")
    return arrival_ledger_df.select(ARRIVAL_LEDGER_SCHEMA.fieldNames())


def stream_low_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    level: int = stock.REORDER_THRESHOLD,
    delivery_bytes: int | None = None,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Emit an alert whenever a withdrawal drops a medication's stock below the reorder threshold.

    Alerts are derived from the stock ledger, so they also cover requests processed by other jobs.
    """
    db = open_database_with_inputs(spark, data_dir, [MEDICATIONS], database, location)
    processor = WithdrawalProcessor(db)
    _run_stream("calls", db, data_dir, processor.serve, delivery_bytes)
    alerts_df = stock.low_stock_alerts(processor.served_calls_stream(), level)
    return append_new_rows(alerts_df, db.location, f"alerts_below_{level:d}")


def stream_audit_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_bytes: int | None = None,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Process a stream of medication updates and log every dosage change.

    The log is also written to the plain directory `streams/update_log/rows` for downstream streams.
    """
    db = open_database_with_inputs(spark, data_dir, [MEDICATIONS], database, location)
    editor = MedicationEditor(db)
    _run_stream("edits", db, data_dir, editor.merge, delivery_bytes)
    update_log_df = append_new_rows(
        editor.update_log_stream(), db.location, "update_log"
    )
    return downcast_dosages(update_log_df, "dosage_before", "dosage_after")


def stream_medication_table(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_bytes: int | None = None,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Upsert streamed updates into the medication table, handling late and duplicate rows."""
    editor = MedicationEditor(
        open_database_with_inputs(spark, data_dir, [MEDICATIONS], database, location)
    )
    _run_stream("edits", editor.database, data_dir, editor.merge, delivery_bytes)
    return downcast_dosages(editor.balances().drop("last_request_id"), "dosage")


def stream_operate_pharmacy(
    spark: SparkSession,
    data_dir: str,
    *,
    wait_minutes: int = 60,
    input_ended: bool = False,
    delivery_bytes: int | None = None,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Apply update and request streams to the same stock, buffering to reorder by event time.

    Events the watermark has not reached stay buffered for the next run unless `input_ended` is set.
    """
    db = open_database_with_inputs(spark, data_dir, [MEDICATIONS], database, location)
    reorder_buffer = ReorderBuffer(db, timedelta(minutes=wait_minutes))
    _run_stream(
        "arriving_edits_and_calls", db, data_dir, reorder_buffer.deliver, delivery_bytes
    )
    if input_ended:
        reorder_buffer.end_input()
    return reorder_buffer.outcomes()


def stream_validated_append(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_bytes: int | None = None,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load a stream of insert batches, enforcing all constraints, and return the new patients."""
    db = open_database_with_inputs(
        spark, data_dir, (PATIENTS, ROOMS), database, location
    )
    loader = PatientLoader(db)
    load_batches = partial(
        loader.load_batches, parents={ROOMS.name: db.read(ROOMS.name)}
    )
    _run_stream("intake", db, data_dir, load_batches, delivery_bytes)
    return loader.patients().dropna(subset="batch_id")


def stream_count_visits(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Maintain running counts of visits at or above each of several duration thresholds."""
    output_dir = location or new_folder_path(spark, "streams")
    return totals.count_visits(read_table_stream(spark, data_dir, VISITS), output_dir)


def stream_daily_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Incrementally aggregate daily demand per medication, handling late and duplicate rows."""
    db = Database.create(spark, database, location)
    return totals.daily_demand(read_table_stream(spark, data_dir, DOSAGE_REQUESTS), db)


def stream_booking_info(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Enrich bookings with name, room and department, and quarantine those of unknown patients."""
    lookup_df = reports.patient_locations(
        *read_tables(spark, data_dir, PATIENTS, ROOMS, DEPARTMENTS)
    )
    lookup_df = materialize(
        lookup_df.select("patient_id", *bookings.ENRICHMENT_COLUMNS)
    )
    bookings_stream = read_table_stream(spark, data_dir, NEW_VISITS)
    return bookings.validate_and_append(
        bookings_stream, lookup_df, location or new_folder_path(spark, "streams")
    )


def _run_stream(
    name: str,
    home: Database,
    data_dir: str,
    handler: Callable[..., None],
    delivery_bytes: int | None,
) -> None:
    tables, order_col = _ORDERED_STREAMS[name]

    def process_batch(order_keys_df: DataFrame) -> None:
        process_in_deliveries(
            order_keys_df, home.spark, tables, order_col, handler, delivery_bytes
        )

    stream = read_order_key_stream(home.spark, data_dir, tables, order_col)
    run_available_now(foreach_batch_sink(stream, home.location, name, process_batch))
