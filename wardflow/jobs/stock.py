"""Jobs that process and report on medication stock withdrawals."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.errors import WithdrawalError
from wardflow.operators.balances import OK
from wardflow.operators.ranks import quantile_boundaries, quantile_bucket
from wardflow.plans import audit, stock
from wardflow.plans.entries import CALL, EDIT
from wardflow.procedures.bookkeeper import StockStatementWriter
from wardflow.procedures.database import open_database_with_inputs
from wardflow.procedures.dispensary import WithdrawalProcessor
from wardflow.procedures.stockroom import downcast_dosages
from wardflow.schemas import DOSAGE_REQUESTS, MEDICATION_UPDATES, MEDICATIONS
from wardflow.sources.parquet import read_table, read_tables
from wardflow.workspace import save_snapshot


def take_dosage(
    spark: SparkSession,
    data_dir: str,
    *,
    medication_id: int = 20,
    amount: int = 1,
    raise_refusal: bool = False,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Process a single withdrawal and return the stock with the outcome and audit row counts.

    A rejected withdrawal changes nothing. Its error message is returned as the outcome, unless
    `raise_refusal` is set, in which case the error is re-raised.
    """
    processor = _open_dispensary(spark, data_dir, database, location)
    outcome = OK
    try:
        processor.take(medication_id, amount)
    except WithdrawalError as error:
        if raise_refusal:
            raise
        outcome = str(error)
    audit_counts = processor.audit_log().groupBy("medication_id").count()
    return (
        downcast_dosages(processor.stock(), "dosage")
        .join(audit_counts, "medication_id", "left")
        .withColumns(
            {"outcome": F.lit(outcome), "audit_rows": F.coalesce("count", F.lit(0))}
        )
        .drop("count")
    )


def dispense_batch(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Process all withdrawal requests in order and save the ledger of outcomes and balances."""
    return save_snapshot(
        stock.ledger(*_read_inputs(spark, data_dir)), "batch_ledger", location
    )


def stock_after_dispense(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Save the closing stock after applying all accepted withdrawals."""
    requests, medications = _read_inputs(spark, data_dir)
    ledger = stock.ledger(requests.drop("requested_at"), medications, closing_only=True)
    closing_stock = stock.closing_stock(medications, ledger)
    return save_snapshot(closing_stock, "closing_stock", location)


def dispense_audit_trail(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Process pending requests, save stock, ledger and audit log together, and return the log."""
    processor = _open_dispensary(spark, data_dir, database, location)
    processor.serve(read_table(spark, data_dir, DOSAGE_REQUESTS))
    request_id = F.col("entry_id").alias("request_id")
    return processor.audit_log(CALL).select(request_id, *audit.CHANGE_COLUMNS)


def operate_pharmacy(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Apply interleaved updates and withdrawals to a database's stock; return their audit rows."""
    processor = _open_dispensary(spark, data_dir, database, location)
    requests, updates = read_tables(
        spark, data_dir, DOSAGE_REQUESTS, MEDICATION_UPDATES
    )
    processor.serve_between_edits(requests, updates)
    return processor.audit_log(EDIT, CALL).select(
        "entry_kind", "entry_id", *audit.CHANGE_COLUMNS
    )


def close_stock_period(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Process pending updates and requests, then close the period and return its statement.

    The statement shows each medication's opening and closing stock, units moved, and units not
    accounted for by the audit log. Closing also carries balances forward to keep stock reads cheap.
    """
    processor = _open_dispensary(spark, data_dir, database, location)
    requests, updates = read_tables(
        spark, data_dir, DOSAGE_REQUESTS, MEDICATION_UPDATES
    )
    processor.serve_between_edits(requests, updates)
    statement_writer = StockStatementWriter(processor.database)
    statement_writer.close_period()
    return statement_writer.statement()


def dispense_in_installments(
    spark: SparkSession, data_dir: str, *, runs: int = 3, location: str | None = None
) -> DataFrame:
    """Process requests in equal-sized runs that resume from the saved stock; summarize each run."""
    requests = read_table(spark, data_dir, DOSAGE_REQUESTS)
    processor = _open_dispensary(spark, data_dir, None, location)
    boundaries = quantile_boundaries(
        requests.select("request_id").distinct(), "request_id", runs
    )
    pending_requests = requests
    for last_request_id in boundaries:
        processor.serve(pending_requests.filter(F.col("request_id") <= last_request_id))
        pending_requests = requests.filter(F.col("request_id") > last_request_id)
    run_no = (quantile_bucket("request_id", boundaries) + 1).alias("run_no")
    return stock.movement_summary(processor.served_calls(), run_no)


def daily_stock_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units issued and refilled, rejections and minimum stock per medication and day."""
    return stock.daily_movement(stock.ledger(*_read_inputs(spark, data_dir)))


def shortage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive rejections per medication, and the request that ended it."""
    requests, medications = _read_inputs(spark, data_dir)
    segments = stock.request_segments(requests)
    ledger = stock.ledger(requests.drop("requested_at"), medications, segments)
    return stock.shortage_periods(ledger, segments)


def reorder_list(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: date = date(2024, 12, 31),
    days: int = 28,
) -> DataFrame:
    """List the medications whose remaining stock is below their recent demand."""
    requests, medications = _read_inputs(spark, data_dir)
    return stock.reorder_list(
        stock.ledger(requests, medications), medications, last_day, days
    )


def reconcile_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile closing stock with the audit trail and identify the request behind any mismatch."""
    requests, medications = _read_inputs(spark, data_dir)
    ledger = stock.ledger(requests.drop("requested_at"), medications)
    return stock.reconciliation(ledger, medications)


def low_stock_medications(
    spark: SparkSession, data_dir: str, *, wanted: int = stock.REORDER_THRESHOLD
) -> DataFrame:
    """List the medications that cannot cover a withdrawal of `wanted` units, with the shortfall."""
    return stock.low_stock(read_table(spark, data_dir, MEDICATIONS), wanted)


def unusual_withdrawals(
    spark: SparkSession, data_dir: str, *, factor: float = 5.0
) -> DataFrame:
    """Flag requests far above their medication's median, as amounts are not otherwise validated."""
    return stock.find_outlier_withdrawals(
        read_table(spark, data_dir, DOSAGE_REQUESTS), factor
    )


def reverse_unusual_withdrawals(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = 5.0,
    at: datetime | None = None,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Process pending requests, then reverse withdrawals far above their medication's median.

    These outliers are usually data entry errors that leave recorded stock below physical stock.
    Each is reversed once by a separate entry, timestamped `at` (default: now) in the audit log.
    """
    requests = read_table(spark, data_dir, DOSAGE_REQUESTS)
    processor = _open_dispensary(spark, data_dir, database, location)
    processor.serve(requests)
    processor.reverse(stock.find_outlier_withdrawals(requests, factor), at)
    return processor.reversals().drop("reversed_at")


def _open_dispensary(
    spark: SparkSession, data_dir: str, database: str | None, location: str | None
) -> WithdrawalProcessor:
    return WithdrawalProcessor(
        open_database_with_inputs(spark, data_dir, [MEDICATIONS], database, location)
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, DOSAGE_REQUESTS, MEDICATIONS)
