"""Stock statements that reconcile each medication's opening and closing stock for a period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.sets import union_by_name
from wardflow.plans.entries import BULK_UPDATE, CALL, EDIT, REVERSAL, SINGLE_CALL


def stock_statement(
    opening: DataFrame, entries: DataFrame, closing: DataFrame
) -> DataFrame:
    """Return one row per medication in either snapshot, with the units moved by `entries`.

    Calls issue or refill units, reversals return issued units, and edits and bulk updates adjust
    the stock up or down. A change to or from a null stock has no known quantity and is not
    recorded in the audit log, so it is only counted, as `n_unlogged`.

    `units_unexplained` is the closing stock minus the opening stock and net movements. It is 0 if
    they reconcile, and null if the medication's stock is null or missing in either snapshot.

    Snapshots and entries are combined in a single aggregation, so a hot medication shuffles only
    one row per task.
    """
    before = F.col("dosage_before")
    after = F.col("dosage_after")
    kind = F.col("entry_kind")
    delta = after - before
    is_call = kind.isin(CALL, SINGLE_CALL)
    movements = {
        "units_issued": F.when(is_call & (delta < 0), -delta),
        "units_refilled": F.when(is_call & (delta > 0), delta),
        "units_put_back": F.when(kind == REVERSAL, delta),
        "units_corrected": F.when(kind.isin(EDIT, BULK_UPDATE), delta),
        "n_unlogged": delta.isNull().cast("long"),
    }
    changes = entries.filter(~before.eqNullSafe(after))
    line_items = [
        opening.select(
            "medication_id", F.col("dosage").cast("long").alias("opening_dosage")
        ),
        changes.select(
            "medication_id", *(units.alias(name) for name, units in movements.items())
        ),
        closing.select(
            "medication_id", F.col("dosage").cast("long").alias("closing_dosage")
        ),
    ]
    totals = (
        union_by_name(line_items)
        .groupBy("medication_id")
        .agg(
            F.max("opening_dosage").alias("opening_dosage"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in movements),
            F.max("closing_dosage").alias("closing_dosage"),
        )
    )
    units_added = (
        F.col("units_refilled") + F.col("units_put_back") + F.col("units_corrected")
    )
    expected_closing = F.col("opening_dosage") - F.col("units_issued") + units_added
    return totals.withColumn(
        "units_unexplained", F.col("closing_dosage") - expected_closing
    )
