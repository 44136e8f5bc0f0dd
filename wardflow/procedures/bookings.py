"""Generate bookings and convert past-due bookings into recorded visits."""

import secrets
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.errors import IntegrityError
from wardflow.functions.dates import date_or_today
from wardflow.operators.ranks import with_row_numbers
from wardflow.operators.sets import with_constant_columns, union_by_name
from wardflow.plans import links, visits
from wardflow.schemas import LONG_RANGE, NEW_VISITS, PATIENT_LINKS, PATIENTS, VISITS
from wardflow.sources.database import Database
from wardflow.sources.layout import RECORDED_BOOKINGS, archive_of
from wardflow.sources.ledger import Ledger
from wardflow.workspace import materialize_measured, short_lived_intermediates

# A section populates few of its ledger's columns, so Spark underestimates its size and would
# broadcast millions of rows. Joins on full sections therefore use a sort-merge join hint.
RECORDED_VISITS_QUERY = """
SELECT /*+ MERGE(recorded, links) */ visit_id, patient_id, visit_date, visit_duration
FROM {visits}
SEMI JOIN {recorded_bookings} AS recorded USING (visit_id)
JOIN {patient_links} AS links ON link_kind = 'visit' AND target_id = visit_id
"""


def generate_bookings(
    database: Database,
    count: int = 10,
    start: date | None = None,
    n_patients: int = 20,
    seed: int | None = None,
) -> DataFrame:
    """Append random bookings to the booking log, creating it if needed, and return the new rows.

    Each call adds one partition, which persists across sessions. `start` defaults to today.
    Without a `seed`, every call generates different bookings.
    """
    spark = database.spark
    start = start or spark.range(1).select(F.current_date()).first()[0]
    seed = secrets.randbits(63) if seed is None else seed
    bookings = visits.random_bookings(spark, count, start, n_patients, seed)
    database.insert_rows(NEW_VISITS.name, bookings)
    return bookings


def record_due(database: Database, today: date | None = None) -> None:
    """Convert existing patients' bookings dated before `today` into visits and patient links.

    Visit ids are assigned in order of date, patient and duration, starting above the highest id in
    the visits and links, including archived ones. A single run inserts the visits, adds their links
    and deletes their bookings. Raises `IntegrityError` if the new ids would overflow 64 bits.
    """
    ledger = database.record_ledger()
    known_patients = ledger.read(PATIENTS.name).select(
        "patient_id", F.lit(True).alias("is_known")
    )
    is_due = (
        F.col("is_known") & (F.col("visit_date") < date_or_today(today))
    ).eqNullSafe(True)
    bookings = ledger.read(NEW_VISITS.name).join(
        known_patients.hint("merge"), "patient_id", "left"
    )
    with short_lived_intermediates(database.spark):
        bookings, counts = materialize_measured(
            bookings.select(*NEW_VISITS.columns, is_due.alias("is_due")),
            due=F.count_if("is_due"),
        )
        if not counts["due"]:
            return
        max_id = _max_visit_id(ledger)
        if max_id + counts["due"] not in LONG_RANGE:
            raise IntegrityError(
                f"visits has no {counts['due']} free ids above {max_id}."
            )

        sort_columns = "visit_date", "patient_id", "visit_duration"
        new_visits = with_row_numbers(
            bookings.filter("is_due"), "number", *sort_columns
        ).select(
            (F.col("number") + 1 + max_id).alias("visit_id"),
            F.date_format("visit_date", "yyyy-MM-dd").alias("visit_date"),
            "visit_duration",
            "patient_id",
        )
        new_links = with_constant_columns(
            new_visits.withColumnRenamed("visit_id", "target_id"), link_kind=links.VISIT
        )
        database.insert(
            {VISITS: new_visits.select(VISITS.columns)},
            adding={PATIENT_LINKS.name: new_links, RECORDED_BOOKINGS: new_visits},
            replacing={NEW_VISITS.name: bookings.filter("NOT is_due")},
        )


def read_recorded_visits(database: Database) -> DataFrame:
    """Return the stored visits created from bookings, each with its linked patient."""
    table_names = VISITS.name, RECORDED_BOOKINGS, PATIENT_LINKS.name
    database.record_ledger().show(*table_names)
    qualified_names = {name: database.qualified(name) for name in table_names}
    return database.spark.sql(RECORDED_VISITS_QUERY.format(**qualified_names))


def _max_visit_id(ledger: Ledger) -> int:
    id_dfs = [
        ledger.read(name).select("visit_id")
        for name in (VISITS.name, archive_of(VISITS))
    ]
    for name in (PATIENT_LINKS.name, archive_of(PATIENT_LINKS)):
        id_dfs.append(
            links.filter_by_kind(ledger.read(name), links.VISIT).select("visit_id")
        )
    return union_by_name(id_dfs).agg(F.greatest(F.max("visit_id"), F.lit(0))).first()[0]
