"""Streaming validation and enrichment of bookings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.streaming.sinks import append_new_rows

BOOKINGS = "bookings"
ENRICHMENT_COLUMNS = ("last_name", "first_name", "room_number", "department_name")


def enrich_bookings(bookings: DataFrame, patient_locations: DataFrame) -> DataFrame:
    """Add each patient's `ENRICHMENT_COLUMNS`, and flag unmatched non-null IDs as `is_orphan`."""
    lookup_df = patient_locations.select(
        "patient_id", *ENRICHMENT_COLUMNS, F.lit(True).alias("is_known")
    )
    is_orphan = F.col("patient_id").isNotNull() & F.col("is_known").isNull()
    joined_df = bookings.join(lookup_df, "patient_id", "left")
    return joined_df.select(
        *bookings.columns, *ENRICHMENT_COLUMNS, is_orphan.alias("is_orphan")
    )


def validate_and_append(
    bookings: DataFrame, patient_locations: DataFrame, home: str
) -> DataFrame:
    """Enrich new bookings, append them to a table under `home`, and return the full table.

    The `is_orphan=true` partition serves as the quarantine. Bookings have no key to deduplicate on,
    so only the stream's checkpoint prevents duplicate writes.
    """
    return append_new_rows(
        enrich_bookings(bookings, patient_locations), home, BOOKINGS, "is_orphan"
    )
