"""Simple listing jobs built on a single filter, join or expression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.dates import date_or_today, timestamp_or_now
from wardflow.functions.randomness import uniform_integer
from wardflow.operators.filters import where_equal
from wardflow.plans.visits import LONG_VISIT_MINUTES, LONGEST_BOOKING, SHORTEST_BOOKING
from wardflow.schemas import (
    DEPARTMENTS,
    DOSAGE_REQUESTS,
    MEDICATIONS,
    NEW_VISITS,
    NURSES,
    PATIENTS,
    ROOMS,
    VISITS,
)
from wardflow.sources.parquet import read_table, read_tables


def filter_equal(
    spark: SparkSession, data_dir: str, *, column: str = "gender", value: str = "f"
) -> DataFrame:
    """Filter patients where `column` equals `value`, ignoring case and accents for strings."""
    return where_equal(read_table(spark, data_dir, PATIENTS), column, value)


def visits_between(
    spark: SparkSession, data_dir: str, *, at_least: int = 60, below: int = 120
) -> DataFrame:
    """List the visits whose duration in minutes is in the range [`at_least`, `below`)."""
    duration = F.col("visit_duration")
    return read_table(spark, data_dir, VISITS).filter(
        (duration >= at_least) & (duration < below)
    )


def head_nurses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nurses who have no supervisor."""
    nurses = read_table(spark, data_dir, NURSES)
    return nurses.filter(F.col("supervisor_id").isNull()).drop("supervisor_id")


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nurses with columns renamed to match the staff directory schema."""
    nurses = read_table(spark, data_dir, NURSES).alias("nurse")
    return nurses.select(
        F.col("nurse.nurse_id").alias("staff_id"),
        F.col("nurse.last_name").alias("surname"),
        F.col("nurse.first_name").alias("given_name"),
        F.lit("nurse").alias("role"),
    )


def supervised_across_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nurses whose supervisor works in another department."""
    nurses = read_table(spark, data_dir, NURSES)
    supervisors = nurses.select("nurse_id", "department_id")
    return (
        nurses.join(
            supervisors.toDF("supervisor_id", "supervisor_department_id"),
            "supervisor_id",
        )
        .filter(F.col("department_id") != F.col("supervisor_department_id"))
        .select(
            "nurse_id", "department_id", "supervisor_id", "supervisor_department_id"
        )
    )


def patient_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join patients to rooms, adding the room number and the room's department."""
    patients, rooms = read_tables(spark, data_dir, PATIENTS, ROOMS)
    return patients.join(rooms, "room_id").select(
        "patient_id", "last_name", *ROOMS.columns
    )


def room_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every room with its department name, or null if no department matches."""
    rooms, departments = read_tables(spark, data_dir, ROOMS, DEPARTMENTS)
    joined = rooms.join(departments, "department_id", "left")
    return joined.select(*ROOMS.columns, "department_name")


def nurse_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nurses of each department, including those with no matching department."""
    departments, nurses = read_tables(spark, data_dir, DEPARTMENTS, NURSES)
    return departments.join(nurses, "department_id", "right").drop("supervisor_id")


def precheck_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request for a known medication independently against the opening stock."""
    requests, medications = read_tables(spark, data_dir, DOSAGE_REQUESTS, MEDICATIONS)
    is_insufficient = F.col("dosage").isNull() | (F.col("dosage") < F.col("amount"))
    outcome = F.when(is_insufficient, "insufficient").otherwise("ok").alias("outcome")
    joined = requests.join(medications, "medication_id")
    return joined.select(
        "request_id", "medication_id", "amount", "dosage", outcome
    ).distinct()


def projected_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery: int = 100,
    daily_use: int = 3,
    days: int = 28
) -> DataFrame:
    """Project each medication's stock after a delivery and `days` days of constant usage."""
    projected = (
        F.col("dosage").cast("long") + delivery - F.lit(daily_use).cast("long") * days
    )
    return read_table(spark, data_dir, MEDICATIONS).withColumn(
        "projected_dosage", projected
    )


def visit_slots(
    spark: SparkSession, data_dir: str, *, slot_minutes: int = 15
) -> DataFrame:
    """Compute the number of full calendar slots in each visit."""
    slots = F.floor(F.col("visit_duration") / slot_minutes).alias("full_slots")
    return read_table(spark, data_dir, VISITS).select(
        "visit_id", "visit_duration", slots
    )


def follow_up_dates(
    spark: SparkSession, data_dir: str, *, after_long: int = 7, after_short: int = 30
) -> DataFrame:
    """Add a follow-up date to each booking, by default sooner after a long visit."""
    days = F.when(F.col("visit_duration") >= LONG_VISIT_MINUTES, after_long).otherwise(
        after_short
    )
    bookings = read_table(spark, data_dir, NEW_VISITS)
    return bookings.withColumn("follow_up_date", F.date_add("visit_date", days))


def draw_checkup_lengths(
    spark: SparkSession, data_dir: str, *, seed: int = 42
) -> DataFrame:
    """Generate a reproducible random check-up duration per patient, for trial schedules."""
    duration = uniform_integer(
        F.col("patient_id"),
        SHORTEST_BOOKING,
        LONGEST_BOOKING,
        seed=seed,
        draw="checkup",
    )
    patients = read_table(spark, data_dir, PATIENTS)
    return patients.select("patient_id", duration.cast("int").alias("visit_duration"))


def check_request_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request rows per medication whose timestamp is null, after now or after today."""
    requested_at = F.col("requested_at")
    return (
        read_table(spark, data_dir, DOSAGE_REQUESTS)
        .groupBy("medication_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(requested_at.isNull()).alias("untimed_rows"),
            F.count_if(requested_at > timestamp_or_now(None)).alias("rows_after_now"),
            F.count_if(requested_at.cast("date") > date_or_today(None)).alias(
                "rows_after_today"
            ),
        )
    )
