"""Occupancy, workload and case mix by department."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.text import label
from wardflow.plans import links
from wardflow.plans.visits import LONG_VISIT_MINUTES


def patient_departments(
    patients: DataFrame, rooms: DataFrame, departments: DataFrame
) -> DataFrame:
    """Map `patient_id` to `department_id` for patients whose room and department both exist."""
    valid_rooms = rooms.join(departments, "department_id", "left_semi")
    return patients.join(valid_rooms, "room_id").select("patient_id", "department_id")


def census(
    departments: DataFrame, rooms: DataFrame, patients: DataFrame, nurses: DataFrame
) -> DataFrame:
    """Count rooms, patients and nurses per department, aggregating before each join."""
    room_occupancy = patients.groupBy("room_id").count()
    room_stats = (
        rooms.join(room_occupancy, "room_id", "left")
        .groupBy("department_id")
        .agg(
            F.count("*").alias("n_rooms"),
            F.count_if(F.col("count").isNull()).alias("empty_rooms"),
            F.max("count").alias("fullest_room"),
            F.sum("count").alias("n_patients"),
        )
    )
    nurse_counts = nurses.groupBy("department_id").agg(F.count("*").alias("n_nurses"))
    return (
        departments.join(room_stats, "department_id", "left")
        .join(nurse_counts, "department_id", "left")
        .fillna(0)
        .withColumn("patients_per_nurse", F.try_divide("n_patients", "n_nurses"))
    )


def visit_load(bookings: DataFrame, department_assignments: DataFrame) -> DataFrame:
    """Roll up bookings by department and month. Null keys mark subtotals and the grand total.

    Each patient belongs to one department, so after pre-aggregating by patient, a plain row count
    gives the distinct patients at every rollup level without a distinct aggregate.
    """
    patient = F.col("patient_id")
    month = F.col("visit_month")
    patient_stats = (
        bookings.dropna(subset=["patient_id", "visit_date"])
        .withColumn("visit_month", F.trunc("visit_date", "month"))
        .groupingSets([[patient, month], [patient]], patient, month)
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(F.col("visit_duration") >= LONG_VISIT_MINUTES).alias(
                "long_visits"
            ),
            F.sum("visit_duration").alias("minutes"),
        )
    )
    department_only = F.array("department_id")
    department_and_total = F.array("department_id", F.lit(None))
    return (
        patient_stats.join(department_assignments, "patient_id")
        .withColumn(
            "department_id",
            F.explode(
                F.when(month.isNull(), department_and_total).otherwise(department_only)
            ),
        )
        .groupBy("department_id", "visit_month")
        .agg(
            F.sum("bookings").alias("n_bookings"),
            F.sum("long_visits").alias("n_long"),
            F.count("*").alias("n_patients"),
            F.coalesce(F.sum("minutes"), F.lit(0)).alias("total_minutes"),
        )
    )


def top_diagnoses(
    patient_links: DataFrame,
    diagnoses: DataFrame,
    department_assignments: DataFrame,
    top_n: int = 3,
) -> DataFrame:
    """Return each department's `top_n` diagnoses by patient count, breaking ties by label."""
    diagnosis_labels = diagnoses.select(
        "diagnoses_id", label(F.col("diagnosis_result")).alias("diagnosis")
    )
    rank_window = Window.partitionBy("department_id").orderBy(
        F.desc("n_patients"), "diagnosis"
    )
    return (
        links.filter_by_kind(patient_links, links.DIAGNOSIS)
        .join(department_assignments, "patient_id")
        .join(diagnosis_labels.dropna(), "diagnoses_id")
        .groupBy("department_id", "diagnosis")
        .agg(F.count_distinct("patient_id").alias("n_patients"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("department_id", "place", "diagnosis", "n_patients")
    )
