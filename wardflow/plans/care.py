"""Patient care analyses. One patient ID, such as the walk-in record, may be heavily skewed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.dates import parse_date_strict
from wardflow.operators.cooccurrence import frequent_pairs
from wardflow.operators.joins import as_of_join
from wardflow.plans import links
from wardflow.plans.links import DIAGNOSIS, MEDICATION, TARGET_JOIN_KEYS, VISIT
from wardflow.workspace import materialize


def summarize_patients(
    patients: DataFrame,
    patient_links: DataFrame,
    visits: DataFrame,
    diagnoses: DataFrame,
    medications: DataFrame,
    bookings: DataFrame,
) -> DataFrame:
    """Return one row per patient, aggregating bookings and distinct links to existing records."""
    parsed_visits = visits.withColumn(
        "visit_date", parse_date_strict(F.col("visit_date"))
    )
    targets = links.union_targets(
        {VISIT: parsed_visits, DIAGNOSIS: diagnoses, MEDICATION: medications}
    )
    link_stats = (
        patient_links.distinct()
        .join(targets, TARGET_JOIN_KEYS)
        .groupBy("patient_id")
        .agg(
            *links.counts_by_kind(),
            F.sum("visit_duration").alias("visit_minutes"),
            F.max("visit_date").alias("last_visit_date"),
        )
    )
    booking_counts = bookings.groupBy("patient_id").agg(
        F.count("*").alias("n_bookings")
    )
    metric_columns = [
        "n_visits",
        "visit_minutes",
        "last_visit_date",
        "n_diagnoses",
        "n_medications",
    ]
    return (
        patients.join(link_stats, "patient_id", "left")
        .join(booking_counts, "patient_id", "left")
        .select("patient_id", *metric_columns, "n_bookings")
        .fillna(0)
    )


def diagnosis_at_visit(
    patient_links: DataFrame,
    patients: DataFrame,
    visits: DataFrame,
    diagnoses: DataFrame,
) -> DataFrame:
    """Join each visit that has a valid date to the patient's latest diagnosis as of that date."""
    dates_by_kind = {
        VISIT: visits.select("visit_id", F.col("visit_date").alias("day")),
        DIAGNOSIS: diagnoses.select(
            "diagnoses_id", F.col("date_of_diagnosis").alias("day")
        ),
    }
    targets = (
        links.union_targets(dates_by_kind)
        .withColumn("day", parse_date_strict(F.col("day")))
        .dropna()
    )
    events = materialize(
        patient_links.join(targets, TARGET_JOIN_KEYS)
        .distinct()
        .join(patients, "patient_id", "left_semi")
    )
    joined = as_of_join(
        events.filter(F.col("link_kind") == VISIT),
        events.filter(F.col("link_kind") == DIAGNOSIS),
        key="patient_id",
        day="day",
        value="target_id",
        name="diagnosis",
    )
    return joined.select(
        "patient_id",
        F.col("target_id").alias("visit_id"),
        F.col("day").alias("visit_date"),
        F.col("diagnosis.target_id").alias("diagnoses_id"),
        F.col("diagnosis.day").alias("diagnosis_date"),
        F.datediff("day", "diagnosis.day").alias("days_since"),
    )


def sessionize_bookings(bookings: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Group each patient's bookings into episodes, splitting on gaps longer than `max_gap_days`.

    Bookings are pre-aggregated by day, so a patient's window has at most one row per calendar day.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("visit_date")
    gap_days = F.datediff("visit_date", F.lag("visit_date").over(patient_window))
    return (
        bookings.dropna(subset=["patient_id", "visit_date"])
        .groupBy("patient_id", "visit_date")
        .agg(F.count("*").alias("bookings"), F.sum("visit_duration").alias("minutes"))
        .withColumn("follows_break", gap_days > max_gap_days)
        .withColumn("episode", F.count_if("follows_break").over(patient_window))
        .groupBy("patient_id", "episode")
        .agg(
            F.min("visit_date").alias("first_date"),
            F.max("visit_date").alias("last_date"),
            F.sum("bookings").alias("n_bookings"),
            F.count("*").alias("n_days"),
            F.coalesce(F.sum("minutes"), F.lit(0)).alias("total_minutes"),
        )
        .drop("episode")
    )


def medication_pairs(
    patient_links: DataFrame,
    patients: DataFrame,
    medications: DataFrame,
    min_patients: int = 3,
) -> DataFrame:
    """Return the medication pairs shared by at least `min_patients` patients, with their lift."""
    basket_items = materialize(
        links.filter_by_kind(patient_links, MEDICATION)
        .join(patients, "patient_id", "left_semi")
        .join(medications, "medication_id", "left_semi")
        .select(
            F.col("patient_id").alias("basket"), F.col("medication_id").alias("item")
        )
        .distinct()
    )
    n_patients = basket_items.select("basket").distinct().count()
    n_both, n_a, n_b = (F.col(name).cast("double") for name in ("n_both", "n_a", "n_b"))
    lift = n_both * n_patients / (n_a * n_b)
    pairs = frequent_pairs(basket_items, min_patients).withColumn("lift", lift)
    return pairs.withColumnsRenamed(
        {"item_a": "medication_a", "item_b": "medication_b"}
    )
