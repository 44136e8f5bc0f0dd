"""Prediction of a patient's short-term return probability."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import date_literal
from wardflow.models.linear import fit_glm
from wardflow.workspace import materialize

HORIZON_DAYS = 30
_LOOKBACK_DAYS = (14, 30, 90)


def predict_return_risk(
    bookings: DataFrame,
    patients: DataFrame,
    cutoff: date,
    *,
    n_training_periods: int = 3,
    max_weeks_absent: int = 26,
) -> DataFrame:
    """Predict each patient's `probability` of a booking in the 30 days starting at `cutoff`.

    The actual outcome is in `returned`. A logistic model on visit frequency and recency is trained
    on `n_training_periods` snapshots taken 30, 60, ... days before `cutoff`, whose outcomes are
    known. Bookings on or after `cutoff` never leak into training. Recency is capped at
    `max_weeks_absent`, which is also the value for patients with no prior visit.
    """
    period_offsets = range(n_training_periods + 1)
    snapshots = _build_history_features(
        bookings, patients, cutoff, period_offsets, max_weeks_absent
    )
    snapshots = materialize(snapshots)
    feature_names = [
        "prior_bookings",
        "weeks_absent",
        *(f"last_{days}" for days in _LOOKBACK_DAYS),
    ]
    training_groups = (
        snapshots.filter(F.col("periods_back") > 0)
        .groupBy(feature_names)
        .agg(F.count_if("returned").alias("returns"), F.count("*").alias("patients"))
    )
    probability = fit_glm(
        training_groups,
        [F.col("prior_bookings") == 0, *map(F.log1p, feature_names)],
        mean=F.col("returns") / F.col("patients"),
        weight=F.col("patients"),
        is_rate=True,
    )
    return snapshots.filter(F.col("periods_back") == 0).select(
        "patient_id",
        "prior_bookings",
        "returned",
        F.lit(probability).cast("double").alias("probability"),
    )


def _build_history_features(
    bookings: DataFrame,
    patients: DataFrame,
    cutoff: date,
    period_offsets: Sequence[int],
    max_weeks_absent: int,
) -> DataFrame:
    """Build point-in-time features and the `returned` label for each patient and period offset.

    An offset of n takes the snapshot n * `HORIZON_DAYS` days before `cutoff`.
    """

    def explode_offsets() -> Column:
        return F.explode(F.lit(list(period_offsets))).alias("periods_back")

    days_ago = F.datediff(date_literal(cutoff), "visit_date") - HORIZON_DAYS * F.col(
        "periods_back"
    )
    weeks_absent = F.floor(F.min(F.when(days_ago > 0, days_ago)) / 7)
    booking_stats = (
        bookings.dropna(subset=["patient_id", "visit_date"])
        .select("patient_id", "visit_date", explode_offsets())
        .groupBy("patient_id", "periods_back")
        .agg(
            F.count_if(days_ago > 0).alias("prior_bookings"),
            weeks_absent.alias("weeks_absent"),
            F.bool_or(days_ago.between(1 - HORIZON_DAYS, 0)).alias("returned"),
            *(
                F.count_if(days_ago.between(1, days)).alias(f"last_{days}")
                for days in _LOOKBACK_DAYS
            ),
        )
    )
    return (
        patients.select("patient_id", explode_offsets())
        .join(booking_stats, ["patient_id", "periods_back"], "left")
        .withColumn("weeks_absent", F.least("weeks_absent", F.lit(max_weeks_absent)))
        .fillna(0)
        .fillna(False)
    )
