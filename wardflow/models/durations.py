"""Visit duration prediction for bookings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import birth_date, date_literal
from wardflow.functions.text import label
from wardflow.models.linear import fit_glm
from wardflow.operators.joins import lookup_join
from wardflow.workspace import materialize, materialize_measured

_AGE_KNOTS = (18, 45, 70)
# Smoothing: shrink each department's effect as if it had this many extra bookings of mean duration.
_PRIOR_BOOKINGS = 5


def predict_durations(
    bookings: DataFrame,
    locations: DataFrame,
    cutoff: date,
    *,
    max_age: int = 110,
    duration_bounds: tuple[int, int] = (0, 240),
) -> DataFrame:
    """Return non-null bookings of known patients on or after `cutoff`, with `predicted_minutes`.

    `locations` is `reports.patient_locations`. The model is additive in age, department name and
    weekday, and is trained only on bookings before `cutoff`. If there are none, predictions are null.

    To keep data entry errors from skewing the fit, ages above `max_age` are treated as missing and
    training durations are clipped to `duration_bounds` (in minutes).
    """
    profiles = locations.select(
        "patient_id",
        F.year(birth_date(F.col("date_of_birth"))).alias("birth_year"),
        F.coalesce(label(F.col("department_name")), F.lit("")).alias("department"),
    )
    age = F.year("visit_date") - F.col("birth_year")
    enriched_bookings = (
        bookings.dropna()
        .join(materialize(profiles), "patient_id")
        .withColumn("age", F.when(age.between(0, max_age), age))
        .withColumn("weekday", F.weekday("visit_date"))
    )
    is_before_cutoff = F.col("visit_date") < date_literal(cutoff)

    min_minutes, max_minutes = map(F.lit, duration_bounds)
    clipped_minutes = F.least(F.greatest("visit_duration", min_minutes), max_minutes)
    training_groups, totals = materialize_measured(
        enriched_bookings.filter(is_before_cutoff)
        .groupBy("department", "age", "weekday")
        .agg(F.sum(clipped_minutes).alias("minutes"), F.count("*").alias("bookings")),
        minutes=F.sum("minutes"),
        bookings=F.sum("bookings"),
    )
    global_mean = totals["minutes"] / totals["bookings"] if totals["bookings"] else 0.0
    residual_sum = F.sum("minutes") - global_mean * F.sum("bookings")
    effect = (residual_sum / (F.sum("bookings") + _PRIOR_BOOKINGS)).alias("effect")
    department_effects = training_groups.groupBy("department").agg(effect)
    prediction = fit_glm(
        lookup_join(training_groups, department_effects, "department"),
        _feature_columns(),
        mean=F.col("minutes") / F.col("bookings"),
        weight=F.col("bookings"),
    )
    predicted_minutes = F.lit(prediction).cast("double").alias("predicted_minutes")
    scoring_df = lookup_join(
        enriched_bookings.filter(~is_before_cutoff),
        department_effects,
        "department",
        "left",
    )
    return scoring_df.select(*bookings.columns, predicted_minutes)


def _feature_columns() -> list[Column]:
    return [
        F.coalesce("effect", F.lit(0.0)),
        F.col("age").isNull(),
        *(F.greatest(F.col("age") - knot, F.lit(0)) for knot in (0, *_AGE_KNOTS)),
        *(F.col("weekday") == weekday for weekday in range(1, 7)),
    ]
