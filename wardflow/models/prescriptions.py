"""Infer medication indications and flag prescriptions that match none of a patient's conditions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.cooccurrence import frequent_pairs
from wardflow.operators.joins import lookup_join, tiled_join
from wardflow.operators.sets import union_by_name
from wardflow.plans import links
from wardflow.plans.spellings import condition_spelling
from wardflow.workspace import materialize, materialize_measured

# Minimum support for an indication, so that a prescription cannot be its own only evidence.
_MIN_PATIENTS = 3
_MIN_LIFT = 2.0
# Minimum log-likelihood ratio against independence; about 1 in 1,000 unrelated pairs reaches 5.
_MIN_EVIDENCE = 5.0

_LINK = ["patient_id", "medication_id"]


def screen_prescriptions(
    patient_links: DataFrame,
    patients: DataFrame,
    diagnoses: DataFrame,
    medications: DataFrame,
    min_explained_share: float = 0.7,
) -> DataFrame:
    """Assign a `verdict` to each distinct link between a known patient and a known medication.

    A condition is an indication for a medication if the two co-occur far more often than expected
    by chance. The verdicts are:

    - `fits`: the patient has such a condition. `fitting_condition` has the strongest evidence.
    - `unexpected`: the patient has none, but at least `min_explained_share` of the medication's
      other diagnosed patients do (`explained_share`).
    - `unclear`: the patient has none, and `explained_share` is below that threshold.
    - `undiagnosed`: the patient has no diagnosis.
    """
    known_patient_links = patient_links.join(patients, "patient_id", "left_semi")
    conditions = materialize(_extract_conditions(known_patient_links, diagnoses))
    condition_counts, metrics = materialize_measured(
        conditions.groupBy("patient_id").agg(F.count("*").alias("n_conditions")),
        patients=F.count("*"),
    )
    prescriptions = materialize(
        links.filter_by_kind(known_patient_links, links.MEDICATION)
        .join(medications, "medication_id", "left_semi")
        .distinct()
        .join(
            condition_counts.withColumn("is_diagnosed", F.lit(True)),
            "patient_id",
            "left",
        )
    )
    diagnosed_prescriptions = prescriptions.filter("is_diagnosed")
    indications = materialize(
        _infer_indications(conditions, diagnosed_prescriptions, metrics["patients"])
    )
    best_matches = (
        _match_indications(diagnosed_prescriptions, conditions, indications)
        .groupBy("patient_id", "medication_id")
        .agg(_strongest_condition().alias("fitting_condition"))
    )
    enriched_prescriptions = materialize(
        prescriptions.drop("n_conditions").join(best_matches, _LINK, "left")
    )
    return _with_verdicts(enriched_prescriptions, indications, min_explained_share)


def _match_indications(
    prescriptions: DataFrame, conditions: DataFrame, indications: DataFrame
) -> DataFrame:
    """Join each prescription to every patient `condition` that indicates it, with its `evidence`.

    A popular medication gains both patients and indications as the data grows, so joining on the
    medication alone would explode. To limit fan-out, each prescription is joined first to the
    smaller of the patient's conditions and the medication's indications, then to the other.
    """
    indication_counts = indications.groupBy("medication_id").agg(
        F.count("*").alias("n_indications")
    )
    join_by_patient = (F.col("n_conditions") <= F.col("n_indications")).alias(
        "by_patient"
    )
    routed = materialize(
        lookup_join(prescriptions, indication_counts, "medication_id").select(
            *_LINK, join_by_patient
        )
    )
    with_conditions = tiled_join(
        routed.filter("by_patient").select(_LINK), conditions, "patient_id"
    )
    with_indications = tiled_join(
        routed.filter("NOT by_patient").select(_LINK), indications, "medication_id"
    )
    return with_conditions.join(
        indications, ["medication_id", "condition"]
    ).unionByName(
        with_indications.join(conditions, ["patient_id", "condition"], "left_semi")
    )


def _strongest_condition() -> Column:
    return F.max(F.struct("evidence", "condition")).getField("condition")


def _with_verdicts(
    prescriptions: DataFrame, indications: DataFrame, min_explained_share: float
) -> DataFrame:
    usual_condition = _strongest_condition().alias("usual_condition")
    medication_stats = (
        prescriptions.groupBy("medication_id")
        .agg(
            F.count("fitting_condition").alias("n_fitting"),
            F.count("is_diagnosed").alias("n_diagnosed"),
        )
        .join(
            indications.groupBy("medication_id").agg(usual_condition),
            "medication_id",
            "left",
        )
    )
    is_indicated = F.col("fitting_condition").isNotNull()
    n_others_indicated = F.col("n_fitting") - is_indicated.cast("int")
    # Additive smoothing (0.5 per outcome) keeps the share away from 0 and 1 for small samples.
    explained_share = F.when(
        F.col("is_diagnosed"), (n_others_indicated + 0.5) / F.col("n_diagnosed")
    )
    verdict = (
        F.when(F.col("is_diagnosed").isNull(), "undiagnosed")
        .when(is_indicated, "fits")
        .when(explained_share >= min_explained_share, "unexpected")
        .otherwise("unclear")
    )
    return lookup_join(prescriptions, medication_stats, "medication_id").select(
        "patient_id",
        "medication_id",
        verdict.alias("verdict"),
        "fitting_condition",
        "usual_condition",
        explained_share.alias("explained_share"),
    )


def _extract_conditions(patient_links: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return each patient's distinct conditions, stripped of trailing notes."""
    condition = condition_spelling().alias("condition")
    return (
        links.filter_by_kind(patient_links, links.DIAGNOSIS)
        .join(diagnoses.select("diagnoses_id", condition).dropna(), "diagnoses_id")
        .select("patient_id", "condition")
        .distinct()
    )


def _infer_indications(
    conditions: DataFrame, prescriptions: DataFrame, n_patients: int
) -> DataFrame:
    """Return `condition`, `medication_id` and `evidence` for significantly associated pairs."""
    basket_items = union_by_name([conditions, prescriptions]).select(
        F.col("patient_id").alias("basket"),
        F.struct("condition", "medication_id").alias("item"),
    )
    pairs = frequent_pairs(
        basket_items, _MIN_PATIENTS, is_first=F.col("item.condition").isNotNull()
    )
    observed = F.col("n_both")
    expected = F.col("n_a").cast("double") * F.col("n_b") / max(n_patients, 1)
    log_likelihood_ratio = observed * F.log(observed / expected) - (observed - expected)
    return pairs.filter(
        (observed >= _MIN_LIFT * expected) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    ).select(
        "item_a.condition",
        "item_b.medication_id",
        log_likelihood_ratio.alias("evidence"),
    )
