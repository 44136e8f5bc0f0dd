"""Reports that join patients, rooms and staff. Values are returned exactly as stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.joins import lookup_join, tiled_join
from wardflow.operators.sets import union_by_name
from wardflow.workspace import materialize

# Join visits first, while bucketed patients are still partitioned on the join key, and join rooms
# to departments in a subquery. Patients are then shuffled once if bucketed, and twice otherwise.
PATIENT_INFO_QUERY = """
SELECT patient.patient_id, patient.last_name, patient.first_name, patient.date_of_birth,
       patient.gender, place.room_number, place.department_name,
       visit.visit_date, visit.visit_duration
FROM {patients} patient
LEFT JOIN {visits} visit ON visit.visit_id = patient.patient_id
JOIN (
    SELECT room_id, room_number, department_name
    FROM {rooms} LEFT JOIN {departments} USING (department_id)
) place ON place.room_id = patient.room_id
"""

ROOM_OCCUPANCY_QUERY = """
SELECT room_id, room_number, department_id, coalesce(n_patients, 0) AS n_patients
FROM {rooms}
LEFT JOIN (SELECT room_id, count(*) AS n_patients FROM {patients} GROUP BY room_id) USING (room_id)
"""

_DIAGNOSIS_REPORT_COLUMNS = [
    *("patient_id", "diagnoses_id", "last_name", "first_name"),
    *("diagnosis_result", "date_of_diagnosis"),
]


def patient_info(
    patients: DataFrame, rooms: DataFrame, departments: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return patients in a known room, with the room, department and visit with the same id."""
    return patients.sparkSession.sql(
        PATIENT_INFO_QUERY,
        patients=patients,
        rooms=rooms,
        departments=departments,
        visits=visits,
    )


def patient_locations(
    patients: DataFrame, rooms: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return all patients with `room_number` and `department_name`, null where unmatched."""
    locations = rooms.join(departments, "department_id", "left").drop("department_id")
    return patients.join(locations, "room_id", "left")


def visit_report(links: DataFrame, patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Return one row per link of a known patient, with the visit date and duration if present."""
    return (
        links.select("patient_id", "visit_id")
        .join(patients, "patient_id")
        .join(visits, "visit_id", "left")
        .select(
            "patient_id",
            "visit_id",
            "first_name",
            "last_name",
            "visit_date",
            "visit_duration",
        )
    )


def medication_report(
    links: DataFrame, patients: DataFrame, medications: DataFrame, dosage: int = 1
) -> DataFrame:
    """Return one row per link from a known patient to a medication with the given dosage."""
    return (
        links.select("patient_id", "medication_id")
        .join(medications.filter(F.col("dosage") == dosage), "medication_id")
        .join(patients, "patient_id")
        .select(
            "patient_id",
            "medication_id",
            "first_name",
            "last_name",
            "medication_name",
            "dosage",
        )
    )


def diagnosis_report(
    links: DataFrame, patients: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Return each patient once per link, or once if unlinked, with the diagnosis if present.

    Spark cannot split a skewed key on the nullable side of an outer join, so linked and unlinked
    patients are computed separately. The long diagnosis text is joined last so that it is
    shuffled only once.
    """
    linked = links.select("patient_id", "diagnoses_id").join(patients, "patient_id")
    unlinked = patients.join(
        links.select("patient_id").distinct(), "patient_id", "left_anti"
    )
    return union_by_name(
        [linked.join(diagnoses, "diagnoses_id", "left"), unlinked]
    ).select(_DIAGNOSIS_REPORT_COLUMNS)


def single_diagnosis_report(
    links: DataFrame, patients: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Build `diagnosis_report` with plain outer joins, for links with no skew on `patient_id`."""
    diagnosed = links.select("patient_id", "diagnoses_id").join(
        diagnoses, "diagnoses_id", "left"
    )
    return patients.join(diagnosed, "patient_id", "left").select(
        _DIAGNOSIS_REPORT_COLUMNS
    )


def room_nurse_report(
    departments: DataFrame, rooms: DataFrame, nurses: DataFrame
) -> DataFrame:
    """For each department, return the room and optional nurse whose ids equal the department id."""
    return (
        departments.select(F.col("department_id").alias("room_id"))
        .join(rooms, "room_id")
        .join(nurses, F.col("room_id") == F.col("nurse_id"), "left")
        .select("room_number", "last_name", "first_name")
    )


def room_nurse_roster(
    departments: DataFrame, rooms: DataFrame, nurses: DataFrame
) -> DataFrame:
    """Pair each room of a known department with each of its nurses, keeping unstaffed rooms."""
    known_rooms = materialize(rooms.join(departments, "department_id", "left_semi"))
    staffed_departments = nurses.select("department_id").distinct()
    pairs = tiled_join(known_rooms, nurses.drop("supervisor_id"), "department_id")
    roster = union_by_name(
        [
            pairs,
            lookup_join(known_rooms, staffed_departments, "department_id", "left_anti"),
        ]
    )
    return roster.select(
        "department_id", "room_id", "nurse_id", "room_number", "last_name", "first_name"
    )
