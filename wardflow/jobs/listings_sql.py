"""DuckDB SQL equivalents of the jobs in `jobs.listings`."""

from wardflow.jobs.common_sql import collation_key

FILTER_EQUAL = f"""
SELECT * FROM patients WHERE {collation_key("gender")} = {collation_key("'f'")}
"""

VISITS_BETWEEN = "SELECT * FROM visits WHERE visit_duration BETWEEN 60 AND 119"

HEAD_NURSES = "SELECT * EXCLUDE (supervisor_id) FROM nurses WHERE supervisor_id IS NULL"

STAFF_DIRECTORY = """
SELECT nurse_id AS staff_id, last_name AS surname, first_name AS given_name, 'nurse' AS role
FROM nurses
"""

SUPERVISED_ACROSS_DEPARTMENTS = """
SELECT n.nurse_id, n.department_id, n.supervisor_id, s.department_id AS supervisor_department_id
FROM nurses n JOIN nurses s ON s.nurse_id = n.supervisor_id AND s.department_id <> n.department_id
"""

PATIENT_ROOMS = (
    "SELECT patient_id, last_name, rooms.* FROM patients JOIN rooms USING (room_id)"
)

ROOM_DEPARTMENTS = "SELECT * FROM rooms LEFT JOIN departments USING (department_id)"

NURSE_DEPARTMENTS = """
SELECT department_id, department_name, nurse_id, last_name, first_name
FROM nurses LEFT JOIN departments USING (department_id)
"""

PRECHECK_REQUESTS = """
SELECT DISTINCT request_id, medication_id, amount, dosage,
       if(dosage IS NULL OR dosage < amount, 'insufficient', 'ok') AS outcome
FROM dosage_requests JOIN medications USING (medication_id)
"""

PROJECTED_STOCK = (
    "SELECT *, dosage::BIGINT + 100 - 3 * 28 AS projected_dosage FROM medications"
)

VISIT_SLOTS = """
SELECT visit_id, visit_duration, floor(visit_duration / 15)::BIGINT AS full_slots FROM visits
"""

FOLLOW_UP_DATES = """
SELECT *, visit_date + if(visit_duration >= 60, 7, 30) AS follow_up_date FROM new_visits
"""

CHECK_REQUEST_CLOCKS = """
SELECT medication_id, count(*) AS n_rows, count(*) - count(requested_at) AS untimed_rows,
       count(*) FILTER (requested_at > localtimestamp) AS rows_after_now,
       count(*) FILTER (requested_at::DATE > current_date) AS rows_after_today
FROM dosage_requests GROUP BY medication_id
"""
