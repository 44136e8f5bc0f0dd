"""DuckDB reference queries for `jobs.care`."""

from wardflow.jobs.common_sql import collation_key, parse_date_strict


def _valid_links_sql(kind: str, table: str, join_key: str) -> str:
    """Build a subquery of the distinct `kind` links between existing patients and `table` rows."""
    return f"""(
        SELECT DISTINCT patient_id, {table}.*
        FROM patient_links JOIN patients USING (patient_id) JOIN {table} ON {join_key} = target_id
        WHERE link_kind = '{kind}')"""


def _match_key_sql(expr: str) -> str:
    return collation_key(f"nullif(trim({expr}, ' '), '')")


_VISIT_LINKS = _valid_links_sql("visit", "visits", "visit_id")
_DIAGNOSIS_LINKS = _valid_links_sql("diagnosis", "diagnoses", "diagnoses_id")
_MEDICATION_LINKS = _valid_links_sql("medication", "medications", "medication_id")
_DEPARTMENT_JOINS = """
JOIN patients USING (patient_id) JOIN rooms USING (room_id) JOIN departments USING (department_id)
"""

PATIENT_SUMMARY = f"""
SELECT patient_id, coalesce(n_visits, 0) AS n_visits, coalesce(minutes, 0)::BIGINT AS visit_minutes,
       last_visit_date,
       (SELECT count(*) FROM {_DIAGNOSIS_LINKS} d WHERE d.patient_id = p.patient_id) AS n_diagnoses,
       (SELECT count(*) FROM {_MEDICATION_LINKS} m WHERE m.patient_id = p.patient_id) AS n_medications,
       (SELECT count(*) FROM new_visits b WHERE b.patient_id = p.patient_id) AS n_bookings
FROM patients p
LEFT JOIN (
    SELECT patient_id, count(*) AS n_visits, sum(visit_duration) AS minutes,
           max({parse_date_strict("visit_date")}) AS last_visit_date
    FROM {_VISIT_LINKS} GROUP BY patient_id
) USING (patient_id)
"""

DIAGNOSIS_AT_VISIT = f"""
WITH seen AS (
    SELECT patient_id, visit_id, {parse_date_strict("visit_date")} AS visit_date FROM {_VISIT_LINKS}
), found AS (
    SELECT patient_id, diagnoses_id, {parse_date_strict("date_of_diagnosis")} AS diagnosis_date
    FROM {_DIAGNOSIS_LINKS}
)
SELECT seen.*, diagnoses_id, diagnosis_date, (visit_date - diagnosis_date)::INT AS days_since
FROM seen LEFT JOIN found ON found.patient_id = seen.patient_id AND diagnosis_date <= visit_date
WHERE visit_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY seen.patient_id, visit_id ORDER BY diagnosis_date DESC, diagnoses_id DESC
) = 1
"""

CARE_EPISODES = """
WITH bookings AS (FROM new_visits WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL),
starts AS (
    SELECT patient_id, visit_date AS first_date FROM bookings
    QUALIFY coalesce(
        visit_date - lag(visit_date) OVER (PARTITION BY patient_id ORDER BY visit_date) > 30, true
    )
)
SELECT b.patient_id, first_date, max(visit_date) AS last_date, count(*) AS n_bookings,
       count(DISTINCT visit_date) AS n_days,
       coalesce(sum(visit_duration), 0)::BIGINT AS total_minutes
FROM bookings b ASOF JOIN starts s ON s.patient_id = b.patient_id AND visit_date >= first_date
GROUP BY ALL
"""

MEDICATION_PAIRS = f"""
WITH taken AS (
    SELECT patient_id, medication_id, count(*) OVER (PARTITION BY medication_id) AS n
    FROM {_MEDICATION_LINKS}
)
SELECT a.medication_id AS medication_a, b.medication_id AS medication_b, count(*) AS n_both,
       a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM taken) / (a.n * b.n) AS lift
FROM taken a JOIN taken b ON a.patient_id = b.patient_id AND a.medication_id < b.medication_id
GROUP BY a.medication_id, b.medication_id, a.n, b.n HAVING count(*) >= 3
"""

PATIENT_IDENTITY_GROUPS = f"""
WITH RECURSIVE records AS (
    SELECT patient_id, {_match_key_sql("last_name")} AS l, {_match_key_sql("first_name")} AS f,
           {_match_key_sql("date_of_birth")} AS b, room_id::VARCHAR AS r
    FROM patients
), blocks AS (
    SELECT patient_id, min(patient_id) OVER (PARTITION BY block) AS first_id
    FROM (
        SELECT patient_id,
               unnest([['', f, b, r], [l, '', b, r], [l, f, '', r], [l, f, b, '']]) AS block
        FROM records
    )
    WHERE list_count(block) = 4
), matches AS MATERIALIZED (
    SELECT patient_id AS one, first_id AS other FROM blocks
    UNION SELECT first_id, patient_id FROM blocks
), reached AS (
    SELECT patient_id, patient_id AS source_id FROM patients
    UNION
    SELECT other, source_id FROM reached JOIN matches ON one = patient_id WHERE source_id < other
)
SELECT patient_id, min(source_id) AS group_id,
       count(*) OVER (PARTITION BY min(source_id)) AS group_size
FROM reached GROUP BY patient_id
"""

DEPARTMENT_CENSUS = """
WITH occupancy AS (
    SELECT room_id, department_id, count(patient_id) AS n
    FROM rooms LEFT JOIN patients USING (room_id) GROUP BY ALL
), counted AS (
    SELECT department_id, department_name, count(room_id) AS n_rooms,
           count(*) FILTER (n = 0) AS empty_rooms, coalesce(max(n), 0) AS fullest_room,
           coalesce(sum(n), 0)::BIGINT AS n_patients,
           (SELECT count(*) FROM nurses WHERE nurses.department_id = d.department_id) AS n_nurses
    FROM departments d LEFT JOIN occupancy USING (department_id)
    GROUP BY department_id, department_name
)
SELECT *, n_patients / nullif(n_nurses, 0) AS patients_per_nurse FROM counted
"""

DEPARTMENT_VISIT_LOAD = f"""
SELECT department_id, date_trunc('month', visit_date)::DATE AS visit_month, count(*) AS n_bookings,
       count(*) FILTER (visit_duration >= 60) AS n_long, count(DISTINCT patient_id) AS n_patients,
       coalesce(sum(visit_duration), 0)::BIGINT AS total_minutes
FROM new_visits {_DEPARTMENT_JOINS}
WHERE visit_date IS NOT NULL GROUP BY ROLLUP (department_id, visit_month) HAVING count(*) > 0
"""

TOP_DIAGNOSES_BY_DEPARTMENT = f"""
SELECT department_id,
       (row_number() OVER (PARTITION BY department_id ORDER BY n_patients DESC, diagnosis))::INT
           AS place,
       diagnosis, n_patients
FROM (
    SELECT department_id, lower(trim(diagnosis_result, ' ')) AS diagnosis,
           count(DISTINCT patient_id) AS n_patients
    FROM {_DIAGNOSIS_LINKS} {_DEPARTMENT_JOINS}
    WHERE diagnosis <> '' GROUP BY ALL
)
QUALIFY place <= 3
"""
