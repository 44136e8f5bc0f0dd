"""DuckDB SQL equivalents of the jobs in `jobs.quality`."""

from wardflow.jobs.common_sql import collation_key, parse_date_strict, union_all

_REQUIRED = {
    "patients": ("patient_id", "room_id"),
    "rooms": ("room_id", "department_id"),
    "departments": ("department_id",),
    "nurses": ("nurse_id", "department_id"),
    "diagnoses": ("diagnoses_id",),
    "medications": ("medication_id",),
    "visits": ("visit_id",),
    "patient_intake": ("patient_id", "room_id"),
}
_FOREIGN_KEYS = (
    ("patients", "room_id", "rooms"),
    ("rooms", "department_id", "departments"),
    ("nurses", "department_id", "departments"),
    ("new_visits", "patient_id", "patients"),
    ("medication_updates", "medication_id", "medications"),
)

CHECK_NOT_NULL = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS null_rows FROM {table}"""
    for table, columns in _REQUIRED.items()
    for column in columns
)

CHECK_PRIMARY_KEY = """
SELECT patient_id, count(*) AS n_rows, patient_id IN (SELECT patient_id FROM patients) AS is_stored
FROM (SELECT patient_id FROM patients UNION ALL SELECT patient_id FROM patient_intake)
GROUP BY patient_id HAVING count(patient_id) > 1
"""

CHECK_FOREIGN_KEY = union_all(
    f"""SELECT '{child}' AS child_table, '{key}' AS child_column, {key} AS missing_id,
               count(*) AS n_rows
        FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for child, key, parent in _FOREIGN_KEYS
)

CHECK_UNIQUE_PREFIX = f"""
SELECT min(left(medication_name, 1)) AS prefix, count(*) AS n_rows
FROM medications WHERE medication_name IS NOT NULL
GROUP BY {collation_key("left(medication_name, 1)")} HAVING count(*) > 1
"""

PREFIX_LENGTH_PROFILE = union_all(
    f"""SELECT {length} AS prefix_length, count(*) AS n_prefixes,
               count(*) FILTER (n > 1) AS colliding_prefixes, coalesce(max(n), 0) AS largest_group,
               coalesce(sum(n), 0)::BIGINT - count(*) AS refused_rows
        FROM (SELECT count(*) AS n FROM medications WHERE medication_name IS NOT NULL
              GROUP BY {collation_key(f"left(medication_name, {length})")})"""
    for length in (1, 2, 4, 8, 16, 32)
)

CHECK_NEW_MEDICATIONS = f"""
WITH inserts AS (
    SELECT DISTINCT ON (medication_id) *, {collation_key("left(medication_name, 4)")} AS start
    FROM medication_updates ANTI JOIN medications USING (medication_id) ORDER BY update_id
), taken AS (
    SELECT {collation_key("left(medication_name, 4)")} FROM medications
    WHERE medication_name IS NOT NULL
)
SELECT update_id, medication_id, medication_name, dosage,
       start IS NULL OR start NOT IN (FROM taken)
           AND update_id = min(update_id) OVER (PARTITION BY start) AS accepted
FROM inserts
"""

CHECK_TEXT_DATES = f"""
SELECT *, CASE WHEN coalesce(date_text, '') = '' THEN 'missing'
               WHEN date_text GLOB '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]' THEN 'no_such_day'
               ELSE 'bad_format' END AS problem
FROM (
    SELECT 'patients' AS table_name, patient_id AS row_id, date_of_birth AS date_text FROM patients
    UNION ALL SELECT 'diagnoses', diagnoses_id, date_of_diagnosis FROM diagnoses
    UNION ALL SELECT 'visits', visit_id, visit_date FROM visits
)
WHERE ({parse_date_strict("date_text")}) IS NULL
"""

REPAIR_TEXT_DATES = f"""
SELECT table_name, row_id, date_text,
       try_strptime(date_text, ['%Y-%m-%d', '%Y/%m/%d', '%d.%m.%Y', '%Y-%m-%d %H:%M:%S'])::DATE
           AS repaired_date
FROM ({CHECK_TEXT_DATES}) WHERE year(repaired_date) >= 1
"""

CHECK_PATIENT_LINKS = """
SELECT * FROM (
    SELECT patient_id, link_kind, target_id, count(*) AS n_rows,
           patient_id NOT IN (SELECT patient_id FROM patients) AS patient_missing,
           CASE link_kind
               WHEN 'visit' THEN target_id NOT IN (SELECT visit_id FROM visits)
               WHEN 'diagnosis' THEN target_id NOT IN (SELECT diagnoses_id FROM diagnoses)
               WHEN 'medication' THEN target_id NOT IN (SELECT medication_id FROM medications)
               ELSE true END AS target_missing
    FROM patient_links GROUP BY patient_id, link_kind, target_id
)
WHERE n_rows > 1 OR patient_missing OR target_missing
"""
