"""DuckDB SQL reference queries for the jobs in `jobs.upkeep`."""

from wardflow.jobs.care_sql import PATIENT_IDENTITY_GROUPS
from wardflow.jobs.common_sql import collation_key

_DUPLICATE_PREFIXES = f"""
SELECT medication_id,
       min(medication_id) OVER (PARTITION BY {collation_key("medication_name[:1]")}) AS holder
FROM medications WHERE medication_name IS NOT NULL QUALIFY holder < medication_id
"""

ENFORCE_CONSTRAINTS = f"""
WITH kept_rooms AS (FROM rooms SEMI JOIN departments USING (department_id)),
kept_patients AS (FROM patients SEMI JOIN kept_rooms USING (room_id)),
refused(table_name, row_id, reason, cause_id) AS (
    SELECT 'rooms', room_id, 'foreign_key', department_id
    FROM rooms ANTI JOIN departments USING (department_id)
    UNION ALL
    SELECT 'nurses', nurse_id, 'foreign_key', department_id
    FROM nurses ANTI JOIN departments USING (department_id)
    UNION ALL
    SELECT 'patients', patient_id, 'foreign_key', room_id
    FROM patients ANTI JOIN kept_rooms USING (room_id)
    UNION ALL
    SELECT 'new_visits', patient_id, 'foreign_key', patient_id
    FROM new_visits ANTI JOIN kept_patients USING (patient_id) WHERE patient_id IS NOT NULL
    UNION ALL
    SELECT 'medications', medication_id, 'unique_prefix', holder FROM ({_DUPLICATE_PREFIXES})
)
SELECT table_name, row_id, reason, cause_id, count(*) AS n_rows FROM refused GROUP BY ALL
"""


def _atomic_append_sql(table: str, reason: str, violations_sql: str) -> str:
    return f"""
        WITH faults AS (SELECT count(*) AS n FROM ({violations_sql}))
        SELECT 'stored' AS outcome, if(n = 0, (SELECT count(*) FROM {table}), 0) AS n_rows
        FROM faults
        UNION ALL
        SELECT '{reason}', n FROM faults WHERE n > 0"""


CHECKED_APPEND = _atomic_append_sql(
    "nurses", "foreign_key", "FROM nurses ANTI JOIN departments USING (department_id)"
)

APPEND_MEDICATIONS = _atomic_append_sql(
    "medications", "unique_prefix", _DUPLICATE_PREFIXES
)

MERGE_DUPLICATE_PATIENTS = f"""
WITH groups AS MATERIALIZED ({PATIENT_IDENTITY_GROUPS}),
links AS (
    SELECT group_id, count(*) AS n FROM patient_links JOIN groups USING (patient_id) GROUP BY 1
), bookings AS (
    SELECT group_id, count(*) AS n FROM new_visits JOIN groups USING (patient_id) GROUP BY 1
)
SELECT patients.*, group_size AS n_records, coalesce(links.n, 0) AS n_links,
       coalesce(bookings.n, 0) AS n_bookings
FROM patients
JOIN groups USING (patient_id)
LEFT JOIN links USING (group_id)
LEFT JOIN bookings USING (group_id)
WHERE patient_id = group_id
"""

# Compares spellings pairwise, checking for a single edit at the first differing position.
STANDARDIZE_DIAGNOSES = """
WITH spelled AS (
    SELECT diagnoses_id,
           nullif(lower(trim(split_part(diagnosis_result, ':', 1), ' ')), '') AS spelling
    FROM diagnoses
), counted AS (
    SELECT spelling, count(*) AS n FROM spelled WHERE spelling IS NOT NULL GROUP BY spelling
), pairs AS (
    SELECT rare.spelling AS a, common.spelling AS b, common.n,
           list_filter(range(1, length(a) + 2), lambda k: a[k] <> b[k])[1] AS i
    FROM counted rare JOIN counted common
      ON common.n >= 5 * rare.n AND abs(length(rare.spelling) - length(common.spelling)) <= 1
), corrections AS (
    SELECT a AS spelling, first(b ORDER BY n DESC, b) AS name FROM pairs
    WHERE a[i + 1:] IN (b[i:], b[i + 1:]) OR a[i:] = b[i + 1:]
       OR (a[i] = b[i + 1] AND a[i + 1] = b[i] AND a[i + 2:] = b[i + 2:])
    GROUP BY a
)
SELECT diagnoses_id, spelling, coalesce(name, spelling) AS condition_name,
       name IS NOT NULL AS is_corrected
FROM spelled LEFT JOIN corrections USING (spelling)
"""
