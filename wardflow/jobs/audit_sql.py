"""DuckDB reference queries for `jobs.audit`."""

WITH_STATES = """
WITH states AS (
    SELECT DISTINCT * FROM medication_updates
    UNION ALL BY NAME
    SELECT * FROM medications
), steps AS (
    SELECT *, row_number() OVER in_order = 1 AS is_first,
           lag(medication_name) OVER in_order AS old_name, lag(dosage) OVER in_order AS old_dosage
    FROM states
    WINDOW in_order AS (PARTITION BY medication_id ORDER BY update_id NULLS FIRST)
), latest AS (
    SELECT *, count(update_id) OVER (PARTITION BY medication_id) AS n_updates FROM states
    QUALIFY update_id IS NOT DISTINCT FROM max(update_id) OVER (PARTITION BY medication_id)
)
"""

UPDATE_WHERE = (
    "SELECT * REPLACE (if(dosage >= 25, dosage - 1, dosage) AS dosage) FROM medications"
)

MERGE_MEDICATION_UPDATES = f"""{WITH_STATES}
SELECT medication_id, medication_name, dosage, n_updates,
       medication_id NOT IN (SELECT medication_id FROM medications) AS is_new
FROM latest
"""

AUDIT_UPDATE_LOG = f"""{WITH_STATES}
SELECT update_id, medication_id, old_name AS name, old_dosage AS dosage_before,
       dosage AS dosage_after, changed_at AS change_time
FROM steps WHERE old_dosage <> dosage
"""

AUDIT_BLIND_SPOTS = f"""{WITH_STATES}
SELECT update_id, medication_id,
       CASE WHEN is_first THEN 'insert'
            WHEN old_dosage IS NOT NULL AND dosage IS NULL THEN 'to_null'
            WHEN old_dosage IS NULL AND dosage IS NOT NULL THEN 'from_null'
            WHEN old_dosage IS NOT DISTINCT FROM dosage
                 AND old_name IS DISTINCT FROM medication_name THEN 'rename' END AS change_kind,
       old_name AS name_before, medication_name AS name_after,
       old_dosage AS dosage_before, dosage AS dosage_after
FROM steps WHERE update_id IS NOT NULL AND change_kind IS NOT NULL
"""

MEDICATION_HISTORY = f"""{WITH_STATES}
SELECT medication_id, row_number() OVER by_version AS version_no, medication_name, dosage,
       update_id AS from_update_id, lead(update_id) OVER by_version AS to_update_id,
       changed_at AS valid_from, lead(changed_at) OVER by_version AS valid_to,
       to_update_id IS NULL AS is_current
FROM steps
WHERE is_first OR old_name IS DISTINCT FROM medication_name OR old_dosage IS DISTINCT FROM dosage
WINDOW by_version AS (PARTITION BY medication_id ORDER BY update_id NULLS FIRST)
"""

MEDICATIONS_AS_OF = """
SELECT DISTINCT ON (medication_id)
       medication_id, medication_name, dosage, update_id AS last_update_id
FROM (
    FROM medication_updates WHERE changed_at <= TIMESTAMP '2024-07-01 00:00:00'
    UNION ALL BY NAME
    FROM medications
)
ORDER BY update_id DESC NULLS LAST
"""
