"""DuckDB SQL equivalents of the jobs in `jobs.intake`."""

from wardflow.jobs.reports_sql import build_patient_info_sql

_PATIENT_COLUMNS = "patient_id, last_name, first_name, date_of_birth, gender, room_id"


def build_appended_cte(check_rooms: bool) -> str:
    """Build the `appended` CTE: the rows of accepted batches, validated sequentially by batch."""
    return f"""
        WITH RECURSIVE offered AS MATERIALIZED (
            SELECT *, patient_id IS NULL OR room_id IS NULL AS has_null,
                   patient_id IS NOT NULL AND (
                       patient_id IN (SELECT patient_id FROM patients)
                       OR count(*) OVER (PARTITION BY batch_id, patient_id) > 1
                   ) AS is_duplicate,
                   {check_rooms} AND room_id IS NOT NULL
                       AND room_id NOT IN (SELECT room_id FROM rooms) AS is_orphan
            FROM patient_intake
        ), faultless AS MATERIALIZED (
            SELECT batch_id, list(patient_id) AS ids, row_number() OVER (ORDER BY batch_id) AS turn
            FROM offered GROUP BY batch_id HAVING NOT bool_or(has_null OR is_duplicate OR is_orphan)
        ), turns AS (
            SELECT 0::BIGINT AS turn, NULL::BIGINT AS accepted_batch, []::BIGINT[] AS taken
            UNION ALL
            SELECT f.turn, if(list_has_any(taken, ids), NULL, batch_id),
                   if(list_has_any(taken, ids), taken, taken || ids)
            FROM turns t JOIN faultless f ON f.turn = t.turn + 1
        ), appended AS (
            SELECT {_PATIENT_COLUMNS}, batch_id FROM patient_intake JOIN turns ON batch_id = accepted_batch
        )"""


LOAD_PATIENTS = f"""{build_appended_cte(check_rooms=False)}
SELECT * FROM appended UNION ALL BY NAME SELECT * FROM patients
"""

ADMIT_PATIENTS = f"""{build_appended_cte(check_rooms=False)},
stored AS (SELECT {_PATIENT_COLUMNS} FROM appended UNION ALL FROM patients)
SELECT *, patient_id NOT IN (SELECT patient_id FROM patients) AS is_new
FROM ({build_patient_info_sql("stored")})
"""

VALIDATED_APPEND = f"""{build_appended_cte(check_rooms=True)}
SELECT o.batch_id, count(*) AS n_rows, count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (is_duplicate OR a.batch_id < o.batch_id) AS duplicate_rows,
       count(*) FILTER (is_orphan) AS orphan_rows,
       o.batch_id IN (SELECT batch_id FROM appended) AS accepted
FROM offered o LEFT JOIN appended a USING (patient_id) GROUP BY o.batch_id
"""

INTAKE_QUARANTINE = """
SELECT intake_id, patient_id, room_id,
       coalesce(fault, if(row_number() OVER (PARTITION BY patient_id, fault ORDER BY intake_id) = 1,
                          'accepted', 'repeated_key')) AS verdict
FROM (
    SELECT *, CASE WHEN patient_id IS NULL OR room_id IS NULL THEN 'null_value'
                   WHEN patient_id IN (SELECT patient_id FROM patients) THEN 'stored_key'
                   WHEN room_id NOT IN (SELECT room_id FROM rooms) THEN 'unknown_room' END AS fault
    FROM patient_intake
)
"""

UPSERT_PATIENTS = f"""
WITH latest AS (
    SELECT {_PATIENT_COLUMNS} FROM patient_intake
    WHERE patient_id IS NOT NULL AND room_id IN (SELECT room_id FROM rooms)
    QUALIFY intake_id = max(intake_id) OVER (PARTITION BY patient_id)
), changed AS (FROM latest EXCEPT FROM patients)
SELECT *, if(patient_id IN (SELECT patient_id FROM patients), 'updated', 'inserted') AS merge_action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM patients ANTI JOIN changed USING (patient_id)
"""

REFRESH_PATIENT_INFO = f"""
WITH latest AS (
    SELECT {_PATIENT_COLUMNS} FROM patient_intake WHERE patient_id IS NOT NULL AND room_id IS NOT NULL
    QUALIFY intake_id = max(intake_id) OVER (PARTITION BY patient_id)
), merged AS (FROM latest UNION ALL FROM patients ANTI JOIN latest USING (patient_id)),
old_report AS ({build_patient_info_sql("patients")}),
new_report AS ({build_patient_info_sql("merged")})
SELECT *, if(patient_id IN (SELECT patient_id FROM old_report), 'changed', 'added') AS change_kind
FROM (FROM new_report EXCEPT FROM old_report)
UNION ALL
SELECT *, 'removed' FROM old_report ANTI JOIN new_report USING (patient_id)
"""
