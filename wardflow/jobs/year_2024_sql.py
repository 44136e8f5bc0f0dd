"""DuckDB SQL reference queries for the jobs in `jobs.year_2024`."""

from wardflow.jobs.audit_sql import WITH_STATES
from wardflow.jobs.common_sql import parse_date_strict
from wardflow.jobs.streams_sql import PHARMACY_OUTCOMES

MIDYEAR_BOOKINGS_2024 = """
SELECT patient_id, last_name, first_name, visit_date, visit_duration,
       (visit_date - DATE '2024-07-01')::INT AS days_ahead
FROM new_visits LEFT JOIN patients USING (patient_id) WHERE days_ahead BETWEEN 0 AND 29
"""

_WITH_ARCHIVE = f"""
WITH named AS (
    SELECT table_name, target_id, patient_id, day FROM patient_links JOIN (
        SELECT 'visits' AS table_name, 'visit' AS link_kind, visit_id AS target_id,
               {parse_date_strict("visit_date")} AS day
        FROM visits
        UNION ALL
        SELECT 'diagnoses', 'diagnosis', diagnoses_id, {parse_date_strict("date_of_diagnosis")}
        FROM diagnoses
    ) USING (link_kind, target_id)
), inactive AS (
    SELECT patient_id FROM patients
    EXCEPT SELECT patient_id FROM named WHERE day >= '2024-07-01'
    EXCEPT SELECT patient_id FROM new_visits WHERE visit_date >= '2024-07-01'
), archived(table_name, row_id) AS (
    SELECT 'patients', patient_id FROM inactive
    UNION ALL
    SELECT 'patient_links', patient_id FROM patient_links SEMI JOIN inactive USING (patient_id)
    UNION ALL
    SELECT 'new_visits', patient_id FROM new_visits SEMI JOIN inactive USING (patient_id)
    UNION ALL
    SELECT table_name, target_id FROM named
    GROUP BY ALL HAVING bool_and(patient_id IN (SELECT patient_id FROM inactive))
)"""

MIDYEAR_ARCHIVE_2024 = f"""{_WITH_ARCHIVE}
SELECT table_name, row_id, count(*) AS n_rows FROM archived GROUP BY ALL
"""

MIDYEAR_RESTORE_2024 = f"""{_WITH_ARCHIVE},
back AS (FROM inactive SEMI JOIN patient_intake USING (patient_id)),
wanted(table_name, row_id) AS (
    SELECT unnest(['patients', 'patient_links', 'new_visits']), patient_id FROM back
    UNION ALL
    SELECT table_name, target_id FROM named SEMI JOIN back USING (patient_id)
)
SELECT table_name, row_id, count(*) AS n_rows
FROM archived SEMI JOIN wanted USING (table_name, row_id) GROUP BY ALL
"""

MIDYEAR_VISITS_2024 = """
SELECT greatest(
           0,
           (SELECT max(visit_id) FROM visits),
           (SELECT max(target_id) FROM patient_links WHERE link_kind = 'visit')
       ) + row_number() OVER (
           ORDER BY visit_date, patient_id, visit_duration NULLS FIRST
       ) AS visit_id,
       patient_id, visit_date::VARCHAR AS visit_date, visit_duration
FROM new_visits SEMI JOIN patients USING (patient_id) WHERE visit_date < DATE '2024-07-01'
"""

YEAR_END_STOCKTAKING_2024 = f"""{WITH_STATES},
lowered AS (
    SELECT medication_id, medication_name, dosage FROM latest WHERE dosage >= 25
    UNION ALL
    SELECT medication_id, medication_name, if(dosage >= 25, dosage - 1, dosage)
    FROM latest WHERE medication_id = 20 AND dosage >= 1
)
SELECT medication_id, old_name AS name, old_dosage::BIGINT AS dosage_before,
       dosage::BIGINT AS dosage_after, changed_at AS change_time
FROM steps WHERE old_dosage <> dosage
UNION ALL
SELECT *, dosage - 1, TIMESTAMP '2025-01-01 00:00:00' FROM lowered
"""

WHOLE_PHARMACY_STREAM_2024 = PHARMACY_OUTCOMES

YEAR_END_AUDIT_2024 = f"""{WITH_STATES}
SELECT medication_id, m.medication_name AS name, m.dosage AS dosage_before,
       l.dosage AS dosage_after, TIMESTAMP '2025-01-01 00:00:00' AS change_time
FROM medications m JOIN latest l USING (medication_id) WHERE m.dosage <> l.dosage
"""
