"""DuckDB SQL reference queries for the final results of the jobs in `jobs.streams`."""

from wardflow.jobs import audit_sql, intake_sql, stock_sql

STREAM_DISPENSE = stock_sql.DISPENSE_BATCH

_FIRST_ARRIVALS = """
FROM request_arrivals QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY request_id)
"""

STREAM_DISPENSE_LATE = f"""
{stock_sql.WITH_LEDGER_TEMPLATE.format(requests=_FIRST_ARRIVALS, order="arrival_id")}
SELECT request_id, arrival_id, ledger.* EXCLUDE (request_id),
       status <> 'not_found' AND request_id < max(request_id) OVER (
           PARTITION BY ledger.medication_id ORDER BY arrival_id
       ) AS is_late
FROM ledger JOIN calls USING (request_id)
"""

STREAM_LOW_STOCK_ALERTS = f"""{stock_sql.WITH_LEDGER}
SELECT request_id, medication_id, requested_at, dosage_before, dosage_after
FROM ledger WHERE status = 'ok' AND dosage_before >= 5 AND dosage_after < 5
"""

STREAM_AUDIT_CHANGES = audit_sql.AUDIT_UPDATE_LOG

STREAM_VALIDATED_APPEND = (
    f"{intake_sql.build_appended_cte(check_rooms=True)} SELECT * FROM appended"
)

STREAM_MEDICATION_TABLE = f"""{audit_sql.WITH_STATES}
SELECT medication_id, medication_name, dosage, update_id AS last_update_id FROM latest
"""

STREAM_COUNT_VISITS = """
SELECT threshold, (SELECT count(*) FROM visits WHERE visit_duration >= threshold) AS visit_count
FROM (SELECT unnest([30, 45, 60, 75, 90, 120]) AS threshold)
"""

STREAM_DAILY_DEMAND = """
SELECT medication_id, requested_at::DATE AS request_date, count(*) AS n_requests,
       sum(amount)::BIGINT AS units, max(amount) AS largest_amount
FROM (SELECT DISTINCT * FROM dosage_requests)
WHERE medication_id IS NOT NULL AND requested_at IS NOT NULL AND amount > 0 GROUP BY ALL
"""

STREAM_BOOKING_INFO = """
SELECT b.*, last_name, first_name, room_number, department_name,
       b.patient_id IS NOT NULL AND p.patient_id IS NULL AS is_orphan
FROM new_visits b
LEFT JOIN patients p ON p.patient_id = b.patient_id
LEFT JOIN rooms USING (room_id)
LEFT JOIN departments USING (department_id)
"""

# Returns all events, including those that would still be buffered (null `release_id`).
PHARMACY_OUTCOMES = """
WITH RECURSIVE deliveries AS (
    SELECT 'edit' AS entry_kind, update_id AS entry_id, arrival_id, medication_id,
           dosage AS units, changed_at AS own_time
    FROM update_arrivals
    UNION ALL
    SELECT 'call', request_id, arrival_id, medication_id, amount, requested_at FROM request_arrivals
), counted AS MATERIALIZED (
    SELECT *, max(own_time) OVER (
        PARTITION BY entry_kind, medication_id ORDER BY arrival_id
    ) AS clock
    FROM (
        FROM deliveries
        QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY entry_kind, entry_id)
    )
), reached AS (
    SELECT least(by_edits, by_calls) AS mark, min(arrival_id) AS reached_with
    FROM (
        SELECT arrival_id, max(if(entry_kind = 'edit', clock, NULL)) OVER so_far AS by_edits,
               max(if(entry_kind = 'call', clock, NULL)) OVER so_far AS by_calls
        FROM counted WINDOW so_far AS (ORDER BY arrival_id)
    )
    WHERE by_edits IS NOT NULL AND by_calls IS NOT NULL GROUP BY mark
), entries AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY medication_id
        ORDER BY release_id NULLS LAST, clock NULLS FIRST, entry_kind DESC, arrival_id
    ) AS step
    FROM (
        SELECT counted.*, CASE WHEN clock IS NULL OR reached_with < arrival_id THEN arrival_id
                               ELSE reached_with END AS release_id
        FROM counted ASOF LEFT JOIN reached ON clock + INTERVAL 1 HOUR <= mark
    )
), states AS (
    SELECT e.medication_id, 0::BIGINT AS step, m.medication_id IS NOT NULL AS is_stored,
           NULL::BIGINT AS version, m.dosage::BIGINT AS dosage
    FROM (SELECT DISTINCT medication_id FROM entries) e
    LEFT JOIN medications m ON m.medication_id = e.medication_id
    UNION ALL
    SELECT e.medication_id, e.step, is_stored OR entry_kind = 'edit',
           if(entry_kind = 'edit', greatest(version, entry_id), version),
           CASE WHEN entry_kind = 'edit' THEN if(version > entry_id, dosage, units)
                WHEN dosage < units THEN dosage ELSE dosage - units END
    FROM states s JOIN entries e ON e.medication_id = s.medication_id AND e.step = s.step + 1
)
SELECT entry_kind, entry_id, arrival_id, e.medication_id, release_id,
       CASE WHEN entry_kind = 'edit' THEN if(earlier.version > entry_id, 'stale', 'ok')
            WHEN earlier.is_stored IS NOT TRUE THEN 'not_found'
            WHEN earlier.dosage IS NULL OR earlier.dosage < units THEN 'insufficient'
            ELSE 'ok' END AS status,
       earlier.dosage AS dosage_before, later.dosage AS dosage_after
FROM entries e
LEFT JOIN states earlier ON earlier.medication_id = e.medication_id AND earlier.step = e.step - 1
LEFT JOIN states later ON later.medication_id = e.medication_id AND later.step = e.step
"""

STREAM_OPERATE_PHARMACY = f"FROM ({PHARMACY_OUTCOMES}) WHERE release_id IS NOT NULL"
