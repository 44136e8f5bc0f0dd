"""DuckDB SQL reference queries for the jobs in `jobs.stock`."""

# Recursive CTE that applies each medication's requests sequentially to its running balance.
WITH_LEDGER_TEMPLATE = """
WITH RECURSIVE calls AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY medication_id ORDER BY {order}) AS step
    FROM ({requests})
), balances AS (
    SELECT medication_id, 0::BIGINT AS step, NULL::BIGINT AS dosage_before,
           dosage::BIGINT AS dosage_after
    FROM medications
    UNION ALL
    SELECT c.medication_id, c.step, b.dosage_after,
           CASE WHEN b.dosage_after < c.amount THEN b.dosage_after
                ELSE b.dosage_after - c.amount END
    FROM balances b JOIN calls c ON c.medication_id = b.medication_id AND c.step = b.step + 1
), ledger AS MATERIALIZED (
    SELECT request_id, c.medication_id, amount, requested_at,
           CASE WHEN b.step IS NULL THEN 'not_found'
                WHEN dosage_before IS NULL OR dosage_before < amount THEN 'insufficient'
                ELSE 'ok' END AS status,
           dosage_before, dosage_after
    FROM calls c LEFT JOIN balances b ON c.medication_id = b.medication_id AND c.step = b.step
), closing AS (
    SELECT medication_id, last(dosage_after ORDER BY step) AS closing_dosage
    FROM balances GROUP BY medication_id
)
"""
WITH_LEDGER = WITH_LEDGER_TEMPLATE.format(
    requests="SELECT DISTINCT * FROM dosage_requests", order="request_id"
)

TAKE_DOSAGE = """
WITH call AS (
    SELECT CASE WHEN count(*) = 0 THEN 'Nonexistent record for the given medication.'
                WHEN max(dosage) >= 1 THEN 'ok'
                ELSE 'Insufficient medication dosage.' END
    FROM medications WHERE medication_id = 20
)
SELECT medication_id, medication_name, dosage - taken AS dosage, (FROM call) AS outcome,
       taken::BIGINT AS audit_rows
FROM (SELECT *, if(medication_id = 20 AND dosage >= 1, 1, 0) AS taken FROM medications)
"""

DISPENSE_BATCH = f"{WITH_LEDGER} SELECT * FROM ledger"

STOCK_AFTER_DISPENSE = f"""{WITH_LEDGER}
SELECT medication_id, medication_name, closing_dosage AS dosage
FROM medications JOIN closing USING (medication_id)
"""

DISPENSE_AUDIT_TRAIL = f"""{WITH_LEDGER}
SELECT request_id, medication_id, medication_name AS name, dosage_before, dosage_after,
       requested_at AS change_time
FROM ledger JOIN medications USING (medication_id)
WHERE status = 'ok' AND amount <> 0
"""

DISPENSE_IN_INSTALLMENTS = f"""{WITH_LEDGER}
SELECT run_no::INT AS run_no, medication_id,
       first(dosage_before ORDER BY request_id) AS opening_dosage,
       last(dosage_after ORDER BY request_id) AS closing_dosage,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'insufficient') AS n_insufficient
FROM (
    SELECT *, 1 + 3 * (row_number() OVER (ORDER BY request_id) - 1) // count(*) OVER () AS run_no
    FROM ledger
)
WHERE status <> 'not_found' GROUP BY ALL
"""

DAILY_STOCK_MOVEMENT = f"""{WITH_LEDGER}
SELECT medication_id, requested_at::DATE AS request_date, count(*) AS n_requests,
       count(*) FILTER (status = 'insufficient') AS n_refused,
       coalesce(sum(amount) FILTER (status = 'ok' AND amount > 0), 0)::BIGINT AS units_out,
       coalesce(-sum(amount) FILTER (status = 'ok' AND amount < 0), 0)::BIGINT AS units_in,
       min(dosage_after) AS lowest_dosage
FROM ledger WHERE status <> 'not_found' AND requested_at IS NOT NULL GROUP BY ALL
"""

SHORTAGE_SPELLS = f"""{WITH_LEDGER}
SELECT medication_id, min(request_id) AS first_request_id, max(request_id) AS last_request_id,
       count(*) AS n_refused, coalesce(sum(amount) FILTER (amount > 0), 0)::BIGINT AS units_refused,
       ended_by
FROM (
    SELECT *, min(request_id) FILTER (status = 'ok')
                  OVER (PARTITION BY medication_id ORDER BY request_id DESC) AS ended_by
    FROM ledger
)
WHERE status = 'insufficient' GROUP BY medication_id, ended_by
"""

REORDER_LIST = f"""{WITH_LEDGER}
SELECT medication_id, medication_name, closing_dosage, recent_demand,
       recent_demand - coalesce(closing_dosage, 0) AS order_units
FROM medications
JOIN closing USING (medication_id)
JOIN (
    SELECT medication_id, sum(amount)::BIGINT AS recent_demand FROM calls
    WHERE amount > 0 AND requested_at::DATE BETWEEN '2024-12-04' AND '2024-12-31' GROUP BY ALL
) USING (medication_id)
WHERE order_units > 0
"""

RECONCILE_STOCK = f"""{WITH_LEDGER}
SELECT medication_id, dosage AS opening_dosage, closing_dosage,
       count(*) FILTER (amount <> 0) AS audit_rows,
       coalesce(-sum(amount), 0)::BIGINT AS audited_change,
       min(request_id) FILTER (amount IS NULL) AS erased_by, erased_by IS NULL AS adds_up
FROM medications
JOIN closing USING (medication_id)
LEFT JOIN (FROM ledger WHERE status = 'ok') USING (medication_id)
GROUP BY medication_id, dosage, closing_dosage
"""

LOW_STOCK_MEDICATIONS = """
SELECT *,
       CASE WHEN dosage IS NULL THEN 'unknown' WHEN dosage <= 0 THEN 'out' ELSE 'low' END
           AS stock_state,
       5 - dosage::BIGINT AS shortfall
FROM medications WHERE dosage IS NULL OR dosage < 5
"""

UNUSUAL_WITHDRAWALS = """
SELECT request_id, medication_id, amount, median(amount) OVER same AS median_amount,
       count(*) OVER same AS n_requests
FROM (SELECT DISTINCT * FROM dosage_requests WHERE medication_id IS NOT NULL AND amount > 0)
WINDOW same AS (PARTITION BY medication_id)
QUALIFY amount > 5 * median_amount
"""

REVERSE_UNUSUAL_WITHDRAWALS = f"""{WITH_LEDGER}
SELECT request_id, medication_id, amount AS units,
       if(refilled IS NULL, 'insufficient', 'ok') AS status,
       (refilled - amount)::BIGINT AS dosage_before, refilled::BIGINT AS dosage_after
FROM (
    SELECT request_id, medication_id, amount,
           closing_dosage + sum(amount) OVER (PARTITION BY medication_id ORDER BY request_id)
               AS refilled
    FROM ledger JOIN closing USING (medication_id)
    WHERE status = 'ok' AND request_id IN (SELECT request_id FROM ({UNUSUAL_WITHDRAWALS}))
)
"""

# Recursive CTE that applies each medication's updates and requests sequentially,
# producing its state after each event.
WITH_PHARMACY_STATES = """
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY medication_id ORDER BY clock NULLS FIRST, entry_kind DESC, entry_id
    ) AS step
    FROM (
        SELECT *, max(change_time) OVER (
            PARTITION BY medication_id, entry_kind ORDER BY entry_id
        ) AS clock
        FROM (
            SELECT 'edit' AS entry_kind, update_id AS entry_id, medication_id, medication_name,
                   dosage AS units, changed_at AS change_time
            FROM medication_updates
            UNION
            SELECT 'call', request_id, medication_id, NULL, amount, requested_at
            FROM dosage_requests
        )
    )
), states AS (
    SELECT medication_id, 0::BIGINT AS step, medication_name AS name, dosage::BIGINT AS dosage
    FROM (SELECT DISTINCT medication_id FROM entries) LEFT JOIN medications USING (medication_id)
    UNION ALL
    SELECT e.medication_id, e.step, if(entry_kind = 'edit', medication_name, name),
           CASE WHEN entry_kind = 'edit' THEN units WHEN dosage < units THEN dosage
                ELSE dosage - units END
    FROM states s JOIN entries e ON e.medication_id = s.medication_id AND e.step = s.step + 1
)
"""

OPERATE_PHARMACY = f"""{WITH_PHARMACY_STATES}
SELECT entry_kind, entry_id, e.medication_id, earlier.name, earlier.dosage AS dosage_before,
       later.dosage AS dosage_after, change_time
FROM entries e
JOIN states earlier ON earlier.medication_id = e.medication_id AND earlier.step = e.step - 1
JOIN states later ON later.medication_id = e.medication_id AND later.step = e.step
WHERE earlier.dosage <> later.dosage
"""

CLOSE_STOCK_PERIOD = f"""{WITH_PHARMACY_STATES}, moved AS (
    SELECT e.medication_id, bool_or(entry_kind = 'edit') AS is_edited,
           sum(greatest(earlier.dosage - later.dosage, 0)) FILTER (entry_kind = 'call') AS issued,
           sum(greatest(later.dosage - earlier.dosage, 0)) FILTER (entry_kind = 'call') AS refilled,
           sum(later.dosage - earlier.dosage) FILTER (entry_kind = 'edit') AS corrected,
           count(*) FILTER ((earlier.dosage IS NULL) <> (later.dosage IS NULL)) AS unlogged,
           last(later.dosage ORDER BY e.step) AS last_dosage
    FROM entries e
    JOIN states earlier ON earlier.medication_id = e.medication_id AND earlier.step = e.step - 1
    JOIN states later ON later.medication_id = e.medication_id AND later.step = e.step
    GROUP BY e.medication_id
)
SELECT 1 AS period, coalesce(m.medication_id, moved.medication_id) AS medication_id,
       dosage::BIGINT AS opening_dosage, coalesce(issued, 0)::BIGINT AS units_issued,
       coalesce(refilled, 0)::BIGINT AS units_refilled, 0::BIGINT AS units_put_back,
       coalesce(corrected, 0)::BIGINT AS units_corrected, coalesce(unlogged, 0) AS n_unlogged,
       if(moved.medication_id IS NULL, dosage, last_dosage) AS closing_dosage,
       closing_dosage - (opening_dosage - units_issued + units_refilled + units_corrected)
           AS units_unexplained
FROM medications m FULL JOIN moved ON m.medication_id = moved.medication_id
WHERE m.medication_id IS NOT NULL OR is_edited
"""
