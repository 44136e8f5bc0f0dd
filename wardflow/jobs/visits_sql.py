"""DuckDB SQL reference queries for the jobs in `jobs.visits`."""

from wardflow.jobs.common_sql import parse_date_strict

COUNT_AT_LEAST = (
    "SELECT count(*) FILTER (visit_duration >= 60) AS visit_count FROM visits"
)

COUNT_VISITS_FUNCTION = """
SELECT visit_duration AS duration,
       (sum(count(*)) OVER (ORDER BY visit_duration DESC))::BIGINT AS visit_count
FROM visits WHERE visit_duration IS NOT NULL GROUP BY visit_duration
UNION ALL
SELECT NULL, 0
"""

UNION_ALL = f"""
SELECT 'visits' AS origin, visit_id, NULL::BIGINT AS patient_id,
       {parse_date_strict("visit_date")} AS visit_date, visit_duration
FROM visits
UNION ALL
SELECT 'new_visits', NULL, patient_id, visit_date, visit_duration FROM new_visits
"""
