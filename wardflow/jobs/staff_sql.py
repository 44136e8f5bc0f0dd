"""DuckDB SQL equivalents of the jobs in `jobs.staff`."""

_WITH_ANCESTOR_PATHS = """
WITH RECURSIVE lines AS (
    SELECT nurse_id, [nurse_id] AS upward FROM nurses WHERE supervisor_id IS NULL
    UNION ALL
    SELECT below.nurse_id, [below.nurse_id] || upward
    FROM lines JOIN nurses below ON below.supervisor_id = lines.nurse_id
), over_or_self AS (
    SELECT nurse_id, unnest(upward) AS superior_id,
           (generate_subscripts(upward, 1) - 1)::INT AS distance, len(upward)::INT AS level
    FROM lines
)
"""

HIERARCHY_LEVELS = f"""{_WITH_ANCESTOR_PATHS}
SELECT nurses.*, len(upward)::INT AS level FROM nurses JOIN lines USING (nurse_id)
"""

CHAIN_OF_COMMAND = f"""{_WITH_ANCESTOR_PATHS}
SELECT nurse_id, superior_id, distance, distance = level - 1 AS is_root
FROM over_or_self WHERE distance > 0
"""

SPAN_OF_CONTROL = f"""{_WITH_ANCESTOR_PATHS}
SELECT superior_id AS nurse_id, count(*) FILTER (distance = 1) AS direct_reports,
       count(*) - 1 AS all_reports, max(distance) AS levels_below,
       count(DISTINCT department_id) AS n_departments
FROM over_or_self JOIN nurses USING (nurse_id) GROUP BY superior_id
"""

DEPARTMENT_COMMON_SUPERVISOR = f"""{_WITH_ANCESTOR_PATHS}, covered AS (
    SELECT department_id, superior_id, level - distance AS superior_level, count(*) AS n_covered
    FROM over_or_self JOIN nurses USING (nurse_id) GROUP BY ALL
), staffed AS (
    SELECT department_id, count(*) AS n_nurses
    FROM lines JOIN nurses USING (nurse_id) JOIN departments USING (department_id) GROUP BY ALL
)
SELECT s.department_id, n_nurses, arg_max(superior_id, superior_level) AS common_supervisor_id,
       max(superior_level) AS supervisor_level
FROM staffed s LEFT JOIN covered c ON c.department_id = s.department_id AND n_covered = n_nurses
GROUP BY ALL
"""

HIERARCHY_DEFECTS = """
WITH RECURSIVE walks AS (
    SELECT nurse_id, [nurse_id] AS seen, supervisor_id AS next_id FROM nurses
    UNION ALL
    SELECT w.nurse_id, seen || [next_id], n.supervisor_id
    FROM walks w JOIN nurses n ON n.nurse_id = next_id WHERE NOT list_contains(seen, next_id)
)
SELECT nurse_id, 'dangling' AS defect, seen[-1] AS origin_id, (len(seen) - 1)::INT AS distance
FROM walks WHERE next_id NOT IN (SELECT nurse_id FROM nurses)
UNION ALL
SELECT nurse_id, 'cycle', list_min(seen[list_position(seen, next_id):]),
       list_position(seen, next_id) - 1
FROM walks WHERE list_contains(seen, next_id)
"""
