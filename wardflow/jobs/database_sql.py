"""DuckDB reference queries for `jobs.database`."""

from wardflow.jobs import reports_sql
from wardflow.jobs.common_sql import union_all
from wardflow.schemas import BASE_TABLES, INPUT_TABLES, NEW_VISITS, TEXT, Table


def _row_counts_sql(tables: tuple[Table, ...]) -> str:
    return union_all(
        f"SELECT '{table.name}' AS table_name, count(*) AS table_rows FROM {table.name}"
        for table in tables
    )


def _cell_counts_sql(table: Table) -> str:
    text_columns = [field.name for field in table.schema if field.dataType == TEXT]
    null_count_sql = " + ".join(f"count(*) - count({name})" for name in table.columns)
    empty_count_sql = (
        " + ".join(f"count(*) FILTER ({name} = '')" for name in text_columns) or "0"
    )
    char_count_sql = (
        " + ".join(f"coalesce(sum(length({name})), 0)" for name in text_columns) or "0"
    )
    return f"""
        SELECT '{table.name}' AS table_name, count(*) AS n_rows, {null_count_sql} AS null_cells,
               ({empty_count_sql})::BIGINT AS empty_cells, ({char_count_sql})::BIGINT AS text_chars,
               0::BIGINT AS differing_rows
        FROM {table.name}"""


_CATALOG_OBJECTS = (
    *((table.name, "base", f"FROM {table.name}") for table in BASE_TABLES),
    ("new_visits", "log", "FROM new_visits"),
    ("medication_changes", "log", "FROM range(0)"),
    ("patient_diagnosis_links", "snapshot", reports_sql.PATIENT_DIAGNOSIS_LINKS),
    ("patient_medication_links", "snapshot", reports_sql.PATIENT_MEDICATION_LINKS),
    ("patient_visit_links", "snapshot", reports_sql.PATIENT_VISIT_LINKS),
    ("patient_visit_report", "snapshot", reports_sql.PATIENT_VISIT_REPORT),
    ("patient_medication_report", "snapshot", reports_sql.PATIENT_MEDICATION_REPORT),
    ("patient_diagnosis_report", "snapshot", reports_sql.PATIENT_DIAGNOSIS_REPORT),
    ("room_nurse_report", "snapshot", reports_sql.ROOM_NURSE_REPORT),
    ("patient_info", "view", reports_sql.PATIENT_INFO),
)

BUILD_DATABASE = union_all(
    f"SELECT '{name}' AS object_name, '{kind}' AS object_kind, count(*) AS n_rows FROM ({query})"
    for name, kind, query in _CATALOG_OBJECTS
)

TABLE_ROW_COUNTS = union_all(
    [_row_counts_sql((*BASE_TABLES, NEW_VISITS)), "SELECT 'medication_changes', 0"]
)

AVG_TABLE_ROWS = f"""
SELECT round(avg(table_rows), 4) AS avg_row_count FROM ({_row_counts_sql(BASE_TABLES)})
"""

SNAPSHOT_AND_VIEW = """
SELECT *, visit_date IS NULL OR visit_date NOT LIKE '2024%' AS in_snapshot
FROM visits WHERE visit_duration >= 60
"""

EXPORT_AND_RESTORE = union_all(map(_cell_counts_sql, BASE_TABLES))

OPEN_INPUTS = _row_counts_sql(INPUT_TABLES)

SCAN_TABLE = "SELECT * FROM patients"

LOAD_TABLE = "SELECT * FROM visits"

OCCUPANCY_VIEW = """
SELECT room_id, room_number, department_id, count(patient_id) AS n_patients
FROM rooms LEFT JOIN patients USING (room_id) GROUP BY ALL
"""

STORE_OCCUPANCY = OCCUPANCY_VIEW
